"""Author name disambiguation."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    array_size,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    floor,
    inline,
    lit,
    log,
    named_struct,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from citelake.functions.articles import EMPTY_NAME_KEY, select_author_fields
from citelake.functions.identifiers import name_key, uuid5
from citelake.functions.numbers import FIXED_POINT_SCALE, to_fixed_point
from citelake.functions.text import words
from citelake.learning.features import holdout_condition
from citelake.operators.graphs import connected_components
from citelake.operators.joins import Lookup
from citelake.sources.scratch import Snapshot, materialize, self_cleaning

# A mirror contains only a subset of all authors. Adding this to the distinct name count keeps small mirrors from
# overestimating the probability of a chance match.
UNSEEN_NAMES = 1000


@self_cleaning
def disambiguate_authors(
    citations: DataFrame, held_out: Column | None = None, odds: float = 40
) -> DataFrame:
    """Assign each named author entry a ``person`` label, shared by entries that resolve to the same person.

    An entry's features are its affiliations and the adjacent co-authors in the byline. The more names share a
    feature, the lower its weight. Entries with the same name are linked by one feature, or by their weak features
    combined, if the odds against a chance match reach ``odds``. Registry ids then propagate along the links,
    nearest first, so two different ids are never merged. Ids from articles matching ``held_out`` are ignored.

    Entries are only joined to features, never to each other, so a very common feature causes no join explosion.
    """
    entries = Snapshot(_build_author_entries(citations, holdout_condition(held_out)))
    linked = _with_links(entries.rows, round(math.log(odds) * FIXED_POINT_SCALE))
    propagated = _propagate_person_ids(linked)
    unresolved = propagated.filter(col("person").isNull()).withColumn(
        "node", col("links")[0]["link"]
    )
    edges = unresolved.select(
        col("node").alias("a"), explode("links.link").alias("b")
    ).distinct()
    clustered = Lookup(connected_components(edges), "node").join(
        unresolved, skewed=True
    )
    resolved = propagated.dropna(subset="person").unionByName(
        clustered, allowMissingColumns=True
    )
    person_id = uuid5(
        coalesce(concat(lit("id "), "person"), col("component").cast("string"))
    )
    return resolved.select(
        "source_id", "author_rank", "name_key", person_id.alias("person")
    )


def _build_author_entries(citations: DataFrame, held_out: Column) -> DataFrame:
    """Return one row per named author entry.

    ``person`` holds the registry id, ``neighbours`` the adjacent co-authors and ``places`` the affiliations.
    """
    bylines = citations.select(
        "source_id",
        transform(select_author_fields(), name_key).alias("name_key"),
        when(held_out, array()).otherwise(col("authors.person_id")).alias("person"),
        col("authors.affiliations").alias("places"),
    )
    prev_names = array_prepend("name_key", lit(None))
    next_names = F.slice("name_key", 2, array_size("name_key"))
    zipped = arrays_zip(
        "name_key",
        "person",
        "places",
        prev_names.alias("before"),
        next_names.alias("after"),
    )
    entries = bylines.select("source_id", posexplode(zipped)).select(
        "source_id", "pos", "col.*"
    )
    affiliations = transform(
        array_compact("places"), lambda affiliation: array_join(words(affiliation), " ")
    )
    return entries.filter(col("name_key") != EMPTY_NAME_KEY).select(
        "source_id",
        (col("pos") + 1).alias("author_rank"),
        "name_key",
        "person",
        array_remove(array_compact(array("before", "after")), EMPTY_NAME_KEY).alias(
            "neighbours"
        ),
        array_distinct(array_remove(affiliations, "")).alias("places"),
    )


def _majority_affiliations(entries: DataFrame) -> DataFrame:
    """Return the affiliation shared by at least half of an article's affiliated authors, to impute missing ones."""
    affiliations = entries.select(
        "source_id", posexplode("places").alias("index", "place")
    )
    counts = affiliations.groupBy("source_id", "place").agg(
        count("*").alias("n"), count_if(col("index") == 0).alias("firsts")
    )
    per_article = counts.groupBy("source_id").agg(
        F.max(struct("n", "place")).alias("top"), F.sum("firsts").alias("placed")
    )
    return per_article.filter("2 * top.n >= placed").select(
        "source_id", array("top.place").alias("team_places")
    )


def _with_links(entries: DataFrame, min_weight: int) -> DataFrame:
    """Add a ``links`` array of (link, weight) to each entry. Entries without links get a unique placeholder link."""
    affiliations = coalesce(
        when(size("places") > 0, col("places")), "team_places", array()
    )
    entry_cols = "source_id", "author_rank", "name_key", "person"
    features = materialize(
        entries.join(_majority_affiliations(entries), "source_id", "left").select(
            *entry_cols,
            explode_outer(array_union("neighbours", affiliations)).alias("clue"),
        )
    )
    num_names = entries.select("name_key").distinct().count() + UNSEEN_NAMES
    weight = to_fixed_point(log(num_names / count_distinct("name_key")))
    weights = Lookup(
        features.dropna(subset="clue").groupBy("clue").agg(weight.alias("weight")),
        "clue",
    )

    is_strong = col("weight") >= min_weight
    weighted = (
        weights.join(features, "left", skewed=True)
        .groupBy(*entry_cols)
        .agg(
            collect_list(
                when(is_strong, _weighted_link(col("weight"), "name_key", "clue"))
            ).alias("strong"),
            sort_array(collect_list(when(~is_strong, col("clue")))).alias("weak"),
            F.sum(when(~is_strong, col("weight"))).alias("weight"),
        )
    )
    links = array_compact(
        array_append(
            "strong", when(is_strong, _weighted_link(col("weight"), "name_key", "weak"))
        )
    )
    placeholder = array(_weighted_link(lit(0).cast("long"), "source_id", "author_rank"))
    return weighted.select(
        *entry_cols,
        when(size(links) > 0, sort_array(links)).otherwise(placeholder).alias("links"),
    )


def _weighted_link(weight: Column, *key_cols: str) -> Column:
    return named_struct(lit("link"), xxhash64(*key_cols), lit("weight"), weight)


def _propagate_person_ids(entries: DataFrame) -> DataFrame:
    """Fill each null ``person`` by a weighted vote over the entry's links, repeating until no more can be filled."""
    key_cols = ["source_id", "author_rank"]
    current = Snapshot(entries, known=count("person"))
    num_labelled = 0
    while num_labelled < current.metrics["known"] < current.count:
        num_labelled = current.metrics["known"]
        links = current.rows.select(*key_cols, "person", inline("links"))
        votes = (
            links.dropna(subset="person")
            .groupBy("link", "person")
            .count()
            .groupBy("link")
        )
        top_labels = votes.agg(
            F.max(struct("count", "person")).alias("top"), F.sum("count").alias("votes")
        )
        candidates = Lookup(top_labels, "link").join(
            links.filter(col("person").isNull()), skewed=True
        )
        score = F.sum(floor(col("weight") * col("top.count") / col("votes"))).alias(
            "backing"
        )
        scored = candidates.groupBy(*key_cols, "top.person").agg(score)
        new_labels = scored.groupBy(*key_cols).agg(
            F.max(struct("backing", "person"))["person"].alias("chosen")
        )
        joined = current.rows.join(new_labels, key_cols, "left").withColumn(
            "person", coalesce("person", "chosen")
        )
        with current:
            current = Snapshot(joined.drop("chosen"), known=count("person"))
    return current.rows
