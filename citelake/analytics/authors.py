"""Author statistics over current articles. Authors are identified by name key and counted once per article.

Computed arrays use ``explode_outer``. With a plain ``explode``, the optimizer infers a filter on the array
and evaluates the expression three times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    try_element_at,
    when,
)

from citelake.functions.articles import (
    EMPTY_NAME_KEY,
    author_set,
    select_author_fields,
    major_heading_set,
    publication_year,
)
from citelake.functions.identifiers import name_key, uuid5
from citelake.operators.ranking import top_per_group


def author_profiles(citations: DataFrame) -> DataFrame:
    """Return each author's article count, first- and last-author counts, active years and latest affiliation."""
    article_authors = citations.select(
        publication_year().alias("year"),
        name_key(try_element_at(select_author_fields(), lit(1))).alias("first"),
        name_key(try_element_at(select_author_fields(), lit(-1))).alias("last"),
        author_set().alias("names"),
    )
    author_key = col("name_key")
    author_stats = (
        article_authors.withColumn("name_key", explode_outer("names"))
        .groupBy(author_key)
        .agg(
            count("*").alias("articles"),
            count_if(author_key == col("first")).alias("first_authored"),
            count_if(author_key == col("last")).alias("last_authored"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    recency_key = struct("publication_date", "source_id", -col("index"))
    latest_affiliations = (
        _author_affiliations(citations)
        .groupBy(author_key)
        .agg(max_by("affiliation", recency_key).alias("latest_affiliation"))
    )
    return author_stats.dropna(subset="name_key").join(
        latest_affiliations, "name_key", "left"
    )


def affiliation_moves(citations: DataFrame) -> DataFrame:
    """Return the years in which an author's most frequent affiliation changed from their previous active year."""
    affiliations = _author_affiliations(citations).dropna(subset="year")
    counts = affiliations.groupBy("name_key", "year", "affiliation").agg(
        count_distinct("source_id").alias("articles")
    )
    top_affiliations = counts.groupBy("name_key", "year").agg(
        min_by("affiliation", struct(-col("articles"), "affiliation")).alias(
            "affiliation"
        )
    )
    # Window partitions stay small: each author has one row per year, regardless of article count.
    author_window = Window.partitionBy("name_key").orderBy("year")
    return top_affiliations.select(
        "name_key",
        col("year").alias("move_year"),
        lag("year").over(author_window).alias("previous_year"),
        lag("affiliation").over(author_window).alias("from_affiliation"),
        col("affiliation").alias("to_affiliation"),
    ).filter(col("from_affiliation") != col("to_affiliation"))


def heading_experts(citations: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` authors by article count for each major heading."""
    articles = citations.select(
        major_heading_set().alias("headings"), author_set().alias("names")
    )
    heading_authors = articles.withColumn("descriptor_ui", explode_outer("headings"))
    heading_authors = heading_authors.select(
        "descriptor_ui", explode_outer("names").alias("name_key")
    ).dropna()
    counts = heading_authors.groupBy("descriptor_ui", "name_key").agg(
        count("*").alias("articles")
    )
    top_authors = top_per_group(
        counts, ["descriptor_ui"], [desc("articles"), "name_key"], k, "expert_rank"
    )
    return top_authors.select("descriptor_ui", "expert_rank", "name_key", "articles")


def name_collisions(citations: DataFrame) -> DataFrame:
    """Return name keys that map to multiple people, based on the registry IDs available on some author entries."""
    mentions = citations.select(explode("authors").alias("author")).filter(
        col("author").isNotNull()
    )
    person_counts = mentions.groupBy(
        name_key(col("author")).alias("name_key"), "author.person_id"
    ).count()
    identified_count = when(col("person_id").isNotNull(), col("count"))
    name_stats = person_counts.groupBy("name_key").agg(
        count("person_id").alias("persons"),
        F.sum("count").alias("mentions"),
        F.sum(identified_count).alias("identified"),
        F.max(identified_count).alias("largest_person"),
    )
    author_id = uuid5(col("name_key")).alias("author_id")
    collisions = name_stats.filter("persons > 1")
    return collisions.select(
        "name_key", author_id, "persons", "mentions", "identified", "largest_person"
    )


def _author_affiliations(citations: DataFrame) -> DataFrame:
    """Return author entries that have a name and a first affiliation, with the article's ID, date and year."""
    author = col("author")
    exploded = citations.withColumn("year", publication_year()).select(
        "source_id",
        "publication_date",
        "year",
        posexplode(select_author_fields("affiliations")).alias("index", "author"),
    )
    affiliations = exploded.withColumns(
        {"name_key": name_key(author), "affiliation": get(author["affiliations"], 0)}
    )
    return affiliations.filter(
        (col("name_key") != EMPTY_NAME_KEY) & col("affiliation").isNotNull()
    )
