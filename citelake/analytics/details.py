"""Tables derived from fields of the current documents that are not included in the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lower,
    min_by,
    posexplode,
    size,
    struct,
    substring_index,
    transform,
    trim,
)

from citelake.functions import citation
from citelake.functions.articles import has_abstract, publication_year
from citelake.functions.documents import attribute, text_of
from citelake.functions.text import distinct_non_empty, list_length
from citelake.operators.current import current_fields
from citelake.operators.joins import Lookup, join_lookup
from citelake.operators.pairs import Baskets
from citelake.sources.scratch import materialize


def abstract_sections(changes: DataFrame) -> DataFrame:
    """Return one row per section of each current abstract, with its position, label, category and text."""
    articles = current_fields(
        changes, citation.sections(col("document")).alias("sections")
    )
    sections = articles.select(
        "source_id", posexplode("sections").alias("index", "section")
    )
    return sections.select(
        "source_id", (col("index") + 1).alias("section_rank"), "section.*"
    )


def heading_qualifiers(changes: DataFrame) -> DataFrame:
    """Return one row per current heading qualifier, with ``is_major`` set if it or its descriptor is a major topic."""
    headings = transform(
        citation.heading_nodes(col("document")),
        lambda heading: transform(
            citation.qualifier_nodes(heading),
            lambda qualifier: struct(
                citation.descriptor_attribute(heading, "UI").alias("descriptor_ui"),
                attribute(qualifier, "UI").alias("qualifier_ui"),
                text_of(qualifier).alias("qualifier_name"),
                (
                    attribute(qualifier, "MajorTopicYN").eqNullSafe("Y")
                    | citation.descriptor_attribute(heading, "MajorTopicYN").eqNullSafe(
                        "Y"
                    )
                ).alias("is_major"),
            ),
        ),
    )
    return (
        current_fields(changes, headings.alias("headings"))
        .select("source_id", posexplode("headings").alias("heading", "qualifiers"))
        .select(
            "source_id", "heading", posexplode("qualifiers").alias("index", "qualifier")
        )
        .select(
            "source_id",
            (col("heading") + 1).alias("heading_rank"),
            (col("index") + 1).alias("qualifier_rank"),
            "qualifier.*",
        )
    )


def journal_years(changes: DataFrame) -> DataFrame:
    """Aggregate article statistics by journal and year, using each journal's most frequent title."""
    document = col("document")
    articles = current_fields(
        changes,
        citation.journal_field(document, "ISSN").alias("issn"),
        citation.journal_field(document, "Title").alias("journal_title"),
        publication_year().alias("publication_year"),
        has_abstract().alias("has_abstract"),
        list_length(citation.author_nodes(document)).alias("author_count"),
    )
    counts = materialize(
        articles.groupBy("issn", "publication_year", "journal_title").agg(
            count("*").alias("articles"),
            count_if("has_abstract").alias("with_abstract"),
            F.sum("author_count").alias("authors"),
        )
    )
    title_counts = (
        counts.dropna(subset=["issn", "journal_title"])
        .groupBy("issn", "journal_title")
        .agg(F.sum("articles").alias("uses"))
    )
    top_titles = title_counts.groupBy("issn").agg(
        min_by("journal_title", struct(-col("uses"), "journal_title")).alias(
            "journal_title"
        )
    )
    yearly_stats = counts.groupBy("issn", "publication_year").agg(
        F.sum("articles").alias("articles"),
        F.sum("with_abstract").alias("with_abstract"),
        (F.sum("authors") / F.sum("articles")).alias("mean_authors"),
    )
    return yearly_stats.join(top_titles, "issn", "left").select(
        "issn",
        "publication_year",
        "journal_title",
        "articles",
        "with_abstract",
        "mean_authors",
    )


def funders(changes: DataFrame) -> DataFrame:
    """Count articles and grants per agency. ``fractional_articles`` splits each article evenly among its agencies."""
    grants = F.filter(
        citation.grants(col("document")), lambda grant: grant["agency"].isNotNull()
    )
    articles = current_fields(
        changes, grants.alias("grants"), publication_year().alias("year")
    )
    funded = materialize(articles.filter(size("grants") > 0).drop("source_id"))

    agency_lists = funded.select("year", array_distinct("grants.agency").alias("names"))
    article_agencies = agency_lists.withColumn("agencies", size("names")).withColumn(
        "agency", explode("names")
    )
    agency_stats = article_agencies.groupBy("agency").agg(
        count("*").alias("articles"),
        count_if(col("agencies") > 1).alias("co_funded"),
        F.sum(1 / col("agencies")).alias("fractional_articles"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    grant_counts = (
        funded.select(inline("grants"))
        .groupBy("agency")
        .agg(count_distinct("grant_id").alias("grants"))
    )
    return agency_stats.join(grant_counts, "agency").select(
        "agency",
        "articles",
        "grants",
        "co_funded",
        "fractional_articles",
        "first_year",
        "last_year",
    )


def substance_subjects(changes: DataFrame, min_articles: int = 2) -> DataFrame:
    """Count substance and subject heading co-occurrences, with each pair's share of the substance's articles."""
    document = col("document")
    articles = current_fields(
        changes,
        citation.substance_codes(document).alias("substances"),
        citation.heading_codes(document).alias("headings"),
    )
    articles = materialize(articles.filter(size("substances") > 0))
    substances = articles.select(
        "source_id", explode("substances").alias("substance_ui")
    )
    totals = Lookup(
        substances.groupBy("substance_ui").count().filter(col("count") >= min_articles),
        "substance_ui",
    )
    headings = articles.select("source_id", explode("headings").alias("descriptor_ui"))
    pairs = join_lookup(
        totals.join(substances, skewed=True), headings, "source_id"
    ).groupBy("substance_ui", "descriptor_ui")
    pair_counts = pairs.agg(
        count("*").alias("articles"), (count("*") / F.max("count")).alias("share")
    )
    return pair_counts.filter(col("articles") >= min_articles)


def institution_pairs(changes: DataFrame) -> DataFrame:
    """Count co-authored articles for each pair of institutions, using all affiliations of all authors.

    The institution is the affiliation's second comma-separated field, or the whole string if it has no comma.
    """
    institutions = transform(
        citation.affiliations(col("document")),
        lambda affiliation: lower(
            trim(substring_index(substring_index(affiliation, ",", 2), ",", -1))
        ),
    )
    baskets = Baskets(
        current_fields(changes, distinct_non_empty(institutions).alias("members"))
    )
    return baskets.pairs().toDF("institution_a", "institution_b", "articles")
