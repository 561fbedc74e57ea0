"""The three published data marts, each a row-wise transformation of the current table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, get, posexplode

from citelake import schemas
from citelake.functions.articles import DEFAULT_LANGUAGE, in_knowledge, publication_year
from citelake.functions.identifiers import author_id, mesh_id


def knowledge_table(
    current: DataFrame, language: str | None = DEFAULT_LANGUAGE
) -> DataFrame:
    """Return articles that have an abstract and list ``language``. ``None`` or an empty string matches any language."""
    articles = current.filter(in_knowledge(language)).withColumn(
        "publication_year", publication_year()
    )
    return articles.select(schemas.parsed(schemas.KNOWLEDGE).names)


def author_table(current: DataFrame) -> DataFrame:
    """Return one row per article and author position, with the name-based author ID and the first affiliation."""
    author = col("author")
    exploded = current.select(
        "record_uuid", "source_id", posexplode("authors").alias("index", "author")
    )
    return exploded.select(
        "record_uuid",
        "source_id",
        (col("index") + 1).cast("bigint").alias("author_rank"),
        author_id(author).alias("author_id"),
        "author.last_name",
        "author.fore_name",
        "author.initials",
        get(author["affiliations"], 0).alias("affiliation"),
    )


def mesh_table(current: DataFrame) -> DataFrame:
    """Return one row per article and MeSH heading, including duplicate and empty headings."""
    exploded = current.select(
        "record_uuid", "source_id", explode("mesh_terms").alias("heading")
    )
    return exploded.select(
        "record_uuid",
        "source_id",
        mesh_id(col("heading")).alias("mesh_id"),
        "heading.descriptor_name",
        "heading.descriptor_ui",
        "heading.qualifier_json",
    )
