"""Column expressions over a table of current articles with the ``schemas.STORED_CITATIONS`` schema.

Each expression references only the nested fields it needs, so Parquet scans can prune the rest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    arrays_zip,
    coalesce,
    col,
    lit,
    transform,
    when,
    zip_with,
)

from citelake.functions.identifiers import name_key
from citelake.functions.text import digits_to_int, distinct_non_empty, words

DEFAULT_LANGUAGE = "eng"

# Name key for an author with no personal name, such as a collective author.
EMPTY_NAME_KEY = "||"


def publication_year() -> Column:
    """Cast ``pub_year`` to an integer, returning null if it is missing or not all digits."""
    return digits_to_int(col("pub_year"))


def has_abstract() -> Column:
    """Check whether the article has an abstract."""
    return col("abstract_text").isNotNull()


def has_language(language: str | None = DEFAULT_LANGUAGE) -> Column:
    """Check whether the article lists this exact language code. ``None`` or an empty code matches all articles."""
    if not language:
        return lit(True)
    return coalesce(array_contains("languages", language), lit(False))


def in_knowledge(language: str | None = DEFAULT_LANGUAGE) -> Column:
    """Check whether the article qualifies for the knowledge table in ``language``. Never returns null."""
    return has_abstract() & has_language(language)


def select_struct_fields(array_column: str, *fields: str) -> Column:
    """Project an array of structs to ``fields``. Null elements keep their position, with null fields."""
    return arrays_zip(
        *(col(f"{array_column}.{field}").alias(field) for field in fields)
    )


def select_author_fields(*fields: str) -> Column:
    """Project the ``authors`` array to the three name fields plus ``fields``."""
    return select_struct_fields(
        "authors", "last_name", "fore_name", "initials", *fields
    )


def author_set(authors: Column | None = None) -> Column:
    """Return the distinct author name keys, excluding entries with no name."""
    keys = transform(select_author_fields() if authors is None else authors, name_key)
    return array_except(keys, array(lit(EMPTY_NAME_KEY)))


def heading_set() -> Column:
    """Return the distinct descriptor codes of the article's subject headings."""
    return distinct_non_empty(col("mesh_terms.descriptor_ui"))


def major_heading_set() -> Column:
    """Return the distinct descriptor codes of headings flagged as major topics."""
    codes = zip_with(
        "mesh_terms.descriptor_ui",
        "mesh_terms.major_topic",
        lambda code, major_flag: when(major_flag == "Y", code),
    )
    return distinct_non_empty(codes)


def article_words() -> Column:
    """Tokenize the title and full abstract."""
    return words("title", "abstract_text")
