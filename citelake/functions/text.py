"""String and array expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    substr,
    transform,
    translate,
    when,
)


def is_digits(text: Column) -> Column:
    """Check whether ``text`` consists only of ASCII digits."""
    return text.rlike(r"^[0-9]+\z")


def digits_to_int(text: Column) -> Column:
    """Cast a digit-only string to an integer. Signs, spaces, decimals and overflow produce null."""
    return when(is_digits(text), text.try_cast("int"))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def join_non_null(texts: Column, separator: str) -> Column:
    """Join the non-null items of ``texts`` with ``separator``; return null, not an empty string, if there are none."""
    prefixed = transform(texts, lambda text: concat(lit(separator), text))
    return substr(nullif(array_join(prefixed, ""), lit("")), lit(len(separator) + 1))


def distinct_non_empty(texts: Column) -> Column:
    """Deduplicate ``texts`` and drop nulls and empty strings."""
    return array_except(texts, array(lit(None), lit("")))


def list_length(items: Column | str) -> Column:
    """Return the array size including null elements, or 0 for a null array."""
    return coalesce(array_size(items), lit(0))


def words(*texts: Column | str) -> Column:
    """Tokenize ``texts`` into lowercase runs of Unicode letters and decimal digits, preserving order.

    Token boundaries are found first, because lowercasing can expand a letter into a letter and a combining mark.
    """
    cleaned = regexp_replace(concat_ws(" ", *texts), r"[^ \p{L}\p{Nd}]+", " ")
    return array_remove(split(lower(cleaned), " "), "")
