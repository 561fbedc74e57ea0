"""Accessors for semi-structured documents parsed from XML records and stored as ``variant`` columns.

An element is a string, a JSON null, or an object keyed by ``@attribute``, child names and ``#text``; a repeated
element is an array. All accessors return null instead of raising when a document has an unexpected structure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    is_variant_null,
    to_json,
    try_variant_get,
    when,
)


def node_at(node: Column, path: str) -> Column:
    """Return the value at ``path`` as a variant, or SQL null if it is missing."""
    return try_variant_get(node, path, "variant")


def string_at(node: Column, path: str) -> Column:
    """Return the value at ``path`` if it is a string.

    The value is read as binary because only strings allow that cast; a string cast would also render objects as JSON.
    """
    return try_variant_get(node, path, "binary").cast("string")


def text_at(node: Column, path: str) -> Column:
    """Return the text of the element at ``path``: its value if it is a string, otherwise its ``#text``."""
    return coalesce(string_at(node, path), string_at(node, f"{path}['#text']"))


def text_of(node: Column) -> Column:
    """Return the text content of ``node``."""
    return text_at(node, "$")


def attribute(node: Column, name: str, path: str = "$") -> Column:
    """Return the XML attribute ``name`` of the element at ``path``."""
    return string_at(node, f"{path}['@{name}']")


def list_at(node: Column, path: str) -> Column:
    """Return the items of an element that is always stored as an array, or null for any other type."""
    return try_variant_get(node, path, "array<variant>")


def entries_at(node: Column, path: str) -> Column:
    """Normalize a single or repeated element to an array.

    Arrays are unchanged, a missing element becomes an empty array, and any other value (even JSON null) is wrapped.
    """
    return coalesce(list_at(node, path), array_compact(array(node_at(node, path))))


def json_at(node: Column, path: str) -> Column:
    """Serialize the value at ``path`` to compact JSON with sorted keys; return null if missing or JSON null."""
    value = node_at(node, path)
    return when(~is_variant_null(value), to_json(value))
