"""Stable identifiers and content hashes."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, md5, sha1, translate


def uuid5(name: Column) -> Column:
    """Compute the version 5 UUID (RFC 4122) of ``name`` in the DNS namespace, or null if ``name`` is null."""
    digest = sha1(concat(lit(uuid.NAMESPACE_DNS.bytes), name.cast("binary")))
    variant_digit = translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    dash = lit("-")
    return concat(
        digest.substr(1, 8),
        dash,
        digest.substr(9, 4),
        dash,
        lit("5"),
        digest.substr(14, 3),
        dash,
        variant_digit,
        digest.substr(18, 3),
        dash,
        digest.substr(21, 12),
    )


def name_key(author: Column) -> Column:
    """Build an author's ``last_name|fore_name|initials`` key from the raw values, treating nulls as empty."""
    parts = (
        coalesce(author[part], lit(""))
        for part in ("last_name", "fore_name", "initials")
    )
    return concat_ws("|", *parts)


def author_id(author: Column) -> Column:
    """Derive an ID from the author's name. Authors with the same name share an ID, as do all unnamed entries."""
    return uuid5(name_key(author))


def mesh_id(heading: Column) -> Column:
    """Derive a heading ID from its descriptor code, falling back to the name; null if both are missing."""
    return uuid5(coalesce(heading["descriptor_ui"], heading["descriptor_name"]))


def canonical_json(document: Any) -> str:
    """Serialize a document to canonical JSON for storage and hashing: sorted keys, spaced separators, ASCII only."""
    try:
        return json.dumps(
            document, sort_keys=True, check_circular=False, allow_nan=False
        )
    except RecursionError:
        return "".join(_iter_json_chunks(document))


def _iter_json_chunks(document: Any) -> Iterator[str]:
    """Yield canonical JSON chunks iteratively to support any depth. Tuples on the stack hold serialized text."""
    stack = [document]
    while stack:
        node = stack.pop()
        if isinstance(node, dict):
            brackets = "{}"
            items = [(f"{json.dumps(key)}: ", node[key]) for key in sorted(node)]
        elif isinstance(node, list):
            brackets = "[]"
            items = [("", item) for item in node]
        else:
            yield (
                node[0]
                if isinstance(node, tuple)
                else json.dumps(node, allow_nan=False)
            )
            continue
        yield brackets[0]
        stack.append((brackets[1],))
        for index, (prefix, item) in reversed(list(enumerate(items))):
            stack += [item, (", " * bool(index) + prefix,)]


def content_hash(canonical_text: Column) -> Column:
    """Compute the MD5 hash of a document's canonical JSON."""
    return md5(canonical_text)
