"""Reference implementations of the queries in plain DuckDB SQL over the tables in a data directory.

The statements favour clear correctness over scalability, and the tests compare query results against them.
They use two macros: ``{{name}}`` includes the statement in ``name.sql``, and ``TEXT(node)`` extracts a JSON node's text.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")
_TEXT_MACRO_PATTERN = re.compile(r"\bTEXT\(([^()]+)\)")
_TEXT_MACRO_EXPANSION = r"""(CASE json_type(\1) WHEN 'VARCHAR' THEN (\1) ->> '$' ELSE (\1) ->> '$."#text"' END)"""


def load_statement(name: str) -> str:
    """Load the SQL in ``name.sql`` and expand its macros."""
    sql = _TEXT_MACRO_PATTERN.sub(
        _TEXT_MACRO_EXPANSION,
        (files(__name__) / f"{name}.sql").read_text(encoding="utf-8"),
    )
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
