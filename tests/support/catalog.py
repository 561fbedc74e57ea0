"""Registry of the library's built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from importlib.resources import files

import pytest

from citelake.queries import (
    feeds,
    history,
    literature,
    models,
    predictions,
    sql,
    streams,
)

QUERIES = {
    name: function
    for module in (feeds, models, history, literature, streams, predictions)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}

QUERIES_WITH_SQL = [
    query for name, query in QUERIES.items() if (files(sql) / f"{name}.sql").is_file()
]


def parametrize_queries(
    *queries: Callable, on: Sequence[str] = ("odd_dir", "sample_dir")
) -> Callable:
    """Parametrize a test over each query and data folder, for use with the ``result`` and ``data_dir`` fixtures."""

    def decorator(test_func: Callable) -> Callable:
        return pytest.mark.parametrize("query", queries)(
            pytest.mark.parametrize("folder", on)(test_func)
        )

    return decorator
