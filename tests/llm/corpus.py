"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "ÉCOLE İstanbul ß 漢字 😀  ",
    "\x00\x00 a\x1cb",
    "1234 5678 !!!",
]

# Column names that the operators also use, to test for name collisions.
CONFLICTING_COLUMNS = (
    "node weight digest first groups payload clique words span spans fingerprint label score votes data size "
    "segments n_links component_id n_tokens token_ids count start"
).split()


def words(rng: Random, count: int, alphabet: str = string.ascii_lowercase) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def apply_random_edits(rng: Random, original: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``original`` with random word insertions, deletions and substitutions."""
    edited = list(original)
    for _ in range(num_edits):
        index = rng.randint(0, len(edited))
        edited[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame coalesced to three partitions, with ``CONFLICTING_COLUMNS`` added."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    )


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node to (smallest node in its connected component, degree), using union-find."""
    parent = {node: node for node in nodes}
    degree = dict.fromkeys(parent, 0)

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
        degree[a] += 1
        degree[b] += 1
    return {node: (find_root(node), degree[node]) for node in parent}
