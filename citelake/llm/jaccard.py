"""Exact Jaccard similarity self-join on word shingles, using PartEnum signatures.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006). Similar sets of similar size differ
in at most ``k`` shingles. Shingles are hashed into partitions of three buckets each, and each pair of buckets in a
partition forms a signature. With more than ``k / 2`` partitions, at least one contains at most one difference, so the
two sets share one of its signatures. Documents that share a signature are candidates and are then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_set,
    greatest,
    lit,
    struct,
    when,
)

from citelake.llm import batches as B
from citelake.llm.fingerprints import find_duplicate_fingerprints
from citelake.llm.linking import (
    BLOCK_ROWS,
    ExactDuplicates,
    link_groups,
    intersection_sizes,
)
from citelake.operators.joins import Lookup
from citelake.sources.scratch import Snapshot, materialize, self_cleaning

# Target number of shingles per comparison block.
BLOCK_SHINGLES = 600_000

# Ratio between the upper bounds of consecutive set-size bands.
_BAND_GROWTH = 1.5

# Using more partitions than the recall guarantee requires lets a set skip its sparsest, least selective signatures.
_SPARE_PARTITIONS = 1.1


@dataclass(frozen=True)
class PartEnum:
    """Builds shingle sets and their signatures for a given shingle length and similarity threshold."""

    shingle_words: int
    threshold: Fraction

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted 64-bit hashes of each text's distinct shingles."""
        words = B.split_words(pc.ascii_lower(texts))
        counts = np.diff(words.offsets)
        # Zero-pad each text so that a text shorter than a shingle still produces one.
        starts = B.lengths_to_offsets(counts + self.shingle_words)
        padded = np.zeros(starts[-1], np.uint64)
        padded[B.concat_ranges(starts[:-1], counts)] = B.hash_strings(words.vocabulary)[
            words.ids
        ]
        shingles = B.splitmix64(padded)
        for step in range(1, self.shingle_words):
            shingles = B.splitmix64(shingles[:-1] + padded[step:])
        for start, count in zip(starts.tolist(), counts.tolist()):
            doc_shingles = np.sort(
                shingles[
                    start : start + max(count - self.shingle_words + 1, min(count, 1))
                ]
            )
            yield doc_shingles[B.run_start_mask(doc_shingles)]

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Return a set's signatures. Any two distinct sets that meet the threshold share at least one.

        A pair is matched in the size band of its smaller set.
        """
        band_signatures, top = [shingles[:0]], 0
        while top < len(shingles):
            top = max(int(top * _BAND_GROWTH), top + 1)
            if max_differences := self._most_differences(len(shingles), top):
                band_signatures.append(
                    self._band_signatures(shingles, top, max_differences)
                )
        return np.concatenate(band_signatures)

    def _most_differences(self, size: int, top: int) -> int:
        """Return the maximum Hamming distance to a matching set, if the smaller set has at most ``top`` shingles."""
        numerator, denominator = self.threshold.as_integer_ratio()
        if size <= top:
            return size * (denominator - numerator) // numerator
        return (
            (size + top) * (denominator - numerator) // (denominator + numerator)
            if top * denominator >= size * numerator
            else 0
        )

    def _band_signatures(
        self, shingles: np.ndarray, top: int, max_differences: int
    ) -> np.ndarray:
        num_partitions = round(
            (self._most_differences(top, top) // 2 + 1) * _SPARE_PARTITIONS
        )
        buckets = (shingles % np.uint64(3 * num_partitions)).astype(np.intp)
        sums = np.zeros(3 * num_partitions, np.uint64)
        np.add.at(sums, buckets, shingles)
        sums = sums.reshape(3, -1)
        sizes = np.bincount(buckets, minlength=3 * num_partitions).reshape(3, -1)
        salts = np.arange(3 * num_partitions, dtype=np.uint64).reshape(
            3, -1
        ) + np.uint64(top << 32)
        signatures = B.splitmix64(sums.sum(axis=0) - sums + salts)
        # Prefix filter: all sets rank signatures the same way, by descending shingle count. A partition whose
        # signatures all precede the first shared one contains at least two differences, so the shared signature
        # appears before more than max_differences / 2 partitions are exhausted.
        rank = (sizes.sum(axis=0) - sizes << 32) | (signatures >> 32).astype(np.int64)
        cutoff_index = -(max_differences // 2 + 1)
        return signatures[
            rank >= np.partition(rank.min(axis=0), cutoff_index)[cutoff_index]
        ]

    def describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield (node, digest, n_shingles) for each document. The digest is null for an empty shingle set."""
        for docs in B.rebatch_by_text_size(batches):
            sets = list(self.shingle_sets(docs["text"]))
            digests = pa.array(
                [
                    xxhash.xxh3_128_hexdigest(shingles) if len(shingles) else None
                    for shingles in sets
                ],
                pa.string(),
            )
            yield pa.record_batch(
                {
                    "node": docs["node"],
                    "digest": digests,
                    "n_shingles": list(map(len, sets)),
                }
            )

    def sign(self, docs: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Return all signatures for a batch of documents, along with their node ids."""
        doc_signatures = [
            self.signatures(shingles) for shingles in self.shingle_sets(docs["text"])
        ]
        nodes = np.repeat(docs["node"].to_numpy(), list(map(len, doc_signatures)))
        return {
            "fingerprint": np.concatenate(doc_signatures).view(np.int64),
            "node": nodes,
        }

    def with_sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with a ``payload`` column containing the shingle set."""
        for docs in B.rebatch_by_text_size(batches):
            sets = list(self.shingle_sets(docs["text"]))
            payload = B.build_list_array(
                np.concatenate(sets).view(np.int64),
                B.lengths_to_offsets(list(map(len, sets))),
            )
            yield docs.drop_columns("text").append_column("payload", payload)

    def are_linked(self, left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
        """Return a boolean matrix of the (left, right) pairs that meet the threshold, using integer arithmetic."""
        left_sets = B.flatten_list_array(left)
        right_sets = left_sets if right is left else B.flatten_list_array(right)
        intersection = intersection_sizes(left_sets, right_sets)
        union = np.diff(left_sets[1])[:, None] + np.diff(right_sets[1]) - intersection
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )


@self_cleaning
def jaccard_join(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near duplicates and return (doc_id, n_shingles, component_id, n_links) for every document.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct n-grams of
    ``shingle_words`` words, or a single shingle of all its words if it has fewer. Shingles are compared by 64-bit
    hash. Two documents are linked if their Jaccard similarity is at least ``threshold``, with no false negatives.
    ``n_links`` counts a document's matches, and ``component_id`` is the smallest id in its connected component.

    Null, empty and whitespace-only texts match nothing. Rows with a null id are dropped. Rows with the same id are
    treated as duplicates and produce one output row.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be in (0, 1], and a shingle needs at least one word."
        )
    scheme = PartEnum(shingle_words, Fraction(threshold).limit_denominator(1_000_000))
    texts = docs.select(col("doc_id").cast("long").alias("node"), "text")
    digest_snapshot = Snapshot(
        texts.mapInArrow(scheme.describe, "node long, digest string, n_shingles long"),
        shingles=F.sum("n_shingles"),
    )
    exact_duplicates = ExactDuplicates(digest_snapshot.rows)
    deduplicated_df = exact_duplicates.representatives(texts)
    expected_signatures = (
        2.5 * (digest_snapshot.metrics["shingles"] or 0) * (1 - threshold) / threshold
    )
    candidates_df = Lookup(
        _candidate_groups(
            deduplicated_df.select("node", "text"), scheme, expected_signatures
        ),
        "node",
    ).join(deduplicated_df)
    schema = "node long, weight long, groups array<long>, hub long, payload array<long>"
    candidates_df = candidates_df.select("node", "weight", "groups", "hub", "text")
    sets_df = materialize(candidates_df.mapInArrow(scheme.with_sets, schema))
    block_fraction = greatest(F.size("payload") / BLOCK_SHINGLES, lit(1 / BLOCK_ROWS))
    linked_df = link_groups(
        _with_cliques(sets_df, scheme.threshold), scheme.are_linked, block_fraction
    )
    return exact_duplicates.expand(linked_df).select(
        col("node").alias("doc_id"), "n_shingles", "component_id", "n_links"
    )


@self_cleaning
def _candidate_groups(
    texts: DataFrame, scheme: PartEnum, signatures: float
) -> DataFrame:
    """Return (node, groups, hub) such that any two documents that share a signature also share a group.

    A signature's group id is its leader: of the documents with that signature, the one with the most shared
    signatures. A cluster of near duplicates shares hundreds of signatures but only a few leaders, so each set is
    shuffled only once or twice. ``hub`` is the document's highest-ranked leader.
    """
    shared_df = materialize(
        find_duplicate_fingerprints(
            texts, scheme.sign, {"fingerprint": "long", "node": "long"}, signatures
        )
    )
    with_counts_df = Lookup(
        shared_df.groupBy("node").agg(F.count("*").alias("standing")), "node"
    ).join(shared_df)
    leaders_df = with_counts_df.groupBy("fingerprint").agg(
        F.max(struct("standing", "node")).alias("leader")
    )
    with_leader_df = Lookup(leaders_df, "fingerprint").join(shared_df, skewed=True)
    return with_leader_df.groupBy("node").agg(
        collect_set("leader.node").alias("groups"), F.max("leader")["node"].alias("hub")
    )


def _with_cliques(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Add a ``clique`` label to sets within half the maximum allowed Jaccard distance of their hub.

    Only hubs with enough members to fill half a block are considered. Jaccard distance satisfies the triangle
    inequality, so all sets in a clique match each other.
    """
    hub_sizes_df = (
        sets_df.groupBy("hub").count().filter(col("count") >= math.ceil(BLOCK_ROWS / 2))
    )
    large_hubs = Lookup(hub_sizes_df.selectExpr("hub AS node"), "node")
    if not large_hubs.count:
        return sets_df.withColumn("clique", lit(None).cast("long"))
    hub_sets = Lookup(
        large_hubs.join(sets_df).selectExpr("node AS hub", "payload AS centre"), "hub"
    )
    intersection = F.size(array_intersect("payload", "centre")).cast("long")
    min_similarity = (1 + threshold) / 2
    is_near_hub = (
        intersection * min_similarity.denominator
        >= (F.size("payload") + F.size("centre") - intersection)
        * min_similarity.numerator
    )
    clique = when(col("centre").isNotNull() & is_near_hub, col("hub"))
    return materialize(
        hub_sets.join(sets_df, "left", skewed=True)
        .withColumn("clique", clique)
        .drop("centre")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id per :func:`jaccard_join` component and all rows with a null id."""
    duplicate_ids_df = (
        jaccard_join(docs, shingle_words, threshold)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return Lookup(duplicate_ids_df, "doc_id").without(docs)
