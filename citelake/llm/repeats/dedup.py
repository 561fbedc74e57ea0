"""Exact substring deduplication, based on Lee et al., "Deduplicating Training Data Makes Language Models Better".

1. Text whose minimizers are unique in the corpus cannot be duplicated, and is never shuffled.
2. The rest is split into shards that co-locate likely duplicates. Each shard's suffix array and LCP array identify
   the duplicate windows within it.
3. If a minimizer also occurs in other shards, the shard sends its distinct windows, in suffix order, to the merge
   task that owns the minimizer. That task merges the shards' sorted runs by binary search.

Hashes are only used to route text. Every duplicate is verified by comparing bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    get,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from citelake.llm import batches as B
from citelake.llm.fingerprints import find_duplicate_fingerprints
from citelake.llm.repeats import minimizers
from citelake.llm.repeats.suffix_array import (
    build_lcp_array,
    mark_cross_run_duplicates,
    sliding_byte_view,
    build_suffix_array,
)
from citelake.operators.joins import Lookup
from citelake.sources.scratch import materialize, self_cleaning

SHARD_BYTES = 1 << 19

# Windows per merge task in the worst case, where every candidate window has to be shuffled.
MERGE_WINDOWS = 400_000

# A minimizer with more windows than this is a hot key; its windows are partitioned by content hash to avoid skew.
HOT_WINDOWS = 200_000

# Long documents are split into parts of this size before sharding.
_PART_BYTES = 1 << 16

_SEGMENT_COLUMN_TYPES = {
    "fingerprint": "long",
    "doc_id": "long",
    "first": "int",
    "count": "int",
}
_PART_SCHEMA = (
    "home long, doc_id long, "
    "segments array<struct<fingerprint: long, first: int, count: int, total: long, start: int>>, data binary"
)
_SHUFFLE_BLOCK_SCHEMA = "owner long, places array<struct<doc_id: long, first: long, count: long>>, data binary, order binary"


def _fingerprint_segments(window: int, docs: pa.RecordBatch) -> dict[str, np.ndarray]:
    fingerprint, text_idx, first, count = minimizers.compute_segments(
        *B.flatten_text_bytes(docs["text"]), window
    )
    return dict(
        zip(
            _SEGMENT_COLUMN_TYPES,
            (
                fingerprint,
                docs["doc_id"].to_numpy()[text_idx],
                first.astype(np.int32),
                count.astype(np.int32),
            ),
        )
    )


def _windows_to_runs(
    doc_ids: np.ndarray, doc_positions: np.ndarray, force_split: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Run-length encode windows as (doc_id, first, count). Also return the index of each run's first window."""
    run_starts = np.flatnonzero(
        force_split
        | B.run_start_mask(doc_ids)
        | B.run_start_mask(doc_positions - np.arange(len(doc_positions)))
    )
    fields = [
        doc_ids[run_starts],
        doc_positions[run_starts],
        np.diff(run_starts, append=len(doc_positions)),
    ]
    return pa.StructArray.from_arrays(fields, ["doc_id", "first", "count"]), run_starts


@dataclass(frozen=True)
class _RepeatFinder:
    """The per-shard search and cross-shard merge stages. Both output the locations of duplicate windows."""

    window: int
    owners: int

    def search_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_slice in B.slice_by_size(
                pc.binary_length(batch["data"]).to_numpy(), SHARD_BYTES
            ):
                yield from self._search_shard(batch[shard_slice])

    def _search_shard(self, parts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = B.flatten_text_bytes(parts["data"])
        fingerprint, first, count, total, start = (
            field.to_numpy() for field in parts["segments"].flatten().flatten()
        )
        part_idx = pc.list_parent_indices(parts["segments"]).to_numpy()
        starts = B.concat_ranges(offsets[part_idx] + start, count)
        doc_positions = B.concat_ranges(first, count)
        doc_ids = np.repeat(parts["doc_id"].to_numpy()[part_idx], count)

        order = build_suffix_array(data, self.window)
        ranks = np.empty(len(data), np.int32)
        ranks[order] = np.cumsum(
            build_lcp_array(data, order, self.window) < self.window
        )
        ranks = ranks[starts]
        is_duplicate = np.bincount(ranks)[ranks] > 1
        locations, _ = _windows_to_runs(
            doc_ids[is_duplicate], doc_positions[is_duplicate], np.False_
        )
        local_duplicates = B.build_list_array(locations, np.array([0, len(locations)]))
        yield pa.record_batch(
            {
                "owner": pa.nulls(1, pa.int64()),
                "places": local_duplicates,
                "data": [b""],
                "order": [b""],
            }
        )

        # A minimizer also occurs in other shards if its window count in this shard is below the corpus total.
        _, fingerprint_idx = np.unique(fingerprint, return_inverse=True)
        is_cross_shard = np.repeat(
            np.bincount(fingerprint_idx, count)[fingerprint_idx] < total, count
        )
        first_occurrence = np.full(len(data) + 1, len(ranks))
        np.minimum.at(first_occurrence, ranks, np.arange(len(ranks)))
        to_shuffle = np.flatnonzero(
            is_cross_shard & (first_occurrence[ranks] == np.arange(len(ranks)))
        )
        if len(to_shuffle):
            keys = np.repeat(fingerprint, count)[to_shuffle].view(np.uint64)
            is_hot = np.repeat(total > HOT_WINDOWS, count)[to_shuffle]
            keys[is_hot] = self._content_hashes(data, starts[to_shuffle[is_hot]])
            owners = (B.splitmix64(keys) % self.owners).astype(np.int64)
            by_owner = np.argsort(owners, kind="stable")
            to_shuffle = to_shuffle[by_owner]
            yield self._sorted_runs(
                data,
                owners[by_owner],
                starts[to_shuffle],
                ranks[to_shuffle],
                doc_ids[to_shuffle],
                doc_positions[to_shuffle],
            )

    def _content_hashes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        step = 8 if self.window >= 8 else 1
        hashes = np.zeros(len(starts), np.uint64)
        values = sliding_byte_view(data, f"<u{step}")
        for offset in (*range(0, self.window - step, step), self.window - step):
            hashes = B.splitmix64(hashes + values[starts + offset])
        return hashes

    def _sorted_runs(
        self,
        data: np.ndarray,
        owners: np.ndarray,
        starts: np.ndarray,
        ranks: np.ndarray,
        *where: np.ndarray,
    ) -> pa.RecordBatch:
        """Build one shuffle block per owner with the locations, bytes and suffix order of its windows."""
        is_new_owner = B.run_start_mask(owners)
        locations, run_starts = _windows_to_runs(
            *where, is_new_owner | B.run_start_mask(starts - np.arange(len(starts)))
        )
        lengths = np.diff(run_starts, append=len(starts)) + self.window - 1
        window_offsets = np.append(np.flatnonzero(is_new_owner), len(starts))
        location_offsets = np.searchsorted(run_starts, window_offsets)
        order = np.argsort(owners << 32 | ranks) - np.repeat(
            window_offsets[:-1], np.diff(window_offsets)
        )
        text = data[B.concat_ranges(starts[run_starts], lengths)]
        text_offsets = B.lengths_to_offsets(lengths)[location_offsets]
        return pa.record_batch(
            {
                "owner": owners[is_new_owner],
                "places": B.build_list_array(locations, location_offsets),
                "data": B.build_string_array(text, text_offsets, pa.binary()),
                "order": B.build_string_array(
                    order.astype("<u4").view(np.uint8), 4 * window_offsets, pa.binary()
                ),
            }
        )

    def merge(self, shuffle_blocks: pa.Table) -> pa.Table:
        locations = pc.list_flatten(shuffle_blocks["places"]).combine_chunks()
        data, _ = B.flatten_text_bytes(shuffle_blocks["data"].combine_chunks())
        if len(data):
            doc_id, first, count = (field.to_numpy() for field in locations.flatten())
            order, offsets = B.flatten_text_bytes(
                shuffle_blocks["order"].combine_chunks()
            )
            windows = order.view("<u4") + np.repeat(
                offsets[:-1] // 4, np.diff(offsets) // 4
            )
            starts = B.concat_ranges(
                B.lengths_to_offsets(count + self.window - 1)[:-1], count
            )
            is_duplicate = np.zeros(len(windows), bool)
            is_duplicate[windows] = mark_cross_run_duplicates(
                data, np.split(starts[windows], offsets[1:-1] // 4), self.window
            )
            locations, _ = _windows_to_runs(
                np.repeat(doc_id, count)[is_duplicate],
                B.concat_ranges(first, count)[is_duplicate],
                np.False_,
            )
        return pa.Table.from_struct_array(locations)


def _extract_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes covered by each document's candidate segments, in parts of bounded size."""
    for docs in B.rebatch_by_text_size(batches):
        data, offsets = B.flatten_text_bytes(docs["text"])
        row = pc.list_parent_indices(docs["segments"]).to_numpy()
        first, count, fingerprint, total = (
            field.to_numpy() for field in docs["segments"].flatten().flatten()
        )
        in_bounds = first + count + window - 1 <= np.diff(offsets)[row]
        row, first, count, fingerprint, total = (
            values[in_bounds] for values in (row, first, count, fingerprint, total)
        )
        is_new_part = B.run_start_mask(row) | B.run_start_mask(first // _PART_BYTES)
        indices, start = minimizers.locate_passages(
            offsets[row] + first, count, is_new_part, window
        )
        part_starts = np.flatnonzero(is_new_part)
        fields = [
            fingerprint,
            first,
            count,
            total,
            (start - start[part_starts][np.cumsum(is_new_part) - 1]).astype(np.int32),
        ]
        segments = pa.StructArray.from_arrays(
            fields, ["fingerprint", "first", "count", "total", "start"]
        )
        yield pa.record_batch(
            {
                "home": np.minimum.reduceat(fingerprint, part_starts),
                "doc_id": docs["doc_id"].to_numpy()[row[part_starts]],
                "segments": B.build_list_array(
                    segments, np.append(part_starts, len(row))
                ),
                "data": B.build_string_array(
                    data[indices],
                    np.append(start[part_starts], len(indices)),
                    pa.binary(),
                ),
            }
        )


@self_cleaning
def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return (doc_id, segments) for non-unique minimizers. ``total`` is a minimizer's corpus-wide window count."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    expected_segments = 2 * total_bytes / (window - minimizers.ngram_length(window) + 2)
    duplicates = materialize(
        find_duplicate_fingerprints(
            texts,
            partial(_fingerprint_segments, window),
            _SEGMENT_COLUMN_TYPES,
            expected_segments,
        )
    )
    totals = Lookup(
        duplicates.groupBy("fingerprint").agg(F.sum("count").alias("total")),
        "fingerprint",
    )
    segments = sort_array(collect_set(struct("first", "count", "fingerprint", "total")))
    return (
        totals.join(duplicates, skewed=True)
        .groupBy("doc_id")
        .agg(segments.alias("segments"))
    )


@self_cleaning
def repeated_spans(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return (doc_id, spans) for documents containing a substring of ``min_bytes`` bytes that also occurs elsewhere.

    ``spans`` are the maximal UTF-8 byte ranges covered by such substrings, as (start, end) with the end exclusive.
    The other occurrence may be in the same document and may overlap; substrings never cross document boundaries.
    Rows with a null id are ignored. Rows that share an id are assumed to be copies, and so count as duplicates.
    """
    if not 1 <= min_bytes <= _PART_BYTES:
        raise ValueError(
            f"The length of a repeat must be from 1 to {_PART_BYTES} bytes."
        )
    texts = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    window_count = aggregate(
        "segments.count", lit(0).cast("long"), lambda total, count: total + count
    )
    candidates = Lookup(
        _find_candidate_segments(texts, min_bytes),
        "doc_id",
        windows=F.sum(window_count),
    )
    candidate_docs = candidates.join(
        Lookup(candidates.rows.select("doc_id"), "doc_id").join(texts, "left_semi")
    )
    parts = candidate_docs.mapInArrow(
        partial(_extract_passages, min_bytes), _PART_SCHEMA
    )

    finder = _RepeatFinder(
        min_bytes, math.ceil((candidates.metrics["windows"] or 1) / MERGE_WINDOWS)
    )
    # Sort by a total order so that a retried task produces the same shards.
    shards = parts.hint("rebalance", "home").sortWithinPartitions(
        "home", "doc_id", col("segments")[0]["first"]
    )
    shuffle_blocks = shards.mapInArrow(finder.search_shards, _SHUFFLE_BLOCK_SCHEMA)
    # Shard-local duplicates pass through the merge unchanged, under a negative key that cannot collide with an owner.
    passthrough_key = xxhash64(get("places", 0)).bitwiseOR(-(1 << 63))
    by_owner = shuffle_blocks.withColumn(
        "owner", coalesce("owner", passthrough_key)
    ).groupBy("owner")
    locations = by_owner.applyInArrow(
        lambda blocks: finder.merge(blocks), "doc_id long, first long, count long"
    )
    span = struct(
        col("first").alias("start"),
        (col("first") + col("count") + min_bytes - 1).alias("end"),
    )
    by_document = locations.groupBy("doc_id").agg(
        sort_array(collect_set(span)).alias("spans")
    )
    return by_document.mapInArrow(
        _merge_spans, "doc_id long, spans array<struct<start: long, end: long>>"
    )


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge adjacent or overlapping spans within each document. The spans must be sorted."""
    for batch in batches:
        row = pc.list_parent_indices(batch["spans"]).to_numpy()
        start, end = (field.to_numpy() for field in batch["spans"].flatten().flatten())
        running_max_end = np.maximum.accumulate(row << 32 | end)
        run_starts = np.flatnonzero(
            np.append(True, (row << 32 | start)[1:] > running_max_end[:-1])
        )
        spans = pa.StructArray.from_arrays(
            [start[run_starts], np.maximum.reduceat(end, run_starts)], ["start", "end"]
        )
        yield batch.set_column(
            1,
            "spans",
            B.build_list_array(
                spans, np.searchsorted(row[run_starts], np.arange(len(batch) + 1))
            ),
        )


def remove_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove the :func:`repeated_spans` from every row and return (doc_id, n_bytes, spans, kept).

    All occurrences are removed, including the first. ``kept`` holds the remaining bytes as binary, because a span
    may end inside a multi-byte character.
    """
    data = coalesce(col("text").cast("binary"), lit(b""))
    with_spans = Lookup(repeated_spans(docs, min_bytes), "doc_id").join(
        docs.select("doc_id", data.alias("data")), "left"
    )
    with_spans = with_spans.withColumns(
        {"spans": coalesce("spans", array()), "n_bytes": length("data").cast("long")}
    )
    gaps = zip_with(
        array_prepend("spans.end", lit(0).cast("long")),
        array_append("spans.start", col("n_bytes")),
        lambda start, end: substring("data", start + 1, end - start),
    )
    remaining_bytes = array_join(gaps.cast("array<string>"), "").cast("binary")
    return with_spans.select(
        "doc_id", "n_bytes", "spans", remaining_bytes.alias("kept")
    )
