"""Pack tokenized documents into fixed-length training sequences and write them as binary matrices.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Only documents longer than a sequence are
split. Chunks are packed best-fit decreasing: longest first, each into the fullest sequence that still has room.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from citelake.llm import batches as B
from citelake.llm.vocabulary import encode_texts

SEQUENCE_SCHEMA = (
    "shard int, sequence long, n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<long>, doc_offsets array<long>"
)

_TEXT_BYTES_PER_BATCH = 6 << 20
_TOKENS_PER_BATCH = 1 << 20


class CapacityTree:
    """A segment tree over free capacities 0 to ``limit`` that finds the best-fit open bin in logarithmic time."""

    def __init__(self, limit: int) -> None:
        self._leaves = 1 << limit.bit_length()
        # Each node stores the largest free capacity of any bin in its subtree.
        self._largest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(limit + 1)]

    def put(self, bin_id: int, free_capacity: int) -> None:
        """Insert a bin with the given free capacity."""
        self._bins[free_capacity].append(bin_id)
        self._update(free_capacity)

    def take(self, min_capacity: int) -> tuple[int, int] | None:
        """Pop the best-fit bin with at least ``min_capacity`` free. Return (bin id, free capacity), or None."""
        if self._largest[1] < min_capacity:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < min_capacity)
        free_capacity = node - self._leaves
        bin_id = self._bins[free_capacity].pop()
        self._update(free_capacity)
        return bin_id, free_capacity

    def _update(self, free_capacity: int) -> None:
        node = self._leaves + free_capacity
        self._largest[node] = free_capacity if self._bins[free_capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's bin and offset within it. Lengths must be 1 to ``capacity``; ties keep their input order."""
    tree, num_bins = CapacityTree(capacity), 0
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for chunk, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_capacity = tree.take(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bins[chunk], offsets[chunk] = bin_id, capacity - free_capacity
        tree.put(bin_id, free_capacity - length)
    return bins, offsets


def _unsigned_dtype(max_value: int) -> np.dtype:
    return np.dtype("<u2" if max_value < 1 << 16 else "<u4")


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    return B.build_string_array(
        matrix.ravel().view(np.uint8),
        np.arange(len(matrix) + 1) * matrix[0].nbytes,
        pa.binary(),
    )


@dataclass(frozen=True)
class _Packer:
    ranks: dict[bytes, int]
    end_id: int
    length: int
    pool_tokens: int

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for pool in self._pools(batches):
            for columns in self._sequences(*map(np.concatenate, zip(*pool))):
                count = len(columns["n_tokens"])
                shard = np.full(count, TaskContext.get().partitionId(), np.int32)
                yield pa.record_batch(
                    {
                        "shard": shard,
                        "sequence": next_sequence_id + np.arange(count),
                        **columns,
                    }
                )
                next_sequence_id += count

    def _pools(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[list[tuple[np.ndarray, ...]]]:
        """Tokenize batches and buffer them into pools of about ``pool_tokens`` tokens.

        Each pool entry is (tokens, token count per document, doc ids, doc id null mask).
        """
        tokenizer = tiktoken.Encoding(
            "pieces", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )
        byte_lengths = np.bincount(
            list(self.ranks.values()), list(map(len, self.ranks))
        ).astype(np.int64)

        def encode_pieces(pieces: pa.Array) -> pa.Array:
            encoded = map(
                tokenizer.encode_ordinary, pieces.to_numpy(zero_copy_only=False)
            )
            ids = np.fromiter(
                chain.from_iterable(encoded), _unsigned_dtype(self.end_id)
            )
            return B.build_list_array(
                ids,
                np.searchsorted(
                    B.lengths_to_offsets(byte_lengths[ids]),
                    B.flatten_text_bytes(pieces)[1],
                ),
            )

        pool = []
        for docs in B.rebatch_by_text_size(
            batches, min(_TEXT_BYTES_PER_BATCH, self.pool_tokens)
        ):
            ids, offsets = B.flatten_list_array(
                encode_texts(docs["text"], encode_pieces)
            )
            counts = np.diff(offsets)
            tokens = np.insert(ids, offsets[1:][counts > 0], self.end_id)
            null_mask = docs["doc_id"].is_null().to_numpy(zero_copy_only=False)
            pool.append(
                (
                    tokens,
                    counts + (counts > 0),
                    docs["doc_id"].fill_null(0).to_numpy().copy(),
                    null_mask,
                )
            )
            if sum(len(tokens) for tokens, *_ in pool) >= self.pool_tokens:
                yield pool
                pool = []
        if pool:
            yield pool

    def _sequences(
        self,
        tokens: np.ndarray,
        counts: np.ndarray,
        doc_ids: np.ndarray,
        null_mask: np.ndarray,
    ) -> Iterator[dict[str, pa.Array]]:
        chunks_per_doc = -(-counts // self.length)
        doc_index = np.repeat(np.arange(len(counts)), chunks_per_doc)
        doc_offset = (
            B.concat_ranges(np.zeros_like(chunks_per_doc), chunks_per_doc) * self.length
        )
        lengths = np.minimum(counts[doc_index] - doc_offset, self.length)
        starts = B.lengths_to_offsets(counts)[doc_index] + doc_offset
        bins, offsets = best_fit_decreasing(lengths, self.length)
        order = np.lexsort((offsets, bins))
        bounds = B.lengths_to_offsets(np.bincount(bins))
        for bin_slice in B.slice_by_size(
            np.full(len(bounds) - 1, self.length), _TOKENS_PER_BATCH
        ):
            chunks = order[bounds[bin_slice.start] : bounds[bin_slice.stop]]
            row_offsets = (
                bounds[bin_slice.start : bin_slice.stop + 1] - bounds[bin_slice.start]
            )
            ids = np.full(
                (len(row_offsets) - 1, self.length), self.end_id, tokens.dtype
            )
            positions = np.zeros(ids.shape, _unsigned_dtype(self.length - 1))
            position_range = np.arange(self.length, dtype=positions.dtype)
            for row, offset, start, length in zip(
                bins[chunks] - bin_slice.start,
                offsets[chunks],
                starts[chunks],
                lengths[chunks],
            ):
                ids[row, offset : offset + length] = tokens[start : start + length]
                positions[row, offset : offset + length] = position_range[:length]
            ends = (offsets[chunks] + lengths[chunks]).astype(np.int32)
            yield {
                "n_tokens": ends[row_offsets[1:] - 1],
                "input_ids": _rows_to_binary(ids),
                "position_ids": _rows_to_binary(positions),
                "cu_seqlens": B.build_list_array(
                    np.insert(ends, row_offsets[:-1], 0),
                    row_offsets + np.arange(len(row_offsets)),
                ),
                "doc_ids": B.build_list_array(
                    pa.array(
                        doc_ids[doc_index[chunks]], mask=null_mask[doc_index[chunks]]
                    ),
                    row_offsets,
                ),
                "doc_offsets": B.build_list_array(doc_offset[chunks], row_offsets),
            }


def pack_documents(
    docs: DataFrame,
    ranks: dict[bytes, int],
    sequence_length: int = 2048,
    pool_tokens: int = 8_000_000,
) -> DataFrame:
    """Tokenize and pack documents into one row per sequence, without dropping tokens or shuffling.

    Each document ends with an end-of-document token (the largest vocabulary id plus one), which is also the padding
    token. Each partition of ``docs`` becomes a ``shard`` and is packed in pools of about ``pool_tokens`` tokens;
    repartition first to mix sources.

    - ``input_ids`` and ``position_ids`` hold ``sequence_length`` little-endian uint16 values, or uint32 if 16 bits are
      not enough. Positions restart at 0 for each segment and are 0 in the padding.
    - ``cu_seqlens`` holds the segment boundaries, from 0 to ``n_tokens``.
    - ``doc_ids`` and ``doc_offsets`` hold each segment's source document and starting token offset within it.

    Null and empty texts produce no segments. Duplicate rows are packed once per occurrence, and null ids stay null.
    """
    if sequence_length < 1 or pool_tokens < 1:
        raise ValueError("A sequence and a pool must hold at least one token.")
    packer = _Packer(ranks, max(ranks.values()) + 1, sequence_length, pool_tokens)
    packed_df = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        packer.pack, SEQUENCE_SCHEMA
    )
    return packed_df.withColumn("sequence_length", lit(sequence_length))


def write_packed(packed_df: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new directory at ``path``, one Parquet file per shard, and read them back."""
    # Rows are unique, so dictionary encoding would only waste memory.
    packed_df.write.options(
        **{"parquet.enable.dictionary": "false", "parquet.block.size": str(32 << 20)}
    ).parquet(path)
    return packed_df.sparkSession.read.schema(packed_df.schema).parquet(path)


def load_matrices(file: str) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Read the token id matrix, position matrix and per-row segment boundaries from one file, for a data loader."""
    table = pq.read_table(
        file, columns=["input_ids", "position_ids", "cu_seqlens", "sequence_length"]
    )
    if not len(table):
        return np.zeros((0, 0), "<u2"), np.zeros((0, 0), "<u2"), []
    num_elements = len(table) * table["sequence_length"][0].as_py()
    buffers = (
        B.flatten_text_bytes(column.cast(pa.large_binary()).combine_chunks())[0]
        for column in table.columns[:2]
    )
    ids, positions = (
        data.view(f"<u{len(data) // num_elements}").reshape(len(table), -1)
        for data in buffers
    )
    return ids, positions, list(table["cu_seqlens"].to_numpy())
