"""Per-shard suffix and LCP arrays, and duplicate detection across sorted runs from multiple shards."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import numpy as np

from citelake.llm.batches import lengths_to_offsets, run_start_mask

# A suffix's rank, its successor's rank and its position are packed into one 64-bit sort key.
_INDEX_BITS = 21
MAX_BYTES = (1 << _INDEX_BITS) - 1

_INITIAL_DEPTH = 5
_LANE_SIZE = 64


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a sliding view with one ``dtype`` value at each byte offset where a complete value fits."""
    return np.ndarray(
        max(len(data) - np.dtype(dtype).itemsize + 1, 0), dtype, data, strides=(1,)
    )


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes.

    Uses prefix doubling (Larsson and Sadakane, "Faster Suffix Sorting", 2007): tied suffixes are sorted by the
    rank of the suffix that follows their sorted prefix. Suffixes with a unique rank are skipped in later passes.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"A shard may hold {MAX_BYTES} bytes at most.")
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + max(depth, _INITIAL_DEPTH), np.int32)
    slots = starts = np.arange(size)
    keys = (
        sliding_byte_view(np.pad(data, (0, 7)), ">u8") >> 8 * (8 - _INITIAL_DEPTH)
    ).view(np.int64)
    sorted_depth = _INITIAL_DEPTH
    while True:
        # Break ties by putting the shorter suffix first.
        packed = keys << _INDEX_BITS | MAX_BYTES - starts
        packed.sort()
        suffix_array[slots] = starts = ~packed & MAX_BYTES
        is_group_start = run_start_mask(packed >> _INDEX_BITS)
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        if sorted_depth >= depth or not is_tied.any():
            return suffix_array
        rank[starts] = group_ranks = np.maximum.accumulate(is_group_start * slots) + 1
        step = min(sorted_depth, depth - sorted_depth)
        slots, starts = slots[is_tied], starts[is_tied]
        keys = group_ranks[is_tied] << _INDEX_BITS | rank[starts + step]
        sorted_depth += step


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, capped at ``depth`` bytes.

    Kasai's algorithm visits suffixes in text order, where the LCP drops by at most one per position. The text is
    split into lanes that advance together, so each step is a single vectorized operation.
    """
    size = len(data)
    uint64_view = sliding_byte_view(np.pad(data, (0, depth + _LANE_SIZE + 16)), "<u8")
    predecessors = np.full(size + _LANE_SIZE, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lengths = np.empty(size + _LANE_SIZE, np.int32)
    pos = np.arange(0, size, _LANE_SIZE)
    lcp = pred_pos = np.zeros(len(pos), np.int64)
    for _ in range(_LANE_SIZE):
        # Order is arbitrary beyond depth, so a full match is reusable only if the predecessor also advances by one.
        can_reuse = (lcp < depth) | (predecessors[pos] == pred_pos + 1)
        pred_pos = predecessors[pos]
        limit = np.clip(size - np.maximum(pos, pred_pos), 0, depth)
        lcp = np.maximum(lcp - 1, 0) * can_reuse
        lanes = np.flatnonzero(lcp < limit)
        while len(lanes):
            diff_bits = (
                uint64_view[pos[lanes] + lcp[lanes]]
                ^ uint64_view[pred_pos[lanes] + lcp[lanes]]
            )
            lcp[lanes] += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            lanes = lanes[(diff_bits == 0) & (lcp[lanes] < limit[lanes])]
        lengths[pos] = lcp = np.minimum(lcp, limit)
        pos = pos + 1
    return lengths[suffix_array]


def mark_cross_run_duplicates(
    data: np.ndarray, runs: Sequence[np.ndarray], length: int
) -> np.ndarray:
    """Return a mask over the concatenated runs, marking entries whose string also occurs in another run.

    Each run holds offsets into ``data`` of distinct ``length``-byte strings, in ascending string order. Runs are
    merged pairwise by binary-searching the longer run for each entry of the shorter; exact matches are duplicates.
    """
    strings = sliding_byte_view(data, f"S{length}")
    starts = np.concatenate(runs)
    is_duplicate = np.zeros(len(starts), bool)
    queue = deque(
        filter(
            len,
            np.split(
                np.arange(len(starts)), lengths_to_offsets(list(map(len, runs)))[1:-1]
            ),
        )
    )
    while len(queue) > 1:
        short_run, long_run = sorted((queue.popleft(), queue.popleft()), key=len)
        sorted_strings = strings[starts[long_run]]
        queries = strings[starts[short_run]]
        insertion_points = np.searchsorted(sorted_strings, queries)
        candidates = np.minimum(insertion_points, len(long_run) - 1)
        is_match = sorted_strings[candidates] == queries
        is_duplicate[short_run[is_match]] = is_duplicate[
            long_run[candidates[is_match]]
        ] = True
        queue.append(
            np.insert(long_run, insertion_points[~is_match], short_run[~is_match])
        )
    return is_duplicate
