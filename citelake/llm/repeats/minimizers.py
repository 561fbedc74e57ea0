"""Position-independent fingerprints of text windows, used as partition keys for the cross-shard merge.

A window's *minimizer* is the smallest hash among its fixed-length n-grams. Adjacent windows usually share a
minimizer; a run of such windows is a *segment*.
"""

from __future__ import annotations

import numpy as np

from citelake.llm.batches import concat_ranges, run_start_mask, splitmix64

# Windows fingerprinted per chunk, sized so that their hashes fit in the CPU cache.
_CHUNK_SIZE = 1 << 15

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_length(window: int) -> int:
    """Return the length of the hashed n-grams: the largest power of two up to half the window size."""
    return 1 << max(window // 2, 1).bit_length() - 1


def _ngram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashed_length = min(length, 8)
    hashes = splitmix64(
        np.ndarray(
            len(data) - hashed_length + 1, f"<u{hashed_length}", data, strides=(1,)
        )
        + _MULTIPLIER
    )
    while hashed_length < length:
        hashes = hashes[:-hashed_length] * _MULTIPLIER + hashes[hashed_length:]
        hashes ^= hashes >> 29
        hashed_length *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def compute_segments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return (minimizer, text index, first window, window count) per segment of the texts delimited by ``offsets``.

    A segment is split where its minimizer recurs. A window can therefore only be a duplicate if at least two
    segments share its minimizer.
    """
    ngram_size = ngram_length(window)
    width = window - ngram_size + 1
    starts = [np.zeros(0, np.int64)]
    fingerprints = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, len(data) - window + 1, _CHUNK_SIZE):
        hashes = _ngram_hashes(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window - 1], ngram_size
        )
        min_hashes = _sliding_minimum(hashes, width)
        is_run_start = run_start_mask(min_hashes)
        is_run_start[
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, (chunk_start, chunk_start + len(min_hashes))
                    )
                )
            ]
            - chunk_start
        ] = True
        split_points = np.flatnonzero(
            is_run_start | (hashes[width - 1 :] == min_hashes)
        )
        split_points = split_points[
            is_run_start[split_points] | np.roll(is_run_start[split_points], 1)
        ]
        starts.append(split_points + chunk_start)
        fingerprints.append(min_hashes[split_points])
    starts = np.concatenate(starts)
    fingerprints = np.concatenate(fingerprints)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    counts = np.minimum(
        np.diff(starts, append=len(data)), offsets[text_idx + 1] - window + 1 - starts
    )
    non_empty = counts > 0
    return (
        fingerprints[non_empty].view(np.int64),
        text_idx[non_empty],
        (starts - offsets[text_idx])[non_empty],
        counts[non_empty],
    )


def locate_passages(
    starts: np.ndarray, counts: np.ndarray, force_split: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the bytes covered by runs of windows, and each run's offset within those bytes.

    A run that is contiguous with the previous one shares the overlapping bytes, unless flagged in ``force_split``.
    """
    is_passage_start = force_split.copy()
    is_passage_start[1:] |= starts[1:] != (starts + counts)[:-1]
    lengths = counts + np.roll(is_passage_start, -1) * (window - 1)
    return concat_ranges(starts, lengths), np.cumsum(lengths) - lengths
