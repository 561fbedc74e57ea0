"""Byte-level BPE vocabularies, and pre-tokenization of text into independently encoded pieces."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from citelake.llm import batches as B

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Matches English contractions; runs of letters, digits or symbols with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible leading bytes of a UTF-8 whitespace character.
_MAYBE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"

# One non-alphanumeric, non-whitespace placeholder per UTF-8 byte length.
_PLACEHOLDER_SYMBOLS = {2: "§", 3: "€", 4: "😀"}


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a rank file with one base64 token and its rank per line. The default file is in ``$TOKENIZER_DIR``.

    Only the driver needs the file; executors receive the ranks in the task closure.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY), "rb"
    ) as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(bytes.strip, lines))
        }
    if not all(bytes([value]) in ranks for value in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for every byte.")
    return ranks


def _find_safe_splits(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed, within the same text, by a byte that cannot start whitespace."""
    is_split = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_split[spaces[~_MAYBE_WHITESPACE[data[spaces + 1]]]] = True
    is_split[offsets - 1] = False
    return is_split


@cache
def _build_alphanumeric_filter() -> tiktoken.Encoding:
    """Build an encoding that emits only the bytes of characters tiktoken classifies as letters or digits."""
    byte_ranks = {bytes([value]): value for value in range(256)}
    return tiktoken.Encoding(
        "letters",
        pat_str=_LETTER_OR_DIGIT,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )


def _mask_unknown_letters(data: np.ndarray) -> np.ndarray:
    """Replace letters and digits that tiktoken does not recognize with symbols of the same UTF-8 length.

    ``regex`` uses a newer Unicode version and would otherwise split differently around these characters.
    """
    non_ascii = "".join(set(data[data > 127].tobytes().decode()))
    unknown_chars = set(regex.findall(_LETTER_OR_DIGIT, non_ascii)) - set(
        bytes(_build_alphanumeric_filter().encode_ordinary(non_ascii)).decode()
    )
    if not unknown_chars:
        return data
    replacements = {
        ord(char): _PLACEHOLDER_SYMBOLS[len(char.encode())] for char in unknown_chars
    }
    return np.frombuffer(
        data.tobytes().decode().translate(replacements).encode(), np.uint8
    )


def _gather_and_concat(
    lists: pa.Array, indices: pa.Array, offsets: np.ndarray
) -> pa.Array:
    gathered = lists.take(indices)
    return B.build_list_array(gathered.values, gathered.offsets.to_numpy()[offsets])


def encode_texts(
    texts: pa.Array, encode_pieces: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return the token ids of each text. ``encode_pieces`` receives each distinct piece once and returns its ids.

    A space followed by non-whitespace always starts a piece. Texts are split there first, so the split pattern
    only has to run on the distinct chunks.
    """
    data, text_offsets = B.flatten_text_bytes(texts)
    starts = _find_safe_splits(data, text_offsets)
    starts[text_offsets] = True
    starts = np.flatnonzero(starts)
    chunks = B.build_string_array(data, starts).dictionary_encode()

    # Only a text's first chunk could merge with the preceding one, so the rest are concatenated and matched together.
    data, chunk_offsets = B.flatten_text_bytes(chunks.dictionary)
    run_offsets = np.union1d(
        0, chunk_offsets[~_find_safe_splits(data, chunk_offsets)[chunk_offsets]]
    )
    runs = B.build_string_array(_mask_unknown_letters(data), run_offsets)
    matches = map(regex.compile(SPLIT_PATTERN).findall, runs.to_pylist())
    _, piece_offsets = B.flatten_text_bytes(
        pa.array(list(chain.from_iterable(matches)), pa.string())
    )
    pieces = B.build_string_array(data, piece_offsets).dictionary_encode()
    first_piece_indices = np.searchsorted(piece_offsets, chunk_offsets)
    chunk_token_ids = _gather_and_concat(
        encode_pieces(pieces.dictionary), pieces.indices, first_piece_indices
    )
    return _gather_and_concat(
        chunk_token_ids, chunks.indices, np.searchsorted(starts, text_offsets)
    )
