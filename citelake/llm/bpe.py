"""Byte-level BPE encoding and decoding, implemented in SQL on one in-memory DuckDB database per Spark task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from citelake.llm import batches as B
from citelake.llm.vocabulary import encode_texts

# Merging one pair at a time is quadratic in word length, so longer words are encoded in overlapping chunks.
LONG_WORD = 96
_OVERLAP = 32

# A task's cache of encoded words is reset once it exceeds this size.
_MEMO_BYTES = 16 << 20

_BYTES_PER_QUERY = 100_000
_TOKENS_PER_QUERY = 100_000

# Two adjacent tokens can merge if their concatenation is also a token. The merge takes that token's rank.
CREATE_MERGES_SQL = """
CREATE TABLE merges AS
SELECT head.id AS head, tail.id AS tail, cuts.id AS rank
FROM (SELECT id, hex, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) AS cuts
JOIN vocabulary AS head ON head.hex = cuts.hex[:cut]
JOIN vocabulary AS tail ON tail.hex = cuts.hex[cut + 1:]
"""

# Each row is a token spanning bytes [pos, stop) of its word, along with its predecessor. Each iteration merges every
# word's leftmost lowest-rank pair: the first token is extended, the second is dropped, and the next token's
# predecessor is updated. Candidates are bit-packed into one integer so that min() selects the pair: the rank, the
# pair's start (28 bits) and its length (12 bits).
MERGE_PAIRS_SQL = """
WITH RECURSIVE tokens(word, pos, stop, id, before_pos, before_id, done) AS (
    SELECT word, pos, pos + 1, id, pos - 1, before_id, false FROM word_bytes
  UNION ALL
    SELECT
        word,
        pos,
        CASE WHEN pos = pair_pos THEN pair_stop ELSE stop END,
        CASE WHEN pos = pair_pos THEN merged ELSE id END,
        CASE WHEN pos = pair_stop THEN pair_pos ELSE before_pos END,
        CASE WHEN pos = pair_stop THEN merged ELSE before_id END,
        merged IS NULL
    FROM tokens
    LEFT JOIN (
        SELECT
            word,
            min((rank::BIGINT << 40) + (before_pos::BIGINT << 12) + (stop - before_pos)) AS choice,
            (choice >> 40)::INTEGER AS merged,
            ((choice >> 12) & 268435455)::INTEGER AS pair_pos,
            pair_pos + (choice & 4095)::INTEGER AS pair_stop
        FROM tokens JOIN merges ON head = before_id AND tail = id
        WHERE NOT done
        GROUP BY word
    ) AS best USING (word)
    WHERE NOT done AND (merged IS NULL OR pos <= pair_pos OR pos >= pair_stop)
)
SELECT word, id FROM tokens WHERE done ORDER BY word, pos
"""

DECODE_TOKENS_SQL = """
SELECT sequence, unhex(string_agg(hex, '' ORDER BY pos)) AS data, count(*) - count(hex) AS unknown
FROM token_rows LEFT JOIN vocabulary USING (id)
GROUP BY sequence
"""


def _connect(ranks: dict[bytes, int]) -> duckdb.DuckDBPyConnection:
    # Each task has a single core and must not spill to its own temp directory.
    connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    tokens = {
        "id": pa.array(ranks.values(), pa.int32()),
        "hex": [token.hex() for token in ranks],
    }
    connection.from_arrow(pa.table(tokens)).create("vocabulary")
    return connection


class Encoder:
    """Per-task BPE encoder that caches the encoding of each distinct word."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._database = _connect(ranks)
        self._database.execute(CREATE_MERGES_SQL)
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        # Seed the cache with the vocabulary: a word that is already a token maps to it regardless of the merge rules.
        self._words = pa.array(ranks, pa.binary())
        self._ids = B.build_list_array(
            pa.array(ranks.values(), pa.int32()), np.arange(len(ranks) + 1)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        return encode_texts(texts, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._words, self._ids = (
                self._words[: len(self._lengths)],
                self._ids[: len(self._lengths)],
            )
        words = words.cast(pa.binary())
        input_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        cache_indices = cache_indices[:-1]
        is_long = pc.binary_length(words).to_numpy() > LONG_WORD
        for is_miss, encode_fn in (
            ((cache_indices < 0) & ~is_long, self._contract),
            ((cache_indices < 0) & is_long, self._contract_long),
        ):
            if is_miss.any():
                cache_indices[is_miss] = len(self._words) + np.arange(is_miss.sum())
                self._words = pa.concat_arrays([self._words, words.filter(is_miss)])
                self._ids = pa.concat_arrays(
                    [self._ids, encode_fn(words.filter(is_miss))]
                )
        return self._ids.take(cache_indices)

    def _contract(self, words: pa.Array) -> pa.Array:
        encoded = []
        for row_slice in B.slice_by_size(
            pc.binary_length(words).to_numpy() ** 2 // 16 + 4, _BYTES_PER_QUERY
        ):
            data, offsets = B.flatten_text_bytes(words[row_slice])
            word_idx = np.repeat(
                np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
            )
            pos = (np.arange(len(data)) - offsets[word_idx]).astype(np.int32)
            ids = self._byte_ids[data]
            rows = {
                "word": word_idx,
                "pos": pos,
                "id": ids,
                "before_id": np.where(pos, np.roll(ids, 1), np.int32(-1)),
            }
            tokens = (
                self._database.register("word_bytes", pa.table(rows))
                .execute(MERGE_PAIRS_SQL)
                .fetchnumpy()
            )
            encoded.append(
                B.build_list_array(
                    tokens["id"],
                    np.searchsorted(tokens["word"], np.arange(len(offsets))),
                )
            )
        return pa.concat_arrays(encoded)

    def _contract_long(self, words: pa.Array) -> pa.Array:
        words = words.to_pylist()
        known = self._stretches(
            word[start : start + LONG_WORD]
            for word in words
            for start in self._grid(word)
        )
        return pa.array(
            [self._splice(word, known) for word in words], pa.list_(pa.int32())
        )

    def _stretches(self, chunks: Iterable[bytes]) -> dict[bytes, list[int]]:
        unique_chunks = list(dict.fromkeys(chunks))
        return dict(
            zip(
                unique_chunks,
                self._contract(pa.array(unique_chunks, pa.binary())).to_pylist(),
            )
        )

    @staticmethod
    def _grid(word: bytes) -> range:
        return range(0, len(word) - _OVERLAP, LONG_WORD - _OVERLAP)

    def _splice(self, word: bytes, known: dict[bytes, list[int]]) -> list[int]:
        """Splice the encodings of overlapping chunks at a token that both have at the same byte offset.

        The result is exact: a token sequence is a word's encoding if and only if each adjacent pair is the encoding
        of its own bytes. If there is no shared token, the chunk is re-encoded from the start of an earlier token.
        """
        tokens: list[tuple[int, int]] = []
        for start in self._grid(word):
            stop, lookback = start + LONG_WORD, 1
            while True:
                chunk = word[start:stop]
                if chunk not in known:
                    known.update(self._stretches([chunk]))
                chunk_tokens = list(
                    zip(
                        accumulate(map(self._lengths.get, known[chunk]), initial=start),
                        known[chunk],
                    )
                )
                search_start = max(len(tokens) - lookback - _OVERLAP, 0)
                if anchor := (
                    chunk_tokens[0]
                    if start == 0
                    else min(
                        set(chunk_tokens).intersection(tokens[search_start:]),
                        default=None,
                    )
                ):
                    tokens[tokens.index(anchor, search_start) if start else 0 :] = (
                        chunk_tokens[chunk_tokens.index(anchor) :]
                    )
                    break
                lookback *= 2
                start = tokens[max(len(tokens) - lookback, 0)][0]
        return [token for _, token in tokens]


class Decoder:
    """Per-task BPE decoder that converts lists of token ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._database = _connect(ranks)

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                self._decode(id_lists[row_slice])
                for row_slice in B.slice_by_size(lengths, _TOKENS_PER_QUERY)
            ]
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        sequence_ids = np.arange(len(id_lists), dtype=np.int32)
        rows = {
            "sequence": np.repeat(sequence_ids, lengths),
            "pos": np.arange(len(ids), dtype=np.int32),
            "id": ids,
        }
        decoded = (
            self._database.register("token_rows", pa.table(rows))
            .sql(DECODE_TOKENS_SQL)
            .to_arrow_table()
        )
        if pc.sum(decoded["unknown"]).as_py():
            raise ValueError("Some token ids are not in the vocabulary.")
        row_indices = pc.index_in(sequence_ids, decoded["sequence"].combine_chunks())
        return decoded["data"].combine_chunks().take(row_indices).fill_null(b"")


def encode(text: Column | str, ranks: dict[bytes, int]) -> Column:
    """Encode text as token ids, without special tokens. Null or empty text gives an empty array."""
    return B.make_text_udf(lambda: Encoder(ranks), "array<int>")(text)


def decode(ids: Column | str, ranks: dict[bytes, int]) -> Column:
    """Decode token ids to bytes. A null or empty list gives empty bytes; an unknown or null id raises an error."""

    def decode_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Decoder(ranks), columns)

    return arrow_udf(decode_batches, "binary")(ids)


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add each text's ``token_ids`` and their ``decoded`` bytes to ``docs``, replacing any columns with those names.

    Equivalent to :func:`encode` followed by :func:`decode`, but uses one worker per task instead of two.
    """

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(ranks), Decoder(ranks)
        for batch in batches:
            for row_slice in B.slice_by_size(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(),
                B.SLICE_BYTES // 2,
            ):
                ids = encoder(batch[row_slice]["text"].fill_null(""))
                yield batch[row_slice].append_column("token_ids", ids).append_column(
                    "decoded", decoder(ids)
                )
                B.release_memory()
        del encoder, decoder
        B.release_memory()

    docs = docs.drop("token_ids", "decoded")
    return docs.mapInArrow(
        encode_and_decode,
        f"{docs.schema.toDDL()}, token_ids array<int>, decoded binary",
    )
