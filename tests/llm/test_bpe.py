from itertools import product
from random import Random

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from citelake.llm import bpe, queries
from citelake.llm.vocabulary import SPLIT_PATTERN, encode_texts
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, sha256, table
from tests.support.compare import assert_same_rows

FRAGMENTS = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u3000"]
FRAGMENTS += ["'s", "'LL", "the", "a", "é", "漢", "😀", "7", "²", "!", "\0"]


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.Encoder(ranks)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=20)
)
def test_token_ids_match_tiktoken(encoder, tokenizer, texts):
    assert encoder(pa.array(texts)).to_pylist() == list(
        map(tokenizer.encode_ordinary, texts)
    )


def test_pretokenization_is_independent_of_adjacent_texts():
    def encode_as_lengths(pieces):
        return pa.array(
            [[len(piece)] for piece in pieces.to_pylist()], pa.list_(pa.int32())
        )

    for texts in product(
        ["", " ", "  ", "\n ", "a  ", "a\n\n", "'s", " b", "b '", "\xa0"], repeat=3
    ):
        expected = [
            list(map(len, regex.findall(SPLIT_PATTERN, text))) for text in texts
        ]
        assert encode_texts(pa.array(texts), encode_as_lengths).to_pylist() == expected


def test_character_classes_match_tiktoken(encoder, tokenizer):
    # An apostrophe starts a contraction after a letter or digit, but is grouped with a preceding symbol.
    texts = [
        f"{chr(code)}'s {chr(code)}7"
        for code in (*range(0xD800), *range(0xE000, 0x40000, 7))
    ]
    assert encoder(pa.array(texts)).to_pylist() == list(
        map(tokenizer.encode_ordinary, texts)
    )


def test_very_long_words_match_tiktoken(encoder, tokenizer):
    rng = Random(0)
    texts = [
        "a" * 300_001,
        " " * 999 + "x",
        "漢字" * 400,
        "".join(rng.choices("etaoin", k=20_000)),
        "12345" * 999,
    ]
    texts += [
        prefix + symbol * rng.randint(90, 700)
        for symbol in "-=._*/#"
        for prefix in ("", " ", "!")
    ]
    assert encoder(pa.array(texts)).to_pylist() == list(
        map(tokenizer.encode_ordinary, texts)
    )


def test_cache_eviction_does_not_change_token_ids(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 0)
    for text in ("the zxqvw unbelievablest", "unbelievablest zxqvw the"):
        assert encoder(pa.array([text])).to_pylist() == [
            tokenizer.encode_ordinary(text)
        ]


def test_decoder_rejects_unknown_ids(ranks):
    decoder = bpe.Decoder(ranks)
    assert decoder(pa.array([None, [], [64]])).to_pylist() == [b"", b"", b"a"]
    for ids in ([64, 10**6], [None, 64]):
        with pytest.raises(ValueError):
            decoder(pa.array([ids]))


@pytest.mark.parametrize(
    "texts",
    [[], [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "<|endoftext|>", "very long " * 300_000]],
)
def test_round_trip(spark, ranks, texts):
    actual = make_documents(spark, enumerate(texts)).select(
        "doc_id", bpe.decode(bpe.encode("text", ranks), ranks)
    )
    expected = [(doc_id, (text or "").encode()) for doc_id, text in enumerate(texts)]
    assert_same_rows(actual, expected)
    assert_same_rows(
        bpe.round_trip(make_documents(spark, enumerate(texts)), ranks).select(
            "doc_id", "decoded"
        ),
        expected,
    )


def test_query_digests_match_tiktoken(spark, sample_dir, tokenizer):
    encoded = (
        (row, tokenizer.encode_ordinary(row["text"]))
        for row in table(sample_dir, "documents")
    )
    expected = [
        (row["doc_id"], len(ids), sha256(" ".join(map(str, ids))), sha256(row["text"]))
        for row, ids in encoded
    ]
    assert_same_rows(queries.token_round_trip(spark, sample_dir), expected)
