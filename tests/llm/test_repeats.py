import os
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citelake.llm import queries
from citelake.llm.repeats import dedup
from citelake.llm.repeats.suffix_array import (
    build_lcp_array,
    mark_cross_run_duplicates,
    build_suffix_array,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    sha256,
    table,
    words,
)
from tests.support.compare import assert_same_rows

byte_fragments = st.sampled_from([b"\0", b"\0\0\0", b"a", b"abab", b" ", b"\xff"])
repetitive_bytes = st.lists(byte_fragments, min_size=1, max_size=120).map(b"".join)


def remove_repeats_brute_force(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(text[i : i + length])
        for _, text in texts
        for i in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                removal_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def generate_corpus(rng):
    shared_passage = " ".join(words(rng, 60, "aéb漢"))
    long_text = " ".join(words(rng, 30_000))
    at_threshold = "".join(rng.choices("xyz", k=200))
    below_threshold = "".join(rng.choices("xyz", k=199))
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 200,
        "b" * 201,
        "\0" * 300,
        "abc" * 30_000,
        long_text,
        long_text[60_000:140_000],
    ]
    texts += [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"1{below_threshold}2",
        f"3{below_threshold}4",
        long_text[5_000:5_150],
        long_text[5_150:5_300],
    ]
    texts += [
        " ".join(
            [
                *words(rng, rng.randint(0, 50)),
                shared_passage,
                *words(rng, rng.randint(0, 50)),
            ]
        )
        for _ in range(40)
    ]
    original = words(rng, 400)
    texts += [
        " ".join(apply_random_edits(rng, original, rng.randint(0, 15)))
        for _ in range(20)
    ]
    return list(enumerate(texts))


@settings(max_examples=200, deadline=None)
@given(repetitive_bytes, st.sampled_from([1, 4, 7, 20, 200]))
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[offset : offset + depth] for offset in suffix_array]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@settings(deadline=None)
@given(
    st.lists(
        st.sets(st.text("\0 a", min_size=3, max_size=3), min_size=1),
        min_size=1,
        max_size=9,
    )
)
def test_marks_duplicates_across_sorted_runs(string_sets):
    strings = [string for string_set in string_sets for string in sorted(string_set)]
    runs = np.split(
        3 * np.arange(len(strings)), np.cumsum(list(map(len, string_sets)))[:-1]
    )
    is_duplicate = mark_cross_run_duplicates(
        np.frombuffer("".join(strings).encode(), np.uint8), runs, 3
    )
    assert is_duplicate.tolist() == [strings.count(string) > 1 for string in strings]


@pytest.mark.parametrize("length", [200, 11])
def test_remove_repeats_matches_brute_force(spark, length):
    rows = generate_corpus(Random(length)) + [(500, " ".join(words(Random(0), 90)))] * 2
    result_df = dedup.remove_repeats(make_documents(spark, rows), length)
    assert sorted(map(tuple, result_df.collect())) == list(
        remove_repeats_brute_force(rows, length)
    )


def test_small_shards_and_hot_minimizers_do_not_affect_results(
    spark, monkeypatch, without_broadcasts
):
    for name, value in (
        ("SHARD_BYTES", 1000),
        ("MERGE_WINDOWS", 5000),
        ("HOT_WINDOWS", 500),
    ):
        monkeypatch.setattr(dedup, name, value)
    rows = generate_corpus(Random(1))
    assert sorted(
        map(tuple, dedup.remove_repeats(make_documents(spark, rows)).collect())
    ) == list(remove_repeats_brute_force(rows, 200))


def test_handles_empty_input_null_id_and_null_text(spark):
    assert dedup.remove_repeats(make_documents(spark, [])).count() == 0
    rows = (
        dedup.remove_repeats(make_documents(spark, [(None, "a" * 300), (1, None)]))
        .sort("doc_id")
        .collect()
    )
    assert rows == [(None, 300, [], b"a" * 300), (1, 0, [], b"")]


def test_query_matches_brute_force(spark, sample_dir):
    expected = remove_repeats_brute_force(
        [(row["doc_id"], row["text"]) for row in table(sample_dir, "documents")], 200
    )
    expected_summaries = [
        (doc_id, size, size - len(deduped_text), len(spans), sha256(deduped_text))
        for doc_id, size, spans, deduped_text in expected
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected_summaries)
