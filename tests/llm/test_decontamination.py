import re
from collections import defaultdict
from random import Random

import pytest

from citelake.llm import queries
from citelake.llm.decontamination import benchmark_overlap, drop_contaminated
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, sha256, table, words
from tests.support.compare import assert_same_rows, column


def split(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(docs, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = split(text)
        for start in range(max(len(tokens) - 12, bool(tokens))):
            ngram_index[tokens[start : start + 13]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in docs:
        tokens = split(text)
        hits = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in ngram_index:
                    hits.update(range(start, start + length))
                    matched_ids |= ngram_index[tokens[start : start + length]] - {None}
        yield doc_id, len(tokens), len(hits), sorted(map(str, matched_ids)), bool(
            hits
        ) and 20 * len(hits) >= len(tokens)


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("large", [False, True])
def test_overlap_matches_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("without_broadcasts")
    rng = Random(0)
    passages = [words(rng, count) for count in (1, 2, 3, 5, 7, 8, 12, 13, 14, 40)]
    passages += [
        ["la"] * 20,
        rng.choices("ab", k=30),
        ["École", "über", "漢字"],
        passages[-1],
    ]
    items = [
        *enumerate(map(" ".join, passages)),
        (20, None),
        (21, "?!"),
        (None, "without an id"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "école über 漢字",
        "ÉCOLE, über-漢字",
        "Without an ID",
        "la " * 20_000,
    ]
    for _ in range(150):
        passage = rng.choice(passages)
        excerpt = passage[rng.choice((0, 0, 1, 3)) : rng.choice((99, 99, -1, 13, 15))]
        texts.append(
            rng.choice(" \n_")
            .join(words(rng, rng.choice((0, 3, 200))) + excerpt * rng.randint(1, 2))
            .title()
        )
    docs = list(enumerate(texts))
    actual = benchmark_overlap(
        make_documents(spark, docs + docs[:12]),
        make_benchmark(spark, items + items[:2]),
    ).drop("spans")
    assert sorted(map(tuple, actual.collect())) == list(brute_force(docs, items))


def test_drops_documents_at_five_percent_overlap_and_merges_spans(spark):
    docs = make_documents(
        spark,
        [(1, "a b " + "x " * 38), (2, "a b " + "x " * 39), (None, "x a b a b x a b")],
    )
    items = make_benchmark(spark, [(7, "a b")])
    assert column(drop_contaminated(docs, items), "doc_id") == [2]
    assert benchmark_overlap(docs, items).where("doc_id IS NULL").first().spans == [
        (1, 5),
        (6, 8),
    ]


def test_empty_tables(spark):
    assert (
        benchmark_overlap(
            make_documents(spark, []), make_benchmark(spark, [(1, "a")])
        ).count()
        == 0
    )
    assert benchmark_overlap(
        make_documents(spark, [(1, "a")]), make_benchmark(spark, [])
    ).first() == (1, 1, 0, [], [], False)


def test_query_matches_brute_force_in_one_scan_without_python_udfs(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in table(sample_dir, "documents")]
    expected = brute_force(
        docs, [tuple(row.values()) for row in table(sample_dir, "benchmark")]
    )
    actual = queries.benchmark_contamination(spark, sample_dir)
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert (
        not re.search("Python|Arrow|Pandas", plan)
        and plan.count("regexp_extract_all") == 1
    )
    assert_same_rows(
        actual,
        [(*row[:3], len(row[3]), sha256(",".join(row[3])), row[4]) for row in expected],
    )
