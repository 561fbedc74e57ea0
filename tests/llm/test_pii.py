"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import re
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citelake.llm import queries
from citelake.llm.pii import crf, detection
from citelake.llm.pii.examples import PII_KINDS, generate_synthetic_examples
from citelake.llm.pii.lstm import BiLstm
from citelake.llm.pii.patterns import PATTERN_KINDS, find_pattern_spans
from citelake.llm.pii.tagger import CONTEXT, WINDOW, train_tagger
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, sha256, table, words


def is_luhn_valid(digits):
    values = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 8 <= len(digits) <= 15),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def examples():
    return list(
        generate_synthetic_examples(
            ["We looked at it for a while, and then went home."], 13_000
        )
    )


@pytest.fixture(scope="module")
def tagger(examples):
    return train_tagger(examples[:12_000], PII_KINDS)


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.+- (é0٣", *"b.c @d.e 1.2 .255 .256 4111 4111111111111111 +1".split()]
        )
    )
)
def test_optimized_patterns_match_reference(parts):
    assert sorted(find_pattern_spans("".join(parts))) == sorted(
        find_reference_spans("".join(parts))
    )


def test_patterns_run_in_linear_time_on_adversarial_input():
    assert find_pattern_spans("a" * 10**6 + "@ " + "1" * 10**5 + " x@" * 10**5) == []
    assert find_pattern_spans("0" * 9000 + ".1.1.1") == [("ip", 0, 9006)]


def compute_path_score(scores, transitions, tags):
    return (
        scores[np.arange(len(tags)), tags].sum()
        + transitions[[0, *tags], [*tags, 0]].sum()
    )


def test_viterbi_matches_brute_force_and_respects_pruning_margins():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 6, 40)
    transitions = rng.normal(size=(3, 3))
    scores = 3 * rng.normal(size=(lengths.sum(), 3))
    expected = [
        max(
            product(range(3), repeat=len(sequence_scores)),
            key=lambda tags: compute_path_score(sequence_scores, transitions, tags),
        )
        for sequence_scores in np.split(scores, lengths.cumsum()[:-1])
    ]
    decoded_tags = crf.viterbi_decode(scores, lengths, transitions)
    assert decoded_tags.tolist() == np.concatenate(expected).tolist()
    is_prunable = (scores + crf.pruning_margins(transitions)).argmax(axis=1) == 0
    assert is_prunable.any() and not decoded_tags[is_prunable].any()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(4, 2, 3, 3, rng)
    transitions = rng.normal(size=(3, 3))
    network.embedding, network.gates, network.output, network.bias = (
        p.astype(float) for p in network.parameters
    )
    symbols = rng.integers(4, size=(4, 1))
    tags = rng.integers(3, size=(4, 1))

    def compute_loss():
        scores = network.scores(symbols)[:, :, 0]
        path_scores = [
            compute_path_score(scores, transitions, path)
            for path in product(range(3), repeat=4)
        ]
        return np.logaddexp.reduce(path_scores) - compute_path_score(
            scores, transitions, tags[:, 0]
        )

    scores, backward = network.differentiate(symbols)
    score_grads, transition_grads = crf.gradients(scores, transitions, tags)
    for param, gradient in zip(
        [*network.parameters, transitions], [*backward(score_grads), transition_grads]
    ):
        initial_loss = compute_loss()
        perturbation = 1e-7 * rng.normal(size=param.shape)
        param += perturbation
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_held_out_exact_span_precision_and_recall(tagger, examples):
    texts, expected = zip(*examples[12_000:])
    predicted = tagger.find(texts)
    true_positives = sum(len(set(a) & set(b)) for a, b in zip(predicted, expected))
    assert true_positives >= 0.93 * max(
        sum(map(len, predicted)), sum(map(len, expected))
    )


def test_spans_are_not_split_at_window_boundaries(tagger):
    filler = " ".join(words(Random(0), 400))
    email = "anna [at] mail [dot] org"
    offsets = range(WINDOW - 2 * CONTEXT - 30, WINDOW - 2 * CONTEXT + 5)
    texts = [f"{filler[:offset]}x {email} and {filler[:offset]}" for offset in offsets]
    predicted = tagger.find(texts)
    assert predicted == [
        [("email", offset + 2, offset + 2 + len(email))] for offset in offsets
    ]
    assert tagger.find(["", texts[0], filler * 3])[1] == predicted[0]


def test_redaction_preserves_rows_and_columns(spark, tagger):
    expected_redactions = {
        "😀 write to a.b@example.org or call +1 (555) 010-9999.": "😀 write to <EMAIL> or call <PHONE>.",
        "host 10.0.0.1, card 4111 1111 1111 1111": "host <IP>, card <CARD>",
        "to root@10.0.0.1 now": "to <EMAIL> now",
        "call me on (415) 555-0199 today": "call me on <PHONE> today",
        "plain words " * 50_000 + "x@y.zz": "plain words " * 50_000 + "<EMAIL>",
        **{
            text: text
            for text in [
                *EDGE_CASE_TEXTS,
                "Version 2.0 came on 2024-03-15 at noon and cost $12.50.",
            ]
        },
    }
    docs_df = make_documents(spark, [(None, text) for text in expected_redactions] * 2)
    redacted_df = detection.redact(docs_df, tagger)
    assert (
        redacted_df.columns == docs_df.columns
        and [row.text for row in redacted_df.collect()]
        == [*expected_redactions.values()] * 2
    )
    assert detection.redact(make_documents(spark, []), tagger).count() == 0


def test_query_reports_all_pattern_matches_and_no_spans_in_clean_text(
    spark, sample_dir
):
    rows_by_doc_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc in table(sample_dir, "documents"):
        row, spans = rows_by_doc_id.pop(doc["doc_id"]), find_reference_spans(
            doc["text"]
        )
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS)
        assert row[1:6] == (*counts, sha256(",".join(serialized_spans)))
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", doc["text"])
    assert not rows_by_doc_id
