"""Tests for toxicity classification. All abusive sentences are synthetic."""

import zlib
from random import Random

import numpy as np
import pytest

from citelake.llm import queries
from citelake.llm.toxicity.classifier import drop_toxic, fit_toxicity
from citelake.llm.toxicity.label_model import UNLABELLED, fit_label_model
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, table, words


def get_non_toxic_texts(spark, model, texts):
    return [
        row.text
        for row in drop_toxic(make_documents(spark, enumerate(texts)), model).collect()
    ]


def test_label_model_recovers_accuracies_and_downweights_correlated_votes():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(50_000) < 0.2
    vote_rates = np.where(
        is_toxic[:, None], [0.8, 0.7, 0.6, 0.7, 0.5], [0.02, 0.05, 0.03, 0.01, 0.15]
    )
    votes = (rng.random(vote_rates.shape) < vote_rates)[:, [0, 1, 2, 3, 4, 4, 4]]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(counts), UNLABELLED))

    assert model.prevalence == pytest.approx(0.2, abs=0.03)
    assert model.accuracies == pytest.approx(
        [is_toxic[vote_mask].mean() for vote_mask in votes.T], abs=0.06
    )
    assert model.correlations[4, 5] > 0.99 and abs(model.correlations[0, 1]) < 0.1
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1, 1], [1, 1, 1, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


@pytest.mark.parametrize("size", [0, 300])
def test_lexicons_detect_toxicity_without_labels(spark, size):
    rng = Random(0)
    insults = ["idiot", "stupid", "moron", "worthless", "scum", "shut up", "you loser"]
    texts = [
        " ".join(words(rng, 30) + rng.sample(insults, 3 * (n % 8 == 0)))
        for n in range(size)
    ]
    model = fit_toxicity(make_documents(spark, enumerate(texts)))
    clean_texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words(rng, 50_000)) + " Take out the trash.",
    ]
    assert (
        get_non_toxic_texts(
            spark, model, [*clean_texts, "You are a STUPID,worthless idiot!"]
        )
        == clean_texts
    )


def test_learns_out_of_lexicon_terms_from_labels(spark):
    rng = Random(1)
    rows = [
        (
            n,
            " ".join(
                words(rng, 30)
                + [f"grrk{suffix}" for suffix in words(rng, 2 * (n % 6 == 0))]
            ),
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 6 == 0)) for n in range(200)] + [
        (0, 0),
        (201, None),
        (None, 1),
        (9999, 1),
    ]
    docs_df = make_documents(spark, [*rows, *rows[:9], (None, None)])
    model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    clean_text = " ".join(words(rng, 30))
    assert get_non_toxic_texts(
        spark, model, [clean_text, f"{clean_text} Grrkzz, grrkyy"]
    ) == [clean_text]


def fit_model_on_rows(spark, rows):
    """Fit a toxicity model on (doc_id, text, toxic) rows."""
    labels_df = spark.createDataFrame(
        [(doc_id, toxic) for doc_id, _, toxic in rows], "doc_id long, toxic int"
    )
    return fit_toxicity(make_documents(spark, [row[:2] for row in rows]), labels_df)


def test_duplicates_of_long_toxic_document_do_not_change_learned_lexicons(spark):
    rng = Random(2)

    def generate_text(num_words, num_insults):
        return " ".join(
            words(rng, num_words)
            + [f"grrk{suffix}" for suffix in words(rng, num_insults)]
        )

    rows = [
        (n, generate_text(30, 2 * (n % 6 == 0)), int(n % 6 == 0)) for n in range(400)
    ]
    long_toxic_text = generate_text(5_000, 100)
    baseline_model = fit_model_on_rows(spark, [*rows, (400, long_toxic_text, 1)])
    model_with_duplicates = fit_model_on_rows(
        spark, [*rows, *((400 + n % 150, long_toxic_text, 1) for n in range(200))]
    )
    clean_text = generate_text(30, 0)
    assert get_non_toxic_texts(
        spark,
        model_with_duplicates,
        [clean_text, f"{clean_text} Grrkzz, grrkyy", long_toxic_text],
    ) == [clean_text]
    assert model_with_duplicates.voters.lexicons == baseline_model.voters.lexicons


def test_learns_all_terms_with_sufficient_support(spark):
    rng = Random(3)
    insults = [f"grrk{n}" for n in range(6_000)]
    rows = [
        (n, " ".join(words(rng, 30) + insults * (n < 8)), int(n < 8))
        for n in range(100)
    ]
    learned_terms = {
        term
        for terms in fit_model_on_rows(spark, rows).voters.lexicons.values()
        for term in terms
    }
    assert len(learned_terms.intersection(insults)) == len(insults)


def test_held_out_f1_score(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in table(sample_dir, "labels")}
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert len(rows) == len(table(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    prediction_label_pairs = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    y_pred, y_true = np.transpose(prediction_label_pairs)
    assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) >= 0.8
