"""Train and apply a toxicity classifier using weak labels from voters (labelling functions).

1. Use any available labels to induce lexicons of toxic words and stems, in any language.
2. Apply all voters to every document, collecting only the count of each distinct vote pattern.
3. Fit a label model that maps each vote pattern to a toxicity probability.
4. Train a logistic regression on those soft labels, using hashed words and voter hits, to produce the scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log, zeroifnull

from citelake.llm import batches as B
from citelake.llm.toxicity.label_model import UNLABELLED, LabelModel, fit_label_model
from citelake.llm.toxicity.voters import (
    PATTERNS,
    SEED_LEXICONS,
    Voters,
    extract_terms,
    tokenize_words,
)
from citelake.llm.training import Adam, bounded_sample, sigmoid
from citelake.operators.joins import Lookup
from citelake.sources.scratch import Snapshot, scratch_scope

WORD_BUCKETS = 1 << 18

# Minimum log-likelihood ratio against the base rate, in nats, for adding a term to a lexicon.
_MIN_EVIDENCE = 10.0

# The prior assumes a text is clean and that every hit raises its toxicity score.
_PRIOR_BIAS = -4.0
_PRIOR_HIT_WEIGHT = 1.5


class _Features(NamedTuple):
    """Hit densities and distinct word hash buckets for each text."""

    densities: np.ndarray
    buckets: np.ndarray
    offsets: np.ndarray

    @property
    def word_value(self) -> np.ndarray:
        return 1 / np.sqrt(np.diff(self.offsets) + 10)

    def logits(self, hit_weights: np.ndarray, word_weights: np.ndarray) -> np.ndarray:
        return (
            self.densities @ hit_weights
            + B.segment_sums(word_weights[self.buckets], self.offsets) * self.word_value
        )


def _distinct_per_text(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, id) pairs as two arrays, sorted by text index."""
    pairs = np.sort(
        np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) << 32 | ids
    )
    pairs = pairs[B.run_start_mask(pairs)]
    return pairs >> 32, pairs.astype(np.int32)


def _hit_densities(hits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Return a bias column and log-scaled hits, normalized by sqrt(word count) so hits weigh less in long texts."""
    return np.column_stack(
        [np.ones(len(hits)), np.log1p(10 * hits / np.sqrt(word_counts[:, None] + 1))]
    )


def _extract_votes_and_features(
    voters: Voters, texts: pa.Array
) -> tuple[np.ndarray, _Features]:
    words = tokenize_words(texts)
    hits = voters.hits(texts, words)
    word_counts = np.diff(words.offsets)
    vocab_buckets = (B.hash_strings(words.vocabulary) % WORD_BUCKETS).astype(np.int32)
    text_ids, buckets = _distinct_per_text(vocab_buckets[words.ids], words.offsets)
    features = _Features(
        _hit_densities(hits, word_counts),
        buckets,
        np.searchsorted(text_ids, np.arange(len(texts) + 1)),
    )
    return voters.votes(hits, word_counts), features


@dataclass(frozen=True)
class ToxicityModel:
    """Linear toxicity classifier, with the voters and label model used to train it."""

    voters: Voters
    label_model: LabelModel
    hit_weights: np.ndarray
    word_weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability of a whole text. Null or empty text is scored as having no known words."""
        return B.make_text_udf(lambda: self._score, "double")(text)

    def _score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                _extract_votes_and_features(self.voters, texts)[1].logits(
                    self.hit_weights, self.word_weights
                )
            )
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's clean and toxic occurrence counts and its toxic document frequency, per batch.

    Each distinct word counts once per document, so a stem gains evidence faster if many toxic words share it.
    """
    for batch in B.rebatch_by_text_size(batches):
        words = tokenize_words(batch["text"])
        text_ids, word_ids = _distinct_per_text(words.ids, words.offsets)
        is_toxic = batch["label"].to_numpy()[text_ids] == 1
        for terms in extract_terms(words.vocabulary):
            encoded = terms.dictionary_encode(null_encoding="encode")
            term_ids = encoded.indices.to_numpy()[word_ids]
            num_terms = len(encoded.dictionary)
            yield pa.record_batch(
                {
                    "term": encoded.dictionary,
                    "clean": np.bincount(term_ids[~is_toxic], minlength=num_terms),
                    "toxic": np.bincount(term_ids[is_toxic], minlength=num_terms),
                    "documents": np.bincount(
                        np.unique(text_ids[is_toxic] << 32 | term_ids[is_toxic]).astype(
                            np.int32
                        ),
                        minlength=num_terms,
                    ),
                }
            )


def _induce_lexicons(labelled_docs: DataFrame) -> dict[str, list[str]]:
    """Build lexicons of high-precision, statistically significant terms that occur in multiple toxic texts.

    Duplicates add no evidence, so texts are deduplicated first. A text is toxic if any of its copies is.
    """
    deduplicated = Snapshot(
        labelled_docs.groupBy("text").agg(F.max("label").alias("label")),
        toxic=avg("label"),
    )
    base_rate = deduplicated.metrics["toxic"]
    if not base_rate or base_rate == 1:
        return {}
    counts = deduplicated.rows.mapInArrow(
        _count_terms, "term string, clean long, toxic long, documents long"
    ).dropna()
    totals = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
    toxic, clean = col("toxic"), col("clean")
    precision = toxic / (toxic + clean)
    evidence = toxic * log(precision / base_rate) + zeroifnull(
        clean * log((1 - precision) / (1 - base_rate))
    )
    selected = totals.filter(
        (col("documents") > 1)
        & (precision >= (3 + base_rate) / 4)
        & (evidence >= _MIN_EVIDENCE)
    )
    lexicons: dict[str, list[str]] = {}
    for row in sorted(selected.select("term", evidence.alias("evidence")).collect()):
        strength = "strong" if row.evidence >= 2 * _MIN_EVIDENCE else "weak"
        lexicons.setdefault(
            f"{strength} {'stems' if row.term.endswith('*') else 'words'}", []
        ).append(row.term)
    return lexicons


def _vote_patterns(voters: Voters, texts: pa.Array) -> pa.Array:
    words = tokenize_words(texts)
    votes = voters.votes(voters.hits(texts, words), np.diff(words.offsets))
    return B.build_string_array(
        votes.tobytes(), np.arange(len(texts) + 1) * votes.shape[1], pa.binary()
    )


def _fit_label_model_on_docs(voters: Voters, docs: DataFrame) -> LabelModel:
    pattern = B.make_text_udf(lambda: partial(_vote_patterns, voters), "binary")(
        "text"
    ).alias("votes")
    rows = sorted(
        docs.select(pattern, "label").groupBy("votes", "label").count().collect()
    )
    votes = np.frombuffer(b"".join(row.votes for row in rows), bool).reshape(
        len(rows), len(voters.names)
    )
    return fit_label_model(
        votes,
        np.array([row["count"] for row in rows]),
        np.array([row.label for row in rows]),
    )


def _fit_weights(
    voters: Voters, label_model: LabelModel, sample: DataFrame
) -> list[np.ndarray]:
    """Fit a logistic regression on posterior labels, with a Gaussian prior centred on the default weights."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in B.rebatch_by_text_size(batches):
            (votes, features), labels = (
                _extract_votes_and_features(voters, batch["text"]),
                batch["label"].to_numpy(),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "target": np.where(
                        labels == UNLABELLED, label_model.posterior(votes), labels
                    ),
                    "densities": list(features.densities),
                    "buckets": B.build_list_array(features.buckets, features.offsets),
                }
            )

    schema = "doc_id long, target double, densities array<double>, buckets array<int>"
    rows = sample.mapInArrow(featurize, schema).toArrow().sort_by("doc_id")
    prior = np.array(
        [_PRIOR_BIAS] + [_PRIOR_HIT_WEIGHT] * (len(voters.lexicons) + 1 + len(PATTERNS))
    )
    densities = B.flatten_list_array(rows["densities"])[0].reshape(
        len(rows), len(prior)
    )
    features = _Features(densities, *B.flatten_list_array(rows["buckets"]))
    targets = rows["target"].to_numpy()
    hit_weights = prior.copy()
    word_weights = np.zeros(WORD_BUCKETS)
    word_optimizer = Adam([word_weights])
    word_logits = 0.0
    # There are few hit weights, so they are cheap to refit between updates of the much larger word weight vector.
    inv_hessian_bound = np.linalg.inv(densities.T @ densities / 4 + np.eye(len(prior)))
    for learning_rate in np.linspace(0.05, 0, 16):
        for _ in range(100):
            error = sigmoid(densities @ hit_weights + word_logits) - targets
            hit_weights -= inv_hessian_bound @ (
                densities.T @ error + hit_weights - prior
            )
        word_gradients = np.repeat(
            error * features.word_value, np.diff(features.offsets)
        )
        word_optimizer.step(
            [
                np.bincount(features.buckets, word_gradients, WORD_BUCKETS)
                + word_weights
            ],
            learning_rate,
        )
        word_logits = features.logits(0 * prior, word_weights)
    return [hit_weights, word_weights.astype(np.float32)]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, Sequence[str]] = SEED_LEXICONS,
    labelled_rows: int = 20_000,
    sample_rows: int = 15_000,
) -> ToxicityModel:
    """Fit a toxicity model from the votes on all ``docs`` and optional (doc_id, toxic) ``labels``.

    At most ``labelled_rows`` labels are used; terms with enough evidence in them are added to ``lexicons``. The
    classifier is trained on at most ``sample_rows`` documents. Null labels are ignored, and a document with several
    labels is toxic if any is positive. With no labels or no documents, the model relies on the given lexicons.
    """
    if labels is None:
        labels = docs.sparkSession.createDataFrame([], "doc_id long, toxic int")
    with scratch_scope():
        texts = docs.select(col("doc_id").cast("long"), "text")
        doc_labels = labels.select(
            "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("label")
        ).dropna()
        doc_labels = (
            doc_labels.join(texts, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(F.max("label").alias("label"))
        )
        doc_labels = Lookup(
            bounded_sample(doc_labels, labelled_rows, "doc_id").rows, "doc_id"
        )
        voters = Voters({**lexicons, **_induce_lexicons(doc_labels.join(texts))})
        texts = doc_labels.join(texts, "left").fillna({"label": UNLABELLED})
        label_model = _fit_label_model_on_docs(voters, texts)
        sample = bounded_sample(texts, sample_rows, "doc_id", docs.count())
        return ToxicityModel(
            voters, label_model, *_fit_weights(voters, label_model, sample.rows)
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop documents with a toxicity score at or above ``threshold``."""
    return docs.filter(model.score("text") < threshold)
