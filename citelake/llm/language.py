"""Language identification using a linear softmax classifier over averaged embeddings of hashed character n-grams.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). A fifth of the labelled sample is
held out to calibrate scores as probabilities by temperature scaling, and to choose the rejection threshold.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, pmod, xxhash64

from citelake.llm import batches as B
from citelake.llm.training import bounded_sample, uniform_hash, softmax
from citelake.operators.joins import Lookup
from citelake.sources.scratch import scratch_scope

UNDETERMINED = "und"

NUM_BUCKETS = 1 << 17
EMBEDDING_DIM = 16
NGRAM_LENGTHS = (1, 2, 3, 4)

# Number of subwords per training example, sampled from across the whole text.
_SUBWORDS_PER_EXAMPLE = 256
_TRAINING_STEPS = 3000
_BATCH_SIZE = 16
_ROWS_PER_CHUNK = 1 << 16
_GRID = 1 << 16


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word's character n-grams, and the per-word offsets into them.

    Non-letter characters act as word boundaries and may only appear at the start or end of an n-gram.
    """
    lowercased = pc.utf8_lower(words)
    text = " ".join(
        ["", *lowercased.to_numpy(zero_copy_only=False), " " * max(NGRAM_LENGTHS)]
    ).encode("utf-32-le")
    is_letter = np.strings.isalpha(np.frombuffer(text, "<U1"))
    code_points = np.frombuffer(text, "<u4") * is_letter
    word_offsets = B.lengths_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1)
    size = word_offsets[-1]
    hashes = np.zeros(size, np.uint64)
    within_word = np.ones(size, bool)
    buckets = []
    valid = []
    for shift in range(max(NGRAM_LENGTHS)):
        hashes = (
            hashes + code_points[shift : shift + size] + np.uint64(1)
        ) * np.uint64(0x9E3779B97F4A7C15)
        if shift > 1:
            within_word = within_word & is_letter[shift - 1 : shift - 1 + size]
        if shift + 1 in NGRAM_LENGTHS:
            buckets.append(((hashes >> 40) % NUM_BUCKETS).astype(np.int32))
            valid.append(
                within_word
                if shift > 1
                else is_letter[:size] | is_letter[shift : shift + size]
            )
    valid = np.stack(valid, axis=1)
    return (
        np.stack(buckets, axis=1)[valid],
        B.lengths_to_offsets(valid.sum(axis=1))[word_offsets],
    )


def _row_sums(
    table: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum ``table[indices]`` between consecutive offsets, in chunks to avoid materializing all rows at once."""
    sums = np.zeros((len(offsets) - 1, table.shape[1]), table.dtype)
    for start in range(0, len(indices), _ROWS_PER_CHUNK):
        chunk = table.take(indices[start : start + _ROWS_PER_CHUNK], axis=0)
        low = np.searchsorted(offsets, start, "right") - 1
        high = np.searchsorted(offsets, start + len(chunk))
        sums[low:high] += B.segment_sums(
            chunk, np.clip(offsets[low : high + 1] - start, 0, len(chunk))
        )
    return sums


def _logits(table: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Average the rows of ``table`` over each text's subwords. Texts without letters get NaN."""
    words = B.split_words(texts)
    buckets, offsets = _hash_subwords(words.vocabulary)
    counts = B.segment_sums(np.diff(offsets)[words.ids], words.offsets)
    # Quantize to fixed point so that sums are exact and a text's score does not depend on the rest of the batch.
    table = np.rint(table * _GRID, dtype=float) / _GRID
    sums = _row_sums(_row_sums(table, buckets, offsets), words.ids, words.offsets)
    return sums / np.where(counts, counts, np.nan)[:, None]


def _sample_subwords(texts: pa.Array) -> pa.Array:
    words = B.split_words(texts)
    buckets, offsets = _hash_subwords(words.vocabulary)
    subword_offsets = B.lengths_to_offsets(np.diff(offsets)[words.ids])
    starts = subword_offsets[words.offsets[:-1]]
    counts = np.diff(subword_offsets[words.offsets])
    relative_positions = np.random.default_rng(0).random(_SUBWORDS_PER_EXAMPLE)
    positions = (
        starts[counts > 0, None]
        + (relative_positions * counts[counts > 0, None]).astype(np.int64)
    ).ravel()
    word_indices = np.searchsorted(subword_offsets, positions, "right") - 1
    sampled_buckets = buckets[
        offsets[words.ids[word_indices]] + positions - subword_offsets[word_indices]
    ]
    return B.build_list_array(
        sampled_buckets, B.lengths_to_offsets((counts > 0) * _SUBWORDS_PER_EXAMPLE)
    )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with subword embeddings, per-language softmax weights and calibration parameters."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.5

    def identify(self, text: Column | str) -> Column:
        """Predict the most likely language of the whole text as a (lang, score, rejected) struct.

        ``rejected`` flags low-confidence predictions. Null texts and texts without letters get ``und`` with score 0,
        as does every text if the model had no training data.
        """
        # Averaging commutes with the linear layer, so tasks only need one precomputed logit per bucket and language.
        table = (self.embeddings @ self.weights / self.temperature).astype(np.float32)
        predict = partial(_predict, table, self.languages, self.reject_below)
        return B.make_text_udf(
            lambda: predict, "struct<lang: string, score: double, rejected: boolean>"
        )(text)


def _predict(
    table: np.ndarray, languages: tuple[str, ...], reject_below: float, texts: pa.Array
) -> pa.Array:
    probs = np.zeros((len(texts), len(languages) + 1))
    if languages:
        probs[:, 1:] = np.nan_to_num(softmax(_logits(table, texts)))
    predicted = probs.argmax(axis=1)
    score = probs.max(axis=1)
    fields = [
        pa.array([UNDETERMINED, *languages]).take(predicted),
        score,
        (predicted == 0) | (score < reject_below),
    ]
    return pa.StructArray.from_arrays(fields, ["lang", "score", "rejected"])


def _train_sgd(
    examples: np.ndarray, labels: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with SGD. Many steps sample only a few subwords to simulate short texts."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((NUM_BUCKETS, EMBEDDING_DIM), np.float32)
    weights = rng.normal(0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, num_classes)).astype(
        np.float32
    )
    num_steps = (
        max(_TRAINING_STEPS, 4 * len(labels) // _BATCH_SIZE) if num_classes else 0
    )
    for step in range(num_steps):
        rows = rng.integers(len(labels), size=_BATCH_SIZE)
        num_subwords = 16 << step % 3
        lr = 1 - step / num_steps
        subwords = examples[
            rows[:, None], rng.integers(_SUBWORDS_PER_EXAMPLE, size=num_subwords)
        ]
        hidden = embeddings[subwords].mean(axis=1)
        error = softmax(hidden @ weights)
        error[np.arange(_BATCH_SIZE), labels[rows]] -= 1
        flat_indices = (
            subwords[:, :, None] * EMBEDDING_DIM + np.arange(EMBEDDING_DIM)
        ).ravel()
        np.subtract.at(
            embeddings.ravel(),
            flat_indices,
            np.tile(error @ weights.T * (4 * lr / num_subwords), num_subwords).ravel(),
        )
        weights -= 0.05 * lr / _BATCH_SIZE * hidden.T @ error
    return embeddings, weights


def calibrate(
    logits: np.ndarray, labels: np.ndarray, precision: float
) -> tuple[float, float]:
    """Return the temperature that maximizes the held-out likelihood, and the rejection threshold.

    The threshold is the lowest score, no less than 0.5, at which accepted predictions reach the target ``precision``.
    """
    temperatures = np.geomspace(0.1, 10, 81)
    scaled_probs = [softmax(logits / temperature) for temperature in temperatures]
    # Label smoothing with one pseudo-count keeps a perfectly classified sample from pushing every score to 1.
    targets = (np.eye(logits.shape[1])[labels] * len(labels) + 1 / logits.shape[1]) / (
        len(labels) + 1
    )
    best = np.argmax(
        [(targets * np.log(probs + 1e-300)).sum() for probs in scaled_probs]
    )
    scores = scaled_probs[best].max(axis=1)
    is_correct = logits.argmax(axis=1) == labels
    order = np.argsort(-scores)
    meets_precision = np.cumsum(is_correct[order]) >= precision * np.arange(
        1, len(order) + 1
    )
    return float(temperatures[best]), (
        0.5
        if meets_precision[-1]
        else float(max(scores[order][meets_precision].min(initial=1.0), 0.5))
    )


def fit_language_model(
    docs: DataFrame, sample_rows: int = 20_000, precision: float = 0.99
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from a sample of at most ``sample_rows`` documents, balanced across languages.

    Rows with a null language or no letters are ignored. ``doc_id`` is used only for sampling.
    """
    with scratch_scope():
        labelled_df = docs.select("doc_id", "text", "lang").filter(
            col("lang").isNotNull()
        )
        class_sizes = Lookup(
            labelled_df.groupBy("lang").agg(count("*").alias("size")), "lang"
        )
        stratified_df = class_sizes.join(labelled_df).filter(
            uniform_hash("doc_id", "lang") * col("size") * class_sizes.count
            < 0.95 * sample_rows
        )
        sample_df = bounded_sample(
            stratified_df, sample_rows, "doc_id", population=sample_rows
        ).rows
        # Skip the holdout for languages with very few rows, which need all of them for training.
        is_held_out = (pmod(xxhash64("doc_id"), 5) == 0) & (col("size") >= 20)

        subwords = B.make_text_udf(lambda: _sample_subwords, "array<int>")(
            "text"
        ).alias("subwords")
        rows = (
            sample_df.filter(~is_held_out).select("doc_id", "lang", subwords).toArrow()
        )
        rows = rows.filter(
            pc.greater(pc.list_value_length(rows["subwords"]), 0)
        ).sort_by("doc_id")
        languages = rows["lang"].unique().sort()
        examples = B.flatten_list_array(rows["subwords"])[0].reshape(
            -1, _SUBWORDS_PER_EXAMPLE
        )
        parameters = _train_sgd(
            examples, pc.index_in(rows["lang"], languages).to_numpy(), len(languages)
        )
        model = LanguageModel(tuple(languages.to_pylist()), *parameters)
        return _calibrate_model(
            model,
            sample_df.filter(is_held_out & col("lang").isin(*model.languages)),
            precision,
        )


def _calibrate_model(
    model: LanguageModel, held_out: DataFrame, precision: float
) -> LanguageModel:
    table = model.embeddings @ model.weights

    def compute_logits(texts: pa.Array) -> pa.Array:
        return B.build_list_array(
            _logits(table, texts).ravel(), np.arange(len(texts) + 1) * table.shape[1]
        )

    rows = held_out.select(
        "lang", B.make_text_udf(lambda: compute_logits, "array<double>")("text")
    ).collect()
    rows = sorted(
        (model.languages.index(lang), logits)
        for lang, logits in rows
        if not np.isnan(logits[0])
    )
    if not rows:
        return model
    labels, logits = map(np.array, zip(*rows))
    temperature, reject_below = calibrate(logits, labels, precision)
    return replace(model, temperature=temperature, reject_below=reject_below)
