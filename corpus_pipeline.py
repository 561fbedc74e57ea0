"""Convert raw documents to token ids: drop toxic, duplicate and contaminated documents, mask PII, and tokenize.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory with ``labels`` and ``benchmark``. All
but the last preserve their input columns, including extra ones. Null or empty text passes every filter and yields no
tokens, and empty input yields empty output. Rows that share a ``doc_id`` are duplicates, kept or dropped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from citelake.llm import bpe
from citelake.llm.decontamination import drop_contaminated
from citelake.llm.jaccard import drop_near_duplicates
from citelake.llm.pii.detection import fit_tagger, redact
from citelake.llm.queries import read
from citelake.llm.toxicity.classifier import drop_toxic, fit_toxicity
from citelake.llm.vocabulary import load_ranks
from citelake.sources.scratch import Snapshot


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose predicted probability of being toxic exceeds 0.5."""
    return drop_toxic(docs, fit_toxicity(docs, read(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per connected component of near-duplicates (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``."""
    return redact(docs, fit_tagger(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``token_ids``, ``n_tokens`` and ``decoded`` (whether the ids decode to the original text)."""
    original = coalesce("text", lit("")).cast("binary")
    encoded = bpe.round_trip(docs, load_ranks())
    return encoded.withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "decoded": col("decoded") == original,
        }
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", mask_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in shared scratch space."""
    docs = read(spark, sf_dir, "documents")
    previous_snapshot = None
    for _, stage in STAGES:
        snapshot = Snapshot(stage(spark, docs, sf_dir))
        if previous_snapshot:
            previous_snapshot.discard()
        docs, previous_snapshot = snapshot.rows, snapshot
    return docs
