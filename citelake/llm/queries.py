"""Predefined queries over a data folder with ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``.

Each query applies one operator to a whole table. Large outputs are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from citelake.llm import bpe
from citelake.llm.batches import limit_arrow_batches
from citelake.llm.decontamination import benchmark_overlap
from citelake.llm.embeddings import semantic_duplicates
from citelake.llm.extraction.extractor import fit_extractor, main_text
from citelake.llm.jaccard import jaccard_join
from citelake.llm.language import fit_language_model
from citelake.llm.packing import pack_documents, write_packed
from citelake.llm.pii.detection import fit_tagger, detect_pii_spans
from citelake.llm.pii.patterns import PATTERN_KINDS
from citelake.llm.repeats.dedup import remove_repeats
from citelake.llm.toxicity.classifier import fit_toxicity
from citelake.llm.vocabulary import load_ranks
from citelake.sources import filesystem
from citelake.sources.dataset import repartition_if_small
from citelake.sources.scratch import create_scratch_folder


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data folder. Also limits the session's Arrow batch size to suit full-text rows."""
    limit_arrow_batches(spark)
    return spark.read.parquet(filesystem.join(data_dir, f"{table}.parquet"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    path = filesystem.join(data_dir, "documents.parquet")
    return repartition_if_small(
        read(spark, data_dir, "documents"), path, "doc_id", min_task_bytes=1 << 20
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of validated pattern matches, and all PII spans as ``kind:start:end``."""
    docs = _read_documents(spark, data_dir)
    detections = docs.select(
        "doc_id", detect_pii_spans("text", fit_tagger(docs)).alias("spans")
    )
    pattern_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(_format_spans(pattern_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        digest,
        _format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    return benchmark_overlap(
        _read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its duplicate group, and whether to keep it."""
    return semantic_duplicates(read(spark, data_dir, "embeddings"), threshold=0.9)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = read(spark, data_dir, "pages").select(
        "page_id", "url", main_text("html", fit_extractor()).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training for evaluation."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", _assign_fold(3).eqNullSafe(1)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    predictions = docs.select(
        "doc_id", "held_out", model.identify("text").alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.rejected"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and matches, at a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard_join(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels for a fifth of the documents are held out of training."""
    docs = _read_documents(spark, data_dir)
    held_out = _assign_fold(5).eqNullSafe(0)
    model = fit_toxicity(docs, read(spark, data_dir, "labels").filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token training sequences, write them to scratch space and read them back."""
    packed = pack_documents(read(spark, data_dir, "documents"), load_ranks())
    return write_packed(
        packed, filesystem.join(create_scratch_folder(spark, "packed"), "sequences")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, and a digest of the remainder."""
    return remove_repeats(_read_documents(spark, data_dir), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded bytes."""
    return bpe.round_trip(
        _read_documents(spark, data_dir).select("doc_id", "text"), load_ranks()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
