"""Full-text search over the knowledge table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    count_if,
    lit,
    row_number,
    size,
)

from citelake.functions.articles import DEFAULT_LANGUAGE, article_words, in_knowledge
from citelake.sources.scratch import Snapshot

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
B = 0.75


def search_abstracts(
    citations: DataFrame,
    query: Sequence[str],
    top_k: int = 100,
    language: str | None = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Return the ``top_k`` articles whose title and abstract best match the ``query`` terms, ranked by BM25.

    The text is scanned once and never shuffled: each document is reduced to its length and query term
    frequencies, and corpus statistics are collected while those counts are materialized.
    """
    terms = {
        f"term_{i}": term
        for i, term in enumerate(dict.fromkeys(term.lower() for term in query))
    }
    corpus = citations.filter(in_knowledge(language)).select(
        "source_id", article_words().alias("words")
    )
    doc_length = size("words")
    term_freqs = (
        (doc_length - size(array_remove("words", term))).alias(name)
        for name, term in terms.items()
    )
    counts = Snapshot(
        corpus.select("source_id", doc_length.alias("length"), *term_freqs),
        mean_length=avg("length"),
        **{name: count_if(col(name) > 0) for name in terms},
    )

    length_norm = BM25_K1 * (
        1 - B + B * col("length") / (counts.metrics["mean_length"] or 1.0)
    )
    score, has_match = lit(0.0), lit(False)
    for name in terms:
        doc_freq = counts.metrics[name]
        idf = math.log(1 + (counts.count - doc_freq + 0.5) / (doc_freq + 0.5))
        score += idf * col(name) * (BM25_K1 + 1) / (col(name) + length_norm)
        has_match |= col(name) > 0

    # Round scores to nine decimals so that floating-point noise does not affect the ranking.
    sort_keys = F.round("score", 9).desc(), "source_id"
    top_hits = (
        counts.rows.filter(has_match)
        .select("source_id", score.alias("score"))
        .orderBy(*sort_keys)
        .limit(top_k)
    )
    return top_hits.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("hit_rank"),
        "source_id",
        "score",
    )
