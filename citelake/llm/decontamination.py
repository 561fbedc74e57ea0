"""Benchmark decontamination of training documents using winnowing and built-in Spark functions only.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003). Documents
and benchmark items both keep the minimum k-gram hash of each sliding window, so a shared span that covers a window
yields the same fingerprint at the same offset. Each fingerprint match is expanded to candidate spans, which are
then compared with the benchmark word for word. The result is exact.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline_outer,
    least,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from citelake.operators.joins import Lookup, join_lookup

# A word is a sequence of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Each k-gram is packed into one long (hash in the high bits, position in the low bits), so taking the minimum
# selects the smallest hash and breaks ties by leftmost position.
_POSITION_BITS = 30


def _words(text: Column) -> Column:
    ascii_lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowered = when(octet_length(text) == F.length(text), lower(text)).otherwise(
        ascii_lowered
    )
    return regexp_extract_all(coalesce(lowered, lit("")), lit(WORD_PATTERN), 0)


def _window_starts(items: Column, width: Column | int) -> Column:
    """Return the 1-based start position of each sliding window of ``width`` items."""
    return when(
        size(items) >= width, sequence(lit(1), size(items) - width + 1)
    ).otherwise(array())


def _hash_ngrams(words: Column, k: int) -> Column:
    def pack_ngram(pos: Column) -> Column:
        return shiftleft(xxhash64(F.slice(words, pos, k)), _POSITION_BITS) + pos

    return transform(_window_starts(words, k), pack_ngram)


def _winnow(ngrams: Column, width: int) -> Column:
    return array_distinct(
        transform(
            _window_starts(ngrams, width),
            lambda i: array_min(F.slice(ngrams, i, width)),
        )
    )


def _unpack_ngram(ngram: Column, position_alias: str) -> list[Column]:
    return [
        shiftright(ngram, _POSITION_BITS).alias("fingerprint"),
        ngram.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int").alias(position_alias),
    ]


class _BenchmarkIndex:
    """Index of distinct benchmark spans, their item IDs, and one fingerprint each span is guaranteed to produce.

    Items shorter than ``span_words`` need a smaller window. They are bucketed into power-of-two tiers, and
    documents are winnowed once per tier present in the benchmark.
    """

    def __init__(self, benchmark: DataFrame, span_words: int, gram_words: int) -> None:
        items = benchmark.select(
            col("item_id").cast("string"), _words(col("text")).alias("words")
        )
        length = least(size("words"), lit(span_words))
        spans = items.filter(size("words") > 0).withColumn(
            "at", explode(_window_starts(col("words"), length))
        )
        spans = spans.select(
            "item_id", array_join(F.slice("words", "at", length), " ").alias("span")
        )
        self.spans = Lookup(spans.distinct(), "span")

        tokenized = self.spans.rows.select(split("span", " ").alias("words"))
        tiers = sorted(
            {span_words, *(1 << power for power in range(span_words.bit_length()))},
            reverse=True,
        )
        ngram_sizes = {tier: min(gram_words, tier) for tier in tiers}
        tier = coalesce(*(when(size("words") >= tier, tier) for tier in tiers))
        tokenized = tokenized.select("words", tier.alias("tier"))
        min_ngram = coalesce(
            *(
                when(
                    col("tier") == tier,
                    array_min(F.slice(_hash_ngrams(col("words"), k), 1, tier - k + 1)),
                )
                for tier, k in ngram_sizes.items()
            )
        )
        anchors = tokenized.select(
            "tier", size("words").alias("length"), min_ngram.alias("gram")
        )
        anchors = anchors.select(
            "tier", "length", *_unpack_ngram(col("gram"), "offset")
        ).distinct()
        self.anchors = Lookup(anchors, "fingerprint", tiers=collect_set("tier"))
        self._tiers = {
            tier: ngram_sizes[tier]
            for tier in sorted(self.anchors.metrics["tiers"] or [span_words])
        }

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Explode ``docs`` to one row per fingerprint of ``words``, keeping one row for documents with none."""
        ngram_cols = {
            f"grams_{k}": _hash_ngrams(col("words"), k) for k in self._tiers.values()
        }
        winnowed_cols = [
            _winnow(col(f"grams_{k}"), tier - k + 1) for tier, k in self._tiers.items()
        ]
        winnowed = docs.withColumns(ngram_cols).select(
            *docs.columns, concat(*winnowed_cols).alias("picks")
        )
        exploded = winnowed.select(
            *docs.columns, posexplode_outer("picks").alias("number", "gram")
        )
        return exploded.select(
            *docs.columns, "number", *_unpack_ngram(col("gram"), "position")
        )

    def occurrences(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, n_words, start, length, item_id, found) per match, with at least one row per document."""
        if self.anchors.is_small:
            hits = self.anchors.join(self.fingerprints(docs), "left")
            hits = hits.filter(col("offset").isNotNull() | (zeroifnull("number") == 0))
        else:
            seeds = join_lookup(
                self.fingerprints(docs).drop("words"), self.anchors.rows, "fingerprint"
            )
            seeds = seeds.groupBy(col("doc_id").alias("seeded"))
            seeds = seeds.agg(
                collect_set(struct("position", "offset", "length")).alias("seeds")
            )
            hits = docs.join(seeds, col("doc_id").eqNullSafe(col("seeded")), "left")
            hits = hits.select(*docs.columns, inline_outer("seeds"))
        start = col("position") - col("offset")
        in_bounds = (start >= 0) & (start + col("length") <= size("words"))
        span = when(in_bounds, array_join(F.slice("words", start + 1, "length"), " "))
        # Give null spans a per-document join key to avoid skew. Real spans never contain "#", so it cannot match.
        span = coalesce(span, concat(lit("#"), col("doc_id")))
        n_words = size("words").cast("long")
        candidates = hits.select(
            "doc_id",
            n_words.alias("n_words"),
            start.alias("start"),
            "length",
            span.alias("span"),
        )
        spans = self.spans.rows.withColumn("found", lit(True))
        if self.spans.is_small:
            return candidates.join(broadcast(spans), "span", "left")
        return join_lookup(candidates, spans, "span", how="left")


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous (start, end) ranges, with ``end`` exclusive."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("end")),
    )


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    span_words: int = 13,
    gram_words: int = 5,
    min_percent: int = 5,
) -> DataFrame:
    """Return (doc_id, n_words, n_hit, item_ids, spans, contaminated) for each document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A benchmark span is any ``span_words`` consecutive
    words of an item, or the whole item if it is shorter. ``n_hit`` counts the document's words covered by a matching
    span, and ``spans`` holds their contiguous 0-based ranges. ``item_ids`` lists the matched items, sorted as strings.
    A document is contaminated if it has matches and they cover at least ``min_percent`` percent of its words.

    Null text has no words, and items without words never match. Items with a null ID can match but are omitted from
    ``item_ids``. Rows with the same ``doc_id``, including null, are aggregated into one row with all their matches.
    """
    index = _BenchmarkIndex(benchmark, span_words, gram_words)
    occurrences = index.occurrences(
        docs.select("doc_id", _words(col("text")).alias("words"))
    )
    doc_matches = occurrences.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
        collect_set(when(col("found"), struct("start", "length"))).alias("matches"),
    )
    covered = transform(
        "matches",
        lambda match: sequence(match["start"], match["start"] + match["length"] - 1),
    )
    doc_matches = doc_matches.withColumn(
        "hit", sort_array(array_distinct(flatten(covered)))
    )
    n_hit = size("hit").cast("long")
    return doc_matches.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "item_ids",
        _positions_to_spans(col("hit")).alias("spans"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents that :func:`benchmark_overlap` flags as contaminated."""
    contaminated_ids = (
        benchmark_overlap(docs, benchmark, **options)
        .filter("contaminated")
        .select("doc_id")
    )
    return Lookup(contaminated_ids, "doc_id").without(docs)
