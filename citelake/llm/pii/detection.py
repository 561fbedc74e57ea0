"""PII detection and redaction for a DataFrame of documents. Neither requires a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from citelake.llm.batches import make_text_udf
from citelake.llm.pii.examples import PII_KINDS, generate_synthetic_examples
from citelake.llm.pii.patterns import PATTERN_KINDS, is_plausible, find_pattern_spans
from citelake.llm.pii.tagger import TRAINING_WINDOW, Tagger, train_tagger
from citelake.llm.training import bounded_sample

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, learned: boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("learned", pa.bool_()),
    ]
)


def fit_tagger(
    docs: DataFrame, annotated: DataFrame | None = None, sample_rows: int = 4000
) -> Tagger:
    """Train a tagger on synthetic PII inserted into one excerpt from each of at most ``sample_rows`` documents.

    ``annotated`` adds up to ``sample_rows`` real examples, each with a ``text`` and its ``spans`` of
    (kind, start, end). These may introduce additional PII kinds, such as names.
    """
    start = (
        pmod(xxhash64("doc_id"), greatest(length("text") - TRAINING_WINDOW, lit(1))) + 1
    )
    excerpts = docs.select(
        "doc_id", substring("text", start, TRAINING_WINDOW).alias("text")
    )
    with bounded_sample(excerpts, sample_rows, "doc_id") as sample:
        prose = sorted(row.text for row in sample.rows.collect() if row.text)
    labelled = []
    if annotated is not None:
        with bounded_sample(
            annotated.select("text", "spans").dropna(), sample_rows, "text"
        ) as sample:
            rows = sample.rows.collect()
        labelled = sorted(
            (row.text, [(span.kind, span.start, span.end) for span in row.spans])
            for row in rows
        )
    kinds = dict.fromkeys(
        chain(PII_KINDS, (kind for _, spans in labelled for kind, _, _ in spans))
    )
    return train_tagger(
        chain(generate_synthetic_examples(prose), labelled), list(kinds)
    )


def _detect_spans(
    tagger: Tagger, texts: list[str]
) -> Iterator[list[tuple[str, int, int, bool]]]:
    kind_order = {
        kind: rank
        for rank, kind in enumerate(dict.fromkeys(PATTERN_KINDS + tagger.kinds))
    }
    for text, predicted in zip(texts, tagger.find(texts)):
        spans = [(*span, False) for span in find_pattern_spans(text)]
        predicted = [
            (kind, start, end)
            for kind, start, end in predicted
            if is_plausible(kind, text[start:end])
        ]
        pattern_mask = bytearray(len(text) if predicted else 0)
        for _, start, end, _ in spans if predicted else ():
            pattern_mask[start:end] = b"\1" * (end - start)
        spans += [
            (kind, start, end, True)
            for kind, start, end in predicted
            if pattern_mask.find(1, start, end) < 0
        ]
        yield sorted(spans, key=lambda span: (kind_order[span[0]], span[1]))


def detect_pii_spans(text: Column | str, tagger: Tagger) -> Column:
    """Return the PII spans in a text as (kind, start, end, learned), sorted by kind and then start.

    Offsets are in code points, and the end is exclusive. All validated pattern matches are included. Plausible
    tagger predictions that overlap none of them are added and flagged as ``learned``. Null or empty text has no spans.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _detect_spans(tagger, texts.to_pylist()), pa.list_(_SPAN_ARROW_TYPE)
        )

    return make_text_udf(lambda: detect_batch, SPANS_SCHEMA)(text)


def _redact_batch(tagger: Tagger, column: pa.Array) -> pa.Array:
    texts, redacted = column.to_pylist(), []
    for text, spans in zip(texts, _detect_spans(tagger, texts)):
        parts, cursor = [], 0
        for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
            parts += (
                [text[cursor:start], f"<{kind.upper()}>"] if start >= cursor else []
            )
            cursor = max(cursor, end)
        redacted.append("".join(parts) + text[cursor:] if spans else None)
    return pa.array(redacted, pa.string())


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span found by :func:`detect_pii_spans` in ``docs`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder with the first span's kind. All rows are preserved, and text
    without spans, including null text, is unchanged.
    """
    return docs.withColumn(
        "text",
        coalesce(
            make_text_udf(lambda: partial(_redact_batch, tagger), "string")("text"),
            "text",
        ),
    )
