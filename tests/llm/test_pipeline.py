"""End-to-end tests for the corpus pipeline. All documents, including insults and addresses, are synthetic."""

from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    words,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def run(spark, tmp_path, ranks):
    def run_pipeline(rows, labels, benchmark_items):
        docs_df = with_conflicting_columns(
            spark.createDataFrame(
                [(*row, None, "web", -1) for row in rows], DOCUMENT_SCHEMA
            )
        )
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
            str(tmp_path / "labels.parquet")
        )
        spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ).write.parquet(str(tmp_path / "benchmark.parquet"))
        return corpus_pipeline.run(spark, str(tmp_path)).collect()

    return run_pipeline


def test_each_stage_processes_previous_stage_output(run, tokenizer):
    rng = Random(0)
    duplicate_text, benchmark_text, pii_prefix, null_id_text = (
        " ".join(words(rng, 120)) for _ in range(4)
    )
    dropped_docs = {
        1: f"{duplicate_text} you stupid idiot, worthless pathetic moron, disgusting scum",
        3: duplicate_text,
        4: f"{duplicate_text.upper()} the end",
        5: f"{benchmark_text} answer",
    }
    retained_docs = {
        2: duplicate_text,
        6: f"{pii_prefix} mail a.b@example.org",
        None: null_id_text,
        **dict(enumerate(EDGE_CASE_TEXTS, 10)),
    }

    rows = run(
        [*dropped_docs.items(), *retained_docs.items(), (2, duplicate_text)],
        [(1, 1), (2, 0)],
        [(1, benchmark_text)],
    )

    assert len(rows) == len(retained_docs) + 1
    assert {row.doc_id: row.text for row in rows} == retained_docs | {
        6: f"{pii_prefix} mail <EMAIL>"
    }
    for row in rows:
        assert row.decoded and row.token_ids == tokenizer.encode_ordinary(
            row.text or ""
        )
        assert row.n_chars == (None if row.text is None else len(row.text))
        assert {
            row[name]
            for name in CONFLICTING_COLUMNS
            if name not in ("token_ids", "n_tokens")
        } == {"extra"}


def test_empty_input_returns_no_rows(run):
    assert run([], [], []) == []
