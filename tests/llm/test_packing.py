from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from citelake.llm import packing, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, table


@given(st.lists(st.integers(1, 20)))
def test_best_fit_decreasing_matches_linear_scan(lengths):
    bins, offsets = packing.best_fit_decreasing(np.array(lengths, int), 20)
    bin_loads = []
    for segment in sorted(range(len(lengths)), key=lambda segment: -lengths[segment]):
        best_fit_load = max(
            (load for load in bin_loads if load + lengths[segment] <= 20), default=0
        )
        bin_loads += [0] * (not best_fit_load)
        assert bin_loads[bins[segment]] == offsets[segment] == best_fit_load
        bin_loads[bins[segment]] += lengths[segment]


def unpack_segments(sequences):
    for row in sequences:
        token_ids, positions = (
            np.frombuffer(data, "<u2").tolist()
            for data in (row.input_ids, row.position_ids)
        )
        assert (
            len(token_ids) == len(positions) == row.sequence_length
            and row.cu_seqlens[-1] == row.n_tokens
        )
        assert set(token_ids[row.n_tokens :]) <= {50256} and not any(
            positions[row.n_tokens :]
        )
        for doc_id, offset, start, end in zip(
            row.doc_ids, row.doc_offsets, row.cu_seqlens, row.cu_seqlens[1:]
        ):
            assert positions[start:end] == list(range(end - start))
            yield doc_id, offset, tuple(token_ids[start:end])


def expected_segments(rows, tokenizer, sequence_length):
    for doc_id, text in rows:
        token_ids = (*tokenizer.encode_ordinary(text), 50256) if text else ()
        yield from (
            (doc_id, offset, token_ids[offset : offset + sequence_length])
            for offset in range(0, len(token_ids), sequence_length)
        )


def test_packing_is_lossless_and_output_loads_as_matrices(
    spark, ranks, tokenizer, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        "long text " * 3000,
        *("a" + " b" * count for count in range(70)),
    ]
    rows = [*enumerate(texts), (3, "x"), (None, "no id")]
    packed_df = packing.pack_documents(
        make_documents(spark, rows), ranks, sequence_length=32, pool_tokens=500
    )
    written_rows = packing.write_packed(packed_df, str(tmp_path / "packed")).collect()
    assert Counter(unpack_segments(written_rows)) == Counter(
        expected_segments(rows, tokenizer, 32)
    )
    assert len({(row.shard, row.sequence) for row in written_rows}) == len(written_rows)

    matrices_per_file = [
        packing.load_matrices(path) for path in (tmp_path / "packed").glob("*.parquet")
    ]
    actual = [
        (token_ids.tobytes(), positions.tobytes(), cu_seqlens.tolist())
        for matrices in matrices_per_file
        for token_ids, positions, cu_seqlens in zip(*matrices)
    ]
    assert sorted(actual) == sorted(
        (row.input_ids, row.position_ids, row.cu_seqlens) for row in written_rows
    )
    with pytest.raises(AnalysisException):
        packing.write_packed(packed_df, str(tmp_path / "packed"))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_text_returns_no_sequences(spark, ranks, rows):
    assert packing.pack_documents(make_documents(spark, rows), ranks).count() == 0


def test_query_packs_every_token_with_little_padding(spark, sample_dir, tokenizer):
    sequences = queries.packed_sequences(spark, sample_dir).collect()
    rows = [(row["doc_id"], row["text"]) for row in table(sample_dir, "documents")]
    assert Counter(unpack_segments(sequences)) == Counter(
        expected_segments(rows, tokenizer, 2048)
    )
    assert sum(row.n_tokens for row in sequences) > 0.99 * 2048 * len(sequences)
