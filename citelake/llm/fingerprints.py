"""Find duplicate fingerprints in a large corpus, where most fingerprints are unique."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from citelake.llm.batches import (
    build_list_array,
    run_start_mask,
    splitmix64,
    rebatch_by_text_size,
)

# Target number of fingerprints per bin. A task sorts one bin at a time.
BIN_SIZE = 500_000

Fingerprinter = Callable[[pa.RecordBatch], dict[str, np.ndarray]]


def find_duplicate_fingerprints(
    docs: DataFrame,
    fingerprint: Fingerprinter,
    columns: dict[str, str],
    expected_count: float,
) -> DataFrame:
    """Return every occurrence of each fingerprint that appears at least twice across ``docs``.

    ``fingerprint`` maps a batch of documents to equal-length arrays with the names and types in ``columns``. The
    roughly ``expected_count`` occurrences are hash-partitioned into bins and shuffled as arrays, at about 9 bytes per
    (fingerprint, document) pair. When a fingerprint repeats within a batch, one occurrence goes to its usual bin and
    the rest are salted, so even a fingerprint shared by a third of all documents does not cause skew.
    """
    bins = max(
        math.ceil(expected_count / BIN_SIZE),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    array_schema = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in columns.items()
    )
    # Bin assignment depends on batch contents, so a retried task must see rows in the same order.
    docs = docs.sortWithinPartitions(*docs.columns)
    binned_df = docs.mapInArrow(
        partial(_partition_fingerprints, fingerprint, bins),
        f"bin long, repeated boolean, {array_schema}",
    )
    return binned_df.groupBy("bin").applyInArrow(
        _filter_to_duplicates, ", ".join(map(" ".join, columns.items()))
    )


def _partition_fingerprints(
    fingerprint: Fingerprinter, bins: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in rebatch_by_text_size(batches):
        occurrences = fingerprint(docs)
        keys = occurrences["fingerprint"].view(np.uint64).copy()
        order = np.argsort(keys)
        is_first = run_start_mask(keys[order])
        is_duplicate = np.empty(len(keys), bool)
        is_duplicate[order] = ~(is_first & np.roll(is_first, -1))
        rows_to_salt = order[~is_first]
        keys[rows_to_salt] += rows_to_salt.astype(np.uint64) + keys.sum()
        group_keys = (splitmix64(keys) % bins).astype(np.int64) * 2 + is_duplicate
        order = np.argsort(
            group_keys.astype(np.min_scalar_type(2 * bins)), kind="stable"
        )
        starts = np.flatnonzero(run_start_mask(group_keys[order]))
        list_columns = {
            name: build_list_array(values[order], np.append(starts, len(keys)))
            for name, values in occurrences.items()
        }
        unique_group_keys = group_keys[order[starts]]
        yield pa.record_batch(
            {
                "bin": unique_group_keys // 2,
                "repeated": unique_group_keys % 2 == 1,
                **list_columns,
            }
        )


def _filter_to_duplicates(parcels: pa.Table) -> pa.Table:
    rows = pa.table(
        {name: pc.list_flatten(parcels[name]) for name in parcels.column_names[2:]}
    )
    keys = rows["fingerprint"].to_numpy()
    order = np.argsort(keys)
    is_first = run_start_mask(keys[order])
    is_duplicate = np.repeat(
        parcels["repeated"].to_numpy(),
        pc.list_value_length(parcels["fingerprint"]).to_numpy(),
    )
    is_duplicate[order[~(is_first & np.roll(is_first, -1))]] = True
    return rows.filter(is_duplicate)
