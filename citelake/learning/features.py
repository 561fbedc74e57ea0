"""Feature hashing for text and holdout selection for model evaluation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, lit, pmod, transform

# Number of hash buckets, which bounds the model size regardless of vocabulary size.
NUM_FEATURES = 1 << 20


def hash_feature(token: Column | str, num_features: int = NUM_FEATURES) -> Column:
    """Hash a token to a feature index from 0 to ``num_features`` - 1."""
    return pmod(F.hash(token), lit(num_features))


def feature_set(tokens: Column) -> Column:
    """Return the distinct feature indices for an array of tokens."""
    return array_distinct(transform(tokens, lambda token: hash_feature(token)))


def holdout_condition(held_out: Column | None) -> Column:
    """Check whether an article's labels are excluded from training. With no condition, nothing is held out."""
    return lit(False) if held_out is None else held_out.eqNullSafe(True)


def flatten_with_row_indices(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list column, returning the values and the parent row index of each value."""
    return list_array.flatten().to_numpy(), list_array.value_parent_indices().to_numpy()
