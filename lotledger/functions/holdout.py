"""Deterministic train/test split for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import pmod, when, xxhash64

TRAIN, TEST = "train", "test"


def holdout_split(key: Column | str, num_buckets: int = 5) -> Column:
    """Assign about 1 in `num_buckets` keys to 'test' and the rest to 'train', by key hash alone."""
    return when(pmod(xxhash64(key), num_buckets) == 0, TEST).otherwise(TRAIN)
