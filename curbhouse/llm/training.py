"""Fold assignment and sampling for classifier training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit, pmod, xxhash64

from curbhouse.frames.basics import top_per_group

# Sample from many small strata so that even a skewed label is spread across many tasks.
_ROWS_PER_STRATUM = 5


def assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold based only on a hash of its ``doc_id``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def sample_per_label(df: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` distinct values of ``key`` for each ``label``.

    Keys are selected by hash, so the sample is independent of row order. With a bounded number of
    labels, the result is small enough for a broadcast join to the texts.
    """
    num_strata = -(-size // _ROWS_PER_STRATUM)
    key_hash = xxhash64(key)
    keys = (
        df.select(label, key)
        .distinct()
        .withColumn("stratum", pmod(key_hash, lit(num_strata)))
    )
    return top_per_group(
        keys, [label, "stratum"], [key_hash], size // num_strata
    ).select(label, key)
