"""Repeatable assignment of rows to splits, folds and samples.

Every decision is a hash of the row's own values and a seed, so it does not
depend on partitioning, file layout, task retries or the run: an executor
lost mid-job recomputes exactly the same assignment. No ``rand()`` is used,
because its sequence depends on how rows happen to be spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Resolution of the hash-to-fraction mapping.
_BUCKETS = 1_000_000

HOLDOUT_SEED = 20210
HOLDOUT_TEST_FRACTION = 0.34
FOLD_SEED = 7200
SAMPLE_SEED = 1729


def unit_hash(cols: list[str], seed: int) -> Column:
    """A value in [0, 1), uniform over rows, determined by the columns and seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(_BUCKETS)).cast("double") / _BUCKETS


def holdout_flag(cols: list[str], test_fraction: float = HOLDOUT_TEST_FRACTION, seed: int = HOLDOUT_SEED) -> Column:
    """True for the test side: about ``test_fraction`` of rows, equal rows alike."""
    return unit_hash(cols, seed) < F.lit(test_fraction)


def holdout_split(prepared: DataFrame, test_fraction: float = HOLDOUT_TEST_FRACTION, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Each prepared row with ``is_test``; the side depends only on the row's values."""
    cols = [c for c in prepared.columns if c != "record_key"]
    return prepared.withColumn("is_test", holdout_flag(cols, test_fraction, seed))


def fold_of(cols: list[str], k: int = 5, seed: int = FOLD_SEED) -> Column:
    """Fold number 0..k-1 from the row's values; equal rows share a fold."""
    return F.floor(unit_hash(cols, seed) * k).cast("int")


def stratified_sample(prepared_with_key: DataFrame, fraction: float = 0.1, seed: int = SAMPLE_SEED) -> DataFrame:
    """Keep each distinct record with probability ``fraction``, independently.

    A Bernoulli draw per record is a stratified sample in every stratum at
    once (each locality keeps about ``fraction`` of its rows), needs no
    per-stratum table on the driver, and moves no data. The draw hashes the
    record's key (all of its columns), so two records that prepare to equal
    rows are still drawn independently, and a rerun draws the same rows.
    """
    keep = unit_hash(["record_key"], seed) < F.lit(fraction)
    return prepared_with_key.filter(keep).drop("record_key")
