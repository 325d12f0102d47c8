"""Seeded, exact stratified splits and cross-validation folds.

Rows are ranked within their outcome by a seeded 64-bit hash of the key
(ties broken by the key), so the assignment depends only on the seed and the
key, never on partitioning or row order.  Ranks are computed bucket by bucket
over hash prefixes (see ``ordering``): the largest task holds one prefix of
one outcome, not a whole outcome.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.functions.values import binary_outcome
from riskframe.operators.ordering import hash_bucket, row_numbers

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5


def holdout_quota(counts: dict[int, int], fraction: float = TEST_SHARE) -> dict[int, int]:
    """Test rows per outcome: ceil(fraction * n) shared by largest remainder, outcome 0 first on ties."""
    n = sum(counts.values())
    total = math.ceil(round(fraction * n, 9))
    exact = {c: total * k / n if n else 0 for c, k in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))
    for c in order[:left]:
        quota[c] += 1
    return quota


BUCKET_ROWS = 500_000  # target rows per ranking window


def prefix_bits(largest_group: int) -> int:
    """Hash-prefix bits so that one bucket of the largest group holds about BUCKET_ROWS rows."""
    return min(24, max(10, math.ceil(math.log2(max(largest_group, 1) / BUCKET_ROWS)) + 1))


def _ranked(df: DataFrame, key: str, seed: int, salt: str, groups: list[str],
            bits: int = 10) -> DataFrame:
    h = F.xxhash64(F.lit(f"{salt}:{seed}"), F.col(key))
    d = df.withColumn("_h", h).withColumn("_hb", hash_bucket(F.col("_h"), bits))
    return row_numbers(d, groups, "_hb", [F.col("_h"), F.col(key)], name="_rank").drop("_h", "_hb")


def outcome_counts(df: DataFrame) -> dict[int, int]:
    """Rows per outcome; two numbers, so collecting them is bounded."""
    rows = df.groupBy("label").count().collect()
    counts = {0: 0, 1: 0}
    counts.update({int(r["label"]): int(r["count"]) for r in rows})
    return counts


def stratified_split(df: DataFrame, key: str = spec.KEY, label: str = spec.LABEL,
                     seed: int = SEED, fraction: float = TEST_SHARE) -> DataFrame:
    """(key, label, split) for every row: exactly ceil(fraction * n) 'test' rows, stratified."""
    d = df.select(F.col(key), binary_outcome(F.col(label)).alias("label"))
    counts = outcome_counts(d)
    quota = holdout_quota(counts, fraction)
    ranked = _ranked(d, key, seed, "split", ["label"], prefix_bits(max(counts.values())))
    limit = F.when(F.col("label") == 0, F.lit(quota[0])).otherwise(F.lit(quota[1]))
    return ranked.select(key, "label", F.when(F.col("_rank") <= limit, F.lit("test"))
                         .otherwise(F.lit("train")).alias("split"))


def stratified_folds(split: DataFrame, key: str = spec.KEY, k: int = FOLDS,
                     seed: int = SEED) -> DataFrame:
    """(key, label, fold) for the train rows: folds balanced within each outcome."""
    train = split.where(F.col("split") == "train").select(key, "label")
    bits = prefix_bits(max(outcome_counts(train).values()))
    ranked = _ranked(train, key, seed, "fold", ["label"], bits)
    return ranked.select(key, "label", ((F.col("_rank") - 1) % k).cast("int").alias("fold"))


def split_summary(df: DataFrame, label: str = spec.LABEL, fraction: float = TEST_SHARE) -> DataFrame:
    """Row and outcome counts of the train and test sets that ``stratified_split`` produces."""
    d = df.select(binary_outcome(F.col(label)).alias("label"))
    counts = outcome_counts(d)
    quota = holdout_quota(counts, fraction)
    rows = []
    for split in ("train", "test"):
        per = {c: (quota[c] if split == "test" else counts[c] - quota[c]) for c in (0, 1)}
        size = sum(per.values())
        for c in (0, 1):
            rows.append((split, c, per[c], size))
    out = df.sparkSession.createDataFrame(rows, "split string, label int, count long, size long")
    return out.select("split", "label", "count",
                      F.round(F.try_divide(100.0 * F.col("count"), F.col("size")), 2).alias("pct"))
