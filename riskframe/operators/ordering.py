"""Running sums and row numbers over a global order, without a single-task window.

A window ordered over a whole group puts the group in one task.  Here the
caller supplies a coarse bucket that is monotone in the order (a score range,
a hash prefix).  Totals per bucket are small, so their prefix sums are cheap;
each bucket then runs its own window and adds its offset.  The largest task
holds one bucket of one group, not the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(df: DataFrame, groups: list[str], bucket: str, order: list[Column],
                 columns: list[str], descending_buckets: bool = False,
                 prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<c>``: the inclusive running sum of ``c`` in ``order`` within ``groups``.

    ``order`` must sort rows of a group consistently with ``bucket`` (ascending
    buckets, or descending when ``descending_buckets``) and be total within a
    bucket for the result to be deterministic.

    One shuffle by (groups, bucket) feeds both the in-bucket running sums and
    the bucket totals; the totals' prefix sums (one row per bucket) are
    joined back on the same keys, so the input is computed once and the
    joined side needs no second shuffle.
    """
    within = Window.partitionBy(*groups, bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*groups, bucket)
    local = df.select(*df.columns,
                      *[F.sum(c).over(within).alias(f"_l_{c}") for c in columns],
                      *[F.sum(c).over(whole).alias(f"_t_{c}") for c in columns])
    totals = local.groupBy(*groups, bucket).agg(*[F.first(f"_t_{c}").alias(f"_t_{c}") for c in columns])
    border = F.col(bucket).desc() if descending_buckets else F.col(bucket).asc()
    before = Window.partitionBy(*groups).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, bucket,
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in columns])
    joined = local.join(offsets, [*groups, bucket])
    return joined.select(
        *df.columns, *[(F.col(f"_o_{c}") + F.col(f"_l_{c}")).alias(f"{prefix}{c}") for c in columns])


def row_numbers(df: DataFrame, groups: list[str], bucket: str, order: list[Column],
                name: str = "rn") -> DataFrame:
    """Add a 1-based row number in ``order`` within ``groups``, computed bucket by bucket."""
    with_one = df.withColumn("_one", F.lit(1))
    out = running_sums(with_one, groups, bucket, order, ["_one"], prefix="_rn")
    return out.withColumnRenamed("_rn_one", name).drop("_one")


def probability_bucket(p: Column, buckets: int = 16384) -> Column:
    """Coarse score range of a probability in [0, 1], monotone in the score."""
    return F.least(F.greatest(F.floor(p * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")


def hash_bucket(h: Column, bits: int = 10) -> Column:
    """Top bits of a signed 64-bit hash: monotone in the hash value."""
    return F.shiftright(h, 64 - bits).cast("int")
