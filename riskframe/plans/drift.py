"""How far the values of incoming requests have moved from the labelled records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.functions.validation import only_valid, validate
from riskframe.plans.evaluation import utc_month
from riskframe.plans.models import requests
from riskframe.session import materialise
from riskframe.sources.tables import read_table


def decile_cuts(df: DataFrame, numeric=spec.NUMERIC) -> dict[str, list[float]]:
    """Per numeric feature, the distinct values that close its first nine tenths.

    The k-th cut is the smallest value with at least k tenths of the non-null values at or below it.
    Values are counted first, so the running sums see one row per distinct value.  At most nine
    numbers a feature reach the driver.
    """
    values = df.select(*[F.col(c).cast("double").alias(c) for c in numeric]).unpivot([], list(numeric), "feature", "value")
    counts = values.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("feature").orderBy("value"))
    total = F.sum("n").over(Window.partitionBy("feature"))
    # Whole numbers decide: a tenth is reached at this value, but not at the one before.
    tenth = F.least(F.floor(10 * F.col("upto") / F.col("total")), F.lit(9))
    before = F.floor(10 * (F.col("upto") - F.col("n")) / F.col("total"))
    found = counts.select("*", upto.alias("upto"), total.alias("total")).where(tenth > before)
    cuts: dict[str, list[float]] = {c: [] for c in numeric}
    for row in found.select("feature", "value").orderBy("value").collect():
        cuts[row["feature"]].append(row["value"])
    return cuts


def _group(feature: str, cuts: dict[str, list[float]]) -> Column:
    """The group of a value: a code's level, or the number of cuts below a numeric value."""
    if feature not in cuts:
        return F.col(feature).cast("int")
    above = sum((F.when(F.col(feature) > cut, 1).otherwise(0) for cut in cuts[feature]), F.lit(0))
    return F.when(F.col(feature).isNotNull(), above)


def _group_counts(df: DataFrame, keys: list[str], cuts: dict[str, list[float]]) -> DataFrame:
    grouped = df.select(*keys, *[_group(c, cuts).alias(c) for c in spec.FEATURES])
    return grouped.unpivot(keys, list(spec.FEATURES), "feature", "grp").where(F.col("grp").isNotNull()).groupBy(
        *keys, "feature", "grp").agg(F.count("*").alias("rows"))


def feature_drift(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Population stability index of each feature per ``month`` of ``current``, against ``reference``.

    Numeric features are grouped by the reference's deciles, codes by level.  Half a row is added to
    every group, so a group that is empty on one side keeps the index finite.  After the two
    aggregations only counts per month, feature and group remain.
    """
    cuts = decile_cuts(reference)
    before = {(r["feature"], r["grp"]): r["rows"] for r in _group_counts(reference, [], cuts).collect()}
    now = materialise(_group_counts(current, ["month"], cuts), "request-groups")
    # Deciles and the levels of the codes: the list of groups is bounded by the code domains.
    groups = {(c, g) for c in cuts for g in range(len(cuts[c]) + 1)} | set(before)
    groups |= {(r["feature"], r["grp"]) for r in now.select("feature", "grp").distinct().collect()}
    listed = F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(g).alias("grp"),
                                F.lit(before.get((c, g), 0)).cast("long").alias("ref_rows")) for c, g in sorted(groups)])
    months = current.groupBy("month").agg(F.count("*").alias("n"))
    grid = months.select("month", "n", F.explode(listed).alias("g")).select("month", "n", "g.*").join(
        now, ["month", "feature", "grp"], "left").na.fill(0, ["rows"])
    whole = Window.partitionBy("month", "feature")
    half = 0.5 * F.count("*").over(whole)
    shares = grid.select("month", "feature", "n",
                         ((F.col("ref_rows") + 0.5) / (F.sum("ref_rows").over(whole) + half)).alias("p"),
                         ((F.col("rows") + 0.5) / (F.sum("rows").over(whole) + half)).alias("q"))
    return shares.groupBy("month", "feature", "n").agg(
        F.sum((F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p"))).alias("psi"))


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the valid requests of each UTC month from the labelled records, feature by feature."""
    checked = only_valid(validate(requests(spark, data_dir), keep=("submitted_at",), fence=True))
    current = checked.select(utc_month(F.col("submitted_at")).alias("month"), *spec.FEATURES)
    return feature_drift(read_table(spark, data_dir, "patient_records"), current).select("month", "feature", "n", "psi")
