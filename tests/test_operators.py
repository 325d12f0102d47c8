"""Profiles, metrics and splits on small hand-built tables, checked by hand or brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from riskframe.operators import cleaning, metrics, profiling, sampling


def test_duplicates_and_median_fill(spark):
    # Small made-up tables throughout this file.
    df = spark.createDataFrame([(60.0,), (None,), (40.0,)], "age double")
    med = cleaning.median_fill_values(df, ["age"]).first()
    assert (med["median"], med["non_null"], med["null_count"]) == (50.0, 2, 1)


@pytest.mark.parametrize("n", [1, 2, 999, 60_000, 60_001])
def test_median_of_many_values_is_exact_and_counts_few_of_them(spark, monkeypatch, n):
    counted, median = [], F.median
    monkeypatch.setattr(cleaning.F, "median", lambda column: counted.append(column) or median(column))
    df = spark.range(n).select(F.exp(F.pmod(F.col("id") * 7919, F.lit(n)) / 10_000).alias("age")).unionByName(
        spark.createDataFrame([(None,)] * 3, "age double"))
    values = sorted(r["age"] for r in df.where("age is not null").collect())
    found = cleaning.median_fill_values(df, ["age"]).first()
    assert math.isclose(found["median"], (values[(n - 1) // 2] + values[n // 2]) / 2, rel_tol=1e-15)
    assert (found["non_null"], found["null_count"]) == (n, 3)
    assert df.select(counted[0].alias("v")).distinct().count() <= 10 + n / 100


def test_mode_ties_go_to_the_smallest_value(spark):
    df = spark.createDataFrame([(3,), (3,), (1,), (1,), (2,), (None,)], "cp int")
    m = cleaning.mode_fill_values(df, ["cp"]).first()
    assert (m["mode"], m["mode_count"], m["null_count"]) == (1, 2, 1)


def test_keep_first_copy_counts_copies_with_nulls_equal(spark):
    df = spark.createDataFrame([(1, None, 5), (2, None, 5), (3, None, 5), (4, 1.0, 5)],
                               "record_id long, age double, target int")
    rows = cleaning.keep_first_copy(df, ["age", "target"], "record_id").collect()
    assert sorted((r["record_id"], r["copies"]) for r in rows) == [(1, 3), (4, 1)]


def _auc_brute(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    s = sum((1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg)
    return s / (len(pos) * len(neg))


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0, 0), (2.5, 5.0, 1), (4.0, 5.0, 1)],
                               "a double, b double, target int")
    h = profiling.histogram_bins(df, ["a", "b"], bins=3).collect()
    counts = {(r["feature"], r["grp"], r["bin"]): r["count"] for r in h}
    assert counts[("a", "all", 1)] == 1 and counts[("a", "all", 2)] == 1 and counts[("a", "all", 3)] == 1
    assert counts[("b", "all", 1)] == 3 and ("b", "all", 2) not in counts
    assert counts[("a", "0", 2)] == 0


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 7.0), (2.0, 4.0, 7.0), (3.0, 7.0, 7.0)], "a double, b double, c double")
    r = {(x["feature_a"], x["feature_b"]): x["r"] for x in profiling.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert r[("a", "c")] is None and r[("b", "c")] is None and 0.98 < r[("a", "b")] <= 1.0


def test_value_on_a_fence_is_not_an_outlier(spark):
    # Quartiles 2 and 4 give fences -1 and 7; both extremes lie exactly on them.
    vals = [-1.0, 2.0, 2.0, 2.0, 4.0, 4.0, 4.0, 7.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "record_id long, x double")
    s = profiling.iqr_outlier_summary(df, ["x"]).first()
    assert (s["lower"], s["upper"], s["outliers"]) == (-1.0, 7.0, 0)
    assert profiling.iqr_outlier_rows(df, ["x"], key="record_id").count() == 0


def test_split_quotas_are_exact_and_stable(spark):
    assert sampling.holdout_quota({0: 164, 1: 139}) == {0: 33, 1: 28}
    rows = [(i, 1 if i % 7 < 3 else 0) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "record_id long, target int")
    a = {r["record_id"]: r["split"] for r in sampling.stratified_split(df).collect()}
    b = {r["record_id"]: r["split"] for r in sampling.stratified_split(df.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    assert sum(1 for v in a.values() if v == "test") == 200
    folds = sampling.stratified_folds(sampling.stratified_split(df)).groupBy("label", "fold").count().collect()
    for y in (0, 1):
        sizes = [r["count"] for r in folds if r["label"] == y]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_correlation_is_null_where_shared_rows_are_constant(spark):
    # Column a varies, but not on the rows where b is present.
    rows = [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (7.3, None)]
    df = spark.createDataFrame(rows, "a double, b double")
    assert profiling.correlation_matrix(df, ["a", "b"]).first()["r"] is None
