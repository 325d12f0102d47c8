"""Supplied models, quarterly backtests and the order table: the laws that their results obey."""

import math

import pytest
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.plans import families, orders


def test_balanced_loss_equals_repeated_rows(spark, small_dir):
    """With three times as many rows of one outcome, balancing is the same as repeating the rows of the other."""
    records = spark.read.parquet(f"{small_dir}/patient_records.parquet").dropna()
    ones, zeros = records.where("target > 0").limit(150), records.where("target = 0").limit(50)
    weighted = families.fit_logistic(ones.unionByName(zeros), balanced=True).model
    copies = ones.unionByName(zeros.withColumn("copy", F.explode(F.array(*map(F.lit, range(3))))).drop("copy"))
    encoder = families.fit_logistic(ones.unionByName(zeros)).encoder
    rows = encoder.transform(copies)
    plain = families.LogisticRegression(regParam=1 / 200, standardization=False, maxIter=1000, tol=1e-10, labelCol="label").fit(rows)
    assert all(math.isclose(a, b, abs_tol=1e-4) for a, b in zip(weighted.coefficients, plain.coefficients))


def test_order_records_count_repeated_lines_once(spark):
    lines = spark.createDataFrame([(1, 1, 5.0, 0.1, "R"), (1, 1, 5.0, 0.1, "R"), (1, 2, 2.0, None, "N"), (2, 1, None, None, "r")],
                                  "l_orderkey long, l_linenumber int, l_quantity double, l_discount double, l_returnflag string")
    heads = spark.createDataFrame([(1, 7, 10.0, "1-URGENT"), (2, None, 20.0, None), (3, 8, 30.0, "5-LOW")],
                                  "o_orderkey long, o_custkey long, o_totalprice double, o_orderpriority string")
    customers = spark.createDataFrame([(7, -3.0, "FURNITURE")], "c_custkey long, c_acctbal double, c_mktsegment string")
    found = {r["o_orderkey"]: tuple(r)[1:] for r in orders.order_records(heads, lines, customers).collect()}
    assert found == {1: (1, 10.0, 2, 7.0, 0.1, -3.0, "1-URGENT", "FURNITURE"), 2: (0, 20.0, 1, None, None, None, None, None),
                     3: (0, 30.0, 0, None, None, None, "5-LOW", None)}


def test_any_table_is_split_fitted_saved_and_scored_by_its_roles(spark, tmp_path):
    layout = spec.FeatureSpec(key="id", label="late", numeric=("Size",), codes=("colour",), code_type="string")
    rows = [(k, int(k % 3 == 0), float(k % 7) if k % 5 else None, ("red" if k % 3 == 0 else "Red") if k % 11 else None) for k in range(301)]
    records = spark.createDataFrame(rows, "id long, late int, Size double, colour string")
    scored = orders.score_holdout(records, layout, str(tmp_path / "model"))
    assert scored.count() == math.ceil(0.2 * 301)
    loaded = families.TreeModel.load(spark, str(tmp_path / "model"))
    assert loaded.encoder.levels == {"colour": ["Red", "red"]} and loaded.encoder.fills["colour"] == "Red"
    assert sorted(loaded.score(records.join(scored.select("id"), "id")).collect()) == sorted(scored.collect())
    assert scored.where("label = prediction").count() > 50  # the letter's case tells the label


@pytest.mark.parametrize("family", ["Logistic Regression", "KNN"])
def test_other_families_take_roles_too(spark, tmp_path, family):
    layout = spec.FeatureSpec(key="id", label="late", numeric=("size",), codes=("colour",), code_type="string")
    records = spark.createDataFrame([(k, k % 2, float(k), "ab"[k % 2]) for k in range(60)], "id long, late int, size double, colour string")
    model = families.fit(family, records, layout)
    model.save(spark, str(tmp_path / "model"))
    found = families.load(spark, str(tmp_path / "model"), family).score(records)
    assert found.where("label = prediction").count() > 50
