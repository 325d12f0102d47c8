"""Which orders will have goods returned: the clinical workflow on another table, by its columns' roles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.operators import sampling
from riskframe.plans import families
from riskframe.session import dataset_dir, materialise
from riskframe.sources.tables import read_table

ORDERS = spec.FeatureSpec(
    key="o_orderkey", label="returned",
    numeric=("o_totalprice", "line_count", "quantity", "mean_discount", "c_acctbal"),
    codes=("o_orderpriority", "c_mktsegment"), code_type="string")


def order_records(orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """One labelled record per order; repeated order lines count once."""
    # Dealt by order first, so that neither removing repeats nor adding up moves the lines again.
    per_order = lines.repartition("l_orderkey").distinct().groupBy("l_orderkey").agg(
        F.count("*").alias("line_count"), F.sum("l_quantity").alias("quantity"), F.avg("l_discount").alias("mean_discount"),
        F.max((F.col("l_returnflag") == "R").cast("int")).alias("returned"))
    joined = (orders.join(per_order, F.col("o_orderkey") == F.col("l_orderkey"), "left")
              .join(customers.select("c_custkey", "c_acctbal", "c_mktsegment"), F.col("o_custkey") == F.col("c_custkey"), "left"))
    counts = {name: F.coalesce(name, F.lit(0)).alias(name) for name in ("line_count", "returned")}
    return joined.select(ORDERS.key, *[counts.get(name, F.col(name)) for name in (ORDERS.label, *ORDERS.features)])


def score_holdout(records: DataFrame, layout: spec.FeatureSpec, path: str, params: dict = families.BASELINE_TREE) -> DataFrame:
    """Splits any labelled table, fits a tree on the train records, saves it at ``path`` and scores the test records."""
    split = sampling.stratified_split(records, layout.key, layout.label).drop("label")
    data = materialise(records.join(split, layout.key), "split-records")
    model = families.fit_tree(data.where("split = 'train'"), params, layout)
    model.save(records.sparkSession, path)
    return model.score(data.where("split = 'test'"))


def order_return_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk of the test orders."""
    tables = [read_table(spark, data_dir, name) for name in ("orders", "lineitem", "customer")]
    records = materialise(order_records(*tables), "order-records")
    return score_holdout(records, ORDERS, dataset_dir(spark, data_dir, "models/order_returns"))
