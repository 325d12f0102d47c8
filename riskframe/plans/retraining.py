"""Quarterly retraining: each quarter's tree replaces the published one only if it does better on new records."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.functions.validation import validate
from riskframe.functions.values import risk_level
from riskframe.operators import metrics
from riskframe.plans import backtest, families, models, registry, training
from riskframe.session import dataset_dir, materialise
from riskframe.sources.tables import write_table

RUNS = "Quarterly Trees"
HISTORY = "quarter date, run int, n_train long, roc_auc double, published_run int, published_auc double, promoted boolean"


def run_path(folder: str, run: int) -> str:
    return f"{folder}/runs/{run:04d}"


def _auc(scored: DataFrame) -> float | None:
    found = metrics.roc_auc(scored.withColumn("all", F.lit(1)), ["all"]).first()
    return found["roc_auc"] if found else None


def promote_retrained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per quarter: its retrained tree, the tree published until then, and whether it took over.

    Every tree is saved under its run number.  The runs and their history are put into use in one
    step at the end, so an interrupted retraining leaves the earlier ones in force.
    """
    folder = dataset_dir(spark, data_dir, f"quarterly/{uuid.uuid4().hex}")
    records = backtest.by_quarter(spark, data_dir)
    runs = list(enumerate(backtest.windows(records), start=1))

    def retrain(job):
        run, (quarter, *_) = job
        tree = families.fit("Decision Tree", records.where(F.col("quarter") < quarter))
        tree.save(spark, run_path(folder, run))
        return _auc(tree.score(records.where(F.col("quarter") == quarter)))

    with ThreadPoolExecutor(training.THREADS) as pool:
        scores = list(pool.map(retrain, runs))
    rows, published = [], None
    for (run, (quarter, n_train, _)), score in zip(runs, scores):
        now = None
        if published:
            tree = families.TreeModel.load(spark, run_path(folder, published))
            now = _auc(tree.score(records.where(F.col("quarter") == quarter)))
        promoted = published is None or (score is not None and now is not None and score > now)
        rows.append((quarter, run, n_train, score, published, now, promoted))
        published = run if promoted else published
    write_table(spark.createDataFrame(rows, HISTORY).coalesce(1), f"{folder}/history")
    registry.publish(spark, data_dir, {RUNS: folder})
    return spark.read.parquet(f"{folder}/history")


def score_with_model_in_force(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every request scored by the tree that was in force when it was submitted; written as a table.

    A promoted tree is in force from the quarter after its own.  The trees are those of the published
    retraining, or of the one saved in ``folder``; a missing one is an error.
    """
    folder = folder or registry.find(spark, data_dir, RUNS)
    promoted = spark.read.parquet(f"{folder}/history").where("promoted").orderBy("run").collect()  # one row per quarter at most
    submitted = backtest.utc_quarter(F.col("submitted_at"))
    run = F.lit(None).cast("int")
    for row in promoted:
        run = F.when(submitted > F.lit(row["quarter"]), row["run"]).otherwise(run)
    checked = validate(models.requests(spark, data_dir), keep=("request_id", "submitted_at"))
    checked = materialise(checked.select("request_id", run.alias("run"), "is_valid", *spec.FEATURES), "checked-requests")
    scored = [families.TreeModel.load(spark, run_path(folder, row["run"])).add_scores(
        checked.where(F.col("is_valid") & (F.col("run") == row["run"])), ["request_id", "run"]) for row in promoted]
    unscored = checked.where(~F.col("is_valid") | F.col("run").isNull()).select(
        "request_id", "run", F.lit(None).cast("double").alias("probability_1"), F.lit(None).cast("int").alias("prediction"))
    p = F.col("probability_1")
    out = reduce(DataFrame.unionByName, scored, unscored).select(
        "request_id", "run", F.col("prediction").alias("predicted_risk_class"), F.round(p, 4).alias("heart_disease_probability"),
        F.when(p.isNull(), F.lit(spec.TIER_INVALID)).otherwise(risk_level(p)).alias("risk_level"))
    path = dataset_dir(spark, data_dir, "results/requests_in_force")
    write_table(out, path)
    return spark.read.parquet(path)
