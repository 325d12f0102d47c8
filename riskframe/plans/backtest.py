"""Do models trained on past visits hold up on the next quarter's patients?"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.functions.values import binary_outcome
from riskframe.operators import metrics
from riskframe.plans import families, training
from riskframe.plans.evaluation import utc_month
from riskframe.session import materialise
from riskframe.sources.tables import read_table

FAMILIES = ("Logistic Regression", "Decision Tree")


def utc_quarter(ts: Column) -> Column:
    """First day of the UTC calendar quarter of a timestamp."""
    return F.trunc(utc_month(ts), "quarter")


def by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records with the quarter of their visit, written once in files by quarter."""
    records = read_table(spark, data_dir, "patient_records")
    return materialise(records.select(spec.KEY, *spec.FEATURES, spec.LABEL, utc_quarter(F.col("visit_ts")).alias("quarter")), "by-quarter")


def windows(records: DataFrame) -> Iterator[tuple[date, int, int]]:
    """(quarter, earlier records, own records) for each quarter whose earlier records have both outcomes.

    The counts are carried from quarter to quarter, so the records are counted once.
    """
    outcome = binary_outcome(F.col(spec.LABEL))
    counts = records.groupBy("quarter").agg(F.count_if(outcome == 0).alias("zeros"), F.count_if(outcome == 1).alias("ones"))
    zeros = ones = 0
    for row in counts.orderBy("quarter").collect():  # one row per quarter
        if zeros and ones:
            yield row["quarter"], zeros + ones, row["zeros"] + row["ones"]
        zeros, ones = zeros + row["zeros"], ones + row["ones"]


def temporal_backtest(spark: SparkSession, data_dir: str, fits: dict[str, Callable[[DataFrame], object]] | None = None) -> DataFrame:
    """Metrics of each model on each quarter's records, fitted on all records of earlier quarters alone."""
    fits = fits or {name: families.FITS[name] for name in FAMILIES}
    records = by_quarter(spark, data_dir)
    jobs = [(name, *window) for window in windows(records) for name in fits]
    if not jobs:
        return spark.createDataFrame([], "model string, quarter date, n_train long, n_test long, accuracy double, "
                                         "precision double, recall double, f1_score double, roc_auc double")

    def one(job):
        name, quarter, n_train, n_test = job
        scored = fits[name](records.where(F.col("quarter") < quarter)).score(records.where(F.col("quarter") == quarter))
        return scored.select(F.lit(name).alias("model"), F.lit(quarter).alias("quarter"), F.lit(n_train).cast("long").alias("n_train"),
                             F.lit(n_test).cast("long").alias("n_test"), "label", "prediction", "probability")

    with ThreadPoolExecutor(training.THREADS) as pool:
        scored = materialise(reduce(DataFrame.unionByName, pool.map(one, jobs)), "backtest")
    groups = ["model", "quarter", "n_train", "n_test"]
    found = metrics.classification_metrics(scored, groups).join(metrics.roc_auc(scored, groups).select(*groups, "roc_auc"), groups)
    return found.select(*groups, *training.METRICS)
