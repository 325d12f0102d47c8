"""Splits, folds and model inputs of the labelled records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.functions.values import binary_outcome
from riskframe.operators import features, sampling
from riskframe.sources.tables import read_table


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patient_records")


def stratified_split(spark: SparkSession, data_dir: str, seed: int = sampling.SEED) -> DataFrame:
    return sampling.stratified_split(records(spark, data_dir), seed=seed)


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = sampling.SEED) -> DataFrame:
    split = sampling.stratified_split(records(spark, data_dir), seed=seed)
    return sampling.stratified_folds(split, seed=seed)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.split_summary(records(spark, data_dir))


def standardize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of the gap-filled numeric features, with statistics over all records."""
    df = records(spark, data_dir)
    model = features.FeatureEncoder(scale=True).fit(df)
    enc = dict(model.encoded_columns())
    return df.select(spec.KEY, *[enc[c].alias(f"z_{c}") for c in spec.NUMERIC])


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input per record: unscaled numerics, then one indicator per observed code level."""
    df = records(spark, data_dir)
    model = features.FeatureEncoder(scale=False).fit(df)
    enc = model.encoded_columns()
    return df.select(spec.KEY, binary_outcome(F.col(spec.LABEL)).alias("label"),
                     F.array(*[e for _, e in enc]).alias("features"))


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    df = records(spark, data_dir)
    model = features.FeatureEncoder(scale=False).fit(df)
    return spark.createDataFrame(model.name_rows(),
                                 "position int, feature_name string, source string, level int")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    df = records(spark, data_dir).select(binary_outcome(F.col(spec.LABEL)).alias("label"))
    return features.class_weights(df)


# Reference SQL (DuckDB) for the class weights.
CLASS_WEIGHTS_SQL = """
SELECT y AS label, count(*) AS count, (SELECT count(*) FROM patient_records) / (2.0 * count(*)) AS weight
FROM (SELECT CASE WHEN target > 0 THEN 1 ELSE 0 END AS y FROM patient_records) GROUP BY y
"""
