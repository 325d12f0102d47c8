"""Readers for the clinical tables and writers for job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("clinics", "intake_forms", "patient_records", "score_requests", "model_predictions")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of a data folder.

    The scan is lazy: Catalyst prunes its columns and pushes filters into the
    Parquet reader for whatever the caller builds on top.
    """
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a DataFrame that arrives in fewer partitions than the cluster has cores.

    A single large Parquet row group is one split, so everything after the
    scan would run in one task.  Used before CPU-heavy row-local work (text
    parsing and validation with regular expressions), where a round-robin
    repartition lets every core take part; aggregations do not need it, as
    their partial aggregation already runs inside the scan task.  On a
    cluster reading many files the condition is false and no shuffle is added.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a result table, replacing an earlier one at the same path."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed UTF-8 CSV uploads with every value as text, header names trimmed and lower-cased.

    Quoted values may hold commas, doubled quotes and line breaks, so each file is read by one task.
    An empty field is null.  Input without data rows, two headers that normalise to the same name,
    and files of one folder whose headers differ are errors.
    """
    df = (spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
          .option("escape", '"').option("enforceSchema", False).csv(path))
    names = [c.lstrip("\ufeff").strip().lower() for c in df.columns]
    seen = set()
    for n in names:
        if n in seen:
            raise ValueError(f"two columns normalise to the same name: {n!r}")
        seen.add(n)
    if not names or df.isEmpty():
        raise ValueError(f"no data rows in {path}")
    df = df.toDF(*names)
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in names])


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a JSON report written by a job; a missing report reads as an empty table."""
    from riskframe.session import read_if_exists

    saved = read_if_exists(spark, path, fmt="json")
    if saved is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(path)
