"""Raw intake uploads: schema checks, parsing, repeats and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.operators import cleaning
from riskframe.sources.tables import read_table, spread


def intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "intake_forms")


def intake_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake uploads spread over all cores before regex parsing."""
    return spread(intake(spark, data_dir))


def parse_intake_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every intake row with typed clinical values and per-row counts of missing and junk values."""
    df = cleaning.require_columns(intake_for_parsing(spark, data_dir))
    parsed = cleaning.parse_intake(df)
    return parsed.select("form_id", "received_at", *spec.CLINICAL, "n_missing", "n_junk")


def intake_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each expected clinical column as present or missing, and each other column as extra."""
    df = intake(spark, data_dir)
    rows = cleaning.schema_check(df.columns)
    return spark.createDataFrame(rows, "column_name string, status string, position int")


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and rows that repeat an earlier one in every column.

    Distinct rows are counted by grouping on all columns; partial aggregation
    collapses repeats within each task before the shuffle.
    """
    df = intake(spark, data_dir)
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    distinct = df.groupBy(*df.columns).agg(F.lit(1).alias("_g")).agg(
        F.count(F.lit(1)).alias("distinct_rows"))
    return (rows.withColumn("_k", F.lit(1))
            .join(F.broadcast(distinct.withColumn("_k", F.lit(1))), "_k")
            .select("rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows")))


def approx_column_profile(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Per column: exact null count, HyperLogLog distinct estimate, text range.

    Each column gets a DataSketches HLL sketch of 2^lg_k buckets (a compact
    object of a few kilobytes, merged across tasks), so memory does not grow
    with the data.  At lg_k = 14 the relative standard error is below 1 %,
    and small counts are kept exactly in the sketch's list mode.
    """
    df = intake(spark, data_dir)
    kinds = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = []
    for c in df.columns:
        is_text = kinds[c] == "string"
        # Sketches take strings, integers and binaries; other types hash by their text form.
        value = F.col(c) if kinds[c] in ("string", "bigint", "int") else F.col(c).cast("string")
        aggs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count_if(F.col(c).isNull()).alias("null_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias("distinct_approx"),
            # Spark compares strings by UTF-8 bytes, which is code point order.
            (F.min(F.col(c)) if is_text else F.lit(None).cast("string")).alias("min_text"),
            (F.max(F.col(c)) if is_text else F.lit(None).cast("string")).alias("max_text"),
        ))
    return df.agg(F.array(*aggs).alias("a")).select(F.explode("a").alias("s")).select("s.*")


# Reference SQL (DuckDB) for the repeat count.
DUPLICATE_COUNT_SQL = """
SELECT (SELECT count(*) FROM intake_forms) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM intake_forms)) AS distinct_rows,
       (SELECT count(*) FROM intake_forms)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM intake_forms)) AS duplicate_rows
"""


def intake_clinic_quality(spark: SparkSession, data_dir: str, late_days: int = 30) -> DataFrame:
    """Per clinic: upload rows, share of clinical values missing or junk, and share arriving late.

    A value is missing when null, empty or a missing-value token, junk when it
    is none of these and no number.  A row is late when it was received more
    than ``late_days`` after the exam.  Counting is a partial aggregation by
    clinic, so a clinic sending a third of all rows only grows per-task
    counters; clinic details are joined to the per-clinic result.
    """
    df = cleaning.require_columns(intake_for_parsing(spark, data_dir))
    parsed = cleaning.parse_intake(df)
    late = (F.unix_micros("received_at") - F.unix_micros("exam_ts")) > late_days * 86_400_000_000
    per = parsed.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("n_missing").alias("_missing"),
        F.sum("n_junk").alias("_junk"),
        F.count_if(late).alias("late_rows"))
    cells = F.col("rows") * len(spec.CLINICAL)
    clinics = read_table(spark, data_dir, "clinics").select("clinic_id", "clinic_code")
    return per.join(clinics, "clinic_id", "left").select(
        "clinic_id", "clinic_code", "rows",
        F.round(100.0 * F.col("_missing") / cells, 2).alias("missing_pct"),
        F.round(100.0 * F.col("_junk") / cells, 2).alias("junk_pct"),
        F.round(100.0 * F.col("late_rows") / F.col("rows"), 2).alias("late_pct"))
