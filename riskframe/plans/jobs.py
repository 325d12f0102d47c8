"""End-to-end jobs: cleaning raw intake uploads, and profiling the labelled records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.functions.values import binary_outcome
from riskframe.operators import cleaning, profiling
from riskframe.session import dataset_dir, materialise
from riskframe.sources.tables import read_raw_csv, read_report, read_table, spread

_log = logging.getLogger(__name__)

REPORT_SCHEMA = "section string, column_name string, metric string, value double"
INTAKE_KEYS = {"form_id": "bigint", "clinic_id": "bigint", "exam_ts": "timestamp", "received_at": "timestamp"}
INTAKE_COLUMNS = (*INTAKE_KEYS, "source_file", *spec.CLINICAL, "notes")


def clean_intake(df: DataFrame) -> tuple[DataFrame, dict, DataFrame]:
    """Parse, drop exact repeats and fill gaps; returns (clean table, fill values, parsed distinct rows).

    Repeats are removed on the parsed values, nulls equal; ``dropDuplicates`` keeps one buffer per
    distinct row, so a row repeated a billion times costs the same as one.  The distinct rows are
    written once, and everything that follows reads them from there.
    """
    df = cleaning.require_columns(df)
    parsed = cleaning.parse_intake(df, with_counts=False)
    kept = materialise(parsed.dropDuplicates(parsed.columns), "parsed-intake")
    fills = cleaning.fill_values(kept, spec.NUMERIC, spec.CODES + (spec.LABEL,))
    return cleaning.apply_fill(kept, fills, binarise_label=True), fills, kept


def quality_report(raw: DataFrame, kept: DataFrame, clean: DataFrame, fills: dict) -> DataFrame:
    """Long-form audit of one cleaning run: shapes, repeats, nulls, fills, classes, column ranges.

    ``kept`` holds the parsed rows without repeats, ``clean`` the same rows after filling.
    """
    n_raw = raw.count()
    nulls = kept.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.CLINICAL]).first()
    stats = clean.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(spec.LABEL) == 1).alias("positives"),
                      *[F.struct(F.min(c).cast("double"), F.max(c).cast("double"),
                                 F.count_distinct(c).cast("double")).alias(c) for c in spec.CLINICAL]).first()
    n_clean = stats["rows"]
    repeats = float(n_raw - n_clean)
    rows = [("shape", "*", "rows_raw", float(n_raw)), ("shape", "*", "columns_raw", float(len(raw.columns))),
            ("shape", "*", "rows_clean", float(n_clean)),
            ("cleaning", "*", "duplicates_found", repeats), ("cleaning", "*", "duplicates_removed", repeats)]
    for c in spec.CLINICAL:
        fill = fills[c]
        rows += [("cleaning", c, "nulls_before_fill", float(nulls[c])),
                 ("cleaning", c, "fill_value", None if fill is None else float(fill))]
        rows += [("columns", c, metric, value) for metric, value in zip(("min", "max", "distinct"), stats[c])]
    for label, count in (("0", n_clean - stats["positives"]), ("1", stats["positives"])):
        rows += [("label", label, "count", float(count)), ("label", label, "percent", float(count))]
    table = raw.sparkSession.createDataFrame(rows, REPORT_SCHEMA)
    # Percentages are rounded by Spark, half away from zero, like every other report.
    percent = F.round(F.try_divide(100.0 * F.col("value"), F.lit(float(n_clean))), 2)
    return table.withColumn("value", F.when(F.col("metric") == "percent", percent).otherwise(F.col("value")))


def preprocess_intake(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean intake table (Parquet, replacing an earlier one) and its JSON quality report.

    The table is written first, then the report next to it.  A rerun replaces both.
    """
    clean, fills, kept = clean_intake(raw)
    clean.write.mode("overwrite").parquet(f"{out_dir}/processed")
    written = spark.read.parquet(f"{out_dir}/processed")
    report = quality_report(raw, kept, written, fills)
    report.coalesce(1).write.mode("overwrite").json(f"{out_dir}/quality_report")
    return written


def preprocess_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the intake uploads of a data folder into the work folder and return the clean table."""
    raw = spread(read_table(spark, data_dir, "intake_forms"))
    return preprocess_intake(spark, raw, dataset_dir(spark, data_dir, "intake")).select(*INTAKE_COLUMNS)


def intake_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the intake uploads and return the report that was written next to the clean table."""
    out = dataset_dir(spark, data_dir, "intake_audit")
    preprocess_intake(spark, spread(read_table(spark, data_dir, "intake_forms")), out)
    return read_report(spark, f"{out}/quality_report", REPORT_SCHEMA)


def preprocess_csv(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Clean CSV uploads as ``preprocess_intake`` does the intake table.

    An absent path, input without data rows and missing clinical columns are errors.  Columns beyond
    the clinical ones are kept and named in a warning.
    """
    raw = read_raw_csv(spark, path)
    extra = [name for name, status, _ in cleaning.schema_check(raw.columns) if status == "extra"]
    if extra:
        _log.warning("columns beyond the clinical ones are kept: %s", ", ".join(extra))
    kinds = {name: kind for name, kind in INTAKE_KEYS.items() if name in raw.columns}
    typed = cleaning.require_columns(raw).withColumns({name: F.col(name).cast(kind) for name, kind in kinds.items()})
    return preprocess_intake(spark, typed, out_dir)


PROFILES = (
    "class_distribution", "numeric_summary", "summary_by_class", "class_mean_gap",
    "crosstab_counts", "crosstab_rates", "iqr_outlier_summary", "iqr_outlier_rows",
    "correlation_matrix", "label_correlation", "histogram_bins", "density_curve", "box_stats",
)


def profile_cohort(spark: SparkSession, df: DataFrame, out_dir: str) -> DataFrame:
    """Run every profile over one persisted input and write each as a table under ``out_dir``.

    Returns one row per profile with its row count and output path.
    """
    df = df.persist()
    binarised = df.withColumn(spec.LABEL, binary_outcome(F.col(spec.LABEL)))
    tables = {
        "class_distribution": profiling.class_distribution(df),
        "numeric_summary": profiling.numeric_summary(df),
        "summary_by_class": profiling.summary_by_class(df),
        "class_mean_gap": profiling.class_mean_gap(df),
        "crosstab_counts": profiling.crosstab_counts(df),
        "crosstab_rates": profiling.crosstab_rates(df),
        "iqr_outlier_summary": profiling.iqr_outlier_summary(df),
        "iqr_outlier_rows": profiling.iqr_outlier_rows(df),
        "correlation_matrix": profiling.correlation_matrix(binarised, list(spec.CLINICAL)),
        "label_correlation": profiling.label_correlation(df),
        "histogram_bins": profiling.histogram_bins(df),
        "density_curve": profiling.density_curve(df),
        "box_stats": profiling.box_stats(df),
    }
    rows = []
    for name in PROFILES:
        path = f"{out_dir}/{name}"
        tables[name].write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    df.unpersist()
    return spark.createDataFrame(rows, "profile string, rows long, output string")


def profile_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = read_table(spark, data_dir, "patient_records")
    return profile_cohort(spark, recs, dataset_dir(spark, data_dir, "profiles"))
