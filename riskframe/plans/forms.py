"""A registry of intake forms: the current version of each, kept up to date as uploads arrive."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.operators import cleaning
from riskframe.session import dataset_dir, read_if_exists
from riskframe.sources.tables import read_table, spread

FORM_COLUMNS = ("form_id", "clinic_id", "exam_ts", "received_at", "source_file", *spec.CLINICAL, "notes")


def current_forms(versions: DataFrame) -> DataFrame:
    """The latest version of each form, with the names of the clinical columns that were ever corrected.

    ``versions`` holds distinct raw rows.  The latest ``received_at`` wins; on a tie, the row that is
    larger column by column.  All of it is one aggregation with partial results, so a form with very
    many versions never gathers in one task.
    """
    raw = F.struct("received_at", F.struct(*versions.columns).alias("row"))
    parsed = cleaning.parse_intake(versions.withColumn("_raw", raw), with_counts=False)
    differs = [F.when((F.min(c) != F.max(c)) | F.count(c).between(1, F.count("*") - 1), F.lit(c)) for c in spec.CLINICAL]
    others = [c for c in FORM_COLUMNS if c != "form_id"]
    forms = parsed.groupBy("form_id").agg(
        F.max_by(F.struct(*others), F.col("_raw")).alias("_current"), F.count("*").alias("versions"),
        F.min("received_at").alias("first_received_at"), F.array_compact(F.array(*differs)).alias("changed"))
    return forms.select("form_id", "_current.*", "versions", "first_received_at", "changed")


def merge_uploads(spark: SparkSession, uploads: DataFrame, registry: str, restart: bool = False) -> DataFrame:
    """Add uploads to the registry folder and return its current forms; ``restart`` begins an empty one.

    The folder keeps every distinct raw row.  Only rows that it lacks are appended, so a merge that was
    interrupted can be repeated, and any order of uploads gives the same forms.
    """
    kept = f"{registry}/versions"
    fresh = uploads.dropDuplicates()
    known = None if restart else read_if_exists(spark, kept)
    if known is not None:
        same = reduce(and_, [fresh[c].eqNullSafe(known[c]) for c in uploads.columns])
        fresh = fresh.join(known, same, "left_anti")
    fresh.write.mode("overwrite" if known is None else "append").parquet(kept)
    current_forms(spark.read.parquet(kept)).write.mode("overwrite").parquet(f"{registry}/current")
    return spark.read.parquet(f"{registry}/current")


def form_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the registry from all intake uploads of a data folder and return the current forms."""
    uploads = spread(read_table(spark, data_dir, "intake_forms"))
    return merge_uploads(spark, uploads, dataset_dir(spark, data_dir, "forms"), restart=True)
