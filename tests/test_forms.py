"""The form registry: later uploads give the same forms as one run over all of them."""

from pyspark.sql import functions as F

from riskframe.plans import forms


def test_merging_in_parts_equals_one_run(spark, odd_dir, tmp_path):
    uploads = spark.read.parquet(f"{odd_dir}/intake_forms.parquet")
    early = F.pmod(F.xxhash64("received_at"), F.lit(3)) > 0
    whole = forms.merge_uploads(spark, uploads, str(tmp_path / "whole"))
    forms.merge_uploads(spark, uploads.where(~early), str(tmp_path / "parts"))
    merged = forms.merge_uploads(spark, uploads.where(early).union(uploads.limit(40)), str(tmp_path / "parts"))
    assert merged.count() == whole.count() == uploads.select("form_id").distinct().count()
    assert whole.exceptAll(merged).count() == 0


def test_latest_version_wins_and_corrections_are_named(spark, small_dir):
    row = spark.read.parquet(f"{small_dir}/intake_forms.parquet").limit(1).withColumns(
        {"age": F.lit("63"), "chol": F.lit("240"), "thal": F.lit("?"), "received_at": F.lit("2024-05-01 10:00:00").cast("timestamp")})
    # The same age written in another way is no correction; a filled gap is one.
    later = row.withColumns({"age": F.lit(" 63.0"), "chol": F.lit("250"), "thal": F.lit("2"),
                             "received_at": F.lit("2024-05-02 10:00:00").cast("timestamp")})
    got = forms.current_forms(later.union(row)).first()
    assert (got["chol"], got["thal"], got["versions"], got["changed"]) == (250.0, 2, 2, ["chol", "thal"])
    assert got["received_at"].day == 2 and got["first_received_at"].day == 1
