"""Intake cleaning job, raw CSV reading and the approximate profiles."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskframe import session, spec
from riskframe.plans import intake, jobs, profiles, training
from riskframe.sources.tables import read_raw_csv, read_report


def test_raw_csv_drops_bom_and_normalises_headers(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "raw.csv")
    # A made-up CSV upload for the test.
    with open(path, "w", encoding="utf-8-sig") as f:
        f.write(" Age ,SEX,cp\n63,1,?\nNA,0,3\n")
    df = read_raw_csv(spark, path)
    assert df.columns == ["age", "sex", "cp"]
    assert [r["age"] for r in df.collect()] == ["63", "NA"]
    with open(os.path.join(folder, "dup.csv"), "w", encoding="utf-8") as f:
        f.write("age, AGE\n1,2\n")
    with pytest.raises(ValueError):
        read_raw_csv(spark, os.path.join(folder, "dup.csv"))


def test_cleaning_fails_naming_missing_columns(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/intake_forms.parquet").drop("age", "thal")
    with pytest.raises(ValueError, match="age, thal"):
        jobs.clean_intake(raw)


def test_quality_report_is_consistent(spark, small_dir):
    rep = {(r["section"], r["column_name"], r["metric"]): r["value"]
           for r in jobs.intake_quality_report(spark, small_dir).collect()}
    raw = spark.read.parquet(f"{small_dir}/intake_forms.parquet")
    assert rep[("shape", "*", "rows_raw")] == raw.count()
    assert rep[("shape", "*", "columns_raw")] == len(raw.columns)
    assert rep[("shape", "*", "rows_clean")] == rep[("shape", "*", "rows_raw")] - rep[
        ("cleaning", "*", "duplicates_found")]
    n0, n1 = rep[("label", "0", "count")], rep[("label", "1", "count")]
    assert n0 + n1 == rep[("shape", "*", "rows_clean")]
    assert rep[("columns", "target", "max")] <= 1.0
    assert all(("cleaning", c, "fill_value") in rep for c in spec.CLINICAL)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_approximate_quantiles_within_rank_error(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    got = profiles.approx_numeric_quantiles(spark, folder).collect()
    recs = spark.read.parquet(f"{folder}/patient_records.parquet")
    for r in got:
        values = sorted(x[0] for x in recs.select(r["feature"]).where(F.col(r["feature"]).isNotNull()).collect())
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks and min(abs(k - r["p"] * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_approximate_distinct_counts_within_bounds(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    got = {r["column_name"]: r for r in intake.approx_column_profile(spark, folder).collect()}
    raw = spark.read.parquet(f"{folder}/intake_forms.parquet")
    exact = raw.agg(*[F.count_distinct(c).alias(c) for c in raw.columns]).first()
    nulls = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns]).first()
    for c in raw.columns:
        e, a = exact[c], got[c]["distinct_approx"]
        assert abs(a - e) <= (2 if e < 40 else 0.05 * e), c
        assert got[c]["null_count"] == nulls[c]


def test_clinic_quality_adds_up(spark, small_dir):
    per = intake.intake_clinic_quality(spark, small_dir).collect()
    parsed = intake.parse_intake_values(spark, small_dir)
    assert sum(r["rows"] for r in per) == parsed.count()
    total_missing = parsed.agg(F.sum("n_missing")).first()[0]
    approx = sum(r["missing_pct"] * r["rows"] * len(spec.CLINICAL) / 100.0 for r in per)
    assert abs(approx - total_missing) <= 0.01 * len(spec.CLINICAL) * len(per) + 1
    assert all(0.0 <= r["late_pct"] <= 100.0 for r in per)


def test_split_follows_a_growing_table(spark, small_dir, tmp_path):
    records = spark.read.parquet(f"{small_dir}/patient_records.parquet")
    path = str(tmp_path / "patient_records.parquet")
    for share in (records.limit(300), records):
        share.write.mode("overwrite").parquet(path)
        assert training.labelled(spark, str(tmp_path)).count() == share.count()


def test_interrupted_write_counts_as_nothing(spark, tmp_path):
    (tmp_path / "saved" / "_temporary").mkdir(parents=True)
    assert session.read_if_exists(spark, str(tmp_path / "saved")) is None


def test_report_is_written_next_to_the_clean_table(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/intake_forms.parquet")
    out = str(tmp_path / "intake")
    for rows in (raw, raw.limit(200)):  # a rerun replaces both
        clean = jobs.preprocess_intake(spark, rows, out)
        report = read_report(spark, f"{out}/quality_report", jobs.REPORT_SCHEMA)
        assert report.where("metric = 'rows_clean'").first()["value"] == clean.count()
        assert report.where("metric = 'rows_raw'").first()["value"] == rows.count()
        assert clean.where(" OR ".join(f"{c} IS NULL" for c in spec.CLINICAL)).isEmpty()


def test_csv_values_arrive_unchanged(spark, tmp_path):
    # A made-up upload: commas, quotes and a line break inside a value, and an empty one.
    text = '\ufeffNotes , Age\n"a, ""b""\nc",63\n,\n'
    (tmp_path / "up.csv").write_text(text, encoding="utf-8")
    got = read_raw_csv(spark, str(tmp_path / "up.csv"))
    assert [tuple(r) for r in got.select("notes", "age").collect()] == [('a, "b"\nc', "63"), (None, None)]


@pytest.mark.parametrize("content", ["", "age,sex\n"])
def test_csv_without_data_rows_is_an_error(spark, tmp_path, content):
    (tmp_path / "up.csv").write_text(content)
    with pytest.raises(ValueError, match="no data rows"):
        read_raw_csv(spark, str(tmp_path / "up.csv"))
