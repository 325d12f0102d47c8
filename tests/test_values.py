"""Parsing, validation, labels, tiers and warning signs on small hand-built rows."""

import pytest
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.functions.values import (code_label, parse_code, parse_double, risk_level,
                                        value_state, warning_signs)
from riskframe.operators import cleaning


def test_parse_tokens_numbers_and_junk(spark):
    # Made-up raw values for the test, deliberately dirty.
    values = ["63", " 1.4\t", " 2.0 ", "2.5", "-1.9", "1e2", "+3", ".5", "?", "NA", "n/a",
              "NaN", "-nan", "#N/A N/A", "1.#IND", "", " ", None, "abc", "1,5", "0x1F", "1d",
              "٣", "Infinity", "nan "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", parse_double(F.col("v")).alias("d"), parse_code(F.col("v")).alias("i"),
                     value_state(F.col("v")).alias("s")).collect()
    got = {r["v"]: (r["d"], r["i"], r["s"]) for r in rows}
    assert got["63"] == (63.0, 63, "ok")
    assert got[" 1.4\t"] == (1.4, 1, "ok")
    assert got[" 2.0 "] == (2.0, 2, "ok")
    assert got["2.5"] == (2.5, 2, "ok")
    assert got["-1.9"] == (-1.9, -1, "ok")
    assert got["1e2"][0] == 100.0 and got["+3"][0] == 3.0 and got[".5"][0] == 0.5
    for token in ["?", "NA", "n/a", "NaN", "-nan", "#N/A N/A", "1.#IND", "", " ", None, "nan "]:
        assert got[token] == (None, None, "missing"), token
    for junk in ["abc", "1,5", "0x1F", "1d", "٣", "Infinity"]:
        assert got[junk] == (None, None, "junk"), junk


def test_missing_and_junk_counts_per_row(spark):
    cols = list(spec.CLINICAL)
    # A made-up raw upload row for the test.
    row = ["63", "?", "abc", "", None, "1", "0", "150", "1", "1.5", "2", "0", "3", "1"]
    df = spark.createDataFrame([tuple(row)], ", ".join(f"{c} string" for c in cols))
    out = cleaning.parse_intake(df).first()
    assert out["n_missing"] == 3 and out["n_junk"] == 1
    assert out["age"] == 63.0 and out["sex"] is None and out["cp"] is None


# A made-up low-risk request for the test; cases below change one or two fields.
LOW = dict(age="35", sex="1", cp="2", trestbps="108", chol="176", fbs="0", restecg="0",
           thalach="183", exang="0", oldpeak="0.2", slope="0", ca="0", thal="1")


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i, *[r.get(c) for c in spec.FEATURES]) for i, r in enumerate(rows)],
        "request_id long, " + ", ".join(f"{c} string" for c in spec.FEATURES))


def test_codes_too_large_count_as_junk_if_asked(spark):
    row = {c: "1" for c in spec.CLINICAL} | {"ca": "99999999999", "chol": "99999999999", "sex": "?"}
    df = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} string" for c in row))
    counts = [cleaning.parse_intake(df, lost_is_junk=lost).first() for lost in (False, True)]
    assert [(r["ca"], r["n_missing"], r["n_junk"]) for r in counts] == [(None, 1, 0), (None, 1, 1)]


def test_risk_levels_at_the_cut_offs(spark):
    df = spark.createDataFrame([(0.39996,), (0.40,), (0.6999,), (0.70,)], "p double")
    assert [r[0] for r in df.select(risk_level(F.col("p"))).collect()] == [
        "Low Predicted Risk", "Moderate Predicted Risk", "Moderate Predicted Risk",
        "High Predicted Risk"]


def test_warning_signs(spark):
    df = spark.createDataFrame(
        [(3, 3, 2, 1, 3.0, 115.9), (1, 1, 0, 0, 0.0, 175.0), (1, 1, 0, 0, 2.0, 130.0),
         (1, 1, 0, 0, 2.25, 129.0)],
        "thal int, cp int, ca int, exang int, oldpeak double, thalach double")
    rows = df.select(warning_signs(*[F.col(c) for c in df.columns]).alias("f")).collect()
    assert rows[0]["f"] == [
        "Reversible defect thalassemia (thal=3)", "Asymptomatic chest pain type (cp=3)",
        "2 major vessel(s) colored by fluoroscopy (ca>0)",
        "Presence of exercise-induced angina (exang=1)", "Elevated ST depression (3.0 mm)",
        "Reduced maximum heart rate achieved (115 bpm)"]
    assert rows[1]["f"] == []
    assert rows[2]["f"] == ["Elevated ST depression (2.0 mm)"]
    assert rows[3]["f"] == ["Elevated ST depression (2.3 mm)",
                            "Reduced maximum heart rate achieved (129 bpm)"]


def test_unlisted_codes_have_no_label(spark):
    df = spark.createDataFrame([(0,), (3,), (None,)], "thal int")
    assert [r[0] for r in df.select(code_label("thal", F.col("thal"))).collect()] == [
        None, "Reversible Defect (3)", None]


def test_schema_check_normalises_and_rejects_collisions():
    rows = cleaning.schema_check([" Age ", "SEX", "notes"], expected=("age", "sex", "cp"))
    assert rows == [("age", "present", 1), ("sex", "present", 2), ("cp", "missing", None),
                    ("notes", "extra", 3)]
    with pytest.raises(ValueError):
        cleaning.schema_check(["age", " AGE"])
