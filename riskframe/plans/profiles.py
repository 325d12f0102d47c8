"""Profiles of the labelled patient records (one function per report).

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing is computed until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.functions.values import binary_outcome, code_label
from riskframe.operators import cleaning, profiling
from riskframe.sources.tables import read_table


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patient_records")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of records with and without disease."""
    return profiling.class_distribution(records(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role, range and exact distinct count of each clinical column."""
    return profiling.column_profile(records(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first records by key with the table's row count and distinct label count.

    The first rows come from a top-k (``TakeOrderedAndProject``), so only k
    rows per task reach the final merge.
    """
    df = records(spark, data_dir)
    head = df.orderBy(spec.KEY).limit(n)
    totals = df.agg(F.count(F.lit(1)).alias("total_rows"),
                    F.count_distinct(spec.LABEL).alias("distinct_targets"))
    # One totals row: attached by a broadcast join on a constant key.
    return (head.withColumn("_k", F.lit(1))
            .join(F.broadcast(totals.withColumn("_k", F.lit(1))), "_k").drop("_k"))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_columns(records(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_summary(records(spark, data_dir))


def summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.summary_by_class(records(spark, data_dir))


def class_mean_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.class_mean_gap(records(spark, data_dir))


def crosstab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.crosstab_counts(records(spark, data_dir))


def crosstab_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.crosstab_rates(records(spark, data_dir))


def category_positive_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disease prevalence per code level, each group of re-entered copies counted once."""
    df = records(spark, data_dir)
    kept = df.select(*spec.CLINICAL).dropDuplicates(list(spec.CLINICAL))
    return profiling.positive_rates(kept)


def iqr_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.iqr_outlier_summary(records(spark, data_dir))


def iqr_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.iqr_outlier_rows(records(spark, data_dir))


CORRELATION_COLUMNS = spec.CLINICAL


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every pair of clinical columns, the label binarised."""
    df = records(spark, data_dir).withColumn(spec.LABEL, binary_outcome(F.col(spec.LABEL)))
    return profiling.correlation_matrix(df, list(CORRELATION_COLUMNS))


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.label_correlation(records(spark, data_dir))


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.histogram_bins(records(spark, data_dir))


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.density_curve(records(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.box_stats(records(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(records(spark, data_dir))


def median_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.median_fill_values(records(spark, data_dir))


def mode_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.mode_fill_values(records(spark, data_dir))


def impute_patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with numeric gaps filled by exact medians, code gaps by modes, label 0/1."""
    return cleaning.impute(records(spark, data_dir))


def distinct_clinical_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per distinct clinical content: the smallest record_id, with the group size."""
    return cleaning.keep_first_copy(records(spark, data_dir), list(spec.CLINICAL), spec.KEY)


def decode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    df = records(spark, data_dir)
    outcome = F.when(F.col(spec.LABEL) > 0, F.lit(spec.OUTCOME_LABELS[1])).otherwise(
        F.lit(spec.OUTCOME_LABELS[0]))
    return df.select(
        spec.KEY,
        *[code_label(c, F.col(c)).alias(f"{c}_label")
          for c in ("sex", "cp", "exang", "thal", "slope", "restecg")],
        F.when(F.col(spec.LABEL).isNotNull(), outcome).alias("target_label"))


def cohort_filter_counts(spark: SparkSession, data_dir: str, age_min: float | None = 45,
                         age_max: float | None = 65, sex: int | None = 1,
                         outcome: int | None = None) -> DataFrame:
    """Records inside a cohort filter (inclusive age range, sex, outcome) against all records.

    An unset filter keeps everything; a null value never matches a set filter.
    """
    df = records(spark, data_dir)
    cond = F.lit(True)
    if age_min is not None:
        cond = cond & (F.col("age") >= age_min)
    if age_max is not None:
        cond = cond & (F.col("age") <= age_max)
    if sex is not None:
        cond = cond & (F.col("sex") == sex)
    if outcome is not None:
        cond = cond & (binary_outcome(F.col(spec.LABEL)) == outcome)
    agg = df.agg(F.count_if(F.coalesce(cond, F.lit(False))).alias("matched_rows"),
                 F.count(F.lit(1)).alias("total_rows"))
    return agg.select("matched_rows", "total_rows",
                      F.round(F.try_divide(100.0 * F.col("matched_rows"), F.col("total_rows")), 2)
                      .alias("matched_pct"))


def clinic_positive_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and prevalence per clinic, with clinic details.

    Counting is a partial aggregation by clinic, so a clinic holding a third
    of all rows only adds to per-task counters; the clinic table is joined to
    the per-clinic result, not to the records.
    """
    df = records(spark, data_dir)
    clinics = read_table(spark, data_dir, "clinics").select("clinic_id", "clinic_code", "country")
    per = df.groupBy("clinic_id").agg(F.count(F.lit(1)).alias("records"),
                                      F.count_if(F.col(spec.LABEL) > 0).alias("positives"))
    # The per-clinic table has one row per clinic, so a window over all of it is bounded.
    out = per.join(clinics, "clinic_id", "left").withColumn(
        "_all", F.sum("records").over(Window.partitionBy()))
    return out.select(
        "clinic_id", "clinic_code", "country", "records", "positives",
        F.round(100.0 * F.col("positives") / F.col("records"), 2).alias("positive_pct"),
        F.round(100.0 * F.col("records") / F.col("_all"), 2).alias("share_pct"))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str,
                             relative_error: float = 0.001) -> DataFrame:
    """Quartiles from a fixed-size sketch (``percentile_approx``), for very large tables.

    The sketch's rank error is 1/accuracy of the row count; an accuracy of
    10,000 gives 0.0001 * n, well inside a 0.01 * n budget, in bounded memory.
    """
    df = records(spark, data_dir)
    accuracy = int(1 / relative_error) * 10
    probs = [0.25, 0.5, 0.75]
    aggs = [F.struct(F.lit(c).alias("feature"),
                     F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias("v")
                     ).alias(c) for c in spec.NUMERIC]
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[F.col(c) for c in spec.NUMERIC])).alias("s"))
    return long.select("s.feature", F.posexplode("s.v").alias("i", "value")).select(
        "feature", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
        "value")


# Reference SQL (DuckDB, over the tables registered as views) stating what some
# of these reports return; tests compare the Spark results with it.

CLASS_DISTRIBUTION_SQL = """
SELECT l.label, CASE l.label WHEN 0 THEN 'No Heart Disease' ELSE 'Heart Disease Present' END AS label_name,
       CAST(count(p.record_id) AS BIGINT) AS count,
       round(100.0 * count(p.record_id) / (SELECT count(*) FROM patient_records), 2) AS pct
FROM (SELECT 0 AS label UNION ALL SELECT 1) l
LEFT JOIN patient_records p ON (CASE WHEN p.target > 0 THEN 1 ELSE 0 END) = l.label
GROUP BY l.label
"""

MEDIAN_FILL_VALUES_SQL = """
WITH t AS (SELECT age, trestbps, chol, thalach, oldpeak FROM patient_records)
SELECT f AS feature, quantile_cont(v, 0.5) AS median, count(v) AS non_null,
       count(*) - count(v) AS null_count
FROM t UNPIVOT INCLUDE NULLS (v FOR f IN (age, trestbps, chol, thalach, oldpeak))
GROUP BY f
"""

MODE_FILL_VALUES_SQL = """
WITH t AS (SELECT sex, cp, fbs, restecg, exang, slope, ca, thal, target FROM patient_records),
long AS (
  SELECT f, v FROM t
  UNPIVOT INCLUDE NULLS (v FOR f IN (sex, cp, fbs, restecg, exang, slope, ca, thal, target))
), counts AS (SELECT f, v, count(*) AS n FROM long GROUP BY f, v),
best AS (SELECT f, v, n, row_number() OVER (PARTITION BY f ORDER BY n DESC, v) AS rk
         FROM counts WHERE v IS NOT NULL)
SELECT b.f AS feature, CAST(b.v AS INTEGER) AS mode, b.n AS mode_count,
       coalesce((SELECT n FROM counts c WHERE c.f = b.f AND c.v IS NULL), 0) AS null_count
FROM best b WHERE rk = 1
"""

CROSSTAB_COUNTS_SQL = """
WITH long AS (
  UNPIVOT (SELECT sex, cp, fbs, restecg, exang, slope, ca, thal,
                  CASE WHEN target > 0 THEN 1 ELSE 0 END AS y FROM patient_records)
  ON sex, cp, fbs, restecg, exang, slope, ca, thal INTO NAME feature VALUE level
)
SELECT feature, CAST(level AS INTEGER) AS level, count(*) FILTER (WHERE y = 0) AS n_0,
       count(*) FILTER (WHERE y = 1) AS n_1
FROM long WHERE level IS NOT NULL GROUP BY feature, level
"""

CROSSTAB_RATES_SQL = """
SELECT feature, level, round(100.0 * n_0 / (n_0 + n_1), 2) AS pct_0,
       round(100.0 * n_1 / (n_0 + n_1), 2) AS pct_1
FROM (""" + CROSSTAB_COUNTS_SQL + """)
"""

CATEGORY_POSITIVE_RATES_SQL = """
WITH kept AS (SELECT DISTINCT age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang,
                              oldpeak, slope, ca, thal, target FROM patient_records),
long AS (
  UNPIVOT (SELECT sex, cp, fbs, restecg, exang, slope, ca, thal,
                  CASE WHEN target > 0 THEN 1 ELSE 0 END AS y FROM kept)
  ON sex, cp, fbs, restecg, exang, slope, ca, thal INTO NAME feature VALUE level
)
SELECT feature, CAST(level AS INTEGER) AS level, count(*) AS rows, sum(y) AS positives,
       round(100.0 * sum(y) / count(*), 2) AS positive_pct
FROM long WHERE level IS NOT NULL GROUP BY feature, level
"""

COHORT_FILTER_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE age BETWEEN 45 AND 65 AND sex = 1) AS matched_rows,
       count(*) AS total_rows,
       round(100.0 * count(*) FILTER (WHERE age BETWEEN 45 AND 65 AND sex = 1) / count(*), 2)
         AS matched_pct
FROM patient_records
"""

CLINIC_POSITIVE_RATES_SQL = """
SELECT p.clinic_id, c.clinic_code, c.country, count(*) AS records,
       count(*) FILTER (WHERE p.target > 0) AS positives,
       round(100.0 * count(*) FILTER (WHERE p.target > 0) / count(*), 2) AS positive_pct,
       round(100.0 * count(*) / (SELECT count(*) FROM patient_records), 2) AS share_pct
FROM patient_records p LEFT JOIN clinics c USING (clinic_id)
GROUP BY p.clinic_id, c.clinic_code, c.country
"""

NUMERIC_SUMMARY_SQL = """
SELECT f AS feature, avg(v) AS mean, stddev_samp(v) AS std, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr, min(v) AS min, max(v) AS max
FROM (UNPIVOT (SELECT age, trestbps, chol, thalach, oldpeak FROM patient_records)
      ON age, trestbps, chol, thalach, oldpeak INTO NAME f VALUE v)
GROUP BY f
"""

CLASS_MEAN_GAP_SQL = """
SELECT f AS feature, avg(v) FILTER (WHERE y = 0) AS mean_0, avg(v) FILTER (WHERE y = 1) AS mean_1,
       avg(v) FILTER (WHERE y = 1) - avg(v) FILTER (WHERE y = 0) AS gap
FROM (UNPIVOT (SELECT age, trestbps, chol, thalach, oldpeak,
                      CASE WHEN target > 0 THEN 1 ELSE 0 END AS y FROM patient_records)
      ON age, trestbps, chol, thalach, oldpeak INTO NAME f VALUE v)
GROUP BY f
"""

IQR_OUTLIER_SUMMARY_SQL = """
WITH long AS (UNPIVOT (SELECT age, trestbps, chol, thalach, oldpeak FROM patient_records)
              ON age, trestbps, chol, thalach, oldpeak INTO NAME f VALUE v),
q AS (SELECT f, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM long GROUP BY f)
SELECT q.f AS feature, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower,
       q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count(*) FROM long l WHERE l.f = q.f
          AND (l.v < q1 - 1.5 * (q3 - q1) OR l.v > q3 + 1.5 * (q3 - q1))) AS outliers,
       100.0 * (SELECT count(*) FROM long l WHERE l.f = q.f
          AND (l.v < q1 - 1.5 * (q3 - q1) OR l.v > q3 + 1.5 * (q3 - q1)))
         / (SELECT count(*) FROM patient_records) AS outlier_pct
FROM q
"""

DISTINCT_CLINICAL_RECORDS_SQL = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, count(*) OVER w AS copies, row_number() OVER (w ORDER BY record_id) AS rk
  FROM patient_records
  WINDOW w AS (PARTITION BY age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak,
                            slope, ca, thal, target)
) WHERE rk = 1
"""

DECODE_CATEGORIES_SQL = """
SELECT record_id,
  CASE sex WHEN 0 THEN 'Female (0)' WHEN 1 THEN 'Male (1)' END AS sex_label,
  CASE cp WHEN 0 THEN 'Typical Angina (0)' WHEN 1 THEN 'Atypical Angina (1)'
          WHEN 2 THEN 'Non-Anginal (2)' WHEN 3 THEN 'Asymptomatic (3)' END AS cp_label,
  CASE exang WHEN 0 THEN 'No Angina (0)' WHEN 1 THEN 'Angina Present (1)' END AS exang_label,
  CASE thal WHEN 1 THEN 'Normal (1)' WHEN 2 THEN 'Fixed Defect (2)'
            WHEN 3 THEN 'Reversible Defect (3)' END AS thal_label,
  CASE slope WHEN 0 THEN 'Upsloping (0)' WHEN 1 THEN 'Flat (1)' WHEN 2 THEN 'Downsloping (2)'
             END AS slope_label,
  CASE restecg WHEN 0 THEN 'Normal (0)' WHEN 1 THEN 'ST-T Abnormality (1)'
               WHEN 2 THEN 'LV Hypertrophy (2)' END AS restecg_label,
  CASE WHEN target > 0 THEN 'Heart Disease Present' ELSE 'No Heart Disease' END AS target_label
FROM patient_records
"""

DATASET_OVERVIEW_SQL = """
SELECT *, (SELECT count(*) FROM patient_records) AS total_rows,
       (SELECT count(DISTINCT target) FROM patient_records) AS distinct_targets
FROM patient_records ORDER BY record_id LIMIT 10
"""

SUMMARY_BY_CLASS_SQL = """
SELECT f AS feature, y AS label, count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, quantile_cont(v, 0.5) AS median,
       min(v) AS min, max(v) AS max
FROM (UNPIVOT (SELECT age, trestbps, chol, thalach, oldpeak,
                      CASE WHEN target > 0 THEN 1 ELSE 0 END AS y FROM patient_records)
      ON age, trestbps, chol, thalach, oldpeak INTO NAME f VALUE v)
GROUP BY f, y
"""

NULL_COUNTS_SQL = """
WITH per AS (
SELECT 'record_id' AS column_name, count(*) - count(record_id) AS null_count FROM patient_records
UNION ALL SELECT 'patient_id' AS column_name, count(*) - count(patient_id) AS null_count FROM patient_records
UNION ALL SELECT 'clinic_id' AS column_name, count(*) - count(clinic_id) AS null_count FROM patient_records
UNION ALL SELECT 'visit_ts' AS column_name, count(*) - count(visit_ts) AS null_count FROM patient_records
UNION ALL SELECT 'age' AS column_name, count(*) - count(age) AS null_count FROM patient_records
UNION ALL SELECT 'sex' AS column_name, count(*) - count(sex) AS null_count FROM patient_records
UNION ALL SELECT 'cp' AS column_name, count(*) - count(cp) AS null_count FROM patient_records
UNION ALL SELECT 'trestbps' AS column_name, count(*) - count(trestbps) AS null_count FROM patient_records
UNION ALL SELECT 'chol' AS column_name, count(*) - count(chol) AS null_count FROM patient_records
UNION ALL SELECT 'fbs' AS column_name, count(*) - count(fbs) AS null_count FROM patient_records
UNION ALL SELECT 'restecg' AS column_name, count(*) - count(restecg) AS null_count FROM patient_records
UNION ALL SELECT 'thalach' AS column_name, count(*) - count(thalach) AS null_count FROM patient_records
UNION ALL SELECT 'exang' AS column_name, count(*) - count(exang) AS null_count FROM patient_records
UNION ALL SELECT 'oldpeak' AS column_name, count(*) - count(oldpeak) AS null_count FROM patient_records
UNION ALL SELECT 'slope' AS column_name, count(*) - count(slope) AS null_count FROM patient_records
UNION ALL SELECT 'ca' AS column_name, count(*) - count(ca) AS null_count FROM patient_records
UNION ALL SELECT 'thal' AS column_name, count(*) - count(thal) AS null_count FROM patient_records
UNION ALL SELECT 'target' AS column_name, count(*) - count(target) AS null_count FROM patient_records
), n AS (SELECT count(*) AS rows FROM patient_records)
SELECT column_name, null_count, round(100.0 * null_count / rows, 2) AS null_pct FROM per, n
UNION ALL
SELECT '*', sum(null_count), round(100.0 * sum(null_count) / (max(rows) * 18), 2) FROM per, n
"""

COLUMN_PROFILE_SQL = """
SELECT 'age' AS column_name, 'numeric' AS role, 'double' AS data_type, CAST(min(age) AS DOUBLE) AS min_value, CAST(max(age) AS DOUBLE) AS max_value, count(DISTINCT age) AS distinct_count, count(*) - count(age) AS null_count FROM patient_records
UNION ALL SELECT 'sex' AS column_name, 'binary' AS role, 'int' AS data_type, CAST(min(sex) AS DOUBLE) AS min_value, CAST(max(sex) AS DOUBLE) AS max_value, count(DISTINCT sex) AS distinct_count, count(*) - count(sex) AS null_count FROM patient_records
UNION ALL SELECT 'cp' AS column_name, 'categorical' AS role, 'int' AS data_type, CAST(min(cp) AS DOUBLE) AS min_value, CAST(max(cp) AS DOUBLE) AS max_value, count(DISTINCT cp) AS distinct_count, count(*) - count(cp) AS null_count FROM patient_records
UNION ALL SELECT 'trestbps' AS column_name, 'numeric' AS role, 'double' AS data_type, CAST(min(trestbps) AS DOUBLE) AS min_value, CAST(max(trestbps) AS DOUBLE) AS max_value, count(DISTINCT trestbps) AS distinct_count, count(*) - count(trestbps) AS null_count FROM patient_records
UNION ALL SELECT 'chol' AS column_name, 'numeric' AS role, 'double' AS data_type, CAST(min(chol) AS DOUBLE) AS min_value, CAST(max(chol) AS DOUBLE) AS max_value, count(DISTINCT chol) AS distinct_count, count(*) - count(chol) AS null_count FROM patient_records
UNION ALL SELECT 'fbs' AS column_name, 'binary' AS role, 'int' AS data_type, CAST(min(fbs) AS DOUBLE) AS min_value, CAST(max(fbs) AS DOUBLE) AS max_value, count(DISTINCT fbs) AS distinct_count, count(*) - count(fbs) AS null_count FROM patient_records
UNION ALL SELECT 'restecg' AS column_name, 'categorical' AS role, 'int' AS data_type, CAST(min(restecg) AS DOUBLE) AS min_value, CAST(max(restecg) AS DOUBLE) AS max_value, count(DISTINCT restecg) AS distinct_count, count(*) - count(restecg) AS null_count FROM patient_records
UNION ALL SELECT 'thalach' AS column_name, 'numeric' AS role, 'double' AS data_type, CAST(min(thalach) AS DOUBLE) AS min_value, CAST(max(thalach) AS DOUBLE) AS max_value, count(DISTINCT thalach) AS distinct_count, count(*) - count(thalach) AS null_count FROM patient_records
UNION ALL SELECT 'exang' AS column_name, 'binary' AS role, 'int' AS data_type, CAST(min(exang) AS DOUBLE) AS min_value, CAST(max(exang) AS DOUBLE) AS max_value, count(DISTINCT exang) AS distinct_count, count(*) - count(exang) AS null_count FROM patient_records
UNION ALL SELECT 'oldpeak' AS column_name, 'numeric' AS role, 'double' AS data_type, CAST(min(oldpeak) AS DOUBLE) AS min_value, CAST(max(oldpeak) AS DOUBLE) AS max_value, count(DISTINCT oldpeak) AS distinct_count, count(*) - count(oldpeak) AS null_count FROM patient_records
UNION ALL SELECT 'slope' AS column_name, 'categorical' AS role, 'int' AS data_type, CAST(min(slope) AS DOUBLE) AS min_value, CAST(max(slope) AS DOUBLE) AS max_value, count(DISTINCT slope) AS distinct_count, count(*) - count(slope) AS null_count FROM patient_records
UNION ALL SELECT 'ca' AS column_name, 'categorical' AS role, 'int' AS data_type, CAST(min(ca) AS DOUBLE) AS min_value, CAST(max(ca) AS DOUBLE) AS max_value, count(DISTINCT ca) AS distinct_count, count(*) - count(ca) AS null_count FROM patient_records
UNION ALL SELECT 'thal' AS column_name, 'categorical' AS role, 'int' AS data_type, CAST(min(thal) AS DOUBLE) AS min_value, CAST(max(thal) AS DOUBLE) AS max_value, count(DISTINCT thal) AS distinct_count, count(*) - count(thal) AS null_count FROM patient_records
UNION ALL SELECT 'target' AS column_name, 'label' AS role, 'int' AS data_type, CAST(min(target) AS DOUBLE) AS min_value, CAST(max(target) AS DOUBLE) AS max_value, count(DISTINCT target) AS distinct_count, count(*) - count(target) AS null_count FROM patient_records
"""
