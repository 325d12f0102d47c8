"""Cleaning of raw uploads and labelled records: parsing, repeats, nulls and gap filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.functions.values import binary_outcome, is_missing_text, is_number_text, strip


def normalise_name(name: str) -> str:
    return name.strip().lower()


def schema_check(columns: list[str], expected=spec.CLINICAL) -> list[tuple[str, str, int | None]]:
    """(column_name, status, position) for each expected and each extra column.

    Names compare after trimming and lower-casing; two columns that normalise
    to the same name are an error.
    """
    normal = [normalise_name(c) for c in columns]
    positions: dict[str, int] = {}
    for i, n in enumerate(normal, start=1):
        if n in positions:
            raise ValueError(f"columns {positions[n]} and {i} both normalise to {n!r}")
        positions[n] = i
    rows = [(e, "present" if e in positions else "missing", positions.get(e)) for e in expected]
    rows += [(n, "extra", p) for n, p in positions.items() if n not in expected]
    return rows


def require_columns(df: DataFrame, expected=spec.CLINICAL) -> DataFrame:
    """Normalise the column names and fail, naming them, if clinical columns are absent."""
    checks = schema_check(df.columns, expected)
    missing = [n for n, status, _ in checks if status == "missing"]
    if missing:
        raise ValueError(f"missing clinical columns: {', '.join(missing)}")
    return df.toDF(*[normalise_name(c) for c in df.columns])


def parse_intake(df: DataFrame, columns=spec.CLINICAL, with_counts: bool = True, lost_is_junk: bool = False) -> DataFrame:
    """Typed clinical values in place of the raw text, other columns unchanged.

    Adds n_missing (values null, empty or a missing token) and n_junk (values
    that are none of these and no number) when ``with_counts``.  With
    ``lost_is_junk``, numbers too large for a code column, which become null,
    count as junk too.  Trimming and
    parsing happen in their own projections so each regex runs once per value.
    """
    others = [c for c in df.columns if c not in columns]
    trimmed = df.select(*others, *[strip(F.col(c)).alias(c) for c in columns])
    parsed = trimmed.select(
        *others,
        *[F.when(is_number_text(F.col(c)), F.col(c).try_cast("double")).alias(f"_d_{c}")
          for c in columns],
        *[is_missing_text(F.col(c)).alias(f"_m_{c}") for c in columns])
    typed = {c: (F.col(f"_d_{c}") if c in spec.NUMERIC else F.col(f"_d_{c}").try_cast("int")).alias(c)
             for c in columns}
    cols: list[Column] = [typed.get(c, F.col(c)) for c in df.columns]
    if with_counts:
        n_missing = sum((F.col(f"_m_{c}").cast("int") for c in columns), F.lit(0))
        read = {c: F.col(f"_d_{c}").try_cast("int") if lost_is_junk and c not in spec.NUMERIC else F.col(f"_d_{c}") for c in columns}
        n_junk = sum(((~F.col(f"_m_{c}") & read[c].isNull()).cast("int") for c in columns),
                     F.lit(0))
        cols += [n_missing.cast("int").alias("n_missing"), n_junk.cast("int").alias("n_junk")]
    return parsed.select(*cols)


def keep_first_copy(df: DataFrame, content: list[str], key: str) -> DataFrame:
    """One row per group of rows equal in ``content`` (nulls equal): the smallest ``key``, plus copies.

    Grouping keeps one small buffer per group: the whole row of the smallest
    key and a count.  A group of a billion copies costs the same as one.
    """
    others = [c for c in df.columns if c not in content]
    grouped = df.groupBy(*content).agg(
        F.min_by(F.struct(*[F.col(c) for c in others]), F.col(key)).alias("_first"),
        F.count(F.lit(1)).alias("copies"))
    return grouped.select(*[F.col(f"_first.{c}") if c in others else F.col(c) for c in df.columns],
                          "copies")


def median_fill_values(df: DataFrame, numeric=spec.NUMERIC) -> DataFrame:
    """Exact median (interpolated), non-null and null counts of each numeric column.

    An exact median keeps a count of every distinct value in one task.  So approximate quantiles on either
    side of the middle come first, and values beyond them are replaced by them.  That leaves the middle as it
    is, and only the distinct values of about one row in 500 are counted.
    """
    values = {c: F.col(c).cast("double") for c in numeric}
    around = df.agg(*[F.percentile_approx(x, [0.499, 0.501], 10_000).alias(c) for c, x in values.items()]).first() if numeric else {}
    for c, x in values.items():
        if around[c]:
            low, high = map(F.lit, around[c])
            values[c] = F.when(x.isNotNull(), F.greatest(F.least(x, high), low))
    aggs = [F.struct(F.lit(c).alias("feature"), F.median(values[c]).alias("median"),
                     F.count(F.col(c)).alias("non_null"),
                     F.count_if(F.col(c).isNull()).alias("null_count")) for c in numeric]
    return df.agg(F.array(*aggs).alias("a")).select(F.explode("a").alias("s")).select("s.*")


def mode_fill_values(df: DataFrame, codes=spec.CODES + (spec.LABEL,), code_type: str = "int") -> DataFrame:
    """Most frequent non-null value of each code column (smallest on ties), its count and nulls.

    Counts are taken per (column, value) with map-side partial aggregation,
    so the shuffle carries one row per distinct value and task.
    """
    long = df.select(*[F.col(c).cast("long" if code_type == "int" else code_type).alias(c) for c in codes]).unpivot(
        [], list(codes), "feature", "value")
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.where(F.col("value").isNotNull()).groupBy("feature").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("b"))
    nulls = counts.where(F.col("value").isNull()).select("feature", F.col("n").alias("null_count"))
    names = df.sparkSession.createDataFrame([(c,) for c in codes], "feature string")
    return (names.join(best, "feature", "left").join(nulls, "feature", "left")
            .select("feature", F.col("b.value").cast(code_type).alias("mode"),
                    (-F.col("b.neg")).cast("long").alias("mode_count"),
                    F.coalesce(F.col("null_count"), F.lit(0)).cast("long").alias("null_count")))


def fill_values(df: DataFrame, numeric=spec.NUMERIC, codes=spec.CODES + (spec.LABEL,), code_type: str = "int") -> dict:
    """The fill value of each column: {column: value}.

    One value per column, so bringing them to the driver is bounded by the
    schema, not by rows; they become literals in the fill expression.
    """
    med = median_fill_values(df, numeric).select("feature", F.col("median").cast("string").alias("v"))
    mode = mode_fill_values(df, codes, code_type).select("feature", F.col("mode").cast("string").alias("v"))
    values = {r["feature"]: r["v"] for r in med.unionByName(mode).collect()}
    for c in codes:
        if values.get(c) is None:
            raise ValueError(f"column {c!r} has no non-null value to fill with")
    kind = int if code_type == "int" else str
    return {c: kind(v) if c in codes else None if v is None else float(v) for c, v in values.items()}


def fill_expr(c: str, value) -> Column:
    col = F.col(c)
    if value is None:
        return col.alias(c)
    return F.coalesce(col, F.lit(value).cast(col_type_for(c))).alias(c)


def col_type_for(c: str) -> str:
    return "double" if c in spec.NUMERIC else "int"


def apply_fill(df: DataFrame, values: dict, binarise_label: bool = True) -> DataFrame:
    """Replace nulls by the given values; map the graded label to 0/1 when asked."""
    cols = []
    for c in df.columns:
        if c in values:
            e = fill_expr(c, values[c])
            if c == spec.LABEL and binarise_label:
                e = binary_outcome(F.coalesce(F.col(c), F.lit(values[c]))).alias(c)
            cols.append(e)
        elif c == spec.LABEL and binarise_label:
            cols.append(binary_outcome(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def impute(df: DataFrame, numeric=spec.NUMERIC, codes=spec.CODES) -> DataFrame:
    """Fill numeric gaps with exact medians and code gaps with modes; binarise the label."""
    values = fill_values(df, numeric, codes)
    return apply_fill(df, values)
