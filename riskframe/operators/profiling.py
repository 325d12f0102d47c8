"""Profiles of a labelled table: distributions, crosstabs, outliers, correlations.

Every profile is one or two aggregations over the whole table.  Wide
profiles are computed as a single ``agg`` over all columns (one scan, partial
aggregation on the map side) and only then reshaped to long rows, so the
shuffle carries one small buffer per column and task rather than rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.functions.values import binary_outcome


def with_outcome(df: DataFrame, label: str = spec.LABEL) -> DataFrame:
    return df.withColumn("_y", binary_outcome(F.col(label)))


def melt(df: DataFrame, columns, ids=(), value_type: str = "double",
         name: str = "feature", value: str = "value") -> DataFrame:
    """Long form ``(ids..., name, value)`` of the given columns, one row per input row and column."""
    return df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in columns]).unpivot(
        list(ids), list(columns), name, value)


def exact_quantiles(values: Column, probs) -> Column:
    """Quantiles interpolated at position p*(n-1) of the sorted non-null values.

    ``percentile`` keeps a count per distinct value in its aggregation
    buffer, so the memory it needs is bounded by the number of distinct
    values of a column, not by rows.
    """
    return F.percentile(values, list(probs))


def class_distribution(df: DataFrame, label: str = spec.LABEL) -> DataFrame:
    """Count and share of each outcome; both outcomes are always present."""
    counts = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) > 0).alias("n1"),
    )
    rows = counts.select(F.explode(F.array(
        F.struct(F.lit(0).alias("label"), (F.col("n") - F.col("n1")).alias("count"), F.col("n")),
        F.struct(F.lit(1).alias("label"), F.col("n1").alias("count"), F.col("n")),
    )).alias("r")).select("r.*")
    names = F.create_map(*[x for k, v in spec.OUTCOME_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return rows.select(
        F.col("label").cast("int"),
        F.element_at(names, F.col("label")).alias("label_name"),
        F.col("count").cast("long"),
        F.round(F.try_divide(100.0 * F.col("count"), F.col("n")), 2).alias("pct"),
    )


def numeric_summary(df: DataFrame, features=spec.NUMERIC) -> DataFrame:
    aggs = []
    for c in features:
        x = F.col(c).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("feature"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"),
            exact_quantiles(x, [0.25, 0.5, 0.75]).alias("q"),
            F.min(x).alias("min"),
            F.max(x).alias("max"),
        ).alias(c))
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.col(c) for c in features])).alias("s")).select(
        "s.feature", "s.mean", "s.std",
        F.col("s.q")[1].alias("median"),
        (F.col("s.q")[2] - F.col("s.q")[0]).alias("iqr"),
        "s.min", "s.max",
    )


def describe_columns(df: DataFrame, columns=spec.CLINICAL) -> DataFrame:
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count(x).alias("count"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"),
            exact_quantiles(x, [0.25, 0.5, 0.75]).alias("q"),
            F.max(x).alias("max"),
        ).alias(c))
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("s")).select(
        "s.column_name", "s.count", "s.mean",
        F.when(F.col("s.count") >= 2, F.col("s.std")).alias("std"),
        "s.min",
        F.col("s.q")[0].alias("p25"), F.col("s.q")[1].alias("p50"), F.col("s.q")[2].alias("p75"),
        "s.max",
    )


def summary_by_class(df: DataFrame, features=spec.NUMERIC) -> DataFrame:
    long = melt(with_outcome(df), features, ids=("_y",))
    return (long.where(F.col("value").isNotNull())
            .groupBy("feature", F.col("_y").alias("label"))
            .agg(F.count("value").alias("count"),
                 F.avg("value").alias("mean"),
                 F.stddev_samp("value").alias("std"),
                 F.median("value").alias("median"),
                 F.min("value").alias("min"),
                 F.max("value").alias("max"))
            .select("feature", F.col("label").cast("int"), "count", "mean",
                    F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                    "median", "min", "max"))


def class_mean_gap(df: DataFrame, features=spec.NUMERIC) -> DataFrame:
    y = binary_outcome(F.col(spec.LABEL))
    aggs = [F.struct(F.lit(c).alias("feature"),
                     F.avg(F.when(y == 0, F.col(c))).alias("mean_0"),
                     F.avg(F.when(y == 1, F.col(c))).alias("mean_1")).alias(c)
            for c in features]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.col(c) for c in features])).alias("s")).select(
        "s.feature", F.col("s.mean_0").cast("double").alias("mean_0"),
        F.col("s.mean_1").cast("double").alias("mean_1"),
        (F.col("s.mean_1") - F.col("s.mean_0")).cast("double").alias("gap"))


def crosstab_counts(df: DataFrame, codes=spec.CODES) -> DataFrame:
    long = melt(with_outcome(df), codes, ids=("_y",), value_type="int", value="level")
    return (long.where(F.col("level").isNotNull())
            .groupBy("feature", "level")
            .agg(F.count_if(F.col("_y") == 0).alias("n_0"),
                 F.count_if(F.col("_y") == 1).alias("n_1")))


def crosstab_rates(df: DataFrame, codes=spec.CODES) -> DataFrame:
    counts = crosstab_counts(df, codes)
    total = F.col("n_0") + F.col("n_1")
    return counts.select(
        "feature", "level",
        F.round(100.0 * F.col("n_0") / total, 2).alias("pct_0"),
        F.round(100.0 * F.col("n_1") / total, 2).alias("pct_1"))


def positive_rates(df: DataFrame, codes=spec.CODES) -> DataFrame:
    counts = crosstab_counts(df, codes)
    rows = F.col("n_0") + F.col("n_1")
    return counts.select(
        "feature", "level", rows.alias("rows"), F.col("n_1").alias("positives"),
        F.round(100.0 * F.col("n_1") / rows, 2).alias("positive_pct"))


def _fences(df: DataFrame, features) -> DataFrame:
    """One row per feature with the quartiles and 1.5 IQR fences (tiny: one row per column)."""
    aggs = [F.struct(F.lit(c).alias("feature"),
                     exact_quantiles(F.col(c).cast("double"), [0.25, 0.75]).alias("q")).alias(c)
            for c in features]
    wide = df.agg(*aggs)
    q = wide.select(F.explode(F.array(*[F.col(c) for c in features])).alias("s")).select(
        "s.feature", F.col("s.q")[0].alias("q1"), F.col("s.q")[1].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return q.select("feature", "q1", "q3", iqr.alias("iqr"),
                    (F.col("q1") - 1.5 * iqr).alias("lower"),
                    (F.col("q3") + 1.5 * iqr).alias("upper"))


def iqr_outlier_summary(df: DataFrame, features=spec.NUMERIC) -> DataFrame:
    fences = _fences(df, features)
    long = melt(df, features)
    # The fence table has one row per column, so broadcasting it is always safe.
    joined = long.join(F.broadcast(fences), "feature")
    outside = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    counts = joined.groupBy("feature").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(outside).alias("outliers"))
    return fences.join(F.broadcast(counts), "feature").select(
        "feature", "q1", "q3", "iqr", "lower", "upper", "outliers",
        (100.0 * F.col("outliers") / F.col("rows")).alias("outlier_pct"))


def iqr_outlier_rows(df: DataFrame, features=spec.NUMERIC, key: str = spec.KEY) -> DataFrame:
    fences = _fences(df, features)
    long = melt(df, features, ids=(key,))
    joined = long.join(F.broadcast(fences), "feature")
    side = (F.when(F.col("value") < F.col("lower"), F.lit("low"))
            .when(F.col("value") > F.col("upper"), F.lit("high")))
    return joined.select(key, "feature", "value", side.alias("side")).where(F.col("side").isNotNull())


def _pairwise_r(df: DataFrame, pairs, columns) -> DataFrame:
    """(feature_a, feature_b, r) for the given pairs, over rows where both values are present.

    Each row becomes one array of values and is expanded to one (pair, x, y)
    entry per pair by position (compact code, stays in whole-stage codegen); entries are
    summed per pair with map-side partial aggregation, so the shuffle carries
    one small buffer per pair and task.  Values are shifted by the column mean
    first, which keeps the sums small and the formula free of cancellation on
    very large tables.
    """
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).first()
    means = {c: (row[c] if row[c] is not None else 0.0) for c in columns}
    position = {c: i + 1 for i, c in enumerate(columns)}
    values = F.array(*[F.col(c).cast("double") - F.lit(means[c]) for c in columns])
    ia = F.array(*[F.lit(position[a]) for a, _ in pairs])
    ib = F.array(*[F.lit(position[b]) for _, b in pairs])
    d = df.select(values.alias("v"))
    e = d.select("v", F.posexplode(F.arrays_zip(ia.alias("a"), ib.alias("b"))).alias("i", "p"))
    long = e.select("i", F.element_at("v", F.col("p.a")).alias("x"),
                    F.element_at("v", F.col("p.b")).alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    sums = long.groupBy("i").agg(
        F.count("x").cast("double").alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"))
    n = F.col("n")
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    r = cxy / F.sqrt(cxx * cyy)
    # Null when undefined (fewer than two rows or a constant column); clamp rounding error.
    r = F.when(F.col("varies") & (cxx > 0) & (cyy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    names = df.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, feature_a string, feature_b string")
    return names.join(sums.select("i", r.alias("r")), "i", "left").select(
        "feature_a", "feature_b", "r")


def correlation_matrix(df: DataFrame, columns) -> DataFrame:
    """Pearson r of every pair (a before b in ``columns``), all pairs in one aggregation."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    return _pairwise_r(df, pairs, list(columns))


def label_correlation(df: DataFrame, features=spec.FEATURES) -> DataFrame:
    d = df.withColumn("_outcome", binary_outcome(F.col(spec.LABEL)))
    pairs = [(c, "_outcome") for c in features]
    long = _pairwise_r(d, pairs, list(features) + ["_outcome"]).select(
        F.col("feature_a").alias("feature"), F.round("r", 4).alias("r"))
    # Ranking a fixed number of feature rows: a single-partition window is bounded here.
    w = Window.orderBy(F.col("r").desc_nulls_last(), F.col("feature"))
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def _grouped(df: DataFrame, features) -> DataFrame:
    """Long (feature, grp, value) rows: every value once under 'all' and once under its outcome."""
    long = melt(with_outcome(df), features, ids=("_y",)).where(F.col("value").isNotNull())
    return long.select("feature", F.explode(F.array(
        F.lit("all"), F.col("_y").cast("string"))).alias("grp"), "value")


def _feature_ranges(df: DataFrame, features) -> DataFrame:
    aggs = [F.struct(F.lit(c).alias("feature"), F.min(F.col(c).cast("double")).alias("lo"),
                     F.max(F.col(c).cast("double")).alias("hi")).alias(c) for c in features]
    return df.agg(F.array(*aggs).alias("r")).select(F.explode("r").alias("s")).select("s.*")


def histogram_bins(df: DataFrame, features=spec.NUMERIC, bins: int = 15) -> DataFrame:
    """Equal-width bins sharing edges across groups; empty bins are listed with count 0."""
    ranges = _feature_ranges(df, features).where(F.col("lo").isNotNull())
    nb = F.when(F.col("hi") > F.col("lo"), F.lit(bins)).otherwise(F.lit(1))
    ranges = ranges.withColumn("nb", nb).withColumn("w", (F.col("hi") - F.col("lo")) / F.col("nb"))
    values = _grouped(df, features)
    # First guess from the division, then corrected against the stated edges
    # lo + (i-1)w and lo + iw, so rounding in the division cannot move a value
    # that lies exactly on an edge.
    guess = F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int") + 1
    fixed = (guess
             + F.when(F.col("value") >= F.col("lo") + guess * F.col("w"), 1).otherwise(0)
             - F.when(F.col("value") < F.col("lo") + (guess - 1) * F.col("w"), 1).otherwise(0))
    b = F.when(F.col("nb") == 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.least(fixed, F.col("nb"))))
    counts = (values.join(F.broadcast(ranges), "feature")
              .groupBy("feature", "grp", b.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    grid = ranges.select(
        "feature", "lo", "w", "nb",
        F.explode(F.array(F.lit("all"), F.lit("0"), F.lit("1"))).alias("grp"))
    grid = grid.select("feature", "grp", "lo", "w", "nb",
                       F.explode(F.sequence(F.lit(1), F.col("nb"))).alias("bin"))
    out = grid.join(counts, ["feature", "grp", "bin"], "left")
    return out.select(
        "feature", "grp", F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
        F.when(F.col("bin") == F.col("nb"), F.col("lo") + F.col("nb") * F.col("w"))
        .otherwise(F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def density_curve(df: DataFrame, features=spec.NUMERIC, points: int = 200, bins: int = 15) -> DataFrame:
    """Gaussian kernel density per feature and group on an evenly spaced grid.

    Values are first reduced to (value, multiplicity) pairs, so the kernel sum
    costs grid points times distinct values, not times rows.  The grid has a
    fixed number of points per group and is joined by group key.
    """
    values = _grouped(df, features)
    stats = values.groupBy("feature", "grp").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    grid = stats.select("feature", "grp", "n", "h", "lo", "hi",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"))
    grid = grid.withColumn("x", F.col("lo") + F.col("j") * (F.col("hi") - F.col("lo")) / (points - 1))
    distinct = values.groupBy("feature", "grp", "value").agg(F.count(F.lit(1)).alias("m"))
    # Pairs of grid point and distinct value of the same group: points x distinct values.
    pairs = grid.join(distinct, ["feature", "grp"])
    z = (F.col("x") - F.col("value")) / F.col("h")
    dens = pairs.groupBy("feature", "grp", "j", "x", "n", "h", "lo", "hi").agg(
        F.sum(F.col("m") * F.exp(-z * z / 2)).alias("k"))
    density = F.col("k") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))
    return dens.select(
        "feature", "grp", F.col("j").cast("int"), "x", density.alias("density"),
        (density * F.col("n") * (F.col("hi") - F.col("lo")) / bins).alias("expected_count"))


def box_stats(df: DataFrame, features=spec.NUMERIC) -> DataFrame:
    long = melt(with_outcome(df), features, ids=("_y",)).where(F.col("value").isNotNull())
    long = long.withColumnRenamed("_y", "label")
    q = long.groupBy("feature", "label").agg(
        F.count(F.lit(1)).alias("count"),
        exact_quantiles(F.col("value"), [0.25, 0.5, 0.75]).alias("q"))
    q = q.select("feature", "label", "count", F.col("q")[0].alias("q1"),
                 F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumn("lo_f", F.col("q1") - 1.5 * iqr).withColumn("hi_f", F.col("q3") + 1.5 * iqr)
    # Ten groups at most (features x outcomes): a broadcast of the fences is bounded.
    j = long.join(F.broadcast(q), ["feature", "label"])
    inside = (F.col("value") >= F.col("lo_f")) & (F.col("value") <= F.col("hi_f"))
    w = j.groupBy("feature", "label").agg(
        F.min(F.when(inside, F.col("value"))).alias("whisker_lo"),
        F.max(F.when(inside, F.col("value"))).alias("whisker_hi"))
    out = q.join(w, ["feature", "label"])
    beyond = long.join(F.broadcast(out.select("feature", "label", "whisker_lo", "whisker_hi")),
                       ["feature", "label"]).groupBy("feature", "label").agg(
        F.count_if((F.col("value") < F.col("whisker_lo")) | (F.col("value") > F.col("whisker_hi")))
        .alias("n_beyond"))
    return out.join(beyond, ["feature", "label"]).select(
        "feature", F.col("label").cast("int"), "count", "q1", "median", "q3",
        "whisker_lo", "whisker_hi", "n_beyond")


def column_profile(df: DataFrame, columns=spec.CLINICAL) -> DataFrame:
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    aggs = [F.struct(
        F.lit(c).alias("column_name"),
        F.lit(spec.role_of(c)).alias("role"),
        F.lit(types[c]).alias("data_type"),
        F.min(F.col(c)).cast("double").alias("min_value"),
        F.max(F.col(c)).cast("double").alias("max_value"),
        F.count_distinct(F.col(c)).alias("distinct_count"),
        F.count_if(F.col(c).isNull()).alias("null_count")).alias(c) for c in columns]
    return df.agg(F.array(*aggs).alias("p")).select(F.explode("p").alias("s")).select("s.*")


def null_counts(df: DataFrame) -> DataFrame:
    cols = df.columns
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    per = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols
    ])).alias("s")).select("_rows", "s.*")
    total = per.groupBy("_rows").agg(F.sum("null_count").alias("null_count")).select(
        "_rows", F.lit("*").alias("column_name"), "null_count")
    denom_col = F.when(F.col("column_name") == "*", F.col("_rows") * len(cols)).otherwise(F.col("_rows"))
    return per.unionByName(total).select(
        "column_name", F.col("null_count").cast("long"),
        F.round(F.try_divide(100.0 * F.col("null_count"), denom_col), 2).alias("null_pct"))

