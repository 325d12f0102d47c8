"""Model quality from tables of labels, predictions and scores.

The functions take any DataFrame with an outcome column (0/1), a predicted
class and/or a score, plus optional group columns (a model name, a clinic, a
month), so the same code evaluates a log of deployed models, cross-validation
folds or a holdout set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.operators.ordering import probability_bucket, running_sums


def _ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, groups: list[str], y: str = "label",
                     pred: str = "prediction") -> DataFrame:
    """Per group: tp, fp, tn, fn and n over rows with a predicted class."""
    d = df.where(F.col(pred).isNotNull())
    return d.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col(y) == 1) & (F.col(pred) == 1)).alias("tp"),
        F.count_if((F.col(y) == 0) & (F.col(pred) == 1)).alias("fp"),
        F.count_if((F.col(y) == 0) & (F.col(pred) == 0)).alias("tn"),
        F.count_if((F.col(y) == 1) & (F.col(pred) == 0)).alias("fn"),
    )


def confusion_matrix(df: DataFrame, groups: list[str], y: str = "label",
                     pred: str = "prediction") -> DataFrame:
    """One row per group and (actual, predicted) cell, empty cells with count 0."""
    c = confusion_counts(df, groups, y, pred)
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("count")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("count")),
    )
    return c.select(*groups, F.explode(cells).alias("c")).select(*groups, "c.*")


def metric_columns(tp="tp", fp="fp", tn="tn", fn="fn", n="n", digits: int | None = 4):
    """Accuracy and class-1 precision, recall and F1 from confusion counts; 0 on a zero denominator."""
    tp, fp, tn, fn, n = (F.col(x) for x in (tp, fp, tn, fn, n))
    vals = {
        "accuracy": _ratio(tp + tn, n),
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1_score": _ratio(2 * tp, 2 * tp + fp + fn),
    }
    if digits is not None:
        vals = {k: F.round(v, digits) for k, v in vals.items()}
    return [v.alias(k) for k, v in vals.items()]


def classification_metrics(df: DataFrame, groups: list[str], y: str = "label",
                           pred: str = "prediction", digits: int | None = 4) -> DataFrame:
    c = confusion_counts(df, groups, y, pred)
    return c.select(*groups, "n", *metric_columns(digits=digits))


def _score_counts(df: DataFrame, groups: list[str], y: str, score: str) -> DataFrame:
    """Positives and negatives per distinct score, the only size-relevant step of ROC work."""
    return (df.where(F.col(score).isNotNull())
            .groupBy(*groups, F.col(score).alias("_s"))
            .agg(F.count_if(F.col(y) == 1).alias("_pos"), F.count_if(F.col(y) == 0).alias("_neg")))


def roc_auc(df: DataFrame, groups: list[str], y: str = "label", score: str = "probability",
            digits: int | None = 4) -> DataFrame:
    """Exact area under the ROC curve per group, ties counting half; null without both outcomes.

    The area is sum over distinct scores of pos * (negatives below + neg / 2),
    divided by P * N.  Negatives below a score come from a running sum that is
    split by score range, so no task holds all scores of a group.
    """
    counts = _score_counts(df, groups, y, score).withColumn("_b", probability_bucket(F.col("_s")))
    ran = running_sums(counts, groups, "_b", [F.col("_s").asc()], ["_neg"])
    part = ran.select(*groups, "_pos", "_neg",
                      (F.col("_pos") * (F.col("cum__neg") - F.col("_neg") + F.col("_neg") / 2.0))
                      .alias("_w"))
    agg = part.groupBy(*groups).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"), F.sum("_w").alias("_w"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_w") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    if digits is not None:
        auc = F.round(auc, digits)
    return agg.select(*groups, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"),
                      auc.alias("roc_auc"))


def roc_auc_binned(df: DataFrame, groups: list[str], y: str = "label",
                   score: str = "probability", bins: int = 100_000,
                   tolerance: float = 0.005) -> DataFrame:
    """Area under the ROC curve from fixed-width score bins, exact where the bins cannot guarantee it.

    Pairs in different bins are ordered correctly; a pair inside one bin is
    counted half, so the error of a group is at most
    sum_b pos_b * neg_b / (2 P N).  That bound is computed from the same
    bins; groups whose bound exceeds ``tolerance`` are recomputed exactly.
    """
    d = df.where(F.col(score).isNotNull())
    binned = d.withColumn("_s", (F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)) + 0.5) / bins)
    approx = roc_auc(binned, groups, y, "_s", digits=None)
    counts = _score_counts(binned, groups, y, "_s")
    bound = counts.groupBy(*groups).agg(
        (F.sum(F.col("_pos") * F.col("_neg").cast("double"))
         / (2.0 * F.sum("_pos").cast("double") * F.sum("_neg"))).alias("_bound"))
    approx = approx.join(bound, groups).where(F.col("roc_auc").isNotNull())
    good = approx.where(F.col("_bound") <= tolerance).select(*groups, "n_pos", "n_neg", "roc_auc")
    redo_keys = approx.where(F.col("_bound") > tolerance).select(*groups)
    exact = roc_auc(d.join(redo_keys, groups, "left_semi"), groups, y, score, digits=None)
    return good.unionByName(exact.where(F.col("roc_auc").isNotNull())).withColumnRenamed(
        "roc_auc", "roc_auc_approx")


def roc_curve(df: DataFrame, groups: list[str], y: str = "label",
              score: str = "probability") -> DataFrame:
    """ROC points per group: (0, 0), then one point per distinct score, descending.

    A point other than the first and last threshold is dropped when both its
    false and true positive counts are the means of its neighbours'.
    Running sums, neighbours and point numbers are computed bucket by bucket
    over score ranges, with small per-bucket tables carrying the values across
    bucket borders.
    """
    counts = _score_counts(df, groups, y, score).withColumn("_b", probability_bucket(F.col("_s")))
    ran = running_sums(counts, groups, "_b", [F.col("_s").desc()], ["_pos", "_neg"],
                       descending_buckets=True)
    ran = ran.withColumnRenamed("cum__pos", "tp").withColumnRenamed("cum__neg", "fp")
    # Per-bucket edge rows: the highest and lowest score of each bucket.
    edges = ran.groupBy(*groups, "_b").agg(
        F.max_by(F.struct("fp", "tp"), "_s").alias("_top"),
        F.min_by(F.struct("fp", "tp"), "_s").alias("_bottom"),
        F.count(F.lit(1)).alias("_rows"))
    wb = Window.partitionBy(*groups).orderBy(F.col("_b").desc())
    edges = edges.select(
        *groups, "_b",
        F.lag("_bottom").over(wb).alias("_prev_edge"),
        F.lead("_top").over(wb).alias("_next_edge"))
    j = ran.join(edges, [*groups, "_b"])
    w = Window.partitionBy(*groups, "_b").orderBy(F.col("_s").desc())
    prev = F.coalesce(F.lag(F.struct("fp", "tp")).over(w), F.col("_prev_edge"))
    nxt = F.coalesce(F.lead(F.struct("fp", "tp")).over(w), F.col("_next_edge"))
    j = j.select(*groups, "_b", "_s", "fp", "tp", prev.alias("_p"), nxt.alias("_n"))
    redundant = (F.col("_p").isNotNull() & F.col("_n").isNotNull()
                 & (2 * F.col("fp") == F.col("_p.fp") + F.col("_n.fp"))
                 & (2 * F.col("tp") == F.col("_p.tp") + F.col("_n.tp")))
    kept = j.where(~redundant).select(*groups, "_b", "_s", "fp", "tp")
    totals = ran.groupBy(*groups).agg(F.sum("_pos").alias("P"), F.sum("_neg").alias("N"))
    totals = totals.where((F.col("P") > 0) & (F.col("N") > 0))
    kept = kept.withColumn("_one", F.lit(1))
    numbered = running_sums(kept, groups, "_b", [F.col("_s").desc()], ["_one"],
                            descending_buckets=True)
    pts = numbered.join(totals, groups).select(
        *groups, F.col("cum__one").cast("int").alias("point"),
        F.col("_s").cast("double").alias("threshold"),
        (F.col("fp") / F.col("N")).alias("fpr"), (F.col("tp") / F.col("P")).alias("tpr"))
    origin = totals.select(*groups, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(pts)


def metrics_long(metrics: DataFrame, auc: DataFrame, groups: list[str]) -> DataFrame:
    """Melt per-group metrics to (group..., metric, metric_label, score); null scores give no row."""
    names = ["accuracy", "precision", "recall", "f1_score", "roc_auc"]
    wide = metrics.join(auc.select(*groups, "roc_auc"), groups, "left")
    long = wide.unpivot(groups, names, "metric", "score").where(F.col("score").isNotNull())
    labels = F.create_map(*[x for k, v in spec.METRIC_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return long.select(*groups, "metric", F.element_at(labels, F.col("metric")).alias("metric_label"),
                       F.col("score").cast("double"))
