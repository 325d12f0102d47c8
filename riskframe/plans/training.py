"""Model training, selection and the saved scoring model.

The split and fold assignment is computed once per data folder and written
as a table to the shared work folder; every later step reads that table, so
all models see the same rows and the lineage of the assignment is cut.

Independent fits (folds and families) are submitted from a small pool of
driver threads so that several distributed jobs run at once on the cluster.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.operators import growing, metrics, sampling
from riskframe.operators.features import FeatureEncoder
from riskframe.plans import families, registry
from riskframe.session import read_if_exists, trained_dir
from riskframe.sources.tables import read_table, write_table

THREADS = 8
METRICS = ("accuracy", "precision", "recall", "f1_score", "roc_auc")
TUNED = "Tuned Tree"

GRID = {  # in enumeration order: names alphabetical, the last varying fastest
    "class_weight": ["none", "balanced"],
    "criterion": ["gini", "entropy"],
    "max_depth": [3, 4, 5, 6, 8, None],
    "min_samples_leaf": [1, 2, 4, 6],
    "min_samples_split": [2, 5, 10],
}


# ----------------------------------------------------------------------------- data

def assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """(record_id, label, split, fold) for every record, written once and then read back."""
    path = trained_dir(spark, data_dir, "assignment")
    saved = read_if_exists(spark, path)
    if saved is not None:
        return saved
    recs = read_table(spark, data_dir, "patient_records")
    split = sampling.stratified_split(recs)
    folds = sampling.stratified_folds(split)
    out = split.join(folds.select(spec.KEY, "fold"), spec.KEY, "left")
    write_table(out, path)
    return spark.read.parquet(path)


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with their split and fold."""
    recs = read_table(spark, data_dir, "patient_records")
    return recs.join(assignment(spark, data_dir).drop("label"), spec.KEY)


# ----------------------------------------------------------------------------- models

def family_dir(spark: SparkSession, data_dir: str, family: str) -> str:
    """Where the model of a family that was fitted on the training records is saved."""
    return trained_dir(spark, data_dir, "models/" + family.lower().replace(" ", "_"))


def family_products(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return {family: family_dir(spark, data_dir, family) for family in spec.MODEL_NAMES}


# ----------------------------------------------------------------------------- CV and holdout

def _evaluate(scored: DataFrame, groups: list[str]) -> DataFrame:
    m = metrics.classification_metrics(scored, groups, digits=None)
    auc = metrics.roc_auc(scored, groups, digits=None)
    return m.join(auc.select(*groups, "roc_auc"), groups, "left")


def cross_validate(data: DataFrame, candidates: dict[str, Callable[[DataFrame], object]]) -> DataFrame:
    """Mean metrics of each candidate over the folds of ``data``, each fitted on the other folds.

    A candidate is a function that fits labelled records and returns a model with ``score(records)``.
    """
    jobs = [(name, k) for name in candidates for k in range(sampling.FOLDS)]

    def one(job):
        name, k = job
        scored = candidates[name](data.where(F.col("fold") != k)).score(data.where(F.col("fold") == k))
        return _evaluate(scored.withColumn("model", F.lit(name)).withColumn("fold", F.lit(k)),
                         ["model", "fold"]).collect()

    with ThreadPoolExecutor(THREADS) as pool:
        rows = [r for part in pool.map(one, jobs) for r in part]
    per_fold = data.sparkSession.createDataFrame(
        [(r["model"], r["fold"], r["accuracy"], r["precision"], r["recall"], r["f1_score"],
          r["roc_auc"]) for r in rows],
        "model string, fold int, accuracy double, precision double, recall double, "
        "f1_score double, roc_auc double")
    return per_fold.groupBy("model").agg(
        F.round(F.avg("accuracy"), 4).alias("cv_accuracy_mean"),
        F.round(F.stddev_pop("accuracy"), 4).alias("cv_accuracy_std"),
        F.round(F.avg("precision"), 4).alias("cv_precision_mean"),
        F.round(F.avg("recall"), 4).alias("cv_recall_mean"),
        F.round(F.avg("f1_score"), 4).alias("cv_f1_mean"),
        F.round(F.avg("roc_auc"), 4).alias("cv_roc_auc_mean"))


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold CV of the four families on the training records."""
    path = trained_dir(spark, data_dir, "results/cross_validation")
    saved = read_if_exists(spark, path)
    if saved is not None:
        return saved
    data = labelled(spark, data_dir).where(F.col("split") == "train").persist()
    write_table(cross_validate(data, families.FITS).coalesce(1), path)
    data.unpersist()
    return spark.read.parquet(path)


def fit_and_score(data: DataFrame, candidates: dict[str, Callable[[DataFrame], object]], folders: dict[str, str]) -> DataFrame:
    """Scores of the test records by each candidate fitted on the train records; each model is saved in its folder."""
    train, test = (data.where(F.col("split") == part) for part in ("train", "test"))

    def one(name):
        # The fit runs here; the scored test rows stay a lazy DataFrame.
        model = candidates[name](train)
        model.save(data.sparkSession, folders[name])
        return model.score(test).select(F.lit(name).alias("model"), spec.KEY, "label", "prediction", "probability")

    with ThreadPoolExecutor(THREADS) as pool:
        return reduce(DataFrame.unionByName, pool.map(one, candidates))


def comparison(scored: DataFrame, validated: DataFrame) -> DataFrame:
    """Holdout metrics of each model beside its cross-validated accuracy, F1 and recall."""
    return _evaluate(scored, ["model"]).join(validated, "model").select(
        "model", *[F.round(c, 4).alias(c) for c in ("accuracy", "precision", "recall", "f1_score", "roc_auc")],
        F.format_string("%.4f ± %.4f", "cv_accuracy_mean", "cv_accuracy_std").alias("cv_accuracy"),
        "cv_f1_mean", "cv_recall_mean")


def holdout_scores(spark: SparkSession, data_dir: str, publish: bool = True) -> DataFrame:
    """Test-set scores of each family fitted on the training records; the models are saved and published."""
    path = trained_dir(spark, data_dir, "results/holdout_scores")
    saved = read_if_exists(spark, path)
    if saved is not None:
        return saved
    data = labelled(spark, data_dir).persist()
    out = fit_and_score(data, families.FITS, family_products(spark, data_dir))
    # Scores go from the executors to the work folder, never through the driver.
    write_table(out, path)
    data.unpersist()
    if publish:
        registry.publish(spark, data_dir, family_products(spark, data_dir))
    return spark.read.parquet(path)


def compare_models(spark: SparkSession, data_dir: str, publish: bool = True) -> DataFrame:
    """Holdout metrics of the four families beside their cross-validated accuracy, F1 and recall."""
    path = trained_dir(spark, data_dir, "results/comparison")
    saved = read_if_exists(spark, path)
    if saved is not None:
        return saved
    scored = holdout_scores(spark, data_dir, publish)
    write_table(comparison(scored, cross_validate_models(spark, data_dir)).coalesce(1), path)
    return spark.read.parquet(path)


# ----------------------------------------------------------------------------- tuning

def grid_candidates() -> list[dict]:
    names = list(GRID)
    return [dict(zip(names, values)) for values in product(*[GRID[n] for n in names])]


STOPPED = "part int, growth int, max_depth int, min_samples_split int, tp long, wrong long"


def _stopped(nodes: pa.Table) -> pa.Table:
    """Held-out rows that each tree gets right as class 1 (``tp``) or gets wrong, for each depth limit and split minimum of the grid.

    A held-out row stops at the first node that is a leaf, lies at the depth limit or has fewer rows
    than the split minimum.  So each node adds its held-out rows to the cuts that stop at it and not
    at its parent.
    """
    nodes = nodes.filter((pc.field("held0") > 0) | (pc.field("held1") > 0))
    part, growth, depth, n0, n1, held0, held1, w0, w1 = (nodes.column(c).to_numpy() for c in (
        "part", "growth", "depth", "n0", "n1", "held0", "held1", "w0", "w1"))
    leaf, top = (nodes.column(c).is_null().to_numpy() for c in ("input", "parent"))
    parent_rows = nodes.column("parent_rows").fill_null(0).to_numpy()
    positive = n1 * w1 / (n0 * w0 + n1 * w1) > 0.5
    tp, wrong = np.where(positive, held1, 0), np.where(positive, held0, held1)
    trees, tree = np.unique(np.stack([part, growth]), axis=1, return_inverse=True)
    pieces = []
    for limit, minimum in product(GRID["max_depth"], GRID["min_samples_split"]):
        deepest = np.inf if limit is None else limit
        here = (leaf | (depth >= deepest) | (n0 + n1 < minimum)) & (top | ((depth <= deepest) & (parent_rows >= minimum)))
        sums = [np.bincount(tree[here], count[here], trees.shape[1]).astype(np.int64) for count in (tp, wrong)]
        pieces.append(pa.table([*map(pa.array, trees.astype(np.int32)), pa.array([limit] * trees.shape[1], pa.int32()),
                                pa.array([minimum] * trees.shape[1], pa.int32()), *map(pa.array, sums)],
                               [column.split()[0] for column in STOPPED.split(", ")]))
    return pa.concat_tables(pieces)


def _cut_scores(stopped: DataFrame) -> DataFrame:
    """Class-1 F1 on the held-out rows of every tree, for each depth limit and split minimum of the grid."""
    sums = stopped.groupBy("part", "growth", "max_depth", "min_samples_split").agg(
        F.sum("tp").alias("tp"), F.sum("wrong").alias("wrong"))
    f1 = F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("wrong"))
    return sums.select("part", "growth", "max_depth", "min_samples_split", F.coalesce(f1, F.lit(0.0)).alias("f1"))


def tune_decision_tree(spark: SparkSession, data_dir: str, publish: bool = True) -> DataFrame:
    """Five-fold mean class-1 F1 of all 288 tree settings, ranked; the winner is refitted, saved and published.

    A greedy tree grown without a depth limit splits each node exactly as a shallower tree with the
    same leaf minimum would.  So one full tree per class weighting, criterion, leaf minimum and fold
    gives every depth and split minimum.  All 80 trees are grown together.  Each task sums up where the
    held-out rows of its nodes stop, so no node table is written, and only the scores of the grid reach the driver.
    """
    path = trained_dir(spark, data_dir, "results/tuning")
    saved = read_if_exists(spark, path)
    if saved is not None:
        return saved
    data = labelled(spark, data_dir).where(F.col("split") == "train").persist()
    with ThreadPoolExecutor(THREADS) as pool:
        encoders = list(pool.map(lambda k: FeatureEncoder(scale=False).fit(data.where(F.col("fold") != k)), range(5)))
    folds = [families.tree_rows(enc, data, part=k, held_out=F.col("fold") == k) for k, enc in enumerate(encoders)]
    trios = list(product(GRID["class_weight"], GRID["criterion"], GRID["min_samples_leaf"]))
    grown = growing.grow(reduce(DataFrame.unionByName, folds),
                         [growing.Growth(criterion, weight == "balanced", leaf) for weight, criterion, leaf in trios],
                         len(spec.NUMERIC), digest=_stopped, schema=STOPPED)
    f1 = {(trios[r["growth"]], r["max_depth"], r["min_samples_split"], r["part"]): r["f1"]
          for r in _cut_scores(grown).collect()}
    data.unpersist()
    rows = []
    for idx, cand in enumerate(grid_candidates()):
        trio = (cand["class_weight"], cand["criterion"], cand["min_samples_leaf"])
        # A fold without training rows has no tree and scores 0.
        mean = sum(f1.get((trio, cand["max_depth"], cand["min_samples_split"], k), 0.0) for k in range(5)) / 5.0
        rows.append((cand["criterion"], cand["max_depth"], cand["min_samples_split"],
                     cand["min_samples_leaf"], cand["class_weight"], mean, idx))
    table = spark.createDataFrame(
        rows, "criterion string, max_depth int, min_samples_split int, min_samples_leaf int, "
              "class_weight string, mean_f1 double, _idx int")
    # 288 rows: ranking them in one window is bounded by the grid size.
    ranked = table.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("mean_f1").desc(), F.col("_idx"))).cast("int")).drop("_idx")
    write_table(ranked.coalesce(1), path)
    best = spark.read.parquet(path).where(F.col("rank") == 1).first()
    refit_tuned_tree(spark, data_dir, best.asDict(), publish)
    return spark.read.parquet(path)


def tuned_dir(spark: SparkSession, data_dir: str) -> str:
    return trained_dir(spark, data_dir, "models/tuned_tree")


def refit_tuned_tree(spark: SparkSession, data_dir: str, params: dict, publish: bool = True) -> None:
    """Refit the chosen settings on all training records, save the scoring model and put it into use."""
    train = labelled(spark, data_dir).where(F.col("split") == "train")
    families.fit_tree(train, params).save(spark, tuned_dir(spark, data_dir))
    if publish:
        registry.publish(spark, data_dir, {TUNED: tuned_dir(spark, data_dir)})


def tuned_tree(spark: SparkSession, data_dir: str, model_path: str | None = None) -> families.TreeModel:
    """The published tuned tree of a data folder, or the tree saved at ``model_path``.

    No records are read, so a tree stays in use when records are added.  A missing one is an error
    (``tune_decision_tree`` makes it).
    """
    return families.TreeModel.load(spark, model_path or registry.find(spark, data_dir, TUNED))


def chosen_tree(spark: SparkSession, data_dir: str) -> families.TreeModel:
    """The tuned tree for reports on model selection: tuned now unless these very records have one."""
    path = tuned_dir(spark, data_dir)
    try:
        return families.TreeModel.load(spark, path)
    except FileNotFoundError:
        best = tune_decision_tree(spark, data_dir).where(F.col("rank") == 1).first()
    try:
        return families.TreeModel.load(spark, path)
    except FileNotFoundError:  # a run that stopped between the ranking and the refit
        refit_tuned_tree(spark, data_dir, best.asDict())
        return families.TreeModel.load(spark, path)
