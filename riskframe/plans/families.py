"""The four model families: fit on labelled records, score any records, save and load.

Every fitted model keeps its own encoder (fill values, levels, scaling), so a loaded model scores
raw feature columns just as it did before it was saved.  Loading a model that was never saved is an
error; nothing is trained on the way.
"""

from __future__ import annotations

import json
import math

from pyspark.ml.classification import GBTClassificationModel, LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.functions.values import binary_outcome
from riskframe.operators import growing, knn, sampling, trees
from riskframe.operators.features import EncoderModel, FeatureEncoder, class_weights
from riskframe.session import read_if_exists
from riskframe.sources.tables import write_table

BASELINE_TREE = dict(criterion="gini", max_depth=4, min_samples_leaf=3, min_samples_split=6, class_weight="none")


def _saved(spark: SparkSession, path: str) -> DataFrame:
    found = read_if_exists(spark, path)
    if found is None:
        raise FileNotFoundError(f"no saved model at {path}")
    return found


def _scores(df: DataFrame, key: str) -> DataFrame:
    """(key, label if known, prediction, probability); a probability of exactly one half gives class 0."""
    label = ["label"] if "label" in df.columns else []
    return df.select(key, *label, F.when(F.col("probability") > 0.5, 1).otherwise(0).alias("prediction"), "probability")


# ----------------------------------------------------------------------------- decision tree

class TreeModel:
    """A decision tree for scoring: nodes, encoder and parameters."""

    def __init__(self, nodes: dict, encoder: EncoderModel, params: dict):
        self.nodes = nodes
        self.encoder = encoder
        self.params = params

    def score(self, df: DataFrame, key: str | None = None) -> DataFrame:
        key, target = key or self.encoder.key, self.encoder.label
        label = [binary_outcome(F.col(target)).alias("label")] if target in df.columns else []
        scored = self.add_scores(df.select(key, *label, *self.encoder.features), [key, *(["label"] if label else [])])
        return _scores(scored.withColumnRenamed("probability_1", "probability"), key)

    def _descend(self, df: DataFrame, keep: list[str], value: str) -> DataFrame:
        """The inputs are encoded in one projection, and the tree reads them in the next."""
        inputs = self.encoder.encoded_columns()
        tree = trees.compile_tree(self.nodes, [f"_in_{i}" for i in range(len(inputs))], value)
        staged = df.select(*keep, *[column.alias(f"_in_{i}") for i, (_, column) in enumerate(inputs)])
        return staged.select(*keep, tree.alias("_found"))

    def add_scores(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """The kept columns with probability_1 and prediction."""
        scored = self._descend(df, keep, "probability").select(*keep, F.col("_found").cast("double").alias("probability_1"))
        return scored.withColumn("prediction", F.when(F.col("probability_1") > 0.5, 1).otherwise(0))

    def add_leaves(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """The kept columns with the id of the leaf (``node``) that each row ends in."""
        return self._descend(df, keep, "id").withColumnRenamed("_found", "node")

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(n.id, n.depth, n.stats, n.raw, n.impurity, n.gain, n.feature, n.threshold, n.left, n.right)
                for n in self.nodes.values()]
        self.encoder.save(spark, f"{path}/encoder")
        spark.createDataFrame([(json.dumps(self.params),)], "params string").coalesce(1).write.mode(
            "overwrite").json(f"{path}/params")
        # The nodes come last: a model without them counts as missing.
        write_table(spark.createDataFrame(
            rows, "id int, depth int, stats array<double>, raw long, impurity double, gain double, feature int, "
                  "threshold double, left int, right int").coalesce(1), f"{path}/nodes")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TreeModel":
        nodes = {r["id"]: trees.Node(**r.asDict()) for r in _saved(spark, f"{path}/nodes").collect()}
        params = json.loads(spark.read.schema("params string").json(f"{path}/params").first()[0])
        return TreeModel(nodes, EncoderModel.load(spark, f"{path}/encoder"), params)


def tree_rows(encoder: EncoderModel, df: DataFrame, part: int = 0, held_out: Column | None = None) -> DataFrame:
    """Labelled records as ``growing.grow`` takes them."""
    return df.select(F.lit(part).alias("part"), (F.lit(False) if held_out is None else held_out).alias("held_out"),
                     binary_outcome(F.col(encoder.label)).alias("label"),
                     F.array(*[value for _, value in encoder.encoded_columns()]).alias("x"))


def fit_tree(train: DataFrame, params: dict, layout: spec.FeatureSpec = spec.DEFAULT_SPEC) -> TreeModel:
    encoder = FeatureEncoder(False, layout).fit(train)
    growth = growing.Growth(params["criterion"], params["class_weight"] == "balanced", params["min_samples_leaf"])
    table = growing.grow(tree_rows(encoder, train), [growth], len(encoder.numeric), params["max_depth"],
                         params["min_samples_split"])
    nodes = trees.read_nodes(table)
    return TreeModel(nodes, encoder, dict(params, n_train=nodes[0].raw, seed=sampling.SEED))


# ----------------------------------------------------------------------------- MLlib families

class VectorModel:
    """A model of MLlib over the encoded inputs."""

    READERS = {"Logistic Regression": LogisticRegressionModel, "Random Forest": RandomForestRegressionModel,
               "Gradient Boosting": GBTClassificationModel}

    def __init__(self, family: str, model, encoder: EncoderModel):
        self.family = family
        self.model = model
        self.encoder = encoder

    def score(self, df: DataFrame, key: str | None = None) -> DataFrame:
        key = key or self.encoder.key
        out = self.model.transform(self.encoder.transform(df, keep=(key,)))
        p = F.col("prediction") if self.family == "Random Forest" else vector_to_array(F.col("probability"))[1]
        return _scores(out.withColumn("probability", p), key)

    def save(self, spark: SparkSession, path: str) -> None:
        self.encoder.save(spark, f"{path}/encoder")
        write_table(spark.createDataFrame([(self.family,)], "family string").coalesce(1), f"{path}/family")
        self.model.write().overwrite().save(f"{path}/model")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "VectorModel":
        family = _saved(spark, f"{path}/family").first()["family"]
        return VectorModel(family, VectorModel.READERS[family].load(f"{path}/model"),
                           EncoderModel.load(spark, f"{path}/encoder"))


def fit_logistic(train: DataFrame, layout: spec.FeatureSpec = spec.DEFAULT_SPEC, balanced: bool = False) -> VectorModel:
    """L2-regularised (C = 1); if balanced, each row's loss is multiplied by the weight of its outcome."""
    encoder = FeatureEncoder(True, layout).fit(train)
    rows = encoder.transform(train)
    weight = F.lit(1.0)
    if balanced:
        weights = {r["label"]: r["weight"] for r in class_weights(rows).collect()}
        weight = F.when(F.col("label") == 1, weights.get(1)).otherwise(weights.get(0))
    rows = rows.withColumn("weight", weight)
    # With 1/n, the mean loss that MLlib minimises is the C = 1 objective divided by n.  Balanced weights sum to n.
    return VectorModel("Logistic Regression", LogisticRegression(
        regParam=1.0 / max(rows.count(), 1), elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-10,
        weightCol="weight", labelCol="label", featuresCol="features").fit(rows), encoder)


def fit_forest(train: DataFrame, layout: spec.FeatureSpec = spec.DEFAULT_SPEC) -> VectorModel:
    """100 trees whose leaves hold the class-1 share.

    On a 0/1 label, variance picks the same splits as Gini impurity.  Trees for regression are used
    because MLlib merges sibling leaves of equal class in trees for classification.  There are as
    many bins as observed values, so every value can be a threshold.
    """
    encoder = FeatureEncoder(False, layout).fit(train)
    rows = encoder.transform(train)
    values = train.agg(*[F.count_distinct(c).alias(c) for c in encoder.numeric]).first()
    return VectorModel("Random Forest", RandomForestRegressor(
        numTrees=100, maxDepth=6, minInstancesPerNode=2, maxBins=max(32, *values) + 2, seed=sampling.SEED,
        featureSubsetStrategy=str(max(1, math.isqrt(len(encoder.names())))), labelCol="label",
        featuresCol="features").fit(rows), encoder)


# ----------------------------------------------------------------------------- nearest neighbours

def knn_inputs(model: EncoderModel, df: DataFrame, key: str) -> DataFrame:
    """Encoded inputs as one array; a level that the encoder has not seen leaves its code's indicators at zero."""
    label = [binary_outcome(F.col(model.label)).alias("label")] if model.label in df.columns else []
    return df.select(key, *label, F.array(*[value for _, value in model.encoded_columns()]).alias("x"))


class NeighbourModel:
    """The labelled records themselves, encoded."""

    def __init__(self, reference: DataFrame, encoder: EncoderModel):
        self.reference = reference
        self.encoder = encoder

    def neighbours(self, df: DataFrame, key: str, exact: bool = True) -> DataFrame:
        """Per row of ``df``: its nearest records, the distance of the last one, and their vote."""
        rows = knn_inputs(self.encoder, df, key).withColumnRenamed(key, "_query")
        found = knn.nearest(self.reference, rows.select("_query", "x"), exact=exact,
                            ref_id=self.encoder.key, query_id="_query")
        return knn.summarise(found, query_id="_query", ref_id=self.encoder.key).withColumnRenamed("_query", key)

    def score(self, df: DataFrame, key: str | None = None) -> DataFrame:
        key, target = key or self.encoder.key, self.encoder.label
        found = self.neighbours(df, key)
        if target in df.columns:
            found = found.join(df.select(key, binary_outcome(F.col(target)).alias("label")), key)
        return _scores(found, key)

    def save(self, spark: SparkSession, path: str) -> None:
        self.encoder.save(spark, f"{path}/encoder")
        write_table(self.reference, f"{path}/reference")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "NeighbourModel":
        return NeighbourModel(_saved(spark, f"{path}/reference"), EncoderModel.load(spark, f"{path}/encoder"))


def fit_neighbours(train: DataFrame, layout: spec.FeatureSpec = spec.DEFAULT_SPEC) -> NeighbourModel:
    encoder = FeatureEncoder(True, layout).fit(train)
    return NeighbourModel(knn_inputs(encoder, train, layout.key), encoder)


# ----------------------------------------------------------------------------- any family

FITS = {
    "Decision Tree": lambda train, layout=spec.DEFAULT_SPEC: fit_tree(train, BASELINE_TREE, layout),
    "Logistic Regression": fit_logistic,
    "Random Forest": fit_forest,
    "KNN": fit_neighbours,
}
LOADERS = {"Decision Tree": TreeModel, "Logistic Regression": VectorModel, "Random Forest": VectorModel,
           "KNN": NeighbourModel}


def fit(family: str, train: DataFrame, layout: spec.FeatureSpec = spec.DEFAULT_SPEC):
    """Fit a family on labelled records; ``layout`` gives the roles of their columns."""
    return FITS[family](train, layout)


def load(spark: SparkSession, path: str, family: str):
    """Load a saved model of a family."""
    return LOADERS[family].load(spark, path)
