"""The study's three classifiers on MLlib: fitting, scoring, saving.

* ``logistic``: logistic regression with intercept and an L2 penalty on
  standardised features (regParam 1.0 by default), threshold 0.5.
* ``tree``: one classification tree, Gini impurity, depth 5, 32 bins.
* ``boosted``: gradient-boosted trees, logistic loss, 20 rounds, depth 5,
  32 bins, step 0.1.

Every fit is seeded.  A :class:`FittedModel` keeps the category encoders it
was trained with, so any table (or stream) is encoded the same way before it
is scored.  Logistic regression is scored as a column expression
(``sigmoid(b + w.x)`` with the fitted weights), which needs no vector column,
keeps to generated code and gives null for rows with a missing numeric.  Tree
models are scored by MLlib on rows whose vector is complete.

Trees compare a number only with a few thresholds.  These are chosen first, from
a sample as large as MLlib's own, and rows that agree in all categories, intervals
and the label are fitted as one row with their number as weight.  So the many
passes of a fit read no more rows than there are combinations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.operators.features import CategoryEncoder

SEED = 42

#: Rows from which thresholds are chosen, and the seed of their sample: both as MLlib's trees have them.
THRESHOLD_ROWS, THRESHOLD_SEED = 10_000, 444206279

#: Distinct inputs that one task holds during a fit.
INPUTS_PER_TASK = 25_000

# The study's settings per model kind.
DEFAULTS = {
    "logistic": {"regParam": 1.0, "elasticNetParam": 0.0},
    "tree": {"maxDepth": 5, "maxBins": 32},
    "boosted": {"maxIter": 20, "maxDepth": 5, "maxBins": 32, "stepSize": 0.1},
}


def estimator(kind: str, **params):
    p = {**DEFAULTS[kind], **params}
    if kind == "logistic":
        return LogisticRegression(
            featuresCol="features",
            labelCol="label",
            fitIntercept=True,
            standardization=True,
            threshold=0.5,
            maxIter=100,
            **p,
        )
    if kind == "tree":
        return DecisionTreeClassifier(featuresCol="features", labelCol="label", impurity="gini", seed=SEED, **p)
    if kind == "boosted":
        return GBTClassifier(featuresCol="features", labelCol="label", lossType="logistic", seed=SEED, **p)
    raise ValueError(f"unknown model kind {kind!r}")


@dataclass
class FittedModel:
    kind: str
    encoder: CategoryEncoder
    model: object
    params: dict = field(default_factory=dict)
    # Folder the model was saved to, if it was.
    path: str | None = None

    # -- scoring ----------------------------------------------------------------

    def margin(self) -> Column:
        """b + w.x for logistic regression, as a column expression."""
        w = self.model.coefficients.toArray()
        total = F.lit(float(self.model.intercept))
        for wj, xj in zip(w, self.encoder.feature_values()):
            if wj != 0.0:
                total = total + F.lit(float(wj)) * xj
        return total

    def score(self, df: DataFrame) -> DataFrame:
        """Append probability (of the positive class) and prediction (0/1 int).

        Rows with a missing numeric input get null probability and prediction.
        """
        if self.kind == "logistic":
            # The margin leaves out inputs of weight 0, and a null there is a missing input all the same.
            prob = F.when(self.encoder.complete(), F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin())))
            out = df.withColumn("probability", prob)
            return out.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
        # Rows with a missing numeric get a placeholder vector so every row is
        # scored in one pass (no filter on the vector, no union); their
        # outputs are then set to null.
        complete = self.encoder.complete()
        placeholder = array_to_vector(F.array(*[F.lit(0.0)] * self.encoder.size))
        vec = df.withColumn("__complete", complete).withColumn(
            "__features", F.when(F.col("__complete"), array_to_vector(self.encoder.feature_array())).otherwise(placeholder)
        )
        model = self.model.copy()
        model.setFeaturesCol("__features")
        model.setProbabilityCol("__prob").setRawPredictionCol("__raw").setPredictionCol("__pred")
        scored = model.transform(vec)
        scored = scored.withColumn("probability", F.when(F.col("__complete"), vector_to_array("__prob")[1])).withColumn(
            "prediction", F.when(F.col("__complete"), F.col("__pred").cast("int"))
        )
        return scored.drop("__complete", "__features", "__prob", "__raw", "__pred")

    # -- persistence ------------------------------------------------------------

    def save(self, spark: SparkSession, path: str) -> None:
        self.encoder.save(spark, f"{path}/encoder")
        self.model.save(f"{path}/model")
        spark.createDataFrame([(self.kind,)], "kind string").coalesce(1).write.json(f"{path}/kind")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedModel":
        kind = spark.read.json(f"{path}/kind").first()["kind"]
        loader = {
            "logistic": LogisticRegressionModel,
            "tree": DecisionTreeClassificationModel,
            "boosted": GBTClassificationModel,
        }[kind]
        return FittedModel(kind, CategoryEncoder.load(spark, f"{path}/encoder"), loader.load(f"{path}/model"))


def encode(rows: DataFrame, encoder: CategoryEncoder) -> DataFrame:
    """features (MLlib vector) and label of the rows that have both."""
    return _usable(rows, encoder).select(array_to_vector(encoder.feature_array()).alias("features"), "label")


def _usable(rows: DataFrame, encoder: CategoryEncoder) -> DataFrame:
    return rows.where(encoder.complete() & F.col("label").isNotNull())


def equal_shares(values: np.ndarray, rows: float, bins: int) -> tuple[float, ...]:
    """At most bins - 1 thresholds, halfway between neighbouring values, that part a sample of so many rows evenly.

    Rows that the sample fell short of count as zeros, as in MLlib, whose thresholds these are.
    """
    found, counts = np.unique(values[values != 0], return_counts=True)
    if rows - counts.sum() > 1e-6:
        at = np.searchsorted(found, 0.0)
        found, counts = np.insert(found, at, 0.0), np.insert(counts.astype(float), at, rows - counts.sum())
    middles = (found[:-1] + found[1:]) / 2
    if len(middles) < bins:
        return tuple(middles.tolist())
    below, share, out = np.cumsum(counts), rows / bins, []
    for i, middle in enumerate(middles.tolist()):
        wanted = share * (len(out) + 1)
        if abs(below[i] - wanted) < abs(below[i + 1] - wanted):
            out.append(middle)
    return tuple(out)


def with_thresholds(rows: DataFrame, encoder: CategoryEncoder, bins: list[int]) -> list[CategoryEncoder]:
    """The encoder with the numeric columns in at most so many intervals, for each number of bins."""
    spark = rows.sparkSession
    numbers = _usable(rows, encoder).select(*(F.col(c).cast("double").alias(c) for c in encoder.numeric))
    n, samples, out = numbers.count(), {}, []
    for b in bins:
        size = min(n, max(THRESHOLD_ROWS, b * b))
        if size not in samples:
            drawn = numbers
            if size < n:
                sample = numbers._jdf.toJavaRDD().sample(False, size / n, THRESHOLD_SEED)
                drawn = DataFrame(spark._jsparkSession.createDataFrame(sample, numbers._jdf.schema()), spark)
            samples[size] = np.array(drawn.collect(), float).reshape(-1, len(encoder.numeric))
        out.append(encoder.with_edges(tuple(equal_shares(v, size, min(b, n)) for v in samples[size].T)))
    return out


def kept_inputs(rows: DataFrame, encoder: CategoryEncoder, partitions: int | None = None) -> DataFrame:
    """The distinct inputs of rows in memory, with features and ``rows`` as their weight; the caller releases them.

    They are dealt and ordered by their values, so that a fit adds them up in the same order each time.
    """
    found = encoder.distinct_inputs(_usable(rows, encoder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = partitions or max(1, math.ceil(found.count() / INPUTS_PER_TASK))
        by = [*encoder.categorical, *encoder.numeric, "label"]
        dealt = found.repartition(parts, *by).sortWithinPartitions(*by)
        kept = dealt.withColumn("features", array_to_vector(encoder.feature_array())).persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        return kept
    finally:
        found.unpersist()


def repacked(df: DataFrame, partitions: int | None) -> DataFrame:
    """df in so many partitions; None leaves them as they are.

    Solvers run one task per partition in every pass, so a small table that comes
    from one file trains on one core unless a number is given.
    """
    return df.repartition(partitions) if partitions else df


def at_edges(model, encoder: CategoryEncoder):
    """The fitted trees with the encoder's thresholds: MLlib splits halfway between the values that stand for two intervals."""
    gateway = SparkSession.active().sparkContext._gateway
    ml = gateway.jvm.org.apache.spark.ml
    first = encoder.size - len(encoder.numeric)

    def moved(node):
        if node.subtreeDepth() == 0:
            return node
        slot, threshold = node.split().featureIndex(), node.split().threshold()
        if slot >= first:
            threshold = max(e for e in encoder.edges[slot - first] if e <= threshold)
        split = ml.tree.ContinuousSplit(slot, float(threshold))
        below, above = moved(node.leftChild()), moved(node.rightChild())
        return ml.tree.InternalNode(node.prediction(), node.impurity(), node.gain(), below, above, split, node.impurityStats())

    fitted = model._java_obj
    if isinstance(model, DecisionTreeClassificationModel):
        tree = ml.classification.DecisionTreeClassificationModel(fitted.uid(), moved(fitted.rootNode()), encoder.size, fitted.numClasses())
        return DecisionTreeClassificationModel(tree)
    found = fitted.trees()
    trees = gateway.new_array(ml.regression.DecisionTreeRegressionModel, len(found))
    weights = gateway.new_array(gateway.jvm.double, len(found))
    for i, tree in enumerate(found):
        trees[i] = ml.regression.DecisionTreeRegressionModel(tree.uid(), moved(tree.rootNode()), encoder.size)
        weights[i] = float(model.treeWeights[i])
    return GBTClassificationModel(ml.classification.GBTClassificationModel(fitted.uid(), trees, weights))


def fit_encoded(encoded: DataFrame, encoder: CategoryEncoder, kind: str, **params) -> FittedModel:
    """Fit on rows already encoded by encoder (features, label), or on distinct inputs with their number of ``rows``."""
    learner = estimator(kind, **params)
    if encoder.edges is not None:
        # The intervals are the bins.  MLlib looks for them in maxBins^2 rows, which must be all.
        bins = max(2, *(len(e) + 1 for e in encoder.edges), math.isqrt(encoded.count()) + 1)
        learner = learner.setWeightCol("rows").setMaxBins(bins)
    model = learner.fit(encoded)
    if encoder.edges is not None:
        model = at_edges(model, encoder)
    return FittedModel(kind, encoder, model, {**DEFAULTS[kind], **params})


def fit(train: DataFrame, encoder: CategoryEncoder, kind: str, partitions: int | None = None, **params) -> FittedModel:
    """Fit one model on training rows encoded by encoder; rows need a label.

    The encoded rows are kept in memory (spilling to disk) while the solver
    iterates over them, and released afterwards.
    """
    if kind != "logistic":
        (encoder,) = with_thresholds(train, encoder, [{**DEFAULTS[kind], **params}["maxBins"]])
        encoded = kept_inputs(train, encoder, partitions)
    else:
        encoded = repacked(encode(train, encoder), partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_encoded(encoded, encoder, kind, **params)
    finally:
        encoded.unpersist()


def first_rounds(model: FittedModel, rounds: int) -> FittedModel:
    """The boosted model as it was after so many rounds: each round only adds a tree to those before it."""
    fitted = model.model
    gateway = SparkSession.active().sparkContext._gateway
    ml = gateway.jvm.org.apache.spark.ml
    trees = gateway.new_array(ml.regression.DecisionTreeRegressionModel, rounds)
    weights = gateway.new_array(gateway.jvm.double, rounds)
    for i, tree in enumerate(fitted._java_obj.trees()[:rounds]):
        trees[i], weights[i] = tree, float(fitted.treeWeights[i])
    shorter = ml.classification.GBTClassificationModel(fitted.uid, trees, weights)
    return FittedModel(model.kind, model.encoder, GBTClassificationModel(shorter), {**model.params, "maxIter": rounds})


def leaf_probabilities(model: FittedModel, depth: int) -> list[float]:
    """What the tree would give the rows of each of its leaves, had it been grown to this depth only.

    A node's split doesn't depend on how deep the tree may grow.  As in a fitted
    tree, two leaves with the same prediction are one.
    """

    def cut(node, left: int) -> tuple[float | None, list[float]]:
        """The prediction, if the node ends up as a leaf, and the probability for each leaf below it."""
        counts = list(node.impurityStats().stats())
        own = counts[1] / sum(counts)
        if node.subtreeDepth() == 0:
            return node.prediction(), [own]
        (a, below), (b, above) = (cut(child, left - 1) for child in (node.leftChild(), node.rightChild()))
        found = below + above
        if left <= 0 or (a is not None and a == b):
            return node.prediction(), [own] * len(found)
        return None, found

    return cut(model.model._call_java("rootNode"), depth)[1]


def tree_shape(model) -> tuple[int, int, int]:
    """(depth, leaves, nodes) of one fitted tree."""
    nodes = int(model.numNodes)
    return int(model.depth), (nodes + 1) // 2, nodes
