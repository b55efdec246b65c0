"""Explanations of fitted models, named by feature slot.

Every slot of the feature vector is named by its source column and category
(from the encoders), so a coefficient or an importance is never paired with
another column's slot.  Importances can be summed per input column, which
adds up a one-hot block.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabstudy.operators.models import FittedModel


def coefficients(spark: SparkSession, model: FittedModel) -> DataFrame:
    """slot, column_name, category, coefficient; plus slot -1 for the intercept."""
    w = model.model.coefficients.toArray()
    rows = [(slot, c, cat, float(w[slot])) for slot, c, cat in model.encoder.slots()]
    rows.append((-1, "intercept", None, float(model.model.intercept)))
    return spark.createDataFrame(rows, "slot int, column_name string, category string, coefficient double")


def ranked_coefficients(spark: SparkSession, model: FittedModel) -> DataFrame:
    """Coefficients ranked from 1 by signed value, largest first (ties by slot); intercept rank 0."""
    coef = coefficients(spark, model)
    w = Window.orderBy(F.col("coefficient").desc(), F.col("slot").asc())
    slots = coef.where(F.col("slot") >= 0).withColumn("rank", F.row_number().over(w).cast("int"))
    intercept = coef.where(F.col("slot") < 0).withColumn("rank", F.lit(0))
    cols = ["rank", "slot", "column_name", "category", "coefficient"]
    return slots.select(*cols).unionByName(intercept.select(*cols))


def slot_importances(spark: SparkSession, model: FittedModel, name: str) -> DataFrame:
    """model, slot, column_name, category, importance (impurity-based, sums to 1)."""
    imp = model.model.featureImportances.toArray()
    rows = [(name, slot, c, cat, float(imp[slot]) if slot < len(imp) else 0.0) for slot, c, cat in model.encoder.slots()]
    return spark.createDataFrame(rows, "model string, slot int, column_name string, category string, importance double")


def column_importances(slots: DataFrame, models: list[str], columns: list[str]) -> DataFrame:
    """Per model and input column: the sum of its slots' importances, ranked.

    Every listed model and column appears, with 0 for a column with no slot.
    """
    spark = slots.sparkSession
    pairs = spark.createDataFrame([(m, c) for m in models for c in columns], "model string, column_name string")
    summed = slots.groupBy("model", "column_name").agg(F.sum("importance").alias("importance"))
    full = pairs.join(summed, ["model", "column_name"], "left").withColumn(
        "importance", F.coalesce("importance", F.lit(0.0))
    )
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("column_name").asc())
    return full.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "model", "column_name", "importance", "rank"
    )


def leaf_profile(model: FittedModel, rows: DataFrame) -> DataFrame:
    """Per leaf reached by rows: leaf id, rows, positive_rows, positive_rate, prediction."""
    enc = model.encoder
    complete = rows.select(*enc.categorical, *enc.numeric, "label").where(enc.complete())
    vec = complete.withColumn("__features", array_to_vector(enc.feature_array()))
    tree = model.model.copy()
    tree.setFeaturesCol("__features").setLeafCol("__leaf").setPredictionCol("__pred")
    tree.setProbabilityCol("__prob").setRawPredictionCol("__raw")
    scored = tree.transform(vec)
    return (
        scored.groupBy(F.col("__leaf").cast("int").alias("leaf"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("label") == 1).alias("positive_rows"),
            F.max(F.col("__pred")).cast("int").alias("prediction"),
        )
        .withColumn("positive_rate", F.col("positive_rows") / F.col("rows"))
        .select("leaf", "rows", "positive_rows", "positive_rate", "prediction")
    )
