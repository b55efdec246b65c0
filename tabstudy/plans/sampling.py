"""Resampling jobs: class selection, imbalance, replication, splits and folds.

The study splits first and oversamples the training rows only, so no copy of
a record reaches both train and test.  The original order (oversample, then
split) stays available as :func:`oversample_before_split`; it hashes the
record key, so copies of one record still stay together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.operators import sampling
from tabstudy.plans.cleaning import CLEAN_ROWS_CTE, NORMALIZED_Y_SQL
from tabstudy.plans.context import study

# The class that select_class_rows picks: 1.0 is the positive class (yes).
SELECTED_CLASS = 1.0


def select_class_rows(spark: SparkSession, tables_dir: str, label: float = SELECTED_CLASS) -> DataFrame:
    """Clean rows of one class; rows without a label are never selected."""
    s = study(spark, tables_dir)
    return s.labelled().where(F.col("label") == F.lit(label)).select(s.spec.key, *s.spec.model_columns)


def imbalance_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of the two classes and floor(larger / smaller)."""
    return sampling.imbalance_ratio(study(spark, tables_dir).labelled(), "label")


def replicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean yes rows, each repeated by the imbalance ratio."""
    ratio = imbalance_ratio(spark, tables_dir).first()["ratio"]
    return sampling.replicate(select_class_rows(spark, tables_dir), int(ratio or 0))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean labelled rows with split train (about 70%) or test, by record hash."""
    s = study(spark, tables_dir)
    return s.with_split().select(s.spec.key, *s.spec.model_columns, "label", "split")


def oversample_minority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with each class repeated floor(largest / size) times."""
    s = study(spark, tables_dir)
    return s.oversampled_train().select(s.spec.key, *s.spec.model_columns, "label")


def class_counts_after_oversampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: training rows before, the factor, and rows after oversampling."""
    train = study(spark, tables_dir).train()
    sizes = sampling.class_sizes(train, "label")
    factors = sampling.class_factors(sizes)
    before = train.groupBy(F.col("label").cast("int").alias("label")).agg(F.count(F.lit(1)).alias("before"))
    factor = sampling.factor_column("label", {int(k): v for k, v in factors.items()}).cast("bigint")
    return (
        before.withColumn("factor", factor)
        .withColumn("after", F.col("before") * F.col("factor"))
        .orderBy(F.col("after").desc(), "label")
    )


def oversample_before_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per split and label when all clean rows are oversampled before splitting."""
    s = study(spark, tables_dir)
    over = sampling.oversample(s.labelled(), "label")
    split = sampling.assign_split(over, s.spec.key, s.spec.split_seed, s.spec.train_share)
    return split.groupBy("split", F.col("label").cast("int").alias("label")).agg(F.count(F.lit(1)).alias("rows"))


def cross_validation_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and positive rows in each of the five folds of the training rows."""
    s = study(spark, tables_dir)
    per_fold = s.train().groupBy("fold").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("positive_rows")
    )
    folds = spark.range(s.spec.folds).select(F.col("id").cast("int").alias("fold"))
    return folds.join(per_fold, "fold", "left").select(
        "fold",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("positive_rows", F.lit(0)).alias("positive_rows"),
    )


def majority_baseline_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of always predicting the larger class, on train and test."""
    s = study(spark, tables_dir)
    sides = spark.createDataFrame([("train",), ("test",)], "split string")
    per_split = sampling.majority_accuracy(s.with_split(), "split")
    return sides.join(per_split, "split", "left").select(
        "split", F.coalesce("rows", F.lit(0)).alias("rows"), "majority_label", "accuracy"
    )


def rebalance_and_split_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per split and label before and after oversampling the training rows.

    Writes the oversampled training table and the test table; test rows are
    left as they are.
    """
    s = study(spark, tables_dir)
    train_sizes = s.train().groupBy(F.col("label").cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("source_rows")
    )
    train_out = s.oversampled_train().groupBy(F.col("label").cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("output_rows")
    )
    test = (
        s.test()
        .groupBy(F.col("label").cast("int").alias("label"))
        .agg(F.count(F.lit(1)).alias("source_rows"))
        .withColumn("output_rows", F.col("source_rows"))
    )
    train = train_sizes.join(train_out, "label")
    return (
        train.select(F.lit("train").alias("split"), "label", "source_rows", "output_rows")
        .unionByName(test.select(F.lit("test").alias("split"), "label", "source_rows", "output_rows"))
    )


# -- the same results in SQL (DuckDB) -------------------------------------------

# Clean labelled rows with their split and fold, as CTEs after the clean rows.
SPLIT_ROWS_CTE = CLEAN_ROWS_CTE + f"""
, labelled AS (
  SELECT record_id, marital, education, housing, balance, contact, duration, campaign, y,
    CAST(CASE {NORMALIZED_Y_SQL} WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS DOUBLE) AS label
  FROM clean),
split AS (
  SELECT *,
    CASE WHEN CAST('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8) AS BIGINT) % 10000 < 7000
      THEN 'train' ELSE 'test' END AS split,
    CAST(CAST('0x' || substr(md5('fold42:' || CAST(record_id AS VARCHAR)), 1, 8) AS BIGINT) % 5 AS INTEGER) AS fold
  FROM labelled WHERE label IS NOT NULL),
sizes AS (
  SELECT count(*) FILTER (WHERE label = 0 AND split = 'train') AS n0,
         count(*) FILTER (WHERE label = 1 AND split = 'train') AS n1
  FROM split),
factors AS (
  SELECT CAST(0 AS DOUBLE) AS label, CASE WHEN n0 > 0 THEN greatest(n0, n1) // n0 ELSE 1 END AS factor FROM sizes
  UNION ALL SELECT CAST(1 AS DOUBLE), CASE WHEN n1 > 0 THEN greatest(n0, n1) // n1 ELSE 1 END FROM sizes),
oversampled AS (
  SELECT s.* FROM split s JOIN factors f ON f.label = s.label, range(f.factor)
  WHERE s.split = 'train')
"""

MODEL_COLUMNS_SQL = "record_id, marital, education, housing, balance, contact, duration, campaign, y"

SELECT_CLASS_ROWS_SQL = SPLIT_ROWS_CTE + f"SELECT {MODEL_COLUMNS_SQL} FROM labelled WHERE label = 1.0"

IMBALANCE_RATIO_SQL = SPLIT_ROWS_CTE + """
SELECT CASE WHEN n0 >= n1 THEN 0 ELSE 1 END AS majority_label, greatest(n0, n1) AS majority_rows,
  CASE WHEN n0 >= n1 THEN 1 ELSE 0 END AS minority_label, least(n0, n1) AS minority_rows,
  CASE WHEN least(n0, n1) > 0 THEN greatest(n0, n1) // least(n0, n1) END AS ratio
FROM (SELECT count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1 FROM labelled)
"""

REPLICATE_ROWS_SQL = SPLIT_ROWS_CTE + f"""
, r AS (SELECT count(*) FILTER (WHERE label = 0) // count(*) FILTER (WHERE label = 1) AS ratio FROM labelled)
SELECT {MODEL_COLUMNS_SQL} FROM labelled, r, range(r.ratio) WHERE label = 1.0
"""

TRAIN_TEST_SPLIT_SQL = SPLIT_ROWS_CTE + f"SELECT {MODEL_COLUMNS_SQL}, label, split FROM split"

OVERSAMPLE_MINORITY_SQL = SPLIT_ROWS_CTE + f"SELECT {MODEL_COLUMNS_SQL}, label FROM oversampled"

CLASS_COUNTS_AFTER_OVERSAMPLING_SQL = SPLIT_ROWS_CTE + """
SELECT CAST(s.label AS INTEGER) AS label, s.before, f.factor, s.before * f.factor AS after
FROM (SELECT label, count(*) AS before FROM split WHERE split = 'train' GROUP BY label) s
JOIN factors f ON f.label = s.label
"""

OVERSAMPLE_BEFORE_SPLIT_SQL = SPLIT_ROWS_CTE + """
, all_sizes AS (SELECT count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1 FROM split),
all_factors AS (
  SELECT CAST(0 AS DOUBLE) AS label, CASE WHEN n0 > 0 THEN greatest(n0, n1) // n0 ELSE 1 END AS factor FROM all_sizes
  UNION ALL SELECT CAST(1 AS DOUBLE), CASE WHEN n1 > 0 THEN greatest(n0, n1) // n1 ELSE 1 END FROM all_sizes)
SELECT s.split, CAST(s.label AS INTEGER) AS label, count(*) AS rows
FROM split s JOIN all_factors f ON f.label = s.label, range(f.factor)
GROUP BY s.split, s.label
"""

CROSS_VALIDATION_FOLDS_SQL = SPLIT_ROWS_CTE + """
SELECT CAST(f.fold AS INTEGER) AS fold, count(s.fold) AS rows, count(*) FILTER (WHERE s.label = 1) AS positive_rows
FROM range(5) f(fold) LEFT JOIN split s ON s.fold = f.fold AND s.split = 'train'
GROUP BY f.fold
"""

MAJORITY_BASELINE_ACCURACY_SQL = SPLIT_ROWS_CTE + """
SELECT sides.split, coalesce(c.rows, 0) AS rows,
  CASE WHEN c.rows > 0 THEN CASE WHEN c.n0 >= c.n1 THEN 0 ELSE 1 END END AS majority_label,
  CASE WHEN c.rows > 0 THEN CAST(greatest(c.n0, c.n1) AS DOUBLE) / c.rows END AS accuracy
FROM (VALUES ('train'), ('test')) sides(split)
LEFT JOIN (
  SELECT split, count(*) AS rows, count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1
  FROM split GROUP BY split) c ON c.split = sides.split
"""

REBALANCE_AND_SPLIT_SQL = SPLIT_ROWS_CTE + """
SELECT s.split, CAST(s.label AS INTEGER) AS label, s.source_rows,
  CASE WHEN s.split = 'train' THEN s.source_rows * f.factor ELSE s.source_rows END AS output_rows
FROM (SELECT split, label, count(*) AS source_rows FROM split GROUP BY split, label) s
JOIN factors f ON f.label = s.label
"""
