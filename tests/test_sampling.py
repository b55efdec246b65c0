from pyspark.sql import functions as F

from tabstudy.operators import sampling


def _labels(spark, zeros, ones):
    return spark.createDataFrame([(i, 0.0) for i in range(zeros)] + [(100 + i, 1.0) for i in range(ones)], "k long, label double")


def _sizes(df):
    return {r["label"]: r["count"] for r in df.groupBy("label").count().collect()}


def test_oversample_minority(spark):
    assert _sizes(sampling.oversample(_labels(spark, 7, 2), "label")) == {0.0: 7, 1.0: 6}


def test_oversample_reversed_classes(spark):
    assert _sizes(sampling.oversample(_labels(spark, 2, 7), "label")) == {0.0: 6, 1.0: 7}


def test_oversample_one_class_unchanged(spark):
    assert _sizes(sampling.oversample(_labels(spark, 3, 0), "label")) == {0.0: 3}


def test_replicate_zero_and_one(spark):
    df = _labels(spark, 3, 1)
    assert sampling.replicate(df, 0).count() == 0
    assert sorted(sampling.replicate(df, 1).collect()) == sorted(df.collect())
    assert sampling.replicate(df, 4).distinct().count() == 4


def test_split_ignores_partitioning_and_keeps_copies_together(spark):
    df = spark.range(2000).select(F.col("id").alias("k"))
    copies = df.unionByName(df)
    a = sampling.assign_split(copies.repartition(7), "k", "42:")
    b = sampling.assign_split(copies.coalesce(1), "k", "42:")
    assert sorted(a.collect()) == sorted(b.collect())
    sides = a.groupBy("k").agg(F.countDistinct("split").alias("n"))
    assert sides.where("n > 1").count() == 0
    share = a.where("split = 'train'").count() / a.count()
    assert 0.65 < share < 0.75


def test_imbalance_ratio_tie_and_empty(spark):
    r = sampling.imbalance_ratio(_labels(spark, 3, 3)).first()
    assert (r["majority_label"], r["ratio"]) == (0, 1)
    r = sampling.imbalance_ratio(_labels(spark, 3, 0)).first()
    assert r["ratio"] is None
