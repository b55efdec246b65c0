"""Evaluation of scored rows: AUC, ROC points, accuracy, confusion counts.

AUC is exact, with ties counting one half: with P positives and N negatives,

    auc = sum over scores s of pos(s) * (negatives below s) + pos(s) * neg(s) / 2,
          divided by P * N.

Every term needs a running count over the scores in order.  A single global
window would put every distinct score in one task, so running counts are
computed in ranges instead: the distinct scores are cut into ranges at
approximate quantiles, each range gets its running counts from a window
partitioned by range, and each range's offset (the counts of all lower ranges)
comes from a window over the per-range totals, one row per range.

The binned variants cut the rows into at most 1000 bins of consecutive scores
at row-weighted quantiles, so only one row per bin is ever ordered.
"""

from __future__ import annotations

from itertools import groupby

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rank accuracy of the quantile sketches that place range and bin edges.
EDGE_ACCURACY = 10_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _edges(df: DataFrame, score: str, parts: int) -> list[float]:
    """Sorted distinct inner edges that cut df's score into at most `parts` ranges."""
    probs = [i / parts for i in range(1, parts)]
    got = df.agg(F.percentile_approx(score, probs, EDGE_ACCURACY).alias("e")).first()["e"] if probs else None
    return sorted({float(v) for v in got or []})


def with_range(df: DataFrame, score: str, edges: list[float], out: str) -> DataFrame:
    """Append the index of the range holding the score (number of edges <= score).

    MLlib's Bucketizer finds it by binary search inside the JVM.
    """
    if not edges:
        return df.withColumn(out, F.lit(0))
    cut = Bucketizer(
        splits=[float("-inf"), *edges, float("inf")], inputCol=score, outputCol=out, handleInvalid="keep"
    )
    return cut.transform(df).withColumn(out, F.col(out).cast("int"))


def score_counts(scored: DataFrame, score: Column | str, label: Column | str, rows: Column | str | None = None) -> DataFrame:
    """score, pos, neg: positive and negative rows per distinct score; each counts once, or as many ``rows``."""
    lab = _col(label)
    n = F.lit(1) if rows is None else _col(rows)
    return (
        scored.where(_col(score).isNotNull() & lab.isNotNull())
        .groupBy(_col(score).cast("double").alias("score"))
        .agg(F.sum(F.when(lab == 1, n).otherwise(0)).alias("pos"), F.sum(F.when(lab == 0, n).otherwise(0)).alias("neg"))
    )


def running_below(counts: DataFrame, ranges: int | None = None) -> DataFrame:
    """Add pos_below and neg_below: counts of rows with a strictly lower score.

    counts has one row per distinct score.  Ranges are cut at approximate
    quantiles of the distinct scores, by default one for each shuffle partition
    of the session; each range is ordered in its own task, and the per-range
    totals (one row per range) in one more.
    """
    ranges = ranges or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = _edges(counts, "score", ranges)
    ranged = with_range(counts, "score", edges, "range")
    totals = ranged.groupBy("range").agg(F.sum("pos").alias("rpos"), F.sum("neg").alias("rneg"))
    # One row per range: a bounded table, ordered in one task and broadcast.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "range",
        F.coalesce(F.sum("rpos").over(before), F.lit(0)).alias("opos"),
        F.coalesce(F.sum("rneg").over(before), F.lit(0)).alias("oneg"),
    )
    inside = Window.partitionBy("range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "score",
        "pos",
        "neg",
        "range",
        F.coalesce(F.sum("pos").over(inside), F.lit(0)).alias("lpos"),
        F.coalesce(F.sum("neg").over(inside), F.lit(0)).alias("lneg"),
    )
    return local.join(F.broadcast(offsets), "range").select(
        "score",
        "pos",
        "neg",
        (F.col("opos") + F.col("lpos")).alias("pos_below"),
        (F.col("oneg") + F.col("lneg")).alias("neg_below"),
    )


def _auc_from_below(below: DataFrame) -> DataFrame:
    agg = below.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negatives"),
        # As doubles: products of counts leave the range of 64-bit integers.
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("wins"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives")
    auc = F.when(pairs > 0, F.col("wins") / pairs)
    return agg.select("positives", "negatives", auc.alias("auc"))


def auc(
    scored: DataFrame, score: Column | str = "score", label: Column | str = "label", ranges: int | None = None
) -> DataFrame:
    """Exact AUC with ties counting one half: positives, negatives, auc (null if a class is empty)."""
    return _auc_from_below(running_below(score_counts(scored, score, label), ranges))


def auc_of_counts(counts: list[tuple[float, int, int]]) -> float | None:
    """The same AUC from a short list of (score, positive rows, negative rows), such as a tree's leaves."""
    wins, positives, negatives = 0.0, 0, 0
    for _, tied in groupby(sorted(counts), key=lambda c: c[0]):
        pos, neg = (sum(n) for n in list(zip(*tied))[1:])
        wins += pos * (negatives + neg * 0.5)
        positives, negatives = positives + pos, negatives + neg
    return wins / (positives * negatives) if positives and negatives else None


def roc_points(
    scored: DataFrame, score: Column | str = "score", label: Column | str = "label", ranges: int | None = None
) -> DataFrame:
    """One point per distinct score t: tpr and fpr of the rows with score >= t."""
    below = running_below(score_counts(scored, score, label), ranges)
    return _rates(below)


def _rates(below: DataFrame) -> DataFrame:
    totals = below.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    p, n = int(totals["P"] or 0), int(totals["N"] or 0)
    tpr = (F.lit(p) - F.col("pos_below")) / F.lit(p) if p else F.lit(None).cast("double")
    fpr = (F.lit(n) - F.col("neg_below")) / F.lit(n) if n else F.lit(None).cast("double")
    return below.select(F.col("score").alias("threshold"), tpr.alias("tpr"), fpr.alias("fpr"))


def _binned(scored: DataFrame, score: Column | str, label: Column | str, bins: int) -> DataFrame:
    """One row per bin of consecutive scores: its lowest score and counts below it."""
    rows = scored.where(_col(score).isNotNull() & _col(label).isNotNull()).select(
        _col(score).cast("double").alias("score"), _col(label).alias("label")
    )
    # Edges at row quantiles: a bin holds about 1/bins of the rows unless a
    # single score holds more, and such a score is an exact tie anyway.
    edges = _edges(rows, "score", bins)
    per_bin = (
        with_range(rows, "score", edges, "bin")
        .groupBy("bin")
        .agg(F.min("score").alias("score"), F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    )
    # At most `bins` rows: ordered in one task.
    before = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    return per_bin.select(
        "score",
        "pos",
        "neg",
        F.coalesce(F.sum("pos").over(before), F.lit(0)).alias("pos_below"),
        F.coalesce(F.sum("neg").over(before), F.lit(0)).alias("neg_below"),
    )


def auc_binned(
    scored: DataFrame, score: Column | str = "score", label: Column | str = "label", bins: int = 1000
) -> DataFrame:
    """AUC from at most `bins` score bins, each counted as one tie."""
    return _auc_from_below(_binned(scored, score, label, bins))


def roc_points_binned(
    scored: DataFrame, score: Column | str = "score", label: Column | str = "label", bins: int = 1000
) -> DataFrame:
    """At most `bins` ROC points, each exactly the point of its threshold."""
    return _rates(_binned(scored, score, label, bins))


def accuracy(
    scored: DataFrame, prediction: Column | str = "prediction", label: Column | str = "label", rows: Column | str | None = None
) -> DataFrame:
    """rows, correct and accuracy = correct / rows (null on no rows); each row counts once, or as many ``rows``."""
    n = F.lit(1) if rows is None else _col(rows)
    right = _col(prediction).cast("double") == _col(label).cast("double")
    agg = scored.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(right, n)), F.lit(0)).alias("correct"),
    )
    return agg.select("rows", "correct", F.try_divide(F.col("correct").cast("double"), F.col("rows")).alias("accuracy"))


def confusion_matrix(
    scored: DataFrame, label: Column | str = "label", prediction: Column | str = "prediction"
) -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return scored.groupBy(
        _col(label).cast("int").alias("label"), _col(prediction).cast("int").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("count"))


def breakdown(scored: DataFrame, by: list[Column | str]) -> DataFrame:
    """Rows per combination of the given columns, ordered by the first one."""
    cols = [_col(c) for c in by]
    out = scored.groupBy(*cols).agg(F.count(F.lit(1)).alias("count"))
    return out.orderBy(*[F.col(c).asc_nulls_first() for c in out.columns[: len(by)]])


def evaluate(
    scored: DataFrame, score: str = "probability", label: str = "label", prediction: str = "prediction", rows: str | None = None
):
    """(rows, auc, accuracy) of scored rows as numbers; AUC is exact on the score.

    The three needed columns are kept in memory (spilling to disk) for the
    few jobs the metrics take, so the rows are scored once.
    """
    kept = scored.select(score, label, prediction, *([rows] if rows else [])).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        acc = accuracy(kept, prediction, label, rows).first()
        a = _auc_from_below(running_below(score_counts(kept, score, label, rows))).first()
    finally:
        kept.unpersist()
    return int(acc["rows"]), a["auc"], acc["accuracy"]


def auc_value(scored: DataFrame, score: str = "probability", label: str = "label", rows: str | None = None) -> float | None:
    """Exact AUC of scored rows as a number; the counts per score are kept for its few jobs."""
    counts = score_counts(scored, score, label, rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _auc_from_below(running_below(counts)).first()["auc"]
    finally:
        counts.unpersist()


def gains(scored: DataFrame, score: str = "probability", label: str = "label", parts: int = 10) -> list[tuple]:
    """(k, rows, found, captured, lift) of the best-scored k/parts of the rows, for k from 1 to parts.

    ``found`` are positive rows among them, ``captured`` their share of all
    positive rows, and ``lift`` that share against the share of rows taken.  Rows of equal score
    share their positive rows evenly.
    """
    counts = score_counts(scored, score, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = counts.agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).first()
        positives, n = total["pos"] or 0, (total["pos"] or 0) + (total["neg"] or 0)
        taken = [-(-k * n // parts) for k in range(1, parts + 1)]
        wanted = F.array(*(F.struct(F.lit(k).alias("k"), F.lit(r).cast("long").alias("rows")) for k, r in enumerate(taken, 1)))
        size = F.col("pos") + F.col("neg")
        ahead = n - F.col("pos_below") - F.col("neg_below") - size
        below = running_below(counts).select("pos", "pos_below", size.alias("size"), ahead.alias("ahead"))
        cut = F.filter(wanted, lambda w: (w["rows"] > F.col("ahead")) & (w["rows"] <= F.col("ahead") + F.col("size")))
        hit = below.withColumn("w", F.explode(cut))
        found = positives - F.col("pos_below") - F.col("pos") + (F.col("w.rows") - F.col("ahead")) * F.col("pos") / F.col("size")
        by_part = {r["k"]: r["found"] for r in hit.select("w.k", found.alias("found")).collect()}  # one row for each part
    finally:
        counts.unpersist()
    out = []
    for k, r in enumerate(taken, 1):
        captured = by_part[k] / positives if positives else None
        out.append((k, r, by_part.get(k, 0.0), captured, captured / (r / n) if positives else None))
    return out


def majority_share(df: DataFrame, label: str = "label") -> float | None:
    """Share of rows in the larger of the two classes (0/1); None on no rows."""
    r = df.agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1")).first()
    total = r["n0"] + r["n1"]
    return max(r["n0"], r["n1"]) / total if total else None
