"""Modelling jobs: encoders, the three classifiers, their tuning and explanation.

Training rows are the oversampled training table; test rows are the held-out
split as it is.  Encoders are fitted on the training rows only and kept with
every model.  AUC is exact and ranks rows by the positive-class probability,
ties counting one half.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.operators import explain, metrics
from tabstudy.operators.models import FittedModel, fit, tree_shape
from tabstudy.plans.context import Study, study, study_of
from tabstudy.plans.exports import ingest_contact_exports
from tabstudy.plans.sampling import SPLIT_ROWS_CTE
from tabstudy.session import run_dir
from tabstudy.sources import tables
from tabstudy.spec import CONTACTS

KINDS = ("logistic", "tree", "boosted")


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of every normalised category of the four categorical columns."""
    return study(spark, tables_dir).encoder().index_frame(spark)


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block size and position of every category in its one-hot block."""
    return study(spark, tables_dir).encoder().one_hot_frame(spark)


def feature_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every slot of the feature vector, named by column and category."""
    return study(spark, tables_dir).encoder().slot_frame(spark)


def encode_training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows encoded by the training encoders: record_id, label, features."""
    s = study(spark, tables_dir)
    enc = s.encoder()
    return s.test().select(s.spec.key, "label", enc.feature_array().alias("features"))


def fit_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients per named slot (and the intercept as slot -1) of the study's regression."""
    return explain.coefficients(spark, study(spark, tables_dir).model("logistic"))


def score_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows scored by the study's regression: probability of yes and prediction."""
    s = study(spark, tables_dir)
    scored = s.model("logistic").score(s.test())
    return scored.select(s.spec.key, "label", "probability", "prediction")


def fit_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth, leaves and nodes of the study's tree, and the training rows."""
    s = study(spark, tables_dir)
    depth, leaves, nodes = tree_shape(s.model("tree").model)
    rows = s.oversampled_train().count()
    return spark.createDataFrame([(depth, leaves, nodes, rows)], "depth int, leaves int, nodes int, train_rows bigint")


def fit_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, depth and leaves of each round's tree of the study's boosted model."""
    gbt = study(spark, tables_dir).model("boosted").model
    rows = []
    for i, (tree, weight) in enumerate(zip(gbt.trees, gbt.treeWeights)):
        depth, leaves, _ = tree_shape(tree)
        rows.append((i + 1, float(weight), depth, leaves))
    return spark.createDataFrame(rows, "round int, weight double, depth int, leaves int")


def _split_report(spark: SparkSession, s: Study, model: FittedModel) -> list[tuple]:
    out = []
    for side, rows in (("train", s.oversampled_train()), ("test", s.test())):
        if model.encoder.edges is None:
            n, auc, acc = metrics.evaluate(model.score(rows))
        else:  # rows that the trees can't tell apart are scored once
            n, auc, acc = metrics.evaluate(model.score(model.encoder.distinct_inputs(rows)), rows="rows")
        out.append((side, n, auc, acc))
    return out


def _study_frame(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    s = study(spark, tables_dir)
    rows = _split_report(spark, s, s.model(kind))
    return spark.createDataFrame(rows, "split string, rows bigint, auc double, accuracy double")


def export_campaign_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC and accuracy of the three models, fitted and tested on the branches' CSV exports alone."""
    s = study_of(ingest_contact_exports(spark, tables_dir), CONTACTS)
    rows = [(kind, *r) for kind in KINDS for r in _split_report(spark, s, s.model(kind))]
    return spark.createDataFrame(rows, "model string, split string, rows bigint, auc double, accuracy double")


def logistic_campaign_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC and accuracy of the study's regression on train and test."""
    return _study_frame(spark, tables_dir, "logistic")


def tree_campaign_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC and accuracy of the study's decision tree on train and test."""
    return _study_frame(spark, tables_dir, "tree")


def boosted_campaign_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC and accuracy of the study's boosted trees on train and test."""
    return _study_frame(spark, tables_dir, "boosted")


def _tuning_rows(s: Study, kind: str) -> list[tuple]:
    result = s.tuning(kind)
    s.tuned(kind)  # refits the winner and saves it with its encoders
    return [
        (c, m, i == result.best_index) for i, (c, m) in enumerate(zip(result.candidates, result.mean_aucs))
    ]


def tune_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean five-fold AUC of the nine penalty candidates, and the winner."""
    rows = [
        (float(c["regParam"]), float(c["elasticNetParam"]), m, best)
        for c, m, best in _tuning_rows(study(spark, tables_dir), "logistic")
    ]
    return spark.createDataFrame(rows, "reg_param double, elastic_net_param double, mean_auc double, is_best boolean")


def tune_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean five-fold AUC of depths 1 to 9, and the winner."""
    rows = [(int(c["maxDepth"]), m, best) for c, m, best in _tuning_rows(study(spark, tables_dir), "tree")]
    return spark.createDataFrame(rows, "max_depth int, mean_auc double, is_best boolean")


def tune_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean five-fold AUC of the twelve depth, bins and rounds candidates, and the winner."""
    rows = [
        (int(c["maxDepth"]), int(c["maxBins"]), int(c["maxIter"]), m, best)
        for c, m, best in _tuning_rows(study(spark, tables_dir), "boosted")
    ]
    return spark.createDataFrame(
        rows, "max_depth int, max_bins int, max_iter int, mean_auc double, is_best boolean"
    )


def logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuned regression's coefficients, ranked by signed value, with the intercept."""
    return explain.ranked_coefficients(spark, study(spark, tables_dir).tuned("logistic"))


def slot_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of every slot for the tuned tree and boosted trees."""
    s = study(spark, tables_dir)
    return explain.slot_importances(spark, s.tuned("tree"), "tree").unionByName(
        explain.slot_importances(spark, s.tuned("boosted"), "boosted")
    )


def column_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance per input column (one-hot blocks summed), ranked per model."""
    s = study(spark, tables_dir)
    return explain.column_importances(slot_importances(spark, tables_dir), ["tree", "boosted"], s.spec.features)


def leaf_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, positive share and prediction of each leaf of the tuned tree."""
    s = study(spark, tables_dir)
    return explain.leaf_profile(s.tuned("tree"), s.oversampled_train())


def prediction_breakdown_by_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuned regression's test predictions counted by contact, prediction, label and y."""
    s = study(spark, tables_dir)
    scored = s.tuned("logistic").score(s.test())
    return metrics.breakdown(
        scored, ["contact", "prediction", F.col("label").cast("int").alias("label"), "y"]
    )


def prediction_breakdown_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuned tree's test predictions counted by campaign, prediction and label."""
    s = study(spark, tables_dir)
    scored = s.tuned("tree").score(s.test())
    return metrics.breakdown(scored, ["campaign", "prediction", F.col("label").cast("int").alias("label")])


def oversampling_effect_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untuned regression with and without oversampling, on the same test rows."""
    s = study(spark, tables_dir)
    test = s.test()
    plain = fit(s.train(), s.encoder(), "logistic")
    base = metrics.majority_share(test)
    rows = []
    for arm, model in (("oversampled", s.model("logistic")), ("plain", plain)):
        n, auc, acc = metrics.evaluate(model.score(test))
        rows.append((arm, n, auc, acc, base))
    return spark.createDataFrame(
        rows, "arm string, test_rows bigint, test_auc double, test_accuracy double, baseline_accuracy double"
    )


def score_fresh_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fresh lead scored by the study's regression; the scores are written out."""
    s = study(spark, tables_dir)
    leads = tables.fresh_leads(spark, tables_dir)
    scored = s.model("logistic").score(leads).select("lead_id", "probability", "prediction")
    path = run_dir(spark, "scored_leads")
    scored.write.parquet(path)
    return spark.read.parquet(path)


def model_comparison_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC and accuracy of the three models, untuned and tuned, on train and test."""
    s = study(spark, tables_dir)
    rows = []
    for kind in KINDS:
        for tuned, model in ((False, s.model(kind)), (True, s.tuned(kind))):
            for side, n, auc, acc in _split_report(spark, s, model):
                rows.append((kind, tuned, side, n, auc, acc))
    return spark.createDataFrame(
        rows, "model string, tuned boolean, split string, rows bigint, auc double, accuracy double"
    )


# Probability bands used by the calibration report: ten bands of width 0.1.
CALIBRATION_BANDS = 10


def calibration_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows per band of the regression's predicted probability, with the observed yes rate.

    Oversampling shifts predicted probabilities upwards; comparing each band's
    mean probability with its observed yes rate shows by how much.
    """
    s = study(spark, tables_dir)
    scored = s.model("logistic").score(s.test())
    band = F.least(F.floor(F.col("probability") * CALIBRATION_BANDS), F.lit(CALIBRATION_BANDS - 1)).cast("int")
    per_band = scored.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("label")).alias("yes_rate"),
    )
    return per_band.select(
        "band",
        (F.col("band") / CALIBRATION_BANDS).alias("low"),
        ((F.col("band") + 1) / CALIBRATION_BANDS).alias("high"),
        "rows",
        "mean_probability",
        "yes_rate",
    )


def tuned_calibration_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuned regression and the tuned boosted trees side by side: predicted probability against the observed yes rate.

    Test rows fall into ten bands of each model's probability, all ten reported;
    the model whose mean probability is closest to the yes rate has the scores to
    use as probabilities.
    """
    s = study(spark, tables_dir)
    out = spark.range(CALIBRATION_BANDS).select(F.col("id").cast("int").alias("band"))
    for kind in ("logistic", "boosted"):
        band = F.least(F.floor(F.col("probability") * CALIBRATION_BANDS), F.lit(CALIBRATION_BANDS - 1)).cast("int")
        per_band = s.tuned(kind).score(s.test()).groupBy(band.alias("band")).agg(
            F.count(F.lit(1)).alias(f"{kind}_rows"),
            F.avg("probability").alias(f"{kind}_mean_probability"),
            F.avg(F.col("label").cast("double")).alias(f"{kind}_yes_rate"),
        )
        out = out.join(per_band, "band", "left").fillna(0, [f"{kind}_rows"])
    return out


def lead_scores_by_drive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drive: fresh leads, leads with a score, mean probability and predicted yes count.

    Leads are scored by the study's regression and aggregated per drive
    before the join, so a drive holding most leads costs one partial result
    per task.
    """
    s = study(spark, tables_dir)
    scored = s.model("logistic").score(tables.fresh_leads(spark, tables_dir))
    per_drive = scored.groupBy("drive_id").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count("probability").alias("scored_leads"),
        F.avg("probability").alias("mean_probability"),
        F.count_if(F.col("prediction") == 1).alias("predicted_yes"),
    )
    d = tables.drives(spark, tables_dir).select("drive_id", "drive_name", "channel")
    out = d.join(per_drive, "drive_id", "left")
    return out.select(
        "drive_id",
        "drive_name",
        "channel",
        F.coalesce("leads", F.lit(0)).alias("leads"),
        F.coalesce("scored_leads", F.lit(0)).alias("scored_leads"),
        "mean_probability",
        F.coalesce("predicted_yes", F.lit(0)).alias("predicted_yes"),
    )


# -- the same results in SQL (DuckDB) -------------------------------------------


def _normalized(col: str) -> str:
    return rf"lower(regexp_replace({col}, '^[\t\n\x0b\f\r\p{{Z}}]+|[\t\n\x0b\f\r\p{{Z}}]+$', '', 'g'))"


# Category index over the oversampled training rows, for the four categorical columns in order.
CATEGORY_INDEX_CTE = SPLIT_ROWS_CTE + """
, cat_counts AS (
""" + "\n  UNION ALL ".join(
    f"SELECT {i} AS col_order, '{c}' AS column_name, {_normalized(c)} AS category, count(*) AS training_rows "
    f"FROM oversampled GROUP BY 3"
    for i, c in enumerate(("marital", "education", "housing", "contact"))
) + """),
indexed AS (
  SELECT col_order, column_name, category, training_rows,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY training_rows DESC, category ASC NULLS LAST) - 1 AS INTEGER) AS idx,
    CAST(count(*) OVER (PARTITION BY column_name) AS INTEGER) AS k
  FROM cat_counts),
offsets AS (
  SELECT column_name, CAST(coalesce(sum(k - 1) OVER (ORDER BY col_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS first_slot
  FROM (SELECT DISTINCT col_order, column_name, k FROM indexed))
"""

INDEX_CATEGORIES_SQL = CATEGORY_INDEX_CTE + """
SELECT column_name, category, training_rows, idx AS index FROM indexed
"""

ONE_HOT_ENCODE_SQL = CATEGORY_INDEX_CTE + """
SELECT column_name, category, k - 1 AS block_size, CASE WHEN idx < k - 1 THEN idx END AS position FROM indexed
"""

FEATURE_SLOTS_SQL = CATEGORY_INDEX_CTE + """
, total AS (SELECT CAST(sum(k - 1) AS INTEGER) AS n FROM (SELECT DISTINCT column_name, k FROM indexed))
SELECT CAST(o.first_slot + i.idx AS INTEGER) AS slot, i.column_name, i.category
FROM indexed i JOIN offsets o ON o.column_name = i.column_name WHERE i.idx < i.k - 1
UNION ALL SELECT n, 'balance', NULL FROM total
UNION ALL SELECT n + 1, 'duration', NULL FROM total
UNION ALL SELECT n + 2, 'campaign', NULL FROM total
"""
