"""Bank campaign jobs: feature table, statistics, principal components and a
random forest on them.

Text values are normalised (trimmed, lower-cased) before comparison. The
feature table keeps every indicator level; an unlisted value gives zeros.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import PCA, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.sampling import is_held_out
from rillet.learn.evaluation import accuracy, confusion_matrix
from rillet.learn.pipelines import fit_cached, pipeline_settings
from rillet.learn.store import model_root, save_committed, stored_at
from rillet.operators.positions import with_positions
from rillet.operators.stats import column_stats
from rillet.sources.tables import read_table, table_path

# Indicator levels kept for marital status and education.
MARITAL_LEVELS = ["single", "married", "divorced"]
EDUCATION_LEVELS = ["primary", "secondary", "tertiary"]
FEATURES = ["age", *MARITAL_LEVELS, *EDUCATION_LEVELS, "credit_default", "balance", "loan"]
TEST_PERCENT = 30
SPLIT_SEED = 42


def norm(col: str) -> F.Column:
    """Text trimmed of spaces and lower-cased."""
    return F.lower(F.trim(F.col(col)))


def flag(col: str) -> F.Column:
    """0 when the normalised text is 'no', else 1."""
    return F.when(norm(col) == "no", 0.0).otherwise(1.0)


def feature_table(contacts: DataFrame) -> DataFrame:
    """contact_id, label and the ten numeric features of usable contacts."""
    usable = contacts.where(F.col("age").isNotNull() & F.col("balance").isNotNull()
                            & F.col("subscribed").isNotNull())
    return usable.select(
        "contact_id",
        flag("subscribed").alias("label"),
        F.col("age").cast("double").alias("age"),
        *[(norm("marital") == lvl).cast("double").alias(lvl) for lvl in MARITAL_LEVELS],
        *[(norm("education") == lvl).cast("double").alias(lvl) for lvl in EDUCATION_LEVELS],
        flag("credit_default").alias("credit_default"),
        F.col("balance").cast("double").alias("balance"),
        flag("loan").alias("loan"))


def features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table of the stored contacts."""
    return feature_table(read_table(spark, base_dir, "bank_contacts"))


def bank_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric feature table: label, indicator columns and flags per contact."""
    return features(spark, base_dir)


def bank_column_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample variance, min and max of the label and each feature."""
    return column_stats(features(spark, base_dir), ["label", *FEATURES])


def bank_outcome_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscription rate per normalised marital status and education."""
    contacts = read_table(spark, base_dir, "bank_contacts").where(F.col("subscribed").isNotNull())
    yes = F.when(norm("subscribed") == "no", 0).otherwise(1)
    return (contacts.groupBy(norm("marital").alias("marital"), norm("education").alias("education"))
            .agg(F.count(F.lit(1)).alias("contacts"), F.sum(yes).cast("bigint").alias("subscribed"))
            .withColumn("rate", F.col("subscribed") / F.col("contacts")))


def covariance_matrix(df: DataFrame, cols: list[str]) -> np.ndarray:
    """Sample covariance matrix of ``cols`` from one aggregate (a small summary)."""
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    row = df.agg(*[F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    cov = np.zeros((len(cols), len(cols)))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    return cov


def bank_pca_components(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Variance explained by the ``k`` leading principal components (unscaled)."""
    cov = covariance_matrix(features(spark, base_dir), FEATURES)
    eig = np.sort(np.linalg.eigvalsh(cov))[::-1]
    trace = float(np.trace(cov))
    rows = [(i + 1, float(eig[i]), float(eig[i]) / trace if trace else None) for i in range(k)]
    return spark.createDataFrame(rows, "component int, variance double, share double")


@dataclass
class ForestResult:
    model: PipelineModel
    predictions: DataFrame


def held_out_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows with their split side (30 % held out by contact id)."""
    return features(spark, base_dir).withColumn("_test", is_held_out("contact_id", TEST_PERCENT, SPLIT_SEED))


def predict_bank(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(contact_id, label, prediction, probability): the label predicted, and the estimated probability of label 1."""
    labels = [float(x) for x in model.stages[2].labels]
    shares = vector_to_array("probability")
    subscribed = shares[labels.index(1.0)] if 1.0 in labels else F.lit(0.0)
    return model.transform(rows).select("contact_id", "label", F.array(*map(F.lit, labels))[F.col("pred_idx").cast("int")].alias("prediction"),
                                        subscribed.alias("probability"))


def forest_pipeline(num_trees: int = 20, max_depth: int = 5) -> Pipeline:
    """Three principal components, labels indexed by frequency, and a random forest on them."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        PCA(k=3, inputCol="raw", outputCol="pcs"),
        StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="frequencyDesc"),
        RandomForestClassifier(featuresCol="pcs", labelCol="label_idx", numTrees=num_trees,
                               maxDepth=max_depth, seed=SPLIT_SEED, predictionCol="pred_idx"),
    ])


def fit_bank_forest(spark: SparkSession, base_dir: str) -> ForestResult:
    """Fit the forest on training rows; predict the held-out contacts."""
    rows = held_out_features(spark, base_dir)
    model = fit_cached(forest_pipeline(), rows.where(~F.col("_test")))
    return ForestResult(model, predict_bank(model, rows.where(F.col("_test"))).drop("probability"))


def forest_model_root(spark: SparkSession, base_dir: str) -> str:
    """Where forests fitted on these contacts are stored."""
    return model_root(spark, "bank-forest", [table_path(base_dir, "bank_contacts")],
                      pipeline_settings(forest_pipeline()), TEST_PERCENT, SPLIT_SEED)


def stored_forest_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the stored forest, fitted if absent, says of the held-out contacts (see :func:`predict_bank`)."""
    path = stored_at(spark, forest_model_root(spark, base_dir), lambda: fit_bank_forest(spark, base_dir).model)
    return predict_bank(PipelineModel.load(path), held_out_features(spark, base_dir).where(F.col("_test")))


def bank_forest_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """(label, prediction, count) of the stored forest on the held-out contacts."""
    return confusion_matrix(stored_forest_predictions(spark, base_dir))


def campaign_gains(contacts: DataFrame, groups: int = 10) -> DataFrame:
    """How many subscribers the most promising contacts hold.

    ``contacts`` (contact_id, label, probability) are ranked by probability, ties by contact_id,
    and cut into ``groups`` equal parts. Returns for each: group_no (1 = most promising), contacts,
    subscribers (label 1), rate, and reached, the share of all subscribers up to and with this group.
    """
    ranked = with_positions(contacts.select("contact_id", "label", "probability"), [F.desc("probability"), F.asc("contact_id")])
    group = F.floor((F.col("pos") - 1) * groups / F.lit(ranked.count())).cast("int") + 1
    sizes = ranked.groupBy(group.alias("group_no")).agg(F.count(F.lit(1)).alias("contacts"), F.count_if(F.col("label") == 1).alias("subscribers"))
    every = Window.orderBy("group_no")  # over one row per group
    so_far, everyone = F.sum("subscribers").over(every), F.sum("subscribers").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return sizes.select("group_no", "contacts", "subscribers", (F.col("subscribers") / F.col("contacts")).alias("rate"),
                        F.when(everyone > 0, so_far / everyone).alias("reached"))


def bank_campaign_gains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers reached when the held-out contacts are called in the order of the stored forest."""
    return campaign_gains(stored_forest_predictions(spark, base_dir))


def bank_forest_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out subscription predictions of the forest on principal components;
    the fitted pipeline is stored for later scoring."""
    result = fit_bank_forest(spark, base_dir)
    save_committed(spark, result.model, forest_model_root(spark, base_dir))
    return result.predictions


def bank_forest_job(spark: SparkSession, base_dir: str, model_path: str) -> dict:
    """Fit, save the model, report held-out accuracy and the confusion matrix."""
    result = fit_bank_forest(spark, base_dir)
    result.model.save(model_path)
    return {"accuracy": accuracy(result.predictions),
            "confusion": [tuple(r) for r in confusion_matrix(result.predictions).collect()],
            "model_path": model_path}


# --- SQL statements of the same results, for checking -------------------------

_FEATURES_SQL = """
WITH f AS (
  SELECT contact_id,
    CASE WHEN lower(trim(subscribed)) = 'no' THEN 0.0 ELSE 1.0 END AS label,
    CAST(age AS DOUBLE) AS age,
    CASE WHEN lower(trim(marital)) = 'single' THEN 1.0 ELSE 0.0 END AS single,
    CASE WHEN lower(trim(marital)) = 'married' THEN 1.0 ELSE 0.0 END AS married,
    CASE WHEN lower(trim(marital)) = 'divorced' THEN 1.0 ELSE 0.0 END AS divorced,
    CASE WHEN lower(trim(education)) = 'primary' THEN 1.0 ELSE 0.0 END AS "primary",
    CASE WHEN lower(trim(education)) = 'secondary' THEN 1.0 ELSE 0.0 END AS secondary,
    CASE WHEN lower(trim(education)) = 'tertiary' THEN 1.0 ELSE 0.0 END AS tertiary,
    CASE WHEN lower(trim(credit_default)) = 'no' THEN 0.0 ELSE 1.0 END AS credit_default,
    CAST(balance AS DOUBLE) AS balance,
    CASE WHEN lower(trim(loan)) = 'no' THEN 0.0 ELSE 1.0 END AS loan
  FROM bank_contacts WHERE age IS NOT NULL AND balance IS NOT NULL AND subscribed IS NOT NULL
)
"""

BANK_FEATURE_TABLE_SQL = _FEATURES_SQL + "SELECT * FROM f"

BANK_COLUMN_STATS_SQL = _FEATURES_SQL + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count(\"{c}\") AS n, avg(\"{c}\") AS mean, var_samp(\"{c}\") AS variance, "
    f"min(\"{c}\") AS min, max(\"{c}\") AS max FROM f" for c in ["label", *FEATURES])

BANK_OUTCOME_BY_SEGMENT_SQL = """
SELECT lower(trim(marital)) AS marital, lower(trim(education)) AS education, count(*) AS contacts,
       CAST(sum(CASE WHEN lower(trim(subscribed)) = 'no' THEN 0 ELSE 1 END) AS BIGINT) AS subscribed,
       sum(CASE WHEN lower(trim(subscribed)) = 'no' THEN 0 ELSE 1 END) / count(*) AS rate
FROM bank_contacts WHERE subscribed IS NOT NULL
GROUP BY 1, 2
"""
