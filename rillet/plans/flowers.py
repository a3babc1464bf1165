"""Flower measurement jobs: statistics, label encodings and a depth-two tree."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.sampling import is_held_out
from rillet.learn.evaluation import accuracy, confusion_matrix
from rillet.learn.pipelines import fit_cached, pipeline_settings
from rillet.learn.store import model_root, save_committed, stored_at
from rillet.operators.positions import with_positions
from rillet.operators.stats import column_stats
from rillet.sources.tables import read_table, table_path

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
TREE_FEATURES = ["sepal_length", "petal_length", "petal_width"]
# Species labels of the tree: setosa 1, versicolor 2, virginica 3.
SPECIES_CODES = {"setosa": 1.0, "versicolor": 2.0, "virginica": 3.0}
TEST_PERCENT = 10
SPLIT_SEED = 42


def flowers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flowers")


def flower_column_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample variance, min and max of each measurement."""
    return column_stats(flowers(spark, base_dir), MEASUREMENTS)


def species_code(col: str = "species") -> F.Column:
    """versicolor 2, virginica 3, anything else (setosa, null, other text) 1."""
    return (F.when(F.col(col) == "versicolor", 2.0).when(F.col(col) == "virginica", 3.0)
            .otherwise(1.0))


def flower_species_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric species code with a catch-all."""
    return flowers(spark, base_dir).select("sample_id", species_code().alias("species_code"))


def flower_species_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Species indexed by descending frequency (ties by text), with counts."""
    counts = (flowers(spark, base_dir).where(F.col("species").isNotNull())
              .groupBy("species").agg(F.count(F.lit(1)).alias("rows")))
    return (with_positions(counts, [F.desc("rows"), F.asc("species")])
            .select("species", "rows", (F.col("pos") - 1).cast("double").alias("label_index")))


@dataclass
class TreeResult:
    model: PipelineModel
    predictions: DataFrame
    node_count: int
    depth: int


def labelled_flowers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flowers with a known species label and all tree features, with split side."""
    species = F.lower(F.trim(F.col("species")))
    label = F.lit(None).cast("double")
    for name, code in SPECIES_CODES.items():
        label = F.when(species == name, code).otherwise(label)
    rows = flowers(spark, base_dir).withColumn("label", label)
    present = F.col("label").isNotNull()
    for c in TREE_FEATURES:
        present = present & F.col(c).isNotNull()
    return rows.where(present).withColumn("_test", is_held_out("sample_id", TEST_PERCENT, SPLIT_SEED))


def tree_pipeline(max_depth: int = 2) -> Pipeline:
    """The tree's features in one vector, and a classification tree on them."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=TREE_FEATURES, outputCol="features"),
        DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=max_depth,
                               impurity="gini", maxBins=32, seed=SPLIT_SEED),
    ])


def fit_flower_tree(spark: SparkSession, base_dir: str) -> TreeResult:
    """Classification tree on the training side, scored on held-out flowers."""
    rows = labelled_flowers(spark, base_dir)
    model = fit_cached(tree_pipeline(), rows.where(~F.col("_test")))
    predictions = model.transform(rows.where(F.col("_test"))).select("sample_id", "label", "prediction")
    tree = model.stages[-1]
    return TreeResult(model, predictions, tree.numNodes, tree.depth)


def tree_model_root(spark: SparkSession, base_dir: str) -> str:
    """Where trees fitted on these flowers are stored."""
    return model_root(spark, "flower-tree", [table_path(base_dir, "flowers")],
                      pipeline_settings(tree_pipeline()), TEST_PERCENT, SPLIT_SEED)


def flower_decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of the depth-two species tree; the tree is stored."""
    result = fit_flower_tree(spark, base_dir)
    save_committed(spark, result.model, tree_model_root(spark, base_dir))
    return result.predictions


def flower_tree_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """(label, prediction, count) of the stored tree on the held-out flowers."""
    model = PipelineModel.load(stored_at(spark, tree_model_root(spark, base_dir), lambda: fit_flower_tree(spark, base_dir).model))
    rows = labelled_flowers(spark, base_dir).where(F.col("_test"))
    return confusion_matrix(model.transform(rows).select("label", "prediction"))


def flower_tree_report(spark: SparkSession, base_dir: str) -> dict:
    """Node count, depth, held-out accuracy and confusion matrix of the tree."""
    result = fit_flower_tree(spark, base_dir)
    return {"node_count": result.node_count, "depth": result.depth,
            "accuracy": accuracy(result.predictions),
            "confusion": [tuple(r) for r in confusion_matrix(result.predictions).collect()]}


# --- SQL statements of the same results, for checking -------------------------

FLOWER_COLUMN_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count({c}) AS n, avg({c}) AS mean, var_samp({c}) AS variance, "
    f"min({c}) AS min, max({c}) AS max FROM flowers" for c in MEASUREMENTS)

FLOWER_SPECIES_ENCODE_SQL = """
SELECT sample_id, CASE WHEN species = 'versicolor' THEN 2.0 WHEN species = 'virginica' THEN 3.0
                       ELSE 1.0 END AS species_code
FROM flowers
"""

FLOWER_SPECIES_INDEX_SQL = """
SELECT species, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, species ASC) - 1 AS DOUBLE) AS label_index
FROM flowers WHERE species IS NOT NULL GROUP BY species
"""
