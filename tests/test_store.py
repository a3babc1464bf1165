"""Stored models: only committed versions are read; fitted once per input."""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, StringIndexerModel

from rillet.learn.pipelines import pipeline_settings
from rillet.learn.store import latest_committed, save_committed, stored_model


def test_committed_versions_only(spark, scratch):
    df = spark.createDataFrame([("a",), ("b",), ("a",)], "s string")
    model = StringIndexer(inputCol="s", outputCol="i").fit(df)
    root = os.path.join(scratch, "models")
    assert latest_committed(spark, root) is None
    path = save_committed(spark, model, root)
    # A later save that never committed (no marker) is ignored.
    model.write().save(os.path.join(root, "v999999999999999-unfinished"))
    assert latest_committed(spark, root) == path
    assert StringIndexerModel.load(path).labels == ["a", "b"]


def test_stored_model_fits_once(spark, scratch):
    table = os.path.join(scratch, "t.parquet")
    spark.createDataFrame([("x",)], "s string").write.parquet(table)
    fits = []

    def fit():
        fits.append(1)
        return StringIndexer(inputCol="s", outputCol="i").fit(spark.read.parquet(table))

    first, p1 = stored_model(spark, "idx", [table], fit, StringIndexerModel.load)
    second, p2 = stored_model(spark, "idx", [table], fit, StringIndexerModel.load)
    assert p1 == p2 and len(fits) == 1 and second.labels == ["x"]
    _, p3 = stored_model(spark, "idx", [table], fit, StringIndexerModel.load, "other settings")
    assert p3 != p1 and len(fits) == 2


def test_settings_of_a_pipeline():
    def pipeline(**more):
        return Pipeline(stages=[StringIndexer(inputCol="s", **more), StringIndexer(inputCol="t", outputCol="u")])

    assert pipeline_settings(pipeline()) == pipeline_settings(pipeline())
    assert pipeline_settings(pipeline()) != pipeline_settings(pipeline(handleInvalid="skip"))
