"""Fitting a pipeline with its intermediate input kept for the estimators.

``Pipeline.fit`` recomputes every earlier stage for each estimator pass (an
IDF fit, then a classifier fit, each re-tokenises the raw text). Fitting
stage by stage and persisting the input of each estimator computes the
features once; the result is the same ``PipelineModel``.

Of a persisted table, only the columns that the remaining stages read are kept.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import DataFrame


_INPUTS = ("inputCol", "inputCols", "featuresCol", "labelCol", "weightCol")


def columns_read(stages: list) -> set[str]:
    """The columns that any of ``stages`` reads."""
    found = set()
    for stage in stages:
        for name in _INPUTS:
            if stage.hasParam(name) and stage.isDefined(name):
                value = stage.getOrDefault(name)
                found.update([value] if isinstance(value, str) else value)
    return found


def fit_cached(pipeline: Pipeline, df: DataFrame) -> PipelineModel:
    """Fit ``pipeline`` on ``df``, persisting the input of each estimator."""
    fitted, held = [], []
    try:
        stages = pipeline.getStages()
        for i, stage in enumerate(stages):
            if isinstance(stage, Estimator):
                read = columns_read(stages[i:])
                df = df.select(*(c for c in df.columns if c in read)).persist()
                held.append(df)
                model = stage.fit(df)
            else:
                model = stage
            fitted.append(model)
            df = model.transform(df)
    finally:
        for cached in held:
            cached.unpersist()
    return PipelineModel(stages=fitted)


def pipeline_settings(pipeline: Pipeline) -> list[str]:
    """The stages and all their parameters as text; equal for pipelines that are set up alike."""
    return [f"{type(stage).__name__}{sorted((p.name, v) for p, v in stage.extractParamMap().items())}".replace(stage.uid, "")
            for stage in pipeline.getStages()]
