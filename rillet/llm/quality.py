"""Quality scores for documents, from boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.arrays import row_slices, text_buffer
from rillet.llm.boosting import Trees, fit_trees
from rillet.llm.labelled import bounded_sample, in_fold, label_of
from rillet.llm.staging import staged
from rillet.llm.statistics import FEATURES, text_statistics, with_statistics
from rillet.sources.tables import read_table


_SLICE_BYTES = 2_000_000


def _feature_rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, len(FEATURES))


def _score(trees: Trees) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(trees.probability(_feature_rows(batch.column(1))))], ["doc_id", "score"])
    return run


def _keep(trees: Trees, least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(batch.schema.get_field_index("text")))
            parts = [trees.probability(text_statistics(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]))
                     for a, b in row_slices(offsets, _SLICE_BYTES)]
            if parts:
                yield batch.filter(pa.array(np.concatenate(parts) >= least))
    return run


def fit_quality(described: DataFrame, labels: DataFrame, usable: Column | None = None, label: str = "quality",
                most_rows: int = 100_000) -> Trees:
    """Trees fitted to at most about ``most_rows`` labelled rows of ``described`` (doc_id, features); see :func:`quality_scores`."""
    known = described.join(label_of(labels, label), "doc_id")
    sample = bounded_sample(known if usable is None else known.filter(usable), most_rows).select("features", "label").toArrow()
    rows = (np.concatenate([_feature_rows(c) for c in sample.column(0).chunks]) if len(sample)
            else np.zeros((0, len(FEATURES)), np.float32))
    return fit_trees(rows, sample.column(1).to_numpy())


def good_documents(docs: DataFrame, labels: DataFrame, least: float) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any others) whose quality score is ``least`` or more.

    Every row is judged by its own text where it is read, so no text is shuffled, and ids
    that are missing or occur twice do no harm.
    """
    trees = fit_quality(staged(with_statistics(docs), "text-statistics"), labels)
    return docs.mapInArrow(_keep(trees, least), docs.schema)


def quality_scores(docs: DataFrame, labels: DataFrame, usable: Column | None = None, label: str = "quality",
                   most_rows: int = 100_000) -> DataFrame:
    """Probability that a document is of good quality: doc_id and score (0 to 1), one row per input row.

    ``docs`` needs doc_id and text, ``labels`` doc_id and the column named by
    ``label``, 1 for good and 0 for bad. Trees are fitted to at most about
    ``most_rows`` labelled documents for which ``usable`` holds (all if
    not given); only their statistics reach the driver. Every text is then
    scored whole, from its statistics alone. Null texts count as empty.
    Documents with several labels count with their mean; without any usable
    label every score is 0.5.
    """
    described = staged(with_statistics(docs), "text-statistics")
    trees = fit_quality(described, labels, usable, label, most_rows)
    return described.mapInArrow(_score(trees), "doc_id long, score double")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every one of ``documents``; a fifth of the ids is held out from fitting."""
    held_out = in_fold(5, 0)
    scores = quality_scores(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
