"""Labelled rows for fitting a classifier: which may be used, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to the given fold, by the CRC-32 of its id as text; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def label_of(labels: DataFrame, column: str) -> DataFrame:
    """doc_id and label (double, 0 to 1): the mean of a document's labels that are not null."""
    return (labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(column).cast("double").alias("label"))
            .dropna().groupBy("doc_id").agg(F.avg("label").alias("label")))


def bounded_sample(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows if there are more, chosen by a hash of doc_id, so that every run takes the same."""
    count = rows.count()
    return rows if count <= most else rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(count)) < most)


def sample_of_each(rows: DataFrame, column: str, most: int, least: int = 100) -> tuple[DataFrame, tuple[str, ...]]:
    """About ``most`` rows in equal shares for the values of ``column``, and these values in order.

    A share is ``least`` rows or more, so that rare values are kept; rows are
    chosen by a hash of doc_id and text, so that every run takes the same.
    """
    counts = dict(sorted(map(tuple, rows.groupBy(column).count().collect())))
    share = max(most // max(len(counts), 1), least)
    large = [F.lit(x) for value, count in counts.items() if count > share for x in (value, count)]
    if large:
        count = F.coalesce(F.create_map(*large)[F.col(column)], F.lit(1))
        rows = rows.filter(F.pmod(F.xxhash64("doc_id", "text"), count) < share)
    return rows, tuple(counts)
