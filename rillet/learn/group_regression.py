"""Least squares with a constant of its own for every group of rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def within_group_estimates(rows: DataFrame, group: str, features: list[str], target: str) -> DataFrame:
    """``rows`` with ``estimate``: the group's constant plus the features times coefficients that all groups share.

    Constants and coefficients have the least sum of squared errors over the rows with a ``target``. The fit works on
    differences from the group's means, which leaves one small matrix of sums over all rows, however many
    groups there are. Rows of a group without any target have a null estimate.
    """
    known = rows.where(F.col(target).isNotNull())
    columns = [*features, target]
    means = known.groupBy(group).agg(*(F.avg(c).alias(f"_mean_{c}") for c in columns))
    apart = [F.col(c) - F.col(f"_mean_{c}") for c in columns]
    size = len(columns)
    sums = known.join(means, group).agg(*(F.sum(apart[i] * apart[j]) for i in range(size) for j in range(size))).first()
    moments = np.array([x or 0.0 for x in sums]).reshape(size, size)
    # Features of unit length, so that a large unit does not hide a small one.
    length = np.sqrt(np.diag(moments)[:-1])
    length[length == 0] = 1.0
    scaled = moments[:-1, :-1] / np.outer(length, length)
    weights = np.linalg.lstsq(scaled, moments[:-1, -1] / length, rcond=1e-10)[0] / length
    estimate = sum((F.lit(float(w)) * d for w, d in zip(weights, apart[:-1], strict=True)), F.col(f"_mean_{target}"))
    return rows.join(means, group, "left").withColumn("estimate", estimate).drop(*(f"_mean_{c}" for c in columns))
