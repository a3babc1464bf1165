"""Keeping the current version of keyed records.

``latest_per_key`` is a plain ``groupBy`` with ``max(struct(order, ...))``:
the struct compares the version column first and the remaining columns
after it, so ties are broken deterministically and the aggregate is
associative. It is computed with map-side partial aggregation, so a key with
many versions is reduced in every task before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key_cols: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``."""
    others = [c for c in df.columns if c not in key_cols and c != order_col]
    best = F.max(F.struct(F.col(order_col).alias(order_col), *[F.col(c).alias(c) for c in others]))
    return (df.groupBy(*key_cols).agg(best.alias("_best"))
            .select(*key_cols, *[F.col(f"_best.{c}").alias(c) for c in [order_col, *others]])
            .select(*df.columns))
