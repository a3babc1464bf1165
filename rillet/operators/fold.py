"""A caller's fold (user-defined aggregate) applied per key, in two phases.

The caller describes the fold with two vectorised pandas functions:

* ``partial(rows)`` folds a batch of (key, value) rows into one state row per
  key present in the batch;
* ``merge(states)`` combines state rows of equal keys into one state row per
  key. It must be associative and commutative, so any grouping of rows
  gives the same result.

Phase one runs in ``mapInPandas``: each task folds its Arrow batches and
keeps at most ``max_states`` state rows in memory before handing them on, so
memory does not grow with the data. Phase two shuffles only state rows by
key, so a hot key reaches the merge as a few state rows per task, never as its
raw rows. Spark sorts them by key, spilling to disk where it must, and a
second ``mapInPandas`` merges batch by batch: a key that ends within a batch is
finished and handed on, and only the last key's state is carried into the next
one. Memory is one Arrow batch and one state, however many keys there are, and
Python is called once per batch rather than once per key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Fold:
    """A fold given by its per-batch and merge steps.

    ``output_schema`` is a DDL string of the state columns (the key column is
    added in front).
    """

    partial: Callable[[pd.DataFrame], pd.DataFrame]
    merge: Callable[[pd.DataFrame], pd.DataFrame]
    output_schema: str
    max_states: int = field(default=200_000)


def _key_schema(df: DataFrame, key_col: str) -> str:
    key_type = df.schema[key_col].dataType
    return f"`{key_col}` {key_type.simpleString()}"


def fold_by_key(df: DataFrame, key_col: str, value_col: str, fold: Fold) -> DataFrame:
    """Apply ``fold`` to the values of every key; one output row per key."""
    schema = f"{_key_schema(df, key_col)}, {fold.output_schema}"
    partial, merge, limit = fold.partial, fold.merge, fold.max_states

    def fold_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[pd.DataFrame] = []
        held = 0
        for batch in batches:
            if batch.empty:
                continue
            states = partial(batch.rename(columns={key_col: "key", value_col: "value"}))
            pending.append(states)
            held += len(states)
            if held > limit:
                combined = merge(pd.concat(pending, ignore_index=True))
                pending, held = [combined], len(combined)
                if held > limit:
                    yield combined.rename(columns={"key": key_col})
                    pending, held = [], 0
        if pending:
            yield merge(pd.concat(pending, ignore_index=True)).rename(columns={"key": key_col})

    def merge_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried: pd.DataFrame | None = None
        for batch in batches:
            if batch.empty:
                continue
            states = batch.rename(columns={key_col: "key"})
            last = states["key"].iloc[-1]
            merged = merge(states if carried is None else pd.concat([carried, states], ignore_index=True))
            open_key = merged["key"].isna() if pd.isna(last) else merged["key"] == last
            carried = merged[open_key]
            if not open_key.all():
                yield merged[~open_key].rename(columns={"key": key_col})
        if carried is not None:
            yield carried.rename(columns={"key": key_col})

    partials = df.select(key_col, value_col).mapInPandas(fold_partition, schema)
    return partials.repartition(key_col).sortWithinPartitions(key_col).mapInPandas(merge_partition, schema)


def _extremes_partial(rows: pd.DataFrame) -> pd.DataFrame:
    return (rows.groupby("key", sort=False, dropna=False)["value"]
            .agg(pieces="count", min_value="min", max_value="max").reset_index())


def _extremes_merge(states: pd.DataFrame) -> pd.DataFrame:
    return (states.groupby("key", sort=False, dropna=False)
            .agg(pieces=("pieces", "sum"), min_value=("min_value", "min"),
                 max_value=("max_value", "max")).reset_index())


# Count, smallest and largest value of each key.
COUNT_MIN_MAX = Fold(partial=_extremes_partial, merge=_extremes_merge,
                     output_schema="pieces bigint, min_value bigint, max_value bigint")
