"""Applying a caller's Python function to a table, batch by batch.

Rows travel to Python in Arrow batches (``mapInPandas`` / ``pandas_udf``),
never one at a time through the row serializer, and the function's results
come back as ordinary columns. These are the entry points for logic that has
no native expression; the library's own jobs use native expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flat_map_lines(df: DataFrame, id_cols: list[str], value_col: str,
                   fn: Callable[[object], Iterable[tuple]], out_schema: T.StructType) -> DataFrame:
    """Flat-map: ``fn(value)`` yields zero or more tuples per row; each becomes
    a row of ``id_cols`` plus the fields of ``out_schema``."""
    in_fields = [df.schema[c] for c in id_cols]
    schema = T.StructType([*in_fields, *out_schema.fields])
    out_names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            ids = batch[id_cols].itertuples(index=False, name=None)
            for key, value in zip(ids, batch[value_col]):
                for produced in fn(None if pd.isna(value) else value):
                    rows.append((*key, *produced))
            yield pd.DataFrame(rows, columns=[*id_cols, *out_names])

    return df.select(*id_cols, value_col).mapInPandas(run, schema)


def map_text(fn: Callable[[str], str]) -> Callable[[Column], Column]:
    """Wrap a per-value text function as a vectorised column function;
    null stays null."""

    @F.pandas_udf(T.StringType())
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else fn(v))

    return apply
