"""Intermediate tables in the session's shared work folder.

Results that are read more than once are written there as Parquet, which cuts
their lineage: an executor that is lost later costs no recomputation of the
steps before, and nothing depends on one machine's disk.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame

from rillet.session import work_dir

#: Paths of the tables written since the innermost call of :func:`settled` began.
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read back."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    written = _WRITTEN.get()
    if written is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """What ``build`` returns, staged; the tables that were staged on the way are then removed, as nothing reads them any more.

    Spark removes the files of a shuffle once its plan has been garbage-collected, which a
    driver with free memory puts off for long, so a collection is asked for here. Spark still
    refers to the plan of its latest job, so a small one runs first.
    """
    outer = _WRITTEN.set([])
    try:
        result, used = build(), _WRITTEN.get()
    finally:
        _WRITTEN.reset(outer)
    result = staged(result, purpose)
    context = result.sparkSession.sparkContext
    for name in used:
        path = context._jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    result.sparkSession.range(1).collect()
    context._jvm.System.gc()
    return result
