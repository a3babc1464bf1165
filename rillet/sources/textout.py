"""Sinks: plain text output and versioned folders that commit on success.

A job never deletes a folder it was given. To replace its previous output it
writes a new version folder beside the old ones; Spark's committer writes the
``_SUCCESS`` marker only when every task committed, and readers pick the
newest version that has it. A failed run therefore leaves the previous
output in force, and older versions are left to the owner's retention rules.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"
VERSION_PREFIX = "v"


def write_key_value_text(df: DataFrame, key_col: str, value_col: str, path: str,
                         sep: str = "\t") -> None:
    """Write ``key<sep>value`` lines sorted by key across the part files.

    ``orderBy`` range-partitions by key, so the part files in name order
    concatenate to one sorted listing; no single task holds all rows.
    """
    (df.orderBy(key_col)
       .select(F.concat_ws(sep, F.col(key_col).cast("string"), F.col(value_col).cast("string"))
               .alias("value"))
       .write.mode("errorifexists").text(path))


def new_version_name() -> str:
    return f"{VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_versioned(root: str, write: Callable[[str], None]) -> str:
    """Run ``write(path)`` into a new version folder under ``root``; return it."""
    path = f"{root.rstrip('/')}/{new_version_name()}"
    write(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders under ``root``, oldest first."""
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)):
                found.append(name)
    return [f"{root.rstrip('/')}/{name}" for name in sorted(found)]


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version folder under ``root``, or None."""
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_key_value_text(spark: SparkSession, path: str, key_type: str = "string",
                        value_type: str = "bigint", sep: str = "\t") -> DataFrame:
    """Read ``key<sep>value`` lines written by :func:`write_key_value_text`.

    The value is the text after the last separator, so a key may itself
    contain the separator.
    """
    value = F.substring_index(F.col("value"), sep, -1)
    key = F.expr(f"substr(value, 1, length(value) - length(substring_index(value, '{sep}', -1)) - 1)")
    return spark.read.text(path).select(key.cast(key_type).alias("key"),
                                        value.cast(value_type).alias("total"))
