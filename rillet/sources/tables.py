"""Reading the stored tables the jobs work on.

Every table is one Parquet dataset ``<base_dir>/<name>.parquet``. Reads are
lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Load the Parquet table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
