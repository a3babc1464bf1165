"""rillet: PySpark jobs that turn raw records into tables, statistics,
models and live predictions.

Query functions live in ``rillet.plans`` (batch) and ``rillet.streaming``
(streams); each takes ``(spark, base_dir)`` and returns a DataFrame.
"""

__version__ = "0.1.0"
