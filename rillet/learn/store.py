"""Stored models: save once, load wherever scoring needs them.

A model is saved with ``pyspark.ml``'s writer (features and classifier
together) into a new version folder, and a ``_COMMITTED`` marker is written
only after the save finished. Loading takes the newest committed version, so
a save that failed half-way is never read.

``model_root`` keys models by the identity of their training tables (path,
size and modification time) and by the settings they are fitted with, under the
shared checkpoint folder: a scoring job reuses the model its training job stored
for the same data and settings, and fits one only when none is stored yet.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rillet.session import checkpoint_root

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def table_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Short digest of the paths, sizes and modification times of the inputs."""
    parts = []
    for path in paths:
        fs, hpath, _ = _fs(spark, path)
        summary = fs.getContentSummary(hpath)
        status = fs.getFileStatus(hpath)
        parts.append(f"{fs.makeQualified(hpath).toString()}|{summary.getLength()}|"
                     f"{summary.getFileCount()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]


def save_committed(spark: SparkSession, model, root: str) -> str:
    """Save ``model`` into a new version under ``root`` and mark it committed.

    ``model`` is anything with ``save(path)``: a fitted model, or a
    small DataFrame of fitted values (centres, coefficients).
    """
    path = f"{root.rstrip('/')}/v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    if isinstance(model, DataFrame):
        model.write.parquet(path)
    else:
        model.save(path)
    fs, hpath, jvm = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(hpath, MARKER), False).close()
    return path


def latest_committed(spark: SparkSession, root: str) -> str | None:
    """The newest committed version folder under ``root``, or None."""
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(hroot) if s.isDirectory())
    for name in reversed(names):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(jvm.org.apache.hadoop.fs.Path(hroot, name), MARKER)):
            return f"{root.rstrip('/')}/{name}"
    return None


def model_root(spark: SparkSession, name: str, inputs: list[str], *settings: object) -> str:
    """Folder for models of ``name`` fitted on exactly these inputs with exactly these settings.

    It lies directly under the folder that ``spark.checkpoint.dir`` names, which
    later applications share; a session's own checkpoints lie in a subfolder.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    how = hashlib.sha1(repr(settings).encode()).hexdigest()[:8]
    return f"{root.rstrip('/')}/models/{name}-{table_fingerprint(spark, inputs)}-{how}"


def stored_at(spark: SparkSession, root: str, fit: Callable[[], object]) -> str:
    """Path of the newest model under ``root``, after fitting and storing one if there is none."""
    return latest_committed(spark, root) or save_committed(spark, fit(), root)


def stored_model(spark: SparkSession, name: str, inputs: list[str], fit: Callable[[], object],
                 load: Callable[[str], object], *settings: object) -> tuple[object, str]:
    """The stored model for these inputs and settings, fitting and storing it if absent."""
    path = stored_at(spark, model_root(spark, name, inputs, *settings), fit)
    return load(path), path
