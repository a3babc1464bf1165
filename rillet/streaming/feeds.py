"""Streaming a folder of arriving files into a merge log.

The stream reads new files with an explicit schema, a bounded number of
files per micro-batch, and hands each micro-batch to ``MergeLog.append``
under the stream's own batch id. The checkpoint records which files each
batch id covered, so after a stop the stream resumes with the next files;
a batch that Spark replays after a failure finds its id committed and is
skipped, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rillet.operators.latest import latest_per_key
from rillet.operators.mergelog import MergeLog

#: Files that a micro-batch takes at most. Each batch has a cost of its own (planning, commits), whatever its
#: size, so a table of many files must not make as many batches.
FILES_PER_BATCH = 64


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder in its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(system.exists(found) and system.getFileStatus(found).isDirectory())


def file_stream(spark: SparkSession, source_dir: str, schema: StructType, fmt: str = "parquet",
                glob: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A streaming DataFrame over the files of ``source_dir``.

    ``glob`` limits them by name. If it is the name of a folder in there, such as
    a table written in parts, the files of that folder are streamed.
    """
    reader = (spark.readStream.schema(schema).format(fmt)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if glob and is_folder(spark, f"{source_dir}/{glob}"):
        return reader.load(f"{source_dir}/{glob}")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(source_dir)


def start_stream(stream: DataFrame, checkpoint_dir: str, on_batch: Callable[[DataFrame, int], None],
                 every: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a stream that hands each micro-batch to ``on_batch``.

    With ``every`` (for example "1 second") it keeps running on that
    processing-time trigger until stopped; without it, it processes what is
    available now and finishes. Either way it resumes from the checkpoint.
    """
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def run_available(stream: DataFrame, checkpoint_dir: str,
                  on_batch: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now through ``on_batch`` and stop."""
    start_stream(stream, checkpoint_dir, on_batch).awaitTermination()


def stream_into_log(spark: SparkSession, stream: DataFrame, log_root: str,
                    checkpoint_dir: str) -> MergeLog:
    """Append every micro-batch of ``stream`` to the merge log at ``log_root``."""
    log = MergeLog(spark, log_root)
    run_available(stream, checkpoint_dir, lambda batch, batch_id: log.append(batch_id, batch))
    return log


def logged(spark: SparkSession, stream: DataFrame, root: str, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What :func:`run_reduced` has logged under ``root`` so far, not yet merged."""
    return MergeLog(spark, f"{root}/batches").read(reduce(spark.createDataFrame([], stream.schema)).schema)


def run_reduced(spark: SparkSession, stream: DataFrame, root: str, reduce: Callable[[DataFrame], DataFrame],
                merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Reduce each available micro-batch on its own; return all of them, merged.

    ``reduce`` turns the rows of a micro-batch into partial results, such as
    counts per key. They are committed under the batch id. ``merge`` combines
    the partial results of any batches into one of the same columns, so the
    order and the size of the batches do not matter.
    """
    log = MergeLog(spark, f"{root}/batches")
    run_available(stream, f"{root}/checkpoint", lambda batch, batch_id: log.append(batch_id, reduce(batch)))
    rows = logged(spark, stream, root, reduce)
    if log.maybe_compact(rows.schema, merge):
        rows = logged(spark, stream, root, reduce)
    return merge(rows) if log.part_count() > 1 else rows


def run_update_aggregate(spark: SparkSession, aggregated: DataFrame, key_cols: list[str],
                         root: str) -> DataFrame:
    """Run a streaming aggregate over everything available; return its final state.

    The aggregate runs in update mode: each micro-batch emits the keys whose
    values changed, and they are committed to a merge log under the batch
    id. The state store lives in the checkpoint, so a restart continues the running values instead of starting over. The
    current value of a key is the one from its latest batch.
    """
    log = MergeLog(spark, f"{root}/state")

    def commit(batch: DataFrame, batch_id: int) -> None:
        log.append(batch_id, batch.withColumn("_batch_id", F.lit(batch_id).cast("bigint")))

    query = (aggregated.writeStream.outputMode("update").foreachBatch(commit)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    schema = T.StructType([*aggregated.schema.fields, T.StructField("_batch_id", T.LongType())])
    log.maybe_compact(schema, lambda rows: latest_per_key(rows, key_cols, "_batch_id"))
    state = log.read(schema)
    if log.part_count() > 1:
        state = latest_per_key(state, key_cols, "_batch_id")
    return state.drop("_batch_id")
