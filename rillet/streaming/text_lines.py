"""Plain text lines as a stream, and word counts per micro-batch.

``text_line_stream`` reads new text files of a folder as they arrive, one
row per line with the file it came from. ``micro_batch_word_counts`` counts
words within each micro-batch (counts reset every batch, case and
punctuation kept, empty words counted) and commits them under the batch id,
so a replayed batch is skipped and a restart continues with the next files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.mergelog import MergeLog
from rillet.streaming.feeds import run_available

WORD_COUNT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])


def text_line_stream(spark: SparkSession, folder: str, files_per_batch: int = 1,
                     glob: str | None = None) -> DataFrame:
    """New lines of the text files in ``folder``: (source, line)."""
    reader = spark.readStream.format("text").option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).select(F.col("_metadata.file_path").alias("source"),
                                      F.col("value").alias("line"))


def micro_batch_word_counts(spark: SparkSession, folder: str, root: str, files_per_batch: int = 1,
                            sep: str = " ") -> DataFrame:
    """(batch_id, word, count) for every micro-batch processed so far."""
    log = MergeLog(spark, f"{root}/counts")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.select(F.explode(F.split("line", sep, -1)).alias("word"))
                  .groupBy("word").agg(F.count(F.lit(1)).alias("count"))
                  .select(F.lit(batch_id).cast("bigint").alias("batch_id"), "word", "count"))
        log.append(batch_id, counts)

    run_available(text_line_stream(spark, folder, files_per_batch), f"{root}/checkpoint", count_batch)
    return log.read(WORD_COUNT_SCHEMA)
