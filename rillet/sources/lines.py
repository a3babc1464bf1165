"""Line-oriented text input: one row per line, with its file and line number.

``spark.read.text`` yields lines but not their numbers. The numbers are
recovered exactly and in parallel: every input split is read by one task in
file order, so within a split the rows carry consecutive
``monotonically_increasing_id`` values. A small per-split table (first id and
line count) plus a running sum of line counts over the splits of each file
gives every line its 1-based number. The per-split table has one row per
input split, so it stays small next to the data; the join back is left to the
adaptive planner, which broadcasts it only when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_TABLE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])


def read_numbered_lines(spark: SparkSession, folder: str, source_col: str = "source",
                        line_no_col: str = "line_no", line_col: str = "line",
                        glob: str | None = None) -> DataFrame:
    """Read every text file under ``folder`` as (source, line_no, line).

    ``source`` is the file path relative to ``folder``; ``line_no`` counts
    from 1 within each file; the line terminator is removed.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = (reader.text(folder)
           .select(F.col("value").alias(line_col),
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_rid")))
    splits = (raw.groupBy("_path", "_block")
              .agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    qualified = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root)
    prefixes = {qualified.toString().rstrip("/") + "/", qualified.toUri().toString().rstrip("/") + "/"}
    relative = F.col("_path")
    for prefix in sorted(prefixes, key=len, reverse=True):
        relative = F.when(F.startswith(F.col("_path"), F.lit(prefix)),
                          F.substring(F.col("_path"), len(prefix) + 1, 1 << 30)).otherwise(relative)
    return (raw.join(splits.select("_path", "_block", "_first", "_offset"), ["_path", "_block"])
            .select(
                relative.alias(source_col),
                (F.col("_rid") - F.col("_first") + F.col("_offset") + 1).alias(line_no_col),
                F.col(line_col)))
