"""Player totals kept up to date while score-card files keep arriving.

The stream reads line tables (source, line_no, line) with an explicit
schema, a bounded number of files per micro-batch. Each micro-batch is reduced
to the totals of those of its lines that were not seen before.

Which lines were seen stands in a ledger with one bit per line: a row holds the
bits of 32,768 neighbouring lines of a source. Line texts and ids are not kept, and no
state is held in memory between batches. Totals and ledger are merge logs,
committed under the batch id, totals first. If the stream stops between the
two, the batch comes again, finds its totals committed and adds only the bits; if
it stops before both, the ledger still says nothing of the batch. So every line counts
once, whatever stops, restarts and repeated deliveries there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.mergelog import DEFAULT_MAX_PARTS, MergeLog
from rillet.plans.scorecards import distinct_lines, player_totals
from rillet.session import work_dir
from rillet.sources.lines import LINE_TABLE_SCHEMA
from rillet.streaming.feeds import FILES_PER_BATCH, file_stream, run_available

TOTALS_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("total", T.LongType())])
LEDGER_SCHEMA = T.StructType([T.StructField("source", T.StringType()), T.StructField("range", T.LongType()),
                              T.StructField("seen", T.BinaryType())])


def line_range() -> Column:
    """The ledger row that a line's bit belongs to."""
    return F.bitmap_bucket_number("line_no").alias("range")


def merge_totals(totals: DataFrame) -> DataFrame:
    """One total per key."""
    return totals.groupBy("key").agg(F.sum("total").cast("bigint").alias("total"))


def merge_ledger(ledger: DataFrame) -> DataFrame:
    """One row per source and range of lines."""
    return ledger.groupBy("source", "range").agg(F.bitmap_or_agg("seen").alias("seen"))


def ledger_rows(lines: DataFrame) -> DataFrame:
    """The ledger of ``lines`` alone."""
    return lines.groupBy("source", line_range()).agg(F.bitmap_construct_agg(F.bitmap_bit_position("line_no")).alias("seen"))


def bit(bits: Column, position: Column) -> Column:
    """Whether a bit is set; bit 0 is the lowest of the first byte."""
    byte = F.conv(F.hex(F.substring(bits, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte.cast("bigint"), (position % 8).cast("int")) == 1


def unseen_lines(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Those of ``lines`` that the ledger does not have."""
    known = F.coalesce(bit(F.col("seen"), F.bitmap_bit_position("line_no")), F.lit(False))
    return lines.withColumn("range", line_range()).join(merge_ledger(ledger), ["source", "range"], "left").where(~known).select(*lines.columns)


def stream_player_totals(spark: SparkSession, source_dir: str, root: str,
                         glob: str | None = "scorecards.parquet", fmt: str = "parquet",
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Final (key, total) after every available file has been processed."""
    totals, ledger = MergeLog(spark, f"{root}/totals"), MergeLog(spark, f"{root}/ledger")

    def fold(most: int) -> None:
        totals.maybe_compact(TOTALS_SCHEMA, merge_totals, most)
        ledger.maybe_compact(LEDGER_SCHEMA, merge_ledger, most)

    def commit(batch: DataFrame, batch_id: int) -> None:
        lines = distinct_lines(batch)
        totals.append(batch_id, player_totals(unseen_lines(lines, ledger.read(LEDGER_SCHEMA))))
        ledger.append(batch_id, ledger_rows(lines))
        if batch_id % DEFAULT_MAX_PARTS == DEFAULT_MAX_PARTS - 1:
            fold(DEFAULT_MAX_PARTS)

    run_available(file_stream(spark, source_dir, LINE_TABLE_SCHEMA, fmt=fmt, glob=glob, max_files_per_trigger=files_per_batch),
                  f"{root}/checkpoint", commit)
    fold(DEFAULT_MAX_PARTS)
    found = totals.read(TOTALS_SCHEMA)
    return merge_totals(found) if totals.part_count() > 1 else found


def scorecard_stream_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player totals after streaming all score-card lines."""
    return stream_player_totals(spark, base_dir, work_dir(spark, "scorecard-stream"))
