"""Global row positions in a sort order, computed in parallel.

``orderBy`` range-partitions and sorts, so partition i holds the i-th slice
of the order. The sorted result is checkpointed (written to the shared
checkpoint folder) so its partition contents are fixed; each row's position
is then its offset within its partition plus the row count of all earlier
partitions. The offsets table has one row per partition; it is broadcast
only up to a stated partition count and joined normally beyond that. No
single task ever sees all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import checkpoint_root

# Largest offsets table (one row per partition) that is broadcast; beyond it
# the offsets join like any other table.
MAX_BROADCAST_PARTITIONS = 200_000


def _offsets_side(offsets: DataFrame, partitions: int) -> DataFrame:
    return F.broadcast(offsets) if partitions <= MAX_BROADCAST_PARTITIONS else offsets


def with_positions(df: DataFrame, order: list[Column], pos_col: str = "pos") -> DataFrame:
    """``df`` plus a 1-based bigint ``pos_col`` following ``order``."""
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    partitions = ordered.rdd.getNumPartitions()
    tagged = ordered.select("*", F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_rid"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part")
               .agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    return (tagged.join(_offsets_side(offsets.select("_part", "_first", "_offset"), partitions), "_part")
            .withColumn(pos_col, (F.col("_rid") - F.col("_first") + F.col("_offset") + 1).cast("bigint"))
            .drop("_part", "_rid", "_first", "_offset"))


def running_total(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """``df`` plus the running sum of ``value_col`` in ``order_col`` order.

    Same two-level scheme as positions: per-partition sums give each range
    partition its starting offset, and a window inside each partition adds
    the local running sum.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(order_col).checkpoint(eager=True)
    partitions = ordered.rdd.getNumPartitions()
    tagged = ordered.withColumn("_part", F.spark_partition_id())
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part").agg(F.sum(value_col).alias("_s"))
               .withColumn("_offset", F.coalesce(F.sum("_s").over(earlier), F.lit(0))))
    local = Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return (tagged.join(_offsets_side(offsets.select("_part", "_offset"), partitions), "_part")
            .withColumn(out_col, (F.col("_offset") + F.sum(value_col).over(local)).cast("bigint"))
            .drop("_part", "_offset"))
