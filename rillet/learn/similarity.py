"""Items alike by the ratings that the same users gave them.

The similarity of two items is the cosine of their columns in the matrix of users
and items. The sums of products it needs are taken block by block: items are dealt
into blocks and users into parts, and a task multiplies the ratings that one
part of the users gave to two blocks. There are only as many parts as keep such a
task small, since every part sends on one sum for each pair of items. No user's pairs
of items are ever rows of a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import work_dir

#: Items in a block, and ratings that one part of the users gave to a block.
BLOCK_ITEMS, PART_RATINGS = 2048, 2_000_000
#: Products that are in memory at once.
_PRODUCTS = 4_000_000
#: Sums sent to Spark at once.
_SENT_ROWS = 100_000
_SUMS = pa.schema([("item_id", pa.int64()), ("other_id", pa.int64()), ("shared", pa.float64())])


def shared_products(one: pa.Table, other: pa.Table) -> pa.Table:
    """(item_id, other_id, shared): for items of ``one`` and ``other``, the sum of products of the same users' ratings.

    The tables have either the same items, whose pairs are then given once, or none in common.
    """
    one, other = one.sort_by("user_id"), other.sort_by("user_id")
    if not len(one) or not len(other):
        return _SUMS.empty_table()
    items, row = np.unique(one["item_id"].to_numpy(), return_inverse=True)
    others, column = np.unique(other["item_id"].to_numpy(), return_inverse=True)
    users, user = other["user_id"].to_numpy(), one["user_id"].to_numpy()
    first = np.searchsorted(users, user)
    size = np.searchsorted(users, user, "right") - first
    ends = np.cumsum(size)
    left, right = one["rating"].to_numpy(), other["rating"].to_numpy()
    sums = np.zeros(len(items) * len(others))
    start = 0
    while start < len(user):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + _PRODUCTS, "right")))
        here = np.repeat(np.arange(start, stop), size[start:stop])
        there = np.arange(len(here)) - (ends[here] - size[here] - done) + first[here]
        sums += np.bincount(row[here] * len(others) + column[there], left[here] * right[there], len(sums))
        start = stop
    cell = np.nonzero(sums)[0]
    item, partner = items[cell // len(others)], others[cell % len(others)]
    once = (partner > item) | ~np.isin(items, others)[cell // len(others)]
    return pa.table([item[once], partner[once], sums[cell[once]]], schema=_SUMS)


def _block_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of one pair of blocks, whose rows are all in ``batches``."""
    held = list(batches)
    if held:
        rows = pa.Table.from_batches(held)
        ratings = rows.select(["user_id", "item_id", "rating"])
        one = ratings.filter(pc.less_equal(rows["block"], rows["partner_block"]))
        other = ratings.filter(pc.greater_equal(rows["block"], rows["partner_block"]))
        yield from shared_products(one, other).to_batches(max_chunksize=_SENT_ROWS)


def similar_items(ratings: DataFrame, n: int = 10) -> DataFrame:
    """(item_id, rank, similar_item_id, similarity): the ``n`` items most alike to each item.

    ``ratings`` (user_id, item_id, rating) has one row per pair and only ratings above 0. Similarities are rounded
    to six decimals; equal ones go to the smaller id. Items without a common user are not alike.
    """
    spark, path = ratings.sparkSession, work_dir(ratings.sparkSession, "similar-items")
    ratings.select("user_id", "item_id", F.col("rating").cast("double").alias("rating")).write.parquet(f"{path}/ratings")
    known = spark.read.parquet(f"{path}/ratings")
    # Once written, the table has a known size, by which Spark chooses how to join it.
    known.groupBy("item_id").agg(F.sum(F.col("rating") ** 2).alias("squares"), F.count(F.lit(1)).alias("rows")).write.parquet(f"{path}/items")
    items = spark.read.parquet(f"{path}/items")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int")
    largest = items.groupBy(block.alias("block")).agg(F.sum("rows").alias("rows")).agg(F.max("rows")).first()[0] or 0
    parts, pairs = max(1, -(-largest // PART_RATINGS)), blocks * (blocks + 1) // 2
    # Each rating goes once to every pair of blocks that its own one is in.
    dealt = known.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("partner_block"))
    low, high = F.least("block", "partner_block"), F.greatest("block", "partner_block")
    task = F.pmod(F.xxhash64("user_id"), F.lit(parts)) * pairs + F.floor(high * (high + 1) / 2) + low
    sums = (dealt.repartitionById(parts * pairs, task.cast("int")).mapInArrow(_block_products, "item_id long, other_id long, shared double")
            # A task has each pair once, so there is nothing to add up before the exchange.
            .repartition("item_id").groupBy("item_id", "other_id").agg(F.sum("shared").alias("shared")))
    norms = items.select("item_id", "squares")
    alike = (sums.join(norms, "item_id").join(norms.toDF("other_id", "other_squares"), "other_id")
             .select("item_id", "other_id", F.round(F.col("shared") / F.sqrt(F.col("squares") * F.col("other_squares")), 6).alias("similarity")))
    ways = F.array(F.struct(F.col("item_id"), F.col("other_id").alias("similar_item_id")),
                   F.struct(F.col("other_id").alias("item_id"), F.col("item_id").alias("similar_item_id")))
    both = alike.select(F.inline(ways), "similarity")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("similarity"), "similar_item_id"))
    return both.withColumn("rank", rank).where(F.col("rank") <= n).select("item_id", "rank", "similar_item_id", "similarity")
