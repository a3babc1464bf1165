"""The two-phase fold: equal to a plain aggregate, whatever the grouping."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rillet.operators.fold import COUNT_MIN_MAX, Fold, fold_by_key


def test_fold_equals_aggregate_with_hot_and_null_keys(spark):
    rnd = random.Random(7)
    rows = [("hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 30)}", rnd.randint(-50, 50)) for _ in range(5000)]
    rows += [(None, 3), (None, -4)]
    df = spark.createDataFrame(rows, "key string, value long")
    want = sorted(df.groupBy("key").agg(F.count(F.lit(1)), F.min("value"), F.max("value")).collect(),
                  key=repr)
    for parts in (1, 7):
        got = fold_by_key(df.repartition(parts), "key", "value", COUNT_MIN_MAX).collect()
        assert sorted(got, key=repr) == want


def test_small_state_limit_flushes_partials(spark):
    df = spark.createDataFrame([(f"k{i % 50}", i) for i in range(2000)], "key string, value long")
    tight = Fold(COUNT_MIN_MAX.partial, COUNT_MIN_MAX.merge, COUNT_MIN_MAX.output_schema, max_states=5)
    got = {r.key: (r.pieces, r.min_value, r.max_value) for r in fold_by_key(df, "key", "value", tight).collect()}
    assert got["k0"] == (40, 0, 1950) and len(got) == 50


def test_keys_are_finished_batch_by_batch(spark):
    rows = [(None if i % 11 == 0 else f"k{i % 300:03}", i) for i in range(6000)]
    df = spark.createDataFrame(rows, "key string, value long")
    merged_rows = spark.sparkContext.accumulator(0)

    def merge(states):
        merged_rows.add(1 if len(states) > 9 else 0)
        return COUNT_MIN_MAX.merge(states)

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 8)
    try:
        narrow = Fold(COUNT_MIN_MAX.partial, merge, COUNT_MIN_MAX.output_schema, max_states=4)
        got = fold_by_key(df, "key", "value", narrow).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = df.groupBy("key").agg(F.count(F.lit(1)), F.min("value"), F.max("value")).collect()
    assert sorted(got, key=repr) == sorted(want, key=repr) and merged_rows.value < len(rows) / 8
