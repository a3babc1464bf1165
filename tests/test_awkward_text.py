"""Long quoted fields, line terminators after numbers, and text that only looks like a number."""

from __future__ import annotations

from pyspark.sql import functions as F

from rillet.functions.csvline import split_csv
from rillet.functions.numbers import decimal_or_fill, digits_or_zero, signed_bigint
from rillet.streaming.feeds import file_stream, run_available


def test_long_quoted_fields(spark):
    long = "x" * 100_000
    rows = spark.createDataFrame([(f'a,"{long},""q""",b',), (f'a,"{long},b',)], "line string").select(split_csv(F.col("line"))).collect()
    assert rows[0][0] == ["a", f'{long},"q"', "b"]
    assert rows[1][0] == ["a", f"{long},b"]


def test_line_terminators_are_no_part_of_a_number(spark):
    rows = spark.createDataFrame([("12\r",), ("12\n",), ("12",)], "t string").select(digits_or_zero("t"), signed_bigint("t")).collect()
    assert [tuple(r) for r in rows] == [(0, None), (0, None), (12, 12)]


def test_only_decimal_text_is_read(spark):
    texts = ["NaN", "Infinity", "1d", "0x1p3", None, "?", " 130", "130.0", "1e2"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(decimal_or_fill("t", 80.0)).collect()
    assert [r[0] for r in rows] == [80.0] * 6 + [130.0, 130.0, 100.0]


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch):
    spark.range(60).repartition(6).write.parquet(f"{scratch}/in/numbers.parquet")
    seen = []
    stream = file_stream(spark, f"{scratch}/in", spark.range(1).schema, glob="numbers.parquet")
    run_available(stream, f"{scratch}/checkpoint", lambda batch, _: seen.extend(r[0] for r in batch.collect()))
    assert sorted(seen) == list(range(60))
