"""Column functions against brute-force Python versions of the same rules."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.functions.csvline import quote_csv_field, split_csv, split_plain
from rillet.functions.numbers import digits_or_zero, plain_decimal, signed_bigint
from rillet.functions.sampling import holdout_bucket


def csv_fields(line: str) -> list[str]:
    """Character-by-character reading of the CSV rule."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            while i < n and line[i] != ",":
                i += 1
            fields.append("".join(buf))
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append("")
            return fields


LINES = st.lists(st.one_of(st.text(alphabet='ab ,', max_size=4),
                           st.text(alphabet='ab ,"', max_size=5).map(lambda t: '"' + t.replace('"', '""') + '"')),
                 min_size=1, max_size=6).map(",".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(LINES, min_size=1, max_size=20))
def test_split_csv_matches_rule(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", split_csv(F.col("line")).alias("f")).collect()}
    assert all(got[i] == csv_fields(line) for i, line in enumerate(lines))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet='ab ,"', max_size=6), min_size=1, max_size=12))
def test_quote_then_split_round_trips(spark, fields):
    df = spark.createDataFrame([(fields,)], "fs array<string>")
    line = df.select(F.array_join(F.transform("fs", quote_csv_field), ",").alias("l")).first().l
    assert csv_fields(line) == fields
    assert df.select(split_plain(F.lit("a,,b,")).alias("p")).first().p == ["a", "", "b", ""]


def test_number_rules(spark):
    values = ["12", " +7 ", "-3", "1.5", "", "x", "３", "99999999999999999999", None, " 40.0", "4,500"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(signed_bigint("v").alias("s"), digits_or_zero("v").alias("z"),
                     plain_decimal("v").alias("d")).collect()
    assert [r.s for r in rows] == [12, 7, -3, None, None, None, None, None, None, None, None]
    assert [r.z for r in rows] == [12, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0]
    assert [r.d for r in rows] == [12.0, None, None, 1.5, None, None, None, 99999999999999999999.0,
                                   None, 40.0, None]


def test_holdout_bucket_matches_md5(spark):
    ids = [0, 1, 42, 4100000000068, 2 ** 62]
    got = [r.b for r in spark.createDataFrame([(i,) for i in ids], "id long")
           .select(holdout_bucket("id").alias("b")).collect()]
    want = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]
    assert got == want


def test_floor_div_floors_negative_totals(spark):
    from rillet.functions.numbers import floor_div
    df = spark.createDataFrame([(7, 2), (-7, 2), (6, 3), (5, 0)], "t long, n long")
    got = [r.f for r in df.select(floor_div(F.col("t"), F.col("n")).alias("f")).collect()]
    assert got == [3, -4, 2, None]
