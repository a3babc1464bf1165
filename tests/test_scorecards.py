"""Score-card jobs against SQL statements of the same results, plus unit cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from table_comparison import assert_same_rows
from rillet.plans import scorecards as sc
from rillet.sources.lines import read_numbered_lines
from rillet.sources.textout import latest_version, read_key_value_text

CASES = [
    (sc.scorecard_player_totals, sc.SCORECARD_PLAYER_TOTALS_SQL),
    (sc.scorecard_tokens, sc.SCORECARD_TOKENS_SQL),
    (sc.scorecard_rejected_tokens, sc.SCORECARD_REJECTED_TOKENS_SQL),
    (sc.scorecard_value_sum_product, sc.SCORECARD_VALUE_SUM_PRODUCT_SQL),
    (sc.scorecard_goal_mismatch, sc.SCORECARD_GOAL_MISMATCH_SQL),
    (sc.scorecard_player_games, sc.SCORECARD_PLAYER_GAMES_SQL),
    (sc.scorecard_line_count, sc.SCORECARD_LINE_COUNT_SQL),
    (sc.scorecard_goal_sum, sc.SCORECARD_GOAL_SUM_SQL),
    (sc.scorecard_key_extremes_fold, sc.SCORECARD_KEY_EXTREMES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(query(spark, base), sql, base, ["scorecards"])


def _lines(spark, rows):
    return spark.createDataFrame(rows, "source string, line_no bigint, line string")


def test_piece_rules(spark):
    lines = _lines(spark, [
        ("a", 1, "Game=17,Date=230515,Goals=3,Ben=2,Tom=1"),
        ("a", 1, "Game=17,Date=230515,Goals=3,Ben=2,Tom=1"),   # whole-row repeat
        ("a", 2, "Game=18,Goals=5,Ben=1,Ben=3,,goals=1, Ann= +2,x,=4,Zed=2.0,Kim=３,Bo=99999999999999999999,"),
        ("a", 3, "Game=x,Goals=0"),
    ])
    totals = {r["key"]: r["total"] for r in sc.player_totals(sc.distinct_lines(lines)).collect()}
    assert totals == {"Ben": 6, "Tom": 1, "goals": 1, " Ann": 2}
    rejected = {(r["position"], r["piece"], r["reason"])
                for r in sc.rejected_tokens(sc.distinct_lines(lines)).collect()}
    assert rejected == {(7, "x", "no_equals"), (8, "=4", "empty_key"), (9, "Zed=2.0", "bad_value"),
                        (10, "Kim=３", "bad_value"), (11, "Bo=99999999999999999999", "bad_value")}


def test_totals_do_not_depend_on_grouping(spark):
    rows = [("f", i, f"Game={i},Goals=1,P{i % 3}={i}") for i in range(1, 40)]
    one = sc.player_totals(sc.distinct_lines(_lines(spark, rows))).collect()
    split = sc.player_totals(sc.distinct_lines(_lines(spark, rows).repartition(7))).collect()
    assert sorted(one) == sorted(split)


def test_numbered_lines_and_job(spark, scratch):
    folder = os.path.join(scratch, "cards")
    os.makedirs(os.path.join(folder, "league"))
    with open(os.path.join(folder, "league", "one.txt"), "w") as fh:
        fh.write("Game=1,Date=010101,Goals=3,Ben=2,Tom=1\n\nGame=2,Goals=1,Ben=1,bad\n")
    with open(os.path.join(folder, "two.txt"), "w") as fh:
        fh.write("# comment\nGame=3,Goals=4,Ann=4\n")
    lines = read_numbered_lines(spark, folder)
    got = sorted((r["source"], r["line_no"], r["line"]) for r in lines.collect())
    assert got == [("league/one.txt", 1, "Game=1,Date=010101,Goals=3,Ben=2,Tom=1"),
                   ("league/one.txt", 2, ""), ("league/one.txt", 3, "Game=2,Goals=1,Ben=1,bad"),
                   ("two.txt", 1, "# comment"), ("two.txt", 2, "Game=3,Goals=4,Ann=4")]
    out, rej = os.path.join(scratch, "totals"), os.path.join(scratch, "rejects")
    first = sc.player_totals_job(spark, folder, out, rej)
    second = sc.player_totals_job(spark, folder, out, rej)
    assert latest_version(spark, out) == second["totals"] != first["totals"]
    text = []
    for name in sorted(f for f in os.listdir(second["totals"]) if f.startswith("part-")):
        with open(os.path.join(second["totals"], name), encoding="utf-8") as fh:
            text += fh.read().splitlines()
    assert text == ["Ann\t4", "Ben\t3", "Tom\t1"]
    assert sorted(read_key_value_text(spark, second["totals"]).collect()) == \
        sorted(spark.createDataFrame([("Ann", 4), ("Ben", 3), ("Tom", 1)], "key string, total bigint").collect())
    assert spark.read.parquet(second["rejects"]).where(F.col("reason") == "no_equals").count() == 2


def test_numbered_lines_over_many_splits(spark, scratch):
    folder = os.path.join(scratch, "big")
    os.makedirs(folder)
    with open(os.path.join(folder, "big.txt"), "w") as fh:
        for i in range(1, 20001):
            fh.write(f"Game={i},Goals=1,P={i}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = read_numbered_lines(spark, folder)
        bad = lines.where(F.col("line") != F.concat(F.lit("Game="), F.col("line_no").cast("string"),
                                                   F.lit(",Goals=1,P="), F.col("line_no").cast("string")))
        assert lines.count() == 20000 and bad.count() == 0
        assert spark.read.text(folder).rdd.getNumPartitions() > 4
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_numbered_lines_crlf_and_gzip(spark, scratch):
    import gzip
    folder = os.path.join(scratch, "mixed")
    os.makedirs(folder)
    with open(os.path.join(folder, "crlf.txt"), "wb") as fh:
        fh.write(b"Game=1,Goals=1,Ann=1\r\n\r\nGame=2,Goals=2,Ann=2\r\n")
    with gzip.open(os.path.join(folder, "packed.txt.gz"), "wb") as fh:
        fh.write(b"".join(f"Game={i},Goals=1,Bo=1\n".encode() for i in range(1, 1001)))
    lines = read_numbered_lines(spark, folder)
    crlf = sorted((r.line_no, r.line) for r in lines.where(F.col("source") == "crlf.txt").collect())
    assert crlf == [(1, "Game=1,Goals=1,Ann=1"), (2, ""), (3, "Game=2,Goals=2,Ann=2")]
    packed = lines.where(F.col("source") == "packed.txt.gz")
    assert packed.count() == 1000
    assert packed.where(F.col("line") != F.concat(F.lit("Game="), F.col("line_no").cast("string"),
                                                   F.lit(",Goals=1,Bo=1"))).count() == 0


def test_key_value_text_round_trip_with_awkward_keys(spark, scratch):
    from rillet.sources.textout import write_key_value_text
    rows = [(" Ben", 3), ("a\tb", -2), ("Zoë", 99999999999), ("", 0)]
    df = spark.createDataFrame(rows, "key string, total bigint").repartition(3)
    path = os.path.join(scratch, "kv")
    write_key_value_text(df, "key", "total", path)
    lines = []
    for name in sorted(f for f in os.listdir(path) if f.startswith("part-")):
        with open(os.path.join(path, name), encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    assert [line.rsplit("\t", 1)[0] for line in lines] == sorted(k for k, _ in rows)
    assert sorted(read_key_value_text(spark, path).collect()) == sorted(df.collect())
