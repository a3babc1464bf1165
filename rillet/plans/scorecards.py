"""Score-card jobs: player totals and the checks around them.

Input is a line table (source, line_no, line) of ``key=value`` score cards
such as ``Game=17,Date=230515,Goals=3,Ben=2,Tom=1``. A file loaded twice
repeats whole rows, so every job first keeps one row per (source, line_no).
That de-duplication is the only shuffle of raw text, pre-aggregated in each
task; everything after it is either a per-line expression or an aggregate
with map-side partial aggregation, so a player present on a tenth of all
lines is pre-summed in every task before the exchange.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.fold import COUNT_MIN_MAX, fold_by_key
from rillet.operators.keyvalue import (STATUS_COUNTED, STATUS_REJECTED, explode_pieces,
                                       first_value_of_key)
from rillet.sources.lines import read_numbered_lines
from rillet.sources.tables import read_table
from rillet.sources.textout import write_key_value_text, write_versioned

LINE_ID = ["source", "line_no"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (source, line_no); repeated rows of a reloaded file are copies.

    Copies are identical, so a hash ``distinct`` over the whole row removes
    them. Its partial aggregate runs in every task before the exchange, so
    even a group of copies holding a large share of all rows reaches the
    exchange as at most one row per task.
    """
    return lines.select("source", "line_no", "line").distinct()


def scorecard_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_lines(read_table(spark, base_dir, "scorecards"))


def pieces(lines: DataFrame) -> DataFrame:
    """Classified pieces of de-duplicated lines (see rillet.operators.keyvalue)."""
    return explode_pieces(lines, LINE_ID)


def counted_tokens(lines: DataFrame) -> DataFrame:
    """(source, line_no, position, key, value) for every counted player piece."""
    return (pieces(lines).where(F.col("status") == STATUS_COUNTED)
            .select("source", "line_no", "position", "key", "value"))


def rejected_tokens(lines: DataFrame) -> DataFrame:
    """(source, line_no, position, piece, reason) for pieces that cannot be counted."""
    return (pieces(lines).where(F.col("status") == STATUS_REJECTED)
            .select("source", "line_no", "position", "piece", "reason"))


def player_totals(lines: DataFrame) -> DataFrame:
    """(key, total): sum of every counted value per key."""
    return (counted_tokens(lines).groupBy("key")
            .agg(F.sum("value").cast("bigint").alias("total")))


# --- queries over the stored table -------------------------------------------

def scorecard_player_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total of every player's values over all score-card lines."""
    return player_totals(scorecard_lines(spark, base_dir))


def scorecard_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long form: one row per counted player piece with its line and position."""
    return counted_tokens(scorecard_lines(spark, base_dir))


def scorecard_rejected_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine: pieces that cannot be counted, with the reason."""
    return rejected_tokens(scorecard_lines(spark, base_dir))


def scorecard_value_sum_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line: count, sum and product of its counted values, in one pass.

    A line's pieces come from one row, so the partial aggregate in each task
    already yields the final values; the exchange carries one row per line.
    """
    return (scorecard_tokens(spark, base_dir).groupBy(*LINE_ID)
            .agg(F.count(F.lit(1)).alias("pieces"),
                 F.sum("value").cast("bigint").alias("value_sum"),
                 F.product(F.col("value").cast("double")).alias("value_product")))


def scorecard_goal_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose Goals field disagrees with the sum of their player values.

    Game and Goals are read from the raw line and carried through the
    unpivot as grouping keys, so the per-line sum needs neither a second scan
    nor a join.
    """
    lines = (scorecard_lines(spark, base_dir)
             .select(*LINE_ID, "line", first_value_of_key("Game").alias("game"),
                     first_value_of_key("Goals").alias("goals"))
             .where(F.col("goals").isNotNull()))
    counted = F.when(F.col("status") == STATUS_COUNTED, F.col("value"))
    return (explode_pieces(lines, [*LINE_ID, "game", "goals"])
            .groupBy(*LINE_ID, "game", "goals")
            .agg(F.coalesce(F.sum(counted), F.lit(0)).cast("bigint").alias("player_sum"))
            .where(F.col("goals") != F.col("player_sum")))


def scorecard_player_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct games in which each player key has a counted piece.

    The line's game travels with its pieces; (key, game) pairs are reduced
    map-side before the exchange, so a player on many lines costs one row
    per game and task.
    """
    lines = (scorecard_lines(spark, base_dir)
             .withColumn("game", first_value_of_key("Game"))
             .where(F.col("game").isNotNull()))
    tokens = explode_pieces(lines, [*LINE_ID, "game"]).where(F.col("status") == STATUS_COUNTED)
    return (tokens.select("key", "game").distinct()
            .groupBy("key").agg(F.count(F.lit(1)).alias("games")))


def scorecard_player_form(spark: SparkSession, base_dir: str, games: int = 5) -> DataFrame:
    """Each player's goals in each of their last ``games`` games, the latest first.

    Goals are added up per player and game before the ranking, and each task
    keeps only its best-ranked games of a player before the exchange.
    """
    lines = (scorecard_lines(spark, base_dir)
             .withColumn("game", first_value_of_key("Game"))
             .where(F.col("game").isNotNull()))
    goals = (explode_pieces(lines, [*LINE_ID, "game"]).where(F.col("status") == STATUS_COUNTED)
             .groupBy("key", "game").agg(F.sum("value").cast("bigint").alias("goals")))
    recency = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("game")))
    return (goals.withColumn("recency", recency).where(F.col("recency") <= games)
            .select("key", "recency", "game", "goals"))


def scorecard_line_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct lines per source file and how many of them are blank."""
    lines = scorecard_lines(spark, base_dir)
    return (lines.groupBy("source")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("line").rlike(r"^[ \t\r]*$")).alias("blank_lines")))


def scorecard_goal_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grand total of the Goals field; 0 and 0 lines when no line has one."""
    goals = scorecard_lines(spark, base_dir).select(first_value_of_key("Goals").alias("goals"))
    return goals.agg(
        F.coalesce(F.sum("goals"), F.lit(0)).cast("bigint").alias("goal_total"),
        F.count("goals").alias("lines_with_goals"))


def scorecard_key_extremes_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, smallest and largest counted value per key through a fold."""
    tokens = scorecard_tokens(spark, base_dir).select("key", "value")
    return fold_by_key(tokens, "key", "value", COUNT_MIN_MAX)


# --- the batch job ------------------------------------------------------------

def player_totals_job(spark: SparkSession, lines_folder: str, output_root: str,
                      rejects_root: str) -> dict[str, str]:
    """Read score-card text files, quarantine bad pieces, write totals.

    Totals are written as ``key<TAB>total`` text, globally sorted by key (the
    part files in name order follow the order). Each run writes a new
    version folder under ``output_root`` and ``rejects_root`` and marks it
    committed only after the write succeeded, so readers keep seeing the
    previous complete output until then. Returns the committed folders.
    """
    # Feeds two outputs; kept on executor disks, since it is as large as the input.
    lines = distinct_lines(read_numbered_lines(spark, lines_folder)).persist(StorageLevel.DISK_ONLY)
    try:
        totals_dir = write_versioned(
            output_root, lambda path: write_key_value_text(player_totals(lines), "key", "total", path))
        rejects_dir = write_versioned(
            rejects_root, lambda path: rejected_tokens(lines).write.parquet(path))
    finally:
        lines.unpersist()
    return {"totals": totals_dir, "rejects": rejects_dir}


# --- SQL statements of the same results, for checking -------------------------

_PIECES_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (source, line_no) source, line_no, line FROM scorecards
), arr AS (
  SELECT source, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS ps FROM lines
), exploded AS (
  SELECT source, line_no, unnest(ps) AS piece, unnest(generate_series(1, len(ps))) AS position FROM arr
), parsed AS (
  SELECT source, line_no, CAST(position AS INTEGER) AS position, piece,
         CASE WHEN instr(piece, '=') > 0 THEN split_part(piece, '=', 1) END AS key,
         CASE WHEN instr(piece, '=') > 0 THEN trim(substr(piece, instr(piece, '=') + 1), ' ') END AS vt
  FROM exploded
), classified AS (
  SELECT *, CASE WHEN regexp_full_match(vt, '[+-]?[0-9]+') THEN TRY_CAST(vt AS BIGINT) END AS value,
         coalesce(key IN ('Game', 'Date', 'Goals'), false) AS excluded
  FROM parsed
)
"""

SCORECARD_TOKENS_SQL = _PIECES_SQL + """
SELECT source, line_no, position, key, value FROM classified
WHERE NOT excluded AND key IS NOT NULL AND key <> '' AND value IS NOT NULL
"""

SCORECARD_PLAYER_TOTALS_SQL = _PIECES_SQL + """
SELECT key, CAST(sum(value) AS BIGINT) AS total FROM classified
WHERE NOT excluded AND key IS NOT NULL AND key <> '' AND value IS NOT NULL
GROUP BY key
"""

SCORECARD_REJECTED_TOKENS_SQL = _PIECES_SQL + """
SELECT source, line_no, position, piece,
       CASE WHEN key IS NULL THEN 'no_equals' WHEN key = '' THEN 'empty_key' ELSE 'bad_value' END AS reason
FROM classified
WHERE NOT excluded AND (key IS NULL OR key = '' OR value IS NULL)
"""

SCORECARD_VALUE_SUM_PRODUCT_SQL = _PIECES_SQL + """
SELECT source, line_no, count(*) AS pieces, CAST(sum(value) AS BIGINT) AS value_sum,
       product(CAST(value AS DOUBLE)) AS value_product
FROM classified
WHERE NOT excluded AND key IS NOT NULL AND key <> '' AND value IS NOT NULL
GROUP BY source, line_no
"""

_LINE_FIELDS_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (source, line_no) source, line_no, line FROM scorecards
), fields AS (
  SELECT source, line_no, line,
    list_filter(string_split(line, ','), lambda x: starts_with(x, 'Game='))[1] AS game_piece,
    list_filter(string_split(line, ','), lambda x: starts_with(x, 'Goals='))[1] AS goals_piece
  FROM lines
), typed AS (
  SELECT source, line_no, line,
    CASE WHEN regexp_full_match(trim(substr(game_piece, 6), ' '), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(substr(game_piece, 6), ' ') AS BIGINT) END AS game,
    CASE WHEN regexp_full_match(trim(substr(goals_piece, 7), ' '), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(substr(goals_piece, 7), ' ') AS BIGINT) END AS goals
  FROM fields
)
"""

SCORECARD_GOAL_SUM_SQL = _LINE_FIELDS_SQL + """
SELECT CAST(coalesce(sum(goals), 0) AS BIGINT) AS goal_total, count(goals) AS lines_with_goals FROM typed
"""

SCORECARD_GOAL_MISMATCH_SQL = (
    _PIECES_SQL.rstrip() + ","
    + _LINE_FIELDS_SQL.replace("WITH lines AS", "lines2 AS").replace("FROM lines\n", "FROM lines2\n")
    + """
, sums AS (
  SELECT source, line_no, sum(value) AS s FROM classified
  WHERE NOT excluded AND key IS NOT NULL AND key <> '' AND value IS NOT NULL
  GROUP BY source, line_no
)
SELECT t.source, t.line_no, t.game, t.goals, CAST(coalesce(s.s, 0) AS BIGINT) AS player_sum
FROM typed t LEFT JOIN sums s USING (source, line_no)
WHERE t.goals IS NOT NULL AND t.goals <> coalesce(s.s, 0)
""")

SCORECARD_PLAYER_GAMES_SQL = (
    _PIECES_SQL.rstrip() + ","
    + _LINE_FIELDS_SQL.replace("WITH lines AS", "lines2 AS").replace("FROM lines\n", "FROM lines2\n")
    + """
SELECT c.key, count(DISTINCT t.game) AS games
FROM classified c JOIN typed t USING (source, line_no)
WHERE NOT c.excluded AND c.key IS NOT NULL AND c.key <> '' AND c.value IS NOT NULL
  AND t.game IS NOT NULL
GROUP BY c.key
""")

SCORECARD_PLAYER_FORM_SQL = SCORECARD_PLAYER_GAMES_SQL.replace(
    "SELECT c.key, count(DISTINCT t.game) AS games",
    "SELECT c.key, row_number() OVER (PARTITION BY c.key ORDER BY t.game DESC) AS recency, t.game, sum(c.value) AS goals"
).replace("GROUP BY c.key", "GROUP BY c.key, t.game QUALIFY recency <= 5")

SCORECARD_LINE_COUNT_SQL = """
WITH lines AS (SELECT DISTINCT ON (source, line_no) source, line_no, line FROM scorecards)
SELECT source, count(*) AS lines,
       count(*) FILTER (WHERE regexp_full_match(line, '[ \t\r]*')) AS blank_lines
FROM lines GROUP BY source
"""

SCORECARD_KEY_EXTREMES_SQL = _PIECES_SQL + """
SELECT key, count(*) AS pieces, min(value) AS min_value, max(value) AS max_value FROM classified
WHERE NOT excluded AND key IS NOT NULL AND key <> '' AND value IS NOT NULL
GROUP BY key
"""
