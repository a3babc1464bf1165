"""Variable-width ``key=value`` records, such as match score cards.

A record is one line of comma-separated pieces whose set of keys is open
(``Game=17,Date=230515,Goals=3,Ben=2,Tom=1``). The records are unpivoted to
one row per piece with fixed columns, so totals, validation and quarantine
are ordinary column expressions and aggregates:

* pieces are the line split at every separator, empty pieces ignored;
  ``position`` is the 1-based index among the non-empty pieces;
* a piece splits at its first ``=`` into ``key`` (kept exactly as written)
  and the value text;
* keys in ``excluded`` (record metadata such as the game id) are neither
  counted nor rejected;
* a piece counts when it has ``=``, a non-empty key and a value that is an
  optional sign and ASCII digits fitting 64 bits once spaces are trimmed;
  anything else is rejected with a reason.

Everything runs as native expressions after one ``posexplode``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.numbers import signed_bigint

# Metadata keys of a score card that are never summed as player values.
SCORECARD_METADATA_KEYS = ("Game", "Date", "Goals")

STATUS_COUNTED = "counted"
STATUS_EXCLUDED = "excluded"
STATUS_REJECTED = "rejected"

REASON_NO_EQUALS = "no_equals"
REASON_EMPTY_KEY = "empty_key"
REASON_BAD_VALUE = "bad_value"


def nonempty_pieces(line: Column, sep: str = ",") -> Column:
    """Array of the non-empty pieces of a line split at every ``sep``."""
    return F.filter(F.split(line, _regex_literal(sep), -1), lambda p: p != F.lit(""))


def _regex_literal(text: str) -> str:
    special = set(r".^$|?*+()[]{}\\")
    return "".join("\\" + ch if ch in special else ch for ch in text)


def explode_pieces(lines: DataFrame, id_cols: list[str], line_col: str = "line",
                   sep: str = ",", assign: str = "=",
                   excluded: tuple[str, ...] = SCORECARD_METADATA_KEYS) -> DataFrame:
    """One row per non-empty piece, classified.

    Output columns: ``id_cols``, position int, piece, key, value_text,
    value bigint, status ('counted', 'excluded', 'rejected') and reason
    (null unless rejected).
    """
    exploded = lines.select(*id_cols, F.posexplode(nonempty_pieces(F.col(line_col), sep))
                            .alias("_pos", "piece"))
    at = F.instr(F.col("piece"), assign)
    has_assign = at > 0
    key = F.when(has_assign, F.substring_index(F.col("piece"), assign, 1))
    value_text = F.when(has_assign, F.expr(f"substr(piece, instr(piece, '{assign}') + 1)"))
    parsed = exploded.select(
        *id_cols,
        (F.col("_pos") + 1).cast("int").alias("position"),
        "piece",
        key.alias("key"),
        value_text.alias("value_text"),
    ).withColumn("value", signed_bigint(F.col("value_text")))
    excluded_key = F.col("key").isin(list(excluded)) if excluded else F.lit(False)
    reason = (F.when(F.col("key").isNull(), F.lit(REASON_NO_EQUALS))
              .when(F.col("key") == "", F.lit(REASON_EMPTY_KEY))
              .when(F.col("value").isNull(), F.lit(REASON_BAD_VALUE)))
    return parsed.select(
        "*",
        F.when(F.coalesce(excluded_key, F.lit(False)), F.lit(STATUS_EXCLUDED))
         .when(reason.isNull(), F.lit(STATUS_COUNTED))
         .otherwise(F.lit(STATUS_REJECTED)).alias("status"),
        F.when(~F.coalesce(excluded_key, F.lit(False)), reason).alias("reason"),
    )


def first_value_of_key(key_name: str, line_col: str = "line", sep: str = ",",
                       assign: str = "=") -> Column:
    """Value of the first piece whose key is exactly ``key_name``, as a
    signed bigint; null when absent or when that first value is not an
    integer (a later piece with the same key is not consulted).

    Works on the raw line with array functions, so per-line fields such as a
    game id need no join back to the exploded pieces.
    """
    prefix = key_name + assign
    pieces = F.split(F.col(line_col), _regex_literal(sep), -1)
    first = F.get(F.filter(pieces, lambda p: F.startswith(p, F.lit(prefix))), 0)
    return signed_bigint(F.substring(first, len(prefix) + 1, 1 << 30))
