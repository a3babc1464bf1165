"""Repeatable train/test assignment.

A row's side depends only on its key: the first eight hex digits of
md5('<seed>:<key>') read as a base-16 number, modulo 100, below the held-out
percentage means held out. Unlike ``randomSplit`` this does not change with
partitioning or row order, and any SQL engine with md5 reproduces it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def holdout_bucket(key: Column | str, seed: int = 42) -> Column:
    """0..99 bucket of a key for seeded hash splitting."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(100))


def is_held_out(key: Column | str, test_percent: int, seed: int = 42) -> Column:
    """True for rows on the held-out (test) side."""
    return holdout_bucket(key, seed) < F.lit(test_percent)


def split_side(key: Column | str, test_percent: int, seed: int = 42) -> Column:
    """'test' or 'train' for each key."""
    return F.when(is_held_out(key, test_percent, seed), F.lit("test")).otherwise(F.lit("train"))
