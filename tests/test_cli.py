"""The command-line runner resolves queries and writes their result."""

from __future__ import annotations

import os

import pytest

from rillet.__main__ import main, resolve
from rillet.plans import vehicles


def test_resolve():
    assert resolve("vehicles.vehicle_hp_by_make") is vehicles.vehicle_hp_by_make
    with pytest.raises(SystemExit):
        resolve("vehicles.no_such_query")


def test_writes_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "terms")
    main(["vehicles.vehicle_body_term_counts", small_dir, "--out", out])
    assert sorted(r.term for r in spark.read.parquet(out).collect()) == ["hatchback", "sedan"]
