"""The filter audit against a plain count over all orders, on small rows made up here."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import filter_audit
from rillet.llm.filter_audit import audit_filters, common, gallop, merged, text_filter_flags


def audit_by_hand(rows):
    """(part, order, step) to the figures, by applying every order row by row."""
    out = {}
    for part in {r[0] or "" for r in rows}:
        own = [r for r in rows if (r[0] or "") == part]
        total = dict.fromkeys("ABC", 0)
        for order in permutations("ABC"):
            left = own
            for step, name in enumerate(order, 1):
                at = 1 + "ABC".index(name)
                gone = [r for r in left if r[at]]
                left = [r for r in left if not r[at]]
                total[name] += len(gone)
                failing = [r for r in own if r[at]]
                out[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone),
                                                   sum(sum(map(bool, r[1:4])) == 1 for r in failing), sum(bool(r[4]) for r in gone)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(total[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("range_bits", [2, 16])
def test_audit_equals_applying_every_order(spark, monkeypatch, range_bits):
    monkeypatch.setattr(filter_audit, "_RANGE_BITS", range_bits)
    draw = random.Random(5)
    rows = [(draw.choice(["web", "web", "web", "news", None, ""]), *(draw.choice([True, False, None]) for _ in range(4))) for _ in range(400)]
    rows += [("never fails", False, None, False, True)] + [("web", True, True, True, True)] * 50
    table = spark.createDataFrame(rows, "source string, a boolean, b boolean, c boolean, good boolean")
    got = audit_filters(table, F.col("source"), {"A": F.col("a"), "B": F.col("b"), "C": F.col("c")}, {"good": F.col("good")})
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "shapley"]
    found = [tuple(r) for r in got.collect()]
    assert {r[:3]: r[3:] for r in found} == audit_by_hand(rows)
    assert len(found) == 4 * 6 * 3
    assert audit_filters(table.limit(0), F.col("source"), {"A": F.col("a")}, {}).count() == 0


def test_sorted_lists_merge():
    draw = np.random.default_rng(2)
    for sizes in [(0, 0), (0, 5), (1, 3000), (2000, 2500), (500, 40)]:
        one, other = (np.unique(draw.integers(0, 4000, n)) for n in sizes)
        assert gallop(one, other).tolist() == np.searchsorted(one, other).tolist()
        assert merged(one, other).tolist() == sorted({*one.tolist(), *other.tolist()})
        assert common(one, other) == len({*one.tolist()} & {*other.tolist()})


def test_text_checks(spark):
    letters = "abcdefghijklmnopqrst"
    long = " ".join(a + b for a in letters for b in letters[:10])
    texts = [(3, long), (2, long), (9, long.title()), (4, None), (5, ""), (None, long), (6, long + " 5%"), (7, "same " * 250), (2, long),
             (8, "é" * 98 + "AB"), (10, "é" * 97 + "ABC")]
    rows = spark.createDataFrame([(i, "web", t, 1) for i, t in texts], "doc_id long, source string, text string, copy int")
    flags = {(r.doc_id, "".join(n for n, f in zip("fRcsC", r[2:], strict=True) if f)) for r in text_filter_flags(rows).collect()}
    assert flags == {(3, "C"), (2, ""), (9, "c"), (4, "f"), (5, "fC"), (None, ""), (6, "s"), (7, "R"), (8, "f"), (10, "fc")}
