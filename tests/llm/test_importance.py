"""Importance resampling against a plain count of features, on small texts made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from rillet.llm.importance import bit_planes, feature_buckets, importance_sample

BUCKETS = 10_000


def features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(run.encode()) % BUCKETS for run in runs)


def sample_by_hand(rows, target, percent):
    found = [features(text) for _, text in rows]
    documents, wanted = sum((f for _, f in found), Counter()), sum((features(t)[1] for t in target), Counter())
    s_all, t_all = documents.total() + BUCKETS, wanted.total() + BUCKETS
    out, drawable = {}, []
    for (doc_id, _), (words, own) in zip(rows, found, strict=True):
        weight = sum(n * math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((documents[b] + 1) * t_all))) for b, n in own.items())
        draw = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))
        out[doc_id] = [own.total(), weight, score, None]
        if words >= 20:
            drawable.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(drawable)[:len(drawable) * percent // 100], 1):
        out[doc_id][3] = rank
    return {k: tuple(v) for k, v in out.items()}


def test_sample_equals_plain_count(spark):
    draw = random.Random(8)
    words = ["Ab", "c9", "é中", "straße", "x" * 70, "W" * 300, "İ", *(f"w{i}" for i in range(60))]
    texts = [None, "", " ,;\0", "one", "same " * 3000] + [
        "".join(draw.choice(words) + draw.choice([" ", "  ", "-", "\n", "\0"]) for _ in range(draw.randrange(60))) for _ in range(200)]
    rows = list(enumerate(texts))
    target = [" ".join(draw.choice(words[-20:]) for _ in range(80)) for _ in range(5)] + [None]
    table = spark.createDataFrame([(i, t, 0.5, 1) for i, t in rows], "doc_id long, text string, weight double, rank int")
    got = importance_sample(table, spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == sample_by_hand(rows, target, 30)
    assert importance_sample(table.limit(0), table.limit(0)).count() == 0


def test_rows_without_or_with_the_same_id(spark):
    text = " ".join(f"w{i}" for i in range(25))
    table = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], "doc_id long, text string")
    got = importance_sample(table, table.limit(0), percent=100).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 1, 2, 3] and len({r.score for r in got if r.doc_id == 1}) == 1


def test_planes_hold_every_bit():
    values = np.random.default_rng(1).integers(0, 1000, (3, 70))
    planes = np.unpackbits(bit_planes(values).view(np.uint8), axis=-1)[..., :70].astype(int)
    assert (sum(plane << j for j, plane in enumerate(planes)) == values).all()


def test_checksums_of_long_words():
    text = ("q" * 70_000 + " b").encode()
    _, found, _ = feature_buckets(np.frombuffer(text, np.uint8), np.array([0, len(text)]), BUCKETS)
    assert sorted(found.tolist()) == sorted(zlib.crc32(x) % BUCKETS for x in (text, text[:-2], b"b"))
