"""Stages of the corpus preparation on rows whose ids are missing or occur twice."""

from __future__ import annotations

import random
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import cut_repeated_passages, keep_good_documents, keep_one_of_each_group, mix_languages, run
from rillet.llm.repeated_passages import without_repeated_passages
from rillet.llm.row_numbers import with_row_numbers
from rillet.llm.staging import settled, staged


def test_repeated_rows_null_ids_and_shared_ids_keep_their_texts(spark):
    draw = random.Random(7)
    # Texts of random letters, made up for the test.
    twice, unnamed, one, other, passage = (" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(5))
    rows = [(1, twice), (1, twice), (None, unnamed), (2, unnamed), (3, f"{one} {passage}"), (3, f"{other} {passage}"),
            (None, None), (4, ""), (4, "")]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars int")
    single = keep_one_of_each_group(spark, docs, "")
    assert sorted(map(str, single.select("doc_id", "text").collect())) == sorted(
        str(r) for r in docs.select("doc_id", "text").collect()[1:] if r.doc_id or not r.text)
    got = [(r.doc_id, r.text, r.n_chars) for r in cut_repeated_passages(spark, single, "").collect()]
    want = [(1, twice), (2, unnamed), (3, one), (3, other), (None, None), (4, ""), (4, "")]
    assert sorted(got, key=str) == sorted(((i, t, None if t is None else len(t)) for i, t in want), key=str)


def test_every_row_is_judged_by_its_own_text(spark, scratch):
    draw = random.Random(1)
    # Made-up texts for the test: plain words are good, runs of signs are not.
    texts = [" ".join(draw.choice(["river", "stone", "walks", "under", "quiet"]) for _ in range(40)) if i % 2 else "$$ || " * 40 for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")).write.parquet(f"{scratch}/labels.parquet")
    more = spark.createDataFrame([(7, texts[0], "shares its id with a good text"), (None, texts[0], "bad"), (None, texts[1], "good")], docs.schema)
    kept = keep_good_documents(spark, docs.union(more), scratch)
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.union(more).collect() if "$" not in r.text)


def test_mixing_keeps_every_document(spark):
    rows = [(i, ("the house and the garden " if i % 4 else "das haus und der garten ") * 5, "en" if i % 4 else "de") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixed = mix_languages(spark, docs, "")
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} == set(rows)


def test_whole_run(spark, small_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = run(spark, small_dir).collect()
    assert rows and {r.doc_id for r in rows} <= set(docs) and all(len(r.ids) == r.n_tokens for r in rows)


def test_row_numbers_are_stable_and_distinct(spark, scratch):
    path = f"{scratch}/t"
    spark.range(1000).repartition(5).write.parquet(path)
    numbered = [dict(with_row_numbers(df).select("id", "_row").collect()) for df in (
        spark.read.parquet(path), spark.read.parquet(path).filter("id % 3 = 0"), spark.range(1000).repartition(3))]
    assert len(set(numbered[0].values())) == len(set(numbered[2].values())) == 1000
    assert numbered[1] == {i: n for i, n in numbered[0].items() if i % 3 == 0}


def test_tables_staged_on_the_way_are_removed(spark):
    seen = []

    def build():
        for n in (5, 7):
            seen.append(staged(spark.range(n), "part"))
        return seen[0].union(seen[1])

    before = staged(spark.range(3), "before")
    assert settled(build, "result").count() == 12 and before.count() == 3
    for part in seen:
        with pytest.raises(Exception, match="PATH_NOT_FOUND"):
            spark.read.parquet(*part.inputFiles()).count()


def test_shuffle_files_are_removed_once_a_result_is_settled(spark):
    """The files of the shuffles behind a stored result go soon after, without waiting for the driver to run short of memory."""
    folders = [Path(str(f)) for f in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def files():
        return {f for folder in folders for f in folder.rglob("shuffle_*.data")}

    before = files()

    def build():
        shuffled = staged(spark.range(20_000).repartition(3, "id"), "shuffled")
        assert files() - before
        return shuffled.repartition(4, "id")

    rows = settled(build, "result")
    late = time.monotonic() + 5
    while (left := files() - before) and time.monotonic() < late:
        time.sleep(0.2)
    assert not left and rows.count() == 20_000


def test_what_finds_repeated_passages_is_gone_before_texts_are_cut(spark):
    """The tables of repeated anchors and their surroundings do not take up space while the texts are cut."""
    def tables():
        return set(Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("repeated-anchors-*"))

    before = tables()
    passage = " ".join(str(n) for n in range(200))
    docs = spark.createDataFrame([(1, f"one {passage}"), (2, f"two {passage}")], "doc_id long, text string")
    cut = without_repeated_passages(docs)
    assert tables() == before
    assert {r.doc_id: bytes(r.kept) for r in cut.collect()} == {1: b"one", 2: b"two"}


def test_row_numbers_need_no_python_workers(spark, scratch):
    """Every row gets a number of its own, and the list of files is part of the plan instead of a job in Python."""
    spark.range(50).repartition(3).write.parquet(f"{scratch}/rows")
    numbered = with_row_numbers(spark.read.parquet(f"{scratch}/rows"))
    assert numbered.select("_row").distinct().count() == 50
    assert "ExistingRDD" not in numbered._jdf.queryExecution().toString()
