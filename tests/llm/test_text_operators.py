"""Text operators against brute force, public libraries and held-out labels, on small texts made up here."""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillet.llm import repeated_passages, signature_join
from rillet.llm.arrays import text_buffer
from rillet.llm.language import UNDETERMINED, LanguageModel, fit_languages, with_language
from rillet.llm.mixing import mixing_rates
from rillet.llm.near_duplicates import linked_groups, near_duplicate_groups
from rillet.llm.pieces import MODEL_FILE, with_piece_ids
from rillet.llm.quality import quality_scores
from rillet.llm.repeated_passages import anchors, surroundings, without_repeated_passages
from rillet.llm.token_files import TOKENIZER_FILE, WordIds, read_token_files, with_starts, write_token_files
from rillet.llm.toxicity import fit_toxicity, with_toxicity

SCHEMA = "doc_id long, text string, lang string, rate double, cluster string"
ODD_TEXTS = [None, "", "  \n", "a", "a", "é ß\0中", "  two  blanks ", "w" * 5000, "x " * 3000, "<s> ▁ </s>", "\n \n b"]


def table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", 1.0, "x") for i, t in rows], SCHEMA)


def near_copies(seed: int, width: int = 3):
    """Groups of texts that differ in a few words, with all lengths from one word up."""
    draw = random.Random(seed)
    words, rows = [f"w{i}" for i in range(40)], []
    for _ in range(60):
        text = [draw.choice(words) for _ in range(draw.choice([1, 2, 3, 9, 12, 20, 45, 90, 200]))]
        for _ in range(5):
            copy = list(text)
            for _ in range(draw.choice([0, 1, 1, 3, 6])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append((len(rows), " ".join(copy)))
    return rows


def groups_by_all_pairs(rows, percent, width):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))})
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return sorted((rows[i][0], len(sets[i]), rows[top(i)][0]) for i in range(len(rows)))


@pytest.mark.parametrize(("percent", "width"), [(90, 3), (80, 5), (60, 1)])
def test_near_duplicates_equal_all_pairs(spark, percent, width):
    rows = near_copies(percent) + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    got = near_duplicate_groups(table(spark, rows), percent, width).collect()
    assert sorted(map(tuple, got)) == groups_by_all_pairs(rows, percent, width)


@pytest.mark.parametrize(("percent", "width", "block"), [(85, 3, 4096), (80, 5, 3)])
def test_signature_groups_equal_all_pairs(spark, monkeypatch, percent, width, block):
    monkeypatch.setattr(signature_join, "_BLOCK_SETS", block)
    rows = near_copies(percent) + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    got = signature_join.signature_groups(table(spark, rows), percent, width).collect()
    assert sorted(map(tuple, got)) == groups_by_all_pairs(rows, percent, width)


def test_index_finds_every_pair_within_the_differences():
    draw = np.random.default_rng(6)
    differences = signature_join.most_differences(85)
    one = draw.integers(0, 256, (300, 128), np.uint8)
    other = one.copy()
    for row in other:
        row[draw.choice(128, differences, replace=False)] += 1
    keys = [signature_join.chunk_keys(x, differences) for x in (one, other)]
    assert (keys[0] == keys[1]).any(axis=1).all()
    assert not (keys[0][1:] == keys[1][:-1]).any()


def test_shared_entries_are_found_in_one_exchange(spark):
    rows = [(1, 10), (1, 11), (1, 12), (2, 10), (3, 11), (3, 11), (4, 12), (4, 10)]
    found = signature_join.shared_entries(spark.createDataFrame(rows, "entry long, set_a long"))
    assert sorted(map(tuple, found.collect())) == [(1, 10), (1, 11), (1, 12), (4, 10), (4, 12)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # Sums of entries in every task would be held in memory, or spilled, without making the exchange smaller.
    assert "Aggregate" not in plan and "Join" not in plan


@pytest.mark.parametrize("groups", [near_duplicate_groups, signature_join.signature_groups])
def test_groups_of_rows_without_an_id(spark, groups):
    text = " ".join(f"w{i}" for i in range(90))
    rows = [(None, text), (None, text + " more"), (None, text), (7, text + " other"), (7, "alone"), (None, "alone too"), (None, None)]
    got = groups(table(spark, rows), 90, 3).collect()
    assert sorted((r.n_shingles, r.component_id or 0) for r in got) == [(0, 0), (1, 0), (1, 7), (88, 7), (88, 7), (89, 7), (89, 7)]


@pytest.mark.parametrize("frequent", [2, 1000])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeated_passages, "_FREQUENT", frequent)
    draw, length = random.Random(3), 60
    passage = "".join(draw.choice("abcdé ") for _ in range(200))
    texts = ["".join(draw.choice("abcdé ") for _ in range(300)) for _ in range(30)]
    texts = [t[:150] + passage[i:i + 40 + 5 * i] + t[150:] for i, t in enumerate(texts)] + [texts[0], texts[0]] + ODD_TEXTS
    raw = [(t or "").encode() for t in texts]
    times = Counter(b[i:i + length] for b in raw for i in range(len(b) - length + 1))
    want = []
    for i, b in enumerate(raw):
        gone = {k for s in range(len(b) - length + 1) if times[b[s:s + length]] > 1 for k in range(s, s + length)}
        want.append((i, hashlib.sha256(bytes(c for k, c in enumerate(b) if k not in gone)).hexdigest()))
    got = without_repeated_passages(table(spark, enumerate(texts)), length).select("doc_id", F.sha2("kept", 256)).collect()
    assert sorted(map(tuple, got)) == want


def anchored(spark, texts, length):
    """Texts with their keys, and the anchors in them."""
    keyed = spark.createDataFrame(list(enumerate(texts)), "text_key long, text string")
    raw = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    rows = [(i, *(int(x.view(np.int64)) for x in (a, b, p))) for i, t in enumerate(raw)
            for p, a, b in zip(*anchors(t, np.array([0, len(t)]), length), strict=True)]
    return keyed, spark.createDataFrame(rows, "text_key long, anchor long, around long, position long")


def test_equal_surroundings_are_compared_with_each_other(spark):
    draw = random.Random(8)
    text = "".join(draw.choice("abcde ") for _ in range(500))
    keyed, found = anchored(spark, [text] * 3, 60)
    times = surroundings(keyed, found, 60).groupBy("anchor", "side").count().collect()
    assert len(times) == found.select("anchor").distinct().count() > 0
    assert {r["count"] for r in times} == {2}


def test_a_common_line_in_different_texts_makes_no_large_group(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "_FREQUENT", 20)
    draw = random.Random(9)
    line, *texts = ("".join(draw.choice("abcde ") for _ in range(40)) for _ in range(81))
    keyed, found = anchored(spark, [a + line + b for a, b in zip(texts[::2], texts[1::2], strict=True)], 60)
    assert found.groupBy("anchor").count().agg(F.max("count")).first()[0] >= 20
    assert surroundings(keyed, found, 60).groupBy("anchor", "side").count().agg(F.max("count")).first()[0] < 10


def test_pieces_equal_the_library(spark):
    draw = random.Random(4)
    parts = ["a", " ", "  ", "▁", "the", "ing", "\n", "é", "1", "\0", "", "中", "<s>", "...", "    "]
    texts = ODD_TEXTS + ["".join(draw.choice(parts) for _ in range(draw.randrange(30))) for _ in range(500)]
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    for row in with_piece_ids(table(spark, enumerate(texts))).collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert (row.ids, row.decoded) == (ids, library.decode(ids) if ids else "")


def test_words_of_token_files():
    """Signs and accents do not make new words of known ones, and ids stay those of the library on odd mixtures made up here."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        words = WordIds(file.read())
    draw = random.Random(5)
    bits = ["a", "B", "\u00e9", "word", " ", "  ", "\n", "\n\n", "\t", "'s", "'re", "'", ".", ",", "!!", "<|endoftext|>", "text|>", "|", "\u0085",
            "\u00a0", "\u2009", "\u3000", "1", "\u4e2d", "\u00e0", "(", "_", "\x1f", "\u03a9"]
    texts = ["".join(draw.choices(bits, k=draw.randrange(14))) for _ in range(5000)]
    ids, sizes = words.of_texts(*text_buffer(pa.array(texts)), 0)
    wanted = [[*x.ids, 0] for x in words.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == wanted
    words.known.clear()
    words.of_texts(*text_buffer(pa.array(["caf\u00e9 noir, caf\u00e9 noir. caf\u00e9 noir!\ncaf\u00e9 noir"])), 0)
    assert set(words.known) == {x.encode() for x in ("caf\u00e9", " noir", ",", " caf\u00e9", ".", "!\n")}


def test_token_files_round_trip(spark, scratch):
    draw = random.Random(5)
    parts = ["a", " ", "\n", "'s", "1", "é", "!", "\t", "the", "<|endoftext|>", "\0"]
    texts = ODD_TEXTS + ["".join(draw.choice(parts) for _ in range(draw.randrange(20))) for _ in range(500)]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    write_token_files(table(spark, enumerate(texts)), f"{scratch}/tokens")
    start = 0
    for row in with_starts(read_token_files(spark, f"{scratch}/tokens")).orderBy("doc_id").collect():
        ids = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        start += len(ids)


def test_languages_and_undetermined_texts(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the house and the garden", "en"), ("das haus und der garten", "de")] * 20)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    got = {r.doc_id: r for r in with_language(table(spark, [(0, "And THE house!"), (1, "und der Garten"), (2, "12 ?"), (3, None)]), model).collect()}
    assert [got[i].lang_pred for i in range(4)] == ["en", "de", UNDETERMINED, UNDETERMINED]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_a_rare_language_is_learned_from_a_large_table(spark):
    rows = [(i, f"the house and the garden {i}", "en") for i in range(3000)] + [(3000, "das haus und der garten", "de")]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most_rows=10)
    assert model.languages == ("de", "en")
    assert with_language(table(spark, [(0, "und der garten")]), model).first().lang_pred == "de"


def all_segmentations(word, odds, unknown):
    """The sum over all ways to cut ``word`` into pieces of the product of their probabilities."""
    if not word:
        return 1.0
    return sum((odds.get(word[:n], unknown if n == 1 else 0.0)) * all_segmentations(word[n:], odds, unknown)
               for n in range(1, len(word) + 1))


def test_language_odds_sum_over_all_segmentations():
    draw = np.random.default_rng(3)
    pieces = ("▁", "a", "b", "ab", "ba", "▁a", "aba", "▁abab", "bbbbb")
    odds = draw.random((len(pieces) + 1, 2)) / 9
    model = LanguageModel(pieces, ("x", "y"), odds)
    words = ["a", "abab", "bcab", "babababbbbba", "c" * 9, "ab²ba", "²", "a" * 40, "ab" * 20]
    for word, found in zip(words[:6], model._score_words(words), strict=False):
        for language in (0, 1):
            table = dict(zip(pieces, odds[:, language], strict=False))
            want = sum(np.log(all_segmentations("▁" + run, table, odds[-1, language])) for run in word.split("²") if run)
            assert found[1 + language] == pytest.approx(want)
        assert found[0] == len(word.replace("²", ""))


def test_forward_and_backward_sums_agree_in_long_runs():
    pieces = ("▁", "a", "b", "ab", "▁a", "abababab")
    model = LanguageModel(pieces, ("x",), np.full((len(pieces) + 1, 1), 1e-9))
    lattice = model.lattice(["ab" * 3000, "a", "b" * 33, "c" * 16, "c" * 17])
    odds = model.odds[lattice.piece]
    forward, backward = lattice.forward(odds), lattice.backward(odds)
    assert forward[lattice.last] == pytest.approx(backward[lattice.first]) and np.isfinite(forward).all()
    assert forward[lattice.last[3:]].ravel() == pytest.approx(np.array([17, 18]) * np.log(1e-9))


def test_language_of_long_unknown_runs_and_signs(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the house and the garden", "en"), ("das haus und der garten", "de")] * 20)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["中" * 10_000, "ж" * 60, "½ ²", "² the house", "x" * 5000]
    got = [(r.lang_pred, r.score) for r in with_language(table(spark, enumerate(texts)), model).orderBy("doc_id").collect()]
    assert all(0 <= score <= 1 for _, score in got)
    assert [name for name, _ in got][2:4] == [UNDETERMINED, "en"] and UNDETERMINED not in (got[0][0], got[1][0], got[4][0])


def test_toxic_sentence_is_found(spark):
    draw = random.Random(6)
    # The insult is a word made up for the test.
    rows = [(i, ". ".join(" ".join(draw.choice(["sun", "rain", "wind", "snow"]) for _ in range(4)) for _ in range(5))
             + (". you grobble fool" if i % 4 == 0 else "")) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    docs = table(spark, rows + [(900, None), (901, "")])
    got = {r.doc_id: r for r in with_toxicity(docs, fit_toxicity(docs, labels, F.col("doc_id") < 100)).collect()}
    assert all((got[i].score >= 0.7) == (i % 4 == 0) for i in range(100, 200))
    assert [s.text for s in got[100].offending] == ["you grobble fool"]
    assert got[900].score == got[901].score == 0


def test_quality_learns_from_statistics_and_works_without_labels(spark):
    rows = [(i, f"some plain words number {i}" if i % 2 else f"BUY!! NOW!! {i}!!") for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    got = quality_scores(table(spark, rows), labels, F.col("doc_id") < 100).collect()
    assert all((r.score > 0.5) == bool(r.doc_id % 2) for r in got)
    assert {r.score for r in quality_scores(table(spark, rows), labels.limit(0)).collect()} == {0.5}


def test_mixing_meets_targets_and_keeps_every_document(spark):
    rows = [(i, "aa ab ba " * 5 if i % 4 else "xy yx yy " * 5) for i in range(400)]
    labels = spark.createDataFrame([(i, "a" if i % 4 else "x") for i in range(0, 400, 3)], "doc_id long, domain string")
    even = mixing_rates(table(spark, rows), labels, {"a": 1, "x": 1}).collect()
    tokens = [sum(r.rate * r.n_tokens for r in even if bool(r.doc_id % 4) == kind) for kind in (True, False)]
    assert tokens[0] == pytest.approx(tokens[1], rel=0.1)
    more = mixing_rates(table(spark, rows), labels, {"a": 1, "x": 1}, growth=1.5, least=1.0).collect()
    assert len(more) == 400 and min(r.copies for r in more) >= 1


def test_empty_tables(spark):
    none, labels = table(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int, domain string")
    results = [near_duplicate_groups(none), without_repeated_passages(none), with_piece_ids(none), quality_scores(none, labels),
               with_language(none, fit_languages(none)), with_toxicity(none, fit_toxicity(none, labels)), mixing_rates(none, labels, {"a": 1})]
    assert [r.count() for r in results] == [0] * len(results)


def test_linking_many_unlike_sets_takes_no_time_for_each_pair():
    rng = np.random.default_rng(5)
    # Shingles made up for the test: a third of each set is frequent, and only every 1000th set has a near copy.
    sets = [np.unique(np.concatenate([rng.integers(0, 3000, 33), rng.integers(10**6, 10**12, 67)])).astype(np.uint64) for _ in range(12_000)]
    copies = [np.append(s[:-5], s[-1]) for s in sets[::1000]]
    start = time.process_time()
    group = linked_groups(sets + copies, 80)
    assert time.process_time() - start < 20
    assert group.tolist() == [*range(12_000), *range(0, 12_000, 1000)]
