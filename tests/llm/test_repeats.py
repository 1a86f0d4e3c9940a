"""Repeated passages against a search of every window in plain Python."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from wordloom.llm import repeated_text, repeats, word_windows
from wordloom.llm.hashing import BASES, Stretches
from wordloom.llm.suffix_array import suffix_array


def texts(words, seed):
    """Made-up texts with whole copies, near copies, shared passages and repeats within one text."""
    draw = random.Random(seed)
    made = ["", None, "one", "a " * 400, "a " * 31 + "b"]
    passage = draw.choices(words, k=40)
    for _ in range(60):
        text = draw.choices(words, k=draw.randint(1, 120))
        if draw.random() < 0.5:
            at = draw.randrange(len(text))
            text[at:at] = passage[draw.randrange(10):draw.randint(20, 40)]
        made.append(" ".join(text))
        for _ in range(draw.choice([0, 0, 1, 3])):
            copy = list(text)
            if draw.random() < 0.7:
                copy[draw.randrange(len(copy))] = draw.choice(words)
            made.append(" \n".join(copy) if draw.random() < 0.2 else " ".join(copy))
    made.append(made[-1] + " " + made[-1])
    draw.shuffle(made)
    return made


def table(spark, made):
    rows = [(i * 7 % 1009, t, "extra") for i, t in enumerate(made)] + [(None, made[0], "extra")]
    return spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)


def gone_words(documents, window):
    split = {d: re.findall("[^\x20\x09-\x0d]+", t or "") for d, t in documents.items()}
    first = {}
    for d in sorted(split):
        for i in range(len(split[d]) - window + 1):
            first.setdefault(tuple(split[d][i:i + window]), d)
    for d, words in split.items():
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < d:
                gone.update(range(i, i + window))
        yield d, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("seed, window, words", [
    (1, 12, ["the", "Of", "a b", "été", "tree", "sky", "on", "b", "1", "x" * 50]), (2, 12, ["a", "b"]), (3, 3, list("abcdefgh"))])
def test_repeated_passages_of_words(spark, seed, window, words):
    made = texts(words, seed)
    documents = {i * 7 % 1009: t for i, t in enumerate(made)}
    rows = sorted(word_windows.drop_repeated_passages(table(spark, made), window).collect())
    assert [tuple(r) for r in rows] == sorted(gone_words(documents, window))
    assert any(r.n_removed for r in rows)


def test_no_repeated_passages(spark):
    empty = table(spark, ["a"]).where("false")
    assert word_windows.drop_repeated_passages(empty).count() == 0


def test_suffix_array():
    draw = random.Random(6)
    for _ in range(5000):
        text = [draw.randint(1, draw.choice([1, 2, 3, 9])) for _ in range(draw.randint(0, 25))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def cut_bytes(documents, window):
    raw = {d: (t or "").encode() for d, t in documents.items()}
    times = Counter(t[i:i + window] for t in raw.values() for i in range(len(t) - window + 1))
    for d, t in raw.items():
        gone = set()
        for i in range(len(t) - window + 1):
            if times[t[i:i + window]] > 1:
                gone.update(range(i, i + window))
        yield d, len(t), len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(t) if i not in gone)


@pytest.mark.parametrize("seed, window, most_forms", [(4, 60, 10_000), (5, 60, 3), (6, 31, 10_000), (7, 200, 10_000)])
def test_repeated_text(spark, monkeypatch, seed, window, most_forms):
    monkeypatch.setattr(repeated_text, "MOST_FORMS", most_forms)
    monkeypatch.setattr(repeated_text, "SORTED_SYMBOLS", 500)
    made = texts(["the", "Of", "été", "tree", "sky", "on", "b", "1", "x" * 50, "river", "stone"], seed)
    documents = {i * 7 % 1009: t for i, t in enumerate(made)}
    rows = sorted(repeated_text.drop_repeated_text(table(spark, made).where("doc_id is not null"), window).collect())
    assert [tuple(r) for r in rows] == sorted(cut_bytes(documents, window))
    assert any(r.n_removed for r in rows)


def test_no_repeated_text(spark):
    assert repeated_text.drop_repeated_text(table(spark, ["a"]).where("false")).count() == 0


@pytest.mark.parametrize("most_forms", [10_000, 0])
def test_rows_that_share_an_id_are_cut_one_by_one(spark, monkeypatch, most_forms):
    monkeypatch.setattr(repeated_text, "MOST_FORMS", most_forms)
    draw = random.Random(8)
    numbers = [str(draw.randrange(10**5, 10**6)) for _ in range(200)]
    passage, lead, short, other = (" ".join(numbers[a:b]) for a, b in ((0, 40), (40, 80), (80, 83), (83, 190)))
    made = [(1, f"{passage} end"), (5, f"{lead} {passage} tail"), (5, short), (5, other)]  # made up for the test
    docs = spark.createDataFrame(made, "doc_id long, text string")
    alone = list(cut_bytes({i: t for i, (_, t) in enumerate(made)}, 60))
    rows = repeated_text.drop_repeated_text(docs, 60).collect()
    assert sorted(map(tuple, rows)) == sorted((made[i][0], *rest) for i, *rest in alone)
    kept = {(r.doc_id, r.kept) for r in word_windows.drop_repeated_passages(docs, 12).collect()}
    assert kept == {made[0], (5, f"{lead} tail"), made[2], made[3]}


@pytest.mark.parametrize("units", [repeats.byte_units, repeats.word_units])
def test_long_texts_are_hashed_in_parts(monkeypatch, units):
    """Parts far shorter than the texts give the same windows, anchors and hashes as one pass."""
    made = [t or "" for t in texts(["the", "Of", "été", "a", "b"], 8)]
    values, starts = units(made)
    monkeypatch.setattr(repeats, "PART_UNITS", 37)
    assert (units(made)[0] == values).all()

    def windows(part):
        text, start, count, key, digest, digest2 = repeats.window_runs(values, starts, 12, 4, part)
        assert (count > 0).all()
        for base, hashes in zip(BASES, (digest, digest2)):
            begin = starts[text] + start
            assert (Stretches(values, base).of(begin, begin + count + 11) == hashes).all()
        return {(t, s + i): k for t, s, n, k in zip(text.tolist(), start.tolist(), count.tolist(), key.tolist()) for i in range(n)}

    whole = windows(10**6)
    assert len(whole) == sum(max(0, n - 12) for n in np.diff(starts).tolist())
    assert windows(50) == whole == windows(13)
    at = np.array([3, 200, 50, 49, 51, 3])
    assert (repeats.digests_at(values, at, 12, BASES[1], 50) == Stretches(values, BASES[1]).every(12)[at]).all()


def test_memory_for_hashing_stays_small():
    draw = np.random.default_rng(1)
    made = ["".join(map(chr, draw.integers(97, 123, 4_000))) for _ in range(1_000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1_000)), "text_hash": list(range(1_000)), "text": made})
    tracemalloc.start()
    try:
        found = sum(runs.num_rows for runs in repeats.runs_of_batches(iter([batch]), repeats.byte_units, 200, 66))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found > 1_000 and peak < 80_000_000
