"""Runs of repeated words against a comparison at every lag."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from wordloom.llm import periodic_runs


def plain_runs(words, min_length=6, repeats=4):
    found, n = [], len(words)
    for lag in range(1, n // repeats + 1):
        start = 0
        while start + lag < n:
            end = start
            while end + lag < n and words[end] == words[end + lag]:
                end += 1
            length = end - start + lag
            if length >= max(min_length, repeats * lag) and not any(
                    all(words[i] == words[i + s] for i in range(start, start + length - s)) for s in range(1, lag)):
                found.append((start, length, lag))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_texts(draw, count):
    """Made-up texts of few words with stretches that repeat, some inside others and some nearly."""
    texts = []
    for _ in range(count):
        words = draw.choices("abcdefgh", k=draw.randint(0, 40))
        for _ in range(draw.randint(0, 4)):
            period = draw.choice([1, 1, 2, 3, 5, 12, 15, 16, 17, 18, 25, 31, 32, 33, 40, 63, 64, 65, 90])
            unit = draw.choices("ab" if draw.random() < 0.5 else "abcdefghijkl", k=period)
            part = (unit * 7)[:draw.randint(2 * period, 6 * period)]
            if draw.random() < 0.3:
                part[draw.randrange(len(part))] = "z"
            if draw.random() < 0.2 and len(part) < 60:
                part *= 5
            at = draw.randint(0, len(words))
            words[at:at] = part
        texts.append(words)
    return texts


def test_find_runs_equals_a_plain_comparison():
    texts = made_texts(random.Random(8), 250)
    lengths = np.array([len(t) for t in texts])
    values, expected, at = [], [], 0
    for i, words in enumerate(texts):
        values += [*map(ord, words), -1 - i]
        expected += [(at + s, n, p) for s, n, p in plain_runs(words)]
        at += len(words) + 1
    assert max(p for _, _, p in expected) > 64
    assert periodic_runs.find_runs(np.array(values), lengths) == sorted(expected, key=lambda r: (r[0], r[2]))


def test_report(spark):
    texts = [" ".join(w) for w in made_texts(random.Random(3), 40)] + ["", None, "\t\n", "no runs here", "é x " * 9, "lone " * 200_000]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(4, texts[4], 0), (None, "a a a a a a a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)
    expected = []
    for i, text, _ in rows[:-1]:
        words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        runs = [(0, 200_000, 1)] if len(words) > 10_000 else plain_runs(words)
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        gone = {at for s, n, p in runs for at in range(s + p, s + n)}
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        expected.append((i, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                         hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest(),
                         hashlib.sha256(kept.encode()).hexdigest()))
    assert sorted(map(tuple, periodic_runs.run_report(docs).collect()), key=str) == sorted(expected, key=str)
    assert periodic_runs.run_report(docs.where("false")).count() == 0


def test_few_repeats_are_refused(spark):
    with pytest.raises(ValueError):
        periodic_runs.periodic_runs(spark.createDataFrame([(1, "a")], "doc_id long, text string"), repeats=3)
