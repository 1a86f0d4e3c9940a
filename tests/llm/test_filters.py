"""Address rules against a plain loop, and the toxicity score on held-out rows."""

import math
import random

import numpy as np
import pytest

from wordloom.llm import toxicity, url_rules

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow", "b.org/": "block"}
URLS = [None, "", "no scheme", "http://", "http://net", "http://net/", "https://A.NET/x?y#z", "ftp://a.example.net/en/1",
        "http://example.net/en", "http://badexample.com/de/", "http://example.com/de/?q", "http://x.example.com/DE/",
        "http://a.b.org/fr/x", "http://b.org?x/fr/", "http://a.org#/fr/", "http://u@a.org/fr/http://net/", "//net/", "x://.org/fr/"]


def judge(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut]), rest[cut:]
        path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [r for r in RULES for h, _, p in [r.partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    rule = max(fits, key=len, default=None)
    return host, path, rule, RULES.get(rule, "allow")


def test_addresses(spark):
    pages = spark.createDataFrame([*enumerate(URLS), (None, "http://a.net/")], "page_id int, url string")
    rows = sorted(url_rules.judge_addresses(pages, RULES).collect())
    assert [tuple(r) for r in rows] == [(i, *judge(u)) for i, u in enumerate(URLS)]
    assert url_rules.judge_addresses(pages.where("false"), RULES).count() == 0
    assert {r.verdict for r in url_rules.judge_addresses(pages, {}).collect()} == {"allow"}


def test_cascade_is_exact_for_known_keys(spark):
    draw = np.random.RandomState(5)
    keys = draw.randint(-2**62, 2**62, (6000, 2))
    frame = spark.createDataFrame(keys.tolist(), "first long, second long")
    levels = url_rules.build_cascade(frame.limit(500), frame.subtract(frame.limit(500)))
    inside = {tuple(r) for r in frame.limit(500).collect()}
    found = url_rules.is_listed(levels, *keys.astype(np.int64).view(np.uint64).T)
    assert found.tolist() == [tuple(k) in inside for k in keys.tolist()]


@pytest.fixture(scope="module")
def labelled(spark):
    draw = random.Random(8)
    mild, rude = [f"w{i}" for i in range(400)], ["nasty", "vile", "foul"]  # made up for this test
    rows = []
    for i in range(3000):
        words, toxic = draw.choices(mild, k=draw.randint(5, 80)), int(draw.random() < 0.2)
        for _ in range(draw.randint(1, 3) * toxic):
            words.insert(draw.randrange(len(words)), draw.choice(rude))
        rows.append((i, " ".join(words), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)


def test_toxicity_on_held_out_rows(labelled):
    model = toxicity.train_toxicity(labelled, labelled.where("doc_id % 3 <> 1"))
    assert 3 <= len(model.features) < 200
    rows = toxicity.score_toxicity(labelled.where("doc_id % 3 = 1"), model).collect()
    assert np.mean([(r.score >= 0.7) == r.toxic for r in rows]) > 0.98


def test_toxicity_of_odd_texts(spark, labelled):
    model = toxicity.train_toxicity(labelled, labelled)
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "vile"), (4, "w1 " * 300_000), (4, "\u00c4 vile")], "doc_id long, text string")
    scores = {(r.doc_id, r.text and r.text[:3]): r.score for r in toxicity.score_toxicity(odd, model).collect()}
    assert scores[1, None] == scores[2, ""] < 0.5 < scores[None, "vil"]
    nothing = toxicity.train_toxicity(labelled.where("false"), labelled)
    assert [r.score for r in toxicity.score_toxicity(odd, nothing).collect()] == [0.5] * 5


def plain_ftrl(examples, alpha=6.0, beta=1.0, l1=8.0, l2=0.1, epochs=3, positive_weight=2.0):
    """The same learner with one number at a time; feature -1 is the bias, which no penalty holds back."""
    z, n = {}, {}

    def weight(f):
        free = 0.0 if f == -1 else l1
        if abs(z.get(f, 0.0)) <= free:
            return 0.0
        return -(z[f] - math.copysign(free, z[f])) / ((beta + math.sqrt(n[f])) / alpha + l2)

    for _ in range(epochs):
        for found, label in examples:
            weights = {f: weight(f) for f in [*found, -1]}
            slope = (1 / (1 + math.exp(-sum(weights.values()))) - label) * (positive_weight if label else 1)
            for f, w in weights.items():
                before = n.get(f, 0.0)
                n[f] = before + slope * slope
                z[f] = z.get(f, 0.0) + slope - (math.sqrt(n[f]) - math.sqrt(before)) / alpha * w
    return {f: weight(f) for f in z if weight(f)}


def test_fit_equals_a_plain_loop():
    draw = random.Random(2)
    examples = []
    for _ in range(600):
        label = int(draw.random() < 0.3)
        found = {draw.randrange(50) * 331_777 for _ in range(6)} | ({16_777_215 - draw.randrange(3)} if label and draw.random() < 0.8 else set())
        examples.append((np.array(sorted(found), np.uint32), label))
    model, expected = toxicity.fit_ftrl(examples), plain_ftrl([(f.tolist(), y) for f, y in examples])
    assert model.bias == pytest.approx(expected.pop(-1))
    assert dict(zip(model.features.tolist(), model.weights.tolist())) == pytest.approx(expected)
    assert 1 < len(expected) < 51
    nothing = toxicity.fit_ftrl([])
    assert (len(nothing.features), nothing.bias) == (0, 0.0)
