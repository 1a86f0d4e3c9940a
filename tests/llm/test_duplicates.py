"""Equal texts and near copies against comparisons of all pairs."""

import hashlib
import random
import re

import numpy as np
import xxhash

from wordloom.llm import exact_dedup, simhash
from wordloom.operators.graph import connected_components

#: Made-up texts: copies that differ in white space only, empty ones, and one text that half of all rows hold.
TEXTS = ["a b", "a  b", "a\t\r\nb", " a b", "a\u00a0b", "", None, "A b", "x" * 100_000] + ["often"] * 12


def documents(spark, texts):
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(None, "often", "extra")]
    return spark.createDataFrame(rows, "doc_id long, text string, keep_id string").repartition(3)


def test_equal_texts(spark):
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(i)
    expected = sorted((i, ids[0], len(ids), i == ids[0], hashlib.sha256(text.encode()).hexdigest())
                      for text, ids in groups.items() for i in ids)
    assert sorted(map(tuple, exact_dedup.equal_texts(documents(spark, TEXTS)).collect())) == expected


def test_no_equal_texts(spark):
    assert exact_dedup.equal_texts(documents(spark, []).where("false")).count() == 0
    assert simhash.near_copies(documents(spark, []).where("false")).count() == 0


def test_equal_texts_with_repeated_ids(spark):
    rows = spark.createDataFrame([(1, "t"), (1, "t"), (2, "t")], "doc_id long, text string")
    assert [(r.doc_id, r.kept) for r in sorted(exact_dedup.equal_texts(rows).collect())] == [(1, True), (1, True), (2, False)]


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_copies(spark):
    draw = random.Random(9)
    words = ["Ärger", "tree", "Stone", "river", "sky", "1", "of", "ÉTÉ"]
    texts = ["", None, "  \n", "one", "two words", "É two words"]
    for _ in range(40):
        base = draw.choices(words, k=draw.randint(3, 200))
        texts.append(" ".join(base))
        for _ in range(draw.randint(0, 4)):
            base[draw.randrange(len(base))] = draw.choice(words)
            texts.append("\t".join(base))
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    assert len(set(group)) < len(set(prints))
    rows = sorted(simhash.near_copies(documents(spark, texts)).collect())
    assert [tuple(r) for r in rows] == [(i, f"{prints[i]:016x}", group[i]) for i in range(len(texts))]


def test_masks_cover_every_difference():
    draw = random.Random(2)
    for radius in (1, 2, 3, 4):
        masks = simhash.covering_masks(radius)
        assert len(masks) == 2 ** (radius + 1) - 1
        for _ in range(2000):
            difference = sum(1 << b for b in draw.sample(range(64), radius))
            assert any(mask & difference == 0 for mask in masks)


def test_large_buckets_find_the_same_groups(monkeypatch):
    mask = simhash.covering_masks(3)[4]
    free = [b for b in range(64) if not mask >> b & 1]
    draw = random.Random(1)
    values = np.array(sorted({sum(1 << b for b in draw.sample(free[:14], draw.randint(0, 8))) for _ in range(300)}), np.uint64)

    def groups():
        links = simhash._forest(len(values), simhash.near_pairs(values, mask, 3))
        group = list(range(len(values)))
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        return {frozenset(np.flatnonzero(np.array(group) == g)) for g in group}

    compared = groups()
    monkeypatch.setattr(simhash, "COMPARED", 2)
    assert groups() == compared


def test_components_of_a_long_chain(spark):
    order = list(range(700))
    random.Random(3).shuffle(order)
    edges = spark.createDataFrame([*zip(order, order[1:]), (1000, 1001), (5000, 5000)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges, max_rounds=20).collect()}
    assert found == {**dict.fromkeys(order, 0), 1000: 1000, 1001: 1000, 5000: 5000}
