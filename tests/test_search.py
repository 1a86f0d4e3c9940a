"""Phrases and spelling variants against plain Python."""

import random
from collections import defaultdict

import pytest
from wordloom.operators.spelling import spelling_variants


def set_phrases(lines, min_count):
    places = defaultdict(list)
    for name, line in lines:
        words = (line or "").split()
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                places[tuple(words[i:j])].append(name)
    absorbed = {part for p, at in places.items() for part in (p[1:], p[:-1]) if len(places.get(part, ())) == len(at)}
    return {(" ".join(p), len(p), len(at), len(set(at))) for p, at in places.items() if len(at) >= min_count and p not in absorbed}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_variants_equal_all_pairs(spark, most):
    """Made-up words around the length at which the way of looking them up changes."""
    draw = random.Random(7)
    counts = {}
    for size in [5, 6, 7, 12, 18, 19, 20, 21, 22, 23, 24, 40, 90] * 3:
        word = "".join(draw.choices("abcde_1", k=size))
        counts[word] = draw.randint(50, 500)
        for _ in range(9):
            other = list(word)
            for _ in range(draw.randint(1, 3)):
                at = draw.randrange(len(other))
                other[at:at + draw.randint(0, 1)] = draw.choice(["", "x", "a"])
            counts.setdefault("".join(other), draw.choice([1, 2, 5, 30]))
    expected = set()
    for word, n in counts.items():
        near = [(distance(word, w), -m, w) for w, m in counts.items() if m >= 10 * n and w != word and min(len(w), len(word)) >= 5
                and abs(len(w) - len(word)) <= most]
        if (best := min((c for c in near if c[0] <= most), default=None)):
            expected.add((word, n, best[2], -best[1], best[0]))
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling_variants(table, max_distance=most).collect()
    assert len(found) == len(expected) > 50 and {tuple(r) for r in found} == expected
    assert spelling_variants(table.where("false")).count() == 0
