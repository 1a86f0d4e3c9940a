"""Links between near vectors against cosines of all pairs."""

import math

import numpy as np
import pytest

from wordloom.llm import near_vectors


def plain_report(rows, cosine=0.98):
    """``{(id, place): (links, component)}`` from every pair."""
    good = [i for i, (_, v, g) in enumerate(rows) if g is not None and v is not None and any(v) and all(x is not None and math.isfinite(x) for x in v)]
    links, group = [0] * len(rows), [r[0] for r in rows]
    pairs = []
    for a in good:
        for b in good:
            x, y = rows[a][1], rows[b][1]
            if a < b and rows[a][2] == rows[b][2] and len(x) == len(y):
                x, y = (np.array(v) / max(map(abs, v)) for v in (x, y))
                if x @ y / math.sqrt((x @ x) * (y @ y)) >= cosine:
                    links[a] += 1
                    links[b] += 1
                    pairs.append((a, b))
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return sorted((r[0], n, g, r[0] == g) for r, n, g in zip(rows, links, group))


def test_links_equal_all_pairs(spark, monkeypatch):
    """Made-up vectors: loose ones, chains of near ones, copies, other lengths and unusable ones."""
    draw = np.random.RandomState(4)
    vectors = []
    for _ in range(60):
        v = draw.standard_normal(48)
        vectors.append(v)
        for _ in range(draw.randint(0, 6)):
            v = v + draw.standard_normal(48) * draw.choice([0.05, 0.13, 0.2])
            vectors.append(v)
    rows = [(int(i), v.tolist(), int(draw.randint(3))) for i, v in zip(draw.permutation(len(vectors)), vectors)]
    rows = [(i, v, rows[max(0, at - at % 4)][2]) for at, (i, v, _) in enumerate(rows)]
    copied = rows[5][1]
    rows += [(1000 + i, copied, rows[5][2]) for i in range(40)] + [(2000, [2 * x for x in copied], rows[5][2])]
    rows += [(3000, None, 1), (3001, [], 1), (3002, [0.0] * 48, 1), (3003, [math.nan] + [1.0] * 47, 1), (3004, [None] + [1.0] * 47, 1),
             (3005, copied, None), (3006, [1.0, 2.0], 1), (3007, [1.1, 2.0], 1), (3008, [1e300, 1e300], 1), (3009, [1e-300, 1e-300], 1), (3010, [5.0], 1)]
    df = spark.createDataFrame(rows + [(None, copied, 1)], "vec_id long, embedding array<double>, label int").repartition(3)
    expected = plain_report(rows)
    assert sum(n for _, n, _, _ in expected) > 1500
    assert sorted(map(tuple, near_vectors.near_vectors(df).collect())) == expected
    # Small buckets and blocks: many tables, and hot keys cut into blocks.
    monkeypatch.setattr(near_vectors, "BUCKET_ROWS", 10)
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 7)
    assert sorted(map(tuple, near_vectors.near_vectors(df.withColumn("node", df["label"])).collect())) == expected


def test_repeated_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], "a")] * 2 + [(2, [1.0, 0.01], "a")], "vec_id long, embedding array<float>, label string")
    assert sorted(map(tuple, near_vectors.near_vectors(df).collect())) == [(1, 2, 1, True)] * 2 + [(2, 2, 1, False)]
    assert near_vectors.near_vectors(df.where("false")).count() == 0


def test_estimates_are_unbiased_and_bounded():
    draw = np.random.RandomState(1)
    pairs = draw.standard_normal((20_000, 2, 64))
    pairs[:, 1] += 2 * pairs[:, 0]
    x, y = near_vectors.scaled(pairs[:, 0]), near_vectors.scaled(pairs[:, 1])
    signs, factors = near_vectors.signs_and_factors(x, 64)
    estimate = ((signs[:, :64] * 2.0 - 1) * (y @ near_vectors.rotations(64, 64))).sum(axis=1) / (factors * 8)
    off = estimate - (x * y).sum(axis=1)
    assert abs(off.mean()) < 0.002
    assert (np.abs(off) <= np.sqrt(1 / factors**2 - 1) * near_vectors.CONFIDENCE / math.sqrt(63)).all()


@pytest.mark.parametrize("rows", [10, 100_000, 10**9])
def test_tables_keep_misses_rare(rows):
    tables, bits = near_vectors.tables_for(rows, 0.98, 1e-4)
    together = (1 - math.acos(0.98) / math.pi) ** bits
    assert (1 - together) ** tables <= 1e-4 and rows / 2**bits <= near_vectors.BUCKET_ROWS
