"""Found neighbours against the distances to all rows."""

import numpy as np

from wordloom.llm import vector_search


def exact(vectors, query, k):
    rows = [(np.sqrt(((np.array(v) - vectors[query]) ** 2).sum()), i) for i, v in vectors.items() if i != query]
    return sorted(rows)[:k]


def test_one_partition_is_exact(spark):
    draw = np.random.RandomState(1)
    vectors = {i: draw.randint(-2, 3, 4).astype(float).tolist() for i in range(120)}  # many ties and repeats
    odd = [(500, None), (501, [0.0] * 4), (502, [1.0, None, 1.0, 1.0]), (503, [float("nan")] * 4), (504, [float("inf"), 1.0, 1.0, 1.0]),
           (505, [1.0, 2.0]), (None, [1.0] * 4)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").repartition(3)
    vectors = {i: np.array(v) for i, v in vectors.items() if any(v)}
    rows = vector_search.nearest(table, table.where("vec_id % 5 = 0"), k=7).collect()
    for query in [i for i in vectors if i % 5 == 0]:
        found = sorted((r["rank"], r.score, r.vec_id) for r in rows if r.query_id == query)
        assert found == [(n + 1, *pair) for n, pair in enumerate(exact(vectors, query, 7))]
    assert {r.query_id for r in rows} == {i for i in vectors if i % 5 == 0}
    few = table.where("vec_id in (1, 2, 3)")
    assert vector_search.nearest(few, few, k=7).count() == 6
    assert vector_search.nearest(few.where("false"), few.where("false")).count() == 0


def test_recall_with_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PARTITION_ROWS", 300)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 130)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    draw = np.random.RandomState(2)
    centres = draw.standard_normal((12, 16))
    vectors = {i: centres[i % 12] + 0.3 * draw.standard_normal(16) for i in range(4000)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    rows = vector_search.nearest(table, table.where("vec_id % 50 = 0")).collect()
    found = {(r.query_id, r.vec_id): r.score for r in rows}
    true = {(q, i): d for q in range(0, 4000, 50) for d, i in exact(vectors, q, 10)}
    assert len(rows) == len(true) == 800
    assert len(found.keys() & true.keys()) >= 0.9 * len(true)
    assert all(found[pair] == true[pair] for pair in found.keys() & true.keys())


def test_small_tables_use_learned_partitions(spark):
    """Made-up vectors; most queries have another length than the rows."""
    draw = np.random.RandomState(6)
    vectors = {i: draw.standard_normal(24) for i in range(500)}
    assert [vector_search.partitions_for(n) for n in (0, 100, 500, 60_000, 10**9)] == [1, 1, 8, 20, 266]
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = spark.createDataFrame(rows[:50] + [(1000 + i, [1.0, 2.0]) for i in range(90)], table.schema)
    found = {(r.query_id, r.vec_id) for r in vector_search.nearest(table, queries).collect()}
    true = {(q, i) for q in range(50) for _, i in exact(vectors, q, 10)}
    assert len(found) == len(true) and len(found & true) >= 0.9 * len(true)
    # With more neighbours wanted than a partition holds, all others are found.
    assert vector_search.nearest(table, queries.where("vec_id = 3"), k=600).count() == 499
