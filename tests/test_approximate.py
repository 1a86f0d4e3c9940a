"""Approximate and iterative jobs checked against brute-force answers on the same data."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom.operators import approx
from wordloom.plans import corpus, records


@pytest.fixture(scope="module")
def exact_counts(spark, sf_dir):
    return {r.word: r.n for r in corpus.word_count(spark, sf_dir).collect()}


def test_approx_distinct_words(spark, sf_dir, exact_counts):
    est = corpus.approx_distinct_words(spark, sf_dir).first().est_words
    assert abs(est - len(exact_counts)) <= 0.02 * len(exact_counts)


def test_approx_frequent_words_bounds(spark, sf_dir, exact_counts):
    total = sum(exact_counts.values())
    got = {r.word: r.est_n for r in corpus.approx_frequent_words(spark, sf_dir).collect()}
    for w, n in exact_counts.items():
        if n >= 0.001 * total:
            assert w in got
    for w, est in got.items():
        n = exact_counts[w]
        assert n >= (0.001 - 0.0001) * total
        assert n - 0.0001 * total <= est <= n


def test_frequent_items_with_tiny_capacity(spark):
    # Made-up skewed keys; a capacity of 10 counters forces the decrement step.
    rows = [("hot",)] * 500 + [("warm",)] * 200 + [(f"k{i}",) for i in range(300)]
    df = spark.createDataFrame(rows, "word string").repartition(4)
    got = {r.word: r.est_n for r in approx.frequent_items(df, "word", support=0.15, error=0.1).collect()}
    assert set(got) >= {"hot", "warm"}
    assert 500 - 100 <= got["hot"] <= 500 and 200 - 100 <= got["warm"] <= 200


def test_approx_word_counts_never_undercount(spark, sf_dir, exact_counts):
    total = sum(exact_counts.values())
    got = {r.word: r.est_n for r in corpus.approx_word_counts(spark, sf_dir).collect()}
    assert set(got) == set(exact_counts)
    assert all(got[w] >= n for w, n in exact_counts.items())
    close = sum(1 for w, n in exact_counts.items() if got[w] <= n + 0.0001 * total)
    assert close >= 0.99 * len(exact_counts)


def test_approx_zip_quantiles_rank_bounds(spark, sf_dir):
    values = defaultdict(list)
    for r in records.read_house_records(spark, sf_dir).select("zip", "value").collect():
        values[r.zip].append(r.value)
    for r in records.approx_zip_value_quantiles(spark, sf_dir).collect():
        vs = values[r.zip]
        assert r.n == len(vs)
        for q, p in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(v < p for v in vs)
            at_or_below = sum(v <= p for v in vs)
            assert below <= q * r.n + 0.01 * r.n and at_or_below >= q * r.n - 0.01 * r.n


def test_near_duplicate_files_against_all_pairs(spark, small_dir):
    sets = defaultdict(set)
    for r in corpus.tokenize_lines(spark, small_dir).join(
            corpus.lines(spark, small_dir, "file_name").select("line_id", "file_name"), "line_id").collect():
        sets[r.file_name].add(r.word)
    names = sorted(sets)
    truth = {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.7:
                truth[(a, b)] = j
    got = {(r.file_a, r.file_b): r.jaccard for r in corpus.near_duplicate_files(spark, small_dir).collect()}
    for pair, j in got.items():
        assert truth.get(pair) == pytest.approx(j)
        assert j >= 0.7
    must = [p for p, j in truth.items() if j >= 0.9]
    assert sum(p in got for p in must) >= 0.95 * len(must)


def test_pagerank_matches_dense_power_iteration(spark, small_dir):
    cooc = corpus.cooccurrence_count(spark, small_dir).collect()
    nodes = sorted({r.word for r in cooc} | {r.neighbor for r in cooc if r.neighbor})
    idx = {w: i for i, w in enumerate(nodes)}
    m = len(nodes)
    out = np.zeros((m, m))
    for r in cooc:
        if r.neighbor and r.neighbor != r.word:
            out[idx[r.word], idx[r.neighbor]] += r.n
    sums = out.sum(axis=1)
    rank = np.full(m, 1.0 / m)
    for _ in range(1000):
        flow = np.zeros(m)
        has = sums > 0
        flow += (rank[has, None] * out[has] / sums[has, None]).sum(axis=0)
        new = 0.15 / m + 0.85 * (flow + rank[~has].sum() / m)
        if np.abs(new - rank).sum() < 1e-15:
            rank = new
            break
        rank = new
    got = {r.word: r.rank for r in corpus.cooccurrence_word_rank(spark, small_dir).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for w, i in idx.items():
        assert got[w] == pytest.approx(rank[i], rel=1e-7, abs=1e-12)


def test_components_match_union_find(spark, small_dir):
    bc = corpus.bigram_count(spark, small_dir).collect()
    weight = defaultdict(int)
    for r in bc:
        if r.word != r.next_word:
            weight[tuple(sorted((r.word, r.next_word)))] += r.n
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for (a, b), n in weight.items():
        if n >= 2:
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in parent:
        members[find(x)].append(x)
    expected = {}
    for group in members.values():
        least = min(group, key=lambda s: s.encode("utf-8"))
        for x in group:
            expected[x] = (least, len(group))
    got = {r.word: (r.component, r.size) for r in corpus.bigram_word_components(spark, small_dir).collect()}
    assert got == expected


def test_merges_equal_one_pass(spark, sf_dir):
    assert corpus.merge_word_counts(spark, sf_dir).exceptAll(corpus.word_count(spark, sf_dir)).count() == 0
    merged = corpus.merge_stripes(spark, sf_dir).select("word", F.explode("stripe").alias("neighbor", "n"))
    assert merged.exceptAll(corpus.cooccurrence_count(spark, sf_dir)).count() == 0
    assert corpus.cooccurrence_count(spark, sf_dir).exceptAll(merged).count() == 0
    assert records.merge_zip_mean_states(spark, sf_dir).exceptAll(records.zip_mean_value(spark, sf_dir)).count() == 0


@pytest.mark.parametrize("threshold", [0.8, 0.3])
def test_file_similarity_against_all_pairs(spark, small_dir, threshold):
    vectors = defaultdict(dict)
    for r in corpus.tf_idf(spark, small_dir).collect():
        vectors[r.file_name][r.word] = r.tfidf
    names = sorted(vectors, key=lambda s: s.encode("utf-8"))
    norms = {f: math.sqrt(sum(w * w for w in v.values())) for f, v in vectors.items()}
    truth = {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            dot = sum(w * vectors[b].get(k, 0.0) for k, w in vectors[a].items())
            cos = dot / (norms[a] * norms[b])
            if cos >= threshold:
                truth[(a, b)] = cos
    from wordloom.operators import tfidf as tfidf_ops
    got = {(r.file_a, r.file_b): r.cosine
           for r in tfidf_ops.cosine_pairs(corpus.tf_idf(spark, small_dir), threshold).collect()}
    assert set(got) == set(truth)
    for pair, cos in truth.items():
        assert got[pair] == pytest.approx(cos, rel=1e-9)
