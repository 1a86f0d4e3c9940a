"""Learned models: naive Bayes scores recomputed by hand, and invariants of the unsupervised jobs."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from wordloom.plans import corpus


def test_naive_bayes_predict_matches_hand_scoring(spark, sf_dir):
    model = corpus.naive_bayes_collection_model(spark, sf_dir).collect()
    prior = {r.collection: r.log_prior for r in model}
    ll = {(r.collection, r.word): r.log_likelihood for r in model}
    vocab = {r.word for r in model}
    words = defaultdict(Counter)
    for r in corpus.file_tokens(spark, sf_dir).collect():
        words[r.file_name][r.word] += 1
    got = {r.file_name: r for r in corpus.naive_bayes_collection_predict(spark, sf_dir).collect()}
    files = corpus.catalogue(spark, sf_dir).collect()
    assert set(got) == {f.file_name for f in files}
    for f in files:
        scores = {c: p + sum(n * ll[(c, w)] for w, n in words[f.file_name].items() if w in vocab)
                  for c, p in prior.items()}
        best = max(scores.values())
        row = got[f.file_name]
        assert row.collection == f.collection
        assert row.score == pytest.approx(best, rel=1e-9, abs=1e-9)
        assert scores[row.predicted] >= best - 1e-9 * abs(best)


def test_kmeans_assigns_every_file_once(spark, small_dir):
    clusters = corpus.tfidf_file_kmeans(spark, small_dir, k=3).collect()
    files = {r.file_name for r in corpus.tf_idf(spark, small_dir).select("file_name").distinct().collect()}
    assert sorted(r.file_name for r in clusters) == sorted(files)
    assert all(0 <= r.cluster < 3 and -1e-9 <= r.similarity <= 1 + 1e-9 for r in clusters)


def test_word_vectors_are_unit_length(spark, small_dir):
    rows = corpus.cooccurrence_word_vectors(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert len(r.vector) == 64
        norm = math.sqrt(sum(x * x for x in r.vector))
        assert norm == pytest.approx(1.0) or norm == 0.0


def test_file_topics_are_distributions(spark, small_dir):
    rows = corpus.file_topics(spark, small_dir, k=4).collect()
    assert rows
    for r in rows:
        assert len(r.topics) == 4
        assert sum(r.topics) == pytest.approx(1.0, abs=1e-6)
        assert r.topics[r.top_topic] == max(r.topics)


def test_cluster_profile_adds_up(spark, small_dir):
    profile = corpus.file_cluster_profile(spark, small_dir, k=3).collect()
    clusters = corpus.tfidf_file_kmeans(spark, small_dir, k=3).collect()
    sizes = Counter(r.cluster for r in clusters)
    assert {r.cluster: r.n_files for r in profile} == dict(sizes)
    for r in profile:
        assert sum(r.collections.values()) == r.n_files
        assert 0 < len(r.top_words) <= 10


# Made-up documents: each group has words of its own, and all share "the".
GROUPS = {"sea": ["wave", "salt", "boat", "tide", "crab"], "sky": ["star", "moon", "cloud", "wind", "bird"]}


@pytest.fixture
def grouped_counts(spark):
    rows = [(f"{group}{i}", word, 3 + (i + j) % 4) for group, words in GROUPS.items() for i in range(20)
            for j, word in enumerate(words) if (i + j) % 5] + [(f"{g}{i}", "the", 2) for g in GROUPS for i in range(20)]
    return spark.createDataFrame(rows, "file_name string, word string, n long")
