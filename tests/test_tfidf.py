"""Similar documents and searches compare few documents, and still find what comparing all of them finds. All words are made up."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wordloom.operators import tfidf
from wordloom.plans import corpus
from wordloom.sources.corpus import distinct_lines_by_file


@pytest.fixture
def stored(monkeypatch):
    """The tables stored on the way, by purpose."""
    tables, store = {}, tfidf.materialize

    def noted(frame, purpose):
        tables[purpose] = store(frame, purpose)
        return tables[purpose]

    monkeypatch.setattr(tfidf, "materialize", noted)
    return tables


def test_documents_that_share_one_rare_word_are_not_compared_whole(spark, stored):
    """Any two of 30 documents share a word that no other has; one comes again with a word more."""
    docs = {i: [f"w{min(i, j)}-{max(i, j)}" for j in range(30) if j != i] for i in range(30)}
    docs[30] = docs[7] + ["more"]
    rows = [(f"d{i:02}", word, 1.0) for i, words in docs.items() for word in words]
    found = tfidf.cosine_pairs(spark.createDataFrame(rows, "file_name string, word string, tfidf double")).collect()
    assert [(r.file_a, r.file_b) for r in found] == [("d07", "d30")]
    assert found[0].cosine == pytest.approx((29 / 30) ** 0.5)
    assert stored["cosine_candidates"].count() == 1


def test_documents_with_only_a_common_word_are_not_scored(spark, stored):
    scores = [(word, f"d{i:03}", weight) for i in range(400) for word, weight in
              (("common", 0.001 * (i % 7 + 1)), ("rare", 0.5 + i / 1000), ("half", 0.3 - i / 2000)) if word == "common" or i % {"rare": 20, "half": 30}[word] == 0]
    searches = ["common rare", "rare common rare", "half rare common", "common", "half nowhere", "nowhere"]
    totals = {s: defaultdict(list) for s in searches}
    for search, docs in totals.items():
        for word, doc, weight in scores:
            if word in search.split():
                docs[doc].append(weight)
    expected = {(s, rank, doc, len(docs[doc])) for s, docs in totals.items()
                for rank, doc in enumerate(sorted(docs, key=lambda d: (-round(sum(docs[d]), 12), d))[:10], 1)}
    found = tfidf.search(spark.createDataFrame(scores, "word string, file_name string, tfidf double"),
                         spark.createDataFrame([(s,) for s in searches * 2], "search string")).collect()
    assert {(r.search, r.rank, r.file_name, r.n_matched) for r in found} == expected and len(found) == len(expected)
    shares = {(r["_id"], r.word): r["_share"] for r in stored["search_shares"].collect()}
    ids = {r.search: r["_id"] for r in stored["searches"].collect()}
    assert shares[ids["common rare"], "common"] > 0.007


def test_lines_of_a_file_are_counted_together(spark):
    """Made-up lines of 40 files, stored out of order and partly twice: a file's words leave one task as counts."""
    lines = [(40 * n + f, f"f{f}", n, "again and again") for n in range(50) for f in range(40)]
    table = spark.createDataFrame(lines + lines[::3], "line_id long, file_name string, line_no long, line string").repartition(7)
    counts = tfidf.word_counts_by_document(distinct_lines_by_file(table))
    assert {tuple(r) for r in counts.collect()} == {(f"f{f}", word, n) for f in range(40) for word, n in (("again", 100), ("and", 50))}
    tasks = distinct_lines_by_file(table).select("file_name", F.spark_partition_id().alias("task")).distinct()
    assert tasks.count() == 40


def test_word_frequencies_do_not_wait_for_lengths(spark, tmp_path):
    spark.createDataFrame([("a", "x", 2), ("a", "y", 1), ("b", "x", 3), (None, "x", 1)], "file_name string, word string, n long").write.parquet(f"{tmp_path}/counts")
    counts = tfidf.with_lengths(spark.read.parquet(f"{tmp_path}/counts"))
    assert {tuple(r) for r in counts.collect()} == {("a", "x", 2, 3), ("a", "y", 1, 3), ("b", "x", 3, 3)}
    frequencies = tfidf.document_frequency(counts, F.lit(2))
    assert {(r.word, r.df) for r in frequencies.collect()} == {("x", 2), ("y", 1)}
    assert "Join" not in frequencies._jdf.queryExecution().optimizedPlan().toString()


def test_near_duplicate_files_count_lines_of_a_file_together(spark, small_dir):
    plan = corpus.near_duplicate_files(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(file_name" in plan and "hashpartitioning(line_id" not in plan
