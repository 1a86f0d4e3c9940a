"""Heavy jobs must move or hold little: each pair once, a line at a time, dense rows instead of entries."""

import datetime
import tempfile

import numpy as np
import pandas as pd

from wordloom.operators import cooccurrence, counts, tfidf, tokens
from wordloom.plans import corpus, reports
from wordloom.sources import corpus as sources


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_two_slots_are_paired_once(spark):
    lines = spark.createDataFrame([("b a -- a",)], "line string")
    pairs = sorted(tuple(r) for r in tokens.slot_pairs(lines).collect())
    assert pairs == [("", "a"), ("", "a"), ("", "b"), ("a", "a"), ("a", "b")]
    found = {(r.word, r.neighbor): r.n for r in cooccurrence.cooccurrence_count(lines).collect()}
    assert found == {("a", ""): 2, ("b", ""): 1, ("a", "a"): 2, ("a", "b"): 1, ("b", "a"): 1}


def test_stripes_are_merged(spark):
    stripes = spark.createDataFrame([("a", {"b": 1, "c": 2}), ("a", {"b": 3})], "word string, stripe map<string,long>")
    merged = cooccurrence.merge_stripes(stripes)
    assert [(r.word, r.stripe) for r in merged.collect()] == [("a", {"b": 4, "c": 2})]


def test_a_line_is_counted_by_itself(spark):
    bags = counts.line_term_counts(spark.createDataFrame([(1, "b a b"), (2, " "), (3, "a")], "line_id long, line string"))
    assert "Aggregate" not in plan(bags)
    assert sorted(tuple(r) for r in bags.collect()) == [(1, "a", 1), (1, "b", 2), (3, "a", 1)]


def test_files_are_profiled_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(sources, "BLOCK_LINES", 2)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = [("long", 0, "a b"), ("long", 1, ""), ("long", 2, "b c"), ("long", 5, "a"), ("short", 0, "a a"), ("short", 0, "a a"), ("late", 7, "d")]
    spark.createDataFrame([(hash((f, i)), f, i, text, datetime.datetime(2026, 1, 1 + i)) for f, i, text in lines],
                          "line_id long, file_name string, line_no long, line string, written_at timestamp").write.parquet(f"{path}/text_lines.parquet")
    spark.createDataFrame([("empty", "x")], "file_name string, collection string").write.parquet(f"{path}/text_files.parquet")
    found = {r.file_name: (r.n_lines, r.n_tokens, r.n_words) for r in corpus.file_stats(spark, path).collect()}
    assert found == {"long": (4, 5, 3), "short": (1, 2, 1), "late": (1, 1, 1), "empty": (0, 0, 0)}
    counted = sorted((r.file_name, r.word, r.n, r.doc_len) for r in corpus.doc_term_counts(spark, path).collect())
    assert counted == [("late", "d", 1, 1), ("long", "a", 2, 5), ("long", "b", 2, 5), ("long", "c", 1, 5), ("short", "a", 2, 2)]


def test_only_documents_of_several_blocks_are_added_up(spark):
    lines = spark.createDataFrame([("a", 0, "x y"), ("a", 0, "x"), ("b", 0, "y"), ("b", 1, "y z"), ("c", 0, " ")], "file_name string, block long, line string")
    counted = tfidf.term_counts_by_block(lines)
    assert sorted(tuple(r) for r in counted.collect()) == [("a", "x", 2, 3), ("a", "y", 1, 3), ("b", "y", 2, 3), ("b", "z", 1, 3)]


def test_large_files_of_a_folder_are_counted_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(reports, "WHOLE_FILE_BYTES", 10)
    monkeypatch.setattr(reports, "BLOCK_LINES", 2)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, text in (("small", "a b\na\n"), ("large", "a b\nb\nc\nb a\nc\n")):
        with open(f"{path}/{name}", "w") as file:
            file.write(text)
    table = reports.text_folder_tfidf_report(spark, path)
    assert sorted((r.file_name, r.word, r.n, r.doc_len) for r in table.collect()) == [
        ("large", "a", 2, 7), ("large", "b", 3, 7), ("large", "c", 2, 7), ("small", "a", 2, 3), ("small", "b", 1, 3)]
