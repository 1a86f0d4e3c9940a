"""Report jobs: files, order, sharding, refusal to overwrite, and exact line formats."""

import glob
import os
import tempfile
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from wordloom.plans import corpus, reports


@pytest.fixture
def out_dir():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")


def read_parts(path):
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8", newline="") as fh:
            lines.append(fh.read().split("\n")[:-1])
    return lines


def test_word_count_report_is_totally_ordered(spark, small_dir, out_dir):
    table = reports.word_count_report(spark, small_dir, out_dir)
    lines = [ln for part in read_parts(out_dir) for ln in part]
    words = [ln.rsplit("\t", 1)[0] for ln in lines]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    assert sorted(lines) == sorted(r.line for r in table.collect())
    expected = {r.word: r.n for r in corpus.word_count(spark, small_dir).collect()}
    assert {ln.rsplit("\t", 1)[0]: int(ln.rsplit("\t", 1)[1]) for ln in lines} == expected
    with pytest.raises(Exception):
        reports.word_count_report(spark, small_dir, out_dir)


def test_relative_frequency_report_three_sorted_shards(spark, small_dir, out_dir):
    table = reports.relative_frequency_report(spark, small_dir, out_dir)
    parts = read_parts(out_dir)
    assert len(parts) == 3
    seen = {}
    for i, part in enumerate(parts):
        keys = []
        for ln in part:
            head, value = ln.split("\t")
            word, neighbor = head[len("{word=["):-2].split("] neighbor=[")
            keys.append((word.encode(), neighbor.encode()))
            assert seen.setdefault(word, i) == i
            assert float(value) > 0
            assert "." in value
        assert keys == sorted(keys)
    assert sum(len(p) for p in parts) == table.count()


def test_tfidf_report_scores_round_half_even(spark, small_dir, out_dir):
    table = reports.tfidf_report(spark, small_dir, out_dir).collect()
    for r in table:
        expected = Decimal(r.tfidf).quantize(Decimal("1e-8"), rounding=ROUND_HALF_EVEN).normalize()
        text = format(expected, "f")
        assert r.line.endswith(f" , {text}]")
        assert r.line.startswith(f"{r.word}@{r.doc_id}\t[{r.df}/{r.n_docs} , ")
    assert os.path.isdir(out_dir + "_rejected")


def test_names_report_order(spark, small_dir, out_dir):
    reports.zip_age_names_report(spark, small_dir, out_dir)
    lines = [ln for part in read_parts(out_dir) for ln in part]
    keys = [tuple(int(x) for x in ln.split("\t")[0][len("{zip=["):-2].split("] age=[")) for ln in lines]
    assert keys == sorted(keys)


def test_write_tfidf_report_from_numeric_counts(spark, out_dir):
    scores = spark.createDataFrame([("a", "d1", 3, 3, 2, 4, 0.5), ("b", "d1", 2, 3, 1, 4, 0.04402281476392031)],
                                   "word string, doc_id string, df long, n_docs long, n long, doc_len long, "
                                   "tfidf double")
    reports.write_tfidf_report(scores, out_dir)
    lines = sorted(ln for part in read_parts(out_dir) for ln in part)
    assert lines == ["a@d1\t[3/3 , 2/4 , 0.5]", "b@d1\t[2/3 , 1/4 , 0.04402281]"]
