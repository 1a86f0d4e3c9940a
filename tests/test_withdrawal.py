"""Taking files out of a stored corpus."""

import math
import warnings
from collections import Counter

import pytest

from wordloom.streaming.withdrawal import StoredCorpus

# Made-up lines: (line_id, file_name, line); the first is delivered twice.
LINES = [(1, "a", "red fox"), (1, "a", "red fox"), (2, "a", "red"), (3, "b", "fox\tfox den"), (4, "c", ""), (5, "loose", "den sky"), (6, "d", "only here")]
FILES = ["a", "b", "c", "d", "empty"]


def tables(spark, without=()):
    lines = spark.createDataFrame([r for r in LINES if r[1] not in without], "line_id long, file_name string, line string")
    return lines, spark.createDataFrame([(f,) for f in FILES if f not in without], "file_name string")


def expected(without):
    lines = {r for r in LINES if r[1] not in without}
    documents = {r[1] for r in lines} | set(FILES) - set(without)
    n = Counter(w for _, _, line in lines for w in line.split())
    df = Counter(w for w, _ in {(w, f) for _, f, line in lines for w in line.split()})
    return {w: (n[w], df[w], round(math.log10(len(documents) / df[w]), 12)) for w in n}


def statistics(corpus):
    return {r.word: (r.n, r.df, round(r.idf, 12)) for r in corpus.word_statistics().collect()}


def named(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "file_name string")


@pytest.mark.parametrize("batches", [[["a", "d", "empty", "loose"]], [["loose", "d"], ["a", "a", None, "A"], ["empty", "d"]], [["unknown"]], [[]], [["a", "b", "c", "d", "empty", "loose"]]])
def test_withdrawn_files_leave_no_trace(spark, tmp_path, batches):
    corpus = StoredCorpus(spark, str(tmp_path / "store"))
    corpus.store(*tables(spark))
    for batch in batches:
        corpus.withdraw(named(spark, *batch))
    without = {n for batch in batches for n in batch}
    assert statistics(corpus) == expected(without)
    assert corpus.outdated() == []
    for name in ("lines", "files", "file_words"):
        assert not without & {r.file_name for r in corpus.table(name).collect()}


def test_a_stopped_withdrawal_is_repeated(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    StoredCorpus(spark, path).store(*tables(spark))
    stopped = StoredCorpus(spark, path)
    monkeypatch.setattr(stopped, "_commit", lambda folder: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        stopped.withdraw(named(spark, "a"))
    assert statistics(stopped) == expected(())
    again = StoredCorpus(spark, path)
    with pytest.warns(UserWarning, match="earlier runs"):
        again.withdraw(named(spark, "a"))
    assert statistics(again) == expected({"a"})
    assert len(again.outdated()) == 2  # the first version and the stopped one, both written by others


def test_versions_written_by_the_same_store_go_quietly(spark, tmp_path):
    corpus = StoredCorpus(spark, str(tmp_path / "store"))
    corpus.store(*tables(spark))
    with warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)
        corpus.withdraw(named(spark, "b"))
    assert statistics(corpus) == expected({"b"})
