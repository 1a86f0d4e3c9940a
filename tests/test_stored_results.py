"""Jobs that read what an earlier job stored, and jobs run from the command line on text files."""

import glob
import os
import subprocess
import sys
from collections import Counter, defaultdict

from wordloom.operators import cooccurrence, tfidf
from wordloom.plans import corpus, records
from wordloom.session import new_work_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_merge_and_predict_from_stored_tables(spark, small_dir):
    states, model = new_work_dir(spark, "test_states"), new_work_dir(spark, "test_model")
    records.zip_mean_states(spark, small_dir, states)
    merged = records.merge_zip_mean_states(spark, "/no/such/folder", states)
    assert sorted(merged.collect()) == sorted(records.zip_mean_value(spark, small_dir).select(*merged.columns).collect())
    corpus.naive_bayes_collection_model(spark, small_dir, model)
    kept = corpus.naive_bayes_collection_predict(spark, small_dir, model).select("file_name", "predicted")
    assert sorted(kept.collect()) == sorted(corpus.naive_bayes_collection_predict(spark, small_dir).select("file_name", "predicted").collect())


def test_report_on_a_folder_of_text_files(tmp_path):
    texts = tmp_path / "texts"
    texts.mkdir()
    (texts / "a b.txt").write_text("x y x\nz")
    (texts / "c+1.txt").write_text("x\n")
    (texts / "empty.txt").write_text("")
    env = os.environ | {"PYTHONPATH": ROOT}

    def run(job, out):
        subprocess.run([sys.executable, "-m", "wordloom", job, str(texts), "--text", "--out", str(tmp_path / out), "--master", "local[2]"],
                       check=True, env=env, cwd=tmp_path, timeout=300)

    run("word_count_report", "counts")
    lines = [line for part in sorted(glob.glob(f"{tmp_path}/counts/part-*")) for line in open(part, encoding="utf-8")]
    assert lines == ["x\t3\n", "y\t1\n", "z\t1\n"]


def test_inverted_index_and_frequency_stripes(spark):
    texts = {"f1": ["a b a", "c c"], "f2": ["b a"], "f3": ["a"]}
    rows = [(f, line) for f, lines in texts.items() for line in lines]
    df = spark.createDataFrame(rows, "file_name string, line string")
    counts = {f: Counter(" ".join(lines).split()) for f, lines in texts.items()}
    index = {r.word: (r.df, [tuple(p) for p in r.postings]) for r in tfidf.inverted_index(tfidf.word_counts_by_document(df)).collect()}
    expected = {w: [(f, c[w]) for f, c in sorted(counts.items()) if c[w]] for w in "abc"}
    assert index == {w: (len(p), p) for w, p in expected.items()}

    near = defaultdict(Counter)
    for _, line in rows:
        words = line.split()
        for i, word in enumerate(words):
            near[word].update(words[max(0, i - 2):i] + words[i + 1:i + 3])
    stripes = {r.word: (r.total, r.freqs) for r in cooccurrence.relative_frequency_stripes(df).collect()}
    assert stripes == {w: (sum(c.values()), {u: n / sum(c.values()) for u, n in c.items()}) for w, c in near.items() if c}
