"""Physical plans: no Python in the hot path, windows always partitioned, scans pruned."""

import pytest

from wordloom.plans import corpus, records


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    corpus.word_count, corpus.bigram_count, corpus.relative_frequency, corpus.top_neighbors,
    corpus.tf_idf, corpus.doc_term_counts, corpus.cooccurrence_stripes, records.zip_mean_value,
    records.zip_age_names, records.running_zip_names, corpus.approx_word_counts,
])
def test_no_python_and_partitioned_windows(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text
    for line in text.split("\n"):
        if "Window [" in line:
            assert "windowspecdefinition(" in line and "SinglePartition" not in line
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_word_count_reads_two_columns(spark, small_dir):
    text = plan_text(corpus.word_count(spark, small_dir))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in text
