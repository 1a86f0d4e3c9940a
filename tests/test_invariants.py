"""Laws the results obey whatever the data: sums, symmetry, and independence of partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from wordloom.operators import cooccurrence as co
from wordloom.operators import counts, groups
from wordloom.plans import corpus


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, small_dir, parts):
    lines = corpus.lines(spark, small_dir)
    split = lines.repartition(parts)
    assert rows(counts.word_count(split)) == rows(counts.word_count(lines))
    a = {(r.word, r.neighbor): r.rel_freq for r in co.relative_frequency(split).collect()}
    b = {(r.word, r.neighbor): r.rel_freq for r in co.relative_frequency(lines).collect()}
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k], rel=1e-12) for k in a)


def test_word_counts_sum_to_token_count(spark, sf_dir):
    total = corpus.word_count(spark, sf_dir).agg(F.sum("n")).first()[0]
    assert total == corpus.tokenize_lines(spark, sf_dir).count()


def test_cooccurrence_is_symmetric_for_non_empty_neighbours(spark, sf_dir):
    cooc = corpus.cooccurrence_count(spark, sf_dir).where(F.col("neighbor") != "")
    mirrored = cooc.select(F.col("neighbor").alias("word"), F.col("word").alias("neighbor"), "n")
    assert rows(cooc) == rows(mirrored)


def test_shares_sum_to_one(spark, sf_dir):
    per_word = corpus.relative_frequency(spark, sf_dir).groupBy("word").agg(F.sum("rel_freq").alias("s"))
    assert per_word.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    per_file = corpus.tf_idf(spark, sf_dir).groupBy("file_name").agg(F.sum("tf").alias("s"))
    assert per_file.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_totals_equal_row_sums(spark, sf_dir):
    totals = corpus.context_totals(spark, sf_dir)
    sums = co.context_totals_from_counts(corpus.cooccurrence_count(spark, sf_dir))
    assert rows(totals) == rows(sums)


def test_a_name_repeated_a_million_times_is_one_entry(spark):
    """Made-up people: one name fills a group."""
    people = spark.range(1_000_000).select(F.lit(1).alias("zip"), F.lit("Ann").alias("name"), F.lit("b").alias("order")).unionByName(
        spark.createDataFrame([(1, "Zoe", "a"), (1, "Bob", "b"), (1, None, "c"), (2, None, None)], "zip int, name string, order string"))
    for found, names in ((groups.group_concat(people, ["zip"], F.col("name")), "Ann " * 1_000_000 + "Bob Zoe"),
                         (groups.ordered_group_concat(people, ["zip"], F.col("name"), ["order"]), "Zoe " + "Ann " * 1_000_000 + "Bob")):
        rows = {r.zip: (r.n, r.names) for r in found.collect()}
        assert rows == {1: (1_000_003, names), 2: (1, "")}


def test_too_long_running_lists_stop_with_a_message(spark):
    rows = spark.createDataFrame([(7, i, "x" * 10) for i in range(5)] + [(8, 1, "y")], "zip int, age int, names string")
    whole = groups.running_group_concat(rows, ["zip"], ["age"], max_bytes=55)
    assert {(r.zip, r.age): len(r.names) for r in whole.collect()}[7, 4] == 54
    with pytest.raises(Exception, match="more than 54 bytes at zip = 7"):
        groups.running_group_concat(rows, ["zip"], ["age"], max_bytes=54).collect()


def test_partial_tables_have_few_files(spark, tmp_path):
    rows = spark.range(20_000).select((F.col("id") % 50).alias("day"), F.concat(F.lit("w"), F.col("id")).alias("word")).repartition(16)
    corpus.write_by_batch(rows, "day", f"{tmp_path}/days")
    files = [f for _, _, names in os.walk(f"{tmp_path}/days") for f in names if f.endswith(".parquet")]
    assert 50 <= len(files) < 50 + int(spark.conf.get("spark.sql.shuffle.partitions"))
