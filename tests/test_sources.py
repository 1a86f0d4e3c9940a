"""Readers and writers of text files, checked by exact round trips."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wordloom.sources.corpus import document_lines, read_lines
from wordloom.sources.records import read_delimited
from wordloom.sources.sinks import read_text_lines, sorted_blocks, write_key_values, write_sorted_shards


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_read_lines_keeps_file_names_and_line_numbers(spark, scratch):
    with open(os.path.join(scratch, "a.txt"), "w", newline="") as fh:
        fh.write("one two\r\nthree\n\nlast")
    with open(os.path.join(scratch, "b c+%.txt"), "w", newline="") as fh:
        fh.write("only\n")
    rows = sorted((r.doc_id, r.line_no, r.line) for r in read_lines(spark, scratch).collect())
    assert rows == [("a.txt", 0, "one two"), ("a.txt", 1, "three"), ("a.txt", 2, ""), ("a.txt", 3, "last"),
                    ("b c+%.txt", 0, "only")]


def test_document_lines_split_on_any_line_end(spark):
    docs = spark.createDataFrame([("d", "x\ry\r\nz\n")], "doc string, body string")
    rows = [(r.line_no, r.line) for r in document_lines(docs, "doc", "body").orderBy("line_no").collect()]
    assert rows == [(0, "x"), (1, "y"), (2, "z")]


def test_key_value_round_trip(spark, scratch):
    df = spark.createDataFrame([("b", 2, 7), ("a", 1, 3), ("a", 2, 5)], "w string, k int, n long")
    out = os.path.join(scratch, "kv")
    write_key_values(df, out, ["w", "k"], "n", order_by=["w", "k"])
    assert [r.line for r in read_text_lines(spark, out).collect()] == ["a\t1\t3", "a\t2\t5", "b\t2\t7"]
    labelled = os.path.join(scratch, "labelled")
    write_key_values(df, labelled, ["w", "k"], "n", labelled=True, order_by=["w", "k"])
    assert read_text_lines(spark, labelled).first().line == "{w=[a] k=[1]}\t3"
    with pytest.raises(Exception):
        write_key_values(df, out, ["w", "k"], "n")


def test_sorted_shards_keep_keys_together(spark, scratch):
    df = spark.createDataFrame([(f"w{i % 7}", i) for i in range(100)], "w string, i int").withColumn(
        "line", F.concat_ws("\t", "w", F.col("i").cast("string")))
    out = os.path.join(scratch, "shards")
    write_sorted_shards(df, out, ["w"], ["w", "i"], shards=3)
    owner = {}
    for n, part in enumerate(sorted(glob.glob(os.path.join(out, "part-*")))):
        rows = [ln.split("\t") for ln in open(part).read().splitlines()]
        assert rows == sorted(rows, key=lambda r: (r[0], int(r[1])))
        for w, _ in rows:
            assert owner.setdefault(w, n) == n
    assert len(owner) == 7


def test_shards_without_rows_get_a_file(spark, scratch):
    for n, rows in enumerate(([], [("w", "w\t1")])):
        out = os.path.join(scratch, f"few{n}")
        write_sorted_shards(spark.createDataFrame(rows, "w string, line string"), out, ["w"], ["w"], shards=3)
        parts = sorted(glob.glob(os.path.join(out, "part-*")))
        assert [os.path.basename(p)[:10] for p in parts] == ["part-00000", "part-00001", "part-00002"]
        assert "".join(open(p).read() for p in parts) == "".join(f"{line}\n" for _, line in rows)


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_line_numbers_of_files_read_in_blocks(spark, scratch, end):
    lines = [f"line {i} " + "x" * (i % 90) * (i % 7 > 0) for i in range(2_000)] + ["", "", "last"]
    for name in ("a.txt", "b.txt"):
        with open(os.path.join(scratch, name), "w", newline="") as fh:
            fh.write(end.join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        read = read_lines(spark, scratch)
        assert spark.read.text(scratch).rdd.getNumPartitions() > 10
        rows = sorted(map(tuple, read.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == [(name, i, line) for name in ("a.txt", "b.txt") for i, line in enumerate(lines)]


def test_read_delimited_generic_layout(spark):
    lines = spark.createDataFrame([("f", 0, "a,7,x"), ("f", 1, "b,z,y"), ("f", 2, "c")],
                                  "file_name string, line_no long, line string")
    rows = read_delimited(lines, [("name", 0, "text"), ("size", 1, "int")]).collect()
    assert [(r.name, r.size) for r in rows] == [("a", 7)]


def test_few_small_blocks_hold_the_lines_of_sorted_shards(spark):
    rows = spark.range(40_000).selectExpr("concat('word', id % 700) as w", "id as i", "concat('word', id % 700, ' ', id) as line")
    blocks = sorted_blocks(rows, ["w"], ["w", "i"], 3).collect()
    assert len(blocks) < 100 and sum(len(b.packed) for b in blocks) < sum(b.size for b in blocks) / 2
    for shard in range(3):
        ends = [(b.first, b.last) for b in sorted(blocks, key=lambda b: (b.first, b.last)) if b.shard == shard]
        assert all(last < first for (_, last), (first, _) in zip(ends, ends[1:]))
