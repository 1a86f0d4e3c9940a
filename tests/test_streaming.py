"""Streaming and incremental jobs: any cut into micro-batches, re-runs and restarts give the batch result."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wordloom.operators.counts import word_count
from wordloom.plans import corpus, records
from wordloom.session import new_work_dir
from wordloom.streaming import incremental, jobs
from wordloom.streaming.store import KeyedTable


@pytest.fixture(scope="module")
def split_source(small_dir):
    """The small tables cut into five files each, so a stream sees several micro-batches."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in ("text_lines", "house_lines"):
        tab = pq.read_table(os.path.join(small_dir, f"{t}.parquet"))
        os.makedirs(os.path.join(root, t))
        step = (tab.num_rows + 4) // 5
        for i in range(5):
            pq.write_table(tab.slice(i * step, step), os.path.join(root, t, f"part-{i}.parquet"))
    return root


def same(a, b):
    rows_a = sorted(map(tuple, a.collect()), key=repr)
    rows_b = sorted(map(tuple, b.select(*a.columns).collect()), key=repr)
    return rows_a == rows_b


def test_streaming_word_count_any_batching_and_restart(spark, small_dir, split_source):
    expected = corpus.word_count(spark, small_dir)
    state = new_work_dir(spark, "test_stream_wc")
    got = jobs.run_word_count(spark, f"{split_source}/text_lines", state, max_files_per_trigger=2)
    assert same(got, expected)
    # A restart over the same checkpoint finds nothing new and changes nothing.
    again = jobs.run_word_count(spark, f"{split_source}/text_lines", state, max_files_per_trigger=2)
    assert same(again, expected)


def test_streaming_windowed_and_late_add_up(spark, small_dir, split_source):
    counts, late = jobs.run_windowed_word_count(spark, f"{split_source}/text_lines", max_files_per_trigger=1)
    assert same(late, jobs.late_arrivals(spark, small_dir))
    lines = corpus.lines(spark, small_dir).join(late.select("line_id"), "line_id")
    late_words = word_count(lines)
    total = counts.groupBy("word").agg(F.sum("n").alias("n")).unionByName(late_words).groupBy("word").agg(
        F.sum("n").cast("long").alias("n"))
    assert same(total, corpus.word_count(spark, small_dir))


def test_streaming_zip_mean_and_rejects(spark, small_dir, split_source):
    means, rejected = jobs.run_zip_mean(spark, f"{split_source}/house_lines", max_files_per_trigger=1)
    assert same(means, records.zip_mean_value(spark, small_dir))
    assert same(rejected, records.quarantine_house_records(spark, small_dir))


def test_streaming_relative_frequency(spark, small_dir, split_source):
    got = jobs.run_relative_frequency(spark, f"{split_source}/text_lines", max_files_per_trigger=1)
    ref = corpus.relative_frequency(spark, small_dir).withColumnRenamed("rel_freq", "expected")
    joined = got.join(ref, ["word", "neighbor"], "full_outer")
    bad = joined.where(F.col("rel_freq").isNull() | F.col("expected").isNull()
                       | (F.abs(F.col("rel_freq") - F.col("expected")) > 1e-12))
    assert bad.count() == 0


def test_incremental_word_count_rerun_and_resume(spark, small_dir):
    from wordloom.sources.tables import read_table
    expected = corpus.word_count(spark, small_dir)
    lines = read_table(spark, small_dir, "text_lines")
    state = new_work_dir(spark, "test_incremental")
    # Apply only the first days, as if the job had stopped, then resume over everything.
    first_days = lines.where(F.col("arrived_at") < F.lit("2026-01-20").cast("timestamp"))
    incremental.apply_daily_word_counts(spark, first_days, state)
    table = incremental.apply_daily_word_counts(spark, lines, state)
    assert same(table.read(), expected)
    applied = len(table.ledger())
    incremental.apply_daily_word_counts(spark, lines, state)
    assert len(table.ledger()) == applied


def test_incremental_zip_mean(spark, small_dir):
    assert same(incremental.incremental_zip_mean(spark, small_dir), records.zip_mean_value(spark, small_dir))


def test_rejected_lines_survive_a_stop_before_their_states(spark, monkeypatch):
    """Made-up house files: the job stops once the rejected lines are stored, then one more file arrives."""
    lines = [(f"f{i}", n, line) for i in range(3) for n, line in enumerate([f"{i},street,town,0{i},100", f"bad line {i}"])]
    table = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    state, apply_group = new_work_dir(spark, "test_rejects"), KeyedTable.apply_group

    def stopped(self, *args):
        if self.path.endswith("zip_states"):
            raise RuntimeError("stopped")
        return apply_group(self, *args)

    monkeypatch.setattr(KeyedTable, "apply_group", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        incremental.apply_house_batches(spark, table.where("file_name > 'f0'"), state)
    monkeypatch.setattr(KeyedTable, "apply_group", apply_group)
    states = incremental.apply_house_batches(spark, table, state, files_per_commit=2)
    rejected = KeyedTable(spark, f"{state}/rejected", ["file_name", "line_no"], incremental.REJECTED, merge="replace")
    assert sorted(r.line for r in rejected.read().collect()) == [f"bad line {i}" for i in range(3)]
    assert {r.zip: (r.total, r.n) for r in states.read().collect()} == {f"0{i}": (100, 1) for i in range(3)}
    assert states.applied_labels() == {"f0", "f1", "f2"}
    assert same(incremental.apply_house_batches(spark, table, state).read(), states.read())


def test_windows_become_final_and_still_count_on_time_lines(spark, tmp_path):
    """Made-up lines: the second batch makes the first hour final, the third brings an on-time line out of order."""
    def arrive(*rows):
        stamped = [(i, "f", i, word, f"2026-01-01 {written}", f"2026-01-01 {arrived}") for i, word, written, arrived in rows]
        spark.createDataFrame(stamped, "line_id long, file_name string, line_no long, line string, written string, arrived string").select(
            "line_id", "file_name", "line_no", "line", F.col("written").cast("timestamp").alias("written_at"),
            F.col("arrived").cast("timestamp").alias("arrived_at")).coalesce(1).write.mode("append").parquet(f"{tmp_path}/lines")
        counts, _ = jobs.run_windowed_word_count(spark, f"{tmp_path}/lines", f"{tmp_path}/state")
        final = {r.window_start.hour: r.final for r in jobs.final_windows(spark, f"{tmp_path}/state").collect()}
        return {(r.window_start.hour, r.word): r.n for r in counts.collect()}, final

    assert arrive((1, "x", "05:10:00", "05:20:00")) == ({(5, "x"): 1}, {5: False})
    assert arrive((2, "x", "08:00:00", "08:00:01")) == ({(5, "x"): 1, (8, "x"): 1}, {5: True, 8: False})
    assert arrive((3, "x", "05:30:00", "07:59:00")) == ({(5, "x"): 2, (8, "x"): 1}, {5: True, 8: False})


def test_keyed_table_skips_applied_labels(spark):
    schema = "word string, n long"
    table = KeyedTable(spark, new_work_dir(spark, "test_keyed"), ["word"], spark.createDataFrame([], schema).schema)
    batch = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    table.apply(batch, "x")
    table.apply(batch, "x")
    table.apply(spark.createDataFrame([("a", 5)], schema), "y")
    assert {r.word: r.n for r in table.read().collect()} == {"a": 6, "b": 2}


@pytest.mark.parametrize("merge,expected", [("add", {"a": 10, "b": 4, "c": 3}), ("replace", {"a": 4, "b": 2, "c": 3})])
def test_keyed_table_compacts_without_changing_results(spark, merge, expected):
    schema = spark.createDataFrame([], "word string, n long").schema
    table = KeyedTable(spark, new_work_dir(spark, "test_compact"), ["word"], schema, merge=merge, compact_every=2)
    batches = [[("a", 1), ("b", 2)], [("a", 2)], [("a", 3), ("b", 2)], [("c", 3)], [("a", 4)]]
    for i, rows in enumerate(batches):
        table.apply(spark.createDataFrame(rows, schema), f"batch-{i}")
        table.apply(spark.createDataFrame(rows, schema), f"batch-{i}")
    assert any(r.kind == "base" for r in table.ledger())
    assert {r.word: r.n for r in table.read().collect()} == expected


@pytest.mark.parametrize("files", [1, 4])
def test_windowed_counts_of_a_disordered_stream(spark, tmp_path, files):
    """On-time lines count wherever they stand in the stream. The lines are made up for the test."""
    hours = [30, 2, 55, 3, 1, 80, 2, 0]
    rows = [(i, "f", i, f"w{i % 3} x", h * 3600 + 60, (h + (5 if i == 4 else 1)) * 3600) for i, h in enumerate(hours)]
    lines = spark.createDataFrame([*rows, rows[0]], "line_id long, file_name string, line_no long, line string, w long, a long").select(
        "line_id", "file_name", "line_no", "line", F.timestamp_seconds("w").alias("written_at"), F.timestamp_seconds("a").alias("arrived_at"))
    for part in range(files):
        lines.where(F.col("line_id") % files == part).coalesce(1).write.mode("append").parquet(str(tmp_path / "lines"))
    state = str(tmp_path / "state")
    for _ in range(2):  # the second run is a restart
        counts, late = jobs.run_windowed_word_count(spark, str(tmp_path / "lines"), state, max_files_per_trigger=1)
        assert counts.agg(F.sum("n")).first()[0] == 14
        assert [r.line_id for r in late.collect()] == [4]


def test_a_day_that_grows_is_counted_again(spark, small_dir):
    from wordloom.sources.tables import read_table
    lines = read_table(spark, small_dir, "text_lines").where("arrived_at < '2026-01-06'")
    state = new_work_dir(spark, "test_growing_day")
    incremental.apply_daily_word_counts(spark, lines.where("line_id % 3 = 0"), state)
    table = incremental.apply_daily_word_counts(spark, lines, state)
    assert same(table.read(), word_count(lines.dropDuplicates(["line_id"])))


def test_house_files_with_odd_names(spark):
    rows = [("01", 0, "1,s,c,03230,100"), ("1", 0, "2,s,c,03230,1000"), ("", 0, "3,s,c,03230,7"), ("1", 1, "bad")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    state = new_work_dir(spark, "test_odd_names")
    for _ in range(2):
        table = incremental.apply_house_batches(spark, lines, state)
        assert [tuple(r) for r in table.read().collect()] == [("03230", 1107, 3)]


def test_an_unreadable_ledger_is_an_error(spark, tmp_path):
    schema = spark.createDataFrame([], "word string, n long").schema
    table = KeyedTable(spark, str(tmp_path), ["word"], schema)
    assert table.ledger() == []
    (tmp_path / "_ledger").mkdir()
    (tmp_path / "_ledger" / "part-0.parquet").write_text("not a table")  # deliberately corrupted
    with pytest.raises(Exception):
        table.ledger()
