"""Incremental jobs: stored tables kept current by applying input batches in order.

Each job stages the deltas of all pending batches in one distributed pass (a table
partitioned by batch), then applies them to a :class:`KeyedTable` one batch at a time in
ascending order. The ledger makes every batch apply at most once: running the job again
does nothing, and a stopped run resumes with the first batch it had not applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.operators import groups, tokens
from wordloom.operators.counts import with_global_rank
from wordloom.plans.corpus import utc_day
from wordloom.session import cut_lineage, new_work_dir
from wordloom.sources import records as rec
from wordloom.sources.corpus import distinct_lines
from wordloom.sources.sinks import materialize
from wordloom.sources.tables import read_table
from wordloom.streaming.store import KeyedTable

WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
MEAN_STATES = T.StructType([T.StructField("zip", T.StringType()), T.StructField("total", T.LongType()),
                            T.StructField("n", T.LongType())])

REJECTED = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                         T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])


def apply_daily_word_counts(spark: SparkSession, text_lines: DataFrame, state_dir: str) -> KeyedTable:
    """Upsert the word counts of each arrival day (UTC) into the table under ``state_dir``.

    Days are applied in ascending order, one per commit. The ledger names each day with the number of
    its distinct lines: a day that has grown since is counted again and only what it has gained over
    its earlier deltas is added. Days that have not changed cost nothing.
    """
    table = KeyedTable(spark, f"{state_dir}/word_counts", ["word"], WORD_COUNTS, merge="add")
    dated = text_lines.withColumn("batch", utc_day(F.col("arrived_at")).cast("string"))
    sizes = {r["batch"]: r["n"] for r in dated.groupBy("batch").agg(F.countDistinct("line_id").alias("n")).collect()}
    entries = table.ledger()
    done = {r.label for r in entries if r.kind == "delta"}
    pending = sorted(day for day, n in sizes.items() if f"{day} {n}" not in done)
    if not pending:
        return table
    lines = distinct_lines(dated.where(F.col("batch").isin(pending)), ["batch", "line"])
    counted = materialize(tokens.words(lines, keep=("batch",)).groupBy("batch", "word").agg(F.count("*").alias("n"))
                          .repartitionByRange("batch").sortWithinPartitions("batch"), "staged_daily_counts")
    for day in pending:
        delta = counted.where(F.col("batch") == day).select("word", "n")
        for earlier in [r.snapshot for r in entries if r.kind == "delta" and r.label.split(" ")[0] == day]:
            delta = delta.unionByName(spark.read.schema(WORD_COUNTS).parquet(earlier).select("word", (-F.col("n")).alias("n")))
        entries = table.apply(delta, f"{day} {sizes[day]}", entries)
    return table


def incremental_word_count(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stored corpus word count after applying every arrival day's lines in order."""
    state_dir = state_dir or new_work_dir(spark, "incremental_word_count")
    table = apply_daily_word_counts(spark, read_table(spark, data_dir, "text_lines"), state_dir)
    return table.read()


def apply_house_batches(spark: SparkSession, house_lines: DataFrame, state_dir: str,
                        files_per_commit: int = 64) -> KeyedTable:
    """Upsert per-zip (total, n) states of newly loaded house files, in ascending file order.

    Files already in the ledger are removed from the input with an anti-join against it.
    Pending files are numbered and applied in groups of up to ``files_per_commit`` consecutive files:
    totals and counts add up in any order, so one snapshot per group gives the same table
    as one per file while keeping the number of table rewrites small when many files
    arrive at once. Every file still gets its own ledger row; only the number of groups reaches the driver.
    Invalid lines replace their rows in the keyed table ``<state_dir>/rejected``, so a stopped run that is repeated
    stores them once. Their batch is named by a checksum of all pending files, so a run with other files stores them anew.
    """
    table = KeyedTable(spark, f"{state_dir}/zip_states", ["zip"], MEAN_STATES, merge="add")
    done = table.ledger_table().select(F.col("label").alias("file_name"))
    pending = house_lines.join(done, "file_name", "left_anti")
    parsed = rec.parse_delimited(pending, rec.HOUSE_LAYOUT)
    rejected = KeyedTable(spark, f"{state_dir}/rejected", ["file_name", "line_no"], REJECTED, merge="replace")
    states = groups.mean_states(rec.valid_records(parsed, rec.HOUSE_LAYOUT), ["file_name", "zip"], "value")
    ranked = with_global_rank(cut_lineage(pending.select("file_name").distinct().orderBy("file_name")))
    files = materialize(ranked.select("file_name", F.floor((F.col("rank") - 1) / files_per_commit).alias("group")), "pending_files")
    count, names, last = files.agg(F.count("*"), F.bit_xor(F.xxhash64("file_name")), F.max("group")).first()
    if count:
        # Sorted by group, so that a group of files reads only its own row groups.
        staged = materialize(states.join(files, "file_name").repartitionByRange("group", "file_name").sortWithinPartitions("group"),
                             "staged_zip_states")
        rejected.apply(rec.rejected_records(parsed), f"{count} files {names}")
        entries = table.folders()
        for group in range(last + 1):
            delta = staged.where(F.col("group") == group).groupBy("zip").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
            entries = table.apply_group(delta, files.where(F.col("group") == group).select(F.col("file_name").alias("label")), entries)
    return table


def incremental_zip_mean(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stored per-zip states after applying every house file; serves the truncated mean."""
    state_dir = state_dir or new_work_dir(spark, "incremental_zip_mean")
    table = apply_house_batches(spark, read_table(spark, data_dir, "house_lines"), state_dir)
    states = table.read()
    return states.select("zip", "n", "total", groups.truncated_mean(F.col("total"), F.col("n")).alias("mean"))
