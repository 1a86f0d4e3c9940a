"""Structured Streaming versions of the corpus and house jobs.

Sources are the line tables read as file streams in their stored order. Re-delivered rows
are dropped with streaming ``dropDuplicates`` on their identity, whose state remembers every
identity seen (use the RocksDB state store for large streams). Results go to
:class:`KeyedTable` stores through ``foreachBatch``; the micro-batch id is the ledger label,
so a micro-batch replayed after a failure is applied once. Every query checkpoints its
progress and state under its checkpoint folder and resumes from there when restarted.

Each ``run_*`` function processes everything available (``availableNow``) and returns the
stored result; ``max_files_per_trigger`` cuts the input into several micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.operators import groups, tokens
from wordloom.session import new_work_dir
from wordloom.sources import records as rec
from wordloom.sources.corpus import distinct_lines
from wordloom.sources.tables import SCHEMAS, read_table, table_path
from wordloom.streaming.store import KeyedTable

HOUR_US = 3_600_000_000
WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
WINDOW_COUNTS = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("word", T.StringType()),
                              T.StructField("n", T.LongType())])
ARRIVALS = T.StructType([T.StructField("batch", T.LongType()), T.StructField("newest", T.TimestampType())])
MEAN_STATES = T.StructType([T.StructField("zip", T.StringType()), T.StructField("total", T.LongType()),
                            T.StructField("n", T.LongType())])
PAIR_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("neighbor", T.StringType()),
                            T.StructField("n", T.LongType())])
WORD_TOTALS = T.StructType([T.StructField("word", T.StringType()), T.StructField("total", T.LongType())])
REJECTED = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                        T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])
LATE = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
                    T.StructField("line_no", T.LongType()), T.StructField("written_at", T.TimestampType()),
                    T.StructField("arrived_at", T.TimestampType()), T.StructField("window_start", T.TimestampType()),
                    T.StructField("delay_us", T.LongType())])


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of ``path``: a folder of files, or one file.

    A single file is streamed by watching its folder with a file-name filter, as file
    streams read folders.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")


def _run(query_df: DataFrame, checkpoint: str, handler, output_mode: str = "append") -> None:
    query = (query_df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
             .foreachBatch(handler).trigger(availableNow=True).start())
    query.awaitTermination()


def _folders(spark: SparkSession, name: str, state_dir: str | None) -> str:
    return (state_dir or new_work_dir(spark, name)).rstrip("/")


def hour_start(ts):
    """Start of the UTC hour containing ``ts``, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(HOUR_US)).cast("long") * F.lit(HOUR_US))


def is_late(window_start, arrived_at, allowed_hours: int = 2):
    """A line is late when it arrives more than ``allowed_hours`` after its hour window closes."""
    return F.unix_micros(arrived_at) > F.unix_micros(window_start) + F.lit((1 + allowed_hours) * HOUR_US)


# ---------------------------------------------------------------------------------------

def run_word_count(spark: SparkSession, source: str, state_dir: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Running word count over a stream of corpus lines, each ``line_id`` counted once.

    The count per word is Spark's streaming aggregation state; each micro-batch's changed
    words (update mode) replace their rows in the stored table.
    """
    folder = _folders(spark, "streaming_word_count", state_dir)
    table = KeyedTable(spark, f"{folder}/table", ["word"], WORD_COUNTS, merge="replace")
    lines = read_stream(spark, source, "text_lines", max_files_per_trigger).dropDuplicates(["line_id"])
    counts = tokens.words(lines).groupBy("word").agg(F.count("*").alias("n"))
    _run(counts, f"{folder}/checkpoint", lambda df, batch_id: table.apply(df, str(batch_id)), "update")
    return table.read()


def run_windowed_word_count(spark: SparkSession, source: str, state_dir: str | None = None,
                            max_files_per_trigger: int | None = None, allowed_hours: int = 2) -> tuple[DataFrame, DataFrame]:
    """Hourly word counts by write time; late lines go to a side table.

    Lateness is decided by each line's own times: a line is on time when it arrives at most
    ``allowed_hours`` after its hour window closes, wherever it stands in the stream. Each
    micro-batch adds its counts to the stored table, so no window is held in state and no
    watermark can drop an on-time line of a stream that is out of order. Returns the
    stored counts and the stored late lines; :func:`final_windows` tells which counts are final.
    """
    folder = _folders(spark, "streaming_windowed_word_count", state_dir)
    table = KeyedTable(spark, f"{folder}/table", ["window_start", "word"], WINDOW_COUNTS, merge="add")
    lines = read_stream(spark, source, "text_lines", max_files_per_trigger)
    stamped = lines.dropDuplicates(["line_id"]).withColumn("window_start", hour_start(F.col("written_at")))
    on_time = stamped.where(~is_late(F.col("window_start"), F.col("arrived_at"), allowed_hours))

    arrivals = KeyedTable(spark, f"{folder}/arrivals", ["batch"], ARRIVALS, merge="replace")

    def count(df: DataFrame, batch_id: int) -> None:
        counts = df.groupBy("window_start", "word").agg(F.count("*").alias("n"), F.max("arrived_at").alias("newest")).persist()
        try:
            table.apply(counts, str(batch_id))
            arrivals.apply(counts.agg(F.lit(batch_id).alias("batch"), F.max("newest").alias("newest")), str(batch_id))
        finally:
            counts.unpersist()

    _run(tokens.words(on_time, keep=("window_start", "arrived_at")), f"{folder}/checkpoint", count)

    late_table = KeyedTable(spark, f"{folder}/late", ["line_id"], LATE, merge="replace")
    late = late_lines(read_stream(spark, source, "text_lines", max_files_per_trigger).dropDuplicates(["line_id"]),
                      allowed_hours)
    _run(late, f"{folder}/late_checkpoint", lambda df, batch_id: late_table.apply(df, str(batch_id)))
    return table.read(), late_table.read()


def final_windows(spark: SparkSession, state_dir: str, allowed_hours: int = 2) -> DataFrame:
    """``window_start, final`` for every hour with counts stored under ``state_dir``.

    An hour is final once a line has arrived that would be late for it: in a stream in order of arrival
    nothing can be added any more. Should an on-time line still follow out of order, it is counted all the same.
    """
    folder = state_dir.rstrip("/")
    arrivals = KeyedTable(spark, f"{folder}/arrivals", ["batch"], ARRIVALS, merge="replace").read()
    late = KeyedTable(spark, f"{folder}/late", ["line_id"], LATE, merge="replace").read()
    newest = arrivals.select("newest").unionByName(late.select(F.col("arrived_at").alias("newest"))).agg(F.max("newest")).scalar()
    hours = KeyedTable(spark, f"{folder}/table", ["window_start", "word"], WINDOW_COUNTS, merge="add").read().select("window_start").distinct()
    return hours.select("window_start", is_late(F.col("window_start"), newest, allowed_hours).alias("final"))


def late_lines(lines: DataFrame, allowed_hours: int = 2) -> DataFrame:
    """Lines arriving too late for their hourly window, with the window and the delay."""
    stamped = lines.withColumn("window_start", hour_start(F.col("written_at")))
    return stamped.where(is_late(F.col("window_start"), F.col("arrived_at"), allowed_hours)).select(
        "line_id", "file_name", "line_no", "written_at", "arrived_at", "window_start",
        (F.unix_micros("arrived_at") - F.unix_micros("written_at")).alias("delay_us"))


def run_zip_mean(spark: SparkSession, source: str, state_dir: str | None = None,
                 max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Running truncated mean per zip over streamed house lines; bad lines go to a side table.

    Each micro-batch is parsed once (persisted for the batch); its rejects replace their
    rows in the reject table and its (zip, total, n) deltas are added to the stored states.
    """
    folder = _folders(spark, "streaming_zip_mean", state_dir)
    table = KeyedTable(spark, f"{folder}/states", ["zip"], MEAN_STATES, merge="add")
    rejects = KeyedTable(spark, f"{folder}/rejected", ["file_name", "line_no"], REJECTED, merge="replace")
    lines = read_stream(spark, source, "house_lines", max_files_per_trigger).dropDuplicates(["file_name", "line_no"])
    parsed = rec.parse_delimited(lines, rec.HOUSE_LAYOUT, dedupe=False)

    def handle(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            rejects.apply(rec.rejected_records(df), str(batch_id))
            valid = rec.valid_records(df, rec.HOUSE_LAYOUT)
            table.apply(groups.mean_states(valid, ["zip"], "value"), str(batch_id))
        finally:
            df.unpersist()

    _run(parsed, f"{folder}/checkpoint", handle)
    states = table.read()
    means = states.select("zip", "n", "total", groups.truncated_mean(F.col("total"), F.col("n")).alias("mean"))
    return means, rejects.read()


def run_relative_frequency(spark: SparkSession, source: str, state_dir: str | None = None,
                           max_files_per_trigger: int | None = None, neighbors: int = 2) -> DataFrame:
    """Relative frequencies kept current over streamed lines.

    Pair counts and word totals are two stored tables; each micro-batch adds its deltas to
    both. The shares are computed from the stored tables when read.
    """
    folder = _folders(spark, "streaming_relative_frequency", state_dir)
    pair_table = KeyedTable(spark, f"{folder}/pairs", ["word", "neighbor"], PAIR_COUNTS, merge="add")
    total_table = KeyedTable(spark, f"{folder}/totals", ["word"], WORD_TOTALS, merge="add")
    lines = read_stream(spark, source, "text_lines", max_files_per_trigger).dropDuplicates(["line_id"])
    pairs = tokens.context_pairs(lines, neighbors, ids=())

    def handle(df: DataFrame, batch_id: int) -> None:
        counts = df.groupBy("word", "neighbor").agg(F.count("*").alias("n")).persist()
        try:
            pair_table.apply(counts, str(batch_id))
            total_table.apply(counts.groupBy("word").agg(F.sum("n").alias("total")), str(batch_id))
        finally:
            counts.unpersist()

    _run(pairs, f"{folder}/checkpoint", handle)
    return pair_table.read().join(total_table.read(), "word").select(
        "word", "neighbor", (F.col("n") / F.col("total")).alias("rel_freq"))


# ---------------------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------------------

def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_word_count(spark, table_path(data_dir, "text_lines"))


def streaming_windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, _ = run_windowed_word_count(spark, table_path(data_dir, "text_lines"))
    return counts


def streaming_zip_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    means, _ = run_zip_mean(spark, table_path(data_dir, "house_lines"))
    return means


def streaming_relative_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_relative_frequency(spark, table_path(data_dir, "text_lines"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct corpus lines that arrived too late for their hourly window (batch form)."""
    lines = distinct_lines(read_table(spark, data_dir, "text_lines"),
                           ["file_name", "line_no", "written_at", "arrived_at"])
    return late_lines(lines)
