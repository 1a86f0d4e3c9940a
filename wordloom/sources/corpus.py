"""Corpus readers: delivered line tables, plain text files and multi-line documents."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions.text import line_terminator_split
from wordloom.sources.tables import read_table, table_path

#: Lines of a file that are counted together.
BLOCK_LINES = 1000


def distinct_lines(text_lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``line_id`` with ``columns``: re-deliveries are exact copies and count once.

    Rows equal in ``line_id`` are whole-row copies, so any copy's values will do: the lines
    are grouped on the numeric ``line_id`` alone and ``any_value`` picks each column. Copies
    are rare, so combining before the shuffle would only sort every task's text for nothing:
    the lines are hash-partitioned on ``line_id`` first and grouped after the exchange, in
    one sort. Only the columns the job reads are shuffled. This is the one shuffle of raw
    text every corpus job pays; it also spreads a table stored in few large files over all
    shuffle partitions before tokenizing.
    """
    cols = [c for c in (columns if columns is not None else text_lines.columns) if c != "line_id"]
    spread = text_lines.select("line_id", *cols).repartition("line_id")
    return spread.groupBy("line_id").agg(*[F.any_value(c).alias(c) for c in cols])


def distinct_lines_by_file(text_lines: DataFrame, columns: Sequence[str] = ("line",)) -> DataFrame:
    """``file_name, block`` and ``columns`` of every distinct line, with neighbouring lines of a file in one task.

    Counts per file are then nearly complete before they are shuffled. Blocks of ``BLOCK_LINES`` lines spread
    large files over many tasks. Copies of a line agree in file and number, so they meet.
    """
    place = text_lines.select("line_id", "file_name", F.floor(F.col("line_no") / BLOCK_LINES).alias("block"), *columns)
    return place.repartition("file_name", "block").groupBy("file_name", "block", "line_id").agg(
        *[F.any_value(c).alias(c) for c in columns]).select("file_name", "block", *columns)


def attach_collection(lines: DataFrame, text_files: DataFrame) -> DataFrame:
    """Add ``collection`` from the file catalogue by exact file name; null when absent.

    The catalogue holds one row per file. It is joined on file name, which lets AQE split
    the partition of a file that holds a large share of all lines.
    """
    catalogue = text_files.select("file_name", "collection")
    return lines.join(catalogue, "file_name", "left")


def read_corpus_lines(text_lines: DataFrame, text_files: DataFrame) -> DataFrame:
    """Typed corpus lines, each line once, with the file's collection (null if unlabelled)."""
    lines = distinct_lines(text_lines)
    return attach_collection(lines, text_files).select(
        "line_id", "file_name", "line_no", "line", "written_at", "arrived_at", "collection")


def file_id(path: str, file: Column | None = None) -> Column:
    """Name of the file a row was read from (or of ``file``, a full path): its path below the folder ``path``.

    Names of files given in another way, such as by a pattern, are without folders.
    """
    # Spark gives paths URI-encoded ("a b.txt" -> "a%20b.txt"); a literal '+' stays '+'.
    full = F.url_decode(F.replace(F.col("_metadata.file_path") if file is None else file, F.lit("+"), F.lit("%2B")))
    root = re.sub("^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path).rstrip("/") + "/"
    start = F.instr(full, root)
    return F.when(start > 0, full.substr(start + len(root), F.length(full))).otherwise(F.substring_index(full, "/", -1))


def files_below(spark: SparkSession, path: str) -> DataFrame:
    """``file_name`` of every file in the folder ``path`` and below.

    Scans pass over empty files, so the names come from the listing that Spark's driver makes for any scan.
    """
    listed = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    return spark.createDataFrame([(f,) for f in listed], "file string").select(
        file_id(path, F.col("file")).alias("file_name"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan text files into ``doc_id, line_no, line`` rows; ``doc_id`` is the file's name below ``path``.

    Lines end at CRLF, CR or LF. Large files are read in blocks by many tasks: a line's number is its place in its
    block after the lines of all earlier blocks, which are counted first. The files must not change meanwhile.
    """
    rows = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        file_id(path).alias("doc_id"), F.col("value").alias("line"), F.monotonically_increasing_id().alias("_at"))
    # The numbers rise by one within a block.
    blocks = rows.groupBy("_file", "_block").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("_file", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.join(starts, ["_file", "_block"]).select("doc_id", (F.col("_at") + F.col("_shift")).alias("line_no"), "line")


def store_text_folder(spark: SparkSession, path: str, data_dir: str) -> None:
    """Store a folder of plain text files as the tables ``text_files`` and ``text_lines`` in ``data_dir``.

    Every corpus job then runs on it. Empty files are in the catalogue and have no lines; a file's
    time of change stands for all its times (1970 for empty files), and it has no collection. The tables must not
    exist yet.
    """
    changed = spark.read.format("binaryFile").load(path, recursiveFileLookup=True).select(
        file_id(path).alias("file_name"), "modificationTime")
    files = files_below(spark, path).join(changed, "file_name", "left").select(
        "file_name", F.lit(None).cast("string").alias("collection"),
        F.coalesce("modificationTime", F.timestamp_seconds(F.lit(0))).alias("modified_at"))
    files.write.mode("errorifexists").parquet(table_path(data_dir, "text_files"))
    times = read_table(spark, data_dir, "text_files").select(F.col("file_name").alias("doc_id"), "modified_at")
    lines = read_lines(spark, path).join(times, "doc_id").select(
        F.monotonically_increasing_id().alias("line_id"), F.col("doc_id").alias("file_name"), "line_no", "line",
        F.col("modified_at").alias("written_at"), F.col("modified_at").alias("arrived_at"))
    lines.write.mode("errorifexists").parquet(table_path(data_dir, "text_lines"))


def document_lines(docs: DataFrame, doc_col: str, text_col: str) -> DataFrame:
    """Split multi-line documents into ``doc_id, line_no, line`` rows.

    A trailing line terminator does not start an extra empty line.
    """
    body = F.regexp_replace(F.col(text_col), "(\\r\\n|\\r|\\n)\\z", "")
    return docs.select(
        F.col(doc_col).alias("doc_id"),
        F.posexplode(line_terminator_split(body)).alias("line_no", "line"),
    ).withColumn("line_no", F.col("line_no").cast("long"))
