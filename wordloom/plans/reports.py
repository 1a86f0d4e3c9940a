"""Whole report jobs: compute a result, write it as text lines and return it as a table.

Every report computes its rows once into a stored table, writes the text lines from that
table into a folder that must not exist yet, and returns the stored table. Invalid input
lines are written beside the report as a parquet table (``<out>_rejected``) instead of
aborting the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.numbers import decimal8, java_double
from wordloom.operators import cooccurrence as co
from wordloom.operators import counts, groups, tfidf
from wordloom.plans import corpus, records
from wordloom.sources import records as rec
from wordloom.sources.corpus import BLOCK_LINES, file_id, files_below
from wordloom.sources.sinks import key_value_line, materialize, write_lines, write_sorted_shards
from wordloom.sources.tables import read_table
from wordloom.session import new_work_dir

#: Files of a text folder up to this size are counted in one piece.
WHOLE_FILE_BYTES = 1 << 20


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or new_work_dir(spark, name)


def word_count_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``word<TAB>n`` lines in one ascending byte order of the word across all files."""
    wc = counts.word_count(corpus.lines(spark, data_dir))
    table = materialize(wc.select("word", "n", key_value_line([F.col("word")], F.col("n")).alias("line")),
                        "word_count_report")
    write_lines(table, _out(spark, out_dir, "word_count_report"), order_by=["word"])
    return table.orderBy("word")


def bigram_count_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``first<TAB>second<TAB>n`` lines in ascending (first, second) order."""
    bc = counts.bigram_count(corpus.lines(spark, data_dir))
    line = key_value_line([F.col("word"), F.col("next_word")], F.col("n"))
    table = materialize(bc.select("word", "next_word", "n", line.alias("line")), "bigram_count_report")
    write_lines(table, _out(spark, out_dir, "bigram_count_report"), order_by=["word", "next_word"])
    return table.orderBy("word", "next_word")


def relative_frequency_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              neighbors: int = 2, shards: int = 3) -> DataFrame:
    """``{word=[w] neighbor=[u]}<TAB>share`` lines in ``shards`` files.

    All rows of a word are in one file and each file is sorted by (word, neighbor).
    """
    rf = co.relative_frequency(corpus.lines(spark, data_dir), neighbors)
    line = key_value_line([F.col("word"), F.col("neighbor")], java_double(F.col("rel_freq")), ["word", "neighbor"])
    table = materialize(rf.select("word", "neighbor", "rel_freq", line.alias("line")), "relative_frequency_report")
    write_sorted_shards(table, _out(spark, out_dir, "relative_frequency_report"), ["word"],
                        ["word", "neighbor"], shards)
    return table


def _write_rejects(rejects: DataFrame, out: str) -> None:
    rejects.write.mode("errorifexists").parquet(out.rstrip("/") + "_rejected")


def tfidf_report_line(word: str = "word", doc: str = "doc_id", n_text: str | Column = "n_text",
                      len_text: str | Column = "doc_len_text") -> Column:
    """``word@doc<TAB>[df/D , n/N , score]`` with the score rounded half-even to 8 decimals."""
    return F.concat(
        F.col(word), F.lit("@"), F.col(doc), F.lit("\t["),
        F.col("df").cast("string"), F.lit("/"), F.col("n_docs").cast("string"), F.lit(" , "),
        n_text, F.lit("/"), len_text, F.lit(" , "), decimal8(F.col("tfidf")), F.lit("]"))


def write_tfidf_report(scores: DataFrame, path: str) -> None:
    """Write TF-IDF scores as report lines to a new folder.

    ``scores`` needs ``word, doc_id, df, n_docs, tfidf`` and the count texts ``n_text`` and
    ``doc_len_text`` (or numeric ``n`` and ``doc_len``, rendered in plain decimal).
    """
    if "n_text" not in scores.columns:
        scores = scores.withColumn("n_text", F.col("n").cast("string")).withColumn(
            "doc_len_text", F.col("doc_len").cast("string"))
    write_lines(scores.select(tfidf_report_line().alias("line")), path)


def tfidf_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``word@doc<TAB>[df/D , n/N , score]`` lines from term-count files; score to 8 decimals."""
    tc_lines = read_table(spark, data_dir, "term_count_lines")
    scores = records.term_count_scores(tc_lines)
    table = materialize(scores.select("word", "doc_id", "df", "n_docs", "n", "doc_len", "tf", "tfidf",
                                      tfidf_report_line().alias("line")), "tfidf_report")
    out = _out(spark, out_dir, "tfidf_report")
    write_lines(table, out)
    _write_rejects(rec.quarantine_term_count_records(tc_lines), out)
    return table


def text_folder_tfidf_report(spark: SparkSession, text_dir: str, out_dir: str | None = None) -> DataFrame:
    """TF-IDF report lines of a folder of plain text files, named by their paths below it.

    Folders below it are read too, and empty files count as documents. Names that start with ``_`` or ``.``
    are hidden files and left out.
    """
    # Small files are counted whole, larger ones in pieces of neighbouring lines.
    piece = F.when(F.col("_metadata.file_size") <= WHOLE_FILE_BYTES, F.lit(0)).otherwise(F.floor(F.monotonically_increasing_id() / BLOCK_LINES) + 1)
    lines = spark.read.text(text_dir, lineSep="\n", recursiveFileLookup=True).select(
        file_id(text_dir).alias("file_name"), piece.alias("block"), F.col("value").alias("line"))
    term_counts = tfidf.term_counts_by_block(lines)
    scores = tfidf.tf_idf(term_counts, tfidf.corpus_size(files_below(spark, text_dir)).scalar())
    line = tfidf_report_line("word", "file_name", F.col("n").cast("string"), F.col("doc_len").cast("string"))
    stored = materialize(scores.select("word", "file_name", "df", "n_docs", "n", "doc_len", "tf", "tfidf"), "text_folder_tfidf_report")
    table = stored.withColumn("line", line)
    write_lines(table, _out(spark, out_dir, "text_folder_tfidf_report"))
    return table


def term_count_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Term-count files ``word@doc<TAB>n/N`` built from the raw corpus."""
    table = materialize(corpus.term_count_records(spark, data_dir).withColumnRenamed("record", "line"),
                        "term_count_export")
    write_lines(table, _out(spark, out_dir, "term_count_export"))
    return table.withColumnRenamed("line", "record")


def _zip_mean_lines(means: DataFrame) -> DataFrame:
    return means.select("zip", "mean", key_value_line([F.col("zip")], java_double(F.col("mean"))).alias("line"))


def zip_mean_value_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``zip<TAB>mean`` lines, mean truncated toward zero; invalid lines set aside."""
    hl = records.house_lines(spark, data_dir)
    parsed = materialize(rec.parse_delimited(hl, rec.HOUSE_LAYOUT), "house_records")
    houses = rec.valid_records(parsed, rec.HOUSE_LAYOUT)
    table = materialize(_zip_mean_lines(groups.group_mean(houses, ["zip"], "value")), "zip_mean_value_report")
    out = _out(spark, out_dir, "zip_mean_value_report")
    write_lines(table, out)
    _write_rejects(rec.rejected_records(parsed), out)
    return table


def zip_mean_value_batched_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same report through stored per-batch (zip, total, n) states merged per zip.

    The states are stored as a table; the merge adds totals and counts and never averages means.
    """
    hl = records.house_lines(spark, data_dir)
    parsed = materialize(rec.parse_delimited(hl, rec.HOUSE_LAYOUT), "house_records")
    houses = rec.valid_records(parsed, rec.HOUSE_LAYOUT)
    stored = materialize(groups.mean_states(houses, ["file_name", "zip"], "value"), "zip_mean_states")
    merged = groups.merge_mean_states(stored, ["zip"])
    table = materialize(_zip_mean_lines(merged), "zip_mean_value_batched_report")
    out = _out(spark, out_dir, "zip_mean_value_batched_report")
    write_lines(table, out)
    _write_rejects(rec.rejected_records(parsed), out)
    return table


def _names_report(spark: SparkSession, data_dir: str, out_dir: str | None, name: str, by_first: bool) -> DataFrame:
    pl = records.people_lines(spark, data_dir)
    parsed = materialize(rec.parse_delimited(pl, rec.PEOPLE_LAYOUT), "people_records")
    people = rec.valid_records(parsed, rec.PEOPLE_LAYOUT)
    if by_first:
        grouped = groups.ordered_group_concat(people, ["zip", "age"], records.last_first(),
                                              ["first_name", "last_name"])
    else:
        grouped = groups.group_concat(people, ["zip", "age"], records.first_last())
    line = key_value_line([F.col("zip"), F.col("age")], F.col("names"), ["zip", "age"])
    table = materialize(grouped.select("zip", "age", "names", line.alias("line")), name)
    out = _out(spark, out_dir, name)
    write_lines(table, out, order_by=["zip", "age"])
    _write_rejects(rec.rejected_records(parsed), out)
    return table.orderBy("zip", "age")


def zip_age_names_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``{zip=[z] age=[a]}<TAB>names`` lines, names ``first last`` sorted; numeric (zip, age) order."""
    return _names_report(spark, data_dir, out_dir, "zip_age_names_report", by_first=False)


def zip_age_names_by_first_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``{zip=[z] age=[a]}<TAB>names`` lines, names ``last first`` ordered by first then last name."""
    return _names_report(spark, data_dir, out_dir, "zip_age_names_by_first_report", by_first=True)
