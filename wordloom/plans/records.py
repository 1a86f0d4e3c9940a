"""Jobs over comma-separated house and person records and over term-count records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.numbers import parse_int32
from wordloom.operators import approx, groups, tfidf
from wordloom.operators import people as matching
from wordloom.session import new_work_dir
from wordloom.sources import records as rec
from wordloom.sources.sinks import materialize
from wordloom.sources.tables import read_table


def house_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "house_lines")


def people_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people_lines")


def read_house_records(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return rec.read_house_records(house_lines(spark, data_dir), strict)


def quarantine_house_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.quarantine_house_records(house_lines(spark, data_dir))


def read_people_records(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return rec.read_people_records(people_lines(spark, data_dir), strict)


def quarantine_people_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.quarantine_people_records(people_lines(spark, data_dir))


def zip_mean_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean house value per zip (zip as text), truncated toward zero."""
    return groups.group_mean(read_house_records(spark, data_dir), ["zip"], "value", truncate=True)


def zip_mean_value_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return groups.group_mean(read_house_records(spark, data_dir), ["zip"], "value", truncate=False).select(
        "zip", "n", "mean")


def zip_mean_states(spark: SparkSession, data_dir: str, states_dir: str | None = None) -> DataFrame:
    """Mergeable (total, n) states per load batch file and zip, stored as a table for later merges.

    The table is written to ``states_dir``, which must not exist yet.
    """
    path = states_dir or new_work_dir(spark, "zip_mean_states")
    groups.mean_states(read_house_records(spark, data_dir), ["file_name", "zip"], "value").select(
        "file_name", "zip", "total", "n").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def house_value_outliers(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """House records whose value lies far outside the usual range of their zip and so distorts its mean."""
    houses = materialize(read_house_records(spark, data_dir).select("file_name", "line_no", "house_id", "zip", "value"),
                         "house_values")
    return groups.outliers(houses, ["zip"], "value", k)


def first_last(first: str = "first_name", last: str = "last_name"):
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def last_first(first: str = "first_name", last: str = "last_name"):
    return F.concat(F.col(last), F.lit(" "), F.col(first))


def zip_age_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (zip, age): record count and sorted ``first last`` names."""
    people = read_people_records(spark, data_dir)
    return groups.group_concat(people, ["zip", "age"], first_last())


def zip_age_names_by_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (zip, age): ``last first`` names ordered by first name, then last name."""
    people = read_people_records(spark, data_dir)
    return groups.ordered_group_concat(people, ["zip", "age"], last_first(), ["first_name", "last_name"])


def zip_age_first_name_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (zip, age, first name): ``last first`` names ordered by last name."""
    people = read_people_records(spark, data_dir)
    out = groups.ordered_group_concat(people, ["zip", "age", "first_name"], last_first(), ["last_name"])
    return out.select("zip", "age", "first_name", "names")


def running_zip_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (zip, age): names of everyone in the zip up to and including that age."""
    per_group = zip_age_names(spark, data_dir)
    return groups.running_group_concat(per_group, ["zip"], ["age"]).select("zip", "age", "names")


def duplicate_people(spark: SparkSession, people: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Pairs of records in ``people`` that are probably one person; ``people`` with each person once goes to ``out_dir`` as parquet."""
    pairs = materialize(matching.duplicate_people(people), "duplicate_people")
    matching.each_person_once(people, pairs).write.mode("errorifexists").parquet(out_dir or new_work_dir(spark, "people_once"))
    return pairs


def zip_housing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Houses and people side by side per zip number.

    Both sides are aggregated to one row per zip before the full outer join, so the join
    only sees the zip pool, whatever the number of records.
    """
    houses = read_house_records(spark, data_dir).select(parse_int32(F.col("zip")).alias("zip"), "value")
    house_side = groups.mean_states(houses.where(F.col("zip").isNotNull()), ["zip"], "value").select(
        "zip", F.col("n").alias("n_houses"), groups.exact_mean(F.col("total"), F.col("n")).alias("mean_value"))
    people = read_people_records(spark, data_dir)
    people_side = groups.mean_states(people, ["zip"], "age").select(
        "zip", F.col("n").alias("n_people"), groups.exact_mean(F.col("total"), F.col("n")).alias("mean_age"))
    joined = house_side.join(people_side, "zip", "full_outer")
    return joined.select(
        "zip",
        F.coalesce("n_houses", F.lit(0)).cast("long").alias("n_houses"), "mean_value",
        F.coalesce("n_people", F.lit(0)).cast("long").alias("n_people"), "mean_age",
    )


# ----------------------------------------------------------------------------------------
# Term-count records
# ----------------------------------------------------------------------------------------

def term_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "term_count_lines")


def read_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.read_term_counts(term_count_lines(spark, data_dir))


def quarantine_term_count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.quarantine_term_count_records(term_count_lines(spark, data_dir))


def term_count_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose records disagree on their length or whose lengths differ from their counts."""
    tc = read_term_counts(spark, data_dir)
    per_doc = tc.groupBy("doc_id").agg(
        F.count("*").alias("n_records"), F.sum("n").cast("long").alias("sum_n"),
        F.min("doc_len").alias("min_doc_len"), F.max("doc_len").alias("max_doc_len"))
    return per_doc.where((F.col("min_doc_len") != F.col("max_doc_len")) | (F.col("max_doc_len") != F.col("sum_n")))


def term_count_scores(term_count_lines_df: DataFrame) -> DataFrame:
    """TF-IDF of parsed term-count records, tf from each record's own n/N.

    D is the number of documents with a valid record, taken as a scalar subquery.
    """
    tc = rec.term_count_records(term_count_lines_df)
    n_docs = tc.agg(F.count_distinct("doc_id")).scalar()
    per_word = tc.groupBy("word").agg(F.count("*").alias("df"))
    tf = F.col("n") / F.col("doc_len")
    return (
        tc.join(per_word, "word")
        .withColumn("n_docs", n_docs.cast("long"))
        .select("word", "doc_id", "df", "n_docs", "n", "doc_len", "n_text", "doc_len_text",
                tf.alias("tf"), tfidf.score(tf, F.col("df"), F.col("n_docs")).alias("tfidf"))
    )


def merge_zip_mean_states(spark: SparkSession, data_dir: str, states_dir: str | None = None) -> DataFrame:
    """Mean per zip computed only from stored per-batch-file (total, n) states.

    Reads the table in ``states_dir``, or stores one from the house lines first.
    """
    stored = spark.read.parquet(states_dir) if states_dir else zip_mean_states(spark, data_dir)
    return groups.merge_mean_states(stored, ["zip"])


def approx_zip_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate median and 90th percentile of house values per zip."""
    return approx.group_quantiles(read_house_records(spark, data_dir), ["zip"], "value", {"p50": 0.5, "p90": 0.9})
