"""From raw documents to packed training sequences.

``run`` applies the stages one after the other to the ``documents`` table; each reads what the one before
kept, from a Parquet table. All but the last return the columns they were given. Null texts count as
empty ones. Rows without an id pass the toxicity filter like any other; the next stage leaves them
out, as no later stage could refer to them. Rows that share an id are judged one by one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import exact_dedup, packing, repeated_text, simhash, toxicity
from wordloom.sources.sinks import materialize

TOXIC_FROM = 0.7
SHINGLE_WORDS, MOST_BITS = 3, 3
REPEATED_BYTES = 200
SEQUENCE_TOKENS, END_ID = 4096, 1


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the ``labels`` table does not take for toxic."""
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, model, out_col="_toxicity").where(F.col("_toxicity") < TOXIC_FROM).select(*docs.columns)


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _one_each(docs: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """For each ``doc_id, key`` in ``chosen``, exactly one row of ``docs``, without the column ``key``.

    The join leaves the rows dealt and sorted as the removal of repeated ones needs them.
    """
    kept = chosen.select(F.col("doc_id").alias("_kept_id"), F.col(key).alias("_kept_key"))
    found = docs.join(kept, (docs["doc_id"] == kept["_kept_id"]) & (docs[key] == kept["_kept_key"]), "left_semi")
    return found.dropDuplicates(["doc_id", key]).drop(key)


def drop_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the smallest id."""
    kept = exact_dedup.equal_texts(docs).where("kept").withColumnRenamed("text_sha256", "_digest")
    return _one_each(docs.withColumn("_digest", exact_dedup.text_digest(F.col("text"))), kept, "_digest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Rows that share an id may belong to different groups, so the search knows each row by a hash of its id and text.
    """
    rows = docs.where("doc_id is not null").withColumn("_row", F.xxhash64("doc_id", _text()))
    groups = simhash.near_copies(rows, SHINGLE_WORDS, MOST_BITS, id_col="_row").select(
        F.col("doc_id").alias("_row"), F.col("component_id").alias("_group"))
    first = rows.select("doc_id", "_row").distinct().join(groups, "_row").groupBy("_group").agg(
        F.min(F.struct("doc_id", "_row")).alias("first")).select("first.*")
    return _one_each(rows, first, "_row")


def drop_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the long strings that occur more than once; ``n_chars`` follows the text."""
    kept = repeated_text.drop_repeated_text(docs, REPEATED_BYTES, as_text=True).select(
        F.col("doc_id").alias("_kept_id"), F.col("text_hash").alias("_kept_hash"), F.col("kept").alias("_kept_text"))
    others = docs.withColumn("_hash", F.xxhash64(_text())).drop("text").dropDuplicates(["doc_id", "_hash"])
    changed = {"text": F.col("_kept_text"), "n_chars": F.length("_kept_text").cast("long")}
    joined = others.join(kept, (others["doc_id"] == kept["_kept_id"]) & (others["_hash"] == kept["_kept_hash"]))
    return joined.select(*[changed[c].alias(c) if c in changed else others[c] for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in as few training sequences as possible, one row per piece."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, vocabulary, END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_equal),
    ("near copies", drop_near_copies),
    ("repeated text", drop_repeated_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
