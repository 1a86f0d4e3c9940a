"""The corpus operators over a data folder. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import (byte_bpe, exact_dedup, near_vectors, packing, repeated_text, simhash, token_files, toxicity, url_rules,
                          vector_search, word_windows)
from wordloom.session import new_work_dir

#: Longest rule wins; a rule holds for subdomains and for all paths that begin with its own.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
END_ID = 1
TOXIC_FROM = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens, one row per piece of a document."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _vocabulary("word_bpe_49k.json"), END_ID)


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to packed files and report each document as read back from them."""
    path = new_work_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, _vocabulary("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of those with the same text stays."""
    return exact_dedup.equal_texts(_table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of 3-word shingles are linked by at most 3 bits."""
    return simhash.near_copies(_table(spark, data_dir, "documents"), shingle_words=3, radius=3)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the rule list allows or blocks each web page's address."""
    return url_rules.judge_addresses(_table(spark, data_dir, "pages"), URL_RULES)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids, chosen by checksum, is held out of training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).where("doc_id is not null").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without the 50-word passages of earlier documents."""
    kept = word_windows.drop_repeated_passages(_table(spark, data_dir, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without the 200-byte strings that occur more than once."""
    kept = repeated_text.drop_repeated_text(_table(spark, data_dir, "documents"), window=200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level ids and of the text decoded from them."""
    coded = byte_bpe.encode_documents(_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest other vectors of every hundredth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vector, how many near copies it has under its label and the group that they form."""
    return near_vectors.near_vectors(_table(spark, data_dir, "embeddings"), cosine=0.98)
