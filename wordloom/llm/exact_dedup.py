"""Equal texts: frequent ones are settled by a broadcast, all others by an ordinary shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.common import documents
from wordloom.sources.sinks import materialize

#: A digest held by more than this share of all rows is surely found; 1 / share counters are kept.
FREQUENT_SHARE = 0.001


def text_digest(text: Column) -> Column:
    """What equal texts have in common: SHA-256 after each run of white space became one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t-\\r]+", " "), 256)


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document, which one of its group of equal texts stays.

    Texts are equal when they are identical after each run of white space (space, tab to carriage
    return) becomes one space; null counts as empty. The smallest id stays. Rows that share this
    smallest id are all marked as kept. Output: ``doc_id, keep_id, group_size, kept, text_sha256``.

    A Misra-Gries summary (``freqItems``) names the digests that may be frequent. Their exact counts
    are joined by broadcast, at most ``1 / FREQUENT_SHARE`` rows whatever the corpus, so the rows of
    a text with a million copies never meet in one task. The other digests are counted by a shuffle.
    """
    rows = materialize(documents(docs, id_col, text_col).select("doc_id", text_digest(F.col("text")).alias("text_sha256")),
                       "text_digests")
    group = (F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    suspects = rows.freqItems(["text_sha256"], FREQUENT_SHARE).select(
        F.explode("text_sha256_freqItems").alias("text_sha256"))
    frequent = materialize(rows.join(F.broadcast(suspects), "text_sha256", "left_semi")
                           .groupBy("text_sha256").agg(*group).where("group_size > 1"), "frequent_texts")
    settled = rows.join(F.broadcast(frequent), "text_sha256")
    others = rows.join(F.broadcast(frequent), "text_sha256", "left_anti")
    counted = others.join(others.groupBy("text_sha256").agg(*group), "text_sha256")
    return settled.unionByName(counted).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
