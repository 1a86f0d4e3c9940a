"""Counting operators: words, bigrams, per-line bags, mergeable counts and ordered results.

Every count is a ``groupBy().count()`` or ``sum()``, so Spark aggregates partially inside
each task before the shuffle (the map-side combine) and only distinct keys cross the
network.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.text import plain_tokens
from wordloom.operators.tokens import bigrams, words
from wordloom.session import cut_lineage


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of each plain token: ``word, n``."""
    return words(lines, line_col=line_col).groupBy("word").agg(F.count("*").alias("n"))


def line_term_counts(lines: DataFrame, ids: Sequence[str] = ("line_id",), line_col: str = "line") -> DataFrame:
    """Bag of words of each line: ``*ids, word, n``.

    Each row of ``lines`` is one line and is counted by itself: its tokens are sorted, and a word's count is the distance to the next word.
    """
    # Exploding an array of one element keeps Spark from sorting a line's tokens again wherever they are used.
    tokens = lines.select(*ids, F.explode(F.array(F.array_sort(plain_tokens(F.col(line_col))))).alias("_t")).where(F.size("_t") > 0)
    first = F.filter(F.sequence(F.lit(0), F.size("_t") - 1), lambda i: (i == 0) | (F.get("_t", i) != F.get("_t", i - 1)))
    spans = F.arrays_zip(first.alias("at"), F.slice(F.concat(first, F.array(F.size("_t"))), 2, F.size("_t")).alias("end"))
    return tokens.select(*ids, "_t", F.inline(spans).alias("_at", "_end")).select(
        *ids, F.get("_t", F.col("_at")).alias("word"), (F.col("_end") - F.col("_at")).cast("long").alias("n"))


def merge_counts(tables: Iterable[DataFrame] | DataFrame, keys: Sequence[str], value: str = "n") -> DataFrame:
    """Add up count tables computed separately; a key absent from a table counts 0."""
    if isinstance(tables, DataFrame):
        union = tables
    else:
        tables = list(tables)
        union = tables[0]
        for t in tables[1:]:
            union = union.unionByName(t)
    return union.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))


def bigram_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Counts of ordered adjacent token pairs: ``word, next_word, n``."""
    pairs = bigrams(lines, ids=(), line_col=line_col)
    return pairs.groupBy("word", "next_word").agg(F.count("*").alias("n"))


def share_of_group(counts: DataFrame, group: Sequence[str], value: str = "n", out: str = "rel_freq") -> DataFrame:
    """``value`` divided by its group's total, which is summed apart and joined back.

    Spark can split or broadcast the join where one group holds a large part of the rows; a
    window would bring each group to one task.
    """
    totals = counts.groupBy(*group).agg(F.sum(value).alias("_total"))
    return counts.join(totals, [*group]).select(*counts.columns, (F.col(value) / F.col("_total")).alias(out))


def bigram_relative_frequency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """P(next_word | word) from adjacent pairs: ``word, next_word, n, rel_freq``."""
    return share_of_group(bigram_count(lines, line_col), ["word"])


def bigram_pmi(lines: DataFrame, min_count: int = 5, line_col: str = "line") -> DataFrame:
    """Pointwise mutual information of adjacent pairs seen at least ``min_count`` times.

    ``pmi = ln(n(a, b) * W * W / (B * c(a) * c(b)))`` with W tokens and B bigrams. W and B
    are scalar subqueries; word counts are joined to the (filtered) pairs twice.
    """
    wc = word_count(lines, line_col)
    bc = bigram_count(lines, line_col)
    total_words = wc.agg(F.sum("n").cast("double")).scalar()
    total_bigrams = bc.agg(F.sum("n").cast("double")).scalar()
    frequent = bc.where(F.col("n") >= min_count)
    left = wc.select(F.col("word"), F.col("n").alias("c_a"))
    right = wc.select(F.col("word").alias("next_word"), F.col("n").alias("c_b"))
    joined = frequent.join(left, "word").join(right, "next_word")
    pmi = F.log(
        (F.col("n").cast("double") / total_bigrams) * (total_words / F.col("c_a")) * (total_words / F.col("c_b"))
    )
    return joined.select("word", "next_word", "n", pmi.alias("pmi"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    A ``row_number() <= k`` filter lets Spark keep only the top ``k`` per group inside each
    task before the shuffle, so a huge group never reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total ascending order on a composite key (strings by UTF-8 bytes, numbers by value)."""
    return df.orderBy(*keys)


def with_global_rank(sorted_df: DataFrame, rank_col: str = "rank") -> DataFrame:
    """Number the rows of a totally ordered, checkpointed DataFrame 1, 2, ... in order.

    Each partition of a range-partitioned result holds a contiguous key range, so a row's
    rank is the number of rows in earlier partitions plus its index within its own
    partition. The per-partition counts form a table with one row per partition, so their
    running sum is cheap; nothing is funnelled through a single task.
    """
    low_bits = (1 << 33) - 1
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id().bitwiseAND(F.lit(low_bits)))
    sizes = tagged.groupBy("_pid").agg(F.count("*").alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    ranked = tagged.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_idx") + 1).cast("long")).drop(
        "_pid", "_idx", "_offset")


def sorted_word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Word counts in ascending byte order of the word with their 1-based position.

    The sorted counts are checkpointed so that the rank computation and the final ordered
    read see the same partitions.
    """
    ordered = cut_lineage(word_count(lines, line_col).orderBy("word"))
    return with_global_rank(ordered).select("rank", "word", "n").orderBy("word")

