"""Word co-occurrence within a window of slots: counts, marginals, stripes and frequencies.

The pair generator emits at most ``neighbors`` rows per slot from the line's
own slot array; pairs are aggregated (with a map-side combine) before anything else, so
later steps only see distinct (word, neighbour) keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.counts import share_of_group, top_k_per_group
from wordloom.operators.tokens import context_sizes, slot_pairs


def cooccurrence_count(lines: DataFrame, neighbors: int = 2, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Sparse co-occurrence matrix ``*keep, word, neighbor, n``; empty neighbours are kept.

    Two words see each other equally often, so each two are counted once and turned round afterwards.
    """
    pairs = slot_pairs(lines, neighbors, ids=keep, line_col=line_col).groupBy(*keep, "least", "greatest").agg(F.count("*").alias("n"))
    same = F.col("least") == F.col("greatest")
    sides = F.array(F.struct(F.col("greatest").alias("word"), F.col("least").alias("neighbor"), F.when(same, 2 * F.col("n")).otherwise(F.col("n")).alias("n")),
                    F.when(~same & (F.col("least") != ""), F.struct(F.col("least").alias("word"), F.col("greatest").alias("neighbor"), "n")))
    return pairs.select(*keep, F.explode(sides).alias("_side")).where("_side is not null").select(*keep, "_side.*")


def context_totals(lines: DataFrame, neighbors: int = 2, line_col: str = "line") -> DataFrame:
    """Neighbour slots seen around each word: ``word, total``.

    Computed from slot counts per occurrence, which equals summing a word's row of the
    co-occurrence matrix without generating the pairs.
    """
    return context_sizes(lines, neighbors, line_col).groupBy("word").agg(F.sum("slots").cast("long").alias("total"))


def context_totals_from_counts(cooc: DataFrame) -> DataFrame:
    """Marginal of an existing co-occurrence table: ``word, total``."""
    return cooc.groupBy("word").agg(F.sum("n").cast("long").alias("total"))


def relative_frequency(lines: DataFrame, neighbors: int = 2, line_col: str = "line") -> DataFrame:
    """``word, neighbor, rel_freq`` = pair count over the word's marginal."""
    cooc = cooccurrence_count(lines, neighbors, line_col)
    return share_of_group(cooc, ["word"]).select("word", "neighbor", "rel_freq")


def build_stripes(df: DataFrame, key: str, item: str, weight: str | None = None, out: str = "stripe") -> DataFrame:
    """One item-to-count map per key, by unit or weighted increments.

    Counts are summed per (key, item) first, so each map entry is built from one row.
    """
    amount = F.sum(weight).cast("long") if weight else F.count("*")
    pair_counts = df.groupBy(key, item).agg(amount.alias("_n"))
    return pair_counts.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(item), F.col("_n")))).alias(out))


def explode_stripes(stripes: DataFrame, key: str = "word", stripe: str = "stripe",
                    item: str = "neighbor", value: str = "n") -> DataFrame:
    return stripes.select(key, F.explode(stripe).alias(item, value))


def merge_stripes(stripes: DataFrame, key: str = "word", stripe: str = "stripe", item: str = "neighbor") -> DataFrame:
    """Element-wise sum of the maps of each key; an absent item counts 0."""
    exploded = explode_stripes(stripes, key, stripe, item, "_w")
    return build_stripes(exploded, key, item, weight="_w", out=stripe)


def cooccurrence_stripes(lines: DataFrame, neighbors: int = 2, line_col: str = "line") -> DataFrame:
    """Co-occurrence as one neighbour-to-count map per word: ``word, stripe``."""
    cooc = cooccurrence_count(lines, neighbors, line_col)
    return cooc.groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("neighbor", "n"))).alias("stripe"))


def relative_frequency_stripes(lines: DataFrame, neighbors: int = 2, line_col: str = "line") -> DataFrame:
    """``word, total, freqs``: the word's marginal and a neighbour-to-share map."""
    cooc = cooccurrence_count(lines, neighbors, line_col)
    return cooc.groupBy("word").agg(
        F.sum("n").cast("long").alias("total"),
        F.collect_list(F.struct("neighbor", "n")).alias("_entries"),
    ).select(
        "word", "total",
        F.map_from_entries(F.transform(
            "_entries", lambda e: F.struct(e["neighbor"], e["n"] / F.col("total")))).alias("freqs"),
    )


def top_neighbors(lines: DataFrame, k: int = 5, neighbors: int = 2, line_col: str = "line") -> DataFrame:
    """Each word's ``k`` most frequent neighbours: ``word, rank, neighbor, n, rel_freq``."""
    cooc = cooccurrence_count(lines, neighbors, line_col)
    # Within a word, shares are in the order of counts, so only the best pairs need the word's total.
    top = top_k_per_group(cooc, ["word"], [F.col("n").desc(), F.col("neighbor").asc()], k)
    return top.join(context_totals_from_counts(cooc), "word").select(
        "word", F.col("rank").cast("int"), "neighbor", "n", (F.col("n") / F.col("total")).alias("rel_freq"))

