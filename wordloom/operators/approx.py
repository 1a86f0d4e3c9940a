"""Approximate summaries: distinct counts, heavy hitters, count-min estimates, quantiles and
near-duplicate detection.

Each summary is built with partial aggregation inside tasks and merged after the shuffle,
so memory per task is bounded by the summary's size, not by the data.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, lg_config_k: int = 18) -> DataFrame:
    """``est``: HyperLogLog estimate of the distinct values of ``col`` (about 0.2% error).

    Register maxima merge independently of order, so the estimate is the same for any
    partitioning and repeated values never change it.
    """
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_config_k)).cast("double").alias("est"))


# ---------------------------------------------------------------------------------------
# Heavy hitters: mergeable Misra-Gries summaries
# ---------------------------------------------------------------------------------------

def _misra_gries(key: str, capacity: int):
    """Per-partition summary of at most ``capacity`` counters, never above the true counts.

    Each Arrow batch is counted exactly and added to the summary; whenever more than
    ``capacity`` counters exist, the (capacity+1)-th largest value is subtracted from all of
    them and non-positive counters are dropped. Every such step removes at least
    ``(capacity + 1) * cut`` from the total, so the undercount of any key stays below
    ``W / (capacity + 1)``.
    """
    def run(batches):
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            summary = summary.add(pdf[key].value_counts(), fill_value=0)
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({key: summary.index.astype(object), "c": summary.values.astype("int64")})
    return run


def frequent_items(df: DataFrame, key: str, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """``key, est_n`` for every key making up at least ``support`` of all rows.

    Guarantees: every key with count >= support * W is reported, none below
    (support - error) * W, and ``n - error * W <= est_n <= n``. Partition summaries hold at
    most ``ceil(1 / error)`` counters; they are added per key across partitions and reduced
    once more with the same rule, which keeps the bound for the merged summary.
    """
    capacity = math.ceil(1.0 / error)
    schema = f"{key} string, c long"
    partial = df.select(key).where(F.col(key).isNotNull()).mapInPandas(_misra_gries(key, capacity), schema)
    merged = partial.groupBy(key).agg(F.sum("c").alias("c"))
    top = merged.orderBy(F.col("c").desc()).limit(capacity + 1)
    cut = top.agg(F.when(F.count("*") > capacity, F.min("c")).otherwise(F.lit(0))).scalar()
    total = df.agg(F.count(key)).scalar()
    est = F.col("c") - cut
    return merged.select(key, est.alias("est_n")).where(F.col("est_n") >= (support - error) * total)


# ---------------------------------------------------------------------------------------
# Count-min sketch built as a DataFrame
# ---------------------------------------------------------------------------------------

def _cells(key: Column, depth: int, width: int) -> Column:
    return F.explode(F.array(*[
        F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64(F.lit(i), key), F.lit(width)).alias("bucket"))
        for i in range(depth)]))


def count_min_estimates(df: DataFrame, key: str, epsilon: float = 0.0001, delta: float = 0.001) -> DataFrame:
    """``key, est_n`` for every distinct key, from a count-min sketch of fixed size.

    The sketch has ``depth = ceil(ln(1 / delta))`` rows of ``width = ceil(e / epsilon)``
    counters, one independent hash per row. Counters are summed with a map-side combine
    (each task holds at most depth * width groups); the finished sketch has a fixed number
    of rows whatever the data size, so it is broadcast to look up every distinct key. An
    estimate never undercounts and exceeds the true count by more than ``epsilon * W``
    with probability at most ``delta``.
    """
    depth = max(1, math.ceil(math.log(1.0 / delta)))
    width = math.ceil(math.e / epsilon)
    keys = df.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull())
    sketch = keys.select(_cells(F.col("_k"), depth, width).alias("cell")).select("cell.*").groupBy(
        "row", "bucket").agg(F.count("*").alias("c"))
    distinct_keys = keys.distinct()
    probes = distinct_keys.select("_k", _cells(F.col("_k"), depth, width).alias("cell")).select("_k", "cell.*")
    return probes.join(F.broadcast(sketch), ["row", "bucket"], "left").groupBy("_k").agg(
        F.min(F.coalesce("c", F.lit(0))).alias("est_n")).withColumnRenamed("_k", key)


def group_quantiles(df: DataFrame, keys: list[str], value: str, probabilities: dict[str, float],
                    accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quantiles per group, rank error about 1/accuracy."""
    names = list(probabilities)
    q = F.percentile_approx(F.col(value), [probabilities[n] for n in names], accuracy)
    out = df.groupBy(*keys).agg(F.count(value).alias("n"), q.alias("_q"))
    return out.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


# ---------------------------------------------------------------------------------------
# MinHash LSH for near-duplicate sets
# ---------------------------------------------------------------------------------------

def similar_sets(members: DataFrame, set_col: str, item_col: str, min_jaccard: float = 0.8,
                 bands: int = 16, rows: int = 8) -> DataFrame:
    """Pairs of sets with Jaccard similarity >= ``min_jaccard``, found by MinHash LSH.

    Each set gets ``bands * rows`` min-hashes, computed as plain ``min`` aggregates of
    seeded xxhash64 values. Sets whose min-hashes agree on all rows of some band become
    candidates; a pair with similarity J is a candidate with probability
    ``1 - (1 - J^rows)^bands`` (above 0.999 for J >= 0.9 with the defaults). Candidates get
    their exact Jaccard from a join of their members, expanding the smaller set only.

    Output ``set_a, set_b, jaccard`` with ``set_a < set_b``.
    """
    n_hashes = bands * rows
    items = members.select(F.col(set_col).alias("s"), F.col(item_col).alias("i")).where(
        F.col("i").isNotNull()).distinct()
    signatures = items.groupBy("s").agg(
        F.count("*").alias("size"),
        *[F.min(F.xxhash64(F.lit(h), F.col("i"))).alias(f"h{h}") for h in range(n_hashes)])
    band_keys = signatures.select("s", "size", F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*[F.col(f"h{b * rows + r}") for r in range(rows)]).alias("key"))
        for b in range(bands)])).alias("bk")).select("s", "size", "bk.*")
    a = band_keys.select(F.col("s").alias("set_a"), F.col("size").alias("size_a"), "band", "key")
    b = band_keys.select(F.col("s").alias("set_b"), F.col("size").alias("size_b"), "band", "key")
    candidates = a.join(b, ["band", "key"]).where(F.col("set_a") < F.col("set_b")).select(
        "set_a", "set_b", "size_a", "size_b").distinct()
    small_a = F.col("size_a") <= F.col("size_b")
    probe = candidates.select(
        "set_a", "set_b", "size_a", "size_b",
        F.when(small_a, F.col("set_a")).otherwise(F.col("set_b")).alias("probe"),
        F.when(small_a, F.col("set_b")).otherwise(F.col("set_a")).alias("other"))
    expanded = probe.join(items.withColumnRenamed("s", "probe"), "probe")
    shared = expanded.join(items.select(F.col("s").alias("other"), "i"), ["other", "i"]).groupBy(
        "set_a", "set_b", "size_a", "size_b").agg(F.count("*").alias("inter"))
    jaccard = F.col("inter") / (F.col("size_a") + F.col("size_b") - F.col("inter"))
    return shared.select("set_a", "set_b", jaccard.alias("jaccard")).where(F.col("jaccard") >= min_jaccard)
