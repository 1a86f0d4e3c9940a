"""Grouped means and grouped name lists over typed records.

Means are carried as (total, count) states: partial aggregation inside each task, a shuffle
of one state per key and task, and a final merge. Truncating means divide the 64-bit total
by the count toward zero (``div``) and then widen to double, the established format of
these reports: 100 and 201 give 150.0; -3 and -4 give -3.0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.sources.sinks import materialize


def truncated_mean(total: Column, n: Column) -> Column:
    """``total`` divided by ``n`` toward zero, as a double; null when ``n`` is 0."""
    return F.when(n != 0, F.call_function("div", total.cast("long"), n.cast("long")).cast("double"))


def exact_mean(total: Column, n: Column) -> Column:
    """``total / n`` as a correctly rounded double; null when ``n`` is 0."""
    return F.when(n != 0, total.cast("double") / n.cast("double"))


def mean_states(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Storable, mergeable summary ``keys, total, n`` (64-bit sum and count)."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("long")).alias("total"), F.count(value).alias("n"))


def merge_mean_states(states: DataFrame, keys: Sequence[str], truncate: bool = True) -> DataFrame:
    """``keys, n, total, mean`` from stored states; equals :func:`group_mean` on all rows."""
    merged = states.groupBy(*keys).agg(F.sum("total").cast("long").alias("total"), F.sum("n").cast("long").alias("n"))
    mean = truncated_mean(F.col("total"), F.col("n")) if truncate else exact_mean(F.col("total"), F.col("n"))
    return merged.select(*keys, "n", "total", mean.alias("mean"))


def group_mean(df: DataFrame, keys: Sequence[str], value: str, truncate: bool = True) -> DataFrame:
    """Mean of ``value`` per key: ``keys, n, total, mean``, truncated toward zero by default."""
    return merge_mean_states(mean_states(df, keys, value), keys, truncate)


def group_quantiles(df: DataFrame, keys: Sequence[str], value: str, shares: Sequence[float]) -> DataFrame:
    """Exact quantiles of a 32-bit integer per key: ``keys, n, q0, q1, ...``, one column per share.

    A quantile lies at position ``share * (n - 1)`` of the sorted values, between two values if need be.
    Values are first counted by their upper 16 bits, then by value only where a quantile falls, so that no
    task sorts a whole group: a window covers at most 65,536 counts, however large the group.
    """
    def below(*group, order):
        past = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_c").over(past), F.lit(0))

    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"), F.shiftright(value, 16).alias("_high"))
    per_value = materialize(rows.groupBy(*keys, "_high", "_v").agg(F.count("*").alias("_c")), "value_counts")
    ranges = per_value.groupBy(*keys, "_high").agg(F.sum("_c").alias("_c"))
    sizes = ranges.groupBy(*keys).agg(F.sum("_c").alias("n"))
    spots = [F.lit(float(s)) * (F.col("n") - 1) for s in shares]
    wanted = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), end(p).cast("long").alias("at"))
                                 for i, p in enumerate(spots) for end in (F.floor, F.ceil)]))
    # The position of each wanted value within its range of values.
    within = (ranges.withColumn("_below", below(*keys, order="_high")).join(sizes, [*keys])
              .select(*keys, "_high", "_below", "_c", "n", wanted.alias("_w"))
              .where("_w.at >= _below AND _w.at < _below + _c")
              .select(*keys, "_high", "n", "_w.i", (F.col("_w.at") - F.col("_below")).alias("_at")).distinct())
    placed = (per_value.join(within.select(*keys, "_high").distinct(), [*keys, "_high"], "left_semi")
              .withColumn("_below", below(*keys, "_high", order="_v")))
    found = placed.join(within, [*keys, "_high"]).where("_at >= _below AND _at < _below + _c")
    ends = found.groupBy(*keys, "n").agg(*[
        f(F.when(F.col("i") == i, F.col("_v").cast("double"))).alias(f"_{name}{i}")
        for i in range(len(shares)) for name, f in (("low", F.min), ("high", F.max))])
    return ends.select(*keys, "n", *[
        (F.col(f"_low{i}") + (p - F.floor(p)) * (F.col(f"_high{i}") - F.col(f"_low{i}"))).alias(f"q{i}")
        for i, p in enumerate(spots)])


def outliers(df: DataFrame, keys: Sequence[str], value: str, k: float = 3.0) -> DataFrame:
    """Rows whose value lies more than ``k`` interquartile ranges outside the quartiles of their key.

    Adds ``n``, ``q1`` and ``q3`` of the key.
    """
    limits = group_quantiles(df, keys, value, (0.25, 0.75)).withColumnsRenamed({"q1": "q3", "q0": "q1"})
    margin = k * (F.col("q3") - F.col("q1"))
    outside = (F.col(value) < F.col("q1") - margin) | (F.col(value) > F.col("q3") + margin)
    return df.join(limits, [*keys]).where(outside).select(*df.columns, "n", "q1", "q3")


def group_concat(df: DataFrame, keys: Sequence[str], text: Column, sep: str = " ") -> DataFrame:
    """``keys, n, names``: each group's ``text`` values sorted by UTF-8 bytes and joined; duplicates are kept.

    Equal texts are counted first, so a group gathers one entry per distinct text. Its list is one value by
    definition and must fit into an executor's memory and into the 2 GB that Spark allows a value.
    """
    return ordered_group_concat(df, keys, text, (), sep)


def ordered_group_concat(df: DataFrame, keys: Sequence[str], text: Column, order_by: Sequence[str],
                         sep: str = " ") -> DataFrame:
    """``keys, n, names`` like :func:`group_concat`, but ordered by ``order_by`` (bytes) before the text."""
    entry = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)], text.alias("_text"))
    counted = df.select(*keys, entry.alias("_entry")).groupBy(*keys, "_entry").agg(F.count("*").alias("_copies"))
    repeated = F.transform(F.array_sort(F.collect_list(F.struct("_entry", "_copies"))), lambda e: F.concat(
        e["_entry"]["_text"], F.repeat(F.concat(F.lit(sep), e["_entry"]["_text"]), (e["_copies"] - 1).cast("int"))))
    return counted.groupBy(*keys).agg(F.sum("_copies").alias("n"), F.array_join(repeated, sep).alias("names"))


def running_group_concat(groups: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
                         names: str = "names", sep: str = " ", max_bytes: int = 1 << 30) -> DataFrame:
    """Cumulative lists: each group's ``names`` after those of all earlier groups of its partition.

    ``partition_by`` is required so that the window never spans the whole table. A list is one value, and the last of a
    partition holds all its names: one of more than ``max_bytes`` stops the job with an error that names the partition.
    """
    if not partition_by:
        raise ValueError("running_group_concat needs partition columns")
    w = Window.partitionBy(*partition_by).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.sum(F.octet_length(names) + len(sep.encode())).over(w)
    where = F.concat_ws(", ", *[F.concat(F.lit(f"{c} = "), F.col(c).cast("string")) for c in partition_by])
    too_long = F.raise_error(F.concat(F.lit(f"running list of more than {max_bytes} bytes at "), where))
    # Checked before the lists are put together.
    checked = groups.withColumn("_size", size).withColumn(names, F.when(F.col("_size") <= max_bytes, F.col(names)).otherwise(too_long))
    return checked.withColumn(names, F.array_join(F.collect_list(names).over(w), sep)).drop("_size")
