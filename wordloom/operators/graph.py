"""Iterative graph computations over edge tables: PageRank and connected components.

Both iterate joins and aggregations over DataFrames. Every iteration's result is
written as a table under the shared checkpoint folder, which keeps plans short and lets a lost
executor recompute at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import keep_partitioned
from wordloom.sources.sinks import materialize


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_iter: int = 300, check_every: int = 5) -> DataFrame:
    """Stationary PageRank vector with uniform teleport and dangling mass spread uniformly.

    ``nodes``: ``node``; ``edges``: ``src, dst, weight`` with positive weights. Transition
    probabilities are weights normalised per source. Each step's table carries every node's
    rank and whether it has out-edges, so the dangling mass is a plain sum over the stored
    table. Iterates until the L1 change of one step, measured every ``check_every`` steps,
    is below ``tol`` and raises if ``max_iter`` steps do not get there. Output ``node, rank`` summing to 1.
    """
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    # The edge table is the large input of every step: it stays partitioned by source, so each step only
    # moves the (small) rank table to the edges, never the edges.
    probs = keep_partitioned(materialize(edges.join(out_weight, "src").select(
        "src", "dst", (F.col("weight") / F.col("_out")).alias("p")), "pagerank_edges"), "src")
    has_out = out_weight.select(F.col("src").alias("node"), F.lit(True).alias("_src"))
    info = materialize(nodes.select("node").distinct().join(has_out, "node", "left").select(
        "node", F.coalesce("_src", F.lit(False)).alias("has_out")), "pagerank_nodes")
    m = info.count()
    if m == 0:
        return info.select("node", F.lit(0.0).alias("rank"))
    ranks = materialize(info.withColumn("rank", F.lit(1.0 / m)), "pagerank_ranks")
    for step in range(max_iter):
        dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        inflow = probs.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("_in"))
        stepped = ranks.withColumnRenamed("rank", "_old").join(
            inflow.withColumnRenamed("dst", "node"), "node", "left").select(
            "node", "has_out", "_old",
            (F.lit((1 - damping) / m) + damping * (F.coalesce("_in", F.lit(0.0)) + dangling / m)).alias("rank"),
        )
        ranks = materialize(stepped, "pagerank_ranks")
        if step % check_every == check_every - 1:
            change = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
            if change < tol:
                probs.unpersist()
                return ranks.select("node", "rank")
        ranks = ranks.drop("_old")
    probs.unpersist()
    raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} steps")


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node of an undirected graph with the least node of its component.

    ``edges``: ``a, b`` (each undirected edge once or twice). Two steps alternate until the edges
    stop changing: every node links its greater neighbours to the least node it knows, then its
    smaller ones. Each step keeps the components and at last leaves one star per component, centred
    on its least node; long chains shrink by a factor in every round. Raises when ``max_rounds``
    is reached first. Output ``node, component``.
    """
    nodes = materialize(edges.select(F.col("a").alias("node")).unionByName(
        edges.select(F.col("b").alias("node"))).distinct(), "component_nodes")
    # Held as (greater, smaller).
    links = materialize(edges.where("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "component_links")
    before = None
    for _ in range(max_rounds):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("_least")).select("u", F.least("u", "_least").alias("_least"))
        links = materialize(both.where("v > u").join(least, "u").select(
            F.col("v").alias("u"), F.col("_least").alias("v")).distinct(), "component_links")
        least = links.groupBy("u").agg(F.min("v").alias("_least"))
        joined = links.join(least, "u")
        links = materialize(joined.where("v != _least").select(F.col("v").alias("u"), F.col("_least").alias("v"))
                            .unionByName(least.select("u", F.col("_least").alias("v"))).distinct(), "component_links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return nodes.join(links.withColumnRenamed("u", "node"), "node", "left").select(
                "node", F.coalesce("v", "node").alias("component"))
        before = state
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
