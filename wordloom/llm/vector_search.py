"""Approximate nearest neighbours: learned partitions hold the rows, a classifier routes the queries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.common import share_package
from wordloom.llm.partition_model import PartitionModel, fit_partitions, neighbour_graph
from wordloom.sources.sinks import materialize

#: Vectors that the partitions are learned from, about (twice as many at most), and rows that one partition is meant to hold.
SAMPLE_ROWS = 8_000
PARTITION_ROWS = 3_000
#: Partitions that smaller tables are split into, and the sampled vectors that it takes to learn one.
FEW_PARTITIONS, LEARNED_FROM = 8, 30
#: A task compares a block of rows with a block of queries.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 2_000


def partitions_for(rows: int) -> int:
    """How many partitions a table gets: by its size, but no more than the sample can teach and one if there are hardly any rows."""
    learnable = min(rows, SAMPLE_ROWS) // LEARNED_FROM
    return min(max(rows // PARTITION_ROWS, FEW_PARTITIONS), learnable) if learnable >= FEW_PARTITIONS else 1


def usable_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int | None = None) -> DataFrame:
    """``vec_id, vector``: rows with an id and a vector of ``size`` finite numbers that are not all 0.

    Without ``size``, vectors of the commonest length stay (the greater one if tied).
    """
    vectors = share_package(df).select(F.col(id_col).cast("long").alias("vec_id"),
                                       F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    if size is None:
        common = kept.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
        size = common["n"] if common else 0
    return kept.where(F.size("vector") == size)


def probes_for(model: PartitionModel, sample: np.ndarray, recall: float, k: int) -> int:
    """How many partitions a query must visit to find this share of its neighbours, tried on the sample."""
    order = np.argsort(-model.probabilities(sample), axis=1)
    visit = np.argsort(order, axis=1)
    near = neighbour_graph(sample - sample.mean(axis=0), min(k, len(sample) - 1))
    needed = np.sort(visit[np.arange(len(sample))[:, None], order[near, 0]].ravel())
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) + 1


def nearest(rows: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows found for each query, by Euclidean distance in double precision.

    ``queries`` are rows like ``rows``; a row with the query's own id is no candidate, and queries of another length than
    most rows have no neighbours. Output: ``query_id,
    rank`` (from 1), ``vec_id, score``, nearest first and ties by smaller id. Repeated vectors are ties;
    a query with fewer candidates gets them all.

    The partitions are learned from about ``SAMPLE_ROWS`` vectors, drawn by a hash of their ids. Every
    row is indexed in its most probable partition, and a query visits as many partitions as it took on
    the sample to reach ``recall``, and more if these hold too few rows. Large partitions are cut into blocks.
    """
    table = materialize(usable_vectors(rows, id_col, vector_col), "vectors")
    count = table.count()
    parts = partitions_for(count)
    model, probes = None, 1
    if parts > 1:
        drawn = F.pmod(F.xxhash64("vec_id"), F.lit(count)) < SAMPLE_ROWS
        sample = table.where(drawn).limit(2 * SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
        sample = sample.flatten().to_numpy().reshape(len(sample), -1)
        model = fit_partitions(sample, parts)
        probes = probes_for(model, sample, recall, k)

    def route(visits: int, held: np.ndarray):
        """Choose each row's ``visits`` most probable partitions, or more until these hold over ``k`` rows."""
        def assign(batches):
            for batch in batches:
                if not batch.num_rows:
                    continue
                vectors = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
                part = np.zeros((len(vectors), 1), np.int64)
                if model is not None:
                    part = np.argsort(-model.probabilities(vectors), axis=1, kind="stable")
                enough = np.maximum(visits, (np.cumsum(held[part], axis=1) <= k).sum(axis=1) + 1)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array([p[:n] for p, n in zip(part, enough)], pa.list_(pa.int64()))],
                                                 ["vec_id", "vector", "parts"])
        return assign

    schema = "vec_id long, vector array<double>, parts array<long>"
    index = table.mapInArrow(route(1, np.full(parts, k + 1)), schema).select("vec_id", "vector", F.col("parts")[0].alias("part"))

    def sizes(df: DataFrame) -> dict[int, int]:
        return {r["part"]: r["count"] for r in df.groupBy("part").count().collect()}

    rows_held = sizes(index)
    length = table.select(F.size("vector")).first()
    asked = usable_vectors(queries, id_col, vector_col, length[0] if length else 0).mapInArrow(
        route(probes, np.array([rows_held.get(p, 0) for p in range(parts)])), schema).select("vec_id", "vector", F.explode("parts").alias("part"))

    def spread(df: DataFrame, own: dict[int, int], other: dict[int, int], names: tuple[str, str]) -> DataFrame:
        """Put each row into one block of its side and beside every block of the other side."""
        def of(table: dict[int, int]):
            pairs = [F.lit(x) for p in range(parts) for x in (p, table.get(p, 1))]
            return F.create_map(*pairs)[F.col("part").cast("int")]

        return df.withColumn(names[0], F.pmod(F.xxhash64("vec_id"), of(own)).cast("int")).withColumn(
            names[1], F.explode(F.sequence(F.lit(0), of(other) - 1)))

    row_blocks = {p: -(-n // BLOCK_ROWS) for p, n in rows_held.items()}
    query_blocks = {p: -(-n // BLOCK_QUERIES) for p, n in sizes(asked).items()}
    names = ("row_block", "query_block")
    held = spread(index, row_blocks, query_blocks, names)
    sent = spread(asked, query_blocks, row_blocks, names[::-1])

    def compare(held: pa.Table, sent: pa.Table) -> pa.Table:
        ids, scores, asking = [], [], []
        if held.num_rows and sent.num_rows:
            x, q = (t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (held, sent))
            x_ids, q_ids = held["vec_id"].to_numpy(), sent["vec_id"].to_numpy()
            squares = (x * x).sum(axis=1)
            for one, own in zip(q, q_ids.tolist()):
                # The fast form of the distance only chooses; its rounding error is far below the margin.
                rough = squares - 2 * (x @ one)
                rough[x_ids == own] = np.inf
                limit = np.partition(rough, k - 1)[k - 1] if len(rough) > k else np.inf
                near = np.flatnonzero((rough <= limit + 1e-9 * (squares.max() + one @ one)) & (rough < np.inf))
                exact = np.sqrt(((x[near] - one) ** 2).sum(axis=1))
                best = np.lexsort((x_ids[near], exact))[:k]
                ids.append(x_ids[near][best])
                scores.append(exact[best])
                asking.append(np.full(len(best), own))
        columns = [np.concatenate(c) if c else np.empty(0) for c in (asking, ids, scores)]
        return pa.table([pa.array(columns[0].astype(np.int64)), pa.array(columns[1].astype(np.int64)), pa.array(columns[2])],
                        names=["query_id", "vec_id", "score"])

    keys = ("part", *names)
    near = held.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
