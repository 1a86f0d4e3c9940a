"""Near copies among vectors, found through binary codes of their randomly rotated coordinates.

A vector's code holds the signs of its coordinates after a random rotation, and a factor stored with it says how
much of the vector the code explains. Code and factor together estimate the vector's inner product with
any other one without bias, with an error that a confidence bound limits. Only where this bound leaves the
wanted cosine possible is it computed from the vectors themselves.

Vectors are not compared all with all either: parts of longer codes serve as keys of several tables, and only
vectors that share a key in one of them meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.common import share_package
from wordloom.llm.simhash import _forest
from wordloom.operators.graph import connected_components
from wordloom.sources.sinks import materialize

#: Vectors that a table's key is meant to gather, and that one side of a comparison holds at most, about.
BUCKET_ROWS, BLOCK_ROWS = 500, 2_000
#: How many standard errors an estimate may be off.
CONFIDENCE = 5.0
PAIRS_AT_ONCE = 20_000


@cache
def rotations(size: int, bits: int) -> np.ndarray:
    """Random rotations of vectors with ``size`` coordinates, side by side until they give ``bits`` columns."""
    draw = np.random.RandomState(size)
    turned = [np.linalg.qr(draw.standard_normal((size, size)))[0] for _ in range(-(-max(bits, size) // size))]
    return np.hstack(turned)


def tables_for(rows: int, cosine: float, missed: float) -> tuple[int, int]:
    """``(tables, bits)``: how many keys of how many bits let pairs with this cosine meet, but for the share ``missed``.

    Two vectors at an angle get different signs with a probability of the angle's share of a half turn.
    """
    bits = max(1, math.ceil(math.log2(max(1, rows) / BUCKET_ROWS)))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return max(1, math.ceil(math.log(missed) / math.log(1 - together))) if together < 1 else 1, bits


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors in double precision and of length 1."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of huge and tiny numbers in range
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def signs_and_factors(units: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The signs (0 or 1) of all rotated coordinates, and the inner product of each vector with its first code."""
    size = units.shape[1]
    turned = units @ rotations(size, bits)
    return (turned > 0).astype(np.uint8), np.abs(turned[:, :size]).sum(axis=1) / math.sqrt(size)


def keys_of(signs: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """The key of each vector in each table."""
    return signs[:, :tables * bits].reshape(len(signs), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))


def possible_pairs(units: np.ndarray, signs: np.ndarray, factors: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``i < j`` whose estimated inner product may be ``cosine`` or more."""
    size = units.shape[1]
    turned = (units @ rotations(size, size)[:, :size]).astype(np.float32)
    codes = (signs[:, :size] * np.float32(2) - 1) / (factors[:, None] * math.sqrt(size)).astype(np.float32)
    error = np.sqrt(np.maximum(0, 1 / factors**2 - 1)) * min(1, CONFIDENCE / math.sqrt(max(1, size - 1))) + 1e-5
    for start in range(0, len(units), 500):
        estimates = codes[start:start + 500] @ turned[start:].T
        i, j = np.nonzero(estimates >= (cosine - error[start:start + 500, None]).astype(np.float32))
        later = j > i
        i, j = i[later] + start, j[later] + start
        for at in range(0, len(i), PAIRS_AT_ONCE):
            yield i[at:at + PAIRS_AT_ONCE], j[at:at + PAIRS_AT_ONCE]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def near_vectors(rows: DataFrame, cosine: float = 0.98, missed: float = 1e-4, id_col: str = "vec_id",
                 vector_col: str = "embedding", group_col: str = "label") -> DataFrame:
    """Link vectors of one group whose cosine is ``cosine`` or more, and name the groups that the links connect.

    Output, one row per row with an id: ``vec_id``; ``n_links``, how many other vectors it is linked with; ``component_id``,
    the smallest id that links lead to, its own included; and ``kept``, whether that is its own. Vectors are only
    compared if their group is equal and not null and they have the same length. Null vectors and those that are
    all zero or hold a null or non-finite number have no links. Equal vectors are compared once for all copies.
    Rows that share an id each count as a vector, but belong to one component.

    No link below ``cosine`` is made. A pair exactly there is missed with probability ``missed``, a nearer
    one far less often. Many different vectors that are all near each other take a comparison for each pair, in blocks.
    """
    numbers = F.col("vector")
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    vectors = share_package(rows).where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(group_col).alias("group"), F.col(vector_col).alias("vector")).select(
        "*", F.when(usable & F.col("group").isNotNull(), F.xxhash64("vector")).alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2"))
    key = ["group", "h1", "h2"]
    distinct = materialize(vectors.where("h1 is not null").groupBy(*key).agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct_vectors")
    largest = distinct.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    tables, bits = tables_for(largest, cosine, missed)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch["vector"].value_lengths())
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                signs, factors = signs_and_factors(scaled(_matrix(part["vector"])), tables * bits)
                keys = keys_of(signs, tables, bits)
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in ("group", "node", "copies", "vector")), pa.array(np.full(len(signs), size, np.int32)),
                     pa.array([s.tobytes() for s in np.packbits(signs, axis=1)], pa.binary()), pa.array(factors),
                     pa.array(list(keys), pa.list_(pa.int64()))],
                    ["group", "node", "copies", "vector", "size", "code", "factor", "keys"])

    found = distinct.join(vectors, (distinct["node"] == vectors["vec_id"]) & (distinct["h1"] == vectors["h1"]) & (distinct["h2"] == vectors["h2"])
                          & (distinct["group"] == vectors["group"])).select(
        distinct["group"], "node", "copies", "vector").dropDuplicates(["group", "node", "vector"])
    group_type, vector_type = (found.schema[c].dataType.simpleString() for c in ("group", "vector"))
    encoded = materialize(found.mapInArrow(encode, f"group {group_type}, node long, copies long, vector {vector_type}, size int, "
                                                   "code binary, factor double, keys array<long>"), "vector_codes")

    # Buckets beyond the block size are cut into blocks, and every pair of blocks is compared in a cell of its own.
    bucket = ["group", "size", "table", "key"]
    sizes = encoded.select("group", "size", F.posexplode("keys").alias("table", "key")).groupBy(*bucket).count()
    large = materialize(sizes.where(F.col("count") > BLOCK_ROWS).withColumn("blocks", F.ceil(F.col("count") / BLOCK_ROWS).cast("int")).drop("count"),
                        "large_buckets")
    placed = encoded.select("*", F.posexplode("keys").alias("table", "key")).drop("keys").join(large, bucket, "left").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1))).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    cells = placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")

    def compare(cell: pa.Table) -> pa.Table:
        node, copies, block, factors = (cell[c].to_numpy() for c in ("node", "copies", "block", "factor"))
        across, table = cell["low"][0].as_py() != cell["high"][0].as_py(), cell["table"][0].as_py()
        units = scaled(_matrix(cell["vector"]))
        signs = np.unpackbits(np.frombuffer(b"".join(cell["code"].to_pylist()), np.uint8).reshape(len(node), -1), axis=1)
        keys, links = keys_of(signs, tables, bits), np.zeros(len(node), np.int64)

        def near() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for i, j in possible_pairs(units, signs, factors, cosine):
                # Pairs that met in an earlier table, or that meet in a block's own cell, are counted there.
                new = ~(keys[i, :table] == keys[j, :table]).any(axis=1) & ((block[i] != block[j]) | (not across))
                i, j = i[new], j[new]
                exact = (units[i] * units[j]).sum(axis=1) >= cosine
                i, j = i[exact], j[exact]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                yield i, j

        pairs = np.array(_forest(len(node), near()), np.int64).reshape(-1, 2)
        linked = np.flatnonzero(links)
        return pa.table({"node": np.concatenate([node[linked], node[pairs[:, 0]]]),
                         "links": np.concatenate([links[linked], np.zeros(len(pairs), np.int64)]),
                         "near": pa.array(np.concatenate([node[linked], node[pairs[:, 1]]]))})

    compared = materialize(cells.groupBy(*bucket, "low", "high").applyInArrow(compare, "node long, links long, near long"), "near_vectors")
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(compared.where("node != near").select(F.col("node").alias("a"), F.col("near").alias("b")))
    nodes = distinct.join(links, "node", "left").join(components, "node", "left").select(
        *key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return vectors.drop("vector").join(nodes, key, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
