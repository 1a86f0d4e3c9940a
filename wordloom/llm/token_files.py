"""Token ids in files: fixed-width bit packing with offsets for random access.

A token file table is a folder of Parquet files. Each row is one block of whole documents:

* ``shard, block``: the block's place; blocks follow the order of document ids;
* ``start``: ids in the shard before this block;
* ``bits``: the width of an id, the fewest bits that hold the vocabulary;
* ``doc_ids, offsets``: the documents, and where each begins among the block's ids (one offset more
  than documents, the last is the number of ids);
* ``payload``: all ids of the block, ``bits`` bits each, lowest bit first.

The id at place ``i`` of a block lies at bit ``i * bits``, so any range is read without the rest.
Spark's own Parquet writer makes the files, which works on every file system Spark can write to and
leaves no partial output behind when an executor is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.llm.common import documents, slices
from wordloom.llm.tokenizing import encoder

BLOCK_SCHEMA = "shard int, block int, start long, bits int, doc_ids array<long>, offsets array<long>, payload binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` with ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    planes = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(planes.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids at places ``start`` to ``stop`` of a packed block, reading only their bytes."""
    first = start * bits // 8
    raw = np.frombuffer(payload, np.uint8)[first:-(-stop * bits // 8)]
    if bits in (8, 16, 32):
        return raw.view(f"<u{bits // 8}").astype(np.uint32)
    skip = start * bits - first * 8
    planes = np.unpackbits(raw, bitorder="little")[skip:skip + (stop - start) * bits].reshape(-1, bits)
    return (planes.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids to ``path`` in the order of the ids.

    ``path`` must not exist yet. An empty or null text gives ``end_id`` alone; an empty table gives
    a table without blocks. A document is never cut, so a very long one makes a long block.
    """
    end = np.asarray([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = encoder(vocabulary)
        bits = max(1, (max(tok.vocabulary_size - 1, end_id)).bit_length())
        shard, start = TaskContext.get().partitionId(), 0
        for number, part in enumerate(slices(batches)):
            ids = [x + end for x in tok.encode(part["text"].to_pylist())]
            offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])])
            payload = pack(np.frombuffer(b"".join(ids), "<u4"), bits)
            yield pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([number], pa.int32()), pa.array([start], pa.int64()),
                pa.array([bits], pa.int32()), pa.array([part["doc_id"].to_numpy()], pa.list_(pa.int64())),
                pa.array([offsets], pa.list_(pa.int64())), pa.array([payload], pa.binary()),
            ], ["shard", "block", "start", "bits", "doc_ids", "offsets", "payload"])
            start += int(offsets[-1])

    ordered = documents(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.mode("errorifexists").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, ids`` of every document in a token file table.

    ``start`` counts the ids of all documents before this one; ``ids`` are little-endian unsigned
    32-bit integers and ``ids_crc32`` is their checksum. Where two rows had the same id, both appear.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                offsets = np.asarray(block["offsets"])
                every = unpack(block["payload"], block["bits"], 0, int(offsets[-1])).astype("<u4")
                ids = [every[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(block["doc_ids"], pa.int64()), pa.array(offsets[:-1] + block["start"], pa.int64()),
                    pa.array(np.diff(offsets), pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    table = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per shard: as many as the writer had partitions.
    sizes = table.groupBy("shard").agg(F.sum(F.element_at("offsets", -1)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    placed = table.join(F.broadcast(shards), "shard").select(
        (F.col("start") + F.col("shard_start")).alias("start"), "bits", "doc_ids", "offsets", "payload")
    return placed.mapInArrow(rows, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
