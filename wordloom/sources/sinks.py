"""Writers of text reports and of intermediate tables.

Text reports go to a folder that must not exist yet (``errorifexists``). Intermediate
tables are written as parquet under the shared checkpoint folder and read back, which cuts
the lineage and lets one computed result feed several outputs without recomputing it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordloom.session import new_work_dir


def key_value_line(keys: Sequence[Column], value: Column, labels: Sequence[str] | None = None) -> Column:
    """``k1<TAB>k2<TAB>value``, or ``{l1=[k1] l2=[k2]}<TAB>value`` when labelled."""
    if labels:
        parts = [F.concat(F.lit(f"{label}=["), k.cast("string"), F.lit("]")) for label, k in zip(labels, keys)]
        key_text = F.concat(F.lit("{"), F.concat_ws(" ", *parts), F.lit("}"))
        return F.concat(key_text, F.lit("\t"), value.cast("string"))
    return F.concat_ws("\t", *[k.cast("string") for k in keys], value.cast("string"))


def write_lines(df: DataFrame, path: str, line_col: str = "line", order_by: Sequence[str] | None = None) -> None:
    """Write one text line per row to a new folder.

    With ``order_by`` the rows are range-partitioned and sorted, so part files follow one
    total order: every key of part ``i`` sorts before every key of part ``i + 1``.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.select(F.col(line_col)).write.mode("errorifexists").text(path)


def write_key_values(df: DataFrame, path: str, keys: Sequence[str], value: str, labelled: bool = False,
                     order_by: Sequence[str] | None = None) -> None:
    """Write ``key<TAB>value`` lines (keys tab-joined or labelled) to a new folder."""
    line = key_value_line([F.col(k) for k in keys], F.col(value), keys if labelled else None)
    write_lines(df.select(*{*keys, *(order_by or [])}, line.alias("_line")), path, "_line", order_by)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = [0, *(np.flatnonzero(np.diff(batch.column("shard").to_numpy())) + 1).tolist()] if batch.num_rows else []
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            rows = batch.slice(start, end - start)
            text = "\n".join(line or "" for line in rows.column("line").to_pylist()).encode()
            yield pa.RecordBatch.from_pydict({
                "shard": rows.column("shard").slice(0, 1), "first": rows.column("key").slice(0, 1), "last": rows.column("key").slice(len(rows) - 1),
                "size": pa.array([len(text)]), "packed": pa.array([pa.compress(text, codec="zstd", asbytes=True)])})


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for size, packed in zip(batch.column("size").to_pylist(), batch.column("packed").to_pylist()):
            yield pa.RecordBatch.from_pydict({"lines": [pa.decompress(packed, size, codec="zstd", asbytes=True).decode()]})


def sorted_blocks(df: DataFrame, shard_by: Sequence[str], sort_by: Sequence[str], shards: int, line_col: str = "line") -> DataFrame:
    """Neighbouring lines of each shard in compressed blocks: ``shard, first, last, size, packed``.

    Blocks don't overlap: in the order of their ``first`` and ``last`` keys they hold a shard's lines sorted by ``sort_by``.
    """
    keyed = df.select(F.pmod(F.hash(*shard_by), F.lit(shards)).alias("shard"), F.struct(*sort_by).alias("key"), F.col(line_col).alias("line"))
    key = keyed.schema["key"].dataType
    schema = StructType().add("shard", "integer").add("first", key).add("last", key).add("size", "long").add("packed", "binary")
    return keyed.repartitionByRange("shard", "key").sortWithinPartitions("shard", "key").mapInArrow(_packed, schema)


def write_sorted_shards(df: DataFrame, path: str, shard_by: Sequence[str], sort_by: Sequence[str],
                        shards: int = 3, line_col: str = "line") -> None:
    """Write exactly ``shards`` hash-partitioned files, each sorted by ``sort_by``.

    All rows of one ``shard_by`` key land in the same file. Shards without rows get an empty file. One task writes a
    file, so the lines are sorted and packed by many tasks before, and that one only puts compressed blocks in order.
    """
    blocks = sorted_blocks(df, shard_by, sort_by, shards, line_col).repartitionById(shards, "shard").sortWithinPartitions("first", "last")
    blocks.select("size", "packed").mapInArrow(_unpacked, "lines string").write.mode("errorifexists").text(path)
    # Spark writes no file for an empty partition.
    context = df.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    written = {int(f.getPath().getName().split("-")[1]) for f in files.listStatus(folder) if f.getPath().getName().startswith("part-")}
    for shard in sorted(set(range(shards)) - written):
        files.createNewFile(context._jvm.org.apache.hadoop.fs.Path(folder, f"part-{shard:05d}-empty.txt"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines split at LF only, as the writers produce them."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def materialize(df: DataFrame, purpose: str, schema: StructType | None = None) -> DataFrame:
    """Write ``df`` as parquet under the shared checkpoint folder and return the stored table, read as ``schema``."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)
