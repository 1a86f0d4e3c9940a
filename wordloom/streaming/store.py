"""A keyed table kept current by batch upserts, with a ledger of applied batches.

Applying a batch costs only the batch: its rows are written as an immutable delta folder,
then one ledger row per batch label records the delta. Reading merges the latest base with
the deltas after it by key — summing values (``"add"``) or keeping the newest row
(``"replace"``). Every ``compact_every`` deltas the merged table is written as a new base,
so reads stay short. A batch whose label is already in the ledger is skipped, so re-running
a batch, replaying a micro-batch after a failure, or resuming a stopped job never applies
anything twice; a folder whose ledger row was never written is ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("kind", T.StringType()),
])


class KeyedTable:
    """Keyed table under ``path`` with columns ``keys + values`` of the given schema.

    ``merge`` is ``"add"`` (values of a key are summed over batches) or ``"replace"`` (the
    newest batch's row of a key wins).
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType,
                 merge: str = "add", compact_every: int = 16):
        if merge not in ("add", "replace"):
            raise ValueError("merge must be 'add' or 'replace'")
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.values = [f.name for f in schema.fields if f.name not in self.keys]
        self.merge = merge
        self.compact_every = compact_every

    @property
    def ledger_path(self) -> str:
        return f"{self.path}/_ledger"

    def ledger(self) -> list:
        """Ledger rows (version, label, snapshot, kind), oldest first."""
        return sorted(self._stored_ledger().collect(), key=lambda r: (r.version, r.kind != "base"))

    def _stored_ledger(self) -> DataFrame:
        """The stored ledger, empty only if none was written yet; any other fault is raised."""
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def folders(self) -> list:
        """The ledger with one row per stored folder, without labels."""
        stored = self._stored_ledger().select("version", F.lit(None).cast("string").alias("label"), "snapshot", "kind").distinct()
        return sorted(stored.collect(), key=lambda r: (r.version, r.kind != "base"))

    def ledger_table(self) -> DataFrame:
        """The ledger as a DataFrame, for anti-joins against pending input."""
        return self._stored_ledger().where(F.col("kind") == "delta")

    def applied_labels(self) -> set[str]:
        return {r.label for r in self.ledger() if r.kind == "delta"}

    def _parts(self, entries: list) -> tuple[str | None, list]:
        """The latest base folder and the (version, folder) of every delta after it."""
        base, base_version = None, -1
        for r in entries:
            if r.kind == "base":
                base, base_version = r.snapshot, r.version
        deltas = sorted({(r.version, r.snapshot) for r in entries if r.kind == "delta" and r.version > base_version})
        return base, deltas

    def _merged(self, entries: list) -> DataFrame:
        base, deltas = self._parts(entries)
        columns = [f.name for f in self.schema.fields]
        parts = []
        if base is not None:
            parts.append(self.spark.read.schema(self.schema).parquet(base).withColumn("_v", F.lit(-1).cast("long")))
        for version, folder in deltas:
            parts.append(self.spark.read.schema(self.schema).parquet(folder).withColumn("_v", F.lit(version)))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        if len(parts) == 1:
            return union.select(*columns)
        if self.merge == "add":
            return union.groupBy(*self.keys).agg(
                *[F.sum(v).cast(self.schema[v].dataType).alias(v) for v in self.values]).select(*columns)
        newest = Window.partitionBy(*self.keys).orderBy(F.col("_v").desc())
        return union.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1).select(*columns)

    def read(self) -> DataFrame:
        """The current table: the latest base merged with the deltas after it."""
        return self._merged(self.folders())

    def _append(self, entries: list, rows: list) -> list:
        self.spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(self.ledger_path)
        new = [Row(**dict(zip(LEDGER_SCHEMA.names, row))) for row in rows]
        return sorted([*entries, *new], key=lambda r: (r.version, r.kind != "base"))

    def apply_group(self, batch: DataFrame, labels: Sequence[str] | DataFrame, entries: list | None = None) -> list:
        """Record the rows of one or more batches as one delta, one ledger row per label.

        Labels already applied are skipped; ``batch`` must then not contain their rows. Labels given as a table
        (column ``label``) go to the ledger without passing through the driver; none of them may have been applied yet.
        Returns the updated ledger so that a loop over many batches reads it only once.
        """
        entries = self.ledger() if entries is None else entries
        if not isinstance(labels, DataFrame):
            done = {r.label for r in entries if r.kind == "delta"}
            labels = [label for label in labels if label not in done]
            if not labels:
                return entries
        version = (max(r.version for r in entries) + 1) if entries else 0
        rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        if self.merge == "add":
            rows = rows.groupBy(*self.keys).agg(
                *[F.sum(v).cast(self.schema[v].dataType).alias(v) for v in self.values])
        folder = f"{self.path}/deltas/v={version:012d}-{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(folder)
        if isinstance(labels, DataFrame):
            labels.select(F.lit(version).cast("long").alias("version"), "label", F.lit(folder).alias("snapshot"),
                          F.lit("delta").alias("kind")).coalesce(1).write.mode("append").parquet(self.ledger_path)
            entries = [*entries, Row(version=version, label=None, snapshot=folder, kind="delta")]
        else:
            entries = self._append(entries, [(version, label, folder, "delta") for label in labels])
        _, deltas = self._parts(entries)
        if len(deltas) >= self.compact_every:
            base = f"{self.path}/base/v={version:012d}-{uuid.uuid4().hex}"
            self._merged(entries).write.mode("errorifexists").parquet(base)
            entries = self._append(entries, [(version, None, base, "base")])
        return entries

    def apply(self, batch: DataFrame, label: str, entries: list | None = None) -> list:
        """Record one batch unless ``label`` was applied already; returns the updated ledger."""
        return self.apply_group(batch, [label], entries)
