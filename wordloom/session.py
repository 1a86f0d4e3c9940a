"""Session helpers: building a session for command-line runs and finding shared work folders.

Jobs that must cut lineage or persist intermediate tables write under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``). The folder is read from the running session; a
folder of our own is only created when none is configured and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "wordloom", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs are tuned for.

    AQE re-plans shuffles at run time (coalescing small partitions, splitting skewed join
    partitions); times are UTC; the web UI stays off for batch runs.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Falls back to a fresh local folder only when Spark runs in local mode and no folder is
    configured; on a cluster an unset ``spark.checkpoint.dir`` is an error, because a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wordloom-checkpoints-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/wordloom/{purpose}-{uuid.uuid4().hex}"


def keep_partitioned(table, *keys: str):
    """Hold a stored table hash-partitioned by ``keys``, so that repeated joins on them move only the other side.

    Lost partitions are made again from the stored table. Call ``unpersist`` when done.
    """
    from pyspark import StorageLevel

    partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return table.repartition(partitions, *keys).persist(StorageLevel.MEMORY_AND_DISK)


def cut_lineage(df):
    """Checkpoint ``df`` into the shared checkpoint folder, computing it only once.

    A reliable checkpoint writes the data in a second job; persisting first lets that job
    read the persisted blocks instead of recomputing the plan. The returned DataFrame keeps
    the partitions of ``df`` and their order and reads only the checkpoint files, but Spark no longer knows
    by which keys they were made: joins shuffle it again. See :func:`keep_partitioned`.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
