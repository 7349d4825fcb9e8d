"""Spark session settings and the shared scratch folder.

The year-over-year jobs are join- and shuffle-bound, so the settings that
matter are adaptive execution (coalescing small shuffle partitions and
splitting skewed ones at run time) and a shuffle partition count sized to the
data.  Files written for restartability go to the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast a join side only after adaptive execution has measured it:
    # plan-time estimates come from compressed file sizes and can be far
    # below the in-memory size.  Larger sides stay sort-merge joins.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The streaming de-duplication keeps every distinct row it has seen;
    # RocksDB keeps that state on local disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Parquet inserts by position must not silently widen or narrow types.
    "spark.sql.storeAssignmentPolicy": "ANSI",
}


def build_session(master: str | None = None, app_name: str = "seatwise",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings above; ``extra`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster that names none this raises: restartable jobs must not fall
    back to a folder only one machine can see.  A session in local mode runs
    every task on this machine, so there a new temporary folder is created
    and set as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; restartable jobs need a "
                               "folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="seatwise-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def progress_root(spark: SparkSession) -> str:
    """A shared folder that later sessions with the same settings find again.

    ``setCheckpointDir`` makes a new folder below the one it is given, on every
    call; the given one stays.
    """
    root = checkpoint_root(spark)
    return root if spark.conf.get("spark.checkpoint.dir", None) else root.rpartition("/")[0]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/seatwise/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage so that later steps (and retries after a lost executor)
    read the stored rows instead of recomputing the joins behind them, and so
    that several actions over one result see the same rows.
    """
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
