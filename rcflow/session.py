"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def get_spark(master: str | None = None, app_name: str = "rcflow", shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with UTC time, AQE and a sane shuffle width.

    On a cluster the master and most settings come from ``spark-submit``;
    the explicit settings here only fill what is unset.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Keys that streams remember are kept on disk.
        .config("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage, keep streaming checkpoints or stage tables write
    under it. A local session that names none gets a fresh folder; a cluster's
    machines share no folder of their own, so there it must be named.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = sc.getConf().get("spark.checkpoint.dir", None)
        if base:
            sc.setCheckpointDir(base)
        elif not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        else:
            base = tempfile.mkdtemp(prefix="rcflow-")
            sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """An unused path under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
