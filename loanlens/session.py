"""Spark session and shared-storage helpers.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir`` (or the one set on the SparkContext). A folder
is only created here when none is configured and Spark runs in local mode, as
in tests and single-machine runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "loanlens", extra: dict | None = None) -> SparkSession:
    """A session with the settings the library is tuned for.

    AQE re-plans joins and coalesces partitions at run time and splits skewed
    join partitions; streaming state lives in RocksDB (on local disk, not the
    JVM heap), so per-key state can grow with the data; the UI stays off.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads the session's checkpoint folder; sets a fresh one only when none is
    configured and the master is local.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanlens-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut lineage by a reliable checkpoint, so later passes read stored rows.

    Used before a frame is read several times (quantiles, totals, the rows
    themselves) so that each pass sees the same rows and the upstream plan runs once.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
