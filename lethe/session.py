"""Spark session helpers: a local session for tests and tools, and the shared
work folder that jobs write intermediate tables and snapshots into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "lethe", extra: dict | None = None) -> SparkSession:
    """A single-machine session with the settings the jobs assume (UTC, AQE)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**_LOCAL_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir``).  Only a
    local-mode session without one gets a fresh folder of its own; a cluster
    session must name a shared folder, since executors cannot see a
    machine-local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lethe-work-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A not yet existing folder under :func:`work_root` for one run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint(df):
    """Cut the lineage of ``df`` by writing it to the session's checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
