"""Session helpers: a local session for development and a shared work folder for jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "quarry") -> SparkSession:
    """A local session with the settings the library assumes: UTC clock, AQE, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; jobs write their tables below it.

    A local-mode session without one gets a fresh temporary folder (the only case where a
    machine-local folder is shared by every executor); on a cluster it must be configured.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-ckpt-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder is set: set spark.checkpoint.dir (or call "
            "sparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one job's written tables."""
    return f"{checkpoint_root(spark)}/quarry-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame's rows from a table written now: used often, they are worked out once."""
    path = work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
