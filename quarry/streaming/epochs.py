"""Idempotent micro-batch sinks.

A ``foreachBatch`` function may run again for the same epoch after a failure.  Every table
written here is partitioned by ``epoch``; a batch reads only earlier epochs and overwrites
its own partition, so a replayed epoch rewrites exactly what it wrote before and never
sees its own partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_epoch(frame: DataFrame, table: str, epoch: int) -> None:
    """Replace this epoch's partition of ``table`` with ``frame``."""
    frame.write.mode("overwrite").parquet(f"{table}/epoch={epoch}")


def missing_path(err: Exception) -> bool:
    """Whether reading failed because nothing was written yet."""
    return "PATH_NOT_FOUND" in str(err)


def read_before(spark: SparkSession, table: str, schema: str, epoch: int | None = None) -> DataFrame:
    """Rows of ``table`` written by epochs before ``epoch`` (all epochs when ``None``)."""
    try:
        frame = spark.read.schema(f"{schema}, epoch bigint").parquet(table)
    except Exception as err:
        if not missing_path(err):
            raise
        return spark.createDataFrame([], f"{schema}, epoch bigint").drop("epoch")
    if epoch is not None:
        frame = frame.where(F.col("epoch") < F.lit(epoch))
    return frame.drop("epoch")
