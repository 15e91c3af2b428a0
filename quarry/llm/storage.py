"""Writing an intermediate table to the shared checkpoint folder and reading it back."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quarry.session import work_dir

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
# Texts differ in length, so a batch for Python is bounded in bytes: by rows alone it can hold a task's whole input.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started within send rows to Python in batches of about ``BATCH_BYTES``; a limit that the session has stays."""
    if spark.conf.get(BATCH_LIMIT, None) is not None:
        yield
        return
    spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(BATCH_LIMIT)


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame's rows from a Parquet table written now, so a lost executor cannot undo them."""
    path = work_dir(frame.sparkSession, purpose)
    with small_batches(frame.sparkSession):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
