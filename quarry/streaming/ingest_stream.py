"""Incremental product ingest: landed JSON files streamed into the insert-only product table.

Each micro-batch is cleaned and its unseen product ids are appended, first row per id in
arrival order.  Ids must stay unique forever, so no watermark could ever expire the
de-duplication state; instead each batch anti-joins against the product table itself,
which is also what makes a replayed batch add nothing.  Files are consumed oldest first,
so the first arrival of an id is the row that ends up stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import products as pr
from quarry.operators.paging import product_id
from quarry.sources.landed import LANDED_COLUMNS, LANDED_RECORD_SCHEMA
from quarry.streaming.epochs import write_epoch

REJECT_COLUMNS = [*LANDED_COLUMNS, "reason"]


def landed_stream(spark: SparkSession, landed_root: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Landed JSON Lines files below ``landed_root`` (``run_date=D`` folders) as a stream."""
    return (
        spark.readStream.schema(f"run_date date, {LANDED_RECORD_SCHEMA}")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")
        .option("recursiveFileLookup", "false")
        .json(landed_root)
        .withColumn("id", product_id(F.col("id")))
        .select(*LANDED_COLUMNS)
    )


def ingest_batch(products_path: str, rejects_path: str):
    """The ``foreachBatch`` function: clean a batch, quarantine rejects, append unseen products."""

    def run(batch: DataFrame, epoch: int) -> None:
        clean, rejects = pr.clean_products(batch)
        write_epoch(rejects.select(*REJECT_COLUMNS), rejects_path, epoch)
        pr.append_new_products(products_path, clean)

    return run


def incremental_ingest(spark: SparkSession, landed_root: str, products_path: str, checkpoint: str,
                       rejects_path: str, max_files_per_trigger: int = 64, available_now: bool = True):
    """Start the ingest stream; returns the ``StreamingQuery``.

    ``products_path`` must already hold the stored product table (Parquet).  With
    ``available_now`` the query consumes every file present and stops; otherwise it keeps
    polling.  The checkpoint records which files were consumed, so a restart resumes.
    """
    writer = (
        landed_stream(spark, landed_root, max_files_per_trigger)
        .writeStream.foreachBatch(ingest_batch(products_path, rejects_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
