"""Search requests as a stream, answered against a stored index and stored vectors.

A request delivered twice must be answered once.  Query ids never expire, so instead of
streaming de-duplication state (which a watermark would have to cut) each micro-batch
anti-joins against the ids already answered, kept as an epoch-partitioned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import search as sr
from quarry.plans.index_build import LexicalIndex
from quarry.streaming.epochs import read_before, write_epoch

REQUEST_SCHEMA = "query_id bigint, asked_at timestamp, query string, model_type string, top_n int"
ANSWER_SCHEMA = "query_id bigint, model_type string, rank int, product_id bigint, name string, score double"


def request_batch(index: LexicalIndex, query_vectors: DataFrame, product_vectors: DataFrame,
                  products: DataFrame, out: str):
    """The ``foreachBatch`` function: answer the batch's requests not answered before."""
    answers_t, rejects_t, seen_t = (f"{out}/{name}" for name in ("answers", "rejects", "answered"))

    def run(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        seen = read_before(spark, seen_t, "query_id bigint", epoch)
        new = sr.distinct_requests(batch.select(*[f.split()[0] for f in REQUEST_SCHEMA.split(", ")])).join(
            seen, "query_id", "left_anti")
        write_epoch(new.select("query_id"), seen_t, epoch)
        requests = spark.read.schema("query_id bigint").parquet(f"{seen_t}/epoch={epoch}").join(
            new, "query_id")
        write_epoch(sr.rejected_requests(requests), rejects_t, epoch)
        answers = sr.serve_search_requests(index, requests, query_vectors, product_vectors, products)
        write_epoch(answers, answers_t, epoch)

    return run


def stream_search_requests(spark: SparkSession, source: str, index: LexicalIndex, query_vectors: DataFrame,
                           product_vectors: DataFrame, products: DataFrame, out: str, checkpoint: str,
                           max_files_per_trigger: int = 1, available_now: bool = True):
    """Start answering requests arriving as Parquet files below ``source``; returns the query."""
    stream = (
        spark.readStream.schema(REQUEST_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "36500d")
        .parquet(source)
    )
    writer = stream.writeStream.foreachBatch(
        request_batch(index, query_vectors, product_vectors, products, out)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def answers(spark: SparkSession, out: str) -> DataFrame:
    """Every answer written so far."""
    return read_before(spark, f"{out}/answers", ANSWER_SCHEMA)


def rejects(spark: SparkSession, out: str) -> DataFrame:
    """Every request rejected so far for an unknown ranker."""
    return read_before(spark, f"{out}/rejects", REQUEST_SCHEMA)
