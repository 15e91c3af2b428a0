"""Page responses as a stream: land each page's products as soon as its run is known to keep it.

A run keeps a category's pages ``1, 2, ...`` up to the first short or empty one; an error ends the
category without being kept.  So page ``k`` can be judged once pages ``1 .. k-1`` have arrived, in
whatever order, late or twice.  Spark keeps one small state per (run, category): the next page it
waits for, and the pages that came too early.  A page that was judged leaves the state at once,
and no batch reads an earlier one's pages again.

Pages behind one that never arrives stay in the state and are never landed, as in a batch over
the whole table, so nothing has to be settled when the source ends.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.operators import paging as pg
from quarry.streaming.epochs import read_before, write_epoch

PAGE_SCHEMA = (
    "run_id bigint, category_id bigint, page_no int, request_offset bigint, fetched_at timestamp, "
    "received_at timestamp, status_code int, body string"
)
OUTPUT_SCHEMA = (
    "run_id bigint, category_id bigint, page_no int, position int, id bigint, name string, price double, "
    "category_name string"
)
KEPT_SCHEMA = "run_id bigint, category_id bigint, page_no int, body string"
# The next page to judge (0: the category has ended) and the early pages as JSON: number to [kind, body].
STATE_SCHEMA = "next_page int, early string"
ENDED = 0


def judge_pages(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The pages of one (run, category) that can be kept now; early ones go to the state."""
    next_page, early = state.get if state.exists else (1, "{}")
    waiting = {int(number): page for number, page in json.loads(early).items()}
    for batch in batches:
        for number, kind, body in zip(batch["page_no"], batch["kind"], batch["body"]):
            if next_page != ENDED and number >= next_page:
                waiting[int(number)] = [kind, body]
    kept = []
    while next_page in waiting:
        kind, body = waiting.pop(next_page)
        if kind != "error":
            kept.append((*key, next_page, body))
        next_page = next_page + 1 if kind == "full" else ENDED
    state.update((next_page, "{}" if next_page == ENDED else json.dumps(waiting)))
    if kept:
        yield pd.DataFrame(kept, columns=["run_id", "category_id", "page_no", "body"])


def kept_pages(pages: DataFrame) -> DataFrame:
    """The pages that their runs keep, of a stream of page responses.

    Pages are dealt to their groups' tasks before their bodies are parsed: a batch is often one file, which one task reads.
    """
    pages = pages.repartition("run_id", "category_id")
    kind, _, _ = pg.classify(F.col("body"))
    # An error page is judged without its body, which may be long.
    judged = pages.select(*pg.PAGE_KEY, kind.alias("kind"), "body").withColumn(
        "body", F.when(F.col("kind") != "error", F.col("body")))
    return judged.groupBy("run_id", "category_id").applyInPandasWithState(
        judge_pages, KEPT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def page_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Page responses delivered as Parquet files below ``source``, oldest file first."""
    return (
        spark.readStream.schema(PAGE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "36500d")
        .parquet(source)
    )


def stream_page_responses(spark: SparkSession, source: str, products: str, checkpoint: str,
                          max_files_per_trigger: int = 1, available_now: bool = True):
    """Start the page stream into the table ``products``; returns the ``StreamingQuery``.

    Each batch replaces its own part of the table, so a batch that runs again after a stop
    repeats no row.
    """
    landed = pg.page_products(kept_pages(page_stream(spark, source, max_files_per_trigger))).select(*pg.EXPLODED_COLUMNS)
    writer = (
        landed.writeStream.outputMode("append")
        .foreachBatch(lambda batch, epoch: write_epoch(batch, products, epoch))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def streamed_products(spark: SparkSession, products: str) -> DataFrame:
    """All product rows that the stream has landed."""
    return read_before(spark, products, OUTPUT_SCHEMA)
