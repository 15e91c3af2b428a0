"""Streams stopped and restarted from their checkpoints end where the batch jobs end."""

import json
import os

from quarry.operators import paging as pg
from quarry.operators import products as pr
from quarry.sources.landed import LANDED_RECORD_SCHEMA
from quarry.streaming import ingest_stream, page_stream


def _write_lines(folder, name, records, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        for rec in records:
            f.write(json.dumps(rec) + "\n")
    os.utime(path, (mtime, mtime))


def _record(pid, at, value, cat=1):
    return {"landed_at": f"2026-01-0{at}T01:00:00.000Z", "batch_file": f"b{at}.json", "id": pid, "name": f"n{pid}",
            "price": {"current": {"value": value}}, "categoryId": cat, "categoryName": "c"}


def test_ingest_restart_equals_batch(spark, scratch):
    root = os.path.join(scratch, "landed")
    files = [
        [_record(1, 1, "10"), _record(2, 1, "n/a"), _record(None, 1, "3")],
        [_record(2, 2, "5.0"), _record(3, 2, "7"), _record(3, 2, "7")],
        [_record(2, 3, "6.0"), _record(4, 3, " 8 ")],
        [_record(4, 4, "9"), _record(5, 4, "1")],
    ]
    for i, recs in enumerate(files):
        _write_lines(os.path.join(root, f"run_date=2026-01-0{i + 1}"), f"part-{i}.json", recs, 1_700_000_000 + i)
    products = os.path.join(scratch, "products")
    spark.createDataFrame([(1, "stored", 99.0, None, None, 1, None, None)], pr.PRODUCT_SCHEMA).write.parquet(products)
    ckpt, rejects = os.path.join(scratch, "ckpt"), os.path.join(scratch, "rejects")

    first = ingest_stream.incremental_ingest(spark, root, products, ckpt, rejects, max_files_per_trigger=1,
                                             available_now=False)
    while first.lastProgress is None:
        first.awaitTermination(0.5)
    first.stop()
    resumed = ingest_stream.incremental_ingest(spark, root, products, ckpt, rejects, max_files_per_trigger=1)
    resumed.awaitTermination()
    replay = ingest_stream.incremental_ingest(spark, root, products, ckpt, rejects)
    replay.awaitTermination()

    table = {r.product_id: r.price for r in spark.read.parquet(products).collect()}
    assert table == {1: 99.0, 2: 5.0, 3: 7.0, 4: 8.0, 5: 1.0}
    assert spark.read.parquet(products).count() == 5


PAGE_ROWS = "run_id bigint, category_id bigint, page_no int, request_offset bigint, fetched_at timestamp, " \
            "received_at timestamp, status_code int, body string"


def _body(n):
    return json.dumps({"categoryName": "C", "products": [{"id": i, "name": f"p{i}"} for i in range(n)]})


def test_page_stream_with_late_and_repeated_pages(spark, scratch):
    pages = [
        (1, 1, 1, 0, 48), (1, 1, 2, 48, 48), (1, 1, 3, 96, 10),   # ends with page 3 (short)
        (1, 2, 1, 0, 48), (1, 2, 3, 96, 48),                      # page 2 never arrives
        (1, 3, 2, 48, 5), (1, 3, 1, 0, 48),                       # page 1 arrives late
        (2, 1, 1, 0, 0),                                          # empty first page
        (2, 2, 3, 96, 9), (2, 2, 2, 48, None), (2, 2, 1, 0, 48),  # page 2 is an error and comes before page 1
    ]
    rows = [(r, c, p, off, None, None, 200, "busy" if n is None else _body(n)) for r, c, p, off, n in pages]
    deliveries = [rows[0:2], rows[2:4] + rows[0:1], rows[4:6], rows[6:8] + rows[2:3] + rows[8:10], rows[10:] + rows[8:9]]
    source = os.path.join(scratch, "pages")
    for i, chunk in enumerate(deliveries):
        folder = os.path.join(source, f"bucket={i}")
        spark.createDataFrame(chunk, PAGE_ROWS).coalesce(1).write.parquet(folder)
        for f in os.listdir(folder):
            os.utime(os.path.join(folder, f), (1_700_000_000 + i, 1_700_000_000 + i))
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    q = page_stream.stream_page_responses(spark, source, state, ckpt, max_files_per_trigger=1, available_now=False)
    while q.lastProgress is None:
        q.awaitTermination(0.5)
    q.stop()
    page_stream.stream_page_responses(spark, source, state, ckpt).awaitTermination()
    streamed = page_stream.streamed_products(spark, state)
    whole = spark.createDataFrame(rows, PAGE_ROWS)
    expected = pg.explode_products(whole, pg.accept_pages(whole))
    assert sorted(streamed.collect()) == sorted(expected.collect())
    assert streamed.count() == 48 + 48 + 10 + 48 + 48 + 5 + 48


def test_pages_are_dealt_to_tasks_before_their_bodies_are_parsed(spark, scratch):
    pages = page_stream.kept_pages(page_stream.page_stream(spark, scratch))
    plan = pages._jdf.queryExecution().analyzed().toString()
    assert plan.index(" AS kind") < plan.index("RepartitionByExpression [run_id")
