"""Category trees, cursors and the paged crawl, on hand-traced cases."""

import json

from pyspark.sql import functions as F
from quarry.operators import paging as pg

PAGE_SCHEMA = (
    "run_id bigint, category_id bigint, page_no int, request_offset bigint, fetched_at timestamp, "
    "received_at timestamp, status_code int, body string"
)


def _page(n, name=True):
    body = {"products": [{"id": i, "name": f"p{i}", "price": {"current": {"value": 1.5}}} for i in range(n)]}
    if name:
        body["categoryName"] = "Cat"
    return json.dumps(body)


ERROR = '{"message": "rate limit"}'


def _responses(spark, cases):
    rows = []
    for cat, (start, pages) in cases.items():
        for page_no, body in enumerate(pages, start=1):
            rows.append((1, cat, page_no, start + (page_no - 1) * 48, None, None, 200, body))
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_paging_golden_cases(spark):
    cases = {
        1: (0, [_page(48)] * 6),
        2: (0, [_page(48), _page(20), _page(48)]),
        3: (0, [_page(48), _page(48), _page(0)]),
        4: (0, [_page(0)]),
        5: (0, [_page(48), ERROR, _page(48)]),
        6: (96, [ERROR]),
        7: (240, [_page(10)]),
        8: (0, [_page(3, name=False)]),
    }
    responses = _responses(spark, cases)
    progress = {r.category_id: (r.rows_accepted, r.new_offset, r.total_pages, r.complete)
                for r in pg.crawl_progress(responses, pg.accept_pages(responses)).collect()}
    assert progress[1] == (288, 288, 6, False)
    assert progress[2] == (68, 68, 1, True)
    assert progress[3] == (96, 96, 2, True)
    assert progress[4] == (0, 0, 0, True)
    assert progress[5] == (48, 48, 1, False)
    assert progress[6] == (0, 96, 0, False)
    assert progress[7] == (10, 250, 0, True)
    assert progress[8] == (0, 0, 0, False)
    exploded = pg.explode_products(responses, pg.accept_pages(responses))
    assert exploded.count() == 288 + 68 + 96 + 48 + 10


def test_gap_counts_as_error(spark):
    rows = [(1, 9, 1, 0, None, None, 200, _page(48)), (1, 9, 3, 96, None, None, 200, _page(48))]
    accepted = {r.page_no: r.kept for r in pg.accept_pages(spark.createDataFrame(rows, PAGE_SCHEMA)).collect()}
    assert accepted == {1: True, 3: False}


def test_error_reasons(spark):
    rows = [(1, 1, i, 0, None, None, 500, b) for i, b in enumerate(
        ["", "<html>x</html>", "[1, 2]", ERROR, _page(2, name=False), '{"products": null}', _page(0, name=False)], 1)]
    got = {r.page_no: r.reason for r in pg.crawl_error_pages(spark.createDataFrame(rows, PAGE_SCHEMA)).collect()}
    assert got == {1: "not_json", 2: "not_json", 3: "not_json", 4: "no_products", 5: "no_category_name",
                   6: "no_products"}


def _tree(children):
    return json.dumps({"brands": [{"children": children}]})


STATE = "category_id bigint, web_url string, category_name string, complete boolean, offset bigint"


def test_page_body_edge_cases(spark):
    """A string is no products array; numbers keep their value however they are written."""
    import json

    full = [{"id": 1, "price": {"current": {"value": 12500000.5}}}, {"id": 2, "price": {"current": {"value": "1e5"}}},
            {"id": 3, "price": {"current": {"value": "12.5"}}}, {"id": 4, "price": {"current": {"value": "NaN"}}}]
    bodies = [json.dumps({"categoryName": "c", "products": p}) for p in ("[1,2]", full)]
    rows = spark.createDataFrame([(1, i, 1, 0, 200, b) for i, b in enumerate(bodies)],
                                 "run_id long, category_id long, page_no int, request_offset long, status_code int, body string")
    from pyspark.sql import functions as F

    from quarry.operators import paging

    pages = rows.withColumn("fetched_at", F.current_timestamp())
    accepted = paging.accept_pages(pages)
    assert {r.category_id: r.kind for r in accepted.collect()} == {0: "error", 1: "short"}
    assert {r.id: r.price for r in paging.explode_products(pages, accepted).collect()} == {1: 12500000.5, 2: None, 3: 12.5, 4: None}


def _at(day, hour=0):
    import datetime as dt

    return dt.datetime(2026, 1, day, hour)


def test_landing_keeps_every_element(spark, scratch):
    """Odd elements made up for the test: none is lost, ids may be quoted, stale keys are replaced."""
    from quarry.sources.landed import land_batch

    elements = ['{"id": "12", "name": "a", "price": {"current": {"value": 12500000.5}}}', None, "null", "{}",
                '{"id": 3, "categoryId": 99, "name": "x\\ny", "categoryName": "stale"}']
    batch = spark.createDataFrame([(e, 7, "Seven") for e in elements], "element string, category_id long, category_name string")
    landed = land_batch(batch, scratch, "2026-01-02", 5).collect()
    assert sorted((r.id or 0, r.name or "") for r in landed) == [(0, ""), (0, ""), (0, ""), (3, "x\ny"), (12, "a")]
    assert {(r.categoryId, r.categoryName, str(r.run_date)) for r in landed} == {(7, "Seven", "2026-01-02")}
    lines = [r.value for r in spark.read.text(f"{scratch}/run_date=2026-01-02/run_id=5").collect()]
    assert not any("stale" in line for line in lines) and any("12500000.5" in line for line in lines)


def test_progress_shuffles_no_bodies(spark):
    responses = _responses(spark, {1: (0, [_page(48), _page(3)])})
    plan = pg.crawl_progress(responses, pg.accept_pages(responses))._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Aggregate" in line and " body#" in line for line in plan.splitlines())


def _catalog(spark):
    link = {"link": {"categoryId": 7, "webUrl": "https://shop.example/us/new-look/cat/"}}
    trees = spark.createDataFrame([(1, _at(1), _tree([link]))], "tree_id bigint, fetched_at timestamp, body string")
    rows = [(run, cat, 1, 0, _at(day), None, 200, _page(n)) for run, cat, day, n in ((2, 7, 1, 2), (1, 7, 2, 4), (2, 8, 1, 3))]
    return trees, spark.createDataFrame(rows, PAGE_SCHEMA)


def test_new_installation(spark, scratch):
    from quarry.plans.ingest import bootstrap_catalog

    state = bootstrap_catalog(*_catalog(spark), scratch).collect()
    # Run 2 came first: products 0 and 1 are of category 7, 2 of category 8, and 3 came with run 1.
    assert [(r.category_id, r.complete, r.offset, r.products) for r in state] == [(7, True, 4, 3)]
    assert spark.read.text(f"{scratch}/landed").count() == 9


def test_daily_run_without_a_crawl_state(spark, scratch):
    from quarry.operators.products import PRODUCT_SCHEMA
    from quarry.plans.ingest import daily_ingest

    trees, responses = _catalog(spark)
    day = daily_ingest(trees, None, responses, spark.createDataFrame([], PRODUCT_SCHEMA), 1, scratch)
    assert sorted(r.product_id for r in day.products.collect()) == [0, 1, 2, 3]
    assert [(r.category_id, r.offset, r.complete) for r in day.crawl.crawl_state.collect()] == [(7, 4, True)]


def test_landed_elements_keep_their_own_text(spark):
    """Repeated keys, the spelling of numbers and nested keys stay; only the two stamps are new."""
    from quarry.sources.landed import stamped_element

    stamps = '"categoryId":7,"categoryName":"C"}'
    expected = {
        '{"id":1,"id":1,"name":"a"}': '{"id":1,"id":1,"name":"a",',
        '{"price":12.50,"categoryName":"old","x":1e2}': '{"price":12.50,"x":1e2,',
        '{"categoryId":null,"id":3}': '{"categoryId":null,"id":3,',
        '{"n":{"categoryName":"in"}}': '{"n":{"categoryName":"in"},',
        '{"t":"\\"categoryName\\": 3",\n"categoryName":"a,}b"}': '{"t":"\\"categoryName\\": 3",',
        "{}": "{", "null": "{", '{"categoryId":5}': "{",
    }
    rows = spark.createDataFrame([(e,) for e in expected], "element string")
    found = rows.select("element", stamped_element(F.col("element"), F.lit(7), F.lit("C")).alias("line"))
    assert dict(map(tuple, found.collect())) == {e: start + stamps for e, start in expected.items()}
    read = found.select(F.from_json("line", "id long, categoryId long, categoryName string").alias("r")).select("r.*")
    assert all((r.categoryId, r.categoryName) == (7, "C") for r in read.collect())
