"""Cleaning and insert-only merging of landed products."""

from quarry.operators import products as pr

LANDED = (
    "run_date date, landed_at timestamp, batch_file string, id bigint, name string, "
    "price struct<current:struct<value:string,text:string>,previous:struct<value:string,text:string>,currency:string>, "
    "colour string, brandName string, isSellingFast boolean, facetGroupings array<struct<type:string,value:string>>, "
    "categoryId bigint, categoryName string"
)


def _row(day, at, pid, value, cat=1):
    import datetime as dt
    price = None if value == "missing" else ((value, None), None, "USD")
    return (dt.date(2026, 1, day), dt.datetime(2026, 1, day, at), "f.json", pid, f"n{pid}", price, None, None, None,
            None, cat, "c")


def test_clean_rejects_with_reasons(spark):
    rows = [_row(1, 1, 1, "10"), _row(1, 1, 2, " 12.5 "), _row(1, 1, 3, "n/a"), _row(1, 1, 4, "missing"),
            _row(1, 1, None, "3"), _row(1, 1, 5, "12,50"), _row(1, 1, 6, "")]
    clean, rejects = pr.clean_products(spark.createDataFrame(rows, LANDED))
    assert {r.product_id: r.price for r in clean.collect()} == {1: 10.0, 2: 12.5}
    assert {(r.id, r.reason) for r in rejects.collect()} == {
        (3, "bad_price"), (4, "bad_price"), (None, "null_id"), (5, "bad_price"), (6, "bad_price")}


def test_insert_if_absent_golden(spark, scratch):
    stored = spark.createDataFrame([(1, "one", 10.0, None, None, 1, None, None)], pr.PRODUCT_SCHEMA)
    rows = [_row(1, 1, 1, "12.0"), _row(1, 2, 2, "5.0"), _row(2, 1, 2, "6.0")]
    clean, _ = pr.clean_products(spark.createDataFrame(rows, LANDED))
    merged = {r.product_id: r.price for r in pr.insert_new_products(stored, clean).collect()}
    assert merged == {1: 10.0, 2: 5.0}
    path = f"{scratch}/products"
    stored.write.parquet(path)
    first = {r.product_id: r.price for r in pr.append_new_products(path, clean).collect()}
    again = pr.append_new_products(path, clean)
    assert first == {1: 10.0, 2: 5.0} and again.count() == 2


def test_new_products_by_day(spark):
    stored = spark.createDataFrame([(1, "one", 10.0, None, None, 1, None, None)], pr.PRODUCT_SCHEMA)
    rows = [_row(1, 1, 1, "1"), _row(1, 1, 2, "1"), _row(2, 1, 2, "1"), _row(2, 1, 3, "x"), _row(3, 1, 4, "1")]
    got = {r.run_date.day: (r.landed, r.rejected, r.new_products)
           for r in pr.new_products_by_day(stored, spark.createDataFrame(rows, LANDED)).collect()}
    assert got == {1: (2, 0, 1), 2: (2, 1, 0), 3: (1, 0, 1)}


def test_history_of_versions(spark):
    rows = [_row(1, 1, 1, "5"), _row(1, 2, 1, "6"), _row(3, 1, 1, "6"), _row(4, 1, 1, "7"), _row(5, 1, 1, "6"), _row(5, 1, 1, "6")]
    clean, _ = pr.clean_products(spark.createDataFrame(rows, LANDED))
    got = [(r.version, r.price, r.valid_from.day, r.valid_to and r.valid_to.day, r.days)
           for r in pr.product_history(clean).orderBy("version").collect()]
    assert got == [(1, 6.0, 1, 4, 2), (2, 7.0, 4, 5, 1), (3, 6.0, 5, None, 1)]


def test_landed_array_files(spark, scratch):
    """Files of one JSON array each load like JSON Lines, and the archive holds each record once."""
    import os

    from quarry.plans.ingest import load_landed_day
    from quarry.sources.landed import archive_landed

    record = '{"landed_at": "2026-01-01T02:00:00.000005Z", "batch_file": "f", "id": 4, "name": "", "price": {"current": {"value": "3"}}}'
    os.makedirs(f"{scratch}/landed/run_date=2026-01-01")
    for name, array in (("a", f"[{record},\n{record}]"), ("b", f"[{record}, {{}}]")):
        with open(f"{scratch}/landed/run_date=2026-01-01/{name}.json", "w") as file:
            file.write(array)
    got = archive_landed(spark, f"{scratch}/landed", f"{scratch}/archive").collect()
    assert sorted((r.id or 0, r.name, r.landed_at and r.landed_at.microsecond, r.copies) for r in got) == [(0, None, None, 1), (4, "", 5, 3)]
    spark.createDataFrame([], pr.PRODUCT_SCHEMA).write.parquet(f"{scratch}/products")
    loaded = load_landed_day(spark, f"{scratch}/landed", "2026-01-01", f"{scratch}/products", f"{scratch}/rejects", multi_line=True)
    assert [(r.product_id, r.price) for r in loaded.collect()] == [(4, 3.0)]


def test_catalog_from_csv(spark, scratch):
    """Names made up for the test: white space, quotes, line breaks, empty and null."""
    from quarry.sources.tables import scan_catalog

    names = [" a ", 'b "c", d', "e\r\nf\\", "", None, "\u00e9\U0001f600"]
    rows = spark.createDataFrame(list(enumerate(names)), "product_id long, name string")
    options = {"escape": '"', "quoteAll": "true", "multiLine": "true", "lineSep": "\n", "nullValue": "\0", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    rows.write.options(**options).csv(f"{scratch}/csv")
    assert [r.name for r in scan_catalog(spark, "csv", f"{scratch}/csv", options).orderBy("product_id").collect()] == names
