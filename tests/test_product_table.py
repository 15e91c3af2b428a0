"""The bucketed product table; all products are made up."""

import uuid

from quarry.operators import products as pr
from quarry.sources import product_table as pt

BUCKETS = 8


def products_of(spark, rows):
    return spark.createDataFrame(rows, "product_id long, name string, price double, day int").selectExpr(
        "product_id", "name", "price", "cast(null as string) as colour", "'b' as brand_name", "7L as category_id", "true as is_selling_fast",
        "cast(null as array<struct<type:string,value:string>>) as facet_groups",
        "date_from_unix_date(day) as run_date", "timestamp_seconds(day) as landed_at", "'f' as batch_file")


def test_load_leaves_stored_rows_in_place(spark, scratch):
    name = f"products_{uuid.uuid4().hex[:8]}"
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.sql(f"create database {name} location '{scratch}'")
    table = f"{name}.stored"
    try:
        pt.create_product_table(products_of(spark, [(i, "old", 1.0, 0) for i in range(50)]), table, BUCKETS)
        clean = products_of(spark, [(3, "again", 2.0, 1), (60, "late", 3.0, 2), (60, "first", 4.0, 1), (61, None, 5.0, 1)])
        plan = pr.new_products(spark.table(table), clean)._jdf.queryExecution().executedPlan().toString()
        # The one shuffle is that of the landed rows.
        exchange, scan = (next(i for i, line in enumerate(plan.splitlines()) if word in line) for word in ("Exchange", "Scan parquet"))
        assert plan.count("Exchange") == 1 and exchange < scan, plan
        for _ in range(2):
            loaded = pt.load_products(table, clean, BUCKETS)
            assert loaded.count() == 52
        rows = {r.product_id: (r.name, r.price) for r in loaded.collect()}
        assert rows[3] == ("old", 1.0) and rows[60] == ("first", 4.0) and rows[61] == (None, 5.0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.sql(f"drop database {name} cascade")
