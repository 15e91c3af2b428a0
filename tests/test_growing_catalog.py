"""Index segments, refreshed vectors and similar products against rebuilds and brute force; all rows are made up."""

import numpy as np
import pytest
from quarry.operators import products as pr
from quarry.plans import index_build as ib
from quarry.plans import index_segments as sg

LOADS = {
    "a": [(1, "red mugs"), (2, "The"), (3, None)],
    "b": [(4, "red red mug"), (5, "blue pan")],
    "c": [(6, "")],
    "d": [(7, "pans and mugs"), (1, "sold before under another name")],
}
TABLES = ("postings", "doc_stats", "corpus_stats", "document_frequencies", "metadata")


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_segments_equal_a_rebuild_after_every_load(spark, scratch):
    def load(name):
        return spark.createDataFrame([(*r, name) for r in LOADS[name]], "product_id long, name string, segment string")

    stored = {}
    for name in LOADS:
        stored = {**dict(LOADS[name]), **stored}
        for _ in range(2):  # a repeated load changes nothing
            assert sg.add_segments(load(name), scratch) == [name]
            grown = sg.read_segments(spark, scratch)
        rebuilt = ib.build_index(spark.createDataFrame(list(stored.items()), "product_id long, name string"))
        for table in TABLES:
            assert rows_of(getattr(grown, table)) == rows_of(getattr(rebuilt, table)), (name, table)
    assert rows_of(sg.read_segments(spark, scratch, until="a").document_frequencies) == [("mug", 1), ("red", 1)]
    terms = {(r.segment, r.term): (r.products, r.df, r.n_docs, r.n_tokens) for r in sg.terms_by_segment(spark, scratch).collect()}
    assert terms["b", "red"] == (1, 2, 5, 7) and terms["d", "mug"] == (1, 3, 7, 9)
    sg.merge_segments(spark, scratch, f"{scratch}-merged", "all")
    merged = sg.read_segments(spark, f"{scratch}-merged")
    for table in TABLES:
        assert rows_of(getattr(merged, table)) == rows_of(getattr(grown, table)), table


def test_refreshed_products_and_their_index(spark, scratch):
    """A renamed, an updated, an unchanged, a new and an unlanded product; the latest row wins."""
    stored = [(1, "red mug", 1.0, 5), (2, "pan", 2.0, 5), (3, "lid", 3.0, 5), (4, "red cup", 4.0, 5)]
    landed = [(1, "blue mug", 9.0, 6, 2), (1, "red mug", 1.0, 5, 1), (2, "pan", 2.5, 5, 1), (3, "lid", 3.0, 7, 3), (6, None, 6.0, 9, 1), (6, "old", 6.0, 8, 1)]
    rest = ["null as colour", "'b' as brand_name", "true as is_selling_fast", "cast(null as array<struct<type:string,value:string>>) as facet_groups"]
    products = spark.createDataFrame(stored, "product_id long, name string, price double, category_id long").selectExpr("*", *rest)
    clean = spark.createDataFrame(landed, "product_id long, name string, price double, category_id long, day int").selectExpr(
        "*", *rest, "date_from_unix_date(day) as run_date", "timestamp_seconds(day) as landed_at", "'f' as batch_file")
    refreshed = pr.refresh_products(products, clean)
    got = sorted(tuple(r) for r in refreshed.select("product_id", "name", "price", "category_id", "change").collect())
    assert got == [(1, "blue mug", 9.0, 5, "renamed"), (2, "pan", 2.5, 5, "updated"), (3, "lid", 3.0, 5, "same"),
                   (4, "red cup", 4.0, 5, "same"), (6, None, 6.0, 9, "new")]
    assert {r.change for r in pr.refresh_products(refreshed, clean).collect()} == {"same"}
    old = ib.write_index(products, f"{scratch}/old")
    updated = ib.update_index(old, refreshed, refreshed.where("change in ('new', 'renamed')"), f"{scratch}/new")
    rebuilt = ib.build_index(refreshed)
    for table in (*TABLES, "term_weights"):
        assert rows_of(getattr(updated, table)) == rows_of(getattr(rebuilt, table)), table


def test_new_products_carry_the_day_that_adds_them(spark):
    rows = [(1, "early day, late file", 2.0, "2026-01-01", "2026-01-09"), (1, "late day", 1.0, "2026-01-02", "2026-01-02"), (2, "stored", 1.0, "2026-01-01", "2026-01-01")]
    clean = spark.createDataFrame(rows, "product_id long, name string, price double, run_date string, landed_at string").selectExpr(
        "product_id", "name", "price", "null as colour", "null as brand_name", "7L as category_id", "true as is_selling_fast", "null as facet_groups",
        "date(run_date) as run_date", "timestamp(landed_at) as landed_at", "'f' as batch_file")
    found = pr.new_products_with_day(spark.createDataFrame([(2,)], "product_id long"), clean).collect()
    assert [(r.product_id, r.name, str(r.run_date)) for r in found] == [(1, "early day, late file", "2026-01-01")]
