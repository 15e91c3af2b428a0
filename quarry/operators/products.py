"""Cleaning landed product records and merging them into the product table.

The product table is insert-only: a stored product never changes, and a product id not
yet stored is added once, from its first landed row in arrival order.  "First" is a
``min`` over a struct of the ordering columns, a plain grouped aggregate whose partial
(map-side) step collapses a product landed thousands of times before the shuffle, instead
of a window that would sort every copy.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.paging import parse_decimal, utc_date

PRODUCT_COLUMNS = [
    "product_id", "name", "price", "colour", "brand_name", "category_id", "is_selling_fast", "facet_groups",
]
PRODUCT_SCHEMA = (
    "product_id bigint, name string, price double, colour string, brand_name string, category_id bigint, "
    "is_selling_fast boolean, facet_groups array<struct<type:string,value:string>>"
)
ARRIVAL_COLUMNS = ["run_date", "landed_at", "batch_file"]


def reject_reason(landed: DataFrame):
    """Why a landed row cannot be loaded: ``null_id``, ``bad_price``, or null when it can."""
    value = F.col("price.current.value")
    return F.when(F.col("id").isNull(), F.lit("null_id")).when(parse_decimal(value).isNull(), F.lit("bad_price"))


def clean_products(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, rejects)``: product rows with arrival columns, and rejected rows with a reason."""
    tagged = landed.withColumn("reason", reject_reason(landed))
    clean = tagged.where(F.col("reason").isNull()).select(
        F.col("id").alias("product_id"),
        "name",
        parse_decimal(F.col("price.current.value")).alias("price"),
        "colour",
        F.col("brandName").alias("brand_name"),
        F.col("categoryId").alias("category_id"),
        F.col("isSellingFast").alias("is_selling_fast"),
        F.col("facetGroupings").alias("facet_groups"),
        *ARRIVAL_COLUMNS,
    )
    rejects = tagged.where(F.col("reason").isNotNull())
    return clean, rejects


def first_arrivals(clean: DataFrame, order: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per product id: the least row by ``order``, then the product columns, nulls first.

    ``keep`` names columns of ``order`` to return besides the product's own.
    """
    rest = [c for c in PRODUCT_COLUMNS if c not in ("product_id", *order)]
    key = F.struct(*[F.col(c) for c in order + rest])
    return (
        clean.groupBy("product_id")
        .agg(F.min(key).alias("first"))
        .select("product_id", *[F.col(f"first.{c}").alias(c) for c in [*PRODUCT_COLUMNS, *keep] if c != "product_id"])
    )


LANDED_ORDER = ["landed_at", "run_date", "batch_file", "category_id"]


def new_products(products: DataFrame, clean: DataFrame, order: list[str] = LANDED_ORDER) -> DataFrame:
    """Rows to append: ids not stored, each from its first clean row in arrival order."""
    unseen = clean.join(products.select("product_id"), "product_id", "left_anti")
    return first_arrivals(unseen, order).select(*PRODUCT_COLUMNS)


def new_products_with_day(products: DataFrame, clean: DataFrame) -> DataFrame:
    """The rows that loading day after day appends, with the ``run_date`` whose load adds each."""
    unseen = clean.join(products.select("product_id"), "product_id", "left_anti")
    return first_arrivals(unseen, ["run_date", *(c for c in LANDED_ORDER if c != "run_date")], keep=("run_date",))


def insert_new_products(products: DataFrame, clean: DataFrame, order: list[str] = LANDED_ORDER) -> DataFrame:
    """The product table after an insert-if-absent merge (stored rows win)."""
    return products.select(*PRODUCT_COLUMNS).unionByName(new_products(products, clean, order))


def append_new_products(table_path: str, clean: DataFrame, order: list[str] = LANDED_ORDER) -> DataFrame:
    """Append the unseen products to the Parquet product table at ``table_path`` and return it.

    Running it again on the same input appends nothing, so a retried load is safe.
    """
    spark = clean.sparkSession
    stored = spark.read.schema(PRODUCT_SCHEMA).parquet(table_path)
    new_products(stored, clean, order).write.mode("append").parquet(table_path)
    return spark.read.schema(PRODUCT_SCHEMA).parquet(table_path)


def refresh_products(products: DataFrame, clean: DataFrame) -> DataFrame:
    """The product table with every product as its latest clean row has it, and what changed.

    ``category_id`` stays as stored, since a product lands under several categories.  ``change``
    is ``new``, ``renamed`` (another name), ``updated`` (other columns only) or ``same``.
    """
    order = F.struct(*LANDED_ORDER, *[c for c in PRODUCT_COLUMNS if c not in ("product_id", *LANDED_ORDER)])
    latest = clean.groupBy("product_id").agg(F.max(order).alias("latest"))
    before = products.select("product_id", F.struct(*PRODUCT_COLUMNS[1:]).alias("stored"))
    both = before.join(latest, "product_id", "full_outer")
    known, landed = F.col("stored").isNotNull(), F.col("latest").isNotNull()

    def differs(column: str):
        return ~F.col(f"stored.{column}").eqNullSafe(F.col(f"latest.{column}"))

    others = [differs(c) for c in PRODUCT_COLUMNS if c not in ("product_id", "name", "category_id")]
    change = (
        F.when(~known, "new").when(~landed, "same").when(differs("name"), "renamed")
        .when(reduce(or_, others), "updated").otherwise("same")
    )
    values = {c: F.when(landed, F.col(f"latest.{c}")).otherwise(F.col(f"stored.{c}")) for c in PRODUCT_COLUMNS[1:]}
    values["category_id"] = F.when(known, F.col("stored.category_id")).otherwise(F.col("latest.category_id"))
    return both.select("product_id", *[v.alias(c) for c, v in values.items()], change.alias("change"))


def new_products_by_day(products: DataFrame, landed: DataFrame) -> DataFrame:
    """Per landed day: rows landed, rows rejected, products first added that day.

    Replaying the days in order, a product is added on the first day it has an accepted
    row, unless it was stored before; so one aggregate of first days replaces the loop.
    """
    tagged = landed.withColumn("reason", reject_reason(landed))
    per_day = tagged.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    accepted = tagged.where(F.col("reason").isNull()).select(F.col("id").alias("product_id"), "run_date")
    firsts = (
        accepted.join(products.select("product_id"), "product_id", "left_anti")
        .groupBy("product_id").agg(F.min("run_date").alias("run_date"))
        .groupBy("run_date").agg(F.count(F.lit(1)).alias("new_products"))
    )
    return per_day.join(firsts, "run_date", "left").select(
        "run_date", "landed", "rejected", F.coalesce("new_products", F.lit(0)).alias("new_products")
    )


def landed_quality_by_day(landed: DataFrame) -> DataFrame:
    """Per landed day: rows, distinct ids, duplicate rows, missing ids, bad prices, late rows, multi-category ids."""
    reason = reject_reason(landed)
    base = landed.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.count_if(reason == "bad_price").alias("bad_prices"),
        F.count_if(utc_date(F.col("landed_at")) > F.col("run_date")).alias("late_rows"),
    )
    # Distinct whole rows via a 96-bit fingerprint of the row's JSON (nulls written out, so
    # they compare equal): the shuffle carries 16 bytes per row instead of the row itself.
    # A false match needs a 96-bit collision within one day.
    text = F.to_json(F.struct(*[F.col(c) for c in landed.columns]), {
        "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    whole_rows = (
        landed.select("run_date", F.xxhash64(text).alias("h1"), F.hash(text).alias("h2"))
        .distinct()
        .groupBy("run_date").agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    multi = (
        landed.where(F.col("id").isNotNull())
        .groupBy("run_date", "id").agg(F.count_distinct("categoryId").alias("n"))
        .groupBy("run_date").agg(F.count_if(F.col("n") > 1).alias("multi_category_ids"))
    )
    return base.join(whole_rows, "run_date").join(multi, "run_date", "left").select(
        "run_date", "rows", "distinct_ids", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        "null_ids", "bad_prices", "late_rows", F.coalesce("multi_category_ids", F.lit(0)).alias("multi_category_ids"),
    )


def category_coverage(state: DataFrame, responses: DataFrame, landed: DataFrame, products: DataFrame) -> DataFrame:
    """Per stored category: crawl cursor against pages fetched, ids landed and products stored."""
    pages = responses.select("category_id", "run_id", "page_no").distinct().groupBy("category_id").agg(
        F.count(F.lit(1)).alias("page_requests"))
    ids = landed.where(F.col("id").isNotNull()).select(F.col("categoryId").alias("category_id"), "id").distinct() \
        .groupBy("category_id").agg(F.count(F.lit(1)).alias("landed_ids"))
    stored = products.groupBy("category_id").agg(F.count(F.lit(1)).alias("stored_products"))
    return (
        state.select("category_id", "complete", F.coalesce("offset", F.lit(0)).cast("bigint").alias("offset"))
        .join(pages, "category_id", "left")
        .join(ids, "category_id", "left")
        .join(stored, "category_id", "left")
        .select(
            "category_id", "complete", "offset",
            F.coalesce("page_requests", F.lit(0)).alias("page_requests"),
            F.coalesce("landed_ids", F.lit(0)).alias("landed_ids"),
            F.coalesce("stored_products", F.lit(0)).alias("stored_products"),
        )
    )


VERSION_COLUMNS = ["name", "price", "colour", "brand_name", "is_selling_fast"]


def product_history(clean: DataFrame) -> DataFrame:
    """Each product's successive landed versions, with the day each began and the day the next did.

    A day counts once, by its latest clean row (ties: greatest values, null lowest).  Days
    without the product don't end a version; one that returns after another is a new version.
    """
    latest = F.max(F.struct("landed_at", "price", "name", "colour", "brand_name", "is_selling_fast"))
    days = clean.groupBy("product_id", "run_date").agg(latest.alias("row")).select(
        "product_id", "run_date", F.struct(*[F.col(f"row.{c}").alias(c) for c in VERSION_COLUMNS]).alias("value"))
    by_day = Window.partitionBy("product_id").orderBy("run_date")
    # Before a product's first day there is no struct at all, which equals no version.
    changed = ~F.lag("value").over(by_day).eqNullSafe(F.col("value"))
    series = days.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(by_day).cast("int"))
    versions = series.groupBy("product_id", "version").agg(
        F.min("run_date").alias("valid_from"), F.count(F.lit(1)).alias("days"), F.first("value").alias("value"))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("version"))
    return versions.select(
        "product_id", "version", "valid_from", following.alias("valid_to"), "days",
        *[F.col(f"value.{c}").alias(c) for c in VERSION_COLUMNS])


def price_drift(products: DataFrame, clean: DataFrame) -> DataFrame:
    """Stored products whose landed prices differ from the stored price.

    The product table is insert-only, so later price changes in the feed never reach it;
    this report shows, per stored product with at least one differing clean landed row,
    how many landed rows there are, how many differ, the landed price range and the first
    and last landed day.
    """
    stored = products.select("product_id", F.col("price").alias("stored_price"))
    landed = clean.select("product_id", "price", "run_date").join(stored, "product_id")
    return (
        landed.groupBy("product_id", "stored_price")
        .agg(
            F.count(F.lit(1)).alias("landed_rows"),
            F.count_if(F.col("price") != F.col("stored_price")).alias("differing_rows"),
            F.min("price").alias("min_landed_price"),
            F.max("price").alias("max_landed_price"),
            F.min("run_date").alias("first_landed"),
            F.max("run_date").alias("last_landed"),
        )
        .where(F.col("differing_rows") > 0)
    )
