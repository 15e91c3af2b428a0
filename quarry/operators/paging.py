"""Paged product crawl: classify page responses, keep what the sequential loop would keep.

The crawler asks for up to five pages of 48 products per category and stops at the first
short, empty or failed page.  Planning every page up front and cutting afterwards gives the
same result as the loop, provided a page never holds more than the 48 rows asked for.  The
cut is a window over the pages of one (run, category), a group of at most ``calls`` rows,
so a hot category spreads over its runs instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import explode_elements

PAGE_SIZE = 48
PAGE_KEY = ["run_id", "category_id", "page_no"]
# A plain decimal number, optionally signed, with optional fraction, after trimming.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def parse_decimal(text: Column) -> Column:
    """Double value of a decimal text such as ``10``, ``12.5`` or `` 8.0 ``; null otherwise."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def product_id(text: Column) -> Column:
    """A product's id from its JSON text, quoted or not: a whole number, else null."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))


def distinct_pages(responses: DataFrame) -> DataFrame:
    """One row per (run, category, page): stored copies of a page are identical rows, so a hash
    ``distinct`` (combined map-side) replaces a keyed de-duplication that would sort the bodies."""
    return responses.distinct()


def classify(body: Column):
    """``(kind, n_products, reason)`` columns of a page body."""
    keys = F.json_object_keys(body)
    # Counted on the array that is exploded later, so a string that looks like one is no array.
    products = F.from_json(body, "products array<string>").getField("products")
    n = F.when(products.isNotNull(), F.size(products))
    reason = (
        F.when(keys.isNull(), F.lit("not_json"))
        .when(n.isNull(), F.lit("no_products"))
        .when((n > 0) & ~F.array_contains(keys, "categoryName"), F.lit("no_category_name"))
    )
    kind = (
        F.when(reason.isNotNull(), F.lit("error"))
        .when(n >= PAGE_SIZE, F.lit("full"))
        .when(n > 0, F.lit("short"))
        .otherwise(F.lit("empty"))
    )
    return kind, F.when(reason.isNull(), n).cast("int"), reason


def accept_pages(responses: DataFrame) -> DataFrame:
    """Kind of every page and whether the run keeps it.

    Kept: not an error, no page number missing before it, and no earlier error, short or
    empty page in the same (run, category).
    """
    kind, n, _ = classify(F.col("body"))
    # Copies are removed on a digest of the body instead of the body itself: the decision
    # needs only the page's kind and product count, so no body crosses this shuffle.
    others = [c for c in responses.columns if c != "body"]
    pages = responses.select(
        *others, F.sha2("body", 256).alias("body_digest"), kind.alias("kind"), n.alias("n_products")
    ).distinct()
    order = Window.partitionBy("run_id", "category_id").orderBy("page_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    stops_before = F.coalesce(F.max((F.col("kind") != "full").cast("int")).over(before), F.lit(0))
    no_gap = F.row_number().over(order) == F.col("page_no")
    kept = (F.col("kind") != "error") & (stops_before == 0) & no_gap
    return pages.select(*PAGE_KEY, "kind", "n_products", kept.alias("kept"))


PRODUCT_FIELDS = (
    "id string, name string, price string, colour string, brandName string, "
    "isSellingFast string, facetGroupings array<struct<type:string,value:string>>"
)


def kept_products(responses: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every product element of every kept page, with the raw element and its parsed fields."""
    kept = accepted.where("kept").select(*PAGE_KEY)
    return page_products(distinct_pages(responses).join(kept, PAGE_KEY, "left_semi"), "fetched_at")


def page_products(pages: DataFrame, *extra: str) -> DataFrame:
    """Every product element of the pages, raw and parsed; ``extra`` names page columns to keep."""
    parsed = F.from_json("body", "categoryName string, products array<string>")
    exploded = explode_elements(
        pages, [*PAGE_KEY, *extra, parsed.getField("categoryName").alias("category_name")],
        parsed.getField("products"), "element", pos_alias="position",
    )
    fields = F.from_json("element", PRODUCT_FIELDS)
    current = F.from_json(fields.getField("price"), "current string").getField("current")
    # A JSON number is read as it is; its text may have an exponent, which quoted prices must not have.
    number = F.from_json(current, "value double", {"allowNonNumericNumbers": "false"}).getField("value")
    price = F.coalesce(number, parse_decimal(F.from_json(current, "value string").getField("value")))
    return exploded.select(
        *PAGE_KEY,
        F.col("position").cast("int").alias("position"),
        product_id(fields.getField("id")).alias("id"),
        fields.getField("name").alias("name"),
        price.alias("price"),
        "category_name",
        fields.getField("colour").alias("colour"),
        fields.getField("brandName").alias("brand_name"),
        fields.getField("isSellingFast").try_cast("boolean").alias("is_selling_fast"),
        fields.getField("facetGroupings").alias("facet_groups"),
        "element",
        *extra,
    )


EXPLODED_COLUMNS = ["run_id", "category_id", "page_no", "position", "id", "name", "price", "category_name"]


def explode_products(responses: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per product of every kept page, stamped with the requested category and its name."""
    return kept_products(responses, accepted).select(*EXPLODED_COLUMNS)


def crawl_progress(responses: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per (run, category): rows accepted, full pages kept, whether it ended, and the next cursor."""
    # Copies of a page change neither its first number nor its offset, so bodies stay out of the shuffle.
    starts = responses.groupBy("run_id", "category_id").agg(
        F.min_by("request_offset", "page_no").alias("first_offset"),
        F.min("page_no").alias("first_page"),
    )
    totals = accepted.groupBy("run_id", "category_id").agg(
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("n_products"))), F.lit(0)).cast("bigint").alias("rows_accepted"),
        F.count_if(F.col("kept") & (F.col("kind") == "full")).cast("int").alias("total_pages"),
        F.coalesce(F.bool_or(F.col("kept") & F.col("kind").isin("short", "empty")), F.lit(False)).alias("complete"),
    )
    # The cursor of page 1; without page 1 it is recovered from the first page present.
    start = F.col("first_offset") - (F.col("first_page") - 1) * PAGE_SIZE
    return starts.join(totals, ["run_id", "category_id"]).select(
        "run_id", "category_id", start.alias("start_offset"), "rows_accepted", "total_pages", "complete",
        (start + F.col("rows_accepted")).alias("new_offset"),
    )


def listing_sizes(responses: DataFrame) -> DataFrame:
    """``(category_id, item_count)``: the size that a category's latest usable page gives for its listing."""
    kind, _, _ = classify(F.col("body"))
    size = F.from_json("body", "itemCount bigint").getField("itemCount")
    return (
        responses.select("category_id", "fetched_at", "run_id", "page_no", kind.alias("kind"), size.alias("size"))
        .where((F.col("kind") != "error") & (F.col("size") >= 0))
        .groupBy("category_id").agg(F.max_by("size", F.struct("fetched_at", "run_id", "page_no")).alias("item_count"))
    )


def union_batches(exploded: DataFrame) -> DataFrame:
    """The run's single batch: every category's products together, duplicates kept."""
    return exploded.select("category_id", "page_no", "position", "id", "name", "price", "category_name")


def crawl_error_pages(responses: DataFrame) -> DataFrame:
    """Pages that could not be used, with the reason, status code and body."""
    _, _, reason = classify(F.col("body"))
    return distinct_pages(responses).select(*PAGE_KEY, "status_code", reason.alias("reason"), "body").where(
        F.col("reason").isNotNull()
    )


def run_starts(responses: DataFrame) -> DataFrame:
    """``(run_id, run_start, run_date)``: a run's earliest fetch time and its UTC date."""
    return responses.groupBy("run_id").agg(F.min("fetched_at").alias("run_start")).select(
        "run_id", "run_start", utc_date(F.col("run_start")).alias("run_date")
    )


def crawl_run_summary(responses: DataFrame, accepted: DataFrame, progress: DataFrame) -> DataFrame:
    """Per run: categories, pages, kept and failed pages, rows accepted, categories finished."""
    pages = accepted.groupBy("run_id").agg(
        F.count_distinct("category_id").alias("categories"),
        F.count(F.lit(1)).alias("pages"),
        F.count_if("kept").alias("kept_pages"),
        F.count_if(F.col("kind") == "error").alias("error_pages"),
    )
    done = progress.groupBy("run_id").agg(
        F.sum("rows_accepted").cast("bigint").alias("rows_accepted"),
        F.count_if("complete").alias("completed"),
    )
    return run_starts(responses).join(pages, "run_id").join(done, "run_id").select(
        "run_id", "run_date", "categories", "pages", "kept_pages", "error_pages", "rows_accepted", "completed"
    )


def latest_run(responses: DataFrame) -> DataFrame:
    """One-row frame with the run whose first fetch is latest (ties: greatest id)."""
    return run_starts(responses).orderBy(F.col("run_start").desc(), F.col("run_id").desc()).limit(1).select("run_id")
