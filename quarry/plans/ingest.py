"""Crawl-run and daily-ingest jobs: the steps of one day's schedule as Spark writes.

Order matters for failure safety: a run's products are landed before its cursors move,
so a failure in between re-crawls pages instead of losing them, and the insert-only
product load absorbs the replay.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import categories as ct
from quarry.operators import paging as pg
from quarry.operators import products as pr
from quarry.sources.landed import land_batch, land_runs, scan_landed_json


def run_date_of(responses: DataFrame, run_id: int) -> str:
    """UTC date (``YYYY-MM-DD``) of a run's earliest fetch, the folder its batch lands in."""
    row = pg.run_starts(responses.where(F.col("run_id") == F.lit(run_id))).first()
    return row["run_date"].isoformat()


def land_run(responses: DataFrame, run_id: int, landed_root: str) -> DataFrame:
    """Land one run's kept products under its run date; returns what reading them back gives."""
    run = responses.where(F.col("run_id") == F.lit(run_id))
    products = pg.kept_products(run, pg.accept_pages(run))
    return land_batch(products, landed_root, run_date_of(responses, run_id), run_id)


@dataclass
class CrawlRun:
    batch: DataFrame
    landed: DataFrame
    crawl_state: DataFrame
    quarantine: DataFrame
    progress: DataFrame
    products: DataFrame


def _parsed_once(products: DataFrame, out: str) -> DataFrame:
    """The products from a table written now, so that each later step need not parse the pages again."""
    products.write.mode("overwrite").parquet(f"{out}/parsed")
    return products.sparkSession.read.schema(products.schema).parquet(f"{out}/parsed")


def fetch_products_run(responses: DataFrame, state: DataFrame, run_id: int, out: str) -> CrawlRun:
    """One crawl run over its page responses.

    Writes, in order: the parsed products (``out/parsed``), the landed batch (``out/landed``), the quarantined error pages, the
    per-category progress, and the advanced crawl state (``out/crawl_state``, a new table).
    """
    spark = responses.sparkSession
    run = responses.where(F.col("run_id") == F.lit(run_id))
    accepted = pg.accept_pages(run)
    products = _parsed_once(pg.kept_products(run, accepted), out)
    landed = land_batch(products, f"{out}/landed", run_date_of(responses, run_id), run_id)
    landed.count()
    pg.crawl_error_pages(run).write.mode("overwrite").parquet(f"{out}/quarantine")
    pg.crawl_progress(run, accepted).write.mode("overwrite").parquet(f"{out}/progress")
    progress = spark.read.parquet(f"{out}/progress")
    ct.advance_cursors(state, progress).write.mode("overwrite").parquet(f"{out}/crawl_state")
    return CrawlRun(
        batch=products.select(*pg.EXPLODED_COLUMNS),
        landed=landed,
        crawl_state=spark.read.parquet(f"{out}/crawl_state"),
        quarantine=spark.read.parquet(f"{out}/quarantine"),
        progress=progress,
        products=products,
    )


def clean_run_products(products: DataFrame, *more: str) -> tuple[DataFrame, DataFrame]:
    """``(clean, rejects)`` of crawled product elements: a null id or unusable price is rejected.

    ``more`` names further columns that the clean rows keep.
    """
    reason = F.when(F.col("id").isNull(), F.lit("null_id")).when(F.col("price").isNull(), F.lit("bad_price"))
    tagged = products.withColumn("reason", reason)
    clean = tagged.where(F.col("reason").isNull()).select(
        F.col("id").alias("product_id"), "name", "price", "colour", "brand_name", "category_id",
        "is_selling_fast", "facet_groups", "page_no", "position", *more,
    )
    return clean, tagged.where(F.col("reason").isNotNull()).drop("element")


RUN_ORDER = ["category_id", "page_no", "position"]


@dataclass
class DailyIngest:
    crawl: CrawlRun
    rejects: DataFrame
    products: DataFrame


def daily_ingest(trees: DataFrame, state: DataFrame | None, responses: DataFrame, products: DataFrame,
                 run_id: int, out: str) -> DailyIngest:
    """Seed cursors if there is no crawl state, crawl and land one run, then load its new products.

    The product table is copied to ``out/products`` and only new ids are appended to it,
    first row of each in crawl order (category, page, position); rerunning the same run
    appends nothing.
    """
    if state is None:
        state = ct.seed_categories(trees.sparkSession.createDataFrame([], ct.seed_rows(trees).schema),
                                   ct.seed_rows(trees))
    crawl = fetch_products_run(responses, state, run_id, out)
    clean, rejects = clean_run_products(crawl.products)
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    table = f"{out}/products"
    products.select(*pr.PRODUCT_COLUMNS).write.mode("overwrite").parquet(table)
    merged = pr.append_new_products(table, clean, RUN_ORDER)
    return DailyIngest(crawl, trees.sparkSession.read.parquet(f"{out}/rejects"), merged)


def bootstrap_catalog(trees: DataFrame, responses: DataFrame, out: str) -> DataFrame:
    """Set up a new installation: seed cursors, then apply every recorded run and load its products.

    Writes, in order, below ``out``: every run's landed batch, the rejects, the product table and
    the crawl state.  Returns the crawl state with the number of products stored per category.
    A cursor depends on its category's latest run alone and a product on its first clean
    row, so all runs are applied at once.
    """
    spark = responses.sparkSession
    accepted, starts = pg.accept_pages(responses), pg.run_starts(responses)
    crawled = _parsed_once(pg.kept_products(responses, accepted).join(starts, "run_id"), out)
    land_runs(crawled, f"{out}/landed")
    clean, rejects = clean_run_products(crawled, "run_start", "run_id")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    pr.first_arrivals(clean, ["run_start", "run_id", *RUN_ORDER]).select(*pr.PRODUCT_COLUMNS).write.mode("overwrite").parquet(f"{out}/products")
    state = ct.replay_crawl_runs(ct.seed_rows(trees), pg.crawl_progress(responses, accepted), starts)
    state.write.mode("overwrite").parquet(f"{out}/crawl_state")
    stored = spark.read.schema(pr.PRODUCT_SCHEMA).parquet(f"{out}/products").groupBy("category_id").agg(F.count(F.lit(1)).alias("products"))
    return spark.read.schema(state.schema).parquet(f"{out}/crawl_state").join(stored, "category_id", "left").select(
        *state.columns, F.coalesce("products", F.lit(0)).alias("products"))


DAY_ORDER = ["landed_at", "batch_file", "category_id"]


def load_landed_day(spark, landed_root: str, run_date: str, products_path: str, rejects_path: str,
                    multi_line: bool = False) -> DataFrame:
    """Clean one landed day and append its unseen products to the table at ``products_path``.

    Rejected rows (null id, unusable price) go to ``rejects_path/run_date=D`` with their
    reason; one bad row never blocks the rest.  Loading the same day again appends nothing
    and rewrites the same rejects.
    """
    landed = scan_landed_json(spark, landed_root, run_date, multi_line)
    clean, rejects = pr.clean_products(landed)
    rejects.write.mode("overwrite").parquet(f"{rejects_path}/run_date={run_date}")
    return pr.append_new_products(products_path, clean, DAY_ORDER)
