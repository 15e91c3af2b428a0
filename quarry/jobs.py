"""Runnable jobs: each takes a session and the folder holding the catalog tables.

Every job reads the whole tables it needs and returns a lazy DataFrame; jobs that must
store tables (an index, a crawl state, landed files) write them below the session's
checkpoint folder, which on a cluster is shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import categories as ct
from quarry.operators import dense as dn
from quarry.operators import embeddings as emb
from quarry.operators import index as ix
from quarry.operators import lexical as lx
from quarry.operators import paging as pg
from quarry.operators import products as pr
from quarry.operators import similar as sm
from quarry.plans import crawl_audit as ca
from quarry.plans import ingest
from quarry.plans import reports as rp
from quarry.plans import index_build as ib
from quarry.plans import index_segments as sg
from quarry.plans import search as sr
from quarry.plans import suggestions
from quarry.session import work_dir
from quarry.sources.tables import Tables


# ---- index ---------------------------------------------------------------------------

def tokenize_names(spark: SparkSession, folder: str) -> DataFrame:
    return ix.tokenize_names(Tables(spark, folder).products)


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    return ix.remove_stopwords(ix.tokenize_names(Tables(spark, folder).products))


def stem_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return ix.stem_vocabulary(remove_stopwords(spark, folder))


def analyze_names(spark: SparkSession, folder: str) -> DataFrame:
    return ix.analyze_names(Tables(spark, folder).products)


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return ib.build_index(Tables(spark, folder).products).postings


def doc_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Analyzed name lengths; stemming keeps the number of tokens, so it is left out."""
    return ix.doc_lengths(remove_stopwords(spark, folder))


def unique_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ib.build_index(Tables(spark, folder).products).doc_stats


def corpus_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ix.corpus_stats(doc_lengths(spark, folder))


def document_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return ib.build_index(Tables(spark, folder).products).document_frequencies


def inverted_index_map(spark: SparkSession, folder: str) -> DataFrame:
    return ix.inverted_index_map(ib.build_index(Tables(spark, folder).products).postings)


def product_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return ix.product_metadata(Tables(spark, folder).products)


def normalized_tf(spark: SparkSession, folder: str) -> DataFrame:
    index = ib.build_index(Tables(spark, folder).products)
    return lx.normalized_tf(index.postings, index.lengths())


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    index = ib.build_index(Tables(spark, folder).products)
    return lx.idf_weights(index.document_frequencies, index.corpus_stats)


def bm25_term_weights(spark: SparkSession, folder: str) -> DataFrame:
    return ib.build_index(Tables(spark, folder).products).term_weights.drop("bucket")


def build_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all index tables to a fresh folder and return the stored postings."""
    return ib.write_index(Tables(spark, folder).products, work_dir(spark, "index")).postings


def index_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Store the index, open its folder anew with declared schemas and return the postings."""
    path = work_dir(spark, "index")
    ib.write_index(Tables(spark, folder).products, path)
    return ib.read_index(spark, path).postings


# ---- lexical search -------------------------------------------------------------------

def _queries(spark: SparkSession, folder: str) -> DataFrame:
    return lx.distinct_queries(Tables(spark, folder).search_requests)


def analyze_queries(spark: SparkSession, folder: str) -> DataFrame:
    return lx.analyze_queries(_queries(spark, folder))


def query_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return lx.query_term_counts(analyze_queries(spark, folder))


def _query_side(spark: SparkSession, folder: str):
    index = stored_index(spark, folder)
    terms = lx.query_terms(analyze_queries(spark, folder))
    weights = lx.query_term_weights(terms, index.document_frequencies, index.corpus_stats)
    return index, terms.drop("first_pos"), weights


def query_term_weights(spark: SparkSession, folder: str) -> DataFrame:
    return _query_side(spark, folder)[2].drop("first_pos")


def match_postings(spark: SparkSession, folder: str) -> DataFrame:
    index, counts, _ = _query_side(spark, folder)
    return lx.match_postings(counts, index.postings, index.lengths())


def bm25_scores(spark: SparkSession, folder: str) -> DataFrame:
    index, _, weights = _query_side(spark, folder)
    return lx.bm25_scores(weights, index.term_weights, bounds=index.weight_bounds)


def bm25_term_contributions(spark: SparkSession, folder: str) -> DataFrame:
    index, _, weights = _query_side(spark, folder)
    return lx.bm25_term_contributions(weights, index.term_weights)


def bm25_top_n(spark: SparkSession, folder: str) -> DataFrame:
    index, _, weights = _query_side(spark, folder)
    return lx.bm25_top_n(lx.leading_scores(weights, index.term_weights, index.weight_bounds, 10), 10)


def attach_names(spark: SparkSession, folder: str) -> DataFrame:
    return lx.attach_names(bm25_top_n(spark, folder), ix.product_metadata(Tables(spark, folder).products))


def stored_index(spark: SparkSession, folder: str) -> ib.LexicalIndex:
    """Build the index over the product table and store it, as searches run on a stored index.

    Every index table is then a file scan; a lazily built index would re-run the token
    pipeline inside each derived table and corpus constant.
    """
    return ib.write_index(Tables(spark, folder).products, work_dir(spark, "index"))


def search_bm25(spark: SparkSession, folder: str) -> DataFrame:
    return sr.search_bm25(stored_index(spark, folder), Tables(spark, folder).search_requests, n=10)


def search_bm25_drop_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    return sr.search_bm25(stored_index(spark, folder), Tables(spark, folder).search_requests, n=10,
                          drop_stopwords=True)


# ---- dense search ---------------------------------------------------------------------

def vector_norms(spark: SparkSession, folder: str) -> DataFrame:
    return dn.vector_norms(Tables(spark, folder).product_vectors)


def cosine_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return dn.cosine_scores(t.query_vectors, t.product_vectors)


def dense_top_n(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return dn.dense_top_n(t.query_vectors, dn.dense_candidates(t.product_vectors, t.products), n=10, skip=1)


def search_dense(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sr.search_dense(t.query_vectors, t.product_vectors, t.products, n=10, skip=1)


# ---- categories and crawl state ------------------------------------------------------

def flatten_categories(spark: SparkSession, folder: str) -> DataFrame:
    return ct.flatten_categories(Tables(spark, folder).category_trees)


def dedupe_categories(spark: SparkSession, folder: str) -> DataFrame:
    return ct.dedupe_categories(flatten_categories(spark, folder))


def category_names(spark: SparkSession, folder: str) -> DataFrame:
    return ct.category_names(flatten_categories(spark, folder))


def category_tree_changes(spark: SparkSession, folder: str) -> DataFrame:
    return ct.category_tree_changes(Tables(spark, folder).category_trees, dedupe_categories(spark, folder))


def seed_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert fresh cursors from the latest tree and store the result as a new crawl-state table."""
    t = Tables(spark, folder)
    seeded = ct.seed_categories(t.crawl_state, ct.seed_rows(t.category_trees))
    return _store(seeded, work_dir(spark, "crawl-state"))


def pending_categories(spark: SparkSession, folder: str) -> DataFrame:
    return ct.pending_categories(Tables(spark, folder).crawl_state)


def plan_page_requests(spark: SparkSession, folder: str) -> DataFrame:
    return ct.plan_page_requests(Tables(spark, folder).crawl_state)


def _store(frame: DataFrame, path: str) -> DataFrame:
    """Write a table and return it read back, cutting the lineage behind it."""
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


# ---- paged crawl ---------------------------------------------------------------------

def accept_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pg.accept_pages(Tables(spark, folder).page_responses)


def explode_products(spark: SparkSession, folder: str) -> DataFrame:
    responses = Tables(spark, folder).page_responses
    return pg.explode_products(responses, pg.accept_pages(responses))


def crawl_progress(spark: SparkSession, folder: str) -> DataFrame:
    responses = Tables(spark, folder).page_responses
    return pg.crawl_progress(responses, pg.accept_pages(responses))


def crawl_error_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine unusable pages as a table and return it."""
    return _store(pg.crawl_error_pages(Tables(spark, folder).page_responses), work_dir(spark, "quarantine"))


def crawl_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    responses = Tables(spark, folder).page_responses
    accepted = pg.accept_pages(responses)
    return pg.crawl_run_summary(responses, accepted, pg.crawl_progress(responses, accepted))


def _latest_run_id(responses: DataFrame) -> int:
    return pg.latest_run(responses).first()["run_id"]


def _one_run(responses: DataFrame, run_id: int) -> DataFrame:
    return responses.where(F.col("run_id") == F.lit(run_id))


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's batch, every category together."""
    responses = Tables(spark, folder).page_responses
    run = _one_run(responses, _latest_run_id(responses))
    return pg.union_batches(pg.explode_products(run, pg.accept_pages(run)))


def advance_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the latest run's progress to the stored cursors; store the result as a new table."""
    t = Tables(spark, folder)
    responses = t.page_responses
    run = _one_run(responses, _latest_run_id(responses))
    progress = pg.crawl_progress(run, pg.accept_pages(run))
    return _store(ct.advance_cursors(t.crawl_state, progress), work_dir(spark, "crawl-state"))


def replay_crawl_runs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    responses = t.page_responses
    progress = pg.crawl_progress(responses, pg.accept_pages(responses))
    return ct.replay_crawl_runs(t.crawl_state, progress, pg.run_starts(responses))


def land_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Land the latest run's products under its run date and return them read back."""
    responses = Tables(spark, folder).page_responses
    return ingest.land_run(responses, _latest_run_id(responses), work_dir(spark, "landed"))


def fetch_products_run(spark: SparkSession, folder: str) -> DataFrame:
    """The latest crawl run end to end: land, advance cursors, quarantine errors."""
    t = Tables(spark, folder)
    responses = t.page_responses
    result = ingest.fetch_products_run(
        responses, t.crawl_state, _latest_run_id(responses), work_dir(spark, "crawl-run")
    )
    return result.batch


# ---- products ------------------------------------------------------------------------

def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every landed row; rejected rows are stored with their reason beside the result."""
    clean, rejects = pr.clean_products(Tables(spark, folder).landed_products)
    rejects.write.mode("overwrite").parquet(work_dir(spark, "rejects"))
    return clean


def insert_new_products(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every clean landed row into a working copy of the product table, appending only new ids."""
    t = Tables(spark, folder)
    path = work_dir(spark, "products")
    t.products.select(*pr.PRODUCT_COLUMNS).write.parquet(path)
    return pr.append_new_products(path, pr.clean_products(t.landed_products)[0])


def new_products_by_day(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pr.new_products_by_day(t.products, t.landed_products)


def landed_quality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return pr.landed_quality_by_day(Tables(spark, folder).landed_products)


def category_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pr.category_coverage(t.crawl_state, t.page_responses, t.landed_products, t.products)


def refresh_index_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Insert all unseen landed products, then rebuild the index over the grown table."""
    merged = insert_new_products(spark, folder)
    return ib.write_index(merged, work_dir(spark, "index")).postings


def refresh_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Bring stored products up to date and index the new and renamed ones.

    Besides the refreshed table, its index, the names to encode again and the rejected rows are stored.
    """
    t = Tables(spark, folder)
    clean, rejects = pr.clean_products(t.landed_products)
    out = work_dir(spark, "refreshed")
    rejects.write.parquet(f"{out}/rejects")
    refreshed = _store(pr.refresh_products(t.products, clean), f"{out}/products")
    renamed = _store(refreshed.where(F.col("change").isin("new", "renamed")).select("product_id", "name"), f"{out}/to-encode")
    ib.update_index(stored_index(spark, folder), refreshed, renamed, f"{out}/index")
    return refreshed


def index_daily_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Index the stored products, then add each landed day's new ones as a segment of its own.

    The terms that each day brings, with document frequencies and totals after its load.
    """
    t = Tables(spark, folder)
    out = work_dir(spark, "daily-loads")
    stored_rows = t.products.select(*pr.PRODUCT_COLUMNS)
    new = _store(pr.new_products_with_day(stored_rows, pr.clean_products(t.landed_products)[0]), f"{out}/new-products")
    stored_rows.write.parquet(f"{out}/products")
    new.select(*pr.PRODUCT_COLUMNS).write.mode("append").parquet(f"{out}/products")
    # Days are named so that they sort after the products stored before.
    segments = stored_rows.select("product_id", "name", F.lit("0-stored").alias("segment")).union(
        new.select("product_id", "name", F.concat(F.lit("day-"), F.col("run_date").cast("string"))))
    sg.add_segments(segments, f"{out}/index")
    days = sg.terms_by_segment(spark, f"{out}/index").where(F.col("segment").startswith("day-"))
    return days.select(F.to_date(F.substring("segment", 5, 10)).alias("run_date"), "term",
                       F.col("products").alias("new_products"), "df", "n_docs", "n_tokens")


def daily_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Seed if needed, crawl and land the latest run, advance cursors, load its new products."""
    t = Tables(spark, folder)
    responses = t.page_responses
    return ingest.daily_ingest(
        t.category_trees, t.crawl_state, responses, t.products, _latest_run_id(responses), work_dir(spark, "daily")
    ).products


# ---- front door and reports ----------------------------------------------------------

def serve_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every logged request; requests naming an unknown ranker are stored as rejects."""
    t = Tables(spark, folder)
    sr.rejected_requests(t.search_requests).write.mode("overwrite").parquet(work_dir(spark, "rejected-requests"))
    return sr.serve_search_requests(stored_index(spark, folder), t.search_requests, t.query_vectors,
                                    t.product_vectors, t.products)


def zero_result_queries(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rp.zero_result_queries(stored_index(spark, folder), t.search_requests)


def unknown_query_terms(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rp.unknown_query_terms(stored_index(spark, folder), t.search_requests)


def bm25_dense_overlap(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    lexical = sr.search_bm25(stored_index(spark, folder), t.search_requests, n=10)
    dense = dn.dense_top_n(t.query_vectors, dn.dense_candidates(t.product_vectors, t.products), n=10, skip=0)
    return rp.bm25_dense_overlap(lexical, dense, t.search_requests, t.query_vectors)


def vector_backlog(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rp.vector_backlog(t.products, t.product_vectors)


# ---- encoding ------------------------------------------------------------------------

def embed_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors for every named product and every distinct logged query text (default encoder)."""
    t = Tables(spark, folder)
    names = emb.embed_texts(t.products, "product_id", "name").select(
        F.lit("product").alias("source"), F.col("product_id").alias("id"), "text", "embedding")
    queries = emb.embed_texts(lx.distinct_queries(t.search_requests), "query_id", "query").select(
        F.lit("query").alias("source"), F.col("query_id").alias("id"), "text", "embedding")
    return names.unionByName(queries)


def refresh_vectors_after_load(spark: SparkSession, folder: str, encoder_factory=None) -> DataFrame:
    """Load the new products, encode the names that lack a vector and store the table that dense search reads."""
    vectors = emb.refresh_vectors(insert_new_products(spark, folder), Tables(spark, folder).product_vectors, encoder_factory)
    return _store(vectors, work_dir(spark, "vectors"))


def similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products like each product by embedding, for the whole catalog."""
    t = Tables(spark, folder)
    return sm.similar_products(dn.dense_candidates(t.product_vectors, t.products), t.products)


def search_dense_text(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sr.search_dense_text(t.products, t.search_requests, n=10, skip=1)


def approx_dense_top_n(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return dn.approx_dense_top_n(t.query_vectors, dn.dense_candidates(t.product_vectors, t.products), n=10)


def price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored products whose clean landed prices differ from the stored price."""
    t = Tables(spark, folder)
    return pr.price_drift(t.products, pr.clean_products(t.landed_products)[0])


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean landed version of each product with its dates."""
    return pr.product_history(pr.clean_products(Tables(spark, folder).landed_products)[0])


def query_reformulations(spark: SparkSession, folder: str) -> DataFrame:
    """Working queries to suggest for those that find nothing."""
    return suggestions.query_reformulations(stored_index(spark, folder), Tables(spark, folder).search_requests)


def spelling_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Indexed words to offer for query words that no product name contains."""
    t = Tables(spark, folder)
    return suggestions.spelling_suggestions(stored_index(spark, folder), t.products, t.search_requests)


def query_completions(spark: SparkSession, folder: str) -> DataFrame:
    """What a search box suggests while a query is typed, from logged queries that find products."""
    return suggestions.query_completions(stored_index(spark, folder), Tables(spark, folder).search_requests)


def category_crawl_eta(spark: SparkSession, folder: str) -> DataFrame:
    """Pages and runs left per incomplete category."""
    t = Tables(spark, folder)
    responses = t.page_responses
    return rp.category_crawl_eta(t.crawl_state, responses, pg.crawl_progress(responses, pg.accept_pages(responses)))


def search_hybrid(spark: SparkSession, folder: str) -> DataFrame:
    """Both rankers' answers to every logged query, fused into one ranking."""
    t = Tables(spark, folder)
    return sr.search_hybrid(stored_index(spark, folder), t.search_requests, t.query_vectors, t.product_vectors, t.products)


def search_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Facet counts over all lexical matches of every logged query."""
    t = Tables(spark, folder)
    return sr.search_facets(stored_index(spark, folder), t.search_requests, t.products)


def bootstrap_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """A new crawl state and product table from the category tree and all recorded runs."""
    t = Tables(spark, folder)
    return ingest.bootstrap_catalog(t.category_trees, t.page_responses, work_dir(spark, "bootstrap"))


def crawl_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of each category's listing that no run fetched."""
    responses = Tables(spark, folder).page_responses
    return ca.crawl_gaps(responses, pg.accept_pages(responses))


def lost_products(spark: SparkSession, folder: str) -> DataFrame:
    """Known products that search can't find, with the step that lost each."""
    t = Tables(spark, folder)
    return ca.lost_products(t.page_responses, t.landed_products, t.products)


def crawled_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and JSON types of the crawled product records, day by day."""
    responses = Tables(spark, folder).page_responses
    return ca.crawled_field_profile(responses, pg.accept_pages(responses))


def category_crawl_order(spark: SparkSession, folder: str) -> DataFrame:
    """Categories in the order that finds the most products soonest."""
    return ca.category_crawl_order(Tables(spark, folder).landed_products)
