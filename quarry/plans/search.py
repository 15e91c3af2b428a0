"""Search over whole tables of queries: lexical (BM25 variant), dense (cosine) and the front door.

A search log repeats the same text many times (one hot query can be a large share of all
requests), so lexical scoring runs once per distinct query text and the ranked rows are
joined back to every request carrying that text.  AQE's skew-join handling splits the
hot text's requests across tasks at that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators import dense as dn
from quarry.operators import embeddings as emb
from quarry.operators import facets as fc
from quarry.operators import lexical as lx
from quarry.plans.index_build import LexicalIndex

ID = "product_id"
TEXT_KEY = "query_text"


def lexical_scores(index: LexicalIndex, texts: DataFrame, drop_stopwords: bool = False) -> DataFrame:
    """``(query_text, product_id, score)`` of the matches of distinct ``query_text`` rows.

    With a column ``most``, only scores that may be among a text's ``most`` best are returned.
    """
    analyzed = lx.analyze_queries(texts.select(TEXT_KEY, F.col(TEXT_KEY).alias("query")), TEXT_KEY, drop_stopwords)
    counts = lx.query_terms(analyzed, TEXT_KEY)
    q_weights = lx.query_term_weights(counts, index.document_frequencies, index.corpus_stats, TEXT_KEY)
    if "most" in texts.columns:
        return lx.leading_scores(q_weights, index.term_weights, index.weight_bounds, texts, TEXT_KEY)
    return lx.bm25_scores(q_weights, index.term_weights, TEXT_KEY, index.weight_bounds)


def search_bm25(index: LexicalIndex, requests: DataFrame, n: int | str = 10, drop_stopwords: bool = False) -> DataFrame:
    """Top ``n`` products with names for every distinct query id with a non-null query.

    ``n`` is a number, or the name of a column of ``requests`` with each request's own.  A text is
    ranked as far as its most demanding request asks, and names join the ranking of a text
    before it is copied to the requests that carry it.
    """
    own = F.lit(n) if isinstance(n, int) else F.col(n)
    queries = requests.where(F.col("query").isNotNull()).select("query_id", F.col("query").alias(TEXT_KEY), own.alias("n")).distinct()
    texts = queries.groupBy(TEXT_KEY).agg(F.max("n").alias("most"))
    scores = lexical_scores(index, texts, drop_stopwords)
    if isinstance(n, int):
        ranked = lx.top_n(scores, n, TEXT_KEY)
    else:
        ranked = lx.top_n(scores, None, TEXT_KEY).join(texts, TEXT_KEY).where(F.col("rank") <= F.col("most"))
    named = ranked.join(index.metadata, ID, "left").select(TEXT_KEY, "rank", ID, "name", "score")
    return queries.join(named, TEXT_KEY).where(F.col("rank") <= F.col("n")).select("query_id", "rank", ID, "name", "score")


def search_dense(query_vectors: DataFrame, product_vectors: DataFrame, products: DataFrame,
                 n: int | str = 10, skip: int = 1) -> DataFrame:
    """Positions ``skip+1 .. skip+n`` by cosine per query vector, with product names."""
    candidates = dn.dense_candidates(product_vectors, products)
    ranked = dn.dense_top_n(query_vectors, candidates, n=n, skip=skip)
    names = products.select(ID, "name")
    return ranked.join(names, ID, "left").select("query_id", "rank", ID, "name", "score")


LEXICAL = "bm25"
DENSE = "BERT"
MODEL_TYPES = (LEXICAL, DENSE)
DEFAULT_N = 10


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per query id: a request logged twice is the same request (a whole-row copy)."""
    return requests.distinct()


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests naming no known ranker (model type null or not exactly one of ``MODEL_TYPES``)."""
    known = F.col("model_type").isin(*MODEL_TYPES)
    return distinct_requests(requests).where(F.col("model_type").isNull() | ~known)


def serve_search_requests(index: LexicalIndex, requests: DataFrame, query_vectors: DataFrame,
                          product_vectors: DataFrame, products: DataFrame) -> DataFrame:
    """Answer every request with the ranker and result count it asked for.

    A request gets its first ``top_n`` ranks (10 when null, none when not positive); one that
    asks for very many does not raise what others cost.
    """
    asked = distinct_requests(requests).select(
        "query_id", "query", "model_type", F.coalesce("top_n", F.lit(DEFAULT_N)).alias("n")
    ).where((F.col("n") > 0) & F.col("query").isNotNull())
    lexical = search_bm25(index, asked.where(F.col("model_type") == LEXICAL), n="n")
    by_vector = asked.where(F.col("model_type") == DENSE).select("query_id", "n").distinct()
    dense = search_dense(query_vectors.join(by_vector, "query_id"), product_vectors, products, n="n", skip=1)
    return lexical.withColumn("model_type", F.lit(LEXICAL)).unionByName(dense.withColumn("model_type", F.lit(DENSE))).select(
        "query_id", "model_type", "rank", ID, "name", "score"
    )


FUSED_DEPTH, FUSION_OFFSET = 100, 60


def search_hybrid(index: LexicalIndex, requests: DataFrame, query_vectors: DataFrame, product_vectors: DataFrame,
                  products: DataFrame, n: int = 10) -> DataFrame:
    """One ranking per query from both rankers by reciprocal rank fusion.

    A product scores ``1 / (60 + rank)`` in each ranker's first hundred that hold it; ties at 12
    decimals go to the smaller id.  A query that one ranker can't answer keeps the other's order.
    """
    asked = lx.distinct_queries(requests)
    vectors = query_vectors.join(asked.select("query_id"), "query_id", "left_semi")
    lexical = search_bm25(index, asked, n=FUSED_DEPTH).select("query_id", ID, F.col("rank").alias("bm25_rank"))
    dense = dn.dense_top_n(vectors, dn.dense_candidates(product_vectors, products), n=FUSED_DEPTH, skip=1).select(
        "query_id", ID, F.col("rank").alias("dense_rank"))
    share = [F.coalesce(1.0 / (F.col(c) + FUSION_OFFSET), F.lit(0.0)) for c in ("bm25_rank", "dense_rank")]
    fused = lexical.join(dense, ["query_id", ID], "full_outer").withColumn("score", share[0] + share[1])
    order = Window.partitionBy("query_id").orderBy(F.round("score", 12).desc(), F.col(ID))
    best = fused.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return best.join(products.select(ID, "name"), ID, "left").select(
        "query_id", "rank", ID, "name", "score", "bm25_rank", "dense_rank")


def search_facets(index: LexicalIndex, requests: DataFrame, products: DataFrame) -> DataFrame:
    """Per query, facet type and value: how many of all its lexical matches have that facet entry.

    Queries with the same set of terms have the same matches and are counted once.  Entries
    without a type or value are skipped, and one that a product lists twice counts once.
    """
    asked = lx.distinct_queries(requests)
    texts = lx.analyze_queries(asked.select(F.col("query").alias(TEXT_KEY), "query").distinct(), TEXT_KEY).select(
        TEXT_KEY, F.array_sort(F.array_distinct("terms")).alias("terms"))
    counted = fc.facet_counts(texts.select("terms").distinct(), index.postings, products)
    return asked.withColumnRenamed("query", TEXT_KEY).join(texts, TEXT_KEY).join(counted, "terms").select(
        "query_id", "facet_type", "facet_value", "products")


def search_dense_text(products: DataFrame, requests: DataFrame, n: int = 10, skip: int = 1,
                      encoder_factory=None) -> DataFrame:
    """Dense search from raw text: encode names and query texts, rank by cosine, skip the best hit.

    Products with a null name are not encoded (they cannot be shown); each distinct query
    text is encoded once.
    """
    names = emb.embed_texts(products, ID, "name", encoder_factory)
    queries = lx.distinct_queries(requests)
    texts = queries.select(F.col("query").alias(TEXT_KEY)).distinct()
    encoded = emb.embed_texts(texts, TEXT_KEY, TEXT_KEY, encoder_factory).select(
        F.col(TEXT_KEY).alias("text_key"), "embedding")
    vectors = queries.join(encoded, queries["query"] == encoded["text_key"]).select("query_id", "embedding")
    ranked = dn.dense_top_n(vectors, names.select(ID, "embedding"), n=n, skip=skip)
    return ranked.join(products.select(ID, "name"), ID, "left").select("query_id", "rank", ID, "name", "score")
