"""Lexical index and BM25-variant ranking: hand-checked golden cases and laws."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import index as ix
from quarry.operators import lexical as lx
from quarry.plans import index_build as ib
from quarry.plans import search as sr

MINI = [
    (1, "Nike running sneakers in white"),
    (2, "White T-Shirt"),
    (3, "Men's black shirts"),
    (4, "Sneakers sneakers"),
    (5, "The"),
    (6, "Café slim_fit dress"),
    (7, "White T-Shirt"),
    (8, "Red dresses"),
]

GOLDEN = {
    "sneakers": [(4, 1.304259), (1, 0.318482)],
    "shirt": [(2, 0.427462), (7, 0.427462), (3, 0.248705)],
    "t-shirt": [(2, 0.227089), (7, 0.227089), (3, 0.132125)],
    "white sneakers": [(4, 0.692888), (1, 0.253692), (2, 0.227089), (7, 0.227089)],
    "white sneakers!": [(4, 0.403135), (1, 0.147603), (2, 0.132125), (7, 0.132125)],
    "slim_fit": [],
    "": [],
}


@pytest.fixture(scope="module")
def mini(spark):
    return spark.createDataFrame(MINI, "product_id bigint, name string")


def _requests(spark, texts):
    rows = [(i, t, "bm25", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "query_id bigint, query string, model_type string, top_n int")


def test_analyzed_names(mini):
    got = {r.product_id: r.tokens for r in ix.analyze_names(mini).collect()}
    assert got[1] == ["nike", "run", "sneaker", "white"]
    assert got[2] == ["white", "shirt"]
    assert got[3] == ["men", "black", "shirt"]
    assert got[4] == ["sneaker", "sneaker"]
    assert got[5] == []
    assert got[6] == ["caf", "slim_fit", "dress"]


def test_tokenize_examples(spark):
    df = spark.createDataFrame([(1, "Café slim_fit Dress"), (2, "  White T-Shirt!! "), (3, None), (4, "🙂")],
                               "product_id bigint, name string")
    got = {r.product_id: r.tokens for r in ix.tokenize_names(df).collect()}
    assert got == {1: ["caf", "slim_fit", "dress"], 2: ["white", "t", "shirt"], 3: [], 4: []}


def test_corpus_stats(mini):
    stats = ib.build_index(mini).corpus_stats.first()
    assert (stats.n_docs, stats.n_tokens, stats.avg_doc_length) == (8, 18, 2.25)


def test_golden_scores(spark, mini):
    texts = list(GOLDEN)
    index = ib.build_index(mini)
    got = {}
    for r in sr.search_bm25(index, _requests(spark, texts), n=10).collect():
        got.setdefault(texts[r.query_id], []).append((r.rank, r.product_id, round(r.score, 6)))
    for text, expected in GOLDEN.items():
        ranked = [(pid, score) for _, pid, score in sorted(got.get(text, []))]
        assert ranked == expected, text


def test_drop_stopwords_intent(spark, mini):
    index = ib.build_index(mini)
    rows = sr.search_bm25(index, _requests(spark, ["t-shirt"]), drop_stopwords=True).orderBy("rank").collect()
    assert [(r.product_id, round(r.score, 6)) for r in rows] == GOLDEN["shirt"]


def test_query_analysis_quirks(spark):
    queries = spark.createDataFrame(
        [(1, "sneakers"), (2, "t-shirt"), (3, "white sneakers!"), (4, "slim_fit"), (5, ""), (6, "  navy and!!")],
        "query_id bigint, query string")
    got = {r.query_id: (r.terms, r.query_length) for r in lx.analyze_queries(queries).collect()}
    assert got[1] == (["sneaker"], 1)
    assert got[2] == (["t", "shirt"], 2)
    assert got[3] == (["white", "sneaker", ""], 3)
    assert got[4] == (["slim", "fit"], 2)
    assert got[5] == ([""], 1)
    assert got[6] == (["", "navi", "and", ""], 4)


def test_flagship_red_widget(spark, sf001):
    parts = spark.read.parquet(os.path.join(sf001, "part.parquet"))
    index = ib.build_index(parts, id_col="p_partkey", text_col="p_name")
    rows = sr.search_bm25(index, _requests(spark, ["red widget"]), n=10).orderBy("rank").collect()
    assert [r.product_id for r in rows] == [93, 0, 1, 3, 7, 16, 23, 26, 28, 32]
    assert round(rows[0].score, 6) == 3.236938
    assert all(round(r.score, 6) == 1.618469 for r in rows[1:])


def test_index_laws(spark, sf01):
    products = spark.read.parquet(os.path.join(sf01, "products.parquet"))
    index = ib.build_index(products)
    per_doc = index.postings.groupBy("product_id").agg(F.sum("tf").alias("s"))
    bad = per_doc.join(index.doc_stats, "product_id").where(F.col("s") != F.col("doc_length")).count()
    assert bad == 0
    n = index.corpus_stats.first().n_docs
    assert index.document_frequencies.where((F.col("df") < 1) | (F.col("df") > n)).count() == 0
    assert index.doc_stats.where(F.col("num_unique_words") > F.col("doc_length")).count() == 0
    analyzed = {r.product_id: r.tokens for r in ix.analyze_names(products).collect()}
    lengths = {r.product_id: r.doc_length for r in index.doc_stats.collect()}
    assert {k: len(v) for k, v in analyzed.items()} == lengths


def test_batch_equals_single_queries(spark, sf01):
    products = spark.read.parquet(os.path.join(sf01, "products.parquet"))
    requests = spark.read.parquet(os.path.join(sf01, "search_requests.parquet"))
    index = ib.build_index(products)
    batch = sr.search_bm25(index, requests, n=10)
    assert batch.where(F.col("score") < 0).count() == 0
    sample = [r.query_id for r in lx.distinct_queries(requests).orderBy("query_id").limit(3).collect()]
    for qid in sample:
        single = sr.search_bm25(index, requests.where(F.col("query_id") == qid), n=10)
        assert sorted(single.collect()) == sorted(batch.where(F.col("query_id") == qid).collect())


def test_index_roundtrip(spark, sf01, scratch):
    products = spark.read.parquet(os.path.join(sf01, "products.parquet"))
    requests = spark.read.parquet(os.path.join(sf01, "search_requests.parquet"))
    built = ib.build_index(products)
    stored = ib.write_index(products, os.path.join(scratch, "index"))
    assert sorted(stored.postings.collect()) == sorted(built.postings.collect())
    assert dict(stored.postings.dtypes)["product_id"] == "bigint"
    a = sr.search_bm25(built, requests).collect()
    b = sr.search_bm25(stored, requests).collect()
    assert sorted(a) == sorted(b)


def _small_index(spark):
    facets = [[("brand", "A"), ("brand", "A"), (None, "x")], [("brand", "A"), ("size", "S")], None]
    rows = [(i, n, f) for i, (n, f) in enumerate(zip(["red mug", "red cup", "blue pan"], facets))]
    products = spark.createDataFrame(rows, "product_id long, name string, facet_groups array<struct<type:string,value:string>>")
    return products, ib.build_index(products)


def test_facets_count_every_match(spark):
    from quarry.plans.search import search_facets

    products, index = _small_index(spark)
    requests = spark.createDataFrame([(1, "Red"), (1, "Red"), (2, "red red"), (3, "green"), (4, "mug pan")], "query_id long, query string")
    got = sorted(tuple(r) for r in search_facets(index, requests, products).collect())
    assert got == [(1, "brand", "A", 2), (1, "size", "S", 1), (2, "brand", "A", 2), (2, "size", "S", 1), (4, "brand", "A", 1)]


def test_suggestions_for_failing_queries(spark):
    from quarry.plans.suggestions import query_reformulations

    _, index = _small_index(spark)
    asked = ["teal jug", "jug teal", "jug teal", "teal mug", "red jug teal", "green", "blue pan"]
    requests = spark.createDataFrame(list(enumerate(asked)), "query_id long, query string")
    got = [tuple(r) for r in query_reformulations(index, requests).orderBy("rank").collect()]
    assert got == [("jug teal", 3, 1, "red jug teal", 1, 2, 2 / 3), ("jug teal", 3, 2, "teal mug", 1, 1, 1 / 3)]


def test_each_request_gets_its_own_count(spark):
    from quarry.plans.search import search_hybrid, serve_search_requests

    products, index = _small_index(spark)
    requests = spark.createDataFrame(
        [(1, "red", "bm25", 1), (2, "red", "bm25", 1000000), (3, "red", "BERT", 1), (4, "x", "BERT", None), (5, "red", "bm25", 0), (6, "red", "other", 5)],
        "query_id long, query string, model_type string, top_n int")
    vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(3)], "product_id long, embedding array<float>")
    asked = spark.createDataFrame([(3, [1.0, 0.0]), (4, [0.0, 0.0])], "query_id long, embedding array<float>")
    got = sorted((r.query_id, r.rank, r.product_id) for r in serve_search_requests(index, requests, asked, vectors, products).collect())
    assert got == [(1, 1, 0), (2, 1, 0), (2, 2, 1), (3, 1, 1), (4, 1, 1), (4, 2, 2)]
    fused = {(r.query_id, r.rank): (r.product_id, r.bm25_rank, r.dense_rank) for r in
             search_hybrid(index, requests, asked, vectors, products).collect()}
    # Query 3: product 1 is second and first, product 0 first, product 2 second.
    assert [fused[3, i] for i in (1, 2, 3)] == [(1, 2, 1), (0, 1, None), (2, None, 2)]


def test_pruned_ranking_equals_scoring_every_match(spark, monkeypatch, scratch):
    """A term that a third of all products hold, ties, a term of every product and counts per request."""
    monkeypatch.setattr(lx, "BUCKET_PRODUCTS", 100)
    names = [" ".join(["all"] + ["hot"] * (i % 3 == 0) + [f"word{i % 7}"] * (i % 2) + [f"fill{j}" for j in range(i % 11)]) for i in range(600)]
    index = ib.write_index(spark.createDataFrame(list(enumerate(names)), "product_id long, name string"), scratch)
    texts = [("hot", 5), ("all", 3), ("hot word3", 10), ("word1 fill9 hot", 1), ("fill0", 700), ("nowhere", 4)]
    asked = spark.createDataFrame([(i, t, n) for i, (t, n) in enumerate(texts)], "query_id long, query string, n long")
    found = sr.search_bm25(index, asked, n="n").drop("name").collect()
    every = lx.top_n(sr.lexical_scores(index, asked.selectExpr("query as query_text")), None, "query_text").collect()
    want = [(i, r.rank, r.product_id, r.score) for i, (t, n) in enumerate(texts) for r in every if r.query_text == t and r.rank <= n]
    assert sorted(map(tuple, found)) == sorted(want)
    few = sr.lexical_scores(index, asked.selectExpr("query as query_text", "n as most"))
    assert few.where("query_text = 'hot'").count() < 100  # of 200 matches


def test_contributions_are_added_without_a_shuffle(spark, monkeypatch, scratch):
    """Terms of many products make far more matches than there are postings; a query without an id keeps its scores."""
    monkeypatch.setattr(lx, "POSTING_BLOCK", 50)
    monkeypatch.setattr(lx, "QUERY_BLOCK", 2)
    names = [(i, f"red {'mug' if i % 2 else 'cup'} w{i % 5}") for i in range(120)]
    index = ib.write_index(spark.createDataFrame(names, "product_id long, name string"), scratch)
    asked = spark.createDataFrame([(1, "red mug"), (None, "mug w1 w1"), (3, "red"), (4, "none")], "query_id long, query string")
    weights = lx.query_term_weights(lx.query_terms(lx.analyze_queries(asked)), index.document_frequencies, index.corpus_stats)
    scores = lx.bm25_scores(weights, index.term_weights, bounds=index.weight_bounds)
    assert "hashpartitioning" not in scores._jdf.queryExecution().executedPlan().toString()
    summed = lx.bm25_term_contributions(weights, index.term_weights).groupBy("query_id", "product_id").agg(F.sum("contribution"))
    want = {(q, p): s for q, p, s in summed.collect()}
    got = {(q, p): s for q, p, s in scores.collect()}
    assert got.keys() == want.keys() and len(got) == 120 + 72 + 120
    assert all(abs(got[k] - want[k]) < 1e-12 for k in got)


def test_matches_are_not_joined_to_lengths(spark):
    """Lengths meet the postings before these meet the queries, since matches are far more numerous."""
    counts = spark.createDataFrame([(1, "red", 1, 2), (2, "red", 2, 2)], "query_id long, term string, count long, query_length int")
    postings = spark.createDataFrame([("red", 7, 1), ("red", 8, 2), ("mug", 8, 1)], "term string, product_id long, tf long")
    lengths = spark.createDataFrame([(7, 1), (8, 3)], "product_id long, doc_length int")
    found = lx.match_postings(counts, postings, lengths)
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line]
    assert ["term" in joins[0], "product_id" in joins[1]] == [True, True]
    assert sorted(map(tuple, found.collect())) == [
        (1, "red", 7, 1, 2, 1, 1), (1, "red", 8, 1, 2, 2, 3), (2, "red", 7, 2, 2, 1, 1), (2, "red", 8, 2, 2, 2, 3)]


def test_facets_are_counted_without_shuffling_matches(spark, monkeypatch):
    from quarry.operators import facets
    from quarry.plans.search import search_facets

    monkeypatch.setattr(facets, "SET_BLOCK", 2)
    monkeypatch.setattr(facets, "PRODUCT_BLOCK", 7)
    rows = [(i, f"red {'mug' if i % 2 else 'cup'} w{i % 5}", [("size", f"s{i % 3}"), ("fit", f"s{i % 2}")] if i % 4 else None) for i in range(60)]
    products = spark.createDataFrame(rows, "product_id long, name string, facet_groups array<struct<type:string,value:string>>")
    texts = {1: "red", 2: "mug", 3: "w1 w2", 4: "mug w4 other", None: "cup"}
    found = search_facets(ib.build_index(products), spark.createDataFrame(list(texts.items()), "query_id long, query string"), products)
    exchanges = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert not any("product_id" in line for line in exchanges)
    want = {}
    for query, text in texts.items():
        for _, name, entries in rows:
            for entry in entries or [] if set(text.split()) & set(name.split()) else []:
                want[query, *entry] = want.get((query, *entry), 0) + 1
    assert {tuple(r)[:3]: r.products for r in found.collect()} == want
