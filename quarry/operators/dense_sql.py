"""DuckDB SQL stating what the exact dense-ranking queries return, used to test them."""

VECTOR_NORMS = """
SELECT product_id, len(embedding)::INTEGER AS dim,
       sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS norm,
       list_bool_and(list_transform(embedding, lambda x: x = 0)) AS is_zero
FROM product_vectors
"""

_COSINE = """
SELECT q.query_id, p.product_id,
       coalesce(list_dot_product(q.embedding::DOUBLE[], p.embedding::DOUBLE[])
                / nullif(sqrt(list_dot_product(q.embedding::DOUBLE[], q.embedding::DOUBLE[]))
                         * sqrt(list_dot_product(p.embedding::DOUBLE[], p.embedding::DOUBLE[])), 0), 0) AS score
FROM query_vectors q, {candidates} p
"""

COSINE_SCORES = _COSINE.format(candidates="product_vectors")

_NAMED = "(SELECT * FROM product_vectors WHERE product_id IN (SELECT product_id FROM products WHERE name IS NOT NULL))"

DENSE_CANDIDATES_COSINE = _COSINE.format(candidates=_NAMED)

DENSE_TOP_TEN_AFTER_BEST = f"""
SELECT query_id, (pos - 1)::INTEGER AS rank, product_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, product_id) AS pos
  FROM ({_COSINE.format(candidates=_NAMED)})
) WHERE pos BETWEEN 2 AND 11
"""

DENSE_SEARCH_RESULTS = f"""
SELECT d.query_id, d.rank, d.product_id, p.name, d.score
FROM ({DENSE_TOP_TEN_AFTER_BEST}) d JOIN products p USING (product_id)
"""

VECTOR_BACKLOG = """
SELECT product_id, 'missing_vector' AS issue FROM products
WHERE name IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_vectors)
UNION ALL
SELECT product_id, 'orphan_vector' AS issue FROM product_vectors
WHERE product_id NOT IN (SELECT product_id FROM products)
"""
