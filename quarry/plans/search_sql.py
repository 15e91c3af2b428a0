"""DuckDB SQL stating what the search front door and the ranker comparison return, used to test them."""

from quarry.operators.dense_sql import DENSE_CANDIDATES_COSINE
from quarry.operators.index_sql import NAMED_TOP_TEN, SCORES, ranked_scores

_REQUESTS = """
(SELECT DISTINCT query_id, query, model_type, coalesce(top_n, 10) AS n FROM search_requests
 WHERE query IS NOT NULL AND model_type IN ('bm25', 'BERT') AND coalesce(top_n, 10) > 0)
"""

SERVED_ANSWERS = f"""
SELECT r.query_id, 'bm25' AS model_type, s.pos::INTEGER AS rank, s.product_id, p.name, s.score
FROM {_REQUESTS} r JOIN ({ranked_scores(SCORES)}) s USING (query_id) JOIN products p USING (product_id)
WHERE r.model_type = 'bm25' AND s.pos <= r.n
UNION ALL
SELECT r.query_id, 'BERT' AS model_type, (d.pos - 1)::INTEGER AS rank, d.product_id, p.name, d.score
FROM {_REQUESTS} r JOIN ({ranked_scores(DENSE_CANDIDATES_COSINE)}) d USING (query_id) JOIN products p USING (product_id)
WHERE r.model_type = 'BERT' AND d.pos BETWEEN 2 AND r.n + 1
"""

RANKER_OVERLAP = f"""
WITH lex AS ({NAMED_TOP_TEN}),
den AS (SELECT query_id, product_id FROM ({ranked_scores(DENSE_CANDIDATES_COSINE)}) WHERE pos <= 10),
q AS (SELECT DISTINCT query_id FROM search_requests
      WHERE query IS NOT NULL AND query_id IN (SELECT query_id FROM query_vectors))
SELECT q.query_id,
       (SELECT count(*) FROM lex WHERE lex.query_id = q.query_id)::INTEGER AS bm25_hits,
       (SELECT count(*) FROM den WHERE den.query_id = q.query_id)::INTEGER AS dense_hits,
       (SELECT count(*) FROM lex JOIN den USING (query_id, product_id) WHERE lex.query_id = q.query_id)::INTEGER
         AS shared
FROM q
"""
