"""DuckDB SQL stating what the stem-independent index queries return, used to test them.

Each constant runs over the catalog tables registered as views under their own names.
"""

from quarry.functions.porter import IRREGULAR_STEMS, STEPS
from quarry.functions.text import ENGLISH_STOP_WORDS

_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

TOKENIZED_NAMES = """
SELECT product_id, coalesce(regexp_extract_all(lower(name), '[a-z0-9_]+'), []::VARCHAR[]) AS tokens
FROM products
"""

STOPWORD_FREE_NAMES = f"""
SELECT product_id,
       list_filter(coalesce(regexp_extract_all(lower(name), '[a-z0-9_]+'), []::VARCHAR[]),
                   lambda t: NOT list_contains({_STOP_LIST}, t)) AS tokens
FROM products
"""

DOC_LENGTHS = f"""
SELECT product_id, len(tokens)::INTEGER AS doc_length FROM ({STOPWORD_FREE_NAMES})
"""

CORPUS_TOTALS = f"""
SELECT count(*)::BIGINT AS n_docs, coalesce(sum(doc_length), 0)::BIGINT AS n_tokens,
       CASE WHEN count(*) = 0 THEN NULL ELSE coalesce(sum(doc_length), 0)::DOUBLE / count(*) END AS avg_doc_length
FROM ({DOC_LENGTHS})
"""

PRODUCT_NAMES = "SELECT product_id, name FROM products"


# ---- stem-dependent tables ---------------------------------------------------------------
# The stemmer's steps are generated once (quarry.functions.porter) in Spark SQL; the DuckDB
# form below differs only in how a count of 'vc' is written, how the consonant mask is
# folded and how one value is bound to a lambda variable.

def _duck_step(step: str) -> str:
    return step.replace("regexp_count(", "len(regexp_extract_all(").replace(", 'vc')", ", 'vc'))")


_DUCK_MASK = (
    "list_reduce(string_split(w, ''), lambda acc, ch: concat(acc, CASE WHEN ch IN ('a', 'e', 'i', 'o', 'u') THEN 'v' "
    "WHEN ch = 'y' AND substr(acc, -1, 1) = 'c' THEN 'v' ELSE 'c' END), '')"
)


def duckdb_stem(word: str) -> str:
    """DuckDB expression for the Porter stem of the lower-case word expression ``word``."""
    staged = word
    for step in STEPS:
        staged = (f"list_transform([{staged}], lambda w: "
                  f"list_transform([{_DUCK_MASK}], lambda m: {_duck_step(step)})[1])[1]")
    irregular = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in IRREGULAR_STEMS.items())
    return (f"CASE WHEN length({word}) <= 2 THEN {word} "
            f"ELSE coalesce(CASE {word} {irregular} END, {staged}) END")


def _filtered(source: str) -> str:
    return f"""
SELECT product_id,
       list_filter(coalesce(regexp_extract_all(lower(name), '[a-z0-9_]+'), []::VARCHAR[]),
                   lambda t: NOT list_contains({_STOP_LIST}, t)) AS tokens
FROM {source}
"""


def analyzed_names(source: str) -> str:
    """Stemmed, stop-word-free name tokens of every row of ``source``."""
    return f"""
SELECT product_id, list_transform(tokens, lambda t: {duckdb_stem('t')}) AS tokens FROM ({_filtered(source)})
"""


def postings(source: str) -> str:
    """``(term, product_id, tf)`` over the names of ``source``."""
    return f"""
SELECT term, product_id, count(*) AS tf
FROM (SELECT product_id, unnest(tokens) AS term FROM ({analyzed_names(source)})) GROUP BY term, product_id
"""


_FILTERED = _filtered("products")
ANALYZED_NAMES = analyzed_names("products")

STEMMED_VOCABULARY = f"""
SELECT word, {duckdb_stem('word')} AS stem FROM (SELECT DISTINCT unnest(tokens) AS word FROM ({_FILTERED}))
"""

POSTINGS = postings("products")

DOC_STATS = f"""
SELECT product_id, len(tokens)::INTEGER AS doc_length, len(list_distinct(tokens))::INTEGER AS num_unique_words
FROM ({ANALYZED_NAMES})
"""

DOCUMENT_FREQUENCIES = f"SELECT term, count(*) AS df FROM ({POSTINGS}) GROUP BY term"

POSTING_MAPS = f"""
SELECT term, map_from_entries(list((product_id::VARCHAR, tf))) AS postings FROM ({POSTINGS}) GROUP BY term
"""

_N = f"(SELECT count(*) FROM products)"
_AVGDL = f"(SELECT sum(doc_length)::DOUBLE / count(*) FROM ({DOC_STATS}))"

IDF = f"SELECT term, df, ln({_N}::DOUBLE / (df + 1)) AS idf FROM ({DOCUMENT_FREQUENCIES})"

NORMALIZED_TF = f"""
SELECT term, product_id, tf::DOUBLE / doc_length AS ntf FROM ({POSTINGS}) JOIN ({DOC_STATS}) USING (product_id)
"""


def _weight(idf: str, count: str, length: str) -> str:
    ntf = f"({count}::DOUBLE / {length})"
    return f"({idf} * ({ntf} * 2.2e0)) / ({ntf} + 1.2e0 * (0.25e0 + 0.75e0 * {length} / {_AVGDL}))"


DOC_WEIGHTS = f"""
SELECT term, product_id, {_weight('i.idf', 'p.tf', 'd.doc_length')} AS weight
FROM ({POSTINGS}) p JOIN ({DOC_STATS}) d USING (product_id) JOIN ({IDF}) i USING (term)
"""

_REQUESTS = "(SELECT DISTINCT query_id, query FROM search_requests WHERE query IS NOT NULL)"


def _analyzed_queries(drop_stopwords: bool) -> str:
    pieces = "regexp_split_to_array(lower(query), '[^a-zA-Z0-9]+')"
    if drop_stopwords:
        pieces = f"list_filter({pieces}, lambda p: p <> '' AND NOT list_contains({_STOP_LIST}, p))"
    return f"""
SELECT query_id, list_transform(pieces, lambda q: {duckdb_stem('q')}) AS terms, len(pieces)::INTEGER AS query_length
FROM (SELECT query_id, {pieces} AS pieces FROM {_REQUESTS})
"""


ANALYZED_QUERIES = _analyzed_queries(False)


def _term_counts(analyzed: str) -> str:
    return f"""
SELECT query_id, term, count(*) AS count, any_value(query_length) AS query_length
FROM (SELECT query_id, query_length, unnest(terms) AS term FROM ({analyzed})) GROUP BY query_id, term
"""


QUERY_TERM_COUNTS = _term_counts(ANALYZED_QUERIES)


def _query_weights(counts: str) -> str:
    idf = f"ln({_N}::DOUBLE / (coalesce(f.df, 0) + 1))"
    return f"""
SELECT c.query_id, c.term, {_weight(idf, 'c.count', 'c.query_length')} AS weight
FROM ({counts}) c LEFT JOIN ({DOCUMENT_FREQUENCIES}) f USING (term)
"""


QUERY_TERM_WEIGHTS = _query_weights(QUERY_TERM_COUNTS)

MATCHED_POSTINGS = f"""
SELECT c.query_id, c.term, p.product_id, c.count, c.query_length, p.tf, d.doc_length
FROM ({QUERY_TERM_COUNTS}) c JOIN ({POSTINGS}) p USING (term) JOIN ({DOC_STATS}) d USING (product_id)
"""

TERM_CONTRIBUTIONS = f"""
SELECT q.query_id, q.term, w.product_id, q.weight AS query_weight, w.weight AS doc_weight,
       q.weight * w.weight AS contribution
FROM ({QUERY_TERM_WEIGHTS}) q JOIN ({DOC_WEIGHTS}) w USING (term)
"""


def _scores(query_weights: str) -> str:
    return f"""
SELECT q.query_id, w.product_id, sum(q.weight * w.weight) AS score
FROM ({query_weights}) q JOIN ({DOC_WEIGHTS}) w USING (term) GROUP BY q.query_id, w.product_id
"""


SCORES = _scores(QUERY_TERM_WEIGHTS)


def ranked_scores(scores: str) -> str:
    """Every scored product with its position (score rounded to 6 places desc, then id)."""
    return f"""
SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, product_id) AS pos FROM ({scores})
"""


def _top(scores: str) -> str:
    return f"""
SELECT query_id, pos::INTEGER AS rank, product_id, score FROM ({ranked_scores(scores)}) WHERE pos <= 10
"""


TOP_TEN = _top(SCORES)

NAMED_TOP_TEN = f"""
SELECT t.query_id, t.rank, t.product_id, p.name, t.score FROM ({TOP_TEN}) t JOIN products p USING (product_id)
"""

_DROPPED = _query_weights(_term_counts(_analyzed_queries(True)))
NAMED_TOP_TEN_WITHOUT_STOPWORDS = f"""
SELECT t.query_id, t.rank, t.product_id, p.name, t.score FROM ({_top(_scores(_DROPPED))}) t
JOIN products p USING (product_id)
"""

QUERIES_WITHOUT_RESULTS = f"""
SELECT r.query_id, r.query, a.query_length FROM {_REQUESTS} r JOIN ({ANALYZED_QUERIES}) a USING (query_id)
WHERE NOT EXISTS (SELECT 1 FROM ({DOCUMENT_FREQUENCIES}) f WHERE list_contains(a.terms, f.term))
"""

UNKNOWN_TERMS = f"""
SELECT term, count(*) AS queries, sum(count)::BIGINT AS occurrences
FROM ({QUERY_TERM_COUNTS}) WHERE term <> '' AND term NOT IN (SELECT term FROM ({DOCUMENT_FREQUENCIES}))
GROUP BY term
"""
