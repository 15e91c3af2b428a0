"""DuckDB SQL stating what the crawl-paging queries return, used to test them."""

_PAGES = "(SELECT DISTINCT ON (run_id, category_id, page_no) * FROM page_responses)"

_REASON = """
CASE WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'not_json'
     WHEN coalesce(json_type(body, '$.products'), 'NULL') <> 'ARRAY' THEN 'no_products'
     WHEN json_array_length(body, '$.products') > 0 AND NOT list_contains(json_keys(body), 'categoryName')
          THEN 'no_category_name'
END"""

_CLASSIFIED = f"""
SELECT *, CASE WHEN reason IS NOT NULL THEN 'error' WHEN n >= 48 THEN 'full' WHEN n > 0 THEN 'short' ELSE 'empty' END
          AS kind
FROM (SELECT p.*, {_REASON} AS reason,
             CASE WHEN {_REASON} IS NULL THEN json_array_length(body, '$.products')::INTEGER END AS n
      FROM {_PAGES} p)
"""

ACCEPTED_PAGES = f"""
SELECT run_id, category_id, page_no, kind, n AS n_products,
       kind <> 'error'
       AND coalesce(max(CASE WHEN kind <> 'full' THEN 1 ELSE 0 END) OVER (
             PARTITION BY run_id, category_id ORDER BY page_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0
       AND row_number() OVER (PARTITION BY run_id, category_id ORDER BY page_no) = page_no AS kept
FROM ({_CLASSIFIED})
"""

ERROR_PAGES = f"""
SELECT run_id, category_id, page_no, status_code, reason, body FROM ({_CLASSIFIED}) WHERE reason IS NOT NULL
"""

CRAWL_PROGRESS = f"""
WITH a AS ({ACCEPTED_PAGES}),
starts AS (SELECT run_id, category_id, arg_min(request_offset, page_no) - (min(page_no) - 1) * 48 AS start_offset
           FROM {_PAGES} GROUP BY ALL),
totals AS (SELECT run_id, category_id,
                  coalesce(sum(CASE WHEN kept THEN n_products END), 0)::BIGINT AS rows_accepted,
                  count(*) FILTER (WHERE kept AND kind = 'full')::INTEGER AS total_pages,
                  coalesce(bool_or(kept AND kind IN ('short', 'empty')), false) AS complete
           FROM a GROUP BY ALL)
SELECT run_id, category_id, start_offset, rows_accepted, total_pages, complete,
       start_offset + rows_accepted AS new_offset
FROM starts JOIN totals USING (run_id, category_id)
"""

_DECIMAL = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"

EXPLODED_PRODUCTS = f"""
WITH kept AS (
  SELECT p.run_id, p.category_id, p.page_no, p.body
  FROM {_PAGES} p JOIN ({ACCEPTED_PAGES}) a USING (run_id, category_id, page_no) WHERE a.kept
), elems AS (
  SELECT run_id, category_id, page_no, json_extract_string(body, '$.categoryName') AS category_name,
         pos, json_extract(body, '$.products[' || pos || ']') AS e
  FROM kept, range(json_array_length(body, '$.products')::BIGINT) r(pos)
)
SELECT run_id, category_id, page_no, pos::INTEGER AS position,
       CASE WHEN regexp_full_match(json_extract_string(e, '$.id'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) END AS id,
       json_extract_string(e, '$.name') AS name,
       CASE WHEN regexp_full_match(regexp_replace(json_extract_string(e, '$.price.current.value'), '^\\s+|\\s+$', '', 'g'),
                                   {_DECIMAL})
            THEN TRY_CAST(regexp_replace(json_extract_string(e, '$.price.current.value'), '^\\s+|\\s+$', '', 'g') AS DOUBLE)
       END AS price,
       category_name
FROM elems
"""

CRAWL_RUN_SUMMARY = f"""
WITH a AS ({ACCEPTED_PAGES}), p AS ({CRAWL_PROGRESS}),
runs AS (SELECT run_id, min(fetched_at) AS run_start FROM page_responses GROUP BY run_id)
SELECT r.run_id, CAST(timezone('UTC', r.run_start) AS DATE) AS run_date,
       (SELECT count(DISTINCT category_id) FROM a WHERE a.run_id = r.run_id) AS categories,
       (SELECT count(*) FROM a WHERE a.run_id = r.run_id) AS pages,
       (SELECT count(*) FROM a WHERE a.run_id = r.run_id AND kept) AS kept_pages,
       (SELECT count(*) FROM a WHERE a.run_id = r.run_id AND kind = 'error') AS error_pages,
       (SELECT sum(rows_accepted) FROM p WHERE p.run_id = r.run_id)::BIGINT AS rows_accepted,
       (SELECT count(*) FROM p WHERE p.run_id = r.run_id AND complete) AS completed
FROM runs r
"""

_LATEST_RUN = """(SELECT run_id FROM page_responses GROUP BY run_id ORDER BY min(fetched_at) DESC, run_id DESC LIMIT 1)"""

LATEST_RUN_PRODUCTS = f"""
SELECT * FROM ({EXPLODED_PRODUCTS}) WHERE run_id = {_LATEST_RUN}
"""

LATEST_RUN_BATCH = f"""
SELECT category_id, page_no, position, id, name, price, category_name FROM ({LATEST_RUN_PRODUCTS})
"""

LATEST_RUN_LANDED = f"""
SELECT (SELECT CAST(timezone('UTC', min(fetched_at)) AS DATE) FROM page_responses WHERE run_id = {_LATEST_RUN})
         AS run_date,
       id, name, category_id AS categoryId, category_name AS categoryName
FROM ({LATEST_RUN_PRODUCTS})
"""

_RUN_ELEMENTS = f"""
WITH kept AS (
  SELECT p.category_id, p.page_no, p.body
  FROM {_PAGES} p JOIN ({ACCEPTED_PAGES}) a USING (run_id, category_id, page_no)
  WHERE a.kept AND p.run_id = {_LATEST_RUN}
)
SELECT category_id, page_no, pos, json_extract(body, '$.products[' || pos || ']') AS e
FROM kept, range(json_array_length(body, '$.products')::BIGINT) r(pos)
"""

PRODUCTS_AFTER_LATEST_RUN = f"""
WITH parsed AS (
  SELECT CASE WHEN regexp_full_match(json_extract_string(e, '$.id'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) END AS product_id,
         json_extract_string(e, '$.name') AS name,
         CASE WHEN regexp_full_match(regexp_replace(json_extract_string(e, '$.price.current.value'), '^\\s+|\\s+$', '', 'g'),
                                     {_DECIMAL})
              THEN TRY_CAST(regexp_replace(json_extract_string(e, '$.price.current.value'), '^\\s+|\\s+$', '', 'g') AS DOUBLE)
         END AS price,
         json_extract_string(e, '$.colour') AS colour,
         json_extract_string(e, '$.brandName') AS brand_name,
         category_id,
         TRY_CAST(json_extract_string(e, '$.isSellingFast') AS BOOLEAN) AS is_selling_fast,
         from_json(json_extract(e, '$.facetGroupings'), '[{{"type": "VARCHAR", "value": "VARCHAR"}}]') AS facet_groups,
         page_no, pos
  FROM ({_RUN_ELEMENTS})
)
SELECT product_id, name, price, colour, brand_name, category_id, is_selling_fast, facet_groups FROM products
UNION ALL
SELECT product_id, name, price, colour, brand_name, category_id, is_selling_fast, facet_groups FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY category_id, page_no, pos) AS rn
  FROM parsed WHERE product_id IS NOT NULL AND price IS NOT NULL
    AND product_id NOT IN (SELECT product_id FROM products)
) WHERE rn = 1
"""
