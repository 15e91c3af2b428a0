"""DuckDB SQL stating what the product cleaning, loading and report queries return, used to test them."""

_DECIMAL = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"
_TRIMMED = "regexp_replace(price.current.value, '^\\s+|\\s+$', '', 'g')"
_REASON = f"""CASE WHEN id IS NULL THEN 'null_id'
     WHEN NOT coalesce(regexp_full_match({_TRIMMED}, {_DECIMAL}), false) THEN 'bad_price' END"""

CLEAN_PRODUCT_ROWS = f"""
SELECT id AS product_id, name, TRY_CAST({_TRIMMED} AS DOUBLE) AS price, colour, brandName AS brand_name,
       categoryId AS category_id, isSellingFast AS is_selling_fast, facetGroupings AS facet_groups,
       run_date, landed_at, batch_file
FROM landed_products WHERE ({_REASON}) IS NULL
"""

MERGED_PRODUCTS = f"""
SELECT product_id, name, price, colour, brand_name, category_id, is_selling_fast, facet_groups FROM products
UNION ALL
SELECT product_id, name, price, colour, brand_name, category_id, is_selling_fast, facet_groups FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY landed_at, run_date, batch_file, category_id,
         name NULLS FIRST, price NULLS FIRST, colour NULLS FIRST, brand_name NULLS FIRST,
         is_selling_fast NULLS FIRST, facet_groups NULLS FIRST) AS rn
  FROM ({CLEAN_PRODUCT_ROWS}) WHERE product_id NOT IN (SELECT product_id FROM products)
) WHERE rn = 1
"""

NEW_PRODUCTS_PER_DAY = f"""
WITH t AS (SELECT *, {_REASON} AS reason FROM landed_products),
firsts AS (SELECT min(run_date) AS run_date, id FROM t
           WHERE reason IS NULL AND id NOT IN (SELECT product_id FROM products) GROUP BY id)
SELECT run_date, count(*) AS landed, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       coalesce((SELECT count(*) FROM firsts f WHERE f.run_date = t.run_date), 0) AS new_products
FROM t GROUP BY run_date
"""

LANDED_QUALITY_PER_DAY = f"""
WITH d AS (SELECT run_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM landed_products) GROUP BY run_date),
m AS (SELECT run_date, count(*) AS multi FROM (
        SELECT run_date, id FROM landed_products WHERE id IS NOT NULL GROUP BY ALL
        HAVING count(DISTINCT categoryId) > 1) GROUP BY run_date)
SELECT l.run_date, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(*) - any_value(d.distinct_rows) AS duplicate_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(*) FILTER (WHERE ({_REASON}) = 'bad_price') AS bad_prices,
       count(*) FILTER (WHERE CAST(timezone('UTC', landed_at) AS DATE) > l.run_date) AS late_rows,
       coalesce(any_value(m.multi), 0) AS multi_category_ids
FROM landed_products l JOIN d USING (run_date) LEFT JOIN m USING (run_date)
GROUP BY l.run_date
"""

CATEGORY_COVERAGE = """
SELECT s.category_id, s.complete, coalesce(s."offset", 0) AS "offset",
       (SELECT count(*) FROM (SELECT DISTINCT run_id, page_no FROM page_responses p
                              WHERE p.category_id = s.category_id)) AS page_requests,
       (SELECT count(DISTINCT id) FROM landed_products l WHERE l.categoryId = s.category_id) AS landed_ids,
       (SELECT count(*) FROM products p WHERE p.category_id = s.category_id) AS stored_products
FROM crawl_state s
"""

PRICE_DRIFT = f"""
SELECT c.product_id, p.price AS stored_price, count(*) AS landed_rows,
       count(*) FILTER (WHERE c.price <> p.price) AS differing_rows,
       min(c.price) AS min_landed_price, max(c.price) AS max_landed_price,
       min(c.run_date) AS first_landed, max(c.run_date) AS last_landed
FROM ({CLEAN_PRODUCT_ROWS}) c JOIN products p USING (product_id)
GROUP BY c.product_id, p.price
HAVING count(*) FILTER (WHERE c.price <> p.price) > 0
"""

_LATEST_DAY = "(SELECT max(run_date) FROM landed_products)"

LATEST_DAY_RECORDS = f"SELECT * FROM landed_products WHERE run_date = {_LATEST_DAY}"

PRODUCTS_AFTER_LATEST_DAY = f"""
SELECT product_id, name, price, colour, brand_name, category_id, is_selling_fast, facet_groups FROM products
UNION ALL
SELECT product_id, name, price, colour, brand_name, category_id, is_selling_fast, facet_groups FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY landed_at, batch_file, category_id,
         name NULLS FIRST, price NULLS FIRST, colour NULLS FIRST, brand_name NULLS FIRST,
         is_selling_fast NULLS FIRST, facet_groups NULLS FIRST) AS rn
  FROM ({CLEAN_PRODUCT_ROWS})
  WHERE run_date = {_LATEST_DAY} AND product_id NOT IN (SELECT product_id FROM products)
) WHERE rn = 1
"""
