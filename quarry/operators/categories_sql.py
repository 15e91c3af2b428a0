"""DuckDB SQL stating what the crawl-state queries return, used to test them."""

from quarry.operators.paging_sql import CRAWL_PROGRESS

NEXT_PENDING_CATEGORIES = """
SELECT category_id, web_url, category_name, coalesce("offset", 0) AS "offset"
FROM crawl_state WHERE NOT complete ORDER BY category_id LIMIT 5
"""

_RUNS = "(SELECT run_id, min(fetched_at) AS run_start FROM page_responses GROUP BY run_id)"

_LATEST_RUN_PROGRESS = f"""
SELECT category_id, new_offset, complete FROM ({CRAWL_PROGRESS})
WHERE run_id = (SELECT run_id FROM {_RUNS} ORDER BY run_start DESC, run_id DESC LIMIT 1)
"""

_LATEST_PROGRESS_PER_CATEGORY = f"""
SELECT category_id, arg_max(new_offset, (run_start, run_id)) AS new_offset,
       arg_max(complete, (run_start, run_id)) AS complete
FROM ({CRAWL_PROGRESS}) JOIN {_RUNS} USING (run_id) GROUP BY category_id
"""

_ADVANCE = """
SELECT s.category_id, s.web_url, s.category_name,
       CASE WHEN p.category_id IS NULL THEN s.complete ELSE p.complete END AS complete,
       CASE WHEN p.category_id IS NULL THEN s."offset" ELSE p.new_offset END AS "offset"
FROM crawl_state s LEFT JOIN ({progress}) p USING (category_id)
"""

CURSORS_AFTER_LATEST_RUN = _ADVANCE.format(progress=_LATEST_RUN_PROGRESS)

CURSORS_AFTER_ALL_RUNS = _ADVANCE.format(progress=_LATEST_PROGRESS_PER_CATEGORY)

CHILD_LINKS = """
WITH brands AS (
  SELECT tree_id, b.pos - 1 AS brand_pos, json_extract(body, '$.brands[' || (b.pos - 1) || ']') AS brand
  FROM category_trees,
       range(1, coalesce(CASE WHEN json_valid(body) THEN json_array_length(body, '$.brands') END, 0)::BIGINT + 1) b(pos)
), children AS (
  SELECT tree_id, brand_pos, c.pos - 1 AS child_pos,
         json_extract(brand, '$.children[' || (c.pos - 1) || ']') AS child
  FROM brands,
       range(1, coalesce(CASE WHEN json_type(brand, '$.children') = 'ARRAY'
                              THEN json_array_length(brand, '$.children') END, 0)::BIGINT + 1) c(pos)
)
SELECT tree_id, brand_pos::INTEGER AS brand_pos, child_pos::INTEGER AS child_pos,
       json_extract_string(child, '$.link.categoryId') AS category_id_raw,
       json_extract_string(child, '$.link.webUrl') AS web_url,
       json_extract_string(child, '$.link.appUrl') AS app_url
FROM children
WHERE json_type(child) = 'OBJECT' AND json_type(child, '$.link') = 'OBJECT'
"""

DEDUPED_LINKS = f"""
SELECT tree_id, category_id,
       arg_max(web_url, (brand_pos, child_pos)) AS web_url, arg_max(app_url, (brand_pos, child_pos)) AS app_url
FROM (SELECT *, TRY_CAST(category_id_raw AS BIGINT) AS category_id FROM ({CHILD_LINKS})
      WHERE web_url IS NOT NULL AND regexp_full_match(category_id_raw, '[0-9]+'))
WHERE category_id IS NOT NULL
GROUP BY tree_id, category_id
"""

SNAPSHOT_CHANGES = f"""
WITH d AS ({DEDUPED_LINKS}),
pairs AS (SELECT tree_id, lag(tree_id) OVER (ORDER BY fetched_at, tree_id) AS prev_tree_id FROM category_trees),
cur AS (SELECT p.tree_id, d.category_id, d.web_url FROM pairs p JOIN d USING (tree_id) WHERE p.prev_tree_id IS NOT NULL),
prev AS (SELECT p.tree_id, d.category_id, d.web_url FROM pairs p JOIN d ON d.tree_id = p.prev_tree_id)
SELECT coalesce(c.tree_id, p.tree_id) AS tree_id, coalesce(c.category_id, p.category_id) AS category_id,
       CASE WHEN p.web_url IS NULL THEN 'added' WHEN c.web_url IS NULL THEN 'removed' ELSE 'url_changed' END AS change,
       p.web_url AS old_url, c.web_url AS new_url
FROM cur c FULL OUTER JOIN prev p ON c.tree_id = p.tree_id AND c.category_id = p.category_id
WHERE c.web_url IS DISTINCT FROM p.web_url
"""


def _title(expr: str) -> str:
    """Upper-case a letter at the start or after a non-letter, lower-case other letters."""
    return (
        f"array_to_string(list_transform(regexp_extract_all({expr}, '\\p{{L}}+|\\P{{L}}+'), "
        "lambda r: CASE WHEN regexp_matches(r, '^\\p{L}') THEN upper(left(r, 1)) || lower(substr(r, 2)) ELSE r END), '')"
    )


_NAME = _title("replace(string_split(web_url, '/')[-3], '-', ' ')")

URL_NAMES = f"""
SELECT web_url, {_NAME} AS category_name
FROM (SELECT DISTINCT web_url FROM ({CHILD_LINKS}) WHERE web_url IS NOT NULL)
WHERE len(string_split(web_url, '/')) >= 3
"""

SEEDED_STATE = f"""
WITH latest AS (SELECT tree_id FROM category_trees ORDER BY fetched_at DESC, tree_id DESC LIMIT 1),
seeds AS (
  SELECT category_id, web_url, {_NAME} AS category_name, false AS complete, 0::BIGINT AS "offset"
  FROM ({DEDUPED_LINKS}) WHERE tree_id = (SELECT tree_id FROM latest) AND len(string_split(web_url, '/')) >= 3
)
SELECT category_id, web_url, category_name, complete, "offset" FROM crawl_state
WHERE category_id NOT IN (SELECT category_id FROM seeds)
UNION ALL
SELECT * FROM seeds
"""

PLANNED_PAGE_REQUESTS = """
SELECT category_id, page_no::INTEGER AS page_no, start + (page_no - 1) * 48 AS "offset", 48 AS "limit",
       map(['store', 'country', 'currency', 'sizeSchema', 'lang', 'limit', 'categoryId', 'offset'],
           ['US', 'US', 'USD', 'US', 'en-US', '48', category_id::VARCHAR,
            (start + (page_no - 1) * 48)::VARCHAR]) AS params
FROM (SELECT category_id, coalesce("offset", 0) AS start FROM crawl_state WHERE NOT complete), range(1, 6) r(page_no)
"""
