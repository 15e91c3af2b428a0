"""DuckDB SQL stating what the index refresh after a load returns, used to test it."""

from quarry.operators.index_sql import postings
from quarry.operators.products_sql import MERGED_PRODUCTS

REFRESHED_POSTINGS = postings(f"({MERGED_PRODUCTS})")
