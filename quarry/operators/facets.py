"""Facet counts over all matches of many queries.

Sets of query terms and products are packed into stored blocks, and a task counts the products of one
block for the sets of another.  So only counts are shuffled, never the matches themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored

SET_BLOCK, PRODUCT_BLOCK = 1024, 25_000


def _packed(rows: DataFrame, by: str, content, size: int, name: str) -> DataFrame:
    """About ``size`` rows' ``content`` a row, as the column ``name``."""
    rows = stored(rows, name)
    blocks = max(1, math.ceil(rows.count() / size))
    block = F.pmod(F.xxhash64(by), F.lit(blocks)).alias("block")
    return stored(rows.repartition(blocks, block).groupBy(block).agg(F.collect_list(content).alias(name)).select(name), f"{name}-blocks")


def _pair_counter():
    """Per term set and facet entry of a pair of blocks: how many products have the entry and any of the terms."""

    def counted(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        def owners(lists):
            return np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))

        def codes(array):
            encoded = array.dictionary_encode()
            return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary

        for batch in batches:
            for sets, products in zip(batch.column("sets"), batch.column("products")):
                sets, products = sets.values, products.values
                held_terms, entries = products.field("terms"), products.field("entries")
                term, terms = codes(held_terms.flatten())
                order = np.argsort(term, kind="stable")
                holders = owners(held_terms)[order]
                starts = np.searchsorted(term[order], np.arange(len(terms) + 1))
                listed, lister = entries.flatten(), owners(entries)
                (kind, _), (value, values) = codes(listed.field("type")), codes(listed.field("value"))
                _, first, entry = np.unique(kind * len(values) + value, return_index=True, return_inverse=True)
                place = pc.fill_null(pc.index_in(sets.flatten(), value_set=terms), -1).to_numpy(zero_copy_only=False)
                ends = np.concatenate([[0], np.cumsum(np.diff(sets.offsets.to_numpy()))])
                rows, columns, counts = [], [], []
                for s in range(len(sets)):
                    found = np.zeros(len(products), dtype=bool)
                    for p in place[ends[s]: ends[s + 1]]:
                        if p >= 0:
                            found[holders[starts[p]: starts[p + 1]]] = True
                    count = np.bincount(entry[found[lister]], minlength=len(first))
                    some = np.flatnonzero(count)
                    rows.append(np.full(len(some), s))
                    columns.append(first[some])
                    counts.append(count[some])
                shown = listed.take(pa.array(np.concatenate(columns)))
                yield pa.RecordBatch.from_arrays(
                    [sets.take(pa.array(np.concatenate(rows))), shown.field("type"), shown.field("value"), pa.array(np.concatenate(counts))],
                    names=["terms", "facet_type", "facet_value", "products"])

    return counted


def facet_counts(term_sets: DataFrame, postings: DataFrame, products: DataFrame) -> DataFrame:
    """``(terms, facet_type, facet_value, products)``: how many products holding any of ``terms`` have the entry.

    ``term_sets`` holds distinct arrays ``terms``.  Entries without a type or value are skipped, and one
    that a product lists twice counts once.
    """
    entries = F.array_distinct(F.filter("facet_groups", lambda e: e["type"].isNotNull() & e["value"].isNotNull()))
    faceted = products.select("product_id", entries.alias("entries")).where(F.size("entries") > 0)
    held = postings.groupBy("product_id").agg(F.collect_list("term").alias("terms")).join(faceted, "product_id")
    pairs = _packed(term_sets.select("terms"), "terms", F.col("terms"), SET_BLOCK, "sets").crossJoin(
        _packed(held, "product_id", F.struct("terms", "entries"), PRODUCT_BLOCK, "products"))
    counted = pairs.mapInArrow(_pair_counter(), "terms array<string>, facet_type string, facet_value string, products bigint")
    return counted.groupBy("terms", "facet_type", "facet_value").agg(F.sum("products").alias("products"))
