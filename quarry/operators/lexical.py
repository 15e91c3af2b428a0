"""Lexical ranking: query analysis, BM25-variant weights, matching, scoring and top-n.

All operators are DataFrame to DataFrame.  Query tables are keyed by a column named by
``key`` (``query_id`` by default); search keys them by the distinct query text instead, so a
text logged many times is scored once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.porter import stem_each
from quarry.functions.scoring import B, K1, bm25_weight, idf
from quarry.functions.text import explode_elements, is_stop_word, split_query
from quarry.session import stored

ID = "product_id"


def distinct_queries(requests: DataFrame, key: str = "query_id") -> DataFrame:
    """One ``(key, query)`` row per key with a non-null query; repeated deliveries count once.

    Deliveries of one request are whole-row copies, so a hash ``distinct`` (partially
    aggregated map-side) replaces a keyed de-duplication that would have to sort.
    """
    return requests.where(F.col("query").isNotNull()).select(key, "query").distinct()


def analyze_queries(queries: DataFrame, key: str = "query_id", drop_stopwords: bool = False) -> DataFrame:
    """``(key, terms, query_length)``: the query lower-cased, split and stemmed.

    By default empty edge pieces and stop words stay and count in the length, as the
    ranker has always scored them.  Query pieces are stemmed in place (a query is a few
    words), so analysis is a single projection.  ``drop_stopwords=True`` removes empty pieces and stop
    words before stemming and counting.
    """
    pieces = split_query(F.col("query"))
    if drop_stopwords:
        pieces = F.filter(pieces, lambda p: (p != F.lit("")) & ~is_stop_word(p))
    split = queries.select(key, pieces.alias("pieces"))
    return split.select(key, stem_each("pieces").alias("terms"), F.size("pieces").cast("int").alias("query_length"))


def query_terms(analyzed: DataFrame, key: str = "query_id") -> DataFrame:
    """Distinct terms per query with count, query length and first position in the query."""
    return (
        explode_elements(analyzed, [key, "query_length"], "terms", "term", pos_alias="pos")
        .groupBy(key, "term")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.first("query_length").alias("query_length"),
            F.min("pos").alias("first_pos"),
        )
    )


def query_term_counts(analyzed: DataFrame, key: str = "query_id") -> DataFrame:
    """``(key, term, count, query_length)`` for each distinct term of each analyzed query."""
    return query_terms(analyzed, key).select(key, "term", "count", "query_length")


def normalized_tf(postings: DataFrame, lengths: DataFrame) -> DataFrame:
    """``tf / doc_length`` per posting."""
    return postings.join(lengths, ID).select(
        "term", ID, (F.col("tf").cast("double") / F.col("doc_length").cast("double")).alias("ntf")
    )


def idf_weights(dfs: DataFrame, stats: DataFrame) -> DataFrame:
    """``ln(N / (df + 1))`` per term; N is a scalar subquery over the one-row stats."""
    return dfs.select("term", "df", idf(stats.select("n_docs").scalar(), F.col("df")).alias("idf"))


def bm25_term_weights(postings: DataFrame, lengths: DataFrame, idfs: DataFrame, stats: DataFrame,
                      k: float = K1, b: float = B) -> DataFrame:
    """Document-side weight of every posting, so a search only sums precomputed products, and its product's bucket."""
    return (
        postings.join(lengths, ID)
        .join(idfs.select("term", "idf"), "term")
        .select(
            "term", ID,
            bm25_weight(F.col("idf"), F.col("tf"), F.col("doc_length"),
                        stats.select("avg_doc_length").scalar(), k, b).alias("weight"),
            product_bucket(F.col("doc_length"), stats.select("n_docs").scalar()).alias("bucket"),
        )
    )


# Names of more terms share buckets, and a bucket of one length holds at most about so many products.
LONGEST, BUCKET_PRODUCTS = 64, 50_000


def product_bucket(doc_length: Column, n_docs: Column) -> Column:
    """The bucket of a product: those with equally long names, split by id in a large catalog.

    A term weighs the more the shorter the name, so the bucket tells how high a product can score.
    """
    parts = F.floor(n_docs / BUCKET_PRODUCTS) + 1
    return F.least(doc_length, F.lit(LONGEST)) * parts + F.pmod(F.xxhash64(ID), parts)


def weight_bounds(doc_weights: DataFrame) -> DataFrame:
    """``(term, bucket, heaviest, products)``: how many products of the bucket hold a term, and the furthest from zero it weighs in any."""
    return doc_weights.groupBy("term", "bucket").agg(F.max(F.abs("weight")).alias("heaviest"), F.count("*").alias("products"))


def leading_scores(term_weights: DataFrame, doc_weights: DataFrame, bounds: DataFrame | None, most: int | DataFrame,
                   key: str = "query_id") -> DataFrame:
    """The scores of ``bm25_scores`` that may be among a query's ``most`` best, ties included.

    ``most`` is a number, or a table with ``key`` and each query's own in a column ``most``.  A task goes
    through the buckets with the scores found so far at hand, and a query skips those that can't reach them.
    Both weights of a term have the sign of its idf, so contributions are never negative.
    """
    return _block_scores(term_weights, doc_weights, bounds, most, key)


# Queries of a block, and postings of one about: a task holds a block of either kind at a time.
QUERY_BLOCK, POSTING_BLOCK = 1024, 250_000


def _query_blocks(term_weights: DataFrame, most: int | DataFrame | None, key: str) -> DataFrame:
    """``(number, queries)``: queries with their terms in the order in which contributions are added."""
    order = "first_pos" if "first_pos" in term_weights.columns else "term"
    terms = F.array_sort(F.collect_list(F.struct(F.col(order).alias("place"), "term", "weight"))).alias("terms")
    asked = term_weights.groupBy(key).agg(terms)
    asked = asked.join(most.select(key, "most"), key) if isinstance(most, DataFrame) else asked.withColumn("most", F.lit(most or 0))
    asked = stored(asked.select(F.col(key).alias("key"), F.col("most").cast("bigint").alias("most"), "terms"), "asked")
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    number = F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("number")
    return stored(asked.repartition(blocks, number).groupBy(number).agg(F.collect_list(F.struct("key", "most", "terms")).alias("queries")), "query-blocks")


def _posting_blocks(doc_weights: DataFrame, bounds: DataFrame | None) -> DataFrame:
    """``terms`` of one bucket, or of a part of a large one, each with its products and the furthest from zero it weighs."""
    bounds = weight_bounds(doc_weights) if bounds is None else bounds
    parts = bounds.groupBy("bucket").agg(F.ceil(F.sum("products") / POSTING_BLOCK).alias("parts"))
    block = ["bucket", "part"]
    dealt = doc_weights.join(F.broadcast(parts), "bucket").withColumn("part", F.pmod(F.xxhash64(ID, F.lit("part")), F.col("parts")))
    held = dealt.repartition(*block).groupBy(*block, "term").agg(
        F.max(F.abs("weight")).alias("heaviest"), F.collect_list(F.struct(ID, "weight")).alias("products"))
    return stored(held.groupBy(*block).agg(F.collect_list(F.struct("term", "heaviest", "products")).alias("terms"))
                  .sortWithinPartitions(*block).select("terms"), "posting-blocks")


def _pair_scorer(key: str, ranked: bool):
    """Scores pairs of a query block and a posting block; it closes over plain values only, so workers need no import of this package."""

    def score(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        def numbers(array):
            return array.to_numpy(zero_copy_only=False)

        def listed(lists):
            """Where each list starts among all their elements, with the end of the last, and the elements."""
            offsets = numbers(lists.offsets)
            return offsets - offsets[0], lists.flatten()

        def leaders(levels, keep):
            """Positions of the ``keep`` highest levels; the first ones on the last level are its smallest ids."""
            if len(levels) <= keep:
                return np.arange(len(levels))
            last = np.partition(levels, len(levels) - keep)[len(levels) - keep]
            above = levels > last
            return np.flatnonzero(above | ((levels == last) & (np.cumsum(levels == last) <= keep - above.sum())))

        def scored(number, queries, terms):
            first, asked = listed(queries.field("terms"))
            starts, postings = listed(terms.field("products"))
            ids, at = np.unique(numbers(postings.field("product_id")), return_inverse=True)
            weights, factors = numbers(postings.field("weight")), numbers(asked.field("weight"))
            place = numbers(pc.fill_null(pc.index_in(asked.field("term"), value_set=terms.field("term")), -1))
            known = np.flatnonzero(place >= 0)
            owner = np.repeat(np.arange(len(queries)), np.diff(first))[known]
            bound = np.bincount(owner, np.abs(factors[known]) * numbers(terms.field("heaviest"))[place[known]], len(queries))
            ends = np.searchsorted(owner, np.arange(len(queries) + 1))
            keeps, keys = numbers(queries.field("most")), queries.field("key")
            # The best levels of each query so far; a level is a score in millionths, as ranks count it.
            best = found_before.setdefault(number, {}) if ranked else {}
            rows, columns, sums, size = [], [], [], 0

            def batch():
                owners = np.repeat(np.array(rows, dtype=np.int64), [len(c) for c in columns])
                return pa.RecordBatch.from_arrays([keys.take(pa.array(owners)), pa.array(ids[np.concatenate(columns)]), pa.array(np.concatenate(sums))],
                                                  names=[key, "product_id", "score"])

            for q in np.unique(owner):
                keep, before = keeps[q], best.get(q)
                full = before is not None and len(before) >= keep
                if ranked and (keep < 1 or (full and bound[q] * 1e6 + 1 < before.min())):
                    continue
                mine = known[ends[q]: ends[q + 1]]
                spans = [slice(starts[p], starts[p + 1]) for p in place[mine]]
                where = np.concatenate([at[s] for s in spans])
                # Contributions are added one by one in the order given.
                total = np.bincount(where, np.concatenate([weights[s] * f for s, f in zip(spans, factors[mine])]), len(ids))
                held = np.zeros(len(ids), dtype=bool)
                held[where] = True
                column = np.flatnonzero(held)
                if ranked:
                    levels = np.floor(total[column] * 1e6 + 0.5)
                    chosen = leaders(levels, keep)
                    if full:
                        chosen = chosen[levels[chosen] >= before.min()]
                    every = levels[chosen] if before is None else np.concatenate([before, levels[chosen]])
                    best[q] = every[leaders(every, keep)]
                    column = column[chosen]
                if len(column):
                    rows.append(q)
                    columns.append(column)
                    sums.append(total[column])
                    size += len(column)
                if size > 200_000:
                    yield batch()
                    rows, columns, sums, size = [], [], [], 0
            if size:
                yield batch()

        found_before = {}
        for pairs in batches:
            for number, queries, terms in zip(*(pairs.column(c) for c in ("number", "queries", "terms"))):
                yield from scored(number.as_py(), queries.values, terms.values)

    return score


def _block_scores(term_weights: DataFrame, doc_weights: DataFrame, bounds: DataFrame | None, most: int | DataFrame | None,
                  key: str) -> DataFrame:
    """Scores of queries against products by pairs of blocks, so contributions are added where they arise and never shuffled."""
    schema = f"{key} {term_weights.schema[key].dataType.simpleString()}, {ID} {doc_weights.schema[ID].dataType.simpleString()}, score double"
    pairs = _query_blocks(term_weights, most, key).crossJoin(_posting_blocks(doc_weights, bounds))
    return pairs.mapInArrow(_pair_scorer(key, most is not None), schema)


def query_term_weights(term_counts: DataFrame, dfs: DataFrame, stats: DataFrame, key: str = "query_id",
                       k: float = K1, b: float = B) -> DataFrame:
    """Query-side weight: the same formula with the query as the document; unknown terms have df 0.

    A ``first_pos`` column on the input is carried through, so scores can add terms in
    query order.
    """
    extra = ["first_pos"] if "first_pos" in term_counts.columns else []
    return (
        term_counts.join(dfs, "term", "left")
        .select(
            key, "term", *extra,
            bm25_weight(
                idf(stats.select("n_docs").scalar(), F.coalesce(F.col("df"), F.lit(0))),
                F.col("count"), F.col("query_length"), stats.select("avg_doc_length").scalar(), k, b,
            ).alias("weight"),
        )
    )


def match_postings(term_counts: DataFrame, postings: DataFrame, lengths: DataFrame,
                   key: str = "query_id") -> DataFrame:
    """One row per (query, shared term, product) with the counts and lengths the score needs.

    Lengths join the postings, of which there are far fewer than matches.
    """
    return (
        term_counts.join(postings.join(lengths, ID), "term")
        .select(key, "term", ID, "count", "query_length", "tf", "doc_length")
    )


def bm25_term_contributions(term_weights: DataFrame, doc_weights: DataFrame, key: str = "query_id") -> DataFrame:
    """Per (query, term, product): both weights and their product, which sum to the score."""
    return term_weights.withColumnRenamed("weight", "query_weight").join(
        doc_weights.select("term", ID, F.col("weight").alias("doc_weight")), "term"
    ).select(key, "term", ID, "query_weight", "doc_weight", (F.col("query_weight") * F.col("doc_weight")).alias("contribution"))


def bm25_scores(term_weights: DataFrame, doc_weights: DataFrame, key: str = "query_id", bounds: DataFrame | None = None) -> DataFrame:
    """Score of every product sharing at least one term with a query; zero scores are kept.

    Contributions are added in query-term order (term order when positions are absent), which makes
    a score independent of partitioning and equal to the sequential sum.
    """
    return _block_scores(term_weights, doc_weights, bounds, None, key)


def top_n(scored: DataFrame, n: int | None = 10, key: str = "query_id", skip: int = 0,
          by: Column | None = None) -> DataFrame:
    """Positions ``skip+1 .. skip+n`` per key by score rounded to 6 places desc, then id asc.

    ``row_number`` with a limit lets Spark cut each partition to its local best rows before
    the shuffle (a window group limit), so a query matching millions of products moves only
    its leaders.  ``n=None`` ranks everything after ``skip``; ``by`` replaces the rounded score.
    """
    order = Window.partitionBy(key).orderBy((F.round("score", 6) if by is None else by).desc(), F.col(ID).asc())
    ranked = scored.withColumn("position", F.row_number().over(order)).where(F.col("position") > skip)
    if n is not None:
        ranked = ranked.where(F.col("position") <= skip + n)
    return ranked.select(key, (F.col("position") - skip).cast("int").alias("rank"), ID, "score")


def bm25_top_n(scores: DataFrame, n: int = 10, key: str = "query_id") -> DataFrame:
    """The ``n`` best lexical scores per query in rank order."""
    return top_n(scores, n, key)


def attach_names(ranked: DataFrame, metadata: DataFrame, key: str = "query_id") -> DataFrame:
    """Add each ranked product's stored name; rank, id and score are unchanged."""
    return ranked.join(metadata, ID, "left").select(key, "rank", ID, "name", "score")
