"""Full rebuild of the lexical index, and its storage as a folder of Parquet tables.

The index is seven tables:

* ``postings``: ``(term, product_id, tf)``, sorted by term within each file (files keep the
  aggregate's (term, product) hash layout, so a very common term is spread over many
  files, and no sampling pass re-runs the token pipeline as a range partitioning would);
* ``doc_stats``: ``(product_id, doc_length, num_unique_words)``;
* ``corpus_stats``: one row ``(n_docs, n_tokens, avg_doc_length)``;
* ``document_frequencies``: ``(term, df)``;
* ``metadata``: ``(product_id, name)`` for display;
* ``term_weights``: ``(term, product_id, weight, bucket)``, the document-side BM25 weight of every
  posting, so a search sums precomputed products instead of re-deriving them;
* ``weight_bounds``: ``(term, bucket, heaviest, products)``: how many products of a bucket hold a term and how much
  it can weigh there; a search cuts large buckets by it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import index as ix
from quarry.operators import lexical as lx
from quarry.functions.scoring import B, K1

POSTINGS_SCHEMA = "term string, product_id bigint, tf bigint"
DOC_STATS_SCHEMA = "product_id bigint, doc_length int, num_unique_words int"
CORPUS_STATS_SCHEMA = "n_docs bigint, n_tokens bigint, avg_doc_length double"
DF_SCHEMA = "term string, df bigint"
METADATA_SCHEMA = "product_id bigint, name string"
WEIGHTS_SCHEMA = "term string, product_id bigint, weight double, bucket bigint"
BOUNDS_SCHEMA = "term string, bucket bigint, heaviest double, products bigint"

TABLES = {
    "postings": POSTINGS_SCHEMA,
    "doc_stats": DOC_STATS_SCHEMA,
    "corpus_stats": CORPUS_STATS_SCHEMA,
    "document_frequencies": DF_SCHEMA,
    "metadata": METADATA_SCHEMA,
    "term_weights": WEIGHTS_SCHEMA,
    "weight_bounds": BOUNDS_SCHEMA,
}
WEIGHT_TABLES = ("term_weights", "weight_bounds")


@dataclass
class LexicalIndex:
    postings: DataFrame
    doc_stats: DataFrame
    corpus_stats: DataFrame
    document_frequencies: DataFrame
    metadata: DataFrame
    term_weights: DataFrame
    weight_bounds: DataFrame | None = None  # of a stored index only

    def lengths(self) -> DataFrame:
        return self.doc_stats.select("product_id", "doc_length")

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES if getattr(self, name) is not None}


def _derived(postings: DataFrame, doc_stats: DataFrame, metadata: DataFrame,
             k: float = K1, b: float = B) -> LexicalIndex:
    stats = ix.corpus_stats(doc_stats)
    dfs = ix.document_frequencies(postings)
    weights = lx.bm25_term_weights(postings, doc_stats.select("product_id", "doc_length"),
                                   lx.idf_weights(dfs, stats), stats, k, b)
    return LexicalIndex(postings, doc_stats, stats, dfs, metadata, weights)


def _filtered_tokens(products: DataFrame, id_col: str, text_col: str, partitions: int | None) -> DataFrame:
    spread = products if partitions is None else products.repartition(partitions)
    return ix.remove_stopwords(ix.tokenize_names(spread, id_col, text_col))


def build_index(products: DataFrame, id_col: str = "product_id", text_col: str = "name",
                k: float = K1, b: float = B, partitions: int | None = None) -> LexicalIndex:
    """Lazy index over a product snapshot; every table is one plan over the same scan.

    Document lengths and distinct-term counts are aggregates of the postings.  ``partitions``
    spreads the rows before tokenizing, for an input of few and large files.
    """
    filtered = _filtered_tokens(products, id_col, text_col, partitions)
    postings = ix.term_frequencies_from_tokens(filtered)
    return _derived(postings, document_stats(products.select(F.col(id_col).alias("product_id")), postings), ix.product_metadata(products, id_col, text_col),
                    k, b)


def document_stats(ids: DataFrame, postings: DataFrame) -> DataFrame:
    """Lengths of the products ``ids`` from their postings: stemming keeps the token count, and a
    product's distinct terms are its postings.  Empty documents get zeros, without tokenizing
    any name again."""
    per_doc = postings.groupBy("product_id").agg(
        F.sum("tf").cast("int").alias("doc_length"), F.count(F.lit(1)).cast("int").alias("num_unique_words"))
    return ids.select("product_id").join(per_doc, "product_id", "left").fillna(0, ["doc_length", "num_unique_words"])


def write_index(products: DataFrame, folder: str, id_col: str = "product_id", text_col: str = "name",
                k: float = K1, b: float = B, partitions: int | None = None) -> LexicalIndex:
    """Build the index and write its tables under ``folder``; returns the index read back.

    Postings are written first and every later table is derived from the written copy, so
    the token pipeline runs once and a lost executor recomputes from files, not from the
    whole lineage.  ``partitions`` is that of ``build_index``.
    """
    filtered = _filtered_tokens(products, id_col, text_col, partitions)
    return _write_tables(ix.term_frequencies_from_tokens(filtered), ix.product_metadata(products, id_col, text_col), folder, k, b)


def _write_tables(postings: DataFrame, metadata: DataFrame, folder: str, k: float, b: float) -> LexicalIndex:
    spark = postings.sparkSession
    postings.sortWithinPartitions("term", "product_id").write.mode("overwrite").parquet(f"{folder}/postings")
    written = spark.read.schema(POSTINGS_SCHEMA).parquet(f"{folder}/postings")
    document_stats(metadata, written).write.mode("overwrite").parquet(f"{folder}/doc_stats")
    metadata.write.mode("overwrite").parquet(f"{folder}/metadata")
    doc_stats = spark.read.schema(DOC_STATS_SCHEMA).parquet(f"{folder}/doc_stats")
    ix.corpus_stats(doc_stats).coalesce(1).write.mode("overwrite").parquet(f"{folder}/corpus_stats")
    ix.document_frequencies(written).write.mode("overwrite").parquet(f"{folder}/document_frequencies")
    return write_weights(spark, folder, k, b)


def update_index(index: LexicalIndex, products: DataFrame, changed: DataFrame, folder: str,
                 k: float = K1, b: float = B) -> LexicalIndex:
    """The index of ``products`` written under a new folder, from an older index of most of them.

    ``changed`` holds the ids that are new or have another name: only their names are analyzed,
    and their old postings go.
    """
    fresh = ix.remove_stopwords(ix.tokenize_names(products.join(changed.select("product_id"), "product_id", "left_semi")))
    kept = index.postings.join(changed.select("product_id"), "product_id", "left_anti")
    postings = kept.unionByName(ix.term_frequencies_from_tokens(fresh))
    return _write_tables(postings, ix.product_metadata(products), folder, k, b)


def write_weights(spark: SparkSession, folder: str, k: float = K1, b: float = B) -> LexicalIndex:
    """Derive and write the two weight tables of a stored index; returns the index read back."""
    partial = read_index(spark, folder, with_weights=False)
    weights = lx.bm25_term_weights(partial.postings, partial.lengths(),
                                   lx.idf_weights(partial.document_frequencies, partial.corpus_stats),
                                   partial.corpus_stats, k, b)
    weights.sortWithinPartitions("term", "product_id").write.mode("overwrite").parquet(f"{folder}/term_weights")
    stored = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{folder}/term_weights")
    lx.weight_bounds(stored).write.mode("overwrite").parquet(f"{folder}/weight_bounds")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str, with_weights: bool = True) -> LexicalIndex:
    """Load an index folder with declared schemas (ids stay integers)."""
    frames = {
        name: spark.read.schema(schema).parquet(f"{folder}/{name}")
        for name, schema in TABLES.items()
        if with_weights or name not in WEIGHT_TABLES
    }
    if not with_weights:
        frames |= dict.fromkeys(WEIGHT_TABLES)
    return LexicalIndex(**frames)
