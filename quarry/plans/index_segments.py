"""A lexical index that grows by segments: each load adds its products, and nothing is rebuilt.

Every table is partitioned by ``segment``, the name of the load that wrote it.  Counts are
kept per segment, so a term's document frequency and the corpus totals are sums over
segments.  Products of any earlier segment are left out of a new one, and writing a segment
again replaces it, so a load may be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import index as ix
from quarry.plans.index_build import DOC_STATS_SCHEMA, METADATA_SCHEMA, POSTINGS_SCHEMA, LexicalIndex, document_stats
from quarry.streaming.epochs import missing_path

TABLES = {
    "postings": POSTINGS_SCHEMA,
    "doc_stats": DOC_STATS_SCHEMA,
    "metadata": METADATA_SCHEMA,
    "segment_terms": "term string, products bigint",
    "segment_totals": "n_docs bigint, n_tokens bigint",
}


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table's rows with their ``segment``; none if no segment was written yet."""
    schema = f"{TABLES[table]}, segment string"
    try:
        return spark.read.schema(schema).parquet(f"{folder}/{table}")
    except Exception as err:
        if not missing_path(err):
            raise
        return spark.createDataFrame([], schema)


def _write(frame: DataFrame, folder: str, table: str) -> DataFrame:
    """Replace the frame's own segments of the table; returns the rows written."""
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("segment").parquet(f"{folder}/{table}")
    return _read(frame.sparkSession, folder, table)


def add_segments(products: DataFrame, folder: str) -> list[str]:
    """Index the products that no other segment holds; returns the names of the segments written.

    ``products`` holds ``product_id``, ``name`` and ``segment``.  Several loads may come at once,
    each as a segment of its own.  Only the new products' names are analyzed.
    """
    spark = products.sparkSession
    held = _read(spark, folder, "doc_stats").select("product_id", F.col("segment").alias("held_by"))
    fresh = products.select("product_id", "name", "segment").join(held, "product_id", "left").where(
        "held_by is null or held_by = segment").drop("held_by")
    segments = [r.segment for r in fresh.select("segment").distinct().collect()]  # one per load

    def written(frame: DataFrame, table: str) -> DataFrame:
        return _write(frame, folder, table).where(F.col("segment").isin(segments))

    names = written(fresh, "metadata")
    own = names.select("product_id", "segment")
    terms = ix.term_frequencies_from_tokens(ix.remove_stopwords(ix.tokenize_names(names)))
    postings = written(terms.join(own, "product_id"), "postings")
    stats = written(document_stats(own, postings).join(own, "product_id"), "doc_stats")
    _write(postings.groupBy("segment", "term").agg(F.count("*").alias("products")), folder, "segment_terms")
    totals = stats.groupBy("segment").agg(F.count("*").alias("n_docs"), F.sum("doc_length").cast("bigint").alias("n_tokens"))
    _write(totals, folder, "segment_totals")
    return sorted(segments)


def read_segments(spark: SparkSession, folder: str, until: str | None = None) -> LexicalIndex:
    """The index over all segments, or over those named no later than ``until``, without its weight tables."""
    tables = {name: _read(spark, folder, name) for name in TABLES}
    if until is not None:
        tables = {name: t.where(F.col("segment") <= F.lit(until)) for name, t in tables.items()}
    totals = tables["segment_totals"].agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_docs", "n_tokens")))
    average = F.try_divide(F.col("n_tokens").cast("double"), F.col("n_docs").cast("double"))
    return LexicalIndex(
        tables["postings"].drop("segment"), tables["doc_stats"].drop("segment"), totals.withColumn("avg_doc_length", average),
        tables["segment_terms"].groupBy("term").agg(F.sum("products").alias("df")), tables["metadata"].drop("segment"), None)


def merge_segments(spark: SparkSession, folder: str, merged: str, name: str) -> None:
    """Write all segments of ``folder`` as the one segment ``name`` of a new index folder ``merged``."""
    for table in ("postings", "doc_stats", "metadata"):
        _write(_read(spark, folder, table).withColumn("segment", F.lit(name)), merged, table)
    index = read_segments(spark, folder)
    _write(index.document_frequencies.select("term", F.col("df").alias("products"), F.lit(name).alias("segment")), merged, "segment_terms")
    _write(index.corpus_stats.select("n_docs", "n_tokens", F.lit(name).alias("segment")), merged, "segment_totals")


def terms_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment and term it brings: products with the term, and ``df``, ``n_docs`` and ``n_tokens`` once it was added."""
    upto = Window.orderBy("segment")
    # One row per load.
    totals = _read(spark, folder, "segment_totals").select("segment", F.sum("n_docs").over(upto).alias("n_docs"), F.sum("n_tokens").over(upto).alias("n_tokens"))
    terms = _read(spark, folder, "segment_terms").withColumn("df", F.sum("products").over(Window.partitionBy("term").orderBy("segment")))
    return terms.join(totals, "segment").select("segment", "term", "products", "df", "n_docs", "n_tokens")
