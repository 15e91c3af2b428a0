"""Corpus queries: each applies one operator to a whole stored table and derives digest columns.

All take ``(spark, folder)`` and read the Parquet tables below ``folder``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    byte_bpe,
    contamination,
    hard_negatives,
    language,
    licenses,
    minhash,
    personal_data,
    ranked_search,
    sharding,
    simhash,
    token_counts,
    token_files,
    top_scores,
)
from quarry.session import work_dir
from quarry.sources.tables import read_table


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, or from the folder that TOKENIZER_DIR names.

    It is read here and sent with the job, so executors need no copy.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the least document id of its near-duplicate class."""
    classes = simhash.near_duplicate_classes(read_table(spark, folder, "documents"))
    return classes.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat benchmark items, and whether they make a twentieth of it."""
    found = contamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        contamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A place for every document in one of 40 shards of near equal bytes, equal texts together."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"), shards=40)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = licenses.license_notices(read_table(spark, folder, "documents"))
    phrases = F.filter("places", lambda p: p.notice < len(licenses.PHRASES))
    rows = found.select("id", "n_words", "places", phrases.alias("phrases"))

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))), ",")

    starts = F.transform("phrases", lambda p: p.start.cast("long"))
    return rows.select(
        F.col("id").alias("doc_id"), "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("phrases").alias("base_labels"), labels("places").alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p.share)), F.lit(0.0)).alias("score"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.personal_data(read_table(spark, folder, "documents"))
    strict = F.filter("spans", lambda s: s.strict)

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    kinds = F.transform(strict, lambda s: s.kind)
    # Removing a kind's entries tells how many there were.
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(written(strict), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, chosen by id, is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = language.language_profiles(docs.where(~held_out))
    found = language.identify_language(docs, profiles).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    top = ranked_search.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=10)
    return top.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def shingle_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of documents that share four fifths of their word pairs, and which one of it to keep."""
    classes = minhash.near_duplicate_classes(read_table(spark, folder, "documents"))
    return classes.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                          (F.col("id") == F.col("component")).alias("kept"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Near misses for every hundredth embedding: other labels that score 30 to 90 percent of a positive.

    Every seventh embedding is mislabelled by one first, as labels in training data are.
    """
    rows = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return hard_negatives.hard_negatives(rows.where(finite).select("vec_id", label.alias("label"), whole.alias("values")), F.col("vec_id") % 100 == 0)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth embedding with all others."""
    rows = read_table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("values"))
    return top_scores.top_inner_products(whole, whole.where("vec_id % 50 = 0"), k=5)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    docs = read_table(spark, folder, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_counts.token_counts(F.col("text"), vocabulary("piece_bpe_32k.model", tokenizers)).alias("n_tokens"))
    return counted.select("*", (F.col("n_tokens") > 4096).alias("over_limit"))


def document_token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    ranks = vocabulary("byte_bpe_50k.tiktoken", tokenizers)
    decoded = byte_bpe.encode(read_table(spark, folder, "documents"), ranks, decoded=True)
    return decoded.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def stored_token_corpus(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token packs, read them back and summarize each document's ids."""
    path = work_dir(spark, "tokens")
    definition = vocabulary("byte_bpe_50k.json", tokenizers).decode("utf-8")
    token_files.write_token_packs(read_table(spark, folder, "documents"), path, definition)
    return token_files.read_token_packs(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
