"""Inverted-index operators over a product table.

Every function takes a DataFrame with an id column and a text column and returns a
DataFrame; ids and names are arguments so the same code indexes any corpus.

Plan shape: tokenizing and stop-word removal are narrow projections.  Stemming runs once
per distinct word (the vocabulary), so the costly step scales with the vocabulary and not
with the token count, and the corpus is stemmed by an equi-join on the word; AQE turns that
join into a broadcast at run time when the vocabulary is small and keeps a shuffle join
when it is not.  Postings are rows ``(term, product_id, tf)``, never one map per term, so a
very common term spreads over many tasks instead of building one huge value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.porter import stem_words
from quarry.functions.text import drop_stop_words, explode_elements, tokenize

ID = "product_id"


def tokenize_names(products: DataFrame, id_col: str = ID, text_col: str = "name") -> DataFrame:
    """One row per product: the lower-cased name split into ASCII word tokens."""
    return products.select(F.col(id_col).alias(ID), tokenize(F.col(text_col)).alias("tokens"))


def remove_stopwords(tokenized: DataFrame) -> DataFrame:
    """Drop English stop words from each token list, keeping order and repeats."""
    return tokenized.select(ID, drop_stop_words(F.col("tokens")).alias("tokens"))


def stem_distinct(words: DataFrame) -> DataFrame:
    """``(word, stem)`` for a frame of distinct words.

    The words are spread round-robin over the cluster's cores first: the vocabulary is
    small in bytes, so adaptive execution would otherwise coalesce it into a couple of
    tasks, yet stemming it is CPU-bound.  An explicit partition count is never coalesced.
    """
    parallelism = words.sparkSession.sparkContext.defaultParallelism
    return stem_words(words.repartition(parallelism), "word", "stem")


def stem_vocabulary(filtered: DataFrame) -> DataFrame:
    """``(word, stem)`` for every distinct token of a token-list table."""
    return stem_distinct(explode_elements(filtered, [], "tokens", "word").distinct())


def _stemmed_tokens(filtered: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Exploded ``(product_id, pos, term)`` rows, the term being the stem of each token."""
    exploded = explode_elements(filtered, [ID], "tokens", "word", pos_alias="pos")
    vocab = vocabulary if vocabulary is not None else stem_vocabulary(filtered)
    return exploded.join(vocab, "word").select(ID, "pos", F.col("stem").alias("term"))


def analyze_names(products: DataFrame, id_col: str = ID, text_col: str = "name",
                  vocabulary: DataFrame | None = None) -> DataFrame:
    """Tokenized, stop-word-free, stemmed token list per product, order and repeats kept.

    Products with no tokens keep a row with an empty list: they are empty documents.
    """
    filtered = remove_stopwords(tokenize_names(products, id_col, text_col))
    stemmed = (
        _stemmed_tokens(filtered, vocabulary)
        .groupBy(ID)
        .agg(F.array_sort(F.collect_list(F.struct("pos", "term"))).alias("pairs"))
        .select(ID, F.transform("pairs", lambda p: p["term"]).alias("stemmed"))
    )
    return (
        filtered.join(stemmed, ID, "left")
        .select(ID, F.coalesce("stemmed", F.array().cast("array<string>")).alias("tokens"))
    )


def term_frequencies_from_tokens(filtered: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Postings from stop-word-free token lists: count words per product first, then stem.

    Counting ``(word, product_id)`` before the vocabulary join lets the partial aggregate
    shrink repeated words map-side; distinct words of one product may share a stem, so the
    counts are summed again per ``(term, product_id)``.
    """
    word_counts = (
        explode_elements(filtered, [ID], "tokens", "word")
        .groupBy("word", ID)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # The vocabulary is an aggregate of the word counts (occurrences per word), so both
    # branches share one (word, product) shuffle and the token pipeline runs once; a bare
    # distinct would be rewritten into a second pass over the names.
    if vocabulary is not None:
        vocab = vocabulary
    else:
        occurrences = word_counts.groupBy("word").agg(F.sum("n").alias("occurrences"))
        vocab = stem_distinct(occurrences.where(F.col("occurrences") > 0)).drop("occurrences")
    return (
        word_counts.join(vocab, "word")
        .groupBy(F.col("stem").alias("term"), ID)
        .agg(F.sum("n").alias("tf"))
    )


def term_frequencies(analyzed: DataFrame) -> DataFrame:
    """``(term, product_id, tf)``: occurrences of each analyzed term in each product."""
    return (
        explode_elements(analyzed, [ID], "tokens", "term")
        .groupBy("term", ID)
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def doc_lengths(analyzed: DataFrame) -> DataFrame:
    """Analyzed token count per product, 0 for empty documents."""
    return analyzed.select(ID, F.size("tokens").cast("int").alias("doc_length"))


def unique_word_counts(analyzed: DataFrame) -> DataFrame:
    """Document length and number of distinct analyzed terms per product."""
    return analyzed.select(
        ID,
        F.size("tokens").cast("int").alias("doc_length"),
        F.size(F.array_distinct("tokens")).cast("int").alias("num_unique_words"),
    )


def corpus_stats(lengths: DataFrame) -> DataFrame:
    """One row: document count (empty documents included), token total, average length."""
    return lengths.agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.coalesce(F.sum("doc_length"), F.lit(0)).cast("long").alias("n_tokens"),
    ).select(
        "n_docs",
        "n_tokens",
        F.try_divide(F.col("n_tokens").cast("double"), F.col("n_docs").cast("double")).alias("avg_doc_length"),
    )


def document_frequencies(postings: DataFrame) -> DataFrame:
    """Number of products holding each term (postings have one row per term and product)."""
    return postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def inverted_index_map(postings: DataFrame) -> DataFrame:
    """Export layout: one row per term with a map from product id text to tf.

    Only for export: a term held by a third of all products becomes one very large map, so
    search reads the row-shaped postings instead.
    """
    return postings.groupBy("term").agg(
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct(F.col(ID).cast("string").alias("k"), F.col("tf").alias("v"))))
        ).alias("postings")
    )


def product_metadata(products: DataFrame, id_col: str = ID, text_col: str = "name") -> DataFrame:
    """Id-to-name lookup used to display ranked results."""
    return products.select(F.col(id_col).alias(ID), F.col(text_col).alias("name"))
