"""Suggestions from the query log: rewordings, spellings and completions.

All three look for near texts without comparing every pair.  Texts meet in equality joins on
keys that near ones must share, and rows that can't be among the best of their key are cut
before the join, so a word that a third of all queries use costs no more than its best rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import explode_elements, is_stop_word, split_query
from quarry.operators import index as ix
from quarry.operators import lexical as lx
from quarry.plans.index_build import LexicalIndex
from quarry.session import stored

# Indexed words up to this length are found by their shortened forms, longer ones by their thirds.
SHORT_WORD = 12
EDITS = 2


def _requested_texts(requests: DataFrame, text: Column) -> DataFrame:
    """``(query, requests)``: each logged text and the number of query ids that ask it."""
    return lx.distinct_queries(requests).groupBy(text.alias("query")).agg(F.count(F.lit(1)).alias("requests"))


def _best(frame: DataFrame, keys: list[str], order: list, n: int) -> DataFrame:
    """The first ``n`` rows per key, with their rank; Spark cuts each task's rows before the shuffle."""
    ranked = frame.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("rank") <= n)


# ---- rewordings ----------------------------------------------------------------------

def _unindexed_terms(index: LexicalIndex, requests: DataFrame) -> DataFrame:
    """Queries as sets of terms: text, requests, ``size``, whether it ``works``, and the terms that the index lacks."""
    texts = _requested_texts(requests, F.col("query"))
    terms = F.array_sort(F.array_distinct(F.filter("terms", lambda t: t != "")))
    keyed = lx.analyze_queries(texts.select(F.col("query").alias("text"), "query"), "text").select(
        F.col("text").alias("query"), terms.alias("terms")).join(texts, "query")
    asked = keyed.where(F.size("terms") > 0).groupBy("terms").agg(
        F.min_by("query", F.struct(-F.col("requests"), F.col("query"))).alias("query"),
        F.sum("requests").alias("requests"))
    each = explode_elements(asked, ["query", "requests", F.size("terms").alias("size")], "terms", "term").join(
        index.document_frequencies.select("term", F.lit(True).alias("known")), "term", "left")
    return each.groupBy("query", "requests", "size").agg(
        (F.count("known") > 0).alias("works"),
        F.collect_list(F.when(F.col("known").isNull(), F.col("term"))).alias("terms"))


def _rarest_first(queries: DataFrame, frequencies: DataFrame) -> DataFrame:
    """``terms`` in the order of how many working queries have them; terms of no working query go."""
    others = [c for c in queries.columns if c != "terms"]
    ordered = explode_elements(queries, others, "terms", "term").join(frequencies, "term").groupBy(*others).agg(
        F.array_sort(F.collect_list(F.struct("frequency", "term"))).alias("pairs"))
    return ordered.select(*others, F.col("pairs.term").alias("terms"))


def query_reformulations(index: LexicalIndex, requests: DataFrame, n: int = 10) -> DataFrame:
    """For each query that finds nothing, the ``n`` nearest logged queries that find something.

    Texts with the same set of terms are one query, shown by its most requested text.  Near
    means sharing terms (Jaccard similarity).  No product has any term of a failing query, so
    queries meet only through terms that the index lacks.

    Exact, in two steps.  Of working queries that share one and the same term with a failing
    one, the shortest are nearest, so each term needs its ``n`` shortest only.  Queries that
    share more terms must also share one of the rarer ones; how rare follows from the
    similarity that the first step's ``n``-th suggestion has.
    """
    queries = stored(_unindexed_terms(index, requests), "query-terms")
    working = queries.where("works")
    frequencies = explode_elements(working, [], "terms", "term").groupBy("term").agg(F.count(F.lit(1)).alias("frequency"))
    nearest = ["other_size", F.desc("suggestion_requests"), "suggestion"]
    # Working queries with the same unindexed terms are ranked alike for every failing query.
    distinct = _best(
        _rarest_first(working.drop("works"), frequencies).select(
            F.col("query").alias("suggestion"), F.col("requests").alias("suggestion_requests"),
            F.col("size").alias("other_size"), F.col("terms").alias("other_terms")),
        ["other_terms"], nearest, n).drop("rank")
    suggestions = stored(distinct, "working-queries")
    failing = stored(_rarest_first(queries.where(~F.col("works")).drop("works"), frequencies), "failing-queries")

    def compared(pairs: DataFrame) -> DataFrame:
        shared = F.size(F.array_intersect("terms", "other_terms"))
        return pairs.select("query", "requests", "suggestion", "suggestion_requests", shared.alias("shared_terms"),
                            (shared / (F.col("size") + F.col("other_size") - shared)).alias("similarity")).distinct()

    by_term = _best(explode_elements(suggestions, suggestions.columns, "other_terms", "term"), ["term"], nearest, n)
    order = [F.desc("similarity"), F.desc("suggestion_requests"), "suggestion"]
    first = stored(_best(compared(explode_elements(failing, failing.columns, "terms", "term").join(by_term, "term")),
                         ["query"], order, n), "first-suggestions")

    # A better one shares at least this many terms, so it shares one of those before the last ones.
    reached = first.where(F.col("rank") == n).select("query", F.col("similarity").alias("reached"))
    least = F.greatest(F.lit(2), F.ceil(F.coalesce("reached", F.lit(0.0)) * F.col("size") - 1e-9).cast("int"))
    rare = failing.join(reached, "query", "left").withColumn("rare", F.slice("terms", 1, F.greatest(F.size("terms") - least + 1, F.lit(0))))
    other_rare = F.slice("other_terms", 1, F.size("other_terms") - 1)
    more = explode_elements(rare, failing.columns, "rare", "term").join(
        explode_elements(suggestions.where(F.size("other_terms") > 1), suggestions.columns, other_rare, "term"), "term")
    found = first.drop("rank").unionByName(compared(more)).distinct()
    return _best(found, ["query"], order, n).select(
        "query", "requests", "rank", "suggestion", "suggestion_requests", "shared_terms", "similarity")


# ---- spellings -----------------------------------------------------------------------

def _one_shorter(word: Column) -> Column:
    """The word without its first, second, ... character."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1))), lambda i: F.concat(
        word.substr(F.lit(1), i - 1), word.substr(i + 1, F.length(word))))


def _shortened(word: Column) -> Column:
    """The word and all that is left of it without one or two characters."""
    one = _one_shorter(word)
    return F.array_distinct(F.concat(F.array(word), one, F.flatten(F.transform(one, _one_shorter))))


def _thirds(word: Column, length: Column, shifts: range) -> Column:
    """Keys of the three parts that a word of this length has, read from ``word`` at shifted places."""
    part = F.floor(length / 3).cast("int")
    parts = []
    for i in range(3):
        size = part if i < 2 else length - 2 * part
        for shift in shifts:
            start = part * i + 1 + shift
            text = F.when(start >= 1, word.substr(F.greatest(start, F.lit(1)), size))
            parts.append(F.concat_ws(":", length, F.lit(i), text))
    return F.array(*parts)


def near_words(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(word, suggestion, edits)``: all of ``vocabulary`` one or two edits away from each of ``words``.

    An edit inserts, deletes or replaces one character.  Two short words that near share a form
    with up to two characters left out.  Of a long word's thirds, two edits leave one whole, at
    most two places off, so its keys grow with its length and not with the square of it.
    """
    word, length = F.col("word"), F.length("word")
    index_keys = F.when(length <= SHORT_WORD, _shortened(word)).otherwise(_thirds(word, length, range(1)))
    none = F.array().cast("array<string>")
    lengths = F.array(*[length + d for d in range(-EDITS, EDITS + 1)])
    probes = F.flatten(F.transform(lengths, lambda n: _thirds(word, n, range(-EDITS, EDITS + 1))))
    keys = F.array_distinct(F.concat(
        F.when(length <= SHORT_WORD + EDITS, _shortened(word)).otherwise(none),
        F.when(length > SHORT_WORD - EDITS, probes).otherwise(none)))
    edits = F.levenshtein("word", "suggestion", EDITS)
    return (
        explode_elements(words, ["word"], keys, "key")
        .join(explode_elements(vocabulary, [F.col("word").alias("suggestion")], index_keys, "key"), "key")
        .select("word", "suggestion", edits.alias("edits"))
        .where(F.col("edits") > 0).distinct()
    )


def spelling_suggestions(index: LexicalIndex, products: DataFrame, requests: DataFrame) -> DataFrame:
    """Indexed words within two edits of each query word that no product name contains."""
    asked = explode_elements(_requested_texts(requests, F.col("query")), ["requests"],
                             F.array_distinct(split_query(F.col("query"))), "word")
    words = asked.where((F.col("word") != "") & ~is_stop_word(F.col("word"))).groupBy("word").agg(F.sum("requests").alias("queries"))
    unknown = stored(ix.stem_distinct(words).join(
        index.document_frequencies.select(F.col("term").alias("stem")), "stem", "left_anti").select("word", "queries"), "unknown-words")
    names = ix.remove_stopwords(ix.tokenize_names(products))
    # Queries are split at underscores, so a word with one can't be searched for.
    vocabulary = stored(
        explode_elements(names, [], F.array_distinct("tokens"), "word").where(~F.col("word").contains("_"))
        .groupBy("word").agg(F.count(F.lit(1)).alias("products")), "name-words")
    near = near_words(unknown, vocabulary).join(vocabulary.withColumnRenamed("word", "suggestion"), "suggestion").join(unknown, "word")
    order = Window.partitionBy("word").orderBy("edits", F.desc("products"), "suggestion")
    return near.select("word", "queries", F.row_number().over(order).alias("rank"), "suggestion", "edits", "products")


# ---- completions ---------------------------------------------------------------------

def query_completions(index: LexicalIndex, requests: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most requested texts that begin with each prefix, of logged texts that find products.

    Prefixes that begin the same texts are one, listed by the shortest: the places where texts
    part, as in a compressed prefix tree.  Prefixes travel as digests, and only those listed
    meet the texts, so a long text isn't copied for each of its characters.
    """
    spaced = F.trim(F.regexp_replace(F.lower("query"), r"[ \t\r\n]+", " "))
    texts = _requested_texts(requests, spaced)
    terms = explode_elements(lx.analyze_queries(texts, "query"), ["query"], "terms", "term")
    works = terms.join(index.document_frequencies.select("term"), "term", "left_semi").select("query").distinct()
    found = stored(texts.join(works, "query", "left_semi").withColumn("id", F.md5("query")), "found-texts")

    def digest(size: Column) -> Column:
        return F.unhex(F.md5(F.col("query").substr(F.lit(1), size)))

    prefixes = explode_elements(found, ["id", "query"], F.sequence(F.lit(1), F.length("query")), "size").select(
        "id", "size", digest(F.col("size")).alias("prefix"), digest(F.col("size") - 1).alias("shorter"))
    nodes = stored(prefixes.groupBy("size", "prefix", "shorter").agg(F.count(F.lit(1)).alias("texts")), "prefixes")
    before = nodes.select((F.col("size") + 1).alias("size"), F.col("prefix").alias("shorter"), F.col("texts").alias("texts_before"))
    listed = nodes.join(before, ["size", "shorter"], "left").where(
        F.col("texts_before").isNull() | (F.col("texts") < F.col("texts_before"))).select("size", "prefix")
    begun = prefixes.join(listed, ["size", "prefix"], "left_semi").select("id", "size").join(found, "id").select(
        F.col("query").substr(F.lit(1), F.col("size")).alias("prefix"), F.col("query").alias("completion"), "requests")
    return _best(begun, ["prefix"], [F.desc("requests"), "completion"], n).select("prefix", "rank", "completion", "requests")
