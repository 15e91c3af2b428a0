"""Column expressions for text analysis: tokenizing, stop words, query splitting, title case.

Everything here is a built-in Spark expression, so it runs inside whole-stage code
generation (or, for the higher-order functions, interpreted in the JVM) with no Python
worker in the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's default English stop-word list, as returned by
# pyspark.ml.feature.StopWordsRemover.loadDefaultStopWords("english"), in its own order.
# Names are indexed without these words.
ENGLISH_STOP_WORDS = tuple(
    """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his
    himself she her hers herself it its itself they them their theirs themselves what which
    who whom this that these those am is are was were be been being have has had having do
    does did doing a an the and but if or because as until while of at by for with about
    against between into through during before after above below to from up down in out on
    off over under again further then once here there when where why how all any both each
    few more most other some such no nor not only own same so than too very s t can will
    just don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd
    they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't
    wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't
    shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's
    what's when's where's who's why's would
    """.split()
)

# Index tokens: maximal runs of ASCII letters, digits and underscore after lower-casing.
INDEX_TOKEN_PATTERN = "[a-z0-9_]+"
# Query pieces are separated by any run of characters other than ASCII letters and digits.
QUERY_SPLIT_PATTERN = "[^a-zA-Z0-9]+"


def tokenize(text: Column) -> Column:
    """Lower-case the text and return its index tokens in order; null or token-free text gives []."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(INDEX_TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def is_stop_word(token: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Membership in the stop list; a long ``IN`` list is planned as a hash-set lookup."""
    return token.isin(*stop_words)


def drop_stop_words(tokens: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Remove stop words, keeping order and repeats (array_except would also drop repeats)."""
    return F.filter(tokens, lambda t: ~is_stop_word(t, stop_words))


def split_query(text: Column) -> Column:
    """Lower-case and split a query on non-alphanumeric runs, keeping edge empty pieces."""
    return F.split(F.lower(text), QUERY_SPLIT_PATTERN, -1)


def title_case(text: Column) -> Column:
    """Upper-case a letter that starts the text or follows a non-letter, lower-case other letters.

    This is Python's ``str.title`` rule; Spark's ``initcap`` only looks at spaces, so the
    text is cut into runs of letters and non-letters and each letter run is capitalized.
    """
    runs = F.regexp_extract_all(text, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    capped = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(capped, ""))


def explode_elements(frame: DataFrame, keys: list, array_col, alias: str,
                     pos_alias: str | None = None) -> DataFrame:
    """One row per element of a computed array (with its position if asked).

    Equivalent to an inner ``explode``/``posexplode``, written as the outer form plus a null
    filter: for the inner form the optimizer infers a ``size(array) > 0`` filter below the
    projection, which evaluates the whole array expression (tokenizing, stemming, JSON
    parsing) twice per row.  With positions the filter is on the position, so null elements
    are kept exactly as ``posexplode`` keeps them; without, the array must hold no nulls.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    if pos_alias is None:
        exploded = frame.select(*cols, F.explode_outer(array_col).alias(alias))
        return exploded.where(F.col(alias).isNotNull())
    exploded = frame.select(*cols, F.posexplode_outer(array_col).alias(pos_alias, alias))
    return exploded.where(F.col(pos_alias).isNotNull())
