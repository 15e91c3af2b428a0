"""Porter (1980) stemming as staged Spark SQL expressions.

The stemmer follows the published algorithm with these departures, which match the
widely used "NLTK extensions" mode:

* words of one or two characters are returned unchanged;
* a few irregular forms map to fixed stems (see ``IRREGULAR_STEMS``);
* four-letter ``-ies``/``-ied`` become ``-ie``, longer ``-ied`` becomes ``-i``;
* a final ``y`` becomes ``i`` only after a consonant that is not the first letter;
* step 2 maps ``bli`` to ``ble``, adds ``fulli`` to ``ful`` and ``logi`` to ``log``
  (measured with the ``l``), and applies ``alli`` to ``al`` first and then reruns;
* a two-letter vowel-consonant stem counts as a short syllable (``*o``).

Each step is one expression over two lambda variables: the word ``w`` and its consonant/vowel mask
``m`` (``c``/``v`` per character).  The mask of a prefix is the prefix of the mask, so the
measure of any stem is read off ``m`` without recomputation.  Digits and ``_`` count as
consonants.  The stages are meant to run over a vocabulary of distinct words, after which a
corpus is stemmed by an equi-join on the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Irregular forms and words left alone by the stemmer variant: word -> stem.
IRREGULAR_STEMS = {
    "sky": "sky",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "news": "news",
    "innings": "inning",
    "inning": "inning",
    "outings": "outing",
    "outing": "outing",
    "cannings": "canning",
    "canning": "canning",
    "howe": "howe",
    "proceed": "proceed",
    "exceed": "exceed",
    "succeed": "succeed",
}


_MASK = (
    "aggregate(split(w, ''), '', (acc, ch) -> concat(acc, CASE WHEN ch IN ('a', 'e', 'i', 'o', 'u') THEN 'v' "
    "WHEN ch = 'y' AND substr(acc, -1, 1) = 'c' THEN 'v' ELSE 'c' END))"
)


# SQL fragments over the columns w and m; {n} is a SQL expression for a stem length.
def _stem(n: str) -> str:
    return f"left(w, {n})"


def _measure(n: str) -> str:
    return f"regexp_count(left(m, {n}), 'vc')"


def _has_vowel(n: str) -> str:
    return f"(instr(left(m, {n}), 'v') > 0)"


def _ends_cvc(n: str) -> str:
    stem = _stem(n)
    return (
        f"((({n}) >= 3 AND substr(left(m, {n}), -3) = 'cvc' AND substr({stem}, -1) NOT IN ('w', 'x', 'y'))"
        f" OR (({n}) = 2 AND left(m, {n}) = 'vc'))"
    )


def _rule_list(rules) -> str:
    """First rule whose suffix matches decides: replaced when its condition holds, else unchanged."""
    parts = []
    for suffix, replacement, condition in rules:
        n = f"(length(w) - {len(suffix)})"
        result = f"concat({_stem(n)}, '{replacement}')"
        value = result if condition is None else f"CASE WHEN {condition(n)} THEN {result} ELSE w END"
        parts.append(f"WHEN w LIKE '%{suffix}' THEN {value}")
    return "CASE " + " ".join(parts) + " ELSE w END"


def _positive(n: str) -> str:
    return f"({_measure(n)} > 0)"


def _above_one(n: str) -> str:
    return f"({_measure(n)} > 1)"


_STEP1A = (
    "CASE WHEN w LIKE '%ies' AND length(w) = 4 THEN concat(left(w, 1), 'ie') ELSE "
    + _rule_list([("sses", "ss", None), ("ies", "i", None), ("ss", "ss", None), ("s", "", None)])
    + " END"
)


def _step1b_fix(n: str) -> str:
    """After removing -ed/-ing: restore -e, undouble a final consonant, or add -e to a short stem."""
    s = _stem(n)
    ms = f"left(m, {n})"
    return (
        f"CASE WHEN {s} LIKE '%at' OR {s} LIKE '%bl' OR {s} LIKE '%iz' THEN concat({s}, 'e') "
        f"WHEN ({n}) >= 2 AND substr({s}, -1) = substr({s}, -2, 1) AND substr({ms}, -1) = 'c' THEN "
        f"CASE WHEN substr({s}, -1) IN ('l', 's', 'z') THEN {s} ELSE left(w, ({n}) - 1) END "
        f"WHEN regexp_count({ms}, 'vc') = 1 AND {_ends_cvc(n)} THEN concat({s}, 'e') "
        f"ELSE {s} END"
    )


_STEP1B = (
    "CASE WHEN w LIKE '%ied' THEN CASE WHEN length(w) = 4 THEN concat(left(w, 1), 'ie') "
    "ELSE concat(left(w, length(w) - 3), 'i') END "
    f"WHEN w LIKE '%eed' THEN CASE WHEN {_positive('(length(w) - 3)')} THEN left(w, length(w) - 1) ELSE w END "
    f"WHEN w LIKE '%ed' AND {_has_vowel('(length(w) - 2)')} THEN {_step1b_fix('(length(w) - 2)')} "
    f"WHEN w LIKE '%ing' AND {_has_vowel('(length(w) - 3)')} THEN {_step1b_fix('(length(w) - 3)')} "
    "ELSE w END"
)

_STEP1C = (
    "CASE WHEN w LIKE '%y' AND length(w) - 1 > 1 AND substr(m, -2, 1) = 'c' "
    "THEN concat(left(w, length(w) - 1), 'i') ELSE w END"
)

# alli -> al when the stem has a positive measure; step 2 then runs on the result.
_STEP2_ALLI = f"CASE WHEN w LIKE '%alli' AND {_positive('(length(w) - 4)')} THEN left(w, length(w) - 2) ELSE w END"

_STEP2 = _rule_list(
    [
        ("ational", "ate", _positive),
        ("tional", "tion", _positive),
        ("enci", "ence", _positive),
        ("anci", "ance", _positive),
        ("izer", "ize", _positive),
        ("bli", "ble", _positive),
        ("alli", "al", _positive),
        ("entli", "ent", _positive),
        ("eli", "e", _positive),
        ("ousli", "ous", _positive),
        ("ization", "ize", _positive),
        ("ation", "ate", _positive),
        ("ator", "ate", _positive),
        ("alism", "al", _positive),
        ("iveness", "ive", _positive),
        ("fulness", "ful", _positive),
        ("ousness", "ous", _positive),
        ("aliti", "al", _positive),
        ("iviti", "ive", _positive),
        ("biliti", "ble", _positive),
        ("fulli", "ful", _positive),
        # logi -> log, measured on the stem that keeps the l
        ("logi", "log", lambda n: _positive(f"({n} + 1)")),
    ]
)

_STEP3 = _rule_list(
    [
        ("icate", "ic", _positive),
        ("ative", "", _positive),
        ("alize", "al", _positive),
        ("iciti", "ic", _positive),
        ("ical", "ic", _positive),
        ("ful", "", _positive),
        ("ness", "", _positive),
    ]
)

_STEP4 = _rule_list(
    [
        ("al", "", _above_one),
        ("ance", "", _above_one),
        ("ence", "", _above_one),
        ("er", "", _above_one),
        ("ic", "", _above_one),
        ("able", "", _above_one),
        ("ible", "", _above_one),
        ("ant", "", _above_one),
        ("ement", "", _above_one),
        ("ment", "", _above_one),
        ("ent", "", _above_one),
        ("ion", "", lambda n: f"({_above_one(n)} AND substr({_stem(n)}, -1) IN ('s', 't'))"),
        ("ou", "", _above_one),
        ("ism", "", _above_one),
        ("ate", "", _above_one),
        ("iti", "", _above_one),
        ("ous", "", _above_one),
        ("ive", "", _above_one),
        ("ize", "", _above_one),
    ]
)

_STEP5A = (
    "CASE WHEN w LIKE '%e' AND ("
    f"{_above_one('(length(w) - 1)')} OR "
    f"({_measure('(length(w) - 1)')} = 1 AND NOT {_ends_cvc('(length(w) - 1)')})"
    ") THEN left(w, length(w) - 1) ELSE w END"
)

_STEP5B = f"CASE WHEN w LIKE '%ll' AND {_above_one('(length(w) - 1)')} THEN left(w, length(w) - 1) ELSE w END"

STEPS = (_STEP1A, _STEP1B, _STEP1C, _STEP2_ALLI, _STEP2, _STEP3, _STEP4, _STEP5A, _STEP5B)


def _bind(value_sql: str, step_sql: str) -> str:
    """Evaluate ``step_sql`` with ``w`` bound to ``value_sql`` and ``m`` to its mask.

    Binding through one-element ``transform`` lambdas keeps each intermediate word a single
    subexpression, so the optimizer cannot inline the stages into an exponentially large tree.
    """
    return (
        f"element_at(transform(array({value_sql}), w -> "
        f"element_at(transform(array({_MASK}), m -> {step_sql}), 1)), 1)"
    )


def porter_stem_sql(word_sql: str) -> str:
    """SQL expression for the Porter stem of the lower-case word expression ``word_sql``."""
    staged = word_sql
    for step in STEPS:
        staged = _bind(staged, step)
    pairs = ", ".join(f"'{k}', '{v}'" for k, v in IRREGULAR_STEMS.items())
    return (
        f"CASE WHEN ({word_sql}) IS NULL THEN NULL "
        f"WHEN length({word_sql}) <= 2 THEN {word_sql} "
        f"WHEN map_contains_key(map({pairs}), {word_sql}) THEN element_at(map({pairs}), {word_sql}) "
        f"ELSE {staged} END"
    )


def porter_stem(word: str) -> Column:
    """Porter stem of the lower-case string column named ``word``."""
    return F.expr(porter_stem_sql(f"`{word}`"))


def stem_each(words: str) -> Column:
    """Porter stem of every element of the string-array column named ``words``, in place.

    For short arrays over few rows (query texts), where a vocabulary join would cost more
    shuffles than the stemming it saves.
    """
    return F.expr(f"transform(`{words}`, piece -> {porter_stem_sql('piece')})")


def stem_words(df: DataFrame, word_col: str = "word", stem_col: str = "stem") -> DataFrame:
    """Add ``stem_col``, the Porter stem of ``word_col``.

    Meant for a vocabulary of distinct words: the stemmer is a dozen string passes per word,
    cheap but not free, so a corpus is stemmed by joining its tokens to this table.
    """
    return df.withColumn(stem_col, porter_stem(word_col))
