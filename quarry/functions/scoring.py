"""Column expressions of the BM25 variant used for lexical ranking.

The variant differs from textbook Okapi BM25 on purpose, and callers rely on it:

* the term count is divided by the text length before saturation, so length counts twice;
* idf is ``ln(N / (df + 1))``: zero when ``df = N - 1`` and negative when ``df = N``;
* a score multiplies the query-side and document-side weights of each shared term, so
  idf appears squared and no score is negative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

K1 = 1.2
B = 0.75


def idf(n_docs: Column, df: Column) -> Column:
    """``ln(N / (df + 1))`` in double; null when N is 0."""
    return F.ln(F.try_divide(n_docs.cast("double"), (df + 1).cast("double")))


def bm25_weight(idf_col: Column, count: Column, length: Column, avg_len: Column,
                k: float = K1, b: float = B) -> Column:
    """``idf * (c/L) * (k + 1) / (c/L + k * (1 - b + b * L / avgdl))``, evaluated left to right."""
    ntf = F.try_divide(count.cast("double"), length.cast("double"))
    denominator = ntf + F.lit(k) * (F.lit(1.0 - b) + F.try_divide(F.lit(b) * length.cast("double"), avg_len))
    return F.try_divide(idf_col * (ntf * F.lit(k + 1.0)), denominator)
