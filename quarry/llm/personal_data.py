"""Personal data in whole texts: strict patterns, completed by a skip-chain conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers.  The field labels
the tokens that hold a digit or an at sign.  Neighbouring tokens share potentials, and so do
distant ones that are equal or look alike, so a number that is recognised once is labelled
alike in the rest of the document.  Labels come from loopy message passing; what the field
finds with confidence outside the patterns' spans is added to them.

It is fitted by pseudo-likelihood on the patterns' own findings in a bounded sample of
documents; its links per token are fixed, so its work grows with the text's length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
# At most so many documents with digits or at signs teach the field.
TRAINING_DOCS = 3000
# Probability from which a labelled token counts.
CONFIDENCE = 0.95
ROUNDS = 5

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does; saying so keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"(?<!\S)[^\s@0-9]*+[@0-9]\S*")


def passes_luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield start, free
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all strict findings, by kind and start; ends are exclusive."""
    found = [(0, a, b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def shape(token: str) -> str:
    """Runs of letters and digits replaced by one letter and by their length."""
    return re.sub(r"[0-9]+", lambda m: str(min(len(m[0]), 9)), re.sub(r"[^\W\d_]+", "a", token))


def features(token: str) -> list[float]:
    digits = sum(c.isdigit() for c in token)
    return [1.0, "@" in token, token.startswith("+"), "(" in token, token.count(".") == 3, token.count(".") in (1, 2), "-" in token,
            any(c.isalpha() for c in token), digits <= 2, 3 <= digits <= 7, 8 <= digits <= 12, digits in (13, 14, 15), digits >= 16, "=" in token]


FEATURES = len(features(""))


def linked_tokens(text: str) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray, np.ndarray]:
    """Token spans, their features, and two lists of links: neighbours, and the next equal or similar token."""
    spans = [m.span() for m in TOKEN.finditer(text)]
    beside = [(i - 1, i) for i in range(1, len(spans)) if spans[i][0] - spans[i - 1][1] == 1]
    skips, last = [], {}
    for i, (a, b) in enumerate(spans):
        for name in {text[a:b], "\0" + shape(text[a:b])}:
            if name in last:
                skips.append((last[name], i))
            last[name] = i
    pairs = [np.array(links, dtype=np.int64).reshape(-1, 2) for links in (beside, skips)]
    return spans, np.array([features(text[a:b]) for a, b in spans], dtype=float).reshape(len(spans), FEATURES), *pairs


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit_field(texts: list[str], steps: int = 300, rate: float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights of the features and of label pairs along neighbour and skip links."""
    rows, truth, sums, offset = [], [], [[], []], 0
    for text in texts:
        spans, values, *links = linked_tokens(text)
        labels = np.zeros(len(spans), dtype=np.int64)
        for kind, a, b in pattern_spans(text):
            labels[[i for i, (x, y) in enumerate(spans) if x < b and a < y]] = kind + 1
        for store, pairs in zip(sums, links, strict=True):
            around = np.zeros((len(spans), len(LABELS)))
            np.add.at(around, pairs[:, 0], np.eye(len(LABELS))[labels[pairs[:, 1]]])
            np.add.at(around, pairs[:, 1], np.eye(len(LABELS))[labels[pairs[:, 0]]])
            store.append(around)
        rows.append(values)
        truth.append(labels)
    unary = np.zeros((FEATURES, len(LABELS)))
    pair = [np.zeros((len(LABELS), len(LABELS))) for _ in sums]
    if not rows or not sum(map(len, rows)):
        unary[0, 0] = 10.0
        return unary, *pair
    x, y, around = np.concatenate(rows), np.eye(len(LABELS))[np.concatenate(truth)], [np.concatenate(s) for s in sums]
    for _ in range(steps):
        error = (y - _softmax(x @ unary + sum(a @ p for a, p in zip(around, pair, strict=True)))) / len(x)
        unary += rate * (x.T @ error - 1e-4 * unary)
        for a, p in zip(around, pair, strict=True):
            step = a.T @ error
            p += rate * ((step + step.T) / 2 - 1e-3 * p)
    return unary, *pair


def label_probabilities(values: np.ndarray, links: list[np.ndarray], weights: tuple[np.ndarray, ...]) -> np.ndarray:
    """Each token's label probabilities after some rounds of loopy belief propagation."""
    unary, *pair = weights
    own = values @ unary
    ends = np.concatenate([np.concatenate([p, p[:, ::-1]]) for p in links])
    if not len(ends):
        return _softmax(own)
    potential = np.concatenate([np.repeat(np.exp(p)[None], 2 * len(l), axis=0) for p, l in zip(pair, links, strict=True)])
    half = np.concatenate([np.arange(2 * len(l)).reshape(2, -1)[::-1].ravel() + 2 * sum(map(len, links[:i])) for i, l in enumerate(links)])
    message = np.zeros((len(ends), len(LABELS)))
    belief = own
    for _ in range(ROUNDS):
        # What a token tells along a link leaves out what it was told along it.
        told = _softmax(belief[ends[:, 0]] - message[half])
        message = np.log(np.einsum("el,elm->em", told, potential) + 1e-30)
        message -= message.max(axis=1, keepdims=True)
        belief = own.copy()
        np.add.at(belief, ends[:, 1], message)
    return _softmax(belief)


def all_spans(text: str, weights: tuple[np.ndarray, ...]) -> list[tuple[int, int, int, bool]]:
    """``(kind, start, end, strict)`` of every finding: the patterns' own and what the field adds."""
    strict = pattern_spans(text)
    found = [(*s, True) for s in strict]
    spans, values, *links = linked_tokens(text)
    if spans:
        chance = label_probabilities(values, links, weights)
        label = np.where(chance[:, 1:].max(axis=1) >= CONFIDENCE, chance[:, 1:].argmax(axis=1), -1).tolist()
        taken = np.array(sorted((a, b) for _, a, b in strict)).reshape(-1, 2)
        reach = np.maximum.accumulate(taken[:, 1]) if len(taken) else taken[:, 1]
        added = []
        for (a, b), kind in zip(spans, label, strict=True):
            before = np.searchsorted(taken[:, 0], b)
            if kind < 0 or (before and reach[before - 1] > a):
                continue
            b -= len(text[a:b]) - len(text[a:b].rstrip(".,;:!?\"'"))
            if added and added[-1][0] == kind and a - added[-1][2] == 1:
                added[-1] = (kind, added[-1][1], b, False)
            else:
                added.append((kind, a, b, False))
        found += added
    return sorted(found)


def training_texts(docs: DataFrame, text_col: str = "text", size: int = TRAINING_DOCS) -> list[str]:
    """At most ``size`` distinct texts with digits or at signs, drawn by hash from all rows.

    Each kind that the patterns find has an equal share, and so have texts without findings.
    """
    def kinds(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({k for k, _, _ in pattern_spans(t)}) or [len(KINDS)] for t in texts], dtype=object)

    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]")).withColumn("rank", F.xxhash64("text"))
    ranks = stored(texts.select("rank", F.pandas_udf(kinds, "array<int>")("text").alias("kinds")).distinct(), "personal-data-kinds")
    chosen = {r["rank"] for kind in range(len(KINDS) + 1)
              for r in ranks.where(F.array_contains("kinds", kind)).select("rank").orderBy("rank").limit(size // (len(KINDS) + 1)).collect()}
    drawn = texts.where(F.col("rank").isin(chosen)).groupBy("rank").agg(F.first("text").alias("text"))
    return [r.text for r in sorted(drawn.collect())]


def find_spans(docs: DataFrame, text_col: str = "text") -> Column:
    """The spans of ``docs``' texts as an expression, with a field fitted on some of them now."""
    weights = fit_field(training_texts(docs, text_col))

    def find(texts: pd.Series) -> pd.DataFrame:
        found = [all_spans(t, weights) if t else [] for t in texts]
        return pd.DataFrame({name: [[s[i] for s in spans] for spans in found] for i, name in enumerate(("kinds", "starts", "ends", "stricts"))})

    found = F.pandas_udf(find, "kinds array<int>, starts array<int>, ends array<int>, stricts array<boolean>")(text_col)
    names = F.array(*map(F.lit, KINDS))
    return F.transform(F.arrays_zip(found.kinds, found.starts, found.ends, found.stricts), lambda s: F.struct(
        F.get(names, s["kinds"]).alias("kind"), s["starts"].alias("start"), s["ends"].alias("end"), s["stricts"].alias("strict")))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` per row; ``spans`` holds ``(kind, start, end, strict)`` by kind as in ``KINDS``, then start.

    Places count characters from 0, ends are exclusive, and ``strict`` marks the patterns'
    findings.  A null or empty text has no spans.  Repeated rows come back as often; other
    columns are not read.
    """
    return docs.select(F.col(id_col).alias("id"), find_spans(docs, text_col).alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with all personal data in the texts masked; null texts stay null."""
    spans = "spans"
    while spans in docs.columns:
        spans += "_"
    found = docs.withColumn(spans, find_spans(docs, text_col))
    return found.withColumn(text_col, masked(F.col(text_col), F.col(spans))).drop(spans)


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets.

    Spans that overlap are replaced as one, up to the last of their ends; it is named by the
    first to start, and by the longest of those that start together.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s.start.alias("start"), (-s.end).alias("longest"), s.end.alias("end"), s.kind.alias("kind"))))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    joined = F.aggregate(ordered, start, lambda r, s: F.when(
        s.start < r.at, F.struct(r.done.alias("done"), F.greatest(r.at, s.end).alias("at"))).otherwise(F.struct(
            F.concat(r.done, F.substring(text, r.at + 1, s.start - r.at), F.lit("["), F.upper(s.kind), F.lit("]")).alias("done"), s.end.alias("at"))),
        lambda r: F.concat(r.done, F.substring(text, r.at + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, joined).otherwise(text)
