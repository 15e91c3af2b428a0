"""Ranked search, duplicates by shared shingles and hard negatives against brute force; all rows are made up."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives, minhash, ranked_search

CHOICE = random.Random(11)
WORDS = [f"word{i}" for i in range(60)]
DOCS = "doc_id long, text string, score int, label string"
LARGE = 2**60 + 1


def made_up_texts(n):
    """Texts of skewed words; every third one repeats an earlier one with a few words replaced."""
    texts = []
    for i in range(n):
        words = [WORDS[int(CHOICE.paretovariate(0.8)) % 60] for _ in range(CHOICE.choice([1, 5, 40, 80]))]
        if i % 3 == 2:
            words = texts[CHOICE.randrange(i)].split()
            for _ in range(CHOICE.randrange(4)):
                words[CHOICE.randrange(len(words))] = CHOICE.choice(WORDS)
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def rows():
    odd = [None, "", " \t\n", "Wörd WORD1 word2,word3", "word1 " * 30_000, "one", "One", "1-2_3"]
    texts = odd + made_up_texts(200)
    return list(enumerate(texts)) + [(LARGE, texts[20]), (LARGE + 1, texts[20])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], DOCS).repartition(3).cache()


def terms_of(text):
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def best_by_hand(rows, query, k):
    held = {i: terms_of(t) for i, t in rows}
    n_docs, n_words = sum(bool(c) for c in held.values()), sum(sum(c.values()) for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    scores = []
    for i, c in held.items():
        length = 25 + 75 * sum(c.values()) * n_docs // n_words
        score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                    for t, times in terms_of(query).items() if t in c)
        scores += [(-score, i)] if score else []
    return [(rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]


def test_ranking_equals_scoring_every_document(spark, rows, docs, monkeypatch):
    asked = {1: "word1 word59 WORD59 word7", 2: "word1", 3: "nowhere", 4: None, 5: "", 6: "wörd one", 7: " ".join(WORDS), None: "word33 word41"}
    items = spark.createDataFrame([(i, t, 0) for i, t in asked.items()] * 2, "item_id long, text string, doc_id int")
    want = {i: best_by_hand(rows, t, 4) for i, t in asked.items()}
    for passes in (1, 3):
        monkeypatch.setattr(ranked_search, "QUERY_BYTES", 10**6 if passes == 1 else 200)
        found = ranked_search.best_documents(docs, items, k=4).orderBy("item", "rank").collect()
        for item in asked:
            assert [(r.rank, r.id, r.score) for r in found if r.item == item] == want[item]


def test_ranking_over_blocks_keeps_the_best(rows):
    """A block that starts with a high k-th best score opens fewer accumulators but loses no result."""
    import pandas as pd

    held = [(i, terms_of(t)) for i, t in rows if terms_of(t)]
    known = {t: n for n, t in enumerate(WORDS)}
    frame = pd.DataFrame({"id": [i for i, _ in held], "n": [sum(c.values()) for _, c in held],
                          "terms": [np.array(sorted(known[t] for t in c if t in known), dtype=np.int32) for _, c in held]})
    frame["counts"] = [np.array([c[WORDS[t]] for t in own], dtype=np.int64) for own, (_, c) in zip(frame["terms"], held, strict=True)]
    block = ranked_search.Block(frame, np.arange(1, 61), 100, 5000)
    terms, repeats = np.arange(60)[::-1], np.ones(60, dtype=np.int64)
    places, scores = block.leaders(terms, repeats, 5, 0)
    best = sorted(scores.tolist(), reverse=True)[:5]
    assert sorted(block.leaders(terms, repeats, 5, best[2])[1].tolist(), reverse=True)[:3] == best[:3]


def test_ranking_without_documents_or_items(spark, docs):
    none = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([(1, "word1")], "item_id long, text string")
    assert ranked_search.best_documents(none, items).count() == 0
    assert ranked_search.best_documents(docs, items.where("false")).count() == 0
    unnamed = docs.select(F.when(F.col("doc_id") == 9, F.col("doc_id")).alias("doc_id"), "text")
    assert {r.id for r in ranked_search.best_documents(unnamed, items).collect()} <= {9}


def classes_by_hand(rows, percent=80):
    sets = {}
    for i, t in rows:
        words = (t or "").encode().lower().split()
        sets[i] = frozenset(zip(words, words[1:], strict=False)) if len(words) > 1 else frozenset(words)
    least = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while True:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return sorted((i, len(sets[i]), least[i]) for i in sets)


def test_shingle_classes_equal_brute_force(rows, docs):
    found = minhash.near_duplicate_classes(docs).collect()
    assert sorted(map(tuple, found)) == classes_by_hand(rows)


def test_shingle_classes_with_keys_shuffled_and_chains(spark, monkeypatch):
    """A chain of texts that change word by word: its ends share little, yet all are one class."""
    monkeypatch.setattr(minhash, "BROADCAST_ROWS", 0)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([f"new{j}" for j in range(i)] + base[i:])) for i in range(25)]
    rows += [(100 + i, " ".join(base[:30] + [f"own{i}x{j}" for j in range(20)])) for i in range(20)]
    found = minhash.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == classes_by_hand(rows)


def test_shingle_classes_of_odd_rows(spark):
    rows = [(None, "a b c"), (None, "a b c"), (7, "A b  c"), (7, "A b  c"), (3, "a b c"), (None, "only here"), (5, None), (4, ""), (None, " ")]
    found = minhash.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, found)) == Counter(
        [(None, 2, 3)] * 2 + [(7, 2, 3)] * 2 + [(3, 2, 3), (None, 1, None), (5, 0, 5), (4, 0, 4), (None, 0, None)])
    assert minhash.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def negatives_by_hand(rows, anchors):
    found = []
    for a in anchors:
        own = next(r for r in rows if r[0] == a)
        ranked = sorted((-int(np.dot(own[2], v)), i, label) for i, label, v in rows if i != a)
        for s, positive, _ in [r for r in ranked if r[2] == own[1]][:5]:
            inside = [(i, -t) for t, i, label in ranked if label != own[1] and -30 * s <= -100 * t <= -90 * s][:10]
            found += [(a, positive, rank, i, -s, t) for rank, (i, t) in enumerate(inside, 1)]
    return sorted(found)


@pytest.mark.parametrize("tree", [8192, 100])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, tree):
    monkeypatch.setattr(hard_negatives, "TREE_SIZE", tree)
    monkeypatch.setattr(hard_negatives, "QUERY_BLOCK", 8192 if tree > 100 else 5)
    draw = np.random.default_rng(3)
    # A third of the rows are one vector, and one label has a single row.
    vectors = [[5, 1, 0, 2] if i % 3 == 0 else draw.integers(-9, 10, 4).tolist() for i in range(600)]
    rows = [(i, 99 if i == 50 else i % 4, v) for i, v in enumerate(vectors)]
    odd = [(None, 1, [1, 1, 1, 1]), (700, None, [1, 1, 1, 1]), (701, 1, None), (702, 1, [1, None, 1, 1]), (703, 1, [1, 1])]
    frame = spark.createDataFrame([(*r, 0) for r in rows + rows[:5] + odd], "vec_id long, label int, values array<long>, rank int")
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, found)) == negatives_by_hand(rows, range(0, 600, 50))


def test_hard_negatives_of_an_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, label int, values array<long>")
    assert hard_negatives.hard_negatives(none, F.lit(True)).count() == 0
