"""Suggestions from the query log against brute force; all words and queries are made up."""

import random
from collections import Counter

from quarry.plans import index_build as ib
from quarry.plans import suggestions as sg

# Words without a suffix that the stemmer would cut.
NAMES = ["red mug", "blue pan", "red pan lid", "The", None, "old_mug cup"]


def index_of(spark, folder, names=NAMES):
    products = spark.createDataFrame(list(enumerate(names)), "product_id long, name string")
    return products, ib.write_index(products, folder)


def log_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0]), (-1, None)], "query_id long, query string")


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(texts, known, n):
    """Every failing query against every working one."""
    asked = Counter(texts)
    sets = {}
    for text in asked:
        sets.setdefault(frozenset(text.split()), []).append(text)
    shown = {s: (min(t, key=lambda x: (-asked[x], x)), sum(asked[x] for x in t)) for s, t in sets.items()}
    out = set()
    for failing in (s for s in shown if not s & known):
        near = sorted((-len(failing & s) / len(failing | s), -shown[s][1], shown[s][0], len(failing & s))
                      for s in shown if s & known and s & failing)
        out |= {(*shown[failing], i + 1, text, -r, shared, -sim) for i, (sim, r, text, shared) in enumerate(near[:n])}
    return out


def test_reformulations_equal_brute_force(spark, scratch):
    """Two words stand in a third and a fifth of all queries, the others in few."""
    draw = random.Random(5)
    _, index = index_of(spark, scratch)
    texts = []
    for _ in range(500):
        words = ["zzt"] * (draw.random() < .4) + ["qqk"] * (draw.random() < .2) + [f"w{draw.randrange(25)}x" for _ in range(draw.randrange(5))]
        words += draw.sample(["red", "mug", "pan"], draw.choice([0, 1, 1, 2]))
        draw.shuffle(words)
        texts += [" ".join(words)] * draw.choice([1, 1, 3]) if words else []
    requests = spark.createDataFrame(list(enumerate(texts)), "query_id long, query string")
    for n in (2, 10):
        found = {tuple(r) for r in sg.query_reformulations(index, requests, n).collect()}
        assert found == nearest(texts, {"red", "mug", "pan", "blue", "lid", "cup"}, n)


def test_near_words_equal_brute_force(spark):
    draw = random.Random(3)
    words = {"a", "ab", "ba", "abc"}
    while len(words) < 220:
        words.add("".join(draw.choice("ab") for _ in range(draw.choice([1, 2, 4, 6, 9, 10, 11, 12, 13, 14, 15, 16, 30]))))
    for word in sorted(words)[::2]:  # near ones of words of every length
        at = draw.randrange(len(word))
        words |= {word[:at] + word[at + 1:] or "c", word[:at] + "c" + word[at:] + "c", "c" + word[1:]}
    words = sorted(words)
    left, right = [*words[::2], "x" * 900], [*words[1::2], "x" * 400 + "y" + "x" * 500]
    found = sg.near_words(spark.createDataFrame([(w,) for w in left], "word string"), spark.createDataFrame([(w,) for w in right], "word string"))
    want = {(a, b, edits(a, b)) for a in left for b in right if abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2}
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == want and len(rows) == len(want) and max(len(a) for a, _, _ in want) >= 900


def test_spelling_suggestions(spark, scratch):
    products, index = index_of(spark, scratch)
    got = sg.spelling_suggestions(index, products, log_of(spark, ["rde mgu", "RDE, rde", "the red thee", "old", "qqqqqqq"])).collect()
    ranked = sorted((r.word, r.rank, r.queries, r.suggestion, r.edits, r.products) for r in got)
    assert [r for r in ranked if r[0] == "rde"] == [("rde", 1, 2, "red", 2, 2)]
    assert [r[3] for r in ranked if r[0] == "mgu"] == ["mug"]
    assert [r[3] for r in ranked if r[0] == "old"] == ["red", "lid"]  # not old_mug
    assert {r[0] for r in ranked} == {"rde", "mgu", "old"}


def test_query_completions(spark, scratch):
    _, index = index_of(spark, scratch, ["boots", "boot", "bag", "éclair cup"])
    texts = ["Boots", " boots\t", "boot", "bag", "bat", "", "éclair  cup", "\U0001f600 cup", "cup " + "x" * 3000]
    got = {(r.prefix, r.rank): (r.completion, r.requests) for r in sg.query_completions(index, log_of(spark, texts)).collect()}
    long = "cup " + "x" * 3000
    assert got == {
        ("b", 1): ("boots", 2), ("b", 2): ("bag", 1), ("b", 3): ("boot", 1), ("ba", 1): ("bag", 1),
        ("bo", 1): ("boots", 2), ("bo", 2): ("boot", 1), ("boots", 1): ("boots", 2),
        ("é", 1): ("éclair cup", 1), ("\U0001f600", 1): ("\U0001f600 cup", 1), ("c", 1): (long, 1)}
    short = sg.query_completions(index, log_of(spark, texts), 1).where("prefix = 'b'").collect()
    assert [r.completion for r in short] == ["boots"]
