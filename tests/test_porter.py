"""The stemmer against published Porter examples and the variant's documented departures."""

import pytest

from quarry.functions.porter import stem_words

CASES = {
    # step 1a
    "caresses": "caress", "ponies": "poni", "ties": "tie", "caress": "caress", "cats": "cat",
    # step 1b
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
    "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
    "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file",
    # step 1c
    "happy": "happi", "sky": "sky", "enjoy": "enjoy", "fly": "fli",
    # step 2
    "relational": "relat", "conditional": "condit", "rational": "ration", "valenci": "valenc",
    "hesitanci": "hesit", "digitizer": "digit", "conformabli": "conform", "radicalli": "radic",
    "differentli": "differ", "vileli": "vile", "analogousli": "analog", "vietnamization": "vietnam",
    "predication": "predic", "operator": "oper", "feudalism": "feudal", "decisiveness": "decis",
    "hopefulness": "hope", "callousness": "callous", "formaliti": "formal", "sensitiviti": "sensit",
    "sensibiliti": "sensibl",
    # step 3
    "triplicate": "triplic", "formative": "form", "formalize": "formal", "electriciti": "electr",
    "electrical": "electr", "hopeful": "hope", "goodness": "good",
    # step 4
    "revival": "reviv", "allowance": "allow", "inference": "infer", "airliner": "airlin",
    "gyroscopic": "gyroscop", "adjustable": "adjust", "defensible": "defens", "irritant": "irrit",
    "replacement": "replac", "adjustment": "adjust", "dependent": "depend", "adoption": "adopt",
    "homologou": "homolog", "communism": "commun", "activate": "activ", "angulariti": "angular",
    "homologous": "homolog", "effective": "effect", "bowdlerize": "bowdler",
    # step 5
    "probate": "probat", "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
    # variant departures
    "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie", "news": "news",
    "innings": "inning", "outings": "outing", "cannings": "canning", "howe": "howe",
    "proceed": "proceed", "exceed": "exceed", "succeed": "succeed", "dies": "die", "tied": "tie",
    "cried": "cri", "spied": "spi", "generously": "gener", "is": "is", "as": "as",
    # catalog words
    "sneakers": "sneaker", "running": "run", "dresses": "dress", "shirts": "shirt",
    "leggings": "leg", "navy": "navi", "knitted": "knit", "slim_fit": "slim_fit", "caf": "caf",
    "2nd": "2nd", "": "",
}


def test_stem_cases(spark):
    df = spark.createDataFrame([(w,) for w in CASES] + [(None,)], "word string")
    got = {r.word: r.stem for r in stem_words(df).collect()}
    assert got.pop(None) is None
    wrong = {w: (got[w], s) for w, s in CASES.items() if got[w] != s}
    assert not wrong


def test_stop_list_is_sparks_english_list(spark):
    from pyspark.ml.feature import StopWordsRemover

    from quarry.functions.text import ENGLISH_STOP_WORDS

    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
