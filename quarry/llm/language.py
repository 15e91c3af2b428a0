"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram binds its letters' vectors, each
rotated by its place, by multiplication; a text bundles its trigrams by addition, and so does
a language's prototype over all its labelled texts.  A text takes the language with the
largest cosine.

A letter's vector is made from its code point, so no two letters share one.  Trigrams are
numbered by their letters' code points, and each task remembers the products of those it met.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.pieces import slices
from quarry.llm.storage import small_batches

DIMENSIONS = 1024
SEED = 7
UNKNOWN = "und"
# Bits of a code point in a trigram's number.
WIDTH = 21
# Trigrams after which a task forgets the products it holds.
REMEMBERED = 1 << 20


def letter_table() -> np.ndarray:
    """Every letter's own code point, and 0 for what is no letter."""
    return np.fromiter((c if chr(c).isalpha() else 0 for c in range(0x110000)), dtype=np.int64, count=0x110000)


def trigrams(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct trigrams of each text: their numbers, the text each belongs to and how often it has it.

    Words are parted by one blank.
    """
    lowered = [f" {t.lower()} " for t in texts]
    letter = table[np.frombuffer("".join(lowered).encode("utf-32-le"), dtype="<u4")]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    keep = (letter > 0) | np.append(True, (letter[:-1] > 0) | (owner[1:] != owner[:-1]))
    letter, owner = letter[keep], owner[keep]
    # Letters are numbered anew among those met here, so that pairs are small numbers too.
    met = np.zeros(len(table), dtype=bool)
    met[letter] = True
    letters = np.flatnonzero(met)
    place = np.zeros(len(table), dtype=np.int64)
    place[letters] = np.arange(len(letters))
    inside = (owner[:-2] == owner[2:]) & (letter[1:-1] > 0)
    short = place[letter]
    grams, which = _distinct(((short[:-2] * len(letters) + short[1:-1]) * len(letters) + short[2:])[inside])
    held, times = np.unique(owner[:-2][inside] * max(len(grams), 1) + which, return_counts=True)
    first, second, third = (letters[grams // len(letters) ** i % len(letters)] for i in (2, 1, 0))
    number = (first << 2 * WIDTH) | (second << WIDTH) | third
    return number[held % max(len(grams), 1)], held // max(len(grams), 1), times


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and each value's place among them; small ones are found without sorting."""
    top = int(values.max(initial=0)) + 1
    if top > 1 << 22:
        return np.unique(values, return_inverse=True)
    met = np.zeros(top, dtype=bool)
    met[values] = True
    return np.flatnonzero(met), (np.cumsum(met) - 1)[values]


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The vectors of some code points: the bits of their hashes (splitmix64) as +1 and -1."""
    words = DIMENSIONS // 64
    mixed = (letters.astype(np.uint64)[:, None] * np.uint64(words) + np.arange(words, dtype=np.uint64) + np.uint64(SEED << 32)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return np.unpackbits(mixed.astype("<u8").view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def bound_vectors(numbers: np.ndarray) -> np.ndarray:
    """The vectors of some trigrams."""
    parts = [numbers >> shift & (1 << WIDTH) - 1 for shift in (2 * WIDTH, WIDTH, 0)]
    letters, which = np.unique(np.concatenate(parts), return_inverse=True)
    vectors, (first, second, third) = letter_vectors(letters), which.reshape(3, -1)
    return np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]


class Products:
    """Inner products of trigram vectors with the prototypes, remembered in the order of the trigrams' numbers."""

    def __init__(self, prototypes: np.ndarray):
        self.prototypes = prototypes
        self.forget()

    def forget(self) -> None:
        self.numbers, self.values = np.zeros(0, dtype=np.int64), np.zeros((0, len(self.prototypes)), dtype=np.float32)

    def of(self, numbers: np.ndarray) -> np.ndarray:
        wanted, which = np.unique(numbers, return_inverse=True)
        new = np.setdiff1d(wanted, self.numbers, assume_unique=True)
        if len(new):
            if len(self.numbers) > REMEMBERED:
                self.forget()
                new = wanted
            found = [bound_vectors(new[at: at + 8192]).astype(np.float32) @ self.prototypes.T for at in range(0, len(new), 8192)]
            joined = np.concatenate([self.numbers, new])
            order = np.argsort(joined)
            self.numbers, self.values = joined[order], np.concatenate([self.values, *found])[order]
        return self.values[np.searchsorted(self.numbers, wanted)[which]]


def language_profiles(labelled: DataFrame, text_col: str = "text", label_col: str = "lang") -> dict[str, np.ndarray]:
    """Unit prototype of each language from all labelled texts; rows with a null text or label teach nothing.

    Tasks send trigram counts, so what is gathered depends on the languages' distinct trigrams only.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = letter_table()
        for rows in batches:
            for lang, texts in rows.groupby("lang")["text"]:
                for run in slices(texts):
                    number, _, times = trigrams(run, table)
                    grams, which = np.unique(number, return_inverse=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams, "n": np.bincount(which, weights=times, minlength=len(grams)).astype(np.int64)})

    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("lang")).dropna()
    with small_batches(labelled.sparkSession):
        counts = rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    profiles = {}
    for lang, part in counts.groupby("lang"):
        bundle = np.zeros(DIMENSIONS)
        for at in range(0, len(part), 8192):
            block = part.iloc[at: at + 8192]
            bundle += block["n"].to_numpy(dtype=float) @ bound_vectors(block["gram"].to_numpy())
        profiles[lang] = bundle / max(np.linalg.norm(bundle), 1e-12)
    return profiles


def find_language(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """The most similar language of each whole text and its cosine, as a struct ``(lang_pred, score)``.

    The text's length is that of its trigram counts, as trigram vectors are nearly at right
    angles.  A null text, or one without letters, is ``und`` with score 0, and so is every text
    if there are no profiles.
    """
    names = np.array([*sorted(profiles), UNKNOWN], dtype=object)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = letter_table()
        prototypes = np.array([profiles[n] for n in names[:-1]], dtype=np.float32).reshape(-1, DIMENSIONS)
        known_products = Products(prototypes)
        for texts in batches:
            best, score = [], []
            for run in slices(texts):
                number, owner, times = trigrams(run, table)
                products = known_products.of(number)
                length = np.sqrt(np.bincount(owner, weights=times.astype(float) ** 2, minlength=len(run)))
                cosines = np.array([np.bincount(owner, weights=times * products[:, i], minlength=len(run))
                                    for i in range(len(prototypes))]).reshape(-1, len(run)) / np.maximum(length * np.sqrt(DIMENSIONS), 1)
                known = (length > 0) & (len(prototypes) > 0)
                best.append(np.where(known, cosines.argmax(axis=0) if len(prototypes) else 0, len(names) - 1))
                score.append(np.where(known, np.clip(cosines.max(axis=0, initial=0), 0, 1), 0))
            yield pd.DataFrame({"lang_pred": names[np.concatenate(best)] if best else [],
                                "score": np.concatenate(score) if score else []})

    return F.pandas_udf(predict, "lang_pred string, score double")(text)


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` per row, as ``find_language`` tells them.

    Repeated rows come back as often; other columns are not read.
    """
    return docs.select(F.col(id_col).alias("id"), find_language(F.col(text_col), profiles).alias("found")).select("id", "found.*")
