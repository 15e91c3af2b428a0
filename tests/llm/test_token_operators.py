"""Tokenizers against their libraries, round trips, and exact top scores against brute force."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from quarry.llm import byte_bpe, token_counts, token_files, top_scores

FOLDER = Path(os.environ["TOKENIZER_DIR"])
CHOICE = random.Random(5)
# Made-up texts: odd white space, scripts, long runs and strings that look like special tokens.
TEXTS = [None, "", " ", "  a   b ", "\n\n x\t", "a▁b", "a" * 3000, "日本語 テキスト😀", "\x00\x01", "don't 1234567 ==== ____",
         "x <|endoftext|> y</s>", "word " * 2000] + ["".join(CHOICE.choice("ab  \n\t.,1é😀theing='s\xa0") for _ in range(60)) for _ in range(300)]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int").repartition(3)


def test_counts_equal_the_library(spark, rows):
    model = (FOLDER / "piece_bpe_32k.model").read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = dict(rows.select("doc_id", token_counts.token_counts(rows.text, model)).collect())
    assert found == {i: len(library.encode(t or "")) for i, t in enumerate(TEXTS)}


def test_byte_level_ids_equal_the_library_and_decode(spark, rows):
    ranks = (FOLDER / "byte_bpe_50k.tiktoken").read_bytes()
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(byte_bpe.read_ranks(ranks))})
    for r in byte_bpe.decode(byte_bpe.encode(rows, ranks), ranks).collect():
        assert r.ids == library.encode_ordinary(TEXTS[r.id] or "")
        assert bytes(r.decoded) == (TEXTS[r.id] or "").encode()


def test_token_packs_round_trip(spark, rows, scratch):
    definition = (FOLDER / "byte_bpe_50k.json").read_text()
    library, start = Tokenizer.from_str(definition), 0
    token_files.write_token_packs(rows, f"{scratch}/packs", definition)
    found = {r.id: r for r in token_files.read_token_packs(spark, f"{scratch}/packs").collect()}
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert np.frombuffer(found[i].tokens, dtype="<u4").tolist() == ids
        start += len(ids)


def test_empty_token_packs(spark, rows, scratch):
    token_files.write_token_packs(rows.limit(0), f"{scratch}/none", (FOLDER / "byte_bpe_50k.json").read_text())
    assert token_files.read_token_packs(spark, f"{scratch}/none").collect() == []


def test_top_scores_equal_brute_force(spark):
    values = np.random.default_rng(3).integers(-9, 9, size=(400, 6)).tolist() + [[1, 2, 3, 4, 5, 6]] * 60
    vectors = spark.createDataFrame([*enumerate(values), (900, None), (901, [1, None, 1, 1, 1, 1]), (902, [1])], "vec_id long, values array<long>")
    found = top_scores.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=5).collect()
    table, want = np.array(values), set()
    for q in range(0, len(values), 20):
        scores = table @ table[q]
        order = [i for i in np.lexsort((np.arange(len(values)), -scores)).tolist() if i != q][:5]
        want |= {(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in found} == want


def test_top_scores_of_tiny_tables(spark):
    one = spark.createDataFrame([(0, [1, 2])], "vec_id long, values array<long>")
    assert top_scores.top_inner_products(one, one, k=5).collect() == []
    assert top_scores.top_inner_products(one.limit(0), one, k=5).collect() == []


def test_top_scores_shuffle_only_leaders(spark):
    values = np.random.default_rng(4).integers(-9, 9, size=(200, 6)).tolist()
    vectors = spark.createDataFrame(list(enumerate(values)), "vec_id long, values array<long>")
    found = top_scores.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=5)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    # Spark cuts each task's rows to the best of a query before that exchange.
    assert plan.index("Exchange hashpartitioning") < plan.rindex("WindowGroupLimit")
