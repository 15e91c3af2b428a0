"""Every stage of the corpus pipeline on rows without an id and on repeated rows; all texts are made up."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from quarry.llm.storage import BATCH_BYTES, BATCH_LIMIT, stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = " ".join(f"passage{i}" for i in range(20))
LARGE = 2**60 + 1


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)


def left(frame):
    assert frame.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)


def ordered(rows):
    return sorted(rows, key=str)


def test_language_stage_judges_each_row(spark, scratch):
    good = [(1, "some words"), (1, "some words"), (None, "other words"), (2, "words beside digits of one id")]
    bad = [(None, "123"), (None, None), (2, "456"), (3, ""), (3, "")]
    assert left(pipeline.identified(spark, docs(spark, good + bad), scratch)) == ordered(good)


def test_unlabelled_documents_stay_and_get_a_language(spark, scratch):
    bare = docs(spark, [(1, "some words"), (2, "123"), (3, None)]).withColumn("lang", F.lit(None).cast("string"))
    assert left(pipeline.identified(spark, bare, scratch)) == [(1, "some words")]
    labelled = docs(spark, [(4, "the words of the other text"), (5, "more of the words")])
    found = pipeline.identified(spark, bare.union(labelled), scratch)
    assert {r.doc_id: r.lang for r in found.collect()} == {1: "en", 4: "en", 5: "en"}


def test_columns_of_any_name_pass_through(spark, scratch):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    named = docs(spark, [(1, "some words")]).select("*", F.lit("kept").alias("row"), F.lit("too").alias("found"))
    for stage in (pipeline.identified, pipeline.without_near_duplicates, pipeline.decontaminated, pipeline.without_personal_data):
        named = stage(spark, named, scratch)
        assert named.select("row", "found").collect() == [("kept", "too")], stage


def test_one_row_of_each_near_duplicate_class_stays(spark, scratch):
    rows = [(5, "one text told twice"), (4, "one text told twice"), (4, "one text told twice"), (None, "one text told twice"),
            (None, "only here and without an id"), (None, "twice and never with an id"), (None, "twice and never with an id"),
            (4, "quite another document of the same id")]
    kept = left(pipeline.without_near_duplicates(spark, docs(spark, rows), scratch))
    assert kept == ordered([rows[1], rows[4], rows[5], rows[7]])


def test_contaminated_rows_go_whatever_their_id(spark, scratch):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    good = [(None, "clean text"), (None, "clean text"), (1, "clean text of an id that is used twice"), (2, None), (None, None)]
    bad = [(None, f"a {PASSAGE}"), (None, f"a {PASSAGE}"), (1, PASSAGE), (3, PASSAGE), (3, PASSAGE)]
    assert left(pipeline.decontaminated(spark, docs(spark, good + bad), scratch)) == ordered(good)


def test_masking_keeps_all_rows(spark, scratch):
    rows = [(None, "to a@mail.com"), (1, "to a@mail.com"), (1, "to a@mail.com"), (None, None)]
    assert left(pipeline.without_personal_data(spark, docs(spark, rows), scratch)) == ordered(
        [(i, t and "to [EMAIL]") for i, t in rows])


def test_tokenizing_keeps_all_rows(spark, scratch):
    rows = [(None, "some words"), (LARGE, "some words"), (LARGE, "some words"), (2, None), (None, "é")]
    found = pipeline.tokenized(spark, docs(spark, rows).coalesce(1), scratch).collect()
    assert ordered((r.doc_id, r.n_bytes) for r in found) == ordered((i, len((t or "").encode())) for i, t in rows)


def test_ids_that_decode_to_another_text_are_an_error(spark, scratch, monkeypatch):
    encode = pipeline.byte_bpe.encode
    monkeypatch.setattr(pipeline.byte_bpe, "encode", lambda *given, **more: encode(*given, **more).withColumn("decoded", F.lit(b"other words")))
    with pytest.raises(Exception, match="don't decode to the text of document 7"):
        pipeline.tokenized(spark, docs(spark, [(7, "some words")]), scratch).collect()


def test_stored_tables_reach_python_in_batches_of_bounded_size(spark):
    def longest(batches):
        for rows in batches:
            yield rows.assign(size=rows["text"].str.len().sum())[["size"]]

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("long text "), 1000).alias("text"))
    sizes = stored(texts.mapInPandas(longest, "size long"), "sizes")
    assert sizes.count() == 3000
    assert sizes.agg(F.max("size")).first()[0] < 2 * BATCH_BYTES
    assert spark.conf.get(BATCH_LIMIT, None) is None
