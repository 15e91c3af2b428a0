from pyspark.sql import functions as F

from quarry.functions.text import explode_elements


def test_explode_elements_matches_inner_explode(spark):
    rows = [(1, ["a", "b", "a"]), (2, []), (3, None), (4, ["c", None, "d"]), (4, ["c"])]
    frame = spark.createDataFrame(rows, "k int, xs array<string>")

    with_pos = explode_elements(frame, ["k"], "xs", "x", pos_alias="pos")
    expected_pos = frame.select("k", F.posexplode("xs").alias("pos", "x"))
    assert sorted(with_pos.collect()) == sorted(expected_pos.collect())
    assert with_pos.columns == ["k", "pos", "x"]

    clean = frame.where("k != 4")
    plain = explode_elements(clean, ["k"], "xs", "x")
    expected = clean.select("k", F.explode("xs").alias("x"))
    assert sorted(plain.collect()) == sorted(expected.collect())


def test_explode_elements_evaluates_the_array_once(spark):
    frame = spark.createDataFrame([(1, "a b c")], "k int, t string")
    words = frame.select("k", F.split("t", " ").alias("ws"))
    plan = explode_elements(words, ["k"], "ws", "w")._jdf.queryExecution().optimizedPlan().toString()
    assert "size(" not in plan
