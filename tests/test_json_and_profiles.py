from pyspark.sql import functions as F

from feedline.functions.text import is_json_object
from feedline.operators.changes import aspect_lineage_edges
from feedline.operators.profiling import profile


def test_whole_text_must_be_one_object(spark):
    # Corrupted texts are made up for the test.
    good = ['{"a":1}', ' {"a": {"b": [1, "}"]}}\n', "{}", '{"a":1,"a":2}']
    bad = ['{"a":1}{"b":2}', '{"a":1} x}', '{"a":1', "[1]", '"{x}"', "1", "", None, "{'a':1}", '{},0],[{}', '{"a":1},{"b":2}']
    rows = spark.createDataFrame([(t, t in good) for t in good + bad], "text string, expected boolean")
    wrong = rows.where(is_json_object("text") != F.col("expected"))
    assert [r.text for r in wrong.collect()] == []
    large = spark.range(1).select(F.concat(F.lit('{"a":"'), F.repeat(F.lit("x"), 20_500_000), F.lit('"}')).alias("text"))
    assert large.select(is_json_object("text")).first()[0]


def test_corrupted_payloads_give_no_edges(spark):
    # Payloads made up for the test; the second has text after its object.
    rows = [("j", "dataJobInputOutput", '{"outputDatasets":["d1"]}'), ("k", "dataJobInputOutput", '{"outputDatasets":["d2"]} trailing')]
    edges = aspect_lineage_edges(spark.createDataFrame(rows, "entity_urn string, aspect string, payload string"))
    assert [tuple(r) for r in edges.collect()] == [("j", "d1")]


def test_profile_of_an_empty_table_has_every_column(spark):
    empty = spark.createDataFrame([], "a string, b string")
    for exact in (True, False):
        found = sorted(tuple(r) for r in profile(empty, ["a", "b"], exact).collect())
        assert found == [("a", 0, 0, 0, None, None), ("b", 0, 0, 0, None, None)]
