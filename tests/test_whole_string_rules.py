"""Line breaks, passwords, accents and empty lists in the naming and filter rules; all values are made up."""

from pyspark.sql import functions as F

from feedline.functions.naming import url_origin, workspace_slug
from feedline.functions.urns import parse_urn
from feedline.operators.models import enabled_nodes
from feedline.operators.runs import filter_run_events


def one(spark, value, expression):
    return spark.createDataFrame([(value,)], "v string").select(expression(F.col("v")).alias("x")).first().x


def test_urn_with_a_trailing_line_break_is_no_urn(spark):
    urn = "urn:li:dataFlow:(airflow,daily,PROD)"
    assert one(spark, urn, parse_urn).flow_id == "daily"
    assert one(spark, urn + "\n", parse_urn).flow_id is None


def test_password_with_an_at_sign_is_dropped_whole(spark):
    assert one(spark, "https://u:p@ss@host:8000/x", url_origin) == "https://host:8000"


def test_accents_become_base_letters(spark):
    assert one(spark, "Hà Nội", workspace_slug) == "ha-noi"
    assert one(spark, "Séance", workspace_slug) == "seance"


def test_no_enabled_kind_gives_no_node(spark):
    nodes = spark.createDataFrame([("model",)], "resource_type string")
    assert enabled_nodes(nodes, []).count() == 0 and enabled_nodes(nodes).count() == 1


def test_any_present_dag_id_passes_by_default(spark):
    events = spark.createDataFrame([("a\nb",), ("",), (None,), ("ab",)], "dag_id string")
    assert filter_run_events(events).count() == 2
    assert [r.dag_id for r in filter_run_events(events, dag_pattern="a.").collect()] == ["ab"]
