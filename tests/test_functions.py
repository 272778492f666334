"""Golden cases for naming, URN and schema rules, and URN round trips."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedline.functions import naming as N
from feedline.functions import urns as U


def one(spark, col, **values):
    df = spark.createDataFrame([tuple(values.values())], ", ".join(f"{k} string" for k in values))
    return df.select(col.alias("v")).first()["v"]


def test_table_prefix(spark):
    assert one(spark, N.table_prefix("n"), n="newsboard-rss-frontpage") == "frontpage_"
    assert one(spark, N.table_prefix("n"), n="solo") == "solo_"
    assert one(spark, N.table_prefix("n"), n="newsboard-rss-") == "_"
    assert one(spark, N.table_prefix("n"), n=None) is None


def test_table_fqn(spark):
    args = dict(p="p", d="d", x="x_", n="items", o="o")
    assert one(spark, N.table_fqn("p", "d", "x", "n", "o"), **args) == "p.d.x_items"
    assert one(spark, N.table_fqn("p", "d", "x", "n", "o", prefer="object"), **args) == "p.d.x_o"
    assert one(spark, N.table_fqn("p", "d", "x", "n", "o"), p="p", d="d", x=None, n="", o="o") == "p.d.o"
    assert one(spark, N.table_fqn("p", "d", "x", "n", "o"), p="p", d="d", x="x_", n=None, o="") is None


def test_workspace_slug(spark):
    cases = {"Default Workspace": "default-workspace", " A  Lab / Ops ": "a-lab-ops", "Fugin Équipe": "fugin-equipe",
             "Øster Zürich": "oster-zurich", "--x--": "x", "Åsa": "asa"}
    for name, slug in cases.items():
        assert one(spark, N.workspace_slug("n"), n=name) == slug


def test_connection_url(spark):
    url = N.connection_url("s", "w", "c")
    assert one(spark, url, s="http://localhost:8000/api/public/v1/", w="w", c="c") == "http://localhost:8000/workspaces/w/connections/c"
    assert one(spark, url, s="https://admin:pw@sync.example:8443/x?y=1", w="w", c="c") == "https://sync.example:8443/workspaces/w/connections/c"
    assert one(spark, N.connection_url("s", "w", "c", origin=False), s="http://h:1/base", w="w", c="c") == "http://h:1/base/workspaces/w/connections/c"


def test_schema_rules(spark):
    def schema(target, layer, staging=None):
        return one(spark, N.resolved_schema("t", "l", "d", "s"), t=target, l=layer, d="d", s=staging)

    assert [schema("prod", "core"), schema("prod", "staging"), schema("dev", "core"), schema("dev", "staging")] == ["d", "stg_d", "tmp_d", "tmp_stg_d"]
    assert schema("dev", "staging", "s") == "tmp_s"
    assert schema("Prod", "core") == "tmp_d" and schema("prod ", "core") == "tmp_d"
    assert one(spark, N.schema_override("c", "d"), c=None, d="d") == "d"
    assert one(spark, N.schema_override("c", "d"), c=" \tx\n ", d="d") == "x"
    assert one(spark, N.schema_override("c", "d"), c="  ", d="d") == ""


def test_pipeline_urns(spark):
    flow = U.flow_urn("airflow", F.col("f"), F.col("e"))
    job = U.job_urn(flow, F.col("j"))
    row = spark.createDataFrame([("newsboard_rss_sync", "prod", "newsboard_rss_front", "analytics-lab.newsboard_rss_raw.frontpage_items")], "f string, e string, j string, t string")
    r = row.select(job.alias("job"), U.dataset_urn("t").alias("ds")).first()
    assert r["job"] == "urn:li:dataJob:(urn:li:dataFlow:(airflow,newsboard_rss_sync,prod),newsboard_rss_front)"
    assert r["ds"] == "urn:li:dataset:(urn:li:dataPlatform:bigquery,analytics-lab.newsboard_rss_raw.frontpage_items,PROD)"
    assert one(spark, U.flow_urn("airflow", F.col("f"), "prod"), f=None) is None


part = st.text(alphabet=st.characters(blacklist_characters=",()", blacklist_categories=("Cs",)), min_size=1, max_size=12)


@settings(max_examples=25, deadline=None)
@given(parts=st.tuples(part, part, part, part))
def test_urn_parse_round_trip(spark, parts):
    o, f, e, j = parts
    df = spark.createDataFrame([(o, f, e, j)], "o string, f string, e string, j string")
    flow = U.flow_urn(F.col("o"), F.col("f"), F.col("e"))
    urns = df.select(flow.alias("flow"), U.job_urn(flow, F.col("j")).alias("job"), U.dataset_urn(F.col("f"), F.col("o"), F.col("e")).alias("ds"))
    r = urns.select(
        "*", U.parse_urn("flow").alias("pf"), U.parse_urn("job").alias("pj"), U.parse_urn("ds").alias("pd")
    ).first()
    assert (r["pf"]["entity_type"], r["pf"]["orchestrator"], r["pf"]["flow_id"], r["pf"]["env"]) == ("dataFlow", o, f, e)
    assert (r["pj"]["entity_type"], r["pj"]["job_id"], r["pj"]["flow_id"]) == ("dataJob", j, f)
    assert (r["pd"]["entity_type"], r["pd"]["platform"], r["pd"]["name"], r["pd"]["env"]) == ("dataset", o, f, e)


def test_malformed_urns_parse_to_nulls(spark):
    for bad in ["urn:li:dataFlow:(a,b)", "urn:li:dataset:(urn:li:dataPlatform:bq,a(b),PROD)", "x", "urn:li:dataFlow:(a,,c)"]:
        p = one(spark, U.parse_urn("u"), u=bad)
        assert p["entity_type"] is None and p["env"] is None and p["orchestrator"] is None
