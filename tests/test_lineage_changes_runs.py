import math

from pyspark.sql import functions as F

import pytest
from folders import tables
from oracle import assert_same, duck

from feedline.plans import changes as CH
from feedline.plans import feeds as FD
from feedline.plans import lineage as LN
from feedline.plans import profiles as PR
from feedline.plans import runs as RN

SETS = ["sf0.001", "odd", "sf0.01"]

CASES = [
    (LN.orchestrator_task_edges, LN.TASK_EDGES_SQL, ()),
    (LN.warehouse_table_edges, LN.TABLE_EDGES_SQL, ()),
    (LN.article_column_edges, LN.COLUMN_EDGES_SQL, ()),
    (LN.article_column_origins, LN.COLUMN_ORIGINS_SQL, ()),
    (LN.critical_impact, LN.CRITICAL_IMPACT_SQL, ()),
    (LN.failure_impact, LN.FAILURE_IMPACT_SQL, ()),
    (LN.core_model_sources, LN.CORE_MODEL_SOURCES_SQL, ()),
    (LN.dependency_cycles, LN.DEPENDENCY_CYCLES_SQL, ()),
    (LN.dangling, LN.DANGLING_SQL, ()),
    (LN.lineage_edges, LN.LINEAGE_EDGES_SQL, ()),
    (LN.lineage_graph_build, LN.LINEAGE_EDGES_SQL, ()),
    (CH.current_aspects, CH.CURRENT_ASPECTS_SQL, ()),
    (CH.emit_report, CH.EMIT_REPORT_SQL, ()),
    (CH.lineage_changes, CH.LINEAGE_CHANGES_SQL, ()),
    (CH.declared_connections, CH.DECLARED_CONNECTIONS_SQL, ()),
    (CH.urn_parts, CH.URN_PARTS_SQL, ()),
    (CH.declared_spec_emit, CH.DECLARED_SPEC_EMIT_SQL, ()),
    (RN.processed_events, RN.PROCESSED_EVENTS_SQL, ()),
    (RN.run_starts, RN.RUN_STARTS_SQL, ()),
    (RN.run_completions, RN.RUN_COMPLETIONS_SQL, ()),
    (RN.run_instances, RN.RUN_INSTANCES_SQL, ()),
    (RN.run_records, RN.RUN_RECORDS_SQL, ()),
    (PR.feed_profile, PR.FEED_PROFILE_SQL, ()),
    (PR.run_summary, PR.RUN_SUMMARY_SQL, ()),
    (FD.feed_routes, FD.FEED_ROUTES_SQL, ()),
]


@pytest.mark.parametrize("query,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables_set", SETS)
def test_matches_sql(spark, query, sql, json_cols, tables_set):
    d = tables(tables_set)
    assert_same(query(spark, d), d, sql, json_cols)


@pytest.mark.parametrize("tables_set", SETS)
def test_quantiles_within_rank_tolerance(spark, tables_set):
    d = tables(tables_set)
    got = {r["node_id"]: r for r in PR.run_time_quantiles(spark, d).collect()}
    want = dict(duck(d).sql(PR.RUN_TIMES_SQL).fetchall())
    assert set(got) == set(want)
    for node, times in want.items():
        n = len(times)
        assert got[node]["runs"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, t in enumerate(times) if t == got[node][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (node, q, n)


@pytest.mark.parametrize("tables_set", SETS)
def test_approximate_profile_within_five_percent(spark, tables_set):
    d = tables(tables_set)
    exact = {r["column_name"]: r for r in PR.feed_profile(spark, d).collect()}
    approx = {r["column_name"]: r for r in PR.feed_profile_estimate(spark, d).collect()}
    assert set(exact) == set(approx)
    for c, e in exact.items():
        a = approx[c]
        assert (a["row_count"], a["null_count"], a["min_value"], a["max_value"]) == (e["row_count"], e["null_count"], e["min_value"], e["max_value"])
        assert abs(a["distinct_estimate"] - e["distinct_count"]) <= 0.05 * e["distinct_count"]
        assert (a["distinct_estimate"] == 0) == (e["distinct_count"] == 0)


@pytest.mark.parametrize("query,sql", [(PR.freshness, PR.FRESHNESS_SQL), (PR.failing_nodes, PR.FAILING_NODES_SQL)],
                         ids=["freshness", "failing_nodes"])
@pytest.mark.parametrize("tables_set", SETS)
def test_added_queries_match_sql(spark, query, sql, tables_set):
    d = tables(tables_set)
    assert_same(query(spark, d), d, sql)


def test_rss_dates(spark):
    import datetime as dt

    from feedline.functions.dates import rss_instant

    texts = ["Mon, 05 Jan 2026 10:01:03 +0000", "Wed, 14 Jan 2026 14:26:35 GMT", "2026-02-04T07:22:46Z",
             "2026-02-04T09:22:46+02:00", "", None, "not a date", "5 Jan 2026 10:01:03 -0100"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.unix_timestamp(rss_instant("t")).alias("s"))
    got = {r["t"]: r["s"] for r in df.collect()}

    def ts(*a):
        return int(dt.datetime(*a, tzinfo=dt.timezone.utc).timestamp())

    assert got["Mon, 05 Jan 2026 10:01:03 +0000"] == ts(2026, 1, 5, 10, 1, 3)
    assert got["Wed, 14 Jan 2026 14:26:35 GMT"] == ts(2026, 1, 14, 14, 26, 35)
    assert got["2026-02-04T07:22:46Z"] == got["2026-02-04T09:22:46+02:00"] == ts(2026, 2, 4, 7, 22, 46)
    assert got["5 Jan 2026 10:01:03 -0100"] == ts(2026, 1, 5, 11, 1, 3)
    assert got[""] is None and got[None] is None and got["not a date"] is None
