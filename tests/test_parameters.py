"""Parameters of the filters, on rows made up for the test."""

import datetime as dt

from feedline.operators import catalog as K
from feedline.operators import models as M
from feedline.operators import runs as R
from feedline.sources.schemas import CATALOG_COLUMNS, DAG_RUN_EVENTS

T = dt.datetime(2026, 1, 5)


def test_dataset_allow_list(spark):
    rows = [(p, d, "t", "BASE TABLE", "c", 1, "STRING", None) for p, d in [
        ("p1", "nux_kix_rss"), ("p1", "NUX_KIX_RSS_raw"), ("p1", "stg_x"), ("p1", "Staging_y"), ("p1", "tmp_stg_x"),
        ("p1", "scratch"), ("p2", "stg_x"), ("p1", "x_stg_"),
    ]]
    cols = spark.createDataFrame(rows, CATALOG_COLUMNS)
    default = {(r["project_id"], r["dataset_id"]) for r in K.dataset_filter(cols).collect()}
    assert default == {("p1", "nux_kix_rss"), ("p1", "NUX_KIX_RSS_raw"), ("p1", "stg_x"), ("p1", "Staging_y"), ("p2", "stg_x")}
    only_p1 = {(r["project_id"], r["dataset_id"]) for r in K.dataset_filter(cols, projects=["p1"], patterns=["stg_"]).collect()}
    assert only_p1 == {("p1", "stg_x")}
    assert K.dataset_filter(cols, patterns=[]).count() == 0


def test_run_event_filter_parameters(spark):
    rows = [(1, "etl_daily", "r", None, "running", 1, T, T), (2, "etl_hourly", "r", None, "running", 1, T, T),
            (3, "  ", "r", None, "running", 1, T, T), (4, "", "r", None, "running", 1, T, T),
            (5, None, "r", None, "running", 1, T, T), (6, "etl_daily", "r", None, "running", 1, T, T)]
    ev = spark.createDataFrame(rows, DAG_RUN_EVENTS)
    assert sorted(r["event_id"] for r in R.filter_run_events(ev).collect()) == [1, 2, 3, 6]
    assert sorted(r["event_id"] for r in R.filter_run_events(ev, dag_pattern="etl_d.*").collect()) == [1, 6]
    assert sorted(r["event_id"] for r in R.filter_run_events(ev, dag_pattern="daily").collect()) == []
    assert R.filter_run_events(ev, capture=False).count() == 0


def test_enabled_kinds(spark, tmp_path):
    from feedline.sources.schemas import MODEL_NODES

    rows = [(f"{k}.p.n", k, "p", "n", None, None, "d", None, None, None, "prod", "ds", None, "f", [], [], [])
            for k in ["model", "source", "seed", "snapshot", "test", "analysis", "Model"]]
    nodes = spark.createDataFrame(rows, MODEL_NODES)
    assert {r["resource_type"] for r in M.enabled_nodes(nodes).collect()} == {"model", "source", "seed", "snapshot", "test"}
    assert {r["resource_type"] for r in M.enabled_nodes(nodes, ["model", "test"]).collect()} == {"model", "test"}
