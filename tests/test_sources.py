"""Validation rules of the JSON sources, on rows made up for the test.

The credentials below are placeholders, not real secrets.
"""

import datetime as dt
import json

from feedline.operators import connections as C
from feedline.sources import bindings as B
from feedline.sources import specs as SP
from feedline.sources import sync_metadata as SM
from feedline.sources.schemas import PIPELINE_SPECS, SYNC_EXPORTS, TASK_BINDINGS, WORKSPACES

T = dt.datetime(2026, 1, 5)
BASE = {"airflow_dag": "d", "airflow_task": "t", "airbyte_connection_id": "c",
        "airbyte_client_id": "placeholder-id", "airbyte_client_secret": "placeholder-secret"}


def _bindings(spark, configs):
    rows = [(i, T, c if isinstance(c, str) else json.dumps(c)) for i, c in enumerate(configs)]
    return {r["binding_id"]: r for r in B.validate_bindings(spark.createDataFrame(rows, TASK_BINDINGS)).collect()}


def test_binding_rules(spark):
    got = _bindings(spark, [
        BASE,                                                    # 0 valid, defaults
        {**BASE, "airbyte_server_url": "http://h:1/x", "environment": "dev"},  # 1 valid
        {**BASE, "airflow_dag": ""},                             # 2 empty string accepted
        {k: v for k, v in BASE.items() if k != "airflow_task"},  # 3 missing key
        {**BASE, "airflow_task": None},                          # 4 null is not a string
        {**BASE, "environment": 3},                              # 5 wrong type
        {**BASE, "Environment": "dev"},                          # 6 wrongly cased key is unknown
        {**BASE, "extra": "x"},                                  # 7 unknown key
        json.dumps(BASE)[:-5],                                   # 8 truncated
        "[1, 2]",                                                # 9 not an object
    ])
    assert got[0]["valid"] and (got[0]["server_url"], got[0]["environment"]) == ("https://api.airbyte.com/v1", "prod")
    assert got[1]["valid"] and (got[1]["server_url"], got[1]["environment"]) == ("http://h:1/x", "dev")
    assert got[2]["valid"] and got[2]["dag_id"] == ""
    for i in range(3, 10):
        r = got[i]
        assert not r["valid"] and r["reason"] and r["dag_id"] is None and r["server_url"] is None, i
    assert "unknown" in got[6]["reason"] and "Environment" in got[6]["reason"]
    assert all(r["valid"] == (r["reason"] is None) for r in got.values())


def _exports(spark, rows):
    return spark.createDataFrame([(i, k, o, T + dt.timedelta(minutes=m), b) for i, k, o, m, b in rows], SYNC_EXPORTS)


def test_current_record_ties_and_quarantine(spark):
    rows = [
        (1, "connection", "c1", 5, json.dumps({"status": "active", "prefix": "a_"})),
        (2, "connection", "c1", 5, json.dumps({"status": "inactive", "prefix": "b_"})),   # same time, larger id wins
        (3, "connection", "c1", 9, '{"status": "broken"'),                                 # newest but unparseable
        (4, "destination", "c1", 1, json.dumps({"configuration": {"project_id": "p"}})),   # other kind, same id
    ]
    exports = _exports(spark, rows)
    cur = {(r["kind"], r["object_id"]): r["export_id"] for r in SM.current_records(exports).collect()}
    assert cur == {("connection", "c1"): 2, ("destination", "c1"): 4}
    assert [r["export_id"] for r in SM.quarantined_exports(exports).collect()] == [3]


def test_wrongly_cased_keys_count_as_absent(spark):
    rows = [
        (1, "connection", "c1", 0, json.dumps({"destinationId": "d1", "workspaceId": "w1", "Prefix": "x_",
                                                "configurations": {"streams": [{"name": "items"}, {"Name": "other", "destinationObjectName": "obj"}]}})),
        (2, "destination", "d1", 0, json.dumps({"configuration": {"project_id": "p", "Dataset_id": "D"}})),
        (3, "connection", "c2", 0, json.dumps({"destinationId": "d2", "workspaceId": "w1", "prefix": "",
                                                "configurations": {"streams": [{"name": "", "destinationObjectName": "obj"}, {"name": None}]}})),
        (4, "destination", "d2", 0, json.dumps({"configuration": {"project_id": "p", "dataset_id": "d"}})),
    ]
    cur = SM.current_records(_exports(spark, rows))
    conns, dests = SM.connections(cur), SM.destinations(cur)
    fq = {(r["connection_id"], r["position"]): r["table_fqn"] for r in C.stream_fqns(conns, dests).collect()}
    assert fq == {("c1", 1): None, ("c1", 2): None, ("c2", 1): "p.d.obj", ("c2", 2): None}
    names = {(r["connection_id"], r["position"]): r["table_name"] for r in C.stream_tables(conns).collect()}
    assert names == {("c1", 1): "items", ("c1", 2): "obj", ("c2", 1): "obj", ("c2", 2): None}
    ws = spark.createDataFrame([("w1", "Team Ω", None, T)], WORKSPACES)
    det = {r["connection_id"]: r for r in C.connection_details(conns, dests, ws).collect()}
    assert det["c1"]["tables"] == [] and det["c1"]["error"] is None
    assert det["c2"]["tables"] == ["p.d.obj"] and det["c2"]["workspace_slug"] == "team"


def test_spec_documents(spark):
    conn = {"id": "c", "name": "n", "upstream_datajob": "u", "downstream_dataset": "d"}
    ws = {"id": "w", "name": "W", "base_url": "http://b"}
    docs = [
        {"workspace": ws, "environment": "prod", "datahub": {"server": "s"}, "connections": [conn, {**conn, "id": "c2"}]},
        {"workspace": ws, "environment": "prod", "datahub": {"server": "s"}},                       # no connections: no rows
        {"workspace": ws, "environment": "prod", "datahub": {"server": "s"}, "connections": [{**conn, "id": 1}]},
        {"workspace": {**ws, "name": None}, "environment": "prod", "datahub": {"server": "s"}, "connections": [conn]},
        {"workspace": ws, "environment": "prod", "datahub": {"server": "s"}, "connections": {"id": "c"}},
    ]
    specs = spark.createDataFrame([(i, T, json.dumps(d)) for i, d in enumerate(docs)], PIPELINE_SPECS)
    rows = SP.spec_connections(specs).collect()
    assert sorted((r["spec_id"], r["position"], r["connection_id"]) for r in rows) == [(0, 1, "c"), (0, 2, "c2")]
    assert sorted(r["spec_id"] for r in SP.rejected_specs(specs).collect()) == [2, 3, 4]


def test_binding_history_reports_re_pointed_tasks(spark, tmp_path):
    from feedline.plans import sync as SY

    def cfg(conn):
        return json.dumps({**BASE, "airbyte_connection_id": conn})

    rows = [(1, T, cfg("c1")), (2, T + dt.timedelta(days=1), cfg("c1")), (3, T + dt.timedelta(days=2), cfg("c2")),
            (4, T + dt.timedelta(days=3), "{bad"), (5, T + dt.timedelta(days=4), cfg("c2"))]
    spark.createDataFrame(rows, TASK_BINDINGS).write.parquet(str(tmp_path / "task_bindings.parquet"))
    got = [(r["binding_id"], r["previous_connection_id"], r["connection_id"])
           for r in SY.binding_changes(spark, str(tmp_path)).orderBy("binding_id").collect()]
    assert got == [(1, None, "c1"), (3, "c1", "c2")]


def test_objects_with_repeated_keys_are_read(spark):
    """The last value of a repeated key counts, at any depth that is read."""
    export = '{"name":"a","name":"b","configurations":{"streams":[]},"configurations":{"streams":[{"name":"s"}]},"status":"x","x":1,"x":2}'
    exports = _exports(spark, [(1, "connection", "c1", 0, export)])
    found = SM.connections(SM.current_records(exports)).first()
    assert (found["name"], found["status"], found["streams"][0]["name"]) == ("b", "x", "s") and SM.quarantined_exports(exports).count() == 0

    keys = {k: "v" for k in B.REQUIRED_KEYS}
    config = json.dumps(keys)[:-1] + ', "airflow_dag": "other"}'
    found = B.validate_bindings(spark.createDataFrame([(1, config)], "binding_id bigint, config string")).first()
    assert found["valid"] and found["dag_id"] == "other"

    connection = '{"id":"old","id":"c","name":"n","upstream_datajob":"u","downstream_dataset":"d"}'
    doc = ('{"workspace":{"id":"w","name":"n","base_url":"b"},"environment":"e","environment":"prod","datahub":{"server":"s"},'
           '"connections":[' + connection + ']}')
    docs = [(1, doc), (2, doc.replace("[" + connection + "]", '"[]"')), (3, doc.replace(connection, "5")), (4, doc.replace("[" + connection + "]", "null"))]
    specs = spark.createDataFrame(docs, "spec_id bigint, doc string")
    assert [(r["connection_id"], r["environment"]) for r in SP.spec_connections(specs).collect()] == [("c", "prod")]
    assert {r["spec_id"] for r in SP.rejected_specs(specs).collect()} == {2, 3, 4}
