"""Build artifacts made up for the test, flattened and fed to the manifest operators."""

import json

from feedline.operators import lineage as L
from feedline.operators import models as M
from feedline.sources import artifacts as AR

COLS = {c: {"name": c, "data_type": "STRING", "description": None} for c in ["uid", "title", "username", "url", "redirect_url", "published_at"]}
MANIFEST = {
    "metadata": {"project_name": "feeds"},
    "nodes": {
        "model.feeds.stg_hot_articles": {
            "unique_id": "model.feeds.stg_hot_articles", "resource_type": "model", "package_name": "feeds",
            "name": "stg_hot_articles", "database": "proj", "schema": "stg_feeds", "alias": "stg_hot_articles",
            "original_file_path": "models/staging/stg_hot_articles.sql", "fqn": ["feeds", "staging", "stg_hot_articles"],
            "config": {"materialized": "view", "schema": None}, "depends_on": {"nodes": ["source.feeds.raw.frontpage_items"]},
            "columns": COLS, "tags": ["articles"]},
        "model.feeds.dim_articles": {
            "unique_id": "model.feeds.dim_articles", "resource_type": "model", "package_name": "feeds",
            "name": "dim_articles", "database": "proj", "schema": "feeds", "alias": "dim_articles",
            "original_file_path": "models/core/dim_articles.sql", "fqn": ["feeds", "core", "dim_articles"],
            "config": {"materialized": "table", "schema": " marts "}, "depends_on": {"nodes": ["model.feeds.stg_hot_articles"]},
            "columns": COLS, "tags": []},
        "test.feeds.unique_dim_articles_uid.abc": {
            "unique_id": "test.feeds.unique_dim_articles_uid.abc", "resource_type": "test", "package_name": "feeds",
            "name": "unique_dim_articles_uid", "original_file_path": "models/core/schema.yml", "fqn": ["feeds", "core", "x"],
            "config": {"materialized": "test"}, "depends_on": {"nodes": ["model.feeds.dim_articles"]}, "columns": {}},
    },
    "sources": {
        "source.feeds.raw.frontpage_items": {
            "unique_id": "source.feeds.raw.frontpage_items", "resource_type": "source", "package_name": "feeds",
            "name": "frontpage_items", "database": "proj", "schema": "feeds_raw", "original_file_path": "models/staging/sources.yml",
            "fqn": ["feeds", "raw", "frontpage_items"], "config": {}, "columns": {}},
    },
}
RUN = {"metadata": {"invocation_id": "inv-1"}, "results": [
    {"unique_id": "model.feeds.dim_articles", "status": "success", "execution_time": 1.5, "thread_id": "Thread-1",
     "timing": [{"name": "compile", "started_at": "2026-01-05T10:00:00Z", "completed_at": "2026-01-05T10:00:01Z"},
                {"name": "execute", "started_at": "2026-01-05T10:00:01Z", "completed_at": "2026-01-05T10:00:02.5Z"}],
     "adapter_response": {"rows_affected": 12}, "message": "ok", "failures": None},
    {"unique_id": "test.feeds.unique_dim_articles_uid.abc", "status": "fail", "execution_time": 0.2, "timing": [],
     "failures": 3, "thread_id": "Thread-2"},
]}


def test_manifest_and_run_results_flatten(spark, tmp_path):
    (tmp_path / "manifest").mkdir()
    (tmp_path / "manifest" / "manifest.json").write_text(json.dumps(MANIFEST, indent=1))
    (tmp_path / "runs").mkdir()
    (tmp_path / "runs" / "run_results.json").write_text(json.dumps(RUN))
    nodes = AR.manifest_nodes(AR.read_documents(spark, str(tmp_path / "manifest")), "prod", "feeds")
    rel = {r["node_id"]: r["relation"] for r in M.model_relations(nodes).collect()}
    assert rel == {"model.feeds.stg_hot_articles": "proj.stg_feeds.stg_hot_articles",
                   "model.feeds.dim_articles": "proj.marts.dim_articles",
                   "test.feeds.unique_dim_articles_uid.abc": None,
                   "source.feeds.raw.frontpage_items": "proj.feeds_raw.frontpage_items"}
    assert L.table_lineage(nodes).count() == 2
    assert L.column_lineage(nodes).count() == 12
    cols = {r["node_id"]: [c["name"] for c in r["columns"]] for r in nodes.collect()}
    assert cols["model.feeds.dim_articles"] == ["uid", "title", "username", "url", "redirect_url", "published_at"]
    runs = {r["node_id"]: r for r in AR.run_results(AR.read_documents(spark, str(tmp_path / "runs"))).collect()}
    dim = runs["model.feeds.dim_articles"]
    assert dim["invocation_id"] == "inv-1" and dim["rows_affected"] == 12
    assert (dim["completed_at"] - dim["started_at"]).total_seconds() == 1.5
    assert runs["test.feeds.unique_dim_articles_uid.abc"]["started_at"] is None


CATALOG = {"nodes": {"model.feeds.dim_articles": {"columns": {"TITLE": {"name": "TITLE", "type": "STRING", "index": 2},
                                                              "uid": {"name": "uid", "type": "STRING", "index": 1}}}},
           "sources": {"source.feeds.raw.frontpage_items": {"columns": {}}}}


def test_documents_are_loaded_once(spark, tmp_path):
    from feedline.plans.artifacts import load_artifacts, loaded_nodes

    for name, text in [("m/a.json", json.dumps(MANIFEST, indent=1)), ("m/bad.json", '{"nodes": '), ("c/c.json", json.dumps(CATALOG)),
                       ("r/1.json", json.dumps(RUN)), ("r/copy.json", json.dumps(RUN))]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    out = str(tmp_path / "out")

    def load(*names):
        return load_artifacts(spark, out, *[[str(tmp_path / name)] if name in names else [] for name in "mcr"])

    tables = load("m", "c", "r")
    found = {r.node_id: r for r in loaded_nodes(spark, tables).collect()}
    dim = found["model.feeds.dim_articles"]
    assert len(found) == 4 and (dim.documented, dim.runs) == (6, 1) and [tuple(c) for c in dim.observed] == [("uid", "STRING", 1), ("TITLE", "STRING", 2)]
    assert found["source.feeds.raw.frontpage_items"].observed is None
    assert [r.path.rsplit("/", 1)[1] for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["bad.json"]
    assert tables.documents.read(spark).count() == 3

    load("m", "r")
    assert {r.node_id: r for r in loaded_nodes(spark, tables).collect()} == found
    assert tables.results.read(spark).agg({"load": "max"}).first()[0] == 1
    changed = {"nodes": {"model.feeds.dim_articles": MANIFEST["nodes"]["model.feeds.dim_articles"] | {"columns": {}}}}
    (tmp_path / "m" / "b.json").write_text(json.dumps(changed))
    load("m")
    after = {r.node_id: r.documented for r in loaded_nodes(spark, tables).collect()}
    assert len(after) == 4 and after["model.feeds.dim_articles"] == 0
