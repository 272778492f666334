"""Streams end equal to the batch result, including after a stop and restart
with redelivered and late records."""

import datetime as dt

import pytest
from folders import tables
from oracle import assert_same
from pyspark.sql import functions as F

from feedline.functions.text import is_json_object
from feedline.plans import changes as CH
from feedline.plans import feeds as FD
from feedline.plans import runs as RN
from feedline.sources.tables import read_table
from feedline.streaming import change_apply, raw_load, run_listener, task_runs
from feedline.streaming.snapshots import State, committed_versions


def _split_source(spark, tables_set, name, tmp_path, order_col):
    """Earlier half of the table (by ``order_col``) in a source folder; returns a function adding the rest."""
    folder = str(tmp_path / "src" / f"{name}.parquet")
    df = read_table(spark, tables(tables_set), name)
    key = F.unix_micros(order_col) if order_col == "extracted_at" else F.col(order_col)
    cut = df.agg(F.percentile_approx(key, 0.5)).first()[0]
    early = F.coalesce(key <= cut, F.lit(False))
    first, rest = df.filter(early), df.filter(~early)
    first.repartition(3).write.parquet(folder)

    def add_rest():
        # the rest arrives, and part of the first half is delivered a second time
        rest.repartition(2).write.mode("append").parquet(folder)
        first.limit(50).write.mode("append").parquet(folder)

    return str(tmp_path / "src"), add_rest


@pytest.mark.parametrize("tables_set", ["sf0.001", "odd"])
def test_raw_load_restart_loads_each_record_once(spark, tmp_path, tables_set):
    src, add_rest = _split_source(spark, tables_set, "feed_items", tmp_path, "extracted_at")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "raw")
    raw_load.load_raw_stream(spark, src, ck, out, max_files_per_trigger=1)
    add_rest()
    got = raw_load.load_raw_stream(spark, src, ck, out, max_files_per_trigger=1)
    assert_same(got, tables(tables_set), FD.RAW_RECORDS_SQL)
    assert spark.read.parquet(out).select("raw_table").distinct().count() >= 1


@pytest.mark.parametrize("tables_set", ["sf0.001", "odd"])
def test_change_apply_restart_equals_batch(spark, tmp_path, tables_set):
    src, add_rest = _split_source(spark, tables_set, "change_log", tmp_path, "log_offset")
    ck, snaps = str(tmp_path / "ck"), str(tmp_path / "snapshots")
    change_apply.apply_change_stream(spark, src, ck, snaps, max_files_per_trigger=1)
    add_rest()
    got = change_apply.apply_change_stream(spark, src, ck, snaps, max_files_per_trigger=1)
    assert_same(got, tables(tables_set), CH.CURRENT_ASPECTS_SQL)


@pytest.mark.parametrize("tables_set", ["sf0.001", "odd"])
def test_run_listener_restart_equals_batch(spark, tmp_path, tables_set):
    src, add_rest = _split_source(spark, tables_set, "dag_run_events", tmp_path, "event_id")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    run_listener.listen_runs(spark, src, ck, out, max_files_per_trigger=1)
    add_rest()
    got = run_listener.listen_runs(spark, src, ck, out, max_files_per_trigger=1)
    assert_same(got, tables(tables_set), RN.RUN_RECORDS_SQL)
    assert spark.read.parquet(f"{out}/change_log").count() > 0


def test_registered_stream_queries_equal_batch(spark):
    d = tables("sf0.001")
    assert_same(raw_load.raw_items_stream_load(spark, d), d, FD.RAW_RECORDS_SQL)
    assert_same(change_apply.change_log_apply(spark, d), d, CH.CURRENT_ASPECTS_SQL)
    assert_same(run_listener.run_listener_stream(spark, d), d, RN.RUN_RECORDS_SQL)


@pytest.mark.parametrize("tables_set", ["sf0.001", "odd"])
def test_run_instances_stream_restart_equals_batch(spark, tmp_path, tables_set):
    src, add_rest = _split_source(spark, tables_set, "dag_run_events", tmp_path, "event_id")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    run_listener.track_run_instances(spark, src, ck, out, max_files_per_trigger=1)
    add_rest()
    got = run_listener.track_run_instances(spark, src, ck, out, max_files_per_trigger=1)
    assert_same(got, tables(tables_set), RN.RUN_INSTANCES_SQL)


def test_sync_exports_merge_equals_recompute(spark, tmp_path):
    from feedline.plans import sync as SY

    exports = read_table(spark, tables("odd"), "sync_exports")
    early = F.col("export_id") % 2 == 0
    table, rejects = str(tmp_path / "table"), str(tmp_path / "rejects")
    first = SY.merge_sync_exports(spark, table, exports.filter(early), rejects)
    assert {r.change for r in first.select("change").distinct().collect()} == {"inserted"}
    before = {(r.kind, r.object_id): r.export_id for r in first.collect()}
    merged = SY.merge_sync_exports(spark, table, exports.filter(~early), rejects)
    assert_same(merged.drop("change"), tables("odd"), SY.CURRENT_SYNC_RECORDS_SQL)
    for r in merged.collect():
        old = before.get((r.kind, r.object_id))
        assert r.change == ("inserted" if old is None else "kept" if old == r.export_id else "updated")
    assert first.count() == len(before)  # a reader of the replaced table is not disturbed
    again = SY.merge_sync_exports(spark, table, exports.filter(~early), rejects)
    assert {r.change for r in again.select("change").distinct().collect()} == {"kept"}
    assert_same(again.drop("change"), tables("odd"), SY.CURRENT_SYNC_RECORDS_SQL)
    rejected = spark.read.parquet(rejects).select("export_id").distinct().count()
    assert rejected == exports.count() - exports.where(is_json_object("body")).count()


def test_new_checkpoint_continues_from_stored_state(spark, tmp_path):
    src, add_rest = _split_source(spark, "sf0.001", "change_log", tmp_path, "log_offset")
    snaps = str(tmp_path / "snapshots")
    change_apply.apply_change_stream(spark, src, str(tmp_path / "first"), snaps)
    add_rest()
    got = change_apply.apply_change_stream(spark, src, str(tmp_path / "second"), snaps)
    assert_same(got, tables("sf0.001"), CH.CURRENT_ASPECTS_SQL)


def test_only_changed_runs_are_reported(spark):
    schema = "dag_id string, run_id string, started_at timestamp, completed_at timestamp, result string"
    # Runs made up for the test.
    rows = [("d", "1", None, None, None), ("d", "2", None, None, "SUCCESS"), ("d", "3", None, None, "FAILURE")]
    rows = [(d, r, dt.datetime(2026, 1, 5), end, result) for d, r, _, end, result in rows]
    now, before = spark.createDataFrame(rows, schema), spark.createDataFrame(rows[1:2], schema)
    found = run_listener.run_notices(now, before).collect()
    assert sorted(r.aspect for r in found) == ["dataProcessInstanceProperties"] * 2 + ["dataProcessInstanceRunEvent"]
    assert len({r.entity_urn for r in found}) == 2
    assert run_listener.run_notices(now, now).count() == 0


@pytest.mark.parametrize("tables_set", ["sf0.001", "odd"])
def test_task_runs_restart_equals_batch(spark, tmp_path, tables_set):
    src, add_rest = _split_source(spark, tables_set, "dag_run_events", tmp_path, "event_id")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    task_runs.follow_task_runs(spark, src, ck, out, max_files_per_trigger=1)
    add_rest()
    got = task_runs.follow_task_runs(spark, src, ck, out, max_files_per_trigger=1)
    assert_same(got, tables(tables_set), task_runs.TASK_RUNS_SQL)
    log = spark.read.parquet(f"{out}/change_log")
    assert log.select("log_partition", "log_offset").distinct().count() == log.count()
    newest = log.groupBy("entity_urn").agg(F.max_by("payload", "log_offset").alias("payload"))
    assert newest.count() == got.count()
    assert newest.where(F.get_json_object("payload", "$.result") == "FAILURE").count() == got.where("result = 'FAILURE'").count()
    # Events that arrive once more change nothing, so nothing is reported.
    task_runs.follow_task_runs(spark, src, str(tmp_path / "new"), out)
    assert spark.read.parquet(f"{out}/change_log").count() == log.count()


def test_state_folds_old_versions_and_keeps_what_readers_hold(spark, tmp_path):
    """A batch writes its own rows only; every third one, all are folded, and only versions folded before go."""
    root = str(tmp_path / "state")
    state = State(root, "k int, v int", lambda rows: rows.groupBy("k").agg(F.max("v").alias("v")), fold_after=3)
    held = None
    for i in range(10):
        rows = spark.createDataFrame([(i % 4, i), (100 + i, i)], "k int, v int")
        assert state.write(rows, f"w.{i}") == i
        assert state.write(rows, f"w.{i}") == i
        assert state.read(spark).count() == i + 1 + min(i + 1, 4)
        if held is not None:
            assert held.count() == count
        if i % 3 == 0:
            held, count = state.read(spark), i + 1 + min(i + 1, 4)
    versions = committed_versions(spark, root)
    assert [v.number for v in versions if v.whole] == [5, 8] and min(v.number for v in versions) == 5
    assert spark.read.parquet(f"{root}/{versions[-1].name}").count() == 2
    assert state.read(spark, before="w.9").where("k = 109").count() == 0
    keys = spark.createDataFrame([(1,), (999,)], "k int")
    assert [tuple(r) for r in state.read(spark, keys=keys).collect()] == [(1, 9)]
