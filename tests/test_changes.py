"""Change records and their sinks."""

import datetime as dt
import glob
import json
import time
from collections import Counter

from folders import tables
from pyspark.sql import functions as F

from feedline.operators import changes as CH
from feedline.plans import sync as SY
from feedline.sources import sinks as SK
from feedline.sources.schemas import PIPELINE_SPECS


def test_change_records_number_flows_before_jobs(spark):
    recs = SY.sync_change_records(spark, tables("sf0.01")).collect()
    flows = [r["seq"] for r in recs if r["entity_type"] == "dataFlow"]
    jobs = [r["seq"] for r in recs if r["entity_type"] == "dataJob"]
    assert flows and jobs and max(flows) < min(jobs)
    assert len({r["seq"] for r in recs}) == len(recs)
    assert len({(r["entity_urn"], r["aspect"]) for r in recs}) == len(recs)
    for r in recs:
        p = json.loads(r["payload"])
        if r["aspect"] == "dataJobInfo":
            assert p["type"] == "COMMAND" and "externalUrl" in p
        if r["aspect"] == "dataJobInputOutput":
            assert p["inputDatajobs"] == sorted(set(p["inputDatajobs"]))


def test_current_aspects_ignore_order_and_duplicates(spark):
    log = spark.read.parquet(f"{tables('odd')}/change_log.parquet")
    a = CH.current_aspects(log)
    shuffled = log.unionByName(log.sample(0.3, seed=7)).repartition(7, "payload")
    b = CH.current_aspects(shuffled)
    assert sorted(a.collect()) == sorted(b.collect())


def test_emit_report_has_a_zero_total_for_an_empty_log(spark):
    empty = spark.read.parquet(f"{tables('sf0.001')}/change_log.parquet").limit(0)
    rows = CH.emit_report(empty).collect()
    assert [(r["entity_type"], r["records"]) for r in rows] == [(None, 0)]


def _records(spark):
    # made up for the test: one flow and one job hold most of the records
    rows = [(f"urn:f{i % 3 and i % 5 % 2}", "dataFlow", "a", i) for i in range(30)] + [("urn:j", "dataJob", "b", 100 + i) for i in range(70)]
    rows += [("urn:d", "dataset", "c", 200)]
    return rows, spark.createDataFrame(rows, "entity_urn string, entity_type string, aspect string, seq bigint").repartition(4)


def _assert_in_order(sent, rows):
    assert sorted(r["seq"] for r in sent) == sorted(r[3] for r in rows)
    for urn in {r[0] for r in rows}:
        mine = [r["seq"] for r in sent if r["entity_urn"] == urn]
        assert mine == sorted(mine)


def test_batch_sender_sends_flows_first_and_keeps_entity_order(spark, tmp_path):
    rows, records = _records(spark)
    folder = str(tmp_path)

    def send(batch):
        with open(f"{folder}/{time.time_ns():020d}-{batch[0]['_phase']}-{batch[0]['_partition']}-{batch[0]['_position']}", "w") as f:
            json.dump(batch, f)

    counts = SK.emit_changes(records, send, batch_size=4)
    assert counts == {"dataFlow": 30, "dataJob": 70, "other": 1, "total": 101}
    batches = [json.load(open(path)) for path in sorted(glob.glob(f"{folder}/*"))]
    assert max(map(len, batches)) == 4
    phases = [r["_phase"] for batch in batches for r in batch]
    assert phases == sorted(phases)
    _assert_in_order([r for batch in batches for r in batch], rows)


def test_written_batches_keep_order_and_split_a_hot_entity(spark, tmp_path):
    rows, records = _records(spark)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts = SK.write_batches(records, str(tmp_path / "sent"), batch_size=4)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert counts == {"dataFlow": 30, "dataJob": 70, "other": 1, "total": 101}
    sent = spark.read.json(str(tmp_path / "sent")).orderBy("_phase", "_partition", "_batch", "_position").collect()
    _assert_in_order(sent, rows)
    assert max(Counter((r["_phase"], r["_partition"], r["_batch"]) for r in sent).values()) == 4
    assert len({r["_partition"] for r in sent if r["entity_urn"] == "urn:j"}) > 2


def test_the_declaration_submitted_last_is_sent(spark, tmp_path):
    from feedline.plans import changes as P

    # made-up documents: the older one has the greater id
    def document(name):
        up, out = "urn:li:dataJob:(urn:li:dataFlow:(airflow,d,prod),t)", "urn:li:dataset:(urn:li:dataPlatform:bigquery,p.d.t,PROD)"
        return json.dumps({"workspace": {"id": "w", "name": "n", "base_url": "u"}, "environment": "prod", "datahub": {"server": "s"},
                           "connections": [{"id": "c", "name": name, "upstream_datajob": up, "downstream_dataset": out}]})

    rows = [(2, dt.datetime(2026, 1, 1), document("old")), (1, dt.datetime(2026, 1, 2), document("new"))]
    spark.createDataFrame(rows, PIPELINE_SPECS).write.parquet(str(tmp_path / "pipeline_specs.parquet"))
    for _ in range(2):
        assert P.emit_declared_specs(spark, str(tmp_path), str(tmp_path / "out")).count() == 2
    payloads = [r["payload"] for r in spark.read.json(str(tmp_path / "out" / "sent" / "*")).where("aspect = 'dataJobInfo'").collect()]
    assert len(payloads) == 2 and all('"new"' in p for p in payloads)


def test_keyed_log_keeps_one_message_per_record(spark, tmp_path):
    log = spark.read.parquet(f"{tables('odd')}/change_log.parquet")
    SK.write_change_log(CH.distinct_records(log), str(tmp_path / "log"), partitions=4)
    msgs = spark.read.schema("key string, value string").json(str(tmp_path / "log"))
    parsed = msgs.select("key", F.from_json("value", "entity_urn string, log_partition int, log_offset bigint").alias("v"))
    assert parsed.count() == log.select("log_partition", "log_offset").distinct().count()
    assert parsed.filter(F.col("key") != F.col("v.entity_urn")).count() == 0


def test_history_points_are_utc_whatever_the_session_zone(spark):
    from oracle import assert_same

    from feedline.plans import changes as P

    d = tables("sf0.001")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = P.lineage_changes(spark, d).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert_same(spark.createDataFrame(rows, "src_urn string, dst_urn string, change string"), d, P.LINEAGE_CHANGES_SQL)


def test_keyed_log_files_keep_each_entity_in_order(spark, tmp_path):
    import os

    # one entity holds most records, made up for the test
    rows = [("urn:hot", "dataset", "a", "UPSERT", "{}", i, 0) for i in range(300)] + [(f"urn:{i}", "dataset", "a", "UPSERT", "{}", i, 1) for i in range(30)]
    recs = spark.createDataFrame(rows, "entity_urn string, entity_type string, aspect string, change_type string, payload string, log_offset bigint, log_partition int")
    recs = recs.withColumn("emitted_at", F.timestamp_seconds(F.col("log_offset")))
    out = str(tmp_path / "log")
    SK.write_change_log(recs.repartition(5), out, partitions=6)
    files = sorted(f for f in os.listdir(out) if f.endswith(".json"))
    hot_files = [f for f in files if any('"key":"urn:hot"' in line for line in open(os.path.join(out, f)))]
    assert len(hot_files) > 1
    seen = []
    for f in files:
        for line in open(os.path.join(out, f)):
            m = json.loads(line)
            if m["key"] == "urn:hot":
                seen.append(json.loads(m["value"])["log_offset"])
    assert seen == list(range(300))


def test_change_record_payloads_keep_null_fields(spark):
    flows = spark.createDataFrame([("urn:f", "slug")], "flow_urn string, flow_id string")
    jobs = spark.createDataFrame([("urn:j", "task", None, ["urn:u2", "urn:u1"], [])],
                                 "job_urn string, name string, url string, upstream_urns array<string>, outlet_urns array<string>")
    recs = {r["aspect"]: r for r in CH.entity_change_records(flows, jobs).collect()}
    assert json.loads(recs["dataFlowInfo"]["payload"]) == {"name": "slug"}
    assert json.loads(recs["dataJobInfo"]["payload"]) == {"name": "task", "type": "COMMAND", "externalUrl": None}
    assert json.loads(recs["dataJobInputOutput"]["payload"]) == {"inputDatajobs": ["urn:u2", "urn:u1"], "outputDatasets": []}
    assert recs["dataFlowInfo"]["seq"] < min(recs["dataJobInfo"]["seq"], recs["dataJobInputOutput"]["seq"])
