import datetime as dt
import json
import random

import pytest
from folders import tables
from oracle import assert_same, duck_rows, spark_rows
from pyspark.sql import functions as F

from feedline.operators.history import with_previous, with_versions
from feedline.plans import changes as CH
from feedline.plans import history as H
from feedline.sources.schemas import CHANGE_LOG
from feedline.sources.tables import read_table

T = dt.datetime(2026, 1, 5)


@pytest.mark.parametrize("parts", [1, 5, 64])
def test_neighbours_across_parts(spark, parts):
    """One key holds most rows, and its neighbours lie in different parts of time."""
    chance = random.Random(parts)
    rows = [(chance.choice(["hot"] * 9 + ["x", None]), T + dt.timedelta(minutes=chance.randrange(90)), i, chance.choice(["a", "b", None]))
            for i in range(400)]
    df = spark.createDataFrame(rows, "k string, at timestamp, id int, v string").withColumn("value", F.struct("v"))
    previous = {r.id: r.previous and r.previous.v for r in with_previous(df, ["k"], ["at", "id"], "value", parts).collect()}
    first = {r.id for r in with_previous(df, ["k"], ["at", "id"], "value", parts).where("previous is null").collect()}
    version = {r.id: r.version for r in with_versions(df, ["k"], ["at", "id"], "value", parts).collect()}
    assert len(version) == len(previous) == len(rows)
    for key in ("hot", "x", None):
        before, n = None, 0
        for _, _, i, value in sorted((r for r in rows if r[0] == key), key=lambda r: r[1:3]):
            assert (i in first) == (before is None)
            assert before is None or previous[i] == before[0]
            n += before is None or before[0] != value
            assert version[i] == n
            before = (value,)


@pytest.mark.parametrize("tables_set", ["sf0.001", "odd", "sf0.01"])
def test_histories_equal_plain_windows(spark, tables_set):
    d = tables(tables_set)
    assert assert_same(H.article_snapshot(spark, d), d, H.ARTICLE_VERSIONS_SQL) > 0
    assert assert_same(H.change_log_retention(spark, d), d, H.RETAINED_RECORDS_SQL) > 0
    assert assert_same(H.dataset_schema_changes(spark, d), d, H.SCHEMA_CHANGES_SQL) > 0


def test_retained_log_gives_the_same_aspects(spark, tmp_path):
    d, out = tables("odd"), str(tmp_path)
    kept = H.retain_change_log(spark, d, out, max_versions=2)
    assert 0 < kept.count() < read_table(spark, d, "change_log").count()
    assert spark_rows(CH.current_aspects(spark, out))[0] == duck_rows(d, CH.CURRENT_ASPECTS_SQL, CH.current_aspects(spark, out).columns)
    assert spark_rows(H.retained_records(kept, 2)) == spark_rows(kept)


def test_schema_versions_that_are_deleted_skipped_or_odd(spark):
    def fields(*pairs):
        return json.dumps({"fields": [{"fieldPath": n, "nativeDataType": t} for n, t in pairs]})

    payloads = [fields(("a", "INT64"), ("b", "STRING"), ("a", "FLOAT64")), "not json", '{"fields": {"a": 1}}',
                '{"fields": [5, {"fieldPath": 7}, {"fieldPath": "a"}, {"fieldPath": "c", "nativeDataType": "DATE"}]}', None, fields(("c", "DATE"))]
    rows = [(0, i, "urn", "dataset", "schemaMetadata", "DELETE" if p is None else "UPSERT", p, T + dt.timedelta(days=i), "r", "e")
            for i, p in enumerate(payloads)]
    log = spark.createDataFrame([dict(zip(["log_partition", "log_offset", "entity_urn", "entity_type", "aspect", "change_type", "payload",
                                           "emitted_at", "run_id", "emitter"], r)) for r in rows], CHANGE_LOG)
    found = sorted((r.log_offset, r.column_name, r.change, r.old_type, r.new_type) for r in H.schema_changes(log.union(log)).collect())
    assert found == [(3, "a", "retyped", "INT64", None), (3, "b", "removed", "STRING", None), (3, "c", "added", None, "DATE"),
                     (4, "a", "removed", None, None), (4, "c", "removed", "DATE", None), (5, "c", "added", None, "DATE")]
