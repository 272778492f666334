"""All jobs write one change log, and its readers find everything in it."""

from folders import tables
from pyspark.sql import functions as F

from feedline.operators import changes as CH
from feedline.plans import catalog, sync
from feedline.sources.schemas import CHANGE_LOG
from feedline.streaming import run_listener


def test_jobs_share_one_log_that_its_readers_understand(spark, tmp_path):
    folder, log_dir = tables("sf0.001"), str(tmp_path / "log")
    run = sync.ingest_connection_lineage(spark, folder, str(tmp_path / "sync"), log_dir)
    datasets = catalog.crawl_warehouse(spark, folder, str(tmp_path / "warehouse"), change_log_dir=log_dir)
    nodes = catalog.ingest_model_metadata(spark, folder, str(tmp_path / "models"), change_log_dir=log_dir)
    log = spark.read.parquet(log_dir)
    assert log.columns == CHANGE_LOG.fieldNames()
    assert log.select([F.count_if(F.col(c).isNull()).alias(c) for c in log.columns]).first().asDict() == dict.fromkeys(log.columns, 0)
    assert CH.distinct_records(log).count() == log.count()
    current = CH.current_aspects(log)
    assert current.count() == log.count()
    for urns in (run.changes.select("entity_urn"), datasets.select("urn"), nodes.where("urn is not null").select("urn")):
        assert urns.subtract(current.select("entity_urn")).isEmpty()


def test_a_retry_adds_only_what_is_missing_and_a_new_run_wins(spark, tmp_path):
    log_dir = str(tmp_path / "log")

    def records(*names):  # made up for the test
        return spark.createDataFrame([(n, "dataset", "info", "{}") for n in names],
                                     "entity_urn string, entity_type string, aspect string, payload string")

    CH.append_change_log(records("a", "b"), log_dir, "warehouse", "first")
    CH.append_change_log(records("a", "b", "c"), log_dir, "warehouse", "first")
    assert sorted((r.log_offset, r.entity_urn) for r in spark.read.parquet(log_dir).collect()) == [(0, "a"), (1, "b"), (2, "c")]
    CH.append_change_log(records("b"), log_dir, "warehouse", "second")
    newest = {r.entity_urn: r.log_offset for r in CH.current_aspects(spark.read.parquet(log_dir)).collect()}
    assert newest == {"a": 0, "b": 3, "c": 2}


def test_run_listener_writes_the_same_form(spark, tmp_path):
    run_listener.listen_runs(spark, tables("sf0.001"), str(tmp_path / "checkpoint"), str(tmp_path / "out"))
    log = CH.read_change_log(spark, str(tmp_path / "out" / "change_log"))
    assert CH.current_aspects(log).count() == log.count() > 0
