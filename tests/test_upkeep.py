import pytest
from folders import tables
from oracle import assert_same

from feedline.operators import changes as CH
from feedline.plans import articles as A
from feedline.plans import tracing as T
from feedline.plans import upkeep as U
from feedline.sources.tables import read_table, table_path


@pytest.mark.parametrize("tables_set", ["sf0.001", "odd", "sf0.01"])
def test_results_equal_sql(spark, tables_set):
    d = tables(tables_set)
    assert assert_same(T.feed_flow(spark, d), d, T.FEED_FLOW_SQL) > 0
    assert assert_same(T.sync_run_versions(spark, d), d, T.SYNC_RUN_VERSIONS_SQL) > 0
    assert assert_same(U.metadata_rollback(spark, d), d, U.METADATA_ROLLBACK_SQL) > 0
    assert assert_same(U.catalog_reconcile(spark, d), d, U.CATALOG_RECONCILE_SQL) > 0
    assert assert_same(U.declared_lineage_check(spark, d), d, U.DECLARED_LINEAGE_SQL) > 0


def test_a_rollback_equals_a_log_without_the_emitter(spark, tmp_path):
    d, out = tables("odd"), str(tmp_path)
    log = read_table(spark, d, "change_log")
    assert U.roll_back(spark, d, out).count() > 0
    undone = (log["emitter"] == U.ROLLED_BACK_EMITTER) & (log["emitted_at"] >= CH.utc_instant(U.ROLLED_BACK_SINCE))
    columns = ["entity_urn", "aspect", "entity_type", "payload"]
    want = sorted(map(str, CH.current_aspects(log.where(~undone)).select(columns).collect()))
    whole = log.unionByName(CH.read_change_log(spark, f"{out}/change_log"))
    assert sorted(map(str, CH.current_aspects(whole).select(columns).collect())) == want
    assert whole.select("log_partition", "log_offset").distinct().count() == whole.distinct().count()
    assert U.roll_back(spark, d, out).count() == 0


def test_a_reconciled_catalog_stays_as_it_is(spark, tmp_path):
    assert U.reconcile_catalog(spark, tables("odd"), str(tmp_path)).count() > 0
    assert U.reconcile_catalog(spark, tables("odd"), str(tmp_path)).count() == 0


def test_a_refresh_loads_every_document_once(spark, tmp_path):
    d, out = tables("odd"), str(tmp_path)
    fetches, items = table_path(d, "feed_fetches"), table_path(d, "feed_items")
    published = []

    def refreshed():
        build = A.refresh_articles(spark, fetches, items, out, target="dev", publish=published.append)
        assert build.tests.count() == 15 and build.published == build.passed == bool(published)
        rows = spark.read.parquet(f"{out}/articles").select("change", *A.A.ARTICLE_COLUMNS).collect()
        assert {r[1:] for r in rows} == {tuple(r) for r in spark.table("`tmp_feeds`.dim_articles").collect()}
        return {r[1:]: r["change"] for r in rows}

    before = {tuple(r) for r in A.dim_articles(spark, d).collect()}
    first = refreshed()
    assert {row for row, change in first.items() if change == "kept"} == before
    arriving = {tuple(r) for r in A.A.staged_articles(A.routed_items(A.rss.parse_fetches(read_table(spark, d, "feed_fetches")))).drop("model").collect()}
    assert set(first) == before | arriving and set(first) > before
    loaded, rejected = spark.read.parquet(f"{out}/raw").count(), spark.read.parquet(f"{out}/rejected").count()
    assert refreshed() == dict.fromkeys(first, "kept")
    assert (spark.read.parquet(f"{out}/raw").count(), spark.read.parquet(f"{out}/rejected").count()) == (loaded, rejected)
    assert rejected > 0
