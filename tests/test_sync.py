import pytest
from folders import tables
from oracle import assert_same

from feedline.plans import sync as P

SETS = ["sf0.001", "odd", "sf0.01"]

CASES = [
    (P.current_sync_records, P.CURRENT_SYNC_RECORDS_SQL),
    (P.connection_streams, P.CONNECTION_STREAMS_SQL),
    (P.stream_destination_tables, P.STREAM_DESTINATION_TABLES_SQL),
    (P.stream_dataset_urns, P.STREAM_DATASET_URNS_SQL),
    (P.source_table_prefixes, P.SOURCE_TABLE_PREFIXES_SQL),
    (P.workspace_slugs, P.WORKSPACE_SLUGS_SQL),
    (P.binding_urls, P.BINDING_URLS_SQL),
    (P.details, P.DETAILS_SQL),
    (P.inventory, P.INVENTORY_SQL),
    (P.task_connections, P.TASK_CONNECTIONS_SQL),
    (P.binding_flow_urns, P.BINDING_FLOW_URNS_SQL),
    (P.binding_job_urns, P.BINDING_JOB_URNS_SQL),
    (P.sync_flows, P.SYNC_FLOWS_SQL),
    (P.sync_jobs, P.SYNC_JOBS_SQL),
    (P.connection_lineage, P.CONNECTION_LINEAGE_SQL),
    (P.connection_lineage_ingest, P.CONNECTION_LINEAGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables_set", SETS)
def test_matches_sql(spark, query, sql, tables_set):
    d = tables(tables_set)
    assert_same(query(spark, d), d, sql)


@pytest.mark.parametrize("tables_set", SETS)
def test_binding_validation(spark, tables_set):
    d = tables(tables_set)
    df = P.validated_bindings(spark, d)
    assert_same(df.drop("reason"), d, P.VALIDATED_BINDINGS_SQL)
    bad = df.filter("valid = false")
    assert bad.filter("reason is null").count() == 0
    assert df.filter("valid").filter("reason is not null").count() == 0


@pytest.mark.parametrize("tables_set", SETS)
def test_connection_changes_match_sql(spark, tables_set):
    d = tables(tables_set)
    assert_same(P.connection_changes(spark, d), d, P.CONNECTION_CHANGES_SQL, json_cols=("previous_value", "value"))


@pytest.mark.parametrize("tables_set", SETS)
def test_binding_changes_match_sql(spark, tables_set):
    d = tables(tables_set)
    assert_same(P.binding_changes(spark, d), d, P.BINDING_CHANGES_SQL)
