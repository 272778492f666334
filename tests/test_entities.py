import datetime as dt

import pytest
from folders import tables
from oracle import assert_same

from feedline.plans import entities as E
from feedline.sources.schemas import CHANGE_LOG
from feedline.sources.tables import read_table

T = dt.datetime(2026, 1, 5)


@pytest.mark.parametrize("tables_set", ["sf0.001", "odd"])
def test_entities_equal_their_statements(spark, tables_set):
    d = tables(tables_set)
    assert assert_same(E.entity_index_build(spark, d), d, E.ENTITY_INDEX_SQL) > 0
    assert assert_same(E.metadata_tag_rules(spark, d), d, E.RULE_TAGS_SQL) > 0
    assert assert_same(E.dataset_owners(spark, d), d, E.DATASET_OWNERS_SQL) > 0
    assert assert_same(E.dataset_refresh_status(spark, d), d, E.DATASET_REFRESH_SQL) > 0


def test_odd_payloads_and_a_replaced_index(spark, tmp_path):
    """Payloads made up for the test."""
    payloads = [("a", "dataJobInfo", '{"name": "job", "description": 5}'), ("a", "dataFlowInfo", '{"name": "flow"}'),
                ("a", "status", '{"removed": "true"}'), ("b", "status", '{"removed": true}'), ("b", "datasetProperties", "broken"),
                ("b", "dataJobInfo", '{"name": "hidden"}'),
                ("b", "globalTags", '{"tags": [{"tag": "y"}, {"tag": "x"}, {"tag": "y"}, {"tag": 1}, 7, null]}'),
                ("b", "schemaMetadata", '{"fields": [{"fieldPath": "c"}, {}, {"fieldPath": "C"}, {"fieldPath": "c"}]}')]
    rows = [(i, 0, urn, "t", aspect, "UPSERT", p, T, "r", "e") for i, (urn, aspect, p) in enumerate(payloads)]
    source = str(tmp_path / "in")
    spark.createDataFrame(rows, CHANGE_LOG).write.parquet(f"{source}/change_log.parquet")
    old = E.build_entity_index(spark, source, str(tmp_path / "index"))
    assert {tuple(r) for r in old.selectExpr("entity_urn", "name", "description", "concat_ws('|', tags)", "concat_ws('|', columns)", "removed").collect()} == {
        ("a", "job", None, "", "", False), ("b", None, None, "x|y", "c|C|c", True)}
    spark.createDataFrame([(99, 0, "c", "t", "status", "UPSERT", None, T, "r", "e")], CHANGE_LOG).write.mode("append").parquet(
        f"{source}/change_log.parquet")
    assert E.build_entity_index(spark, source, str(tmp_path / "index")).count() == 3 and old.count() == 2


def test_rules_match_whole_values(spark):
    nodes = read_table(spark, tables("odd"), "model_nodes")
    assert E.rule_tags(nodes, []).count() == 0
    assert E.rule_tags(nodes, [("layer", "cor", "x")]).count() == 0
    swapped = E.rule_tags(nodes, E.TAG_RULES[::-1])
    assert swapped.exceptAll(E.rule_tags(nodes)).count() == 0 and swapped.count() == E.rule_tags(nodes).count()
