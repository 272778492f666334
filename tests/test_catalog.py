import pytest
from folders import tables
from oracle import assert_same

from feedline.plans import catalog as P

SETS = ["sf0.001", "odd", "sf0.01"]

CASES = [
    (P.target_prefixes, P.TARGET_PREFIXES_SQL),
    (P.layer_schemas, P.LAYER_SCHEMAS_SQL),
    (P.resolved_schemas, P.RESOLVED_SCHEMAS_SQL),
    (P.relations, P.RELATIONS_SQL),
    (P.source_links, P.SOURCE_LINKS_SQL),
    (P.documented_columns, P.DOCUMENTED_COLUMNS_SQL),
    (P.enabled_kinds, P.ENABLED_KINDS_SQL),
    (P.tags, P.TAGS_SQL),
    (P.model_entities, P.MODEL_ENTITIES_SQL),
    (P.model_metadata_ingest, P.MODEL_ENTITIES_SQL),
    (P.warehouse_entities, P.WAREHOUSE_ENTITIES_SQL),
    (P.warehouse_tables, P.WAREHOUSE_TABLES_SQL),
    (P.warehouse_catalog_crawl, P.WAREHOUSE_CRAWL_SQL),
    (P.siblings, P.SIBLINGS_SQL),
    (P.gaps, P.GAPS_SQL),
    (P.columns_compared, P.COLUMNS_COMPARED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables_set", SETS)
def test_matches_sql(spark, query, sql, tables_set):
    d = tables(tables_set)
    assert_same(query(spark, d), d, sql)
