import pytest
from folders import tables
from oracle import assert_same
from pyspark.sql import functions as F

from feedline.operators import articles as A
from feedline.plans import articles as P

SETS = ["sf0.001", "odd", "sf0.01"]

CASES = [
    (P.dim_articles, P.DIM_ARTICLES_SQL),
    (P.hot_articles, P.HOT_ARTICLES_SQL),
    (P.newest_articles, P.NEWEST_ARTICLES_SQL),
    (P.article_keys, P.ARTICLE_KEYS_SQL),
    (P.null_test_failures, P.NULL_TEST_FAILURES_SQL),
    (P.unique_test_failures, P.UNIQUE_TEST_FAILURES_SQL),
    (P.article_test_results, P.ARTICLE_TEST_RESULTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables_set", SETS)
def test_matches_sql(spark, query, sql, tables_set):
    d = tables(tables_set)
    assert_same(query(spark, d), d, sql)


def _items(spark, rows):
    schema = "record_id bigint, feed_name string, guid string, title string, author string, link string, published string"
    return spark.createDataFrame(rows, schema)


def test_edited_title_gives_two_rows_sharing_a_uid(spark):
    items = _items(spark, [
        (1, "a-frontpage", "g1", "Title", "u", "l", "p"),
        (2, "b-rss-newest", "g1", "Title (edited)", "u", "l", "p"),
        (3, "b-rss-newest", "g2", "Same", "u", None, "p"),
        (4, "a-frontpage", "g2", "Same", "u", None, "p"),
    ])
    m = A.article_models(items)
    dim = m["dim_articles"].collect()
    assert len(dim) == 3
    assert sorted(r["title"] for r in dim if r["url"] == "g1") == ["Title", "Title (edited)"]


def test_null_guid_hashes_the_sentinel(spark):
    items = _items(spark, [(1, "x-frontpage", None, "t", "u", "l", "p"), (2, "x-frontpage", " g ", "t", "u", "l", "p")])
    rows = {r["url"]: r["uid"] for r in A.article_models(items)["stg_hot_articles"].collect()}
    import hashlib

    assert rows[None] == hashlib.md5(b"_dbt_utils_surrogate_key_null_").hexdigest()
    assert rows[" g "] == hashlib.md5(b" g ").hexdigest()


def test_raw_table_routing_keeps_case_and_odd_names(spark):
    items = _items(spark, [(1, n, "g", "t", "u", "l", "p") for n in ["digest", "Newsboard-RSS-Polls", "newsboard-rss-", "a-frontpage"]])
    got = {r["feed_name"]: r["raw_table"] for r in A.with_raw_table(items).collect()}
    assert got == {"digest": "digest_items", "Newsboard-RSS-Polls": "Polls_items", "newsboard-rss-": "_items", "a-frontpage": "frontpage_items"}


def test_dimension_plans_one_shuffle_and_no_python(spark):
    df = P.dim_articles(spark, tables("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_build_publishes_only_when_tests_pass(spark, tmp_path):
    # made-up feed rows for the test: one clean item per feed
    clean = _items(spark, [(1, "x-frontpage", "g1", "t", "u", "l", "p"), (2, "x-newest", "g2", "t", "u", "l", "p")])
    path = str(tmp_path / "raw")
    clean.withColumn("extracted_at", F.current_timestamp()).write.parquet(path)
    published = []
    build = P.build_articles(spark, path, str(tmp_path / "out"), target="dev", publish=published.append)
    assert build.passed and build.published and published
    assert build.staging_schema == "tmp_stg_feeds" and build.core_schema == "tmp_feeds"
    assert spark.table("`tmp_feeds`.dim_articles").count() == 2

    dirty = _items(spark, [(1, "x-frontpage", "g1", None, "u", "l", "p")])
    path2 = str(tmp_path / "raw2")
    dirty.withColumn("extracted_at", F.current_timestamp()).write.parquet(path2)
    published.clear()
    build = P.build_articles(spark, path2, str(tmp_path / "out2"), target="prod", publish=published.append)
    assert not build.passed and not build.published and not published
    assert build.tests.count() == 15


def test_generic_tests_agree_with_the_fused_article_tests(spark):
    from feedline.operators import quality as Q

    d = tables("odd")
    items = spark.read.parquet(f"{d}/feed_items.parquet")
    generic = Q.run_tests(A.article_models(items), Q.ARTICLE_TESTS)
    fused = P.article_test_results(spark, d)
    assert sorted(generic.collect()) == sorted(fused.select(*generic.columns).collect())


def test_custom_schema_replaces_the_resolved_one(spark, tmp_path):
    clean = _items(spark, [(1, "x-frontpage", "g1", "t", "u", "l", "p")])
    path = str(tmp_path / "raw")
    clean.withColumn("extracted_at", F.current_timestamp()).write.parquet(path)
    build = P.build_articles(spark, path, str(tmp_path / "out"), target="dev", custom_schemas={"core": "  marts \n"})
    assert build.core_schema == "marts" and build.staging_schema == "tmp_stg_feeds"


def test_generic_failing_rows_agree_with_the_article_queries(spark):
    from collections import Counter

    from feedline.operators import quality as Q

    d = tables("odd")
    models = A.article_models(spark.read.parquet(f"{d}/feed_items.parquet"))
    nulls = Q.failing_rows(models, Q.ARTICLE_NOT_NULL)
    assert Counter(nulls.collect()) == Counter(P.null_test_failures(spark, d).select(*nulls.columns).collect())
    dups = Q.duplicated_values(models, "uid")
    assert Counter(dups.collect()) == Counter(P.unique_test_failures(spark, d).select(*dups.columns).collect())
