"""Article build: raw feed items to staging views, ``dim_articles`` and tests.

``build_articles`` is the job a scheduler runs: it publishes the two staging
models as views and the dimension as a table in the schemas the target
resolves to, evaluates the fifteen column tests, and publishes metadata only
when every test passes.  The other functions are the same models and tests
as plain queries over a tables folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.keys import NULL_KEY_SENTINEL, surrogate_key
from feedline.functions.naming import resolved_schema, schema_override
from feedline.operators import articles as A
from feedline.operators import quality as Q
from feedline.plans.feeds import load_raw, parsed_documents, routed_items
from feedline.session import new_work_dir
from feedline.sources import rss
from feedline.sources import warehouse as W
from feedline.sources.schemas import FEED_FETCHES, FEED_ITEMS
from feedline.sources.tables import read_stored, read_table, table_path

DEFAULT_DATASET = "feeds"
RAW_ITEMS = ("fetch_id bigint, item_index int, feed_name string, guid string, title string, author string, link string, "
             "published string, raw_table string")

# The staging model as SQL, for the published view; the same projection as
# ``stage_articles``.
STAGING_VIEW_SQL = """
SELECT md5(coalesce(CAST(guid AS STRING), '{null_key}')) AS uid,
       title, author AS username, guid AS url, link AS redirect_url, published AS published_at
FROM {raw}
WHERE {raw_table_column} = '{raw_table}'
"""

# The raw table a row belongs to, computed from its feed name when the raw
# files are not partitioned by it.
RAW_TABLE_EXPR = "concat(substring_index(feed_name, '-', -1), '_items')"


@dataclass
class ArticleBuild:
    """Outcome of one build: where objects went, test results and status."""

    target: str
    staging_schema: str
    core_schema: str
    tests: DataFrame
    passed: bool
    published: bool


def _schema_name(spark: SparkSession, target: str, layer: str, dataset: str, custom: str | None = None) -> str:
    """The schema a model of ``layer`` goes to, by the same rule as manifest nodes."""
    default = resolved_schema(F.lit(target), F.lit(layer), F.lit(dataset), F.lit(None).cast("string"))
    row = spark.range(1).select(schema_override(F.lit(custom).cast("string"), default).alias("s")).first()
    return row["s"]


def build_articles(
    spark: SparkSession,
    raw_items_path: str,
    out_dir: str,
    target: str = "prod",
    dataset: str = DEFAULT_DATASET,
    publish=None,
    custom_schemas: dict[str, str] | None = None,
    raw_partitioned: bool = False,
) -> ArticleBuild:
    """Build the article models for ``target`` and run their tests.

    Staging views go to the staging schema and ``dim_articles`` (replaced
    whole) to the core schema, both resolved from the target as model schemas
    are; ``custom_schemas`` may name a custom schema per layer (``staging``,
    ``core``), which replaces the resolved one after trimming.  Test results
    are written under ``out_dir``; ``publish`` (a callable taking the build)
    runs only when all fifteen tests pass.

    ``raw_partitioned`` says the raw folder is partitioned by ``raw_table``
    (as the loaders write it): the views then filter on the partition column,
    so each staging view reads only its own partition.
    """
    custom = custom_schemas or {}
    stg_schema = _schema_name(spark, target, "staging", dataset, custom.get("staging"))
    core_schema = _schema_name(spark, target, "core", dataset, custom.get("core"))
    raw_schema = f"{dataset}_raw"
    for schema in (raw_schema, stg_schema, core_schema):
        W.ensure_schema(spark, schema, f"{out_dir}/{schema}.db")
    raw = W.register_raw_items(spark, raw_schema, raw_items_path, raw_partitioned)
    views = {}
    for name, raw_tbl in (("stg_hot_articles", A.HOT_RAW_TABLE), ("stg_newest_articles", A.NEWEST_RAW_TABLE)):
        views[name] = W.publish_view(spark, stg_schema, name, STAGING_VIEW_SQL.format(
            null_key=NULL_KEY_SENTINEL, raw=raw, raw_table=raw_tbl,
            raw_table_column="raw_table" if raw_partitioned else RAW_TABLE_EXPR))
    W.publish_table(A.dim_articles(views["stg_hot_articles"], views["stg_newest_articles"]),
                    core_schema, "dim_articles", f"{out_dir}/{core_schema}.db/dim_articles")

    staged = A.staged_articles(spark.table(raw))
    tests = Q.article_test_results(A.distinct_articles_with_counts(staged))
    tests.write.mode("overwrite").parquet(f"{out_dir}/test_results")
    tests = spark.read.parquet(f"{out_dir}/test_results")
    passed = tests.filter(F.col("status") != "pass").isEmpty()
    build = ArticleBuild(target, stg_schema, core_schema, tests, passed, published=False)
    if passed and publish is not None:
        publish(build)
        build.published = True
    return build


def refresh_articles(spark: SparkSession, fetches_path: str, items_path: str, out_dir: str, target: str = "prod",
                     dataset: str = DEFAULT_DATASET, publish=None) -> ArticleBuild:
    """Load newly fetched documents beside the stored items and rebuild ``dim_articles`` with their tests.

    Items go to ``<out_dir>/raw`` by raw table and rejected documents to ``<out_dir>/rejected``, every document once
    however often the job runs.  ``<out_dir>/articles`` holds the dimension's rows with ``change``: ``kept`` if the items
    stored before give the row already, else ``added``.  Documents are marked as loaded last, so a run that broke off
    is done again whole.  ``publish`` runs only when all fifteen tests pass.
    """
    fetches = spark.read.schema(FEED_FETCHES).parquet(fetches_path)
    loaded = read_stored(spark, f"{out_dir}/raw", RAW_ITEMS)
    rejected = read_stored(spark, f"{out_dir}/rejected", "fetch_id bigint, reason string")
    known = loaded.select("fetch_id").unionByName(rejected.select("fetch_id")).distinct()
    with parsed_documents(fetches.join(known, "fetch_id", "left_anti")) as parsed:
        arriving = routed_items(parsed)
        stored = A.staged_articles(spark.read.schema(FEED_ITEMS).parquet(items_path)).unionByName(A.staged_articles(loaded))
        staged = stored.withColumn("stored", F.lit(True)).unionByName(A.staged_articles(arriving).withColumn("stored", F.lit(False)))
        change = F.when(F.max("stored"), "kept").otherwise("added").alias("change")
        A.distinct_articles_with_counts(staged, change).write.mode("overwrite").parquet(f"{out_dir}/articles")
        articles = spark.read.parquet(f"{out_dir}/articles")
        schema = _schema_name(spark, target, "core", dataset)
        W.ensure_schema(spark, schema, f"{out_dir}/{schema}.db")
        W.publish_table(articles.select(A.ARTICLE_COLUMNS), schema, "dim_articles", f"{out_dir}/{schema}.db/dim_articles")
        Q.article_test_results(articles).write.mode("overwrite").parquet(f"{out_dir}/test_results")
        rss.rejected_documents(parsed).write.mode("append").parquet(f"{out_dir}/rejected")
        load_raw(arriving, f"{out_dir}/raw", "append")
    tests = spark.read.parquet(f"{out_dir}/test_results")
    build = ArticleBuild(target, _schema_name(spark, target, "staging", dataset), schema, tests,
                         passed=tests.where("status <> 'pass'").isEmpty(), published=False)
    if build.passed and publish is not None:
        publish(build)
        build.published = True
    return build


# ------------------------------------------------------------------ queries


def article_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the articles with all fetched documents into a fresh folder; the dimension's rows, each kept or added."""
    out = new_work_dir(spark, "article_refresh")
    refresh_articles(spark, table_path(tables_dir, "feed_fetches"), table_path(tables_dir, "feed_items"), out)
    return spark.read.parquet(f"{out}/articles").select(*A.ARTICLE_COLUMNS, "change")


def article_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the production build into a fresh folder and return ``dim_articles``."""
    out = new_work_dir(spark, "article_build")
    build = build_articles(spark, table_path(tables_dir, "feed_items"), out, target="prod")
    return W.read_model(spark, build.core_schema, "dim_articles")


def dim_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dim_articles`` as a query, without publishing anything."""
    return A.article_models(read_table(spark, tables_dir, "feed_items"))["dim_articles"]


def hot_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``stg_hot_articles`` staging model as a query."""
    return A.article_models(read_table(spark, tables_dir, "feed_items"))["stg_hot_articles"]


def newest_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``stg_newest_articles`` staging model as a query."""
    return A.article_models(read_table(spark, tables_dir, "feed_items"))["stg_newest_articles"]


def article_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The surrogate key of every distinct guid (null included) of the raw items."""
    items = read_table(spark, tables_dir, "feed_items")
    return items.select("guid").distinct().select("guid", surrogate_key("guid").alias("uid"))


def null_test_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each article model whose tested column is null."""
    staged = A.staged_articles(read_table(spark, tables_dir, "feed_items"))
    return Q.article_null_rows(staged, A.distinct_articles_with_counts(staged), Q.ARTICLE_NOT_NULL)


def unique_test_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each uid held by more than one row of an article model, with its count."""
    staged = A.staged_articles(read_table(spark, tables_dir, "feed_items"))
    return Q.article_duplicates(A.distinct_articles_with_counts(staged))


def article_test_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen article column tests, one result row each."""
    staged = A.staged_articles(read_table(spark, tables_dir, "feed_items"))
    return Q.article_test_results(A.distinct_articles_with_counts(staged))


# ------------------------------------------------------------ as SQL (DuckDB)
# The same results stated as plain SQL over the input tables; the tests
# compare each query with its statement.

ARTICLE_MODELS_SQL = """
WITH items AS (
  SELECT *, string_split(feed_name, '-')[-1] || '_items' AS raw_table FROM feed_items
),
stg_hot_articles AS (
  SELECT md5(coalesce(guid, '_dbt_utils_surrogate_key_null_')) AS uid, title, author AS username,
         guid AS url, link AS redirect_url, published AS published_at
  FROM items WHERE raw_table = 'frontpage_items'
),
stg_newest_articles AS (
  SELECT md5(coalesce(guid, '_dbt_utils_surrogate_key_null_')) AS uid, title, author AS username,
         guid AS url, link AS redirect_url, published AS published_at
  FROM items WHERE raw_table = 'newest_items'
),
dim_articles AS (
  SELECT * FROM stg_hot_articles UNION SELECT * FROM stg_newest_articles
),
models AS (
  SELECT 'stg_hot_articles' AS model, * FROM stg_hot_articles
  UNION ALL SELECT 'stg_newest_articles', * FROM stg_newest_articles
  UNION ALL SELECT 'dim_articles', * FROM dim_articles
)
"""

DIM_ARTICLES_SQL = ARTICLE_MODELS_SQL + "SELECT * FROM dim_articles"
HOT_ARTICLES_SQL = ARTICLE_MODELS_SQL + "SELECT * FROM stg_hot_articles"
NEWEST_ARTICLES_SQL = ARTICLE_MODELS_SQL + "SELECT * FROM stg_newest_articles"

ARTICLE_KEYS_SQL = """
SELECT DISTINCT guid, md5(coalesce(guid, '_dbt_utils_surrogate_key_null_')) AS uid FROM feed_items
"""

NULL_TEST_FAILURES_SQL = ARTICLE_MODELS_SQL + """
SELECT m.model, c.column_name, m.uid, m.title, m.username, m.url, m.redirect_url, m.published_at
FROM models m, (VALUES ('uid'), ('title'), ('username'), ('url')) AS c(column_name)
WHERE (c.column_name = 'uid' AND m.uid IS NULL) OR (c.column_name = 'title' AND m.title IS NULL)
   OR (c.column_name = 'username' AND m.username IS NULL) OR (c.column_name = 'url' AND m.url IS NULL)
"""

UNIQUE_TEST_FAILURES_SQL = ARTICLE_MODELS_SQL + """
SELECT model, uid, count(*) AS occurrences FROM models WHERE uid IS NOT NULL
GROUP BY model, uid HAVING count(*) > 1
"""

ARTICLE_TEST_RESULTS_SQL = ARTICLE_MODELS_SQL + """
, names AS (SELECT * FROM (VALUES ('stg_hot_articles'), ('stg_newest_articles'), ('dim_articles')) AS t(model)),
nulls AS (
  SELECT n.model, c.column_name, 'not_null' AS test,
         (SELECT count(*) FROM models m WHERE m.model = n.model AND CASE c.column_name
            WHEN 'uid' THEN m.uid IS NULL WHEN 'title' THEN m.title IS NULL
            WHEN 'username' THEN m.username IS NULL ELSE m.url IS NULL END) AS failures
  FROM names n, (VALUES ('uid'), ('title'), ('username'), ('url')) AS c(column_name)
),
uniq AS (
  SELECT n.model, 'uid' AS column_name, 'unique' AS test,
         (SELECT count(*) FROM (SELECT uid FROM models m WHERE m.model = n.model AND uid IS NOT NULL
                                GROUP BY uid HAVING count(*) > 1)) AS failures
  FROM names n
)
SELECT model, column_name, test, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (SELECT * FROM nulls UNION ALL SELECT * FROM uniq)
"""
