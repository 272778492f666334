"""The model project: its documentation, and what decides how long a build takes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.operators import models as M
from feedline.operators.lineage import dependency_edges
from feedline.plans.catalog import MODEL_BASE_SQL
from feedline.session import cut_lineage, new_work_dir
from feedline.sources.tables import read_table


def model_pages(nodes: DataFrame, catalog: DataFrame) -> DataFrame:
    """One page per manifest node that is no test: relation, columns, parents, children and tests.

    Columns are those the warehouse lists for the relation, described by the node where it does so, else the node's own.
    """
    placed = F.struct("ordinal_position", F.col("column_name").alias("name"), "data_type", "description")
    listed = catalog.groupBy(F.concat_ws(".", "project_id", "dataset_id", "table_name").alias("relation")).agg(
        F.array_sort(F.collect_set(placed)).alias("listed"))
    kinds = nodes.select("node_id", (F.col("resource_type") == "test").alias("is_test"))
    edges = dependency_edges(nodes).join(kinds.toDF("src", "src_test"), "src").join(kinds.toDF("dst", "dst_test"), "dst")
    # Both ends of an edge list the other, in one grouping.
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("dst").alias("node_id"), F.when(~F.col("src_test"), F.col("src")).alias("parent"),
                 F.lit(None).cast("string").alias("child"), F.lit(None).cast("string").alias("test")),
        F.struct(F.col("src").alias("node_id"), F.lit(None).cast("string").alias("parent"),
                 F.when(~F.col("dst_test"), F.col("dst")).alias("child"), F.when(F.col("dst_test"), F.col("dst")).alias("test")))))
    neighbours = {"parents": "parent", "children": "child", "tests": "test"}
    linked = ends.groupBy("node_id").agg(*[F.array_sort(F.collect_set(one)).alias(many) for many, one in neighbours.items()])

    def described(column):
        same = F.filter("columns", lambda own: F.lower(own["name"]) == F.lower(column["name"]))
        return F.struct(column["name"].alias("name"), column["data_type"].alias("data_type"),
                        F.coalesce(F.get(same, F.lit(0))["description"], column["description"]).alias("description"))

    own = F.transform("columns", lambda c: F.struct(c["name"].alias("name"), c["data_type"].alias("data_type"), c["description"].alias("description")))
    pages = M.with_relations(nodes).where("resource_type <> 'test'").join(listed, "relation", "left").join(linked, "node_id", "left")
    return pages.select(
        "node_id", "relation", F.coalesce(F.transform("listed", described), own).alias("columns"),
        *[F.coalesce(many, F.array().cast("array<string>")).alias(many) for many in neighbours])


def build_model_docs(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the pages of all nodes in place of the old ones, and return them."""
    model_pages(read_table(spark, tables_dir, "model_nodes"), read_table(spark, tables_dir, "catalog_columns")).write.mode(
        "overwrite").parquet(f"{out_dir}/pages")
    return spark.read.parquet(f"{out_dir}/pages")


def model_docs_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`build_model_docs` into a fresh folder."""
    return build_model_docs(spark, tables_dir, new_work_dir(spark, "model_docs_build"))


STEP = ["invocation_id", "node_id"]


def longest_chains(steps: DataFrame, waits: DataFrame) -> DataFrame:
    """``steps`` with ``total``: the greatest sum of ``seconds`` over a chain of steps that ends in it.

    ``waits`` has ``invocation_id, node_id, before``.  Every round finishes the steps that wait for nothing any more, so
    there are as many rounds as steps in the longest chain.  Steps on a cycle, and those behind one, are left out.
    """
    counts = waits.groupBy(*STEP).agg(F.count(F.lit(1)).alias("open"))
    left = steps.join(counts, STEP, "left").withColumns({"open": F.coalesce("open", F.lit(0)), "longest": F.lit(0.0)})
    finished = []
    while True:
        left = cut_lineage(left)
        ready = left.where("open = 0").select(*steps.columns, (F.col("seconds") + F.col("longest")).alias("total"))
        if finished and ready.isEmpty():
            return reduce(DataFrame.unionByName, finished)
        finished.append(ready)
        news = waits.join(ready.select("invocation_id", F.col("node_id").alias("before"), "total"), ["invocation_id", "before"])
        news = news.groupBy(*STEP).agg(F.count(F.lit(1)).alias("closed"), F.max("total").alias("reached"))
        left = left.where("open > 0").join(news, STEP, "left").select(
            *steps.columns, (F.col("open") - F.coalesce("closed", F.lit(0))).alias("open"), F.greatest("longest", "reached").alias("longest"))


def build_chains(results: DataFrame, nodes: DataFrame) -> DataFrame:
    """When each node of each build could finish at best, and the longest chain of waiting that it is part of."""
    time = F.col("execution_time")
    seconds = F.when((time > 0) & (time < float("inf")), time).otherwise(0.0)
    steps = results.groupBy(*STEP).agg(F.max(seconds).alias("seconds"))
    edges = dependency_edges(nodes)
    waits = steps.select(*STEP).join(edges.toDF("before", "node_id"), "node_id")
    waits = cut_lineage(waits.join(steps.select("invocation_id", F.col("node_id").alias("before")), ["invocation_id", "before"], "left_semi"))
    ahead = cut_lineage(longest_chains(steps, waits).withColumnRenamed("total", "finish_seconds"))
    # What waits for a node is what it waits for, read backwards, among the nodes that can finish.
    backwards = waits.join(ahead.select(*STEP), STEP, "left_semi").select("invocation_id", F.col("before").alias("node_id"), F.col("node_id").alias("before"))
    both = longest_chains(ahead, backwards)
    total = both.groupBy("invocation_id").agg(F.max("finish_seconds").alias("build_seconds"))
    return both.join(total, "invocation_id").select(
        *STEP, "seconds", "finish_seconds", (F.col("finish_seconds") + F.col("total") - F.col("seconds")).alias("chain_seconds"), "build_seconds")


def build_critical_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`build_chains` of all recorded builds."""
    return build_chains(read_table(spark, tables_dir, "run_results"), read_table(spark, tables_dir, "model_nodes"))


# ------------------------------------------------------------ as SQL (DuckDB)

MODEL_DOCS_SQL = MODEL_BASE_SQL + """
, e AS (
  SELECT DISTINCT a.node_id AS dst, b.node_id AS src, a.resource_type = 'test' AS dst_test, b.resource_type = 'test' AS src_test
  FROM (SELECT node_id, resource_type, unnest(depends_on) AS dep FROM model_nodes) a JOIN model_nodes b ON b.node_id = a.dep
),
w AS (
  SELECT project_id || '.' || dataset_id || '.' || table_name AS relation, ordinal_position, column_name, data_type, description
  FROM (SELECT DISTINCT * FROM catalog_columns)
),
own AS (
  SELECT node_id, lower(c.name) AS name, c.description AS description, row_number() OVER (PARTITION BY node_id, lower(c.name) ORDER BY i) AS n
  FROM (SELECT node_id, unnest(columns) AS c, generate_subscripts(columns, 1) AS i FROM model_nodes)
),
l AS (
  SELECT r.node_id, list({'name': w.column_name, 'data_type': w.data_type, 'description': coalesce(own.description, w.description)}
    ORDER BY w.ordinal_position, w.column_name) AS listed
  FROM rel2 r JOIN w USING (relation) LEFT JOIN own ON own.node_id = r.node_id AND own.name = lower(w.column_name) AND own.n = 1 GROUP BY r.node_id
)
SELECT m.node_id, r.relation, coalesce(l.listed, list_transform(m.columns, lambda c:
    {'name': c.name, 'data_type': c.data_type, 'description': c.description})) AS columns,
  coalesce((SELECT list(src ORDER BY src) FROM e WHERE dst = m.node_id AND NOT src_test), []) AS parents,
  coalesce((SELECT list(dst ORDER BY dst) FROM e WHERE src = m.node_id AND NOT dst_test), []) AS children,
  coalesce((SELECT list(dst ORDER BY dst) FROM e WHERE src = m.node_id AND dst_test), []) AS tests
FROM model_nodes m LEFT JOIN rel2 r USING (node_id) LEFT JOIN l USING (node_id) WHERE m.resource_type <> 'test'
"""
