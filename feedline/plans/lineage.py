"""End-to-end lineage: edges, the merged graph, and traversals over it.

``build_lineage_graph`` is the job: it merges orchestrator task edges, sync
``consumes``/``produces`` edges and warehouse table edges into one edge
table, and writes a node table in which every URN appears once.  The
traversals (impact analysis, source roots, cycles) run the checkpointed
frontier loop of ``operators.graph`` from their seeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.operators import connections as C
from feedline.operators import graph as G
from feedline.operators import lineage as L
from feedline.operators import models as M
from feedline.plans.sync import bound_ok
from feedline.session import new_work_dir
from feedline.sources.tables import read_table


def _nodes(spark, tables_dir):
    return read_table(spark, tables_dir, "model_nodes")


def orchestrator_task_edges(spark, tables_dir, env: str = "prod"):
    """Task-to-task lineage edges of every DAG."""
    return L.task_edges(read_table(spark, tables_dir, "dag_tasks"), env).select("src_urn", "dst_urn", "edge_type")


def warehouse_table_edges(spark, tables_dir):
    """Dataset-to-dataset edges from declared model dependencies."""
    return L.table_lineage(_nodes(spark, tables_dir))


def article_column_edges(spark, tables_dir):
    """Declared column lineage of the article models."""
    return L.column_lineage(_nodes(spark, tables_dir))


def _column_node(urn: str, column: str):
    return F.struct(F.col(urn).alias("urn"), F.col(column).alias("column"))


def article_column_origins(spark, tables_dir):
    """Every article column traced back to the raw source columns it comes from."""
    nodes = M.with_relations(_nodes(spark, tables_dir))
    edges = L.column_lineage(_nodes(spark, tables_dir))
    back = edges.select(_column_node("dst_urn", "dst_column").alias("src"), _column_node("src_urn", "src_column").alias("dst"))
    seeds = edges.select(_column_node("dst_urn", "dst_column").alias("seed")).distinct().withColumn("node", F.col("seed"))
    r = G.reachable(back, seeds)
    source_urns = nodes.filter((F.col("resource_type") == "source") & F.col("urn").isNotNull()).select(F.col("urn").alias("raw_urn")).distinct()
    return r.select(
        F.col("seed.urn").alias("dst_urn"), F.col("seed.column").alias("dst_column"),
        F.col("node.urn").alias("raw_urn"), F.col("node.column").alias("raw_column"), F.col("depth").alias("hops"),
    ).join(source_urns, "raw_urn", "left_semi").select("dst_urn", "dst_column", "raw_urn", "raw_column", "hops")


def _descendants(spark, tables_dir, seeds: DataFrame, seed_name: str) -> DataFrame:
    edges = L.dependency_edges(_nodes(spark, tables_dir))
    r = G.reachable(edges, seeds.select(F.col("node_id").alias("seed"), F.col("node_id").alias("node")))
    return r.select(F.col("seed").alias(seed_name), F.col("node").alias("node_id"), F.col("depth").cast("int").alias("depth"))


def critical_impact(spark, tables_dir, tag: str = "critical"):
    """Every node downstream of each node tagged ``tag``, with the least distance."""
    nodes = _nodes(spark, tables_dir)
    return _descendants(spark, tables_dir, nodes.filter(F.array_contains("tags", tag)).select("node_id"), "seed_id")


def failure_impact(spark, tables_dir):
    """Every node downstream of each node whose latest run failed, with the least distance."""
    nodes = _nodes(spark, tables_dir)
    last = M.latest_runs(read_table(spark, tables_dir, "run_results"))
    failed = last.filter(F.col("last_status").isin("error", "fail")).join(nodes.select("node_id"), "node_id", "left_semi")
    return _descendants(spark, tables_dir, failed.select("node_id"), "failed_id")


def core_model_sources(spark, tables_dir):
    """Every raw source node each core model ultimately reads, with the least distance."""
    nodes = _nodes(spark, tables_dir)
    edges = L.dependency_edges(nodes).select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    core = nodes.filter((F.col("resource_type") == "model") & F.col("layer").eqNullSafe("core")).select("node_id")
    r = G.reachable(edges, core.select(F.col("node_id").alias("seed"), F.col("node_id").alias("node")))
    sources = nodes.filter(F.col("resource_type") == "source").select(F.col("node_id").alias("node"))
    return r.join(sources, "node", "left_semi").select(
        F.col("seed").alias("model_id"), F.col("node").alias("source_id"), F.col("depth").cast("int").alias("depth")
    )


def dependency_cycles(spark, tables_dir):
    """Nodes on a dependency cycle, with the size of their strongly connected component."""
    edges = L.dependency_edges(_nodes(spark, tables_dir))
    return G.cycle_members(edges).select(F.col("node").alias("node_id"), F.col("cycle_size").cast("bigint"))


def dangling(spark, tables_dir):
    """Dependency entries that name no manifest node."""
    return L.dangling_dependencies(_nodes(spark, tables_dir))


def lineage_edges(spark: SparkSession, tables_dir: str, env: str = "prod") -> DataFrame:
    """Task, sync and table edges merged into one distinct edge set."""
    tasks = L.task_edges(read_table(spark, tables_dir, "dag_tasks"), env)
    sync = C.connection_edges(bound_ok(spark, tables_dir))
    tables = L.table_lineage(_nodes(spark, tables_dir))
    return L.merge_edges(tasks, sync, tables)


def build_lineage_graph(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the merged edge table and a node table listing each URN once with its origins."""
    lineage_edges(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/edges")
    edges = spark.read.parquet(f"{out_dir}/edges")
    relations = M.with_relations(_nodes(spark, tables_dir)).where("urn is not null").select("urn", F.lit("model").alias("origin"))
    L.graph_nodes(edges, relations).write.mode("overwrite").parquet(f"{out_dir}/nodes")
    return edges


def lineage_graph_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the lineage graph into a fresh folder and return its edges."""
    return build_lineage_graph(spark, tables_dir, new_work_dir(spark, "lineage_graph_build"))


# ------------------------------------------------------------ as SQL (DuckDB)
# The same results stated as plain SQL over the input tables; the tests
# compare each query with its statement.  Walks are bounded by the node count,
# which no shortest path can exceed.

def _task_urn_sql(dag: str, task: str) -> str:
    return f"'urn:li:dataJob:(urn:li:dataFlow:(airflow,' || {dag} || ',prod),' || {task} || ')'"


TASK_EDGES_SQL = f"""
WITH t AS (SELECT DISTINCT dag_id, task_id FROM dag_tasks),
u AS (SELECT dag_id, task_id, unnest(upstream_task_ids) AS up FROM dag_tasks)
SELECT DISTINCT {_task_urn_sql('u.dag_id', 'u.up')} AS src_urn, {_task_urn_sql('u.dag_id', 'u.task_id')} AS dst_urn,
       'task' AS edge_type
FROM u JOIN t ON u.dag_id = t.dag_id AND u.up = t.task_id
"""


def _model_base():
    from feedline.plans.catalog import MODEL_BASE_SQL

    return MODEL_BASE_SQL


TABLE_EDGES_SQL = _model_base() + """
, deps AS (SELECT urn, unnest(depends_on) AS dep FROM rel2 WHERE urn IS NOT NULL)
SELECT DISTINCT d.urn AS src_urn, n.urn AS dst_urn, 'table' AS edge_type
FROM deps n JOIN rel2 d ON d.node_id = n.dep AND d.urn IS NOT NULL
"""

def _model_ctes():
    from feedline.plans.catalog import MODEL_CTES_SQL

    return MODEL_CTES_SQL


_COLUMN_EDGE_CTES = """
, art AS (
  SELECT *, list_sort(list_transform(columns, lambda c: c.name))
            = ['published_at', 'redirect_url', 'title', 'uid', 'url', 'username'] AS is_article
  FROM rel2 WHERE urn IS NOT NULL
),
deps AS (
  SELECT a.node_id, a.urn AS dst_urn, d.urn AS src_urn, d.resource_type, d.is_article
  FROM (SELECT node_id, urn, unnest(list_distinct(depends_on)) AS dep FROM art WHERE is_article) a
  JOIN art d ON d.node_id = a.dep
),
one_source AS (
  SELECT node_id, any_value(src_urn) AS src_urn, any_value(dst_urn) AS dst_urn FROM deps
  WHERE resource_type = 'source' GROUP BY node_id HAVING count(*) = 1
),
mapping AS (SELECT * FROM (VALUES ('guid', 'uid'), ('title', 'title'), ('author', 'username'), ('guid', 'url'),
                                   ('link', 'redirect_url'), ('published', 'published_at')) AS m(s, d)),
ce AS (
  SELECT DISTINCT src_urn, s AS src_column, dst_urn, d AS dst_column FROM one_source, mapping
  UNION
  SELECT DISTINCT src_urn, d, dst_urn, d FROM deps, mapping WHERE is_article
)
"""

COLUMN_EDGES_SQL = "WITH " + _model_ctes() + _COLUMN_EDGE_CTES + "SELECT * FROM ce"

COLUMN_ORIGINS_SQL = "WITH RECURSIVE " + _model_ctes() + _COLUMN_EDGE_CTES + """
, walk(seed_urn, seed_col, urn, col, depth) AS (
  SELECT dst_urn, dst_column, src_urn, src_column, 1 FROM ce
  UNION
  SELECT w.seed_urn, w.seed_col, e.src_urn, e.src_column, w.depth + 1
  FROM walk w JOIN ce e ON e.dst_urn = w.urn AND e.dst_column = w.col
  WHERE w.depth < (SELECT count(*) FROM ce)
)
SELECT seed_urn AS dst_urn, seed_col AS dst_column, urn AS raw_urn, col AS raw_column, min(depth) AS hops
FROM walk WHERE urn IN (SELECT urn FROM rel2 WHERE resource_type = 'source' AND urn IS NOT NULL)
GROUP BY 1, 2, 3, 4
"""

DEPENDENCY_WALK_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT d AS src, node_id AS dst
  FROM (SELECT node_id, unnest(depends_on) AS d FROM model_nodes)
  WHERE d IN (SELECT node_id FROM model_nodes)
),
seeds AS ({seeds}),
walk(seed, node, depth) AS (
  SELECT s.seed, e.dst, 1 FROM seeds s JOIN edges e ON e.src = s.seed
  UNION
  SELECT w.seed, e.dst, w.depth + 1 FROM walk w JOIN edges e ON e.src = w.node
  WHERE w.depth < (SELECT count(*) FROM model_nodes)
),
reach AS (SELECT seed, node, min(depth) AS depth FROM walk GROUP BY seed, node)
"""

CRITICAL_IMPACT_SQL = DEPENDENCY_WALK_SQL.format(
    seeds="SELECT node_id AS seed FROM model_nodes WHERE list_contains(tags, 'critical')"
) + "SELECT seed AS seed_id, node AS node_id, depth FROM reach"

FAILURE_IMPACT_SQL = DEPENDENCY_WALK_SQL.format(seeds="""
  SELECT node_id AS seed FROM (
    SELECT node_id, arg_max(status, (started_at, invocation_id)) AS st FROM run_results
    WHERE started_at IS NOT NULL GROUP BY node_id)
  WHERE st IN ('error', 'fail') AND node_id IN (SELECT node_id FROM model_nodes)
""") + "SELECT seed AS failed_id, node AS node_id, depth FROM reach"

CORE_MODEL_SOURCES_SQL = DEPENDENCY_WALK_SQL.format(
    seeds="SELECT node_id AS seed FROM model_nodes WHERE resource_type = 'source'"
) + """
SELECT r.node AS model_id, r.seed AS source_id, r.depth FROM reach r
JOIN model_nodes m ON m.node_id = r.node AND m.resource_type = 'model' AND m.layer = 'core'
"""

DEPENDENCY_CYCLES_SQL = DEPENDENCY_WALK_SQL.format(seeds="SELECT node_id AS seed FROM model_nodes") + """
SELECT a.seed AS node_id, count(*) AS cycle_size FROM reach a JOIN reach b ON a.seed = b.node AND a.node = b.seed
WHERE a.seed IN (SELECT seed FROM reach WHERE seed = node)
GROUP BY a.seed
"""

DANGLING_SQL = """
SELECT DISTINCT node_id, d AS missing_id FROM (SELECT node_id, unnest(depends_on) AS d FROM model_nodes)
WHERE d NOT IN (SELECT node_id FROM model_nodes)
"""


def _lineage_sql() -> str:
    from feedline.plans.sync import CONNECTION_LINEAGE_SQL

    sync = CONNECTION_LINEAGE_SQL
    return f"""
SELECT * FROM ({TASK_EDGES_SQL})
UNION SELECT * FROM ({TABLE_EDGES_SQL})
UNION SELECT * FROM ({sync})
"""


LINEAGE_EDGES_SQL = _lineage_sql()
