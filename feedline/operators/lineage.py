"""Lineage edges: orchestrator tasks, warehouse tables, article columns, and
the dependency graph of the model manifest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.operators.articles import ARTICLE_COLUMNS, STAGING_COLUMN_SOURCES
from feedline.operators.models import task_job_urn, with_relations

EDGE_COLUMNS = ["src_urn", "dst_urn", "edge_type"]


def task_edges(dag_tasks: DataFrame, env: str = "prod") -> DataFrame:
    """Task-to-task edges from each task's upstream list, within its DAG.

    Upstream entries that name no task of the DAG are ignored.
    """
    tasks = dag_tasks.select("dag_id", "task_id").distinct()
    ups = dag_tasks.select("dag_id", "task_id", F.explode("upstream_task_ids").alias("upstream"))
    known = tasks.select("dag_id", F.col("task_id").alias("upstream"))
    return (
        ups.join(known, ["dag_id", "upstream"], "left_semi")
        .select(
            task_job_urn(F.col("dag_id"), F.col("upstream"), env).alias("src_urn"),
            task_job_urn(F.col("dag_id"), F.col("task_id"), env).alias("dst_urn"),
            F.lit("task").alias("edge_type"),
        )
        .distinct()
    )


def dependency_edges(nodes: DataFrame) -> DataFrame:
    """``src`` (a dependency) to ``dst`` (the node listing it), for entries that name a node."""
    ids = nodes.select(F.col("node_id").alias("src"))
    deps = nodes.select(F.explode("depends_on").alias("src"), F.col("node_id").alias("dst"))
    return deps.join(ids, "src", "left_semi").distinct()


def dangling_dependencies(nodes: DataFrame) -> DataFrame:
    """``(node_id, missing_id)`` for every dependency entry naming no node."""
    ids = nodes.select(F.col("node_id").alias("missing_id"))
    deps = nodes.select("node_id", F.explode("depends_on").alias("missing_id"))
    return deps.join(ids, "missing_id", "left_anti").distinct()


def table_lineage(nodes: DataFrame) -> DataFrame:
    """Dataset-to-dataset edges between relations, from declared dependencies."""
    rel = with_relations(nodes).filter(F.col("urn").isNotNull())
    dep_urns = rel.select(F.col("node_id").alias("dep_id"), F.col("urn").alias("src_urn"))
    deps = rel.select(F.explode("depends_on").alias("dep_id"), F.col("urn").alias("dst_urn"))
    return deps.join(dep_urns, "dep_id").select("src_urn", "dst_urn", F.lit("table").alias("edge_type")).distinct()


def merge_edges(*edge_sets: DataFrame) -> DataFrame:
    """One edge set: the distinct union, so merging with itself changes nothing."""
    return reduce(DataFrame.unionByName, [e.select(*EDGE_COLUMNS) for e in edge_sets]).distinct()


# The tool whose metadata states each kind of edge.
EDGE_ORIGINS = {"task": "orchestrator", "consumes": "sync", "produces": "sync", "table": "model"}


def graph_nodes(edges: DataFrame, declared: DataFrame | None = None) -> DataFrame:
    """Each URN of an edge set once, with the sorted tools whose metadata names it.

    A table written by a sync and read by models is one node with origins
    ``[model, sync]``.  ``declared`` holds further ``urn, origin`` rows, for
    what a tool declares without giving it an edge.
    """
    origin = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for kv in EDGE_ORIGINS.items() for x in kv]), F.col("edge_type")),
                        F.col("edge_type"))
    e = edges.withColumn("origin", origin)
    ends = e.select(F.col("src_urn").alias("urn"), "origin").unionByName(e.select(F.col("dst_urn").alias("urn"), "origin"))
    if declared is not None:
        ends = ends.unionByName(declared.select("urn", "origin"))
    return ends.groupBy("urn").agg(F.array_sort(F.collect_set("origin")).alias("origins"))


def column_lineage(nodes: DataFrame) -> DataFrame:
    """Declared column edges of the article models.

    An article node (a relation whose columns are exactly the six article
    columns) that depends on exactly one source node gets the staging
    mapping from that source's raw columns; one that depends on article
    nodes gets same-name edges from each of them.
    """
    rel = with_relations(nodes)
    names = F.array_sort(F.transform("columns", lambda c: c["name"]))
    rel = rel.withColumn("is_article", names == F.array_sort(F.array(*[F.lit(c) for c in ARTICLE_COLUMNS])))
    articles = rel.filter("is_article and urn is not null").select("node_id", F.col("urn").alias("dst_urn"), F.explode(F.array_distinct("depends_on")).alias("dep_id"))
    deps = rel.select(F.col("node_id").alias("dep_id"), F.col("urn").alias("src_urn"), "resource_type", "is_article")
    j = articles.join(deps, "dep_id")

    sources = j.filter(F.col("resource_type") == "source")
    one_source = sources.groupBy("node_id").agg(F.count(F.lit(1)).alias("n"), F.first("src_urn").alias("src_urn"), F.first("dst_urn").alias("dst_urn")).filter("n = 1 and src_urn is not null")
    mapping = F.array(*[F.struct(F.lit(src).alias("s"), F.lit(dst).alias("d")) for dst, src in STAGING_COLUMN_SOURCES])
    from_source = one_source.select("src_urn", "dst_urn", F.explode(mapping).alias("m")).select(
        "src_urn", F.col("m.s").alias("src_column"), "dst_urn", F.col("m.d").alias("dst_column")
    )
    same = F.array(*[F.lit(c) for c in ARTICLE_COLUMNS])
    from_articles = j.filter("is_article and src_urn is not null").select("src_urn", "dst_urn", F.explode(same).alias("c")).select(
        "src_urn", F.col("c").alias("src_column"), "dst_urn", F.col("c").alias("dst_column")
    )
    return from_source.unionByName(from_articles).distinct()
