"""Catalog entities as users look them up: the search index, tags by rule, owners and freshness of datasets."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.text import json_fields, json_list, json_text, json_type
from feedline.functions.urns import flow_urn, job_urn, tag_urn
from feedline.operators import changes as CH
from feedline.operators import graph as G
from feedline.operators import lineage as L
from feedline.operators import models as M
from feedline.plans.catalog import MODEL_BASE_SQL
from feedline.plans.changes import CURRENT_ASPECTS_SQL
from feedline.plans.lineage import LINEAGE_EDGES_SQL, TABLE_EDGES_SQL, lineage_edges
from feedline.plans.sync import SYNC_BASE_SQL, bound_ok
from feedline.session import new_work_dir
from feedline.sources.tables import read_table
from feedline.streaming.snapshots import State

INDEX_DOCUMENT = ("entity_urn string, entity_type string, name string, description string, tags array<string>, "
                  "columns array<string>, removed boolean")
#: The first of these aspects that an entity has names and describes it.
INFO_ASPECTS = ["datasetProperties", "dataJobInfo", "dataFlowInfo"]


def index_documents(aspects: DataFrame) -> DataFrame:
    """One search document per entity, from its current aspects.

    Aspects are folded into one row per entity, which has no more of them than there are kinds.  What a payload lacks
    or holds in another type counts as absent; removed entities keep their document.
    """
    fields = json_fields("payload", "name variant, description variant, tags variant, fields variant, removed variant")

    def texts(name: str, path: str):
        found = F.transform(json_list(fields[name]), lambda x: json_text(x, path))
        return F.coalesce(F.array_compact(found), F.array().cast("array<string>"))

    aspect = F.col("aspect")
    read = aspects.select(
        "entity_urn", "entity_type",
        F.when(aspect.isin(INFO_ASPECTS), F.struct(
            F.array_position(F.array(*[F.lit(a) for a in INFO_ASPECTS]), aspect).alias("rank"),
            json_text(fields["name"]).alias("name"), json_text(fields["description"]).alias("description"))).alias("info"),
        F.when(aspect == "globalTags", F.array_sort(F.array_distinct(texts("tags", "$.tag")))).alias("tags"),
        F.when(aspect == "schemaMetadata", texts("fields", "$.fieldPath")).alias("columns"),
        F.when(aspect == "status", (json_type(fields["removed"]) == "BOOLEAN") & F.try_variant_get(fields["removed"], "$", "boolean"))
        .alias("removed"))
    empty = F.array().cast("array<string>")
    return read.groupBy("entity_urn").agg(
        F.max("entity_type").alias("entity_type"), F.min("info").alias("info"), F.max("tags").alias("tags"),
        F.max("columns").alias("columns"), F.max("removed").alias("removed"),
    ).select("entity_urn", "entity_type", "info.name", "info.description", F.coalesce("tags", empty).alias("tags"),
             F.coalesce("columns", empty).alias("columns"), F.coalesce("removed", F.lit(False)).alias("removed"))


def entity_index(index_dir: str) -> State:
    """The stored search index."""
    return State(index_dir, INDEX_DOCUMENT, lambda rows: rows)


def build_entity_index(spark: SparkSession, tables_dir: str, index_dir: str) -> DataFrame:
    """Rebuild the search index from the change log and return it.

    The new index takes the place of the old one in one step; who reads the old one is not disturbed.
    """
    index = entity_index(index_dir)
    index.replace(index_documents(CH.current_aspects(read_table(spark, tables_dir, "change_log"))), uuid.uuid4().hex)
    return index.read(spark)


def entity_index_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`build_entity_index` into a fresh folder."""
    return build_entity_index(spark, tables_dir, new_work_dir(spark, "entity_index_build"))


#: Model property, pattern that its whole value must match, and the tag it gives.
TAG_RULES = [("layer", "core|marts", "published"), ("target_name", "prod", "production")]


def rule_tags(nodes: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Tags that ``rules`` give to the datasets of manifest nodes, all rules in one projection."""
    rules = TAG_RULES if rules is None else rules
    given = F.array(*[F.when(F.col(name).rlike(rf"\A(?:{pattern})\z"), F.lit(tag)) for name, pattern, tag in rules])
    tagged = M.with_relations(nodes).where("urn is not null").select(
        F.col("urn").alias("entity_urn"), F.explode(F.array_compact(given.cast("array<string>"))).alias("tag"))
    return tagged.select("entity_urn", tag_urn("tag").alias("tag_urn")).distinct()


def metadata_tag_rules(spark: SparkSession, tables_dir: str, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Datasets tagged by rules over their model metadata."""
    return rule_tags(read_table(spark, tables_dir, "model_nodes"), rules)


def dataset_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every dataset of the lineage graph, who touches it: sync workspaces, orchestrator DAGs and model packages.

    Only direct contact counts: a sync that writes the dataset, the DAGs that trigger this sync, and packages that
    build or declare the dataset.
    """
    nodes = read_table(spark, tables_dir, "model_nodes")
    nothing = F.lit(None).cast("string")
    owners = bound_ok(spark, tables_dir).select(
        F.explode("dataset_urns").alias("dataset_urn"), F.col("workspace_slug").alias("workspace"), "dag_id", nothing.alias("package"))
    tables = L.table_lineage(nodes).select(F.explode(F.array("src_urn", "dst_urn")).alias("dataset_urn")).distinct()
    known = owners.select("dataset_urn").union(tables).distinct()
    packages = M.with_relations(nodes).select(F.col("urn").alias("dataset_urn"), nothing.alias("workspace"), nothing.alias("dag_id"),
                                              F.col("package_name").alias("package")).join(known, "dataset_urn", "left_semi")
    found = owners.union(packages).union(tables.select("dataset_urn", nothing, nothing, nothing))
    return found.groupBy("dataset_urn").agg(*[
        F.array_sort(F.collect_set(c)).alias(name) for c, name in (("workspace", "workspaces"), ("dag_id", "dags"), ("package", "packages"))])


def task_facts(events: DataFrame, env: str = "prod") -> DataFrame:
    """Per orchestrator task: whether its latest finished run failed, and when it last succeeded."""
    done = events.where("state in ('success', 'failed') and task_id is not null and dag_id <> ''")
    failed = F.col("state") == "failed"
    return done.groupBy(job_urn(flow_urn("airflow", F.col("dag_id"), env), F.col("task_id")).alias("task_urn")).agg(
        F.max(F.struct("event_ts", failed.alias("failed")))["failed"].alias("failed"),
        F.max(F.when(~failed, F.col("event_ts"))).alias("success_at"))


def dataset_refresh_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every dataset that orchestrator tasks feed, how many do, which failed last, and the oldest last success.

    A task feeds what its lineage leads to, however far; a cycle ends the walk.
    """
    facts = task_facts(read_table(spark, tables_dir, "dag_run_events"))
    edges = lineage_edges(spark, tables_dir).select(F.col("src_urn").alias("src"), F.col("dst_urn").alias("dst"))
    fed = G.reachable(edges, facts.select(F.col("task_urn").alias("seed"), F.col("task_urn").alias("node")))
    fed = fed.where(F.startswith("node", F.lit("urn:li:dataset:("))).select(F.col("seed").alias("task_urn"), F.col("node").alias("dataset_urn"))
    return fed.join(facts, "task_urn").groupBy("dataset_urn").agg(
        F.count(F.lit(1)).alias("upstream_tasks"),
        F.array_sort(F.collect_list(F.when(F.col("failed"), F.col("task_urn")))).alias("failed_tasks"),
        F.min("success_at").alias("oldest_success_at"))


# ------------------------------------------------------------ as SQL (DuckDB)

_TEXT = "CASE WHEN json_type({0}, '$.{1}') = 'VARCHAR' THEN {0}->>'$.{1}' END"

ENTITY_INDEX_SQL = f"""
WITH a AS (
  SELECT entity_urn, entity_type, aspect,
    CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload ELSE '{{}}' END AS p
  FROM ({CURRENT_ASPECTS_SQL})
),
i AS (
  SELECT entity_urn, arg_min({{'n': {_TEXT.format('p', 'name')}, 'd': {_TEXT.format('p', 'description')}}},
    list_position(['datasetProperties', 'dataJobInfo', 'dataFlowInfo'], aspect)) AS info
  FROM a WHERE aspect IN ('datasetProperties', 'dataJobInfo', 'dataFlowInfo') GROUP BY entity_urn
),
t AS (
  SELECT entity_urn, list_sort(list(DISTINCT {_TEXT.format('x', 'tag')})) AS tags
  FROM (SELECT entity_urn, unnest(CASE WHEN json_type(p, '$.tags') = 'ARRAY' THEN json_extract(p, '$.tags[*]') ELSE [] END) AS x
        FROM a WHERE aspect = 'globalTags') WHERE json_type(x, '$.tag') = 'VARCHAR' GROUP BY entity_urn
),
c AS (
  SELECT entity_urn, list_transform(list_filter(CASE WHEN json_type(p, '$.fields') = 'ARRAY' THEN json_extract(p, '$.fields[*]') ELSE [] END,
    lambda x: json_type(x, '$.fieldPath') IS NOT DISTINCT FROM 'VARCHAR'), lambda x: x->>'$.fieldPath') AS columns
  FROM a WHERE aspect = 'schemaMetadata'
),
e AS (
  SELECT entity_urn, max(entity_type) AS entity_type,
    coalesce(bool_or(aspect = 'status' AND json_type(p, '$.removed') = 'BOOLEAN' AND p->>'$.removed' = 'true'), false) AS removed
  FROM a GROUP BY entity_urn
)
SELECT e.entity_urn, entity_type, info.n AS name, info.d AS description, coalesce(tags, []) AS tags, coalesce(columns, []) AS columns, removed
FROM e LEFT JOIN i USING (entity_urn) LEFT JOIN t USING (entity_urn) LEFT JOIN c USING (entity_urn)
"""

RULE_TAGS_SQL = MODEL_BASE_SQL + """
SELECT DISTINCT r.urn AS entity_urn, 'urn:li:tag:' || tag AS tag_urn
FROM rel2 r JOIN model_nodes m USING (node_id), (VALUES ('published'), ('production')) AS t(tag)
WHERE r.urn IS NOT NULL AND CASE tag WHEN 'published' THEN m.layer IN ('core', 'marts') ELSE m.target_name = 'prod' END
"""

DATASET_OWNERS_SQL = f"""
WITH b AS ({SYNC_BASE_SQL} SELECT unnest(dataset_urns) AS dataset_urn, workspace_slug, dag_id FROM bound_urns WHERE error IS NULL),
t AS ({TABLE_EDGES_SQL}),
d AS (SELECT dataset_urn FROM b UNION SELECT src_urn FROM t UNION SELECT dst_urn FROM t),
m AS ({MODEL_BASE_SQL} SELECT r.urn, n.package_name FROM rel2 r JOIN model_nodes n USING (node_id))
SELECT dataset_urn,
  coalesce((SELECT list_sort(list(DISTINCT workspace_slug)) FROM b WHERE b.dataset_urn = d.dataset_urn), []) AS workspaces,
  coalesce((SELECT list_sort(list(DISTINCT dag_id)) FROM b WHERE b.dataset_urn = d.dataset_urn), []) AS dags,
  coalesce((SELECT list_sort(list(DISTINCT package_name)) FROM m WHERE m.urn = d.dataset_urn), []) AS packages
FROM d
"""

DATASET_REFRESH_SQL = f"""
WITH RECURSIVE g AS (SELECT DISTINCT src_urn, dst_urn FROM ({LINEAGE_EDGES_SQL})),
f AS (
  SELECT 'urn:li:dataJob:(urn:li:dataFlow:(airflow,' || dag_id || ',prod),' || task_id || ')' AS task_urn,
    arg_max(state = 'failed', {{'t': event_ts, 'f': state = 'failed'}}) AS failed, max(event_ts) FILTER (state = 'success') AS success_at
  FROM dag_run_events WHERE state IN ('success', 'failed') AND task_id IS NOT NULL AND dag_id <> '' GROUP BY 1
),
w AS (
  SELECT task_urn, dst_urn AS node FROM f JOIN g ON task_urn = src_urn
  UNION SELECT task_urn, dst_urn FROM w JOIN g ON node = src_urn
)
SELECT node AS dataset_urn, count(*) AS upstream_tasks, coalesce(list_sort(list(task_urn) FILTER (failed)), []) AS failed_tasks,
  min(success_at) AS oldest_success_at
FROM w JOIN f USING (task_urn) WHERE starts_with(node, 'urn:li:dataset:(') GROUP BY node
"""
