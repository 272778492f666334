"""Build artifacts of the model tool: manifest, catalog and run results.

A manifest is one JSON document with ``nodes`` and ``sources`` maps keyed by
node id; a catalog lists the columns the warehouse has for each node; run
results list one result per node for one invocation.  They are flattened with
``from_json`` and ``explode`` into the tables the rest of the library reads.  Many artifacts (one
per project or per run) are read in one job, one document per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, MapType, StringType, StructField, StructType

from feedline.functions.text import JSON_OPTIONS
from feedline.sources.schemas import MODEL_NODES, NODE_COLUMN, RUN_RESULTS

S = StringType()

_NODE = StructType([
    StructField("unique_id", S), StructField("resource_type", S), StructField("package_name", S),
    StructField("name", S), StructField("database", S), StructField("schema", S), StructField("alias", S),
    StructField("original_file_path", S), StructField("fqn", ArrayType(S)),
    StructField("config", StructType([StructField("materialized", S), StructField("schema", S)])),
    StructField("depends_on", StructType([StructField("nodes", ArrayType(S))])),
    StructField("columns", MapType(S, NODE_COLUMN)),
    StructField("tags", ArrayType(S)),
])
MANIFEST = StructType([StructField("nodes", MapType(S, _NODE)), StructField("sources", MapType(S, _NODE))])

_RESULT = StructType([
    StructField("unique_id", S), StructField("status", S),
    StructField("timing", ArrayType(StructType([StructField("name", S), StructField("started_at", S), StructField("completed_at", S)]))),
    StructField("execution_time", DoubleType()), StructField("failures", LongType()), StructField("message", S),
    StructField("thread_id", S), StructField("adapter_response", StructType([StructField("rows_affected", LongType())])),
])
RUN_RESULTS_DOC = StructType([
    StructField("metadata", StructType([StructField("invocation_id", S)])),
    StructField("results", ArrayType(_RESULT)),
])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``, its whole text in ``doc``."""
    return spark.read.text(path, wholetext=True).select(F.col("value").alias("doc"))


def read_artifacts(spark: SparkSession, kind: str, paths: list[str], per_line: bool = False) -> DataFrame:
    """``kind, path, document, doc`` of every document under ``paths``; ``document`` is a hash of its text.

    A document is a whole file, or a line with ``per_line``.
    """
    if not paths:
        return spark.createDataFrame([], "kind string, path string, document string, doc string")
    texts = spark.read.text(paths, wholetext=not per_line)
    return texts.select(F.lit(kind).alias("kind"), F.col("_metadata.file_path").alias("path"), F.sha2("value", 256).alias("document"),
                        F.col("value").alias("doc"))


OBSERVED_COLUMNS = "array<struct<name:string,data_type:string,ordinal:int>>"
_CATALOG_NODES = "map<string,struct<columns:map<string,struct<name:string,type:string,index:int>>>>"


def catalog_nodes(docs: DataFrame) -> DataFrame:
    """``node_id, observed``: the columns that every catalog in ``docs.doc`` lists for a node, in order."""
    c = docs.select(F.from_json("doc", f"nodes {_CATALOG_NODES}, sources {_CATALOG_NODES}", JSON_OPTIONS).alias("c"))
    entries = c.select(F.explode("c.nodes").alias("node_id", "n")).unionByName(c.select(F.explode("c.sources").alias("node_id", "n")))
    listed = F.transform(F.map_values("n.columns"), lambda x: F.struct(
        x["index"].alias("ordinal"), x["name"].alias("name"), x["type"].alias("data_type")))
    return entries.select("node_id", F.transform(F.array_sort(listed), lambda x: F.struct(
        x["name"].alias("name"), x["data_type"].alias("data_type"), x["ordinal"].alias("ordinal"))).alias("observed"))


def manifest_nodes(docs: DataFrame, target_name: str, target_dataset: str, staging_dataset: str | None = None) -> DataFrame:
    """Nodes and sources of every manifest in ``docs.doc`` as ``model_nodes`` rows.

    The build target and its datasets are not part of a manifest; they are
    the target the artifacts were built for.  A model's layer is the folder
    under its package in the node's fully qualified name.
    """
    m = docs.select(F.from_json("doc", MANIFEST, JSON_OPTIONS).alias("m"))
    entries = m.select(F.explode("m.nodes").alias("k", "n")).unionByName(m.select(F.explode("m.sources").alias("k", "n")))
    n = F.col("n")
    kind = n["resource_type"]
    return entries.select(
        F.coalesce(n["unique_id"], F.col("k")).alias("node_id"),
        kind.alias("resource_type"),
        n["package_name"].alias("package_name"),
        n["name"].alias("name"),
        F.when((kind == "model") & (F.size(n["fqn"]) > 2), F.try_element_at(n["fqn"], F.lit(2))).alias("layer"),
        n["config"]["materialized"].alias("materialized"),
        n["database"].alias("database"),
        F.when(kind.isin("source", "snapshot"), n["schema"]).alias("schema_name"),
        F.when(kind != "source", n["alias"]).alias("alias"),
        n["config"]["schema"].alias("custom_schema"),
        F.lit(target_name).alias("target_name"),
        F.lit(target_dataset).alias("target_dataset"),
        F.lit(staging_dataset).cast("string").alias("staging_dataset"),
        n["original_file_path"].alias("original_file_path"),
        F.coalesce(n["depends_on"]["nodes"], F.array().cast("array<string>")).alias("depends_on"),
        F.coalesce(F.map_values(n["columns"]), F.array().cast(ArrayType(NODE_COLUMN))).alias("columns"),
        F.coalesce(n["tags"], F.array().cast("array<string>")).alias("tags"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in MODEL_NODES.fields])


def run_results(docs: DataFrame) -> DataFrame:
    """Every result of every run-results document as ``run_results`` rows.

    Start and completion come from the ``execute`` timing step; a skipped
    node has none.
    """
    r = docs.select(F.from_json("doc", RUN_RESULTS_DOC, JSON_OPTIONS).alias("r")).select(
        F.col("r.metadata.invocation_id").alias("invocation_id"), F.explode("r.results").alias("x")
    )
    execute = F.filter(F.col("x.timing"), lambda t: t["name"] == "execute")
    step = F.try_element_at(execute, F.lit(1))
    return r.select(
        "invocation_id",
        F.col("x.unique_id").alias("node_id"),
        F.col("x.status").alias("status"),
        F.try_to_timestamp(step["started_at"]).alias("started_at"),
        F.try_to_timestamp(step["completed_at"]).alias("completed_at"),
        F.col("x.execution_time").alias("execution_time"),
        F.col("x.failures").alias("failures"),
        F.col("x.adapter_response.rows_affected").alias("rows_affected"),
        F.col("x.message").alias("message"),
        F.col("x.thread_id").alias("thread_id"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in RUN_RESULTS.fields])
