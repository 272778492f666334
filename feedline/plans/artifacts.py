"""Loading of build artifacts: manifests, catalogs and run results become node, column and result tables.

Every document that was loaded leaves a record under the hash of its text, so
a document that is delivered again changes nothing.  Later documents replace
what earlier ones said of the same node or result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.text import is_json_object
from feedline.sources import artifacts as AR
from feedline.sources.schemas import MODEL_NODES, RUN_RESULTS
from feedline.streaming.snapshots import State

DOCUMENTS = "kind string, document string, path string, load int"


def _newest(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Keep the row of the latest load for each key."""
    def fold(rows: DataFrame) -> DataFrame:
        # Rows of one load are told apart by their text, so the choice is always the same.
        newest = F.max_by(F.struct(*rows.columns), F.struct("load", F.to_json(F.struct(*rows.columns))))
        return rows.groupBy(*[F.col(key).alias(f"_{key}") for key in keys]).agg(newest.alias("row")).select("row.*")

    return fold


class ArtifactTables:
    """The stored tables under one folder."""

    def __init__(self, out_dir: str):
        def table(name: str, columns: str, *keys: str) -> State:
            return State(f"{out_dir}/{name}", f"{columns}, load int", _newest(*keys))

        self.documents = State(f"{out_dir}/documents", DOCUMENTS, _newest("kind", "document"))
        self.nodes = table("nodes", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MODEL_NODES.fields), "node_id")
        self.columns = table("columns", f"node_id string, observed {AR.OBSERVED_COLUMNS}", "node_id")
        self.results = table("results", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RUN_RESULTS.fields), "invocation_id", "node_id")


def load_artifacts(spark: SparkSession, out_dir: str, manifests: list[str] = (), catalogs: list[str] = (), run_results: list[str] = (),
                   target: str = "prod", dataset: str = "feeds", per_line: bool = False, run_id: str | None = None) -> ArtifactTables:
    """Load the documents at the given paths into the tables under ``out_dir``; returns the tables.

    Documents that are no JSON object go to ``<out_dir>/quarantine`` with their path.  The load record is written last:
    a load that fails halfway is done again in full and ends in the same tables.  One load runs at a time.
    """
    run_id = run_id or uuid.uuid4().hex
    tables = ArtifactTables(out_dir)
    given = AR.read_artifacts(spark, "manifest", list(manifests), per_line).unionByName(
        AR.read_artifacts(spark, "catalog", list(catalogs), per_line)).unionByName(
        AR.read_artifacts(spark, "run results", list(run_results), per_line))
    given.where(~is_json_object("doc")).select("kind", "path", "document").write.mode("overwrite").parquet(f"{out_dir}/quarantine/run_id={run_id}")

    loaded = tables.documents.read(spark)
    number = F.lit((loaded.agg(F.max("load")).first()[0] or 0) + 1).alias("load")
    new = given.where(is_json_object("doc")).join(loaded, ["kind", "document"], "left_anti")

    def docs(kind: str) -> DataFrame:
        return new.where(F.col("kind") == kind)

    tables.nodes.write(AR.manifest_nodes(docs("manifest"), target, dataset).select("*", number), run_id)
    tables.columns.write(AR.catalog_nodes(docs("catalog")).select("*", number), run_id)
    tables.results.write(AR.run_results(docs("run results")).select("*", number), run_id)
    tables.documents.write(new.select("kind", "document", "path", number), run_id)
    return tables


def loaded_nodes(spark: SparkSession, tables: ArtifactTables) -> DataFrame:
    """One row per manifest node: how many columns it documents, which the warehouse has, and in how many runs it took part."""
    runs = tables.results.read(spark).groupBy("node_id").agg(F.count_distinct("invocation_id").alias("runs"))
    observed = tables.columns.read(spark).where(F.size("observed") > 0).select("node_id", "observed")
    return tables.nodes.read(spark).join(observed, "node_id", "left").join(runs, "node_id", "left").select(
        "node_id", "resource_type", "package_name", F.size("columns").alias("documented"), "observed",
        F.coalesce("runs", F.lit(0)).alias("runs"))
