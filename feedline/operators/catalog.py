"""Warehouse catalog: dataset entities, allow lists, column checks and siblings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.functions.urns import dataset_urn

# Dataset allow patterns, matched case-insensitively at the start of the
# dataset id: raw, staging and core datasets pass, tmp_ and scratch do not.
DEFAULT_DATASET_PATTERNS = ["[a-z0-9]+_[a-z0-9]+_rss", "stg_", "staging_"]

TABLE_KEY = ["project_id", "dataset_id", "table_name"]


def allowed(projects: list[str] | None = None, patterns: list[str] | None = None):
    """Predicate on ``project_id`` and ``dataset_id`` for the allow list."""
    pats = DEFAULT_DATASET_PATTERNS if patterns is None else patterns
    cond = F.lit(True) if projects is None else F.col("project_id").isin(projects)
    if not pats:
        return cond & F.lit(False)
    regex = "(?i)^(?:" + "|".join(f"(?:{p})" for p in pats) + ")"
    return cond & F.col("dataset_id").rlike(regex)


def dataset_filter(columns: DataFrame, projects: list[str] | None = None, patterns: list[str] | None = None) -> DataFrame:
    """Distinct tables of listed projects whose dataset matches an allow pattern."""
    return columns.filter(allowed(projects, patterns)).select(*TABLE_KEY).distinct()


def catalog_entities(columns: DataFrame) -> DataFrame:
    """One dataset entity per listed table, fields sorted by ordinal then name.

    Tables compare exactly (``X`` and ``x`` differ).  The schema is gathered
    per table, which is bounded by the table's width, not by the data.
    """
    g = columns.groupBy(*TABLE_KEY).agg(
        F.max("table_type").alias("table_type"),
        F.array_sort(F.collect_list(F.struct(F.col("ordinal_position").alias("o"), F.col("column_name").alias("n"), F.col("data_type").alias("t")))).alias("cols"),
        F.count(F.lit(1)).alias("column_count"),
    )
    return g.select(
        dataset_urn(F.concat_ws(".", *TABLE_KEY)).alias("urn"), *TABLE_KEY, "table_type",
        F.transform("cols", lambda c: F.struct(c["n"].alias("name"), c["t"].alias("data_type"), c["o"].alias("ordinal"))).alias("fields"),
        "column_count",
    )


# Type spellings that mean the same warehouse type, compared after upper-casing.
TYPE_SYNONYMS = {"INTEGER": "INT64", "FLOAT": "FLOAT64", "BOOLEAN": "BOOL"}


def _canonical_type(c):
    t = F.upper(F.col(c))
    for k, v in TYPE_SYNONYMS.items():
        t = F.when(t == k, F.lit(v)).otherwise(t)
    return t


def _first_by_name(df: DataFrame, side: str) -> DataFrame:
    """Per relation and lower-cased name, the column with the least position wins."""
    return (
        df.groupBy("relation", F.lower("column_name").alias("column_name"))
        .agg(F.min(F.struct("position", "tiebreak", "data_type", "description")).alias("f"))
        .select("relation", "column_name", F.col("f.data_type").alias(f"{side}_type"),
                F.col("f.description").alias(f"{side}_description"), F.lit(True).alias(f"_in_{side}"))
    )


def column_catalog(declared: DataFrame, observed: DataFrame) -> DataFrame:
    """Documented versus observed columns per relation, with a status.

    Both inputs carry ``relation, position, tiebreak, column_name, data_type,
    description``.  Columns match on relation and lower-cased name; per side
    the first by position wins a repeated name.  Types compare after
    upper-casing and mapping synonyms.  Status is ``missing`` (declared only),
    ``undocumented`` (observed only), ``mistyped`` or ``ok``.
    """
    j = _first_by_name(declared, "declared").join(_first_by_name(observed, "observed"), ["relation", "column_name"], "full")
    in_d, in_o = F.coalesce("_in_declared", F.lit(False)), F.coalesce("_in_observed", F.lit(False))
    status = (
        F.when(~in_o, F.lit("missing"))
        .when(~in_d, F.lit("undocumented"))
        .when(~_canonical_type("declared_type").eqNullSafe(_canonical_type("observed_type")), F.lit("mistyped"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "relation", "column_name", "declared_type", "observed_type",
        F.coalesce("declared_description", "observed_description").alias("description"),
        status.alias("status"),
    )


def sibling_observations(sync_urns: DataFrame, model_nodes_with_urns: DataFrame, warehouse: DataFrame | None = None) -> DataFrame:
    """Every sighting of a dataset URN with the origin that saw it.

    ``sync``: sync outlets; ``model_source``: source nodes' relations;
    ``model``: model, seed and snapshot relations; ``warehouse``: listed
    tables, when a warehouse listing is given.
    """
    nodes = model_nodes_with_urns.filter(F.col("urn").isNotNull())
    obs = (
        sync_urns.select("urn", F.lit("sync").alias("origin"))
        .unionByName(nodes.filter(F.col("resource_type") == "source").select("urn", F.lit("model_source").alias("origin")))
        .unionByName(nodes.filter(F.col("resource_type").isin("model", "seed", "snapshot")).select("urn", F.lit("model").alias("origin")))
    )
    if warehouse is not None:
        obs = obs.unionByName(warehouse.select("urn", F.lit("warehouse").alias("origin")))
    return obs


def match_siblings(observations: DataFrame) -> DataFrame:
    """One entity per exact URN, with its sorted distinct origins and sighting count."""
    return observations.groupBy("urn").agg(
        F.array_sort(F.collect_set("origin")).alias("origins"), F.count(F.lit(1)).alias("observations")
    )


def sibling_gaps(observations: DataFrame) -> DataFrame:
    """Sync outlets no model source declares, and model sources no sync loads."""
    sync = observations.filter(F.col("origin") == "sync").select("urn").distinct()
    src = observations.filter(F.col("origin") == "model_source").select("urn").distinct()
    return sync.join(src, "urn", "left_anti").withColumn("gap", F.lit("unmodelled_outlet")).unionByName(
        src.join(sync, "urn", "left_anti").withColumn("gap", F.lit("unloaded_source"))
    )
