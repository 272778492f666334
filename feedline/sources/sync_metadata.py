"""Sync-tool metadata: exported connection, destination and source records.

Exports arrive as JSON documents, several versions per object.  The current
record of an object is the parseable version with the greatest
``(exported_at, export_id)``; bodies that are not JSON objects are
quarantined.  Keys are read case-sensitively, so a wrongly cased key counts
as absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from feedline.functions.text import is_json_object, json_fields

#: Of several versions of an object, the greatest is current.
VERSION = ["exported_at", "export_id", "body"]

STREAM = StructType([
    StructField("name", StringType()),
    StructField("syncMode", StringType()),
    StructField("destinationObjectName", StringType()),
    StructField("namespace", StringType()),
])


#: The fields that are read, of all kinds of records.
EXPORT_FIELDS = (
    "name variant, status variant, sourceId variant, destinationId variant, workspaceId variant, namespaceDefinition variant, "
    "namespaceFormat variant, prefix variant, destinationType variant, sourceType variant, "
    "configurations struct<streams: variant>, "
    "configuration struct<project_id: variant, dataset_id: variant, dataset_location: variant>"
)


def parse_exports(exports: DataFrame) -> DataFrame:
    """Exports with their fields in ``doc``, null for bodies that are not JSON objects."""
    return exports.withColumn("doc", json_fields("body", EXPORT_FIELDS))


def quarantined_exports(exports: DataFrame) -> DataFrame:
    """Exports whose body is not a JSON object, with a reason."""
    return exports.where(~is_json_object("body")).select(
        "export_id", "kind", "object_id", F.lit("body is not a JSON object").alias("reason"))


def current_records(exports: DataFrame) -> DataFrame:
    """One current record per ``(kind, object_id)``.

    Written as a hash aggregate of ``max(struct(exported_at, export_id, body))``
    instead of a window sort: the partial aggregate keeps one row per key on
    the map side, so a hot object never lands whole in one task, and the
    result equals applying the exports one at a time as upserts in any order.
    """
    winner = exports.where(is_json_object("body")).groupBy("kind", "object_id").agg(F.max(F.struct(*VERSION)).alias("w"))
    return winner.select("kind", "object_id", "w.export_id", "w.exported_at", "w.body")


def merged_records(stored: DataFrame, exports: DataFrame) -> DataFrame:
    """The stored current records after newly arrived ``exports``, each with its ``change``.

    ``inserted``: the object is new; ``updated``: an arrived export took the place of the stored record; ``kept``:
    everything else, so exports that arrive again change nothing.  The result is that of :func:`current_records` over
    all exports so far.
    """
    rows = stored.select("kind", "object_id", F.struct(*VERSION).alias("version"), F.lit(True).alias("held")).unionByName(
        exports.where(is_json_object("body")).select("kind", "object_id", F.struct(*VERSION).alias("version"), F.lit(False).alias("held")))
    merged = rows.groupBy("kind", "object_id").agg(
        F.max("version").alias("w"), F.max(F.when(F.col("held"), F.col("version"))).alias("old"))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("old") == F.col("w"), "kept").otherwise("updated")
    return merged.select("kind", "object_id", "w.export_id", "w.exported_at", "w.body", change.alias("change"))


def _field(path: str, dtype: str = "string"):
    return F.try_variant_get(F.col(f"doc.{path}"), "$", dtype)


def connections(current: DataFrame) -> DataFrame:
    """Current connection records as typed columns, streams in array order."""
    return parse_exports(current).filter(F.col("kind") == "connection").select(
        F.col("object_id").alias("connection_id"),
        _field("name").alias("name"),
        _field("status").alias("status"),
        _field("sourceId").alias("source_id"),
        _field("destinationId").alias("destination_id"),
        _field("workspaceId").alias("workspace_id"),
        _field("namespaceDefinition").alias("namespace_definition"),
        _field("namespaceFormat").alias("namespace_format"),
        _field("prefix").alias("prefix"),
        _field("configurations.streams", ArrayType(STREAM).simpleString()).alias("streams"),
    )


def destinations(current: DataFrame) -> DataFrame:
    """Current destination records as typed columns."""
    return parse_exports(current).filter(F.col("kind") == "destination").select(
        F.col("object_id").alias("destination_id"),
        _field("name").alias("name"),
        _field("destinationType").alias("destination_type"),
        _field("workspaceId").alias("workspace_id"),
        _field("configuration.project_id").alias("project_id"),
        _field("configuration.dataset_id").alias("dataset_id"),
        _field("configuration.dataset_location").alias("dataset_location"),
    )


def sources(current: DataFrame) -> DataFrame:
    """Current source records as typed columns."""
    return parse_exports(current).filter(F.col("kind") == "source").select(
        F.col("object_id").alias("source_id"),
        _field("name").alias("name"),
        _field("sourceType").alias("source_type"),
        _field("workspaceId").alias("workspace_id"),
        F.from_json("body", "configuration string")["configuration"].alias("configuration"),
    )
