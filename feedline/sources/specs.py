"""Declared pipeline documents.

A document names a workspace, an environment, a catalog server and the sync
connections it declares.  Documents are validated as a whole; a rejected
document keeps its id and a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.functions.text import json_fields, json_type

DOC_STRINGS = ["workspace.id", "workspace.name", "workspace.base_url", "environment", "datahub.server"]
DOC_FIELDS = ("workspace struct<id: variant, name: variant, base_url: variant>, environment variant, "
              "datahub struct<server: variant>, connections string")
CONNECTION_KEYS = ["id", "name", "upstream_datajob", "downstream_dataset"]


def _elements(doc):
    """The declared connections as variants, or null; each is parsed by itself."""
    texts = F.from_json(doc["connections"], "array<string>")
    return F.transform(texts, lambda x: F.from_json(x, ", ".join(f"{k} variant" for k in CONNECTION_KEYS)))


def _checked(specs: DataFrame) -> DataFrame:
    doc = F.col("_doc")
    declared = F.array_contains(F.json_object_keys("doc"), "connections")
    elements = _elements(doc)
    is_array = elements.isNotNull() & ~F.coalesce(json_type(F.from_json("doc", "connections variant")["connections"]) == "STRING", F.lit(False))

    def element_ok(x):
        ok = x.isNotNull()
        for k in CONNECTION_KEYS:
            ok = ok & F.coalesce(json_type(x[k]) == "STRING", F.lit(False))
        return ok

    checks = [(doc.isNull(), F.lit("doc is not a JSON object"))]
    for p in DOC_STRINGS:
        checks.append((F.coalesce(json_type(F.col(f"_doc.{p}")) != "STRING", F.lit(True)), F.lit(f"{p} is not a string")))
    checks.append((declared & ~is_array, F.lit("connections is not an array")))
    checks.append((elements.isNotNull() & ~F.forall(elements, element_ok), F.lit("a connection lacks a string id, name, upstream_datajob or downstream_dataset")))
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(cond, text).otherwise(reason)
    return specs.select("spec_id", "doc", json_fields("doc", DOC_FIELDS).alias("_doc")).withColumn("reason", reason).drop("doc")


def rejected_specs(specs: DataFrame) -> DataFrame:
    """Rejected pipeline documents with a reason."""
    return _checked(specs).filter(F.col("reason").isNotNull()).select("spec_id", "reason")


def spec_connections(specs: DataFrame) -> DataFrame:
    """One row per declared connection of every accepted document, position from 1."""
    doc = F.col("_doc")

    def s(path):
        return F.try_variant_get(F.col(f"_doc.{path}"), "$", "string")

    accepted = _checked(specs).filter(F.col("reason").isNull()).select(
        "spec_id",
        s("workspace.id").alias("workspace_id"),
        s("workspace.name").alias("workspace_name"),
        s("workspace.base_url").alias("base_url"),
        s("environment").alias("environment"),
        s("datahub.server").alias("datahub_server"),
        F.transform(_elements(doc), lambda x: F.struct(*[F.try_variant_get(x[k], "$", "string").alias(k) for k in CONNECTION_KEYS])).alias("connections"),
    )
    return accepted.select(
        "spec_id", F.posexplode("connections").alias("pos", "c"),
        "workspace_id", "workspace_name", "base_url", "environment", "datahub_server",
    ).select(
        "spec_id", (F.col("pos") + 1).cast("int").alias("position"),
        "workspace_id", "workspace_name", "base_url", "environment", "datahub_server",
        F.col("c.id").alias("connection_id"), F.col("c.name").alias("connection_name"),
        F.col("c.upstream_datajob").alias("upstream_datajob"),
        F.col("c.downstream_dataset").alias("downstream_dataset"),
    )
