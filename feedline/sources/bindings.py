"""Task bindings: one orchestrator task bound to one sync connection.

Each binding's configuration is validated row by row without failing the
job: a bad binding gets a reason instead of raising.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.functions.text import json_fields, json_type

# Keys a binding must carry, as strings.
REQUIRED_KEYS = ["airflow_dag", "airflow_task", "airbyte_connection_id", "airbyte_client_id", "airbyte_client_secret"]
# Keys a binding may carry, as strings.
OPTIONAL_KEYS = ["airbyte_server_url", "environment"]

DEFAULT_SERVER_URL = "https://api.airbyte.com/v1"
DEFAULT_ENVIRONMENT = "prod"


def validate_bindings(bindings: DataFrame) -> DataFrame:
    """One row per binding with ``valid``, the bound ids and defaults, or a reason.

    Valid: the config is a JSON object, every required key is a string, every
    optional key present is a string, and no other key appears (keys are
    case-sensitive).  Credentials are checked but never output.
    """
    doc = F.col("_doc")
    keys = F.json_object_keys("config")
    known = F.array(*[F.lit(k) for k in REQUIRED_KEYS + OPTIONAL_KEYS])
    missing = F.filter(
        F.array(*[F.lit(k) for k in REQUIRED_KEYS]),
        lambda k: ~F.array_contains(F.coalesce(keys, F.array().cast("array<string>")), k),
    )
    checks = [(~doc.isNotNull(), F.lit("config is not a JSON object"))]
    checks.append((F.size(missing) > 0, F.concat(F.lit("missing keys: "), F.array_join(missing, ","))))
    for k in REQUIRED_KEYS + OPTIONAL_KEYS:
        t = json_type(doc[k])
        checks.append((t.isNotNull() & (t != "STRING"), F.lit(f"{k} is not a string")))
    unknown = F.array_sort(F.array_except(keys, known))
    checks.append((F.size(unknown) > 0, F.concat(F.lit("unknown keys: "), F.array_join(unknown, ","))))

    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(cond, text).otherwise(reason)

    def get(k):
        return F.when(F.col("reason").isNull(), F.try_variant_get(doc[k], "$", "string"))

    return (
        bindings.select("binding_id", json_fields("config", ", ".join(f"{k} variant" for k in REQUIRED_KEYS + OPTIONAL_KEYS)).alias("_doc"), "config")
        .withColumn("reason", reason)
        .select(
            "binding_id",
            F.col("reason").isNull().alias("valid"),
            get("airflow_dag").alias("dag_id"),
            get("airflow_task").alias("task_id"),
            get("airbyte_connection_id").alias("connection_id"),
            F.when(F.col("reason").isNull(), F.coalesce(get("airbyte_server_url"), F.lit(DEFAULT_SERVER_URL))).alias("server_url"),
            F.when(F.col("reason").isNull(), F.coalesce(get("environment"), F.lit(DEFAULT_ENVIRONMENT))).alias("environment"),
            "reason",
        )
    )


def valid_bindings(bindings: DataFrame) -> DataFrame:
    """Valid bindings only, without the validity columns."""
    return validate_bindings(bindings).filter("valid").drop("valid", "reason")
