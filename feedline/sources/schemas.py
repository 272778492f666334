"""Explicit schemas of the input tables.

Readers never infer a schema: a column that changes type upstream fails
loudly at read time instead of silently changing query results.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(*spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


S, L, I, D, T, B = StringType(), LongType(), IntegerType(), DoubleType(), TimestampType(), BooleanType()

FEED_ITEMS = _fields(
    ("record_id", L), ("feed_name", S), ("extracted_at", T), ("guid", S), ("title", S),
    ("author", S), ("link", S), ("published", S), ("comments", S), ("description", S),
    ("categories", ArrayType(S)),
)

FEED_FETCHES = _fields(
    ("fetch_id", L), ("feed_name", S), ("fetched_at", T), ("http_status", I),
    ("content_type", S), ("body", S),
)

WORKSPACES = _fields(("workspace_id", S), ("name", S), ("data_residency", S), ("created_at", T))

SYNC_EXPORTS = _fields(("export_id", L), ("kind", S), ("object_id", S), ("exported_at", T), ("body", S))

TASK_BINDINGS = _fields(("binding_id", L), ("submitted_at", T), ("config", S))

PIPELINE_SPECS = _fields(("spec_id", L), ("submitted_at", T), ("doc", S))

DAG_TASKS = _fields(
    ("dag_id", S), ("task_id", S), ("operator", S), ("upstream_task_ids", ArrayType(S)),
    ("connection_id", S), ("dag_tags", ArrayType(S)),
)

NODE_COLUMN = _fields(("name", S), ("data_type", S), ("description", S))

MODEL_NODES = _fields(
    ("node_id", S), ("resource_type", S), ("package_name", S), ("name", S), ("layer", S),
    ("materialized", S), ("database", S), ("schema_name", S), ("alias", S), ("custom_schema", S),
    ("target_name", S), ("target_dataset", S), ("staging_dataset", S), ("original_file_path", S),
    ("depends_on", ArrayType(S)), ("columns", ArrayType(NODE_COLUMN)), ("tags", ArrayType(S)),
)

RUN_RESULTS = _fields(
    ("invocation_id", S), ("node_id", S), ("status", S), ("started_at", T), ("completed_at", T),
    ("execution_time", D), ("failures", L), ("rows_affected", L), ("message", S), ("thread_id", S),
)

CATALOG_COLUMNS = _fields(
    ("project_id", S), ("dataset_id", S), ("table_name", S), ("table_type", S),
    ("column_name", S), ("ordinal_position", I), ("data_type", S), ("description", S),
)

DAG_RUN_EVENTS = _fields(
    ("event_id", L), ("dag_id", S), ("run_id", S), ("task_id", S), ("state", S),
    ("try_number", I), ("event_ts", T), ("received_at", T),
)

CHANGE_LOG = _fields(
    ("log_offset", L), ("log_partition", I), ("entity_urn", S), ("entity_type", S), ("aspect", S),
    ("change_type", S), ("payload", S), ("emitted_at", T), ("run_id", S), ("emitter", S),
)

TABLES = {
    "feed_items": FEED_ITEMS,
    "feed_fetches": FEED_FETCHES,
    "workspaces": WORKSPACES,
    "sync_exports": SYNC_EXPORTS,
    "task_bindings": TASK_BINDINGS,
    "pipeline_specs": PIPELINE_SPECS,
    "dag_tasks": DAG_TASKS,
    "model_nodes": MODEL_NODES,
    "run_results": RUN_RESULTS,
    "catalog_columns": CATALOG_COLUMNS,
    "dag_run_events": DAG_RUN_EVENTS,
    "change_log": CHANGE_LOG,
}
