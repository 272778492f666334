"""Change records: building, current state, reports and lineage diffs.

A change record sets one aspect of one entity.  The current value of an
aspect is its newest record, which replaces older ones whole; a ``DELETE``
winner removes the aspect.  "Newest" is the greatest ``(emitted_at,
log_offset, log_partition)``, computed as a hash aggregate of a struct
maximum, so it is independent of arrival order and combines partially on
the map side even for a hot entity.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from feedline.functions.text import is_json_object
from feedline.operators.ordering import with_sequence
from feedline.sources.schemas import CHANGE_LOG
from feedline.sources.tables import read_stored

KEEP_NULLS = {"ignoreNullFields": "false"}
#: The log partition of each job that writes change records.
LOG_PARTITIONS = {"connections": 0, "warehouse": 1, "models": 2, "runs": 3, "task runs": 4, "rollback": 5, "reconcile": 6}


def utc_instant(value):
    """A timestamp literal for ``value``: a ``datetime`` (naive means UTC) or text read as UTC.

    Casting text in Spark would read it in the session time zone; the change
    log's history points are UTC whatever the session says.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


ENTITY_ORDER = {"dataFlow": 0, "dataJob": 1}


def entity_change_records(flows: DataFrame, jobs: DataFrame) -> DataFrame:
    """One record per entity and aspect, flows numbered before jobs.

    Flows get ``dataFlowInfo``; jobs get ``dataJobInfo`` and
    ``dataJobInputOutput``.  Payloads are JSON text with nulls kept.
    """
    flow_records = flows.select(
        F.col("flow_urn").alias("entity_urn"), F.lit("dataFlow").alias("entity_type"),
        F.lit("dataFlowInfo").alias("aspect"),
        F.to_json(F.struct(F.col("flow_id").alias("name")), KEEP_NULLS).alias("payload"),
    )
    job_info = jobs.select(
        F.col("job_urn").alias("entity_urn"), F.lit("dataJob").alias("entity_type"), F.lit("dataJobInfo").alias("aspect"),
        F.to_json(F.struct(F.col("name"), F.lit("COMMAND").alias("type"), F.col("url").alias("externalUrl")), KEEP_NULLS).alias("payload"),
    )
    job_io = jobs.select(
        F.col("job_urn").alias("entity_urn"), F.lit("dataJob").alias("entity_type"), F.lit("dataJobInputOutput").alias("aspect"),
        F.to_json(F.struct(F.col("upstream_urns").alias("inputDatajobs"), F.col("outlet_urns").alias("outputDatasets")), KEEP_NULLS).alias("payload"),
    )
    records = flow_records.unionByName(job_info).unionByName(job_io)
    kind_rank = F.when(F.col("entity_type") == "dataFlow", 0).otherwise(1)
    return with_sequence(records.withColumn("_kind", kind_rank), [F.col("_kind"), F.col("entity_urn"), F.col("aspect")]).drop("_kind")


def read_change_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """All records of a change log folder; none if the folder does not exist yet."""
    return read_stored(spark, log_dir, CHANGE_LOG)


def log_records(records: DataFrame, log: DataFrame, emitter: str, run_id: str, emitted_at: dt.datetime | None = None) -> DataFrame:
    """``records`` with all columns of a change log, to follow those of ``log``.

    ``records`` has ``entity_urn, entity_type, aspect, payload``, one row per
    entity and aspect.  Every emitter has a log partition of its own, whose
    offsets continue from its last record.  All records are of one time.  What the same run has in the log already is left out, so a job
    retried under its run id adds only what is missing.
    """
    mine = log.where(F.col("log_partition") == LOG_PARTITIONS[emitter])
    last = mine.agg(F.max("log_offset")).first()[0]
    missing = records.join(mine.where(F.col("run_id") == run_id).select("entity_urn", "aspect"), ["entity_urn", "aspect"], "left_anti")
    return numbered_records(missing, emitter, run_id, 0 if last is None else last + 1, emitted_at)


def numbered_records(records: DataFrame, emitter: str, run_id: str, first_offset: int, emitted_at: dt.datetime | None = None) -> DataFrame:
    """``records`` with all columns of a change log and offsets from ``first_offset`` on.

    Records are upserts unless they have a ``change_type``.
    """
    if "change_type" not in records.columns:
        records = records.withColumn("change_type", F.lit("UPSERT"))
    numbered = with_sequence(records.select("entity_urn", "entity_type", "aspect", "payload", "change_type"), ["entity_urn", "aspect"],
                             "log_offset", first_offset)
    return numbered.withColumns({
        "log_partition": F.lit(LOG_PARTITIONS[emitter]), "run_id": F.lit(run_id),
        "emitter": F.lit(emitter), "emitted_at": F.lit(emitted_at or dt.datetime.now(dt.timezone.utc)),
    }).select(CHANGE_LOG.fieldNames())


def append_change_log(records: DataFrame, log_dir: str, emitter: str, run_id: str, emitted_at: dt.datetime | None = None) -> None:
    """Append records to a change log folder, in the form of :func:`log_records`.

    Different emitters may append at the same time; each should run once at a time.
    """
    log = read_change_log(records.sparkSession, log_dir)
    log_records(records, log, emitter, run_id, emitted_at).write.mode("append").parquet(log_dir)


def append_newest(records: DataFrame, log: DataFrame, log_dir: str, emitter: str, run_id: str) -> None:
    """Append records to ``log_dir`` as the newest of ``log``, which may hold times yet to come."""
    latest = log.agg(F.max(F.unix_micros("emitted_at"))).first()[0] or 0
    after = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=latest + 1)
    log_records(records, log, emitter, run_id, max(after, dt.datetime.now(dt.timezone.utc))).write.mode("append").parquet(log_dir)


def record_report(records: DataFrame) -> DataFrame:
    """Counts of flow records, job records and all records."""
    return records.agg(
        F.count_if(F.col("entity_type") == "dataFlow").alias("flow_records"),
        F.count_if(F.col("entity_type") == "dataJob").alias("job_records"),
        F.count(F.lit(1)).alias("total_records"),
    )


def distinct_records(log: DataFrame) -> DataFrame:
    """The log with each ``(log_partition, log_offset)`` record once (copies are identical)."""
    return log.dropDuplicates(["log_partition", "log_offset"])


def emit_report(log: DataFrame) -> DataFrame:
    """Records per entity type plus a total row (entity_type null), present even for an empty log.

    One rollup gives both the per-type counts and the total; a zero total is
    merged in so an empty log still reports 0.
    """
    spark = log.sparkSession
    counts = distinct_records(log).rollup("entity_type").agg(
        F.count(F.lit(1)).alias("records"), F.grouping_id().alias("total")
    )
    zero = spark.range(1).select(F.lit(None).cast("string").alias("entity_type"), F.lit(0).cast("bigint").alias("records"),
                                 F.lit(1).cast(counts.schema["total"].dataType).alias("total"))
    return (
        counts.unionByName(zero)
        .groupBy("entity_type", "total")
        .agg(F.sum("records").cast("bigint").alias("records"))
        .select("entity_type", "records")
    )


_NEWEST = ["emitted_at", "log_offset", "log_partition", "change_type", "entity_type", "payload"]


def newest_per_aspect(log: DataFrame, as_of=None) -> DataFrame:
    """The winning record of every ``(entity_urn, aspect)``, deletes included.

    Duplicate reads of a record are harmless: the maximum ignores copies.
    ``as_of`` limits the log to records emitted at or before that time.
    """
    if as_of is not None:
        log = log.filter(F.col("emitted_at") <= utc_instant(as_of))
    w = log.groupBy("entity_urn", "aspect").agg(F.max(F.struct(*_NEWEST)).alias("w"))
    return w.select("entity_urn", "aspect", *[F.col(f"w.{c}").alias(c) for c in _NEWEST])


def current_aspects(log: DataFrame, as_of=None) -> DataFrame:
    """Current value of every aspect whose newest record is an upsert."""
    return (
        newest_per_aspect(log, as_of)
        .filter(F.col("change_type") == "UPSERT")
        .select("entity_urn", "aspect", "entity_type", "payload", "emitted_at", "log_partition", "log_offset")
    )


# The two payload shapes that state lineage, read with one schema.
LINEAGE_PAYLOAD = StructType([
    StructField("upstreams", ArrayType(StructType([StructField("dataset", StringType())]))),
    StructField("outputDatasets", ArrayType(StringType())),
])


def aspect_lineage_edges(aspects: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lineage edges stated by current aspects.

    ``upstreamLineage``: every ``upstreams[].dataset`` to the entity;
    ``dataJobInputOutput``: the entity to every ``outputDatasets[]`` entry.
    Payloads that are not valid JSON, or lack the arrays, give no edges.
    ``keep`` lists extra columns carried onto each edge.  Both aspects are
    handled in one projection, so the input is computed once.
    """
    keep = keep or []
    p = F.when(is_json_object("payload"), F.from_json("payload", LINEAGE_PAYLOAD))
    urn = F.col("entity_urn")
    edges = (
        F.when(F.col("aspect") == "upstreamLineage",
               F.transform(p["upstreams"], lambda u: F.struct(u["dataset"].alias("src_urn"), urn.alias("dst_urn"))))
        .when(F.col("aspect") == "dataJobInputOutput",
              F.transform(p["outputDatasets"], lambda d: F.struct(urn.alias("src_urn"), d.alias("dst_urn"))))
    )
    return (
        aspects.select(*keep, F.explode(edges).alias("e"))
        .select("e.src_urn", "e.dst_urn", *keep)
        .filter(F.col("src_urn").isNotNull() & F.col("dst_urn").isNotNull())
        .distinct()
    )


def lineage_diff(log: DataFrame, t1, t2) -> DataFrame:
    """Edges present at ``t2`` but not ``t1`` (``added``) and the reverse (``removed``).

    One scan of the log: each aspect's winner as of ``t1`` and as of ``t2``
    are two conditional maxima of one aggregation; both states' edges are
    extracted together and a second aggregation per edge tells in which
    state it is present.
    """
    t1c, t2c = utc_instant(t1), utc_instant(t2)
    rec = F.struct(*_NEWEST)
    w = log.filter(F.col("aspect").isin("upstreamLineage", "dataJobInputOutput")).groupBy("entity_urn", "aspect").agg(
        F.max(F.when(F.col("emitted_at") <= t1c, rec)).alias("w1"),
        F.max(F.when(F.col("emitted_at") <= t2c, rec)).alias("w2"),
    )

    def upsert_payload(c):
        return F.when(F.col(f"{c}.change_type") == "UPSERT", F.col(f"{c}.payload"))

    states = w.select(
        "entity_urn", "aspect",
        F.inline(F.array(
            F.struct(F.lit(1).alias("state"), upsert_payload("w1").alias("payload")),
            F.struct(F.lit(2).alias("state"), upsert_payload("w2").alias("payload")),
        )),
    ).filter(F.col("payload").isNotNull())
    edges = aspect_lineage_edges(states, keep=["state"])
    present = edges.groupBy("src_urn", "dst_urn").agg(
        F.max(F.col("state") == 1).alias("at_t1"), F.max(F.col("state") == 2).alias("at_t2")
    )
    return present.filter(F.col("at_t1") != F.col("at_t2")).select(
        "src_urn", "dst_urn", F.when(F.col("at_t2"), "added").otherwise("removed").alias("change")
    )
