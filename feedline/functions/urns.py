"""Catalog identifiers (URNs) for flows, jobs, datasets and tags.

Grammar:

    flow     urn:li:dataFlow:(<orchestrator>,<flow_id>,<env>)
    job      urn:li:dataJob:(<flow urn>,<job_id>)
    dataset  urn:li:dataset:(urn:li:dataPlatform:<platform>,<project.dataset.table>,<ENV>)

Builders use ``concat``, so any null part makes the URN null; nothing is
trimmed or case-folded, because sibling matching is exact string equality.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedline.functions.text import col_

DEFAULT_PLATFORM = "bigquery"
DATASET_ENV = "PROD"


def _lit_or_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def flow_urn(orchestrator, flow_id, env) -> Column:
    """``urn:li:dataFlow:(<orchestrator>,<flow_id>,<env>)``."""
    return F.concat(
        F.lit("urn:li:dataFlow:("), _lit_or_col(orchestrator), F.lit(","), col_(flow_id),
        F.lit(","), _lit_or_col(env), F.lit(")"),
    )


def job_urn(flow, job_id) -> Column:
    """``urn:li:dataJob:(<flow urn>,<job_id>)``."""
    return F.concat(F.lit("urn:li:dataJob:("), col_(flow), F.lit(","), col_(job_id), F.lit(")"))


def dataset_urn(name, platform=DEFAULT_PLATFORM, env=DATASET_ENV) -> Column:
    """``urn:li:dataset:(urn:li:dataPlatform:<platform>,<name>,<env>)``; env defaults to ``PROD``."""
    return F.concat(
        F.lit("urn:li:dataset:(urn:li:dataPlatform:"), _lit_or_col(platform), F.lit(","),
        col_(name), F.lit(","), _lit_or_col(env), F.lit(")"),
    )


def tag_urn(tag) -> Column:
    """``urn:li:tag:<tag>``."""
    return F.concat(F.lit("urn:li:tag:"), col_(tag))


# A URN part: non-empty, without ',', '(' or ')'.
_PART = r"([^,()]+)"
FLOW_PATTERN = rf"^urn:li:dataFlow:\({_PART},{_PART},{_PART}\)\z"
JOB_PATTERN = rf"^urn:li:dataJob:\(urn:li:dataFlow:\({_PART},{_PART},{_PART}\),{_PART}\)\z"
DATASET_PATTERN = rf"^urn:li:dataset:\(urn:li:dataPlatform:{_PART},{_PART},{_PART}\)\z"


def parse_urn(urn) -> Column:
    """Split a URN into ``entity_type, orchestrator, flow_id, job_id, platform, name, env``.

    Forms are matched on the whole string; a string matching none gives a
    struct of nulls.  Rebuilding a parsed URN gives the input back.
    """
    u = col_(urn)
    is_flow, is_job, is_ds = u.rlike(FLOW_PATTERN), u.rlike(JOB_PATTERN), u.rlike(DATASET_PATTERN)

    def part(pattern, idx, cond):
        return F.when(cond, F.regexp_extract(u, pattern, idx))

    return F.struct(
        F.when(is_flow, "dataFlow").when(is_job, "dataJob").when(is_ds, "dataset").alias("entity_type"),
        F.coalesce(part(FLOW_PATTERN, 1, is_flow), part(JOB_PATTERN, 1, is_job)).alias("orchestrator"),
        F.coalesce(part(FLOW_PATTERN, 2, is_flow), part(JOB_PATTERN, 2, is_job)).alias("flow_id"),
        part(JOB_PATTERN, 4, is_job).alias("job_id"),
        part(DATASET_PATTERN, 1, is_ds).alias("platform"),
        part(DATASET_PATTERN, 2, is_ds).alias("name"),
        F.coalesce(part(FLOW_PATTERN, 3, is_flow), part(JOB_PATTERN, 3, is_job),
                   part(DATASET_PATTERN, 3, is_ds)).alias("env"),
    )
