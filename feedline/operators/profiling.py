"""Column profiles and run-time summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEED_TEXT_COLUMNS = ["feed_name", "guid", "title", "author", "link", "published", "comments", "description"]


def _long_form(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value)`` rows: each profiled column of each row, nulls kept."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(pairs))


def profile(df: DataFrame, columns: list[str], exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Rows, nulls, distinct values, minimum and maximum of each column.

    Columns are unpivoted and profiled in one grouped aggregate.  The exact
    distinct count plans as a two-level aggregate (value dedup, then count),
    each level partially combined on the map side; ``exact=False`` uses a
    HyperLogLog++ sketch instead, whose relative standard deviation is
    ``rsd``.  Minimum and maximum compare strings by code point.
    """
    long = _long_form(df, columns)
    v = F.col("value")
    distinct = (
        F.count_distinct(v).alias("distinct_count") if exact
        else F.approx_count_distinct(v, rsd).cast("double").alias("distinct_estimate")
    )
    out = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(v.isNull()).alias("null_count"),
        distinct,
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )
    # Every column has its row, also in an empty table.
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    counts = ["row_count", "null_count", out.columns[3]]
    return names.join(out, "column_name", "left").fillna(0, counts).select("column_name", *counts, "min_value", "max_value")


def distinct_runs(results: DataFrame) -> DataFrame:
    """Run results with each ``(invocation_id, node_id)`` once (copies are identical)."""
    return results.dropDuplicates(["invocation_id", "node_id"])


def model_performance(results: DataFrame) -> DataFrame:
    """Per node: runs, errors, skips, total and largest run time, last completion."""
    r = distinct_runs(results)
    s = F.col("status")
    return r.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(s.isin("error", "fail")).alias("errors"),
        F.count_if(s == "skipped").alias("skipped"),
        F.sum("execution_time").alias("total_seconds"),
        F.max("execution_time").alias("max_seconds"),
        F.max("completed_at").alias("last_completed_at"),
    )


def duration_quantiles(results: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per node: non-skipped run count and estimated median and 95th-percentile run time.

    ``percentile_approx`` keeps a mergeable sketch per node, so a node with a
    long history is summarised without sorting it in one task; its rank
    error is at most ``runs / accuracy``.
    """
    r = distinct_runs(results).filter(F.col("status") != "skipped")
    q = r.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("execution_time", [0.5, 0.95], accuracy).alias("q"),
    )
    return q.select("node_id", "runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def feed_freshness(items: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per raw table: distinct records, newest load, records with a readable date, late records.

    A record is late when it was loaded more than ``late_after_hours`` after
    the instant its ``published`` text names.  Records are deduplicated by
    ``record_id`` first (one shuffle spread by record id), then counted per
    raw table with partial aggregation.
    """
    from feedline.functions.dates import rss_instant
    from feedline.functions.naming import raw_table

    recs = items.dropDuplicates(["record_id"]).select(
        raw_table("feed_name").alias("raw_table"), "extracted_at", rss_instant("published").alias("published_at")
    )
    late = F.col("extracted_at") > F.col("published_at") + F.expr(f"INTERVAL {int(late_after_hours)} HOURS")
    return recs.groupBy("raw_table").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("extracted_at").alias("newest_extracted_at"),
        F.count("published_at").alias("dated_records"),
        F.count_if(late).alias("late_records"),
    )


def failure_streaks(results: DataFrame) -> DataFrame:
    """Nodes whose latest runs failed: failed runs since the last success, and since when.

    Runs are deduplicated per ``(invocation_id, node_id)``; runs without a
    start time, skipped runs and warnings neither break nor extend a streak.
    Two aggregations and a node-level join, no per-node sort, so a node with
    a long history is never sorted in one task.
    """
    r = distinct_runs(results).filter(F.col("started_at").isNotNull())
    ok = F.col("status").isin("success", "pass")
    failed = F.col("status").isin("error", "fail")
    last_ok = r.groupBy("node_id").agg(F.max(F.when(ok, F.col("started_at"))).alias("last_success_at"))
    after = r.join(last_ok, "node_id").filter(
        failed & (F.col("last_success_at").isNull() | (F.col("started_at") > F.col("last_success_at")))
    )
    return after.groupBy("node_id", "last_success_at").agg(
        F.count(F.lit(1)).alias("streak"), F.min("started_at").alias("failing_since")
    ).select("node_id", "streak", "failing_since", "last_success_at")
