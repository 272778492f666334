"""Comparison of each row with the one before it, where one key may hold most rows.

A window over a whole key would sort all of its rows in one task.  Here time
is cut into parts of about equal size, a window covers one part of one key,
and a small table of parts carries what each part needs to know of the ones
before: their last value, or how many versions they began.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 64


def _in_parts(rows: DataFrame, keys: list[str], time: str, parts: int) -> DataFrame:
    """``rows`` with their key and part of time; equal times fall into one part, null into the first."""
    at = F.unix_micros(time)
    cuts = rows.agg(F.percentile_approx(at, [i / parts for i in range(1, parts)])).first()[0] or []
    part = sum((F.when(at >= cut, 1).otherwise(0) for cut in sorted(set(cuts))), F.lit(0))
    return rows.withColumns({"_key": F.struct(*keys), "_part": part})


def with_previous(rows: DataFrame, keys: list[str], order: list[str], value: str, parts: int = PARTS) -> DataFrame:
    """``rows`` with ``previous``: ``value``, a struct, of the row before in ``order`` within ``keys``, null for the first.

    ``order`` begins with a timestamp.  Null keys are keys like any other.
    """
    rows = _in_parts(rows, keys, order[0], parts)
    ends = rows.groupBy("_key", "_part").agg(F.max_by(value, F.struct(*order)).alias("_end"))
    before = ends.select("_key", "_part", F.lag("_end").over(Window.partitionBy("_key").orderBy("_part")).alias("_before"))
    part = Window.partitionBy("_key", "_part").orderBy(*order)
    return rows.join(before, ["_key", "_part"]).withColumn(
        "previous", F.when(F.row_number().over(part) == 1, F.col("_before")).otherwise(F.lag(value).over(part))
    ).drop("_key", "_part", "_before")


def with_latest(rows: DataFrame, keys: list[str], order: list[str], value: str, parts: int = PARTS) -> DataFrame:
    """``rows`` with ``latest``: the last ``value`` that is not null, up to the row itself, in ``order`` within ``keys``."""
    rows = _in_parts(rows, keys, order[0], parts)
    ends = rows.where(F.col(value).isNotNull()).groupBy("_key", "_part").agg(F.max_by(value, F.struct(*order)).alias("_end"))
    held = rows.select("_key", "_part").distinct().join(ends, ["_key", "_part"], "left")
    earlier = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("_key", "_part", F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    part = Window.partitionBy("_key", "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(before, ["_key", "_part"]).withColumn(
        "latest", F.coalesce(F.last(value, ignorenulls=True).over(part), "_before")).drop("_key", "_part", "_before")


def with_versions(rows: DataFrame, keys: list[str], order: list[str], value: str, parts: int = PARTS) -> DataFrame:
    """``rows`` with ``version``, which counts from 1 in ``order`` within ``keys`` and grows where ``value`` changes.

    ``repeated`` marks rows that equal the row before in all of ``order`` and ``value``: the same row read twice.
    """
    rows = _in_parts(rows, keys, order[0], parts)
    part = Window.partitionBy("_key", "_part").orderBy(*order)

    def as_before(column: Column) -> Column:
        return (F.row_number().over(part) > 1) & column.eqNullSafe(F.lag(column).over(part))

    rows = rows.withColumns({"_same": as_before(F.col(value)), "repeated": as_before(F.struct(*order, value)),
                             "_first": F.row_number().over(part) == 1})
    rows = rows.withColumn("_changes", F.sum((~F.col("_same") & ~F.col("_first")).cast("int")).over(part))
    place = F.struct(*order)
    ends = rows.groupBy("_key", "_part").agg(
        F.min_by(value, place).alias("begin"), F.max_by(value, place).alias("end"), F.max("_changes").alias("changes"))
    times = Window.partitionBy("_key").orderBy("_part")
    ends = ends.withColumn("new", (F.row_number().over(times) == 1) | ~F.col("begin").eqNullSafe(F.lag("end").over(times)))
    ends = ends.select("_key", "_part", (F.sum(F.col("changes") + F.col("new").cast("int")).over(times) - F.col("changes")).alias("_begun"))
    return rows.join(ends, ["_key", "_part"]).withColumn("version", (F.col("_begun") + F.col("_changes")).cast("int")).drop(
        "_key", "_part", "_same", "_first", "_changes", "_begun")
