"""Periodic stretches of words: boilerplate, tables and broken pages that say the same over and over.

A run is a stretch of words that equals itself shifted by its period, at least three times over, and that no
neighbouring word extends.  Runs are read from a dictionary of basic factors: equal stretches of 1, 2, 4, 8... words get
equal names, each name made from two of the length before.  At the first such length that is not below the period,
every place of a run is followed by its next occurrence exactly one period later, and the last and first of these
places give the ends of the run.  So each run is found once, at one length, with its smallest period.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.llm.workers import bounded

LEAST_WORDS, LEAST_TIMES = 24, 3
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class Runs(NamedTuple):
    """Where runs start, how many words they have, and their periods, in order of start and period."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> Runs:
    """All runs of a sequence of word numbers; ``least_times`` is 3 or more.

    Places whose stretch occurs once can't be part of a longer repeat and drop out, so ordinary text is settled after
    a few lengths.
    """
    found = []
    places, keys, size = np.arange(len(words)), words.astype(np.int64), 1
    names = np.full(len(words), -1)
    while len(places) > 1:
        order = np.argsort(keys, kind="stable")
        places, keys = places[order], keys[order]
        again = keys[1:] == keys[:-1]
        distance = np.diff(places)
        near = np.flatnonzero(again & (distance <= size) & (distance > size // 2))
        found.append(progressions(places[near], distance[near], size))

        repeated = np.append(again, False) | np.append(False, again)
        names[:] = -1
        names[places[repeated]] = np.append(0, np.cumsum(~again))[repeated]
        places = np.sort(places[repeated])
        places = places[places + size < len(words)]
        places = places[names[places + size] >= 0]
        keys = names[places] * len(words) + names[places + size]
        size *= 2
    if not found:
        return Runs(*np.zeros((3, 0), np.int64))
    start, length, period = np.hstack(found)
    keep = length >= np.maximum(least_words, least_times * period)
    start, length, period = start[keep], length[keep], period[keep]
    order = np.lexsort((period, start))
    return Runs(start[order], length[order], period[order])


def progressions(places: np.ndarray, distance: np.ndarray, size: int) -> np.ndarray:
    """``start, length, period`` of each row of neighbouring places whose stretches of ``size`` words recur at one distance."""
    order = np.argsort(places)
    places, distance = places[order], distance[order]
    new = np.append(True, (np.diff(places) != 1) | (np.diff(distance) != 0))[:len(places)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(places))[:len(first)] - 1
    return np.vstack([places[first], places[last] - places[first] + size + distance[first], distance[first]])


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> DataFrame:
    """``docs`` with the runs of each ``text`` in ``runs``, and only the first period of each run left in ``text``.

    Words are what ASCII white space separates, numbered from 0; the kept ones are joined by one space.  A null text
    stays null and, like an empty one, has no runs.  Each row is treated by itself, so repeated rows give equal
    results; a column named ``runs`` is replaced and all others stay.
    """
    docs = docs.drop("runs")
    columns = docs.columns

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            split = [text.split() for text in batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()]
            edges = np.append(0, np.cumsum([len(words) for words in split]))
            runs = Runs(*np.zeros((3, 0), np.int64))
            if edges[-1]:
                # A word has another number in each text, so no run goes over the end of one.
                numbers = []
                following = count()
                for words in split:
                    number = defaultdict(following.__next__)
                    numbers.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
                runs = find_runs(np.concatenate(numbers), least_words, least_times)
            extra = np.zeros(edges[-1] + 1, np.int64)
            np.add.at(extra, runs.start + runs.period, 1)
            np.add.at(extra, runs.start + runs.length, -1)
            dropped = np.cumsum(extra) > 0
            row = np.searchsorted(edges, runs.start, side="right") - 1
            touched = set(row.tolist())
            texts = []
            for i, words in enumerate(split):
                if i in touched:
                    words = [w for w, gone in zip(words, dropped[edges[i]:edges[i + 1]].tolist()) if not gone]
                texts.append(b" ".join(words))
            ends = np.searchsorted(row, np.arange(len(split) + 1)).astype(np.int32)
            listed = pa.StructArray.from_arrays(
                [pa.array(runs.start - edges[row]), pa.array(runs.length), pa.array(runs.period)], ["start", "length", "period"])
            text = pa.array(texts, pa.binary(), mask=batch["text"].is_null().to_numpy(zero_copy_only=False)).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(text if c == "text" else batch[c] for c in columns), pa.ListArray.from_arrays(pa.array(ends), listed)],
                names=[*columns, "runs"])

    schema = T.StructType([*docs.schema.fields, *T._parse_datatype_string(f"runs {RUNS}").fields])
    return docs.mapInArrow(collapse, schema)


def summarise_runs(collapsed: DataFrame) -> DataFrame:
    """One row per document of :func:`collapse_runs`: how many runs, the most repetitive one, and digests for comparison.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of ``length / period``) belong to the run that
    repeats most often; of equal ones, the first, then the one of the shortest period.  They are null without runs.
    """
    # The runs are in order of start and period, and only a greater exponent takes the place of an earlier run.
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("_most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_most.start", "_most.length", "_most.period",
        F.expr("1000 * _most.length div _most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"))
