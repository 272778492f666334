"""Helpers for code that runs inside Python tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BATCH_BYTES = 1024 * 1024


def worker_state(name: str, make: Callable[[], object]) -> object:
    """The value called ``name`` of this Python process, made on first use.

    Task code arrives by value, so its own globals last for one task only.
    What is costly to build (vocabularies, word caches) is kept in a module
    of the process instead and serves all of its later tasks.
    """
    module = sys.modules.setdefault("feedline_worker_state", types.ModuleType("feedline_worker_state"))
    if not hasattr(module, name):
        setattr(module, name, make())
    return getattr(module, name)


def bounded(batches: Iterator[pa.RecordBatch], column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose ``column`` holds at most ``most`` bytes.

    A longer text comes alone, so memory follows the longest text and not the
    number of rows in a batch.
    """
    for batch in batches:
        sizes = pa.compute.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        start = total = 0
        for row, size in enumerate(sizes.tolist()):
            if total + size > most and row > start:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += size
        if batch.num_rows > start:
            yield batch.slice(start)


def whole_groups(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    """The same rows, sorted by the integers ``columns``, in batches that hold all rows of each group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        groups = np.column_stack([batch[c].to_numpy() for c in columns])
        start = batch.num_rows - np.count_nonzero((groups == groups[-1]).all(axis=1))  # of the last group
        if start or held and [held[-1][c][-1].as_py() for c in columns] != groups[-1].tolist():
            yield pa.concat_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.concat_batches(held)
