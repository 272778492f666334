"""Fingerprints of texts by locally consistent parsing.

A text is cut into phrases at places that only the symbols nearby decide
(deterministic coin tossing), each phrase gets a name from its content, and
the names are parsed in the same way, level by level.  Equal passages so have
equal phrases inside, wherever they stand in their texts.  A fingerprint is a
small sample of the phrase names of one level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedline.llm.shingles import BYTE_HASHES, HASH_BASE, mix, powers, text_bytes
from feedline.llm.workers import bounded

LEVELS = 3  # phrases of about 30 bytes
SAMPLE = 64
_ONE = np.uint64(1)


def coin_toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each symbol twice the lowest bit that differs from the one before, plus that bit's value."""
    before = np.append(symbols[:1], symbols[:-1])
    before = np.where(first, ~symbols, before)
    differs = symbols ^ before
    lowest = differs & (~differs + _ONE)
    return np.uint64(2) * np.bitwise_count(lowest - _ONE).astype(np.uint64) + ((symbols & lowest) != 0)


def parse(names: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: the names of the phrases and the item of each; the names of an item are never parsed with another's.

    Runs of one name become a single name first, so neighbours differ.  After
    four tosses few labels are left, and a phrase starts at each local
    maximum: it has at least two names, and at most about a dozen.
    """
    if not len(names):
        return names, items
    new = np.append(True, (names[1:] != names[:-1]) | (items[1:] != items[:-1]))
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(names))).astype(np.uint64)
    names, items = np.where(lengths > 1, mix(names[starts] + lengths), names[starts]), items[starts]
    first = np.append(True, items[1:] != items[:-1])
    labels = names
    for _ in range(4):
        labels = coin_toss(labels, first)
    labels = labels.astype(np.int64)
    left = np.where(first, -1, np.append(-1, labels[:-1]))
    right = np.where(np.append(first[1:], True), -1, np.append(labels[1:], -1))
    cuts = np.flatnonzero(first | ((labels > left) & (labels > right)))
    ends = np.append(cuts[1:], len(names))
    # A polynomial over the names from each cut on; long arrays are taken from running totals.
    total = np.append(np.zeros(1, np.uint64), np.cumsum(names * powers(len(names)), dtype=np.uint64))
    back = powers(len(names) + 1, pow(HASH_BASE, -1, 1 << 64))
    return mix((total[ends] - total[cuts]) * back[cuts] + (ends - cuts).astype(np.uint64)), items[cuts]


def phrase_names(column: pa.Array, levels: int = LEVELS) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of ``levels`` levels of parsing, and the row of each."""
    data, offsets = text_bytes(column)
    names, items = BYTE_HASHES[data], np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for _ in range(levels):
        names, items = parse(names, items)
    return names, items


def samples(column: pa.Array) -> list[np.ndarray]:
    """The smallest different phrase names of each text, in order, as 32-bit numbers."""
    names, items = phrase_names(column)
    keys = np.unique(items.astype(np.uint64) << np.uint64(32) | names >> np.uint64(32))
    bounds = np.searchsorted(keys, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(32))
    return [keys[a:min(b, a + SAMPLE)].astype(np.uint32) for a, b in zip(bounds[:-1], bounds[1:])]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of phrases that two texts have in common; 1 for two empty texts."""
    union = np.union1d(a, b)[:SAMPLE]
    return float(np.isin(union, np.intersect1d(a, b, assume_unique=True)).mean()) if len(union) else 1.0


def fingerprint_text(sample: np.ndarray) -> str:
    """A sample in hexadecimal, eight digits a name."""
    return sample.astype(">u4").tobytes().hex()


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` with a fingerprint of each text column: ``columns`` maps text columns to new names.

    Equal texts have equal fingerprints; null counts as empty, whose
    fingerprint is empty.
    """
    kinds = "".join(f"`{c}` {kind}, " for c, kind in df.dtypes)
    names = df.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, next(iter(columns))):
            found = [pa.array(map(fingerprint_text, samples(batch[c])), pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*names, *columns.values()])

    return df.mapInArrow(add, kinds + ", ".join(f"`{c}` string" for c in columns.values()))


def fingerprint_likeness(a: str, b: str) -> float:
    """:func:`likeness` of two fingerprints as text."""
    return likeness(*(np.frombuffer(bytes.fromhex(x), ">u4").astype(np.uint32) for x in (a, b)))
