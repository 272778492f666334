"""Words, lines and shingles of whole Arrow columns as numpy arrays of 64-bit hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedline.llm.workers import BATCH_BYTES, worker_state

SHINGLE_WORDS = 5

HASH_BASE = 0x9E3779B97F4A7C15
BYTE_HASHES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: For loose comparison: lower case, any digit as 0, punctuation as a space.
_LOOSE = np.array([ord(chr(b).lower()) if chr(b).isalpha() and b < 128 else 48 if 48 <= b < 58 else b if b > 127 else 32
                   for b in range(256)], np.uint8)


class Words(NamedTuple):
    """Hashes of the words of some items, in order, and the item of each word."""

    hashes: np.ndarray
    items: np.ndarray
    n_items: int


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: int = HASH_BASE) -> np.ndarray:
    """``base ** 0`` to ``base ** (n - 1)``, modulo 2 ** 64."""
    known = worker_state("powers", dict)
    if base not in known or len(known[base]) < n:
        result = np.full(max(n, BATCH_BYTES + 2), base, np.uint64)
        result[0] = 1
        known[base] = np.cumprod(result)
    return known[base][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, and where each row starts; the last entry is the end. Null is empty."""
    column = pa.concat_arrays([column.fill_null("")]).cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def line_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each line of each row starts (and the end of all), the row of each line and its number in the row."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    rows = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, side="right") - 1])
    rows.sort()
    first = np.searchsorted(rows, np.arange(len(offsets) - 1))
    return np.append(starts, len(data)), rows, np.arange(len(rows)) - first[rows]


def word_edges(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends; a word also ends where an item does."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    begins = np.flatnonzero(inside & (edge[:-1] | np.append(True, ~inside[:-1])[:len(data)]))
    ends = np.flatnonzero(inside & (edge[1:] | np.append(~inside[1:], True)[:len(data)])) + 1
    return begins, ends


def hash_words(data: np.ndarray, starts: np.ndarray, loose: bool = False) -> Words:
    """Words of the items that begin at ``starts`` (whose last entry is the end of the data)."""
    if loose:
        data = _LOOSE[data]
    begins, ends = word_edges(data, starts)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_HASHES[data] * powers(len(data)), out=total[1:])
    back = powers(len(data) + 1, pow(HASH_BASE, -1, 1 << 64))
    hashes = mix((total[ends] - total[begins]) * back[begins])
    return Words(hashes, np.searchsorted(starts[:-1], begins, side="right") - 1, len(starts) - 1)


def shingles(words: Words, n: int = SHINGLE_WORDS) -> Words:
    """Hashes of all runs of ``n`` words; an item of fewer words has one shingle of them all."""
    hashes, items, n_items = words
    size = len(hashes)
    total = np.zeros(size, np.uint64)
    full = np.zeros(size, bool)
    for k in range(min(n, size)):
        same = items[k:] == items[:size - k]
        total[:size - k] = np.where(same, mix(total[:size - k] + hashes[k:]), total[:size - k])
        if k == n - 1:
            full[:size - k] = same
    first = np.append(True, items[1:] != items[:-1])[:size]
    few = np.bincount(items, minlength=n_items)[items] < n
    keep = full | (first & few)
    return Words(total[keep], items[keep], n_items)


def distinct(words: Words) -> tuple[Words, np.ndarray]:
    """Each item's different hashes, ordered by item and hash, and how often each occurs."""
    order = np.lexsort((words.hashes, words.items))
    hashes, items = words.hashes[order], words.items[order]
    new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (items[1:] != items[:-1]))[:len(hashes)])
    return Words(hashes[new], items[new], words.n_items), np.diff(np.append(new, len(hashes)))


def jaccard(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Exact similarity of the shingle sets of two text columns, row by row; 0 where both have no word."""
    sets = []
    for column in (left, right):
        sets.append(distinct(shingles(hash_words(*text_bytes(column))))[0])
    both = Words(np.concatenate([s.hashes for s in sets]), np.concatenate([s.items for s in sets]), sets[0].n_items)
    union, times = distinct(both)
    n = np.bincount(union.items, minlength=both.n_items)
    return np.bincount(union.items, weights=times == 2, minlength=both.n_items) / np.maximum(n, 1)


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` signature columns, as signed integers."""
    bands = []
    for band in range(signatures.shape[1] // rows):
        key = np.full(len(signatures), band + 1, np.uint64)
        for column in range(band * rows, (band + 1) * rows):
            key = mix(key + signatures[:, column])
        bands.append(key.view(np.int64))
    return np.column_stack(bands)
