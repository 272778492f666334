"""Edit distances of many pairs of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

CHUNK_PAIRS = 2048
CHUNK_CELLS = 8 * 1024 * 1024
CHUNK_CHARACTERS = 1024 * 1024


def without_common_start(a: str, b: str) -> tuple[str, str]:
    """What follows the longest common beginning of two texts."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return a[low:], b[low:]


def edit_distance(a: str, b: str, most: int | None = None) -> int:
    """The number of characters to change, add or remove between two texts; above ``most`` only that it is larger.

    A column of the usual table is held as two integers, which say where it steps up and down (Myers' bit vectors), so
    each character costs a few operations on whole columns.  Only the rows that ``most`` edits can reach are held; they
    move down by one with each character.  The distance is counted along the diagonal that ends in the last cell,
    where it never falls.
    """
    a, b = without_common_start(*sorted((a, b), key=len))
    a, b = without_common_start(a[::-1], b[::-1])
    more = len(b) - len(a)
    most = len(b) if most is None else min(most, len(b))
    if more > most:
        return more
    half = (most - more) // 2
    places, bit = {}, 1 << more + half
    for c in a:
        places[c] = places.get(c, 0) | bit
        bit <<= 1
    full, last = (1 << more + 2 * half + 1) - 1, 1 << half
    up, down, distance = full ^ ((1 << more + half) - 1), 0, 0
    for step, c in enumerate(b):
        same = places.get(c, 0) >> step & full
        level = (((same & up) + up) ^ up | same | down) & full
        right, left = down | (full ^ (level | up)), level & up
        if not level & last:
            distance += 1
            if distance > most:
                break
        moved = level >> 1
        up, down = left | (full ^ (moved | right)), moved & right
    return distance


def _near(a: list[np.ndarray], b: list[np.ndarray], most: np.ndarray, limbs: int, other: int) -> np.ndarray:
    """Whether each text of ``a`` is at most ``most`` edits from that of ``b``, which is as long or longer.

    As :func:`edit_distance`, for all pairs at once, with ``limbs`` integers of 64 bits for the rows of each; pairs leave
    when their distance is too large.  Both texts go on with the same character 0, which changes no distance;
    ``other`` is a character that neither has.
    """
    n, width = len(a), 64 * limbs
    more = np.array([len(y) - len(x) for x, y in zip(a, b)])
    half = (most - more) // 2
    steps = max(map(len, b))
    rows, columns = np.zeros((n, steps + width), a[0].dtype), np.zeros((n, steps), a[0].dtype)
    for i, start in enumerate((more + half).tolist()):
        rows[i, :start] = other
        rows[i, start:start + len(a[i])] = a[i]
        columns[i, :len(b[i])] = b[i]
    columns = np.ascontiguousarray(columns.T)
    first_bits = 64 * np.arange(limbs)[:, None]

    def bits_from(place: np.ndarray) -> np.ndarray:
        shift = np.clip(place - first_bits, 0, 64).astype(np.uint64)
        return np.where(shift < 64, np.uint64(2**64 - 1) << (shift & np.uint64(63)), np.uint64(0))

    up, down = bits_from(more + half), np.zeros((limbs, n), np.uint64)
    last = bits_from(half) ^ bits_from(half + 1)
    found, pairs, distance = np.zeros(n, bool), np.arange(n), np.zeros(n, np.int64)
    for step in range(steps):
        same = np.packbits((rows[:, step:step + width] == columns[step][:, None]).ravel(), bitorder="little").view("<u8")
        same = np.ascontiguousarray(same.reshape(-1, limbs).T)
        total = (same & up) + up
        carry = total[0] < up[0]
        for limb in range(1, limbs):
            over = total[limb] < up[limb]
            total[limb] += carry
            carry = over | (carry & (total[limb] == 0))
        level = (total ^ up) | same | down
        right, left = down | ~(level | up), level & up
        distance += np.bitwise_or.reduce(level & last, axis=0) == 0
        moved = level >> np.uint64(1)
        moved[:-1] |= level[1:] << np.uint64(63)
        up, down = left | ~(moved | right), moved & right
        if step % 32 == 31:
            keep = distance <= most
            if 4 * np.count_nonzero(keep) < 3 * len(keep):
                rows, columns, up, down, last = rows[keep], columns[:, keep], up[:, keep], down[:, keep], last[:, keep]
                pairs, distance, most = pairs[keep], distance[keep], most[keep]
                if not len(pairs):
                    break
    found[pairs] = distance <= most
    return found


def _steps(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``counts`` its place, as often as it says, and the numbers from 0 on."""
    places = np.repeat(np.arange(len(counts)), counts)
    return places, np.arange(len(places)) - (np.cumsum(counts) - counts)[places]


def word_edits(points: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Edits that turn text ``a`` into ``b``, pair by pair, word by word: as many as the edit distance or more.

    ``points`` has the characters of all texts, and ``sizes`` their lengths.  The first word becomes the first one of the
    other text, and so on.  Characters are changed in place; what one word or text has more is added.
    """
    ends = np.cumsum(sizes)
    spaces = np.flatnonzero(points == 32)
    counts = np.bincount(np.searchsorted(ends, spaces, side="right"), minlength=len(sizes)) + 2
    last = np.cumsum(counts) - 1
    first = last - counts + 1
    edges = np.zeros(int(counts.sum()), np.int64)  # of words: before the text, its spaces, its end
    inner = np.ones(len(edges), bool)
    inner[first] = inner[last] = False
    edges[first], edges[last], edges[inner] = ends - sizes - 1, ends, spaces
    edits = np.zeros(len(a), np.int64)
    parts = np.cumsum(np.minimum(sizes[a], sizes[b])) // CHUNK_CHARACTERS
    for some in np.split(np.arange(len(a)), np.flatnonzero(np.diff(parts)) + 1):
        at_a, at_b = first[a[some]], first[b[some]]
        words = np.minimum(counts[a[some]], counts[b[some]]) - 1
        edits[some] = ends[a[some]] - edges[at_a + words] + ends[b[some]] - edges[at_b + words]
        pair, word = _steps(words)
        at_a, at_b = at_a[pair] + word, at_b[pair] + word
        size_a, size_b = edges[at_a + 1] - edges[at_a], edges[at_b + 1] - edges[at_b]
        place, step = _steps(np.minimum(size_a, size_b) - 1)
        changed = points[edges[at_a][place] + 1 + step] != points[edges[at_b][place] + 1 + step]
        edits[some] += np.bincount(pair, np.abs(size_a - size_b), len(some)).astype(np.int64)
        edits[some] += np.bincount(pair[place[changed]], minlength=len(some))
    return edits


def within_edits(texts: pa.Array, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Whether the texts at ``a`` and ``b`` have an edit distance of at most ``most``, pair by pair."""
    used, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    texts, (a, b) = texts.take(pa.array(used)).to_pylist(), np.split(places, 2)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    known = np.zeros(int(points.max(initial=0)) + 1, bool)
    known[points] = True
    numbers = np.cumsum(known)
    other = int(numbers[-1]) + 1
    codes = np.split(numbers.astype(np.min_scalar_type(other))[points], np.cumsum(sizes)[:-1])
    a, b = np.where(sizes[a] <= sizes[b], a, b), np.where(sizes[a] <= sizes[b], b, a)
    found = np.zeros(len(a), bool)
    limbs = most // 64 + 1
    left = np.flatnonzero(sizes[b] - sizes[a] <= most)
    found[left] = word_edits(points, sizes, a[left], b[left]) <= most[left]
    left = left[~found[left]]
    left = left[np.lexsort((sizes[b[left]], limbs[left]))]
    for some in np.split(left, np.flatnonzero(np.diff(limbs[left])) + 1):
        while len(some):
            n = int(limbs[some[0]])
            chunk = some[:max(16 * n, min(CHUNK_PAIRS, CHUNK_CELLS // int(sizes[b[some[-1]]] + 64 * n)))]
            some = some[len(chunk):]
            if len(chunk) < 16 * n:  # too few for whole columns of pairs to pay
                found[chunk] = [edit_distance(texts[i], texts[j], m) <= m for i, j, m in zip(a[chunk], b[chunk], most[chunk].tolist())]
            else:
                found[chunk] = _near([codes[i] for i in a[chunk]], [codes[i] for i in b[chunk]], most[chunk], n, other)
    return found
