"""Removal of every byte inside a string of a given length that also starts elsewhere.

1. Each string of ``length`` bytes picks the smallest hash among its short
   substrings as its anchor.  Equal strings pick equal anchors, so only
   places with an anchor that occurs twice can hold a repeat.
2. The bytes around those places are gathered by anchor and sorted column by
   column: every round puts one more symbol in front of each row, and updates
   the order of the rows and the length of the prefix that neighbours share,
   as in the incremental construction of a Burrows-Wheeler transform.  A row
   that shares ``length`` bytes with a neighbour starts a repeat.
3. The repeats of each text are merged and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.shingles import HASH_BASE, BYTE_HASHES, mix, powers, text_bytes
from feedline.llm.tables import on_texts, read_documents
from feedline.llm.workers import BATCH_BYTES, bounded

ANCHOR_BYTES = 32
PLACE_BITS = np.uint64(32)


def anchors(data: np.ndarray, offsets: np.ndarray, length: int, size: int) -> tuple[np.ndarray, ...]:
    """Per anchor: its hash, its row, its position and the first and last start of the strings that picked it.

    A string's anchor is the leftmost of its smallest ``size``-byte hashes.
    """
    width = length - size + 1
    n = len(data) - length + 1
    if n < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_HASHES[data] * powers(len(data)), out=total[1:])
    hashes = mix((total[size:] - total[:-size]) * powers(len(data) + 1 - size, pow(HASH_BASE, -1, 1 << 64)))
    places = np.arange(len(hashes), dtype=np.uint64)
    values = np.full(-(-len(hashes) // width) * width, np.iinfo(np.uint64).max)
    values[:len(hashes)] = hashes >> PLACE_BITS << PLACE_BITS | places
    blocks = values.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(backward[:n], forward[width - 1:width - 1 + n])
    picked = (smallest & np.uint64((1 << 32) - 1)).astype(np.int64)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    starts = np.flatnonzero(np.arange(n) + length <= offsets[1:][rows])  # strings that end in their own row
    new = np.append(True, (picked[starts][1:] != picked[starts][:-1]) | (np.diff(rows[starts]) > 0))[:len(starts)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    at = picked[starts[first]]
    return hashes[at].view(np.int64), rows[starts[first]], at, starts[first], starts[last]


class Anchors(NamedTuple):
    """Places of anchors in some bytes: hash, row, position, and first and last start of the strings that picked it.

    Where equal parts follow each other closely, as in a long run of one character, one place stands for all of them;
    ``stops`` is then the end of the last one, else 0.
    """

    keys: np.ndarray
    rows: np.ndarray
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    stops: np.ndarray


def fold_runs(data: np.ndarray, found: tuple[np.ndarray, ...], length: int) -> Anchors:
    """``found`` anchors with those whose part equals the part before, at most ``length`` bytes away, folded into it."""
    keys, rows, at, first, last = found
    step = np.diff(first)
    alike = (np.diff(keys) == 0) & (np.diff(rows) == 0) & (np.diff(at) == step) & (np.diff(last) == step) & (step <= length)
    pairs = np.flatnonzero(alike)
    folded = np.zeros(len(keys), bool)
    # Neighbouring pairs of one distance are compared at once: the bytes against themselves, that far on.
    for group in np.split(pairs, np.flatnonzero((np.diff(pairs) > 1) | (np.diff(step[pairs]) != 0)) + 1):
        if len(group):
            start, stop, by = first[group[0]], last[group[-1]] + length, step[group[0]]
            wrong = np.flatnonzero(data[start:stop] != data[start + by:stop + by]) + start
            folded[group + 1] = np.searchsorted(wrong, first[group]) == np.searchsorted(wrong, last[group] + length)
    kept = np.flatnonzero(~folded)
    ends = np.append(kept[1:], len(keys))[:len(kept)] - 1
    return Anchors(*(x[kept] for x in found), np.where(ends > kept, last[ends] + length, 0))


def pieces(texts: pa.Array, length: int, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, int, Anchors]]:
    """Bytes, row offsets, place in the text and anchors of some texts; a text over the size of a batch comes in pieces.

    Pieces share the bytes of strings that start in one and end in the next, so every string is whole in one of them.
    """
    data, offsets = text_bytes(texts)
    if len(offsets) > 2 or len(data) <= BATCH_BYTES:
        yield data, offsets, 0, fold_runs(data, anchors(data, offsets, length, size), length)
        return
    for begin in range(0, len(data), BATCH_BYTES):
        piece = data[begin:begin + BATCH_BYTES + length - 1]
        ends = np.array([0, len(piece)])
        yield piece, ends, begin, fold_runs(piece, anchors(piece, ends, length, size), length)


def repeated_starts(rows: list[bytes], before: np.ndarray, length: int) -> np.ndarray:
    """Which columns of the aligned ``rows`` start a string of ``length`` bytes that another row has there too.

    ``before[i]`` bytes of row i stand before the column all rows share.  The
    result has one column per start, counted from the leftmost row's first.
    """
    shift = int(before.max()) - before
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    columns = int((shift + sizes).max())
    symbols = np.zeros((columns, len(rows)), np.uint16)  # bytes plus one; 0 is padding
    for row, part in enumerate(rows):
        symbols[shift[row]:shift[row] + sizes[row], row] = np.frombuffer(part, np.uint8) + np.uint16(1)
    order = np.arange(len(rows))
    shared = np.full(len(rows) + 1, 0, np.int32)  # with the row before in order; the last entry is a sentinel
    found = np.zeros((max(0, columns - length + 1), len(rows)), bool)
    for column in range(columns - 1, -1, -1):
        now = symbols[column][order]
        by_symbol = np.argsort(now, kind="stable")
        now = now[by_symbol]
        # Rows between two neighbours of the new order bound what the two share from the next column on.
        least = np.minimum.reduceat(shared, by_symbol + 1)
        shared[1:-1] = np.where((now[1:] == now[:-1]) & (now[1:] > 0), least[:-1] + 1, 0)
        shared[0] = shared[-1] = 0
        order = order[by_symbol]
        if column < len(found):
            long = shared >= length
            found[column, order] = long[:-1] | long[1:]
    return found


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """``text_id, copies, spans`` of the texts with repeats: byte spans ``start, stop``, possibly overlapping.

    ``docs`` has ``text_id, row_id, text``; rows of one ``text_id`` are copies, whose
    whole text is a repeat if it has ``length`` bytes.  Such texts have
    ``copies`` above 1.
    """
    size = min(ANCHOR_BYTES, max(1, length // 2))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            for _, offsets, begin, found in pieces(batch["text"], length, size):
                at = found.at - offsets[found.rows] + begin
                run = found.stops > 0  # a run has its anchor more than once; the second place is no real one
                rows = np.concatenate([found.rows, found.rows[run]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([found.keys, found.keys[run]])), batch["text_id"].take(pa.array(rows)),
                     pa.array(np.concatenate([at, -1 - at[run]]))], names=["key", "text_id", "at"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            wanted = batch["places"]
            owner = np.repeat(np.arange(len(wanted)), pa.compute.list_value_length(wanted).to_numpy(zero_copy_only=False))
            wanted = wanted.flatten().to_numpy()
            owner, wanted = owner[wanted >= 0], wanted[wanted >= 0]
            for data, offsets, begin, found in pieces(batch["text"], length, size):
                keep = np.isin(found.at, wanted + offsets[owner] - begin)
                keys, rows, at, first, last, stops = (x[keep] for x in found)
                whole, before = data.tobytes(), begin - offsets[rows]
                parts = [whole[a:b + length] for a, b in zip(first.tolist(), last.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), batch["text_id"].take(pa.array(rows)), pa.array(first + before), pa.array(at - first),
                     pa.array(parts, pa.binary()), pa.array(stops + before, mask=stops == 0)],
                    names=["key", "text_id", "start", "before", "part", "stop"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key; those of one key are compared together, small keys many at a time.

        Equal parts are held once, so a group of copies takes a few numbers per row.  A row with ``stop`` is a run of
        equal parts, repeated up to there whatever the others hold.
        """
        parts: dict[tuple[int, bytes], int] = {}
        owners, texts, starts, held, last = [], [], [], 0, None

        def spans() -> pa.RecordBatch:
            befores = np.fromiter((before for before, _ in parts), np.int64, len(parts))
            found = repeated_starts([part for _, part in parts], befores, length)
            shift = int(befores.max()) - befores
            copied = np.bincount(owners, minlength=len(parts)) > 1
            for i, (_, part) in enumerate(parts):
                if copied[i]:
                    found[shift[i]:shift[i] + len(part) - length + 1, i] = True
            row, column = np.nonzero(found.T)
            new = np.flatnonzero(np.append(True, (np.diff(row) > 0) | (np.diff(column) > 1))[:len(row)])
            end = np.append(new[1:], len(row)) - 1 if len(new) else new
            # Runs of each different part, then of each place that has it.
            runs = np.bincount(row[new], minlength=len(parts))
            owner = np.array(owners)
            place = np.repeat(np.arange(len(owner)), runs[owner])
            within = np.arange(len(place)) - np.repeat(np.cumsum(runs[owner]) - runs[owner], runs[owner])
            run = (np.cumsum(runs) - runs)[owner[place]] + within
            left = np.array(starts)[place] - shift[owner[place]]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.array(texts)[place]), pa.array(left + column[new][run]), pa.array(left + column[end][run] + length)],
                names=["text_id", "start", "stop"])

        for batch in batches:
            runs = batch.filter(pa.compute.is_valid(batch["stop"]))
            if runs.num_rows:
                yield runs.select(["text_id", "start", "stop"])
            batch = batch.drop_columns(["stop"])
            for key, text, start, before, part in zip(*(column.to_pylist() for column in batch.columns)):
                if key != last and held >= BATCH_BYTES:
                    yield spans()
                    parts, owners, texts, starts, held = {}, [], [], [], 0
                last = key
                owner = parts.setdefault((before, part), len(parts))
                held += len(part) if owner == len(parts) - 1 else 24
                owners.append(owner)
                texts.append(text)
                starts.append(start)
        if parts:
            yield spans()

    found = docs.select("text_id", "text").mapInArrow(find, "key bigint, text_id bigint, at bigint")
    place = F.xxhash64("text_id", "at")
    repeated = found.groupBy("key").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low <> high")
    places = found.join(repeated.select("key"), "key", "left_semi").groupBy("text_id").agg(F.collect_set("at").alias("places"))
    row = F.coalesce("row_id", F.lit((1 << 63) - 1))
    copies = docs.groupBy("text_id").agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("first_row"))
    # One copy speaks for all.  No equality here: the texts are then dealt out by text_id alone, as in cut_repeats,
    # and Spark shuffles them once for both joins.
    parts = docs.join(copies.join(places, "text_id"), "text_id").where(row <= F.col("first_row")).select(
        "text_id", "text", "places").mapInArrow(gather, "key bigint, text_id bigint, start bigint, before bigint, part binary, stop bigint")
    spans = parts.repartition("key").sortWithinPartitions("key").mapInArrow(
        compare, "text_id bigint, start bigint, stop bigint")
    spans = spans.groupBy("text_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    return copies.select("text_id", "copies").join(spans, "text_id", "left").where("copies > 1 or spans is not null")


def cut_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with ``kept`` (binary: the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte inside a string of ``length`` bytes that also starts anywhere
    else goes, whether in another text or the same; strings are judged on the
    input, so no occurrence is spared.  A null text counts as empty.  Columns
    of these names are replaced.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "text_id", "row_id")
    keyed = docs.withColumn("text_id", F.xxhash64(F.coalesce("text", F.lit("")))).withColumn("row_id", F.col("doc_id"))
    joined = keyed.join(repeated_spans(keyed, length), "text_id", "left")
    columns = docs.columns
    size = F.octet_length("text")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), size.cast("long").alias("stop")))
    spans = F.when((F.col("copies") > 1) & (size >= length), whole).otherwise(
        F.coalesce(F.array_sort("spans"), F.array().cast("array<struct<start:bigint,stop:bigint>>")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            kept, counts = [], []
            for text, spans in zip(batch["text"].fill_null("").cast(pa.binary()).to_pylist(), batch["_spans"].to_pylist()):
                parts, end, merged = [], 0, 0
                for span in spans:
                    if span["start"] > end or not merged:
                        parts.append(text[end:span["start"]])
                        merged += 1
                    end = max(end, span["stop"])
                parts.append(text[end:])
                kept.append(b"".join(parts))
                counts.append((len(text), len(text) - len(kept[-1]), merged))
            yield pa.RecordBatch.from_arrays(
                [*batch.select(columns).columns, pa.array(kept, pa.binary()), *[pa.array(x, pa.int64()) for x in zip(*counts)]],
                names=[*columns, "kept", "n_bytes", "n_removed", "n_spans"])

    schema = ", ".join(f"`{c}` {kind}" for c, kind in docs.dtypes)
    return joined.select(*columns, spans.alias("_spans")).mapInArrow(
        cut, f"{schema}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def drop_repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` without the bytes that :func:`cut_repeats` removes; a character cut in two leaves a replacement mark.

    All other columns stay, whatever their names; a null text stays null.
    """
    text = F.when(F.col("text").isNotNull(), F.make_valid_utf8(F.col("kept").cast("string")))
    return on_texts(docs, lambda docs: cut_repeats(docs, length).withColumn("text", text).select(docs.columns))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of every document, for strings of 200 bytes."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return cut_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
