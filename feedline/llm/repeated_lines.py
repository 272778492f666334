"""Removal of lines that occur before, exactly or nearly: one occurrence of each group stays.

Two ways to find lines that are alike: MinHash of word pairs with edit similarity
for lines, and MinHash of longer word shingles for whole paragraphs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.edits import within_edits
from feedline.llm.shingles import (HASH_BASE, SHINGLE_WORDS, Words, band_keys, distinct, hash_words, line_starts, mix, powers,
                                   shingles, text_bytes, word_edges)
from feedline.llm.similar import (candidate_pairs, connected_components, finished, mixed_keys, shared_keys, similar_text_groups,
                                  stored, text_of_each, with_texts)
from feedline.llm.tables import read_documents
from feedline.llm.workers import BATCH_BYTES, bounded, whole_groups

BANDS, BAND_ROWS = 8, 3  # finds 99.7 % of the pairs of similarity 0.8
LINE_BANDS = 16  # finds 99.8 % of the lines of 13 words that differ in one; shorter ones share a key for certain
SHORT_WORDS = 12
PASSAGE_WORDS = 20
KEY_PARTS = 2  # columns that the keys of lines are dealt to, and compared by


def line_ids(words: Words) -> np.ndarray:
    """A hash of each item's word sequence, as signed integers."""
    counts = np.bincount(words.items, minlength=words.n_items)
    ends = np.cumsum(counts)
    place = np.arange(len(words.items)) - (ends - counts)[words.items]
    factors = powers(int(counts.max(initial=0)) + 1)
    total = np.append(np.zeros(1, np.uint64), np.cumsum(words.hashes * factors[place], dtype=np.uint64))
    return mix(total[ends] - total[ends - counts] + counts.astype(np.uint64)).view(np.int64)


def left_out_keys(words: Words, some: np.ndarray) -> np.ndarray:
    """Keys of the items ``some`` that have few words: all of them, and all but one, for each word.

    Two such lines that differ in one word, changed or added, have a key in common.  The rest is 0.
    """
    keys = np.zeros((len(some), SHORT_WORDS + 1), np.uint64)
    counts = np.bincount(words.items, minlength=words.n_items)
    starts = (np.cumsum(counts) - counts)[some]
    short = np.flatnonzero(counts[some] <= SHORT_WORDS)
    if len(short):
        places = np.arange(SHORT_WORDS)
        held = places < counts[some[short]][:, None]
        hashes = np.where(held, words.hashes[np.minimum(starts[short][:, None] + places, len(words.hashes) - 1)], np.uint64(0))
        factors = powers(SHORT_WORDS)
        there = hashes * factors
        moved = hashes * np.append(np.uint64(0), factors[:-1])  # one place further to the front
        before = np.cumsum(there, axis=1) - there
        after = moved.sum(axis=1, keepdims=True) - np.cumsum(moved, axis=1)
        keys[short, :-1] = np.where(held, mix(before + after), np.uint64(0))
        keys[short, -1] = mix(there.sum(axis=1))
    return keys.view(np.int64)


def line_keys(words: Words, some: np.ndarray) -> np.ndarray:
    """Keys of the items ``some``, of which lines with small edits share one: bands of word pairs, and more for short lines."""
    return np.hstack([minhash_keys(words, some, 2, LINE_BANDS), left_out_keys(words, some)])


def minhash_keys(words: Words, some: np.ndarray, size: int = SHINGLE_WORDS, bands: int = BANDS) -> np.ndarray:
    """Keys of the items ``some``: bands of the MinHash of their shingles of ``size`` words."""
    if not len(some):
        return np.zeros((0, bands), np.int64)
    elements = shingles(words, size)
    picked = np.isin(elements.items, some)
    hashes = elements.hashes[picked]
    counts = np.bincount(elements.items, minlength=elements.n_items)[some]
    factors = mix(np.arange(1, bands * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    signatures = np.column_stack([np.minimum.reduceat(hashes * f, np.cumsum(counts) - counts) for f in factors])
    return band_keys(signatures, BAND_ROWS)


def similar_lines(compared: DataFrame, least: float) -> DataFrame:
    """The pairs whose edit distance is at most ``1 - least`` of the longer text."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text_a", 4 * BATCH_BYTES):
            n = np.arange(batch.num_rows)
            keep = within_edits(pa.concat_arrays([batch["text_a"], batch["text_b"]]), n, n + len(n), batch["most"].to_numpy())
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    a, b = F.length("text_a"), F.length("text_b")
    near = compared.withColumn("most", F.floor(F.greatest(a, b) * (1 - least)).cast("long")).where(F.abs(a - b) <= F.col("most"))
    return near.mapInArrow(verify, "a bigint, b bigint")


def pair_marks(column: pa.Array) -> np.ndarray:
    """``8 * 64`` bits per text that tell how often pairs of neighbouring characters occur in it.

    Pairs are counted in 128 classes, and each count has 4 bits of which a step up or down changes one.  An edit
    takes away two pairs at most and adds two, so texts that are ``n`` edits apart differ in ``4 * n`` bits or fewer.
    """
    texts = column.fill_null("").to_pylist()
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    items = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    inside = items[1:] == items[:-1]
    classes = (mix((points[:-1] << np.uint64(32)) + points[1:]) >> np.uint64(57)).astype(np.int64)
    counts = np.bincount((items[:-1] * 128 + classes)[inside], minlength=len(texts) * 128)
    steps = np.array([0b0000, 0b0001, 0b0011, 0b0111, 0b1111, 0b1110, 0b1100, 0b1000], np.uint64)[counts % 8]
    return (steps.reshape(-1, 16) << np.arange(0, 64, 4, dtype=np.uint64)).sum(axis=1, dtype=np.uint64).view(np.int64).reshape(-1, 8)


def pairs_within(groups: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of places with the same value in the sorted ``groups``, about ``most`` at a time."""
    places = np.arange(len(groups))
    after = np.searchsorted(groups, groups, side="right") - places - 1
    ends = np.cumsum(after)
    start = 0
    while start < len(groups):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - after[start] + most, side="right")))
        n = after[start:stop]
        first = np.repeat(places[start:stop], n)
        yield first, first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(n) - n, n)
        start = stop


def missed_pairs(keys: DataFrame, roots: DataFrame, texts: DataFrame, least: float, few: int = 1000) -> DataFrame:
    """Every pair ``a < b`` of lines with a common key, different roots and an edit similarity of at least ``least``.

    Lines with a common key meet in one task and only pairs that are alike leave it.  Where more than ``few`` lines have a
    key, they are dealt to parts of about that size, and any two parts meet by themselves.  Lengths and
    :func:`pair_marks` rule out most pairs before texts are compared, and a pair is compared under one key only.
    """
    mixed = stored(mixed_keys(keys, roots), "mixed")
    lines = mixed.groupBy("id").agg(F.first("root").alias("root"), F.sort_array(F.collect_list(F.struct("key", "n"))).alias("keys"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            marks = pa.Array.from_buffers(pa.binary(64), batch.num_rows, [None, pa.py_buffer(pair_marks(batch["text"]))])
            yield pa.RecordBatch.from_arrays([*batch.columns, marks.cast(pa.binary())], names=[*batch.schema.names, "marks"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, ["key", "low", "high"]):
            ids, roots, key, low, high, part = (batch[c].to_numpy() for c in ("id", "root", "key", "low", "high", "part"))
            sizes = pa.compute.utf8_length(batch["text"]).to_numpy()
            marks = np.frombuffer(b"".join(batch["marks"].to_pylist()), np.uint64).reshape(-1, 8)
            shared = batch["keys"]
            counts = pa.compute.list_value_length(shared).to_numpy()
            held = np.arange(counts.max(initial=0)) < counts[:, None]
            smaller = np.zeros(held.shape, np.int64)
            smaller[held] = shared.flatten().to_numpy()
            held &= smaller < key[:, None]
            new = (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
            for a, b in pairs_within(np.append(0, np.cumsum(new))):
                most = np.floor(np.maximum(sizes[a], sizes[b]) * (1 - least) + 1e-6).astype(np.int64)
                keep = (roots[a] != roots[b]) & (np.abs(sizes[a] - sizes[b]) <= most) & ((part[a] != part[b]) | (low[a] == high[a]))
                a, b, most = a[keep], b[keep], most[keep]
                keep = np.bitwise_count(marks[a] ^ marks[b]).sum(axis=1, dtype=np.int64) <= 4 * most
                a, b, most = a[keep], b[keep], most[keep]
                before = np.zeros(len(a), bool)
                for i in range(held.shape[1]):
                    for_a = held[a, i]
                    before[for_a] |= ((smaller[b[for_a]] == smaller[a[for_a], i][:, None]) & held[b[for_a]]).any(axis=1)
                a, b, most = a[~before], b[~before], most[~before]
                keep = within_edits(batch["text"], a, b, most)
                found = np.sort(np.column_stack([ids[a[keep]], ids[b[keep]]]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    marked = texts.join(lines, "id").select("id", "root", "text", F.col("keys.key").alias("keys"), F.col("keys.n").alias("n"))
    marked = marked.mapInArrow(mark, "id bigint, root bigint, text string, keys array<bigint>, n array<bigint>, marks binary")
    parts = F.ceil(F.col("of.n") / few)
    dealt = marked.withColumn("of", F.explode(F.arrays_zip(F.col("keys").alias("key"), "n"))).withColumn(
        "part", F.pmod(F.xxhash64("id"), parts)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    group = [F.col("of.key"), F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")]
    return dealt.select(*group, "part", "id", "root", "text", "keys", "marks").repartition("key", "low", "high").sortWithinPartitions(
        "key", "low", "high").mapInArrow(compare, "a bigint, b bigint")


def similar_line_groups(keys: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``id, root`` of the lines ``id, text`` linked by an edit similarity of at least ``least``.

    Rows ``id, key`` say which lines may be alike.  Each is compared with two others of its key first; where a key
    then still holds several groups, all links between them are searched.
    """
    roots = finished(lambda: connected_components(similar_lines(with_texts(candidate_pairs(keys), texts), least)), "roots")
    links = finished(lambda: similar_lines(with_texts(missed_pairs(keys, roots, texts, least), texts), least), "late-links")
    if links.isEmpty():
        return roots
    return connected_components(links.union(roots.select("id", "root")))


def drop_repeats(docs: DataFrame, keys_of: Callable[[Words, np.ndarray], np.ndarray],
                 groups_of: Callable[[DataFrame, DataFrame], DataFrame], least_words: int, loose: bool) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, in order of ``doc_id`` and line.

    ``keys_of`` gives the keys of lines (0 is none), and ``groups_of`` the groups
    ``id, root`` of those that are alike, from rows ``id, key`` and ``id, text``.
    Lines under ``least_words`` words stay.  Adds ``n_lines`` and ``n_removed``.
    Rows equal in id and text are treated alike; a null text stays null.
    """
    docs = docs.withColumn("_text_id", F.xxhash64("text"))
    key_columns = [f"keys{part}" for part in range(KEY_PARTS)]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every line; the first of equal lines in a batch also has its text and keys."""
        for batch in bounded(batches, "text"):
            data, offsets = text_bytes(batch["text"])
            starts, rows, numbers = line_starts(data, offsets)
            words = hash_words(data, starts, loose)
            some = np.flatnonzero(np.bincount(words.items, minlength=words.n_items) >= least_words)
            ids, row = line_ids(words)[some], pa.array(rows[some])
            new = np.zeros(len(some), bool)
            new[np.unique(ids, return_index=True)[1]] = True
            keys, parts = keys_of(words, some[new]), []
            for part in range(KEY_PARTS):
                held = (keys != 0) & (keys % KEY_PARTS == part)
                sizes = np.zeros(len(some), np.int64)
                sizes[new] = held.sum(axis=1)
                ends = np.append(0, 8 * np.cumsum(sizes)).astype(np.int32)
                parts.append(pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(ends), pa.py_buffer(keys[held])]))
            texts = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
            texts = pa.compute.utf8_rtrim(texts.take(pa.array(some, mask=~new)), "\n").cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), batch["doc_id"].take(row), batch["_text_id"].take(row), pa.array(numbers[some]), texts, *parts],
                names=["id", "doc_id", "_text_id", "line", "text", *key_columns])

    def repeated() -> DataFrame:
        lines = stored(docs.where("text is not null").select("doc_id", "_text_id", "text").mapInArrow(
            sign, "id bigint, doc_id bigint, _text_id bigint, line bigint, text string, "
            + ", ".join(f"{c} binary" for c in key_columns)), "lines")
        keys = shared_keys([lines.select("id", F.col(c).alias("key")) for c in key_columns])
        texts = text_of_each(keys.select("id").distinct(), lines.where("text is not null").select("id", "text"))
        found = lines.join(groups_of(keys, texts), "id", "left").select(
            F.coalesce("root", "id").alias("root"), F.struct("doc_id", "_text_id", "line").alias("place"))
        first = found.groupBy("root").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first <> last")
        return found.join(first.select("root", "first"), "root").where("place <> first").select("place.*").groupBy(
            F.col("doc_id").alias("_doc_id"), "_text_id").agg(F.collect_set("line").alias("_removed"))

    removed = finished(repeated, "repeated")
    removed = removed.withColumnRenamed("_text_id", "_removed_id")
    joined = docs.drop("n_lines", "n_removed").join(
        removed, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_text_id") == F.col("_removed_id")), "left")
    split = F.split("text", "\n")
    # Line numbers as a set per document: the difference of two arrays is one hashed pass over the lines.
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("_removed").cast("array<int>"))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("_split", i)), "\n"))
    return joined.withColumn("_split", split).withColumns({
        "text": text,
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size("_split")).cast("long"),
        "n_removed": F.coalesce(F.size("_removed"), F.lit(0)).cast("long"),
    }).drop("_text_id", "_doc_id", "_removed_id", "_removed", "_split")


def passages(data: np.ndarray, starts: np.ndarray, least_words: int) -> tuple[np.ndarray, ...]:
    """Overlapping passages of the lines at ``starts``: a hash of their words, their line, first byte and end.

    Lines are cut before each word whose hash, taken with the next word, is the smallest among three neighbours on
    either side, so equal texts are cut alike wherever they stand.  A passage goes from a cut to the first one that is
    ``least_words`` or more words away.
    """
    words = hash_words(data, starts)
    begins, ends = word_edges(data, starts)
    n = len(begins)
    pairs = mix(words.hashes + mix(np.append(words.hashes[1:], np.uint64(0))[:n]))
    cut = np.ones(n, bool)
    for k in range(1, min(4, n)):
        cut[k:] &= pairs[k:] < pairs[:-k]
        cut[:-k] &= pairs[:-k] <= pairs[k:]
    cut |= np.append(True, words.items[1:] != words.items[:-1])[:n]
    cuts = np.append(np.flatnonzero(cut), n)
    first = cuts[:-1]
    line_end = np.cumsum(np.bincount(words.items, minlength=words.n_items))[words.items[first]]
    last = cuts[np.minimum(np.searchsorted(cuts, first + least_words), len(cuts) - 1)]
    keep = (last <= line_end) & (last - first >= least_words)
    first, last, line_end = first[keep], last[keep], line_end[keep]
    total = np.append(np.zeros(1, np.uint64), np.cumsum(words.hashes * powers(n), dtype=np.uint64))
    hashes = mix((total[last] - total[first]) * powers(n + 1, pow(HASH_BASE, -1, 1 << 64))[first] + (last - first).astype(np.uint64))
    stop = np.where(last == line_end, ends[last - 1], np.append(begins, len(data))[last])
    return hashes.view(np.int64), words.items[first], begins[first], stop


def without_spans(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """``text`` without the sorted ``spans``, and how many separate ones they are; a line with nothing left goes too."""
    kept, end, merged = bytearray(), 0, []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], span["stop"])
        else:
            merged.append([span["start"], span["stop"]])
    for start, stop in merged:
        kept += text[end:start]
        end = stop
        if text[stop:stop + 1] in (b"", b"\n"):
            kept = kept.rstrip(b" ")
            if not kept or kept.endswith(b"\n"):
                end += 1
                if stop == len(text):
                    kept = kept[:-1]
    return bytes(kept + text[end:]), len(merged)


def drop_repeated_passages(docs: DataFrame, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs``, which are read twice, without passages inside lines that occur before, word for word.

    Of a repeated text of 50 words or more, all but a few words at its ends goes.  What goes counts in ``n_removed``.
    """
    docs = docs.withColumn("_text_id", F.xxhash64("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            data, offsets = text_bytes(batch["text"])
            starts, rows, _ = line_starts(data, offsets)
            ids, lines, start, stop = passages(data, starts, least_words)
            row = rows[lines]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), batch["doc_id"].take(pa.array(row)), batch["_text_id"].take(pa.array(row)),
                 pa.array(start - offsets[row]), pa.array(stop - offsets[row])],
                names=["id", "doc_id", "_text_id", "start", "stop"])

    found = stored(docs.where("text is not null").select("doc_id", "_text_id", "text").mapInArrow(
        find, "id bigint, doc_id bigint, _text_id bigint, start bigint, stop bigint"), "passages")
    place = F.struct("doc_id", "_text_id", "start")
    first = found.groupBy("id").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    spans = found.join(first.select("id", "first"), "id").where(place != F.col("first")).groupBy(
        F.col("doc_id").alias("_doc_id"), F.col("_text_id").alias("_cut_id")).agg(
        F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("_spans"))
    joined = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_text_id") == F.col("_cut_id")), "left")
    columns = [c for c in docs.columns if c not in ("text", "n_removed", "_text_id")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            texts, counts = batch["text"].cast(pa.binary()).to_pylist(), batch["n_removed"].to_pylist()
            for i, spans in enumerate(batch["_spans"].to_pylist()):
                if spans:
                    texts[i], n = without_spans(texts[i], spans)
                    counts[i] += n
            yield pa.RecordBatch.from_arrays(
                [*batch.select(columns).columns, pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
                names=[*columns, "text", "n_removed"])

    kinds = dict(docs.dtypes)
    schema = "".join(f"`{c}` {kinds[c]}, " for c in columns)
    return joined.select(*columns, "text", "n_removed", "_spans").mapInArrow(
        cut, f"{schema}text string, n_removed bigint").select([c for c in docs.columns if c != "_text_id"])


def drop_fuzzy_lines(docs: DataFrame, least: float = 0.9) -> DataFrame:
    """``docs`` without repeated lines of three words or more, alike up to case, digits, punctuation and small edits."""
    return drop_repeats(docs, line_keys, lambda keys, texts: similar_line_groups(keys, texts, least), 3, loose=True)


def drop_repeated_paragraphs(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` without repeated paragraphs and passages.

    Paragraphs are lines of five words or more and repeat when their shingle sets have similarity ``least``.  Then
    passages repeated inside the lines left go, so long lines and texts without line breaks are covered as well.
    """
    kept = finished(lambda: drop_repeats(
        docs, minhash_keys, lambda keys, texts: similar_text_groups(keys, texts, least), SHINGLE_WORDS, loose=False), "paragraphs")
    return drop_repeated_passages(kept)


def documents_without_fuzzy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, n_lines, n_removed, text``: every document after line deduplication."""
    return drop_fuzzy_lines(read_documents(spark, tables_dir)).select("doc_id", "n_lines", "n_removed", "text")


def documents_without_repeated_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, n_lines, n_removed, text``: every document after paragraph deduplication."""
    return drop_repeated_paragraphs(read_documents(spark, tables_dir)).select("doc_id", "n_lines", "n_removed", "text")
