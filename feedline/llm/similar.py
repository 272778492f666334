"""Joins of similar items: candidates by shared keys, exact verification, groups by connected components.

Items are identified by 64-bit hashes of their content, so equal items are
one item from the start and large groups of copies cost nothing extra.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import ContextVar
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.llm.shingles import distinct, hash_words, jaccard, shingles, text_bytes
from feedline.llm.workers import bounded, whole_groups
from feedline.session import new_work_dir


PACK_BITS = 10  # of a key, which tell its pack
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders of the tables stored by the innermost :func:`finished` that is running.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read again, for what is costly to make and read more than once.

    The shuffle files of the write are deleted with its end: nothing reads them again.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, job)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("parquet.compression.codec.zstd.level", 1).parquet(folder, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    if (folders := _on_the_way.get()) is not None:
        folders.append(folder)
    return spark.read.schema(df.schema).parquet(folder)


def finished(make: Callable[[], DataFrame], job: str) -> DataFrame:
    """What ``make`` returns, stored; the tables that it stored on the way are deleted."""
    folders: list[str] = []
    token = _on_the_way.set(folders)
    try:
        made = make()
    finally:
        _on_the_way.reset(token)
    result = stored(made, job)
    jvm = result.sparkSession.sparkContext._jvm
    for folder in folders:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(result.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return result


def candidate_pairs(keys: DataFrame, close: Column | None = None) -> DataFrame:
    """Pairs ``a < b`` of items to compare, from rows ``id, key``, which are read twice.

    Within the items of one key, each is paired with the first and the last,
    so the pairs grow with the items and not with their square.  Every key has
    an order of its own (ids with the key's bits flipped), so an item meets
    other partners under each of its keys.  The two ends of a key are found by
    a grouping with map-side combining.  ``close`` may test the columns
    ``id`` and ``end`` of a pair.
    """
    place = F.col("id").bitwiseXOR(F.col("key"))
    ends = keys.groupBy("key").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low < high")
    ends = stored(ends, "ends")  # most keys occur once; the shuffle that tells makes room for the next
    met = keys.join(ends, "key").select(
        "id", F.explode(F.array(*[F.col(c).bitwiseXOR(F.col("key")) for c in ("low", "high")])).alias("end")).where("id <> end")
    if close is not None:
        met = met.where(close)
    return met.select(F.least("id", "end").alias("a"), F.greatest("id", "end").alias("b")).distinct()


def in_company(values: np.ndarray) -> np.ndarray:
    """Which of the sorted ``values`` have an equal neighbour."""
    same = values[1:] == values[:-1]
    return np.append(same, False)[:len(values)] | np.append(False, same)[:len(values)]


def shared_keys(parts: list[DataFrame]) -> DataFrame:
    """The different rows ``id, key`` whose key several ids have; no two of the ``parts`` have a key in common.

    ``key`` is a 64-bit hash, or several as binary.  Most keys have one id, and a shuffle of all keys tells
    which.  It takes one part at a time, so it stays small on disk, and moves keys in packs, which are far fewer rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch["id"].to_numpy(), batch["key"]
            if pa.types.is_binary(keys.type):
                ids = np.repeat(ids, pa.compute.binary_length(keys).to_numpy() // 8)
                keys = np.frombuffer(b"".join(keys.to_pylist()), np.int64)
            else:
                keys = keys.to_numpy()
            packs = (keys.view(np.uint64) >> np.uint64(64 - PACK_BITS)).astype(np.uint16)
            order = np.argsort(packs, kind="stable")
            sizes = np.bincount(packs, minlength=1 << PACK_BITS)
            used = np.flatnonzero(sizes)
            ends = pa.py_buffer(np.append(0, 8 * np.cumsum(sizes[used])).astype(np.int32))
            packed = [pa.Array.from_buffers(pa.binary(), len(used), [None, ends, pa.py_buffer(x[order])]) for x in (ids, keys)]
            yield pa.RecordBatch.from_arrays([pa.array(used), *packed], names=["pack", "ids", "keys"])

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task has all rows of its keys, 16 bytes each."""
        for batch in whole_groups(batches, ["pack"]):
            ids, keys = (np.frombuffer(b"".join(batch[c].to_pylist()), np.int64) for c in ("ids", "keys"))
            order = np.argsort(keys)
            order = order[in_company(keys[order])]
            order = order[np.lexsort((ids[order], keys[order]))]
            keys, ids = keys[order], ids[order]
            new = np.append(True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]))[:len(keys)]
            keys, ids = keys[new], ids[new]
            several = in_company(keys)
            yield pa.RecordBatch.from_arrays([pa.array(ids[several]), pa.array(keys[several])], names=["id", "key"])

    return reduce(DataFrame.union, [
        stored(keys.mapInArrow(pack, "pack bigint, ids binary, keys binary").repartition("pack").sortWithinPartitions("pack").mapInArrow(
            pick, "id bigint, key bigint"), "shared") for keys in parts])


def text_of_each(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """``id, text``: one text for each of the distinct ``ids``, stored.

    The ids of a task are hashed, so that the texts, which take far more room, need not be sorted.
    """
    return stored(texts.join(ids.hint("shuffle_hash"), "id", "left_semi").groupBy("id").agg(F.first("text").alias("text")), "texts")


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``a, b, text_a, text_b``: the pairs with one text ``id, text`` for each side."""
    pairs = stored(pairs, "pairs")
    texts = text_of_each(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), texts)
    return pairs.join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a").join(
        texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b").select("a", "b", "text_a", "text_b")


def similar_shingles(compared: DataFrame, least: float) -> DataFrame:
    """The pairs whose sets of word shingles have a Jaccard similarity of at least ``least``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text_a"):
            for part in bounded(iter([batch]), "text_b"):
                keep = pa.array(jaccard(part["text_a"], part["text_b"]) >= least)
                yield part.select(["a", "b"]).filter(keep)

    return compared.mapInArrow(verify, "a bigint, b bigint")


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node of the edges ``a -> b`` has either one edge to its root or only edges from others."""
    ends = edges.select(F.explode(F.array(F.struct("a", F.lit(1).alias("up")), F.struct(F.col("b").alias("a"), F.lit(0).alias("up"))))
                        .alias("x")).select("x.*")
    return ends.groupBy("a").agg(F.sum("up").alias("up"), F.count(F.lit(1)).alias("n")).where("up > 0 and n > 1").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """``id, root``: the smallest id connected with each id that occurs in the pairs ``a, b``.

    Alternates large-star and small-star steps until every id points at its
    root.  Each step is a grouping and a join; only one truth value a round
    reaches the driver.
    """
    edges = stored(pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    while not _is_star_forest(edges):
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("x")).select("x.*").where("a <> b").distinct()
        edges = stored(small, "links")
    roots = edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root").distinct())


def mixed_keys(keys: DataFrame, roots: DataFrame) -> DataFrame:
    """``key, id, root, n`` of the keys whose ``n`` items have several roots."""
    rooted = keys.join(roots, "id", "left").select("key", "id", F.coalesce("root", "id").alias("root"))
    mixed = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("n"))
    return rooted.join(mixed.where("low < high").select("key", "n"), "key")


def unsettled(keys: DataFrame, roots: DataFrame) -> DataFrame:
    """``id, root`` of the items that share a key with an item of another root."""
    return stored(mixed_keys(keys, roots).select("id", "root").distinct(), "unsettled")


def rarest_first(held: DataFrame) -> DataFrame:
    """``id, all``: the different elements of each item, from rows ``id, shingle``, as structs in one order for all items."""
    common = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    return held.join(common, "shingle").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("all"))


def rare_shingle_pairs(items: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Every pair ``a < b`` of ``items`` with different roots that can have a Jaccard similarity of ``least``.

    Two such sets share a shingle among the rarest of each: of n shingles,
    the first ``n - least * n + 1``.  Near
    copies of one text differ in their rare shingles, so few of them meet.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            found = distinct(shingles(hash_words(*text_bytes(batch["text"]))))[0]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(found.items)), pa.array(found.hashes.view(np.int64))], names=["id", "shingle"])

    held = text_of_each(items, texts).mapInArrow(emit, "id bigint, shingle bigint")
    ordered = rarest_first(held)
    size = F.size("all")
    rare = ordered.join(items, "id").select("id", "root", size.alias("size"), F.posexplode(
        F.slice("all", F.lit(1), size - F.ceil(size * least - 1e-6).cast("int") + 1)).alias("at", "x"))
    rare = stored(rare.select("id", "root", "size", "at", "x.shingle"), "rare")
    a, b = rare.alias("a"), rare.alias("b")
    # What follows the first shared shingle in both orders bounds how many they share.
    met = a.join(b, "shingle").where("a.id < b.id and a.root <> b.root").where(
        (F.least(F.expr("a.size - a.at"), F.expr("b.size - b.at")) + 1e-6) * (1 + least) >= least * F.expr("a.size + b.size"))
    return met.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def similar_text_groups(keys: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``id, root`` of the texts ``id, text`` linked by a Jaccard similarity of word shingles of at least ``least``.

    Rows ``id, key`` say which texts may be alike.  Most links come from
    comparing each with two others of its key.  Where a key then still holds
    several groups, links between them are searched by rare shingles, so no
    link between texts of one key is missed.
    """
    roots = finished(lambda: connected_components(similar_shingles(with_texts(candidate_pairs(keys), texts), least)), "roots")
    links = finished(lambda: similar_shingles(with_texts(
        rare_shingle_pairs(unsettled(keys, roots), texts, least), texts), least), "late-links")
    if links.isEmpty():
        return roots
    return connected_components(links.union(roots.select("id", "root")))


def item_keys(df: DataFrame, sign: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Rows ``id, key`` from ``sign``, which gives the ids of the items of a batch of texts and a row of keys for each."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            ids, keys = sign(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, keys.shape[1])), pa.array(keys.ravel())], names=["id", "key"])

    return df.mapInArrow(emit, "id bigint, key bigint")
