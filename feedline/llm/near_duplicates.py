"""Near-duplicate documents: MinHash, banding, exact verification and grouping.

Signatures follow ProbMinHash: the shingles of a text arrive in Poisson
processes whose rates are their weights, every arrival goes to a random
register, and a register keeps its first arrival.  A shingle stops once its
next arrival is later than all registers, so most are looked at once.  Two
registers agree with the probability Jaccard similarity of the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.shingles import Words, band_keys, distinct, hash_words, mix, shingles, text_bytes
from feedline.llm.similar import item_keys, similar_text_groups, stored
from feedline.llm.tables import on_texts, read_documents

BANDS, BAND_ROWS = 25, 5  # finds 99.99 % of the pairs of similarity 0.8


def prob_minhash(elements: Words, weights: np.ndarray, registers: int = BANDS * BAND_ROWS) -> np.ndarray:
    """A signature per item, from its different elements and their weights; 0 for an item without elements."""
    signatures = np.zeros(elements.n_items * registers, np.uint64)
    arrivals = np.full(elements.n_items * registers, np.inf)
    hashes, items, rates = elements.hashes, elements.items, weights.astype(np.float64)
    times, step = np.zeros(len(hashes)), 0
    while len(hashes):
        step += 1
        random = mix(hashes + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64)))
        times = times - np.log(((random >> np.uint64(11)) + 0.5) * 2.0**-53) / rates
        slots = items * registers + (mix(random) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(arrivals, slots, times)
        won = arrivals[slots] == times
        signatures[slots[won]] = hashes[won]
        latest = arrivals.reshape(-1, registers).max(axis=1)
        going = times < latest[items]
        hashes, items, rates, times = hashes[going], items[going], rates[going], times[going]
    return signatures.reshape(-1, registers)


def near_duplicate_groups(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with ``text_id`` and ``group_id``; texts with equal ``group_id`` are near-duplicates.

    Texts are linked when their sets of five-word shingles have a Jaccard
    similarity of at least ``least``, and groups are what links connect.
    Equal texts have one ``text_id`` and so one group.  A text without words
    (null, empty or blank) has a null ``group_id`` and belongs to no group.
    """
    docs = docs.withColumn("text_id", F.xxhash64("text")).withColumn("_words", F.col("text").rlike(r"[^\x20\x09-\x0D]"))

    def sign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        elements = distinct(shingles(hash_words(*text_bytes(batch["text"]))))[0]
        some = np.unique(elements.items)
        ids = batch["text_id"].to_numpy()
        # Links are defined by sets, so a shingle weighs the same however often it occurs.
        return ids[some], band_keys(prob_minhash(elements, np.ones(len(elements.hashes)))[some], BAND_ROWS)

    keys = stored(item_keys(docs.select("text_id", "text"), sign), "keys")
    roots = similar_text_groups(keys, docs.select(F.col("text_id").alias("id"), "text"), least)
    grouped = docs.join(roots.withColumnRenamed("id", "text_id"), "text_id", "left")
    return grouped.withColumn("group_id", F.when(F.col("_words"), F.coalesce("root", "text_id"))).drop("root", "_words")


def drop_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``.

    Documents without words are kept, as are all columns, whatever their names.  Of repeated ids, the text of the
    smallest hash stays.  An empty table stays empty.
    """

    def drop(docs: DataFrame) -> DataFrame:
        grouped = near_duplicate_groups(docs, least)
        first = grouped.where("group_id is not null").groupBy("group_id").agg(
            F.min_by(F.struct(*docs.columns), F.struct("doc_id", "text_id")).alias("row")).select("row.*")
        return first.union(grouped.where("group_id is null").select(*docs.columns))

    return on_texts(docs, drop)


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, class_id, class_size``: every document with the smallest id among its near-duplicates."""
    groups = near_duplicate_groups(read_documents(spark, tables_dir)).select("doc_id", "group_id")
    classes = groups.where("group_id is not null").groupBy("group_id").agg(
        F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return groups.join(classes, "group_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"))
