"""Ranked search: the documents that best match each item of a query set, by exact integer scores.

Documents are searched in blocks.  The terms that a block's documents share with the query set, most frequent first,
form paths of a tree, so alike documents lie under common branches.  Every branch knows the most occurrences of each
term and the least length of its documents, which bounds the score of all of them; an item's search goes down the
promising branches and leaves out those that can't reach its best documents so far.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.llm.tables import read_benchmark, read_documents
from feedline.llm.workers import bounded

#: ASCII letters in lower case, digits and all bytes of other characters belong to terms; the rest parts them.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b > 127 or 48 <= b < 58 else 32
                   for b in range(256))
BRANCH = 32  # documents that are not parted further
BLOCK_CELLS = 1 << 23
ITEMS_AT_ONCE = 1000
UNITS = 1_000_000_000


class QuerySet(NamedTuple):
    """Items as term numbers and weights; terms are numbered from the most frequent on."""

    terms: dict[bytes, int]
    items: list[tuple[np.ndarray, np.ndarray]]
    n_docs: int
    n_terms: int


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text, repeats included."""
    return (text or "").encode().translate(TERM_BYTES).split()


def length_factor(n: int, n_docs: int, n_terms: int) -> int:
    """How much a document of ``n`` terms is discounted: 100 at the average length."""
    return 10 + 90 * n * n_docs // n_terms


def scores(counts: np.ndarray, factors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The score of each row of term counts."""
    return UNITS * counts // (1000 * counts + 8 * factors[:, None]) @ weights


class Branch(NamedTuple):
    """Documents ``low`` to ``high`` of a block, in order of their paths, and the numbers of the branches below."""

    low: int
    high: int
    below: list[int]


class DocumentTree:
    """A block of documents under the paths of their terms."""

    def __init__(self, counts: list[dict[int, int]], factors: list[int], width: int):
        paths = [sorted(found) for found in counts]
        self.order = sorted(range(len(paths)), key=paths.__getitem__)
        paths = [paths[i] for i in self.order]
        self.counts = np.zeros((len(paths), width), np.int64)
        sizes = [len(path) for path in paths]
        self.counts[np.repeat(np.arange(len(paths)), sizes), [t for path in paths for t in path]] = [
            counts[i][t] for i, path in zip(self.order, paths) for t in path]
        self.factors = np.array(factors, np.int64)[self.order]
        self.branches: list[Branch] = []
        self.grow(paths, 0, len(paths))
        # The most of each term and the least factor below each branch; a branch comes after those below it.
        self.most = np.zeros((len(self.branches), width), np.int64)
        self.least = np.zeros(len(self.branches), np.int64)
        for i, (low, high, below) in enumerate(self.branches):
            self.most[i] = self.most[below].max(axis=0) if below else self.counts[low:high].max(axis=0)
            self.least[i] = self.factors[low:high].min()

    def grow(self, paths: list[list[int]], low: int, high: int) -> int:
        """Add the branch of ``paths[low:high]``, parted where they part; few documents stay together."""
        work = [(low, high, False)]
        done: list[int] = []
        while work:
            low, high, parted = work.pop()
            if parted:
                n = parted
                below, done[len(done) - n:] = done[len(done) - n:], []
            elif high - low <= BRANCH or paths[low] == paths[high - 1]:
                below = []
            else:
                first, last = paths[low], paths[high - 1]
                depth = next((i for i, (a, b) in enumerate(zip(first, last)) if a != b), len(first))
                cuts, start = [low], low
                for i in range(low + 1, high):
                    if paths[i][depth:depth + 1] != paths[i - 1][depth:depth + 1]:
                        # Neighbouring twigs of few documents make one branch.
                        if i - cuts[-1] > BRANCH and start > cuts[-1]:
                            cuts.append(start)
                        if i - cuts[-1] > BRANCH:
                            cuts.append(i)
                        start = i
                if start > cuts[-1] and high - cuts[-1] > BRANCH:
                    cuts.append(start)
                cuts.append(high)
                work.append((low, high, len(cuts) - 1))
                work += [(a, b, False) for a, b in zip(cuts, cuts[1:])]
                continue
            self.branches.append(Branch(low, high, below))
            done.append(len(self.branches) - 1)
        return done[0]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple], keys: list, most: int) -> None:
        """Put the documents of this block that belong to an item's ``most`` best ones into the heap ``best``."""
        bounds = scores(self.most[:, terms], self.least, weights).tolist()
        work = [len(self.branches) - 1]
        while work:
            branch = work.pop()
            # A document of equal score may still come first by its id.
            if not bounds[branch] or len(best) == most and bounds[branch] < best[0][0]:
                continue
            low, high, below = self.branches[branch]
            if below:
                work += sorted(below, key=bounds.__getitem__)
                continue
            found = scores(self.counts[low:high, terms], self.factors[low:high], weights)
            least = best[0][0] if len(best) == most else 1
            for i in np.flatnonzero(found >= least).tolist():
                entry = (int(found[i]), *keys[self.order[low + i]])
                if len(best) < most:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)


def count_terms(docs: DataFrame, wanted: set[bytes]) -> Counter:
    """How many documents hold each wanted term; under 1 the documents with a term, under 2 all their terms."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in bounded(batches, "text"):
            for text in batch["text"].to_pylist():
                terms = terms_of(text)
                if terms:
                    found[1] += 1
                    found[2] += len(terms)
                    found.update(shared.value.intersection(terms))
        plain = [(None if isinstance(t, int) else t, t if isinstance(t, int) else 0, n) for t, n in found.items()]
        if plain:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*plain), (pa.binary(), pa.int32(), pa.int64()))], names=["term", "total", "n"])

    counted = docs.select("text").mapInArrow(count, "term binary, total int, n bigint").groupBy("term", "total").agg(
        F.sum("n").alias("n"))
    # At most one row per wanted term.
    return Counter({r["total"] or bytes(r["term"]): r["n"] for r in counted.collect()})


def search_block(docs: DataFrame, items: list[tuple[int | None, set[bytes]]], most: int) -> DataFrame:
    """``item_id, doc_id, score``: each task's best documents for each of some items."""
    spark = docs.sparkSession
    wanted = set().union(*(terms for _, terms in items))
    known = count_terms(docs, wanted)
    numbers = {t: i for i, t in enumerate(sorted(wanted, key=lambda t: (-known[t], t)))}
    weight = {t: math.floor(1000 * math.log((2 * known[1] + 2) / (2 * known[t] + 1))) for t in wanted}
    queries = []
    for _, terms in items:
        held = sorted((t for t in terms if known[t]), key=numbers.__getitem__)
        queries.append((np.array([numbers[t] for t in held], np.int64), np.array([weight[t] for t in held], np.int64)))
    query_set = spark.sparkContext.broadcast(QuerySet(numbers, queries, known[1], known[2]))
    item_ids = [item_id for item_id, _ in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, queries, n_docs, n_terms = query_set.value
        best: list[list[tuple]] = [[] for _ in queries]
        for keys, counts, factors in blocks(batches, terms, n_docs, n_terms):
            tree = DocumentTree(counts, factors, len(terms))
            for (held, weights), heap in zip(queries, best):
                if len(held):
                    tree.search(held, weights, heap, keys, most)
        rows = [(item_id, None if missing else -key, score)
                for item_id, heap in zip(item_ids, best) for score, missing, key in ((s, not k, d) for s, k, d in heap)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], names=["item_id", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def blocks(batches: Iterator[pa.RecordBatch], terms: dict[bytes, int], n_docs: int, n_terms: int
           ) -> Iterator[tuple[list, list[dict[int, int]], list[int]]]:
    """Keys, counts of the known terms and length factors of the documents that hold any, in blocks of bounded size.

    Keys order equal scores: greater ones, of smaller ids, come first, and a missing id comes last.
    """
    size = max(BRANCH, BLOCK_CELLS // max(1, len(terms)))
    keys, counts, factors = [], [], []
    for batch in bounded(batches, "text"):
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            words = terms_of(text)
            found = Counter(filter(None.__ne__, map(terms.get, words)))
            if found:
                keys.append((doc_id is not None, -(doc_id or 0)))
                counts.append(found)
                factors.append(length_factor(len(words), n_docs, n_terms))
                if len(keys) == size:
                    yield keys, counts, factors
                    keys, counts, factors = [], [], []
    if keys:
        yield keys, counts, factors


def best_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``most`` documents ``doc_id, text`` that match each item ``item_id, text`` best.

    Only documents with a score above 0 count, and equal scores rank by ascending ``doc_id``, null last.  Rows with one
    ``item_id`` are one item with the terms of all.  Repeated documents rank like any others.  Texts that are null or
    have no term match nothing; without documents or items the result is empty.  Items are searched
    ``ITEMS_AT_ONCE`` at a time, so memory doesn't grow with them; each such part reads ``docs`` twice.
    """
    grouped = items.groupBy("item_id").agg(F.collect_set("text").alias("texts")).toLocalIterator()
    found = docs.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    while part := [(row["item_id"], {t for text in row["texts"] for t in terms_of(text)}) for row in islice(grouped, ITEMS_AT_ONCE)]:
        found = found.union(search_block(docs, part, most))
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    # First within many parts of each item, so that no task gets the results of all tasks for one item.
    parts = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= most)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 documents closest to each benchmark item, to see which of them the corpus may give away."""
    return best_documents(read_documents(spark, tables_dir), read_benchmark(spark, tables_dir))
