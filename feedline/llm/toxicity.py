"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight, each term has a vector, and two terms of one text add the product of theirs.  So the model learns
what only a pair gives away, such as an insult beside the mention of a group, which single weights miss.  Terms are
words and their beginnings, so endings that were never seen don't hide a known stem.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.llm.similar import stored
from feedline.llm.tables import read_documents, read_labels
from feedline.llm.workers import bounded, worker_state

WORD = re.compile(r"\w+")
BUCKETS = 1 << 20
BEGINNINGS = (3, 4, 5, 6)
CACHED_WORDS = 1_000_000
TOXIC = 0.7


class PairModel(NamedTuple):
    """A bias, and a weight and a vector for each known term, whose rows ``rows`` finds by the term's bucket."""

    bias: float
    rows: dict[int, int]
    weights: np.ndarray
    vectors: np.ndarray


def word_terms(word: str) -> set[int]:
    """The buckets of a word and its beginnings."""
    return {zlib.crc32(part.encode()) % BUCKETS for part in (word + " ", *(word[:n] for n in BEGINNINGS if n <= len(word)))}


def text_terms(text: str | None) -> set[int]:
    """The buckets of all terms of a text."""
    return set().union(*map(word_terms, set(WORD.findall((text or "").lower()))))


def training_rows(docs: DataFrame, labels: DataFrame, texts_per_label: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Labels, terms and weights of at most ``texts_per_label`` different texts of each label.

    Equal texts are one, however many rows they have, and toxic if any of them is; they are picked by a hash of the
    text.  A text has no more terms than there are buckets, so what reaches the driver is bounded.
    """
    judged = labels.where("toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic") > 0).alias("toxic"))
    texts = stored(docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_id")).join(
        judged, "doc_id").groupBy("text_id").agg(F.max("toxic").alias("toxic")), "judged-texts")
    sizes = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    picked = {r["text_id"]: float(toxic) for toxic in sizes
              for r in texts.where(F.col("toxic") == toxic).orderBy("text_id").limit(texts_per_label).collect()}
    wanted = docs.sparkSession.createDataFrame([(i,) for i in picked], "text_id bigint")
    held = docs.withColumn("text_id", F.xxhash64("text")).join(F.broadcast(wanted), "text_id").select("text_id", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in bounded(batches, "text"):
            rows = {i: text for i, text in zip(batch["text_id"].to_pylist(), batch["text"].to_pylist()) if i not in seen}
            seen.update(rows)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(rows), pa.int64()), pa.array([list(text_terms(t)) for t in rows.values()], pa.list_(pa.int32()))],
                    names=["text_id", "terms"])

    found = held.mapInArrow(read, "text_id bigint, terms array<int>").groupBy("text_id").agg(
        F.first("terms").alias("terms")).orderBy("text_id").collect()
    toxic = np.array([picked[r["text_id"]] for r in found])
    share = {float(label): n / max(1, (toxic == label).sum()) for label, n in sizes.items()}
    return toxic, [np.array(r["terms"], np.int64) for r in found], np.array([share[label] for label in toxic])


def telling_terms(toxic: np.ndarray, texts: np.ndarray, terms: np.ndarray, least_texts: int, least_score: float) -> np.ndarray:
    """The terms whose share of toxic texts differs from that of the others by more than chance."""
    held = [np.bincount(terms, weights=toxic[texts] == label, minlength=BUCKETS) for label in (0, 1)]
    sizes = [max(1, (toxic == label).sum()) for label in (0, 1)]
    share = (held[0] + held[1]) / sum(sizes)
    spread = np.sqrt(share * (1 - share) * (1 / sizes[0] + 1 / sizes[1])) + 1e-12
    return np.flatnonzero((abs(held[1] / sizes[1] - held[0] / sizes[0]) > least_score * spread) & (held[0] + held[1] >= least_texts))


def fit(toxic: np.ndarray, texts: np.ndarray, terms: np.ndarray, n_terms: int, weights: np.ndarray, size: int, rounds: int,
        decay: float = 1e-5, step: float = 0.05) -> tuple[float, np.ndarray]:
    """The bias and, per term, its weight and vector, by gradient descent on the weighted log-loss.

    ``texts`` and ``terms`` list which text holds which term.
    """
    weights = weights / weights.sum()
    values = np.random.default_rng(0).normal(0, 0.01, (n_terms + 1, size + 1))
    values[:, 0] = 0  # the last row's weight is the bias
    mean, square = np.zeros_like(values), np.zeros_like(values)

    def total(groups: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        return np.column_stack([np.bincount(groups, weights=column, minlength=n) for column in rows.T])

    for turn in range(1, rounds + 1):
        own = values[terms]
        sums = total(texts, own, len(toxic))
        squares = np.bincount(texts, weights=(own[:, 1:] ** 2).sum(axis=1), minlength=len(toxic))
        error = (chance(values[-1, 0] + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2) - toxic) * weights
        slope = np.column_stack([np.ones(len(texts)), sums[texts, 1:] - own[:, 1:]]) * error[texts, None]
        slope = np.vstack([total(terms, slope, n_terms), np.append(error.sum(), np.zeros(size))]) + decay * values
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        values = values - step * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
    return float(values[-1, 0]), values[:-1]


def chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, texts_per_label: int = 2000, size: int = 4, rounds: int = 200,
          least_texts: int = 5, least_score: float = 4) -> PairModel:
    """A model from documents ``doc_id, text`` and their labels ``doc_id, toxic``, of which some may be missing or repeated.

    It is fitted on up to ``texts_per_label`` different texts of each label, weighted so that toxic ones are as likely
    as among all labelled texts.  Without labels every text scores 0.
    """
    toxic, held, weights = training_rows(docs, labels, texts_per_label)
    if not len(toxic):
        return PairModel(-30.0, {}, np.zeros(0), np.zeros((0, size)))
    texts, terms = np.repeat(np.arange(len(held)), list(map(len, held))), np.concatenate(held)
    known = telling_terms(toxic, texts, terms, least_texts, least_score)
    keep = np.isin(terms, known)
    bias, values = fit(toxic, texts[keep], np.searchsorted(known, terms[keep]), len(known), weights, size, rounds)
    return PairModel(bias, dict(zip(known.tolist(), range(len(known)))), values[:, 0], values[:, 1:])


class KnownTerms(dict):
    """The rows of the model's terms in each word; most words have none."""

    def __init__(self, rows: dict[int, int]):
        self.rows = rows

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = tuple(self.rows[term] for term in word_terms(word) if term in self.rows)
        return found


def score_toxicity(docs: DataFrame, model: PairModel) -> DataFrame:
    """``docs`` with ``score``, the chance that each whole ``text`` is toxic, and ``predicted``, 1 from 0.7 on.

    A text without known terms, such as a null or empty one, gets the model's base rate.  Columns of these names are
    replaced; repeated rows get equal scores.
    """
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    state = f"toxic_terms_{shared._jbroadcast.id()}"

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, rows, weights, vectors = shared.value
        known = worker_state(state, lambda: KnownTerms(rows))
        for batch in bounded(batches, "text"):
            logits = []
            for text in batch["text"].to_pylist():
                # In order, so that equal texts have equal sums.
                held = sorted({row for word in set(WORD.findall((text or "").lower())) for row in known[word]})
                own = vectors[held]
                logits.append(bias + weights[held].sum() + ((own.sum(axis=0) ** 2).sum() - (own ** 2).sum()) / 2)
            score = chance(np.array(logits))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), pa.array((score >= TOXIC).astype(np.int32))],
                                             names=[*batch.schema.names, "score", "predicted"])

    return docs.mapInArrow(predict, T.StructType([*docs.schema.fields]).add("score", "double").add("predicted", "integer"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a third of them, by a hash of the id, is held out of training."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(docs.where(~held_out), read_labels(spark, tables_dir))
    return score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
