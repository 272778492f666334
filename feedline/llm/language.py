"""Language identification with unigram piece models.

Each language has its own probabilities over one fixed public vocabulary.  A
word's probability sums over all its segmentations into pieces (forward
algorithm), and a text's is the product over its words.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.llm.tables import read_documents
from feedline.llm.workers import bounded, worker_state

MARK = "▁"
UNDETERMINED = "und"
LETTER_OR_SIGN = re.compile(r"[^\W\d_]")
CACHED_WORDS = 400_000
WIDTH = 32  # longer words are scored in parts of this many characters
BASE = np.uint64(0x9E3779B97F4A7C15)
UNSEEN = 1e-7  # probability of a character outside the vocabulary


def has_letter(text: str) -> bool:
    """Whether a text has a letter; number signs such as ² and Ⅷ are none."""
    return any(match[0].isalpha() for match in LETTER_OR_SIGN.finditer(text))


class PieceModel(NamedTuple):
    """Piece probabilities: one row per piece, one column per language."""

    languages: list[str]
    pieces: list[str]
    probabilities: np.ndarray


def train(labelled: DataFrame, model_file: str, rows_per_language: int = 2000, smoothing: float = 0.1) -> PieceModel:
    """Piece probabilities from texts with a known language (columns ``text, lang``).

    About ``rows_per_language`` texts of each language are used, picked by
    a hash of the whole row.  Rows without text or language are passed over.
    """
    import sentencepiece

    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    with open(model_file, "rb") as file:
        content = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    languages = sorted(sizes)
    if not languages:
        return PieceModel([], pieces, np.zeros((len(pieces), 0)))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, rows_per_language / sizes[lang])])
    picked = labelled.where(F.pmod(F.xxhash64(*labelled.columns), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    vocabulary = labelled.sparkSession.sparkContext.broadcast(content)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.value)
        counts: dict[str, Counter] = {}
        for batch in bounded(batches, "text"):
            texts = [text.lower() for text in batch["text"].to_pylist()]
            for lang, ids in zip(batch["lang"].to_pylist(), processor.encode(texts, num_threads=1)):
                counts.setdefault(lang, Counter()).update(ids)
        rows = [(lang, piece, n) for lang, found in counts.items() for piece, n in found.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["lang", "piece", "n"])

    counted = picked.select("text", "lang").mapInArrow(count, "lang string, piece bigint, n bigint").groupBy("lang", "piece").agg(
        F.sum("n").alias("n"))
    # At most one row per piece and language.
    weights = np.full((len(pieces), len(languages)), smoothing)
    for lang, piece, n in counted.collect():
        weights[piece, languages.index(lang)] += n
    return PieceModel(languages, pieces, weights / weights.sum(axis=0))


class WordScorer:
    """Log-probabilities of words in every language, kept from batch to batch."""

    def __init__(self, model: PieceModel):
        normal = [i for i, piece in enumerate(model.pieces) if not re.fullmatch(r"<.+>", piece)]
        texts = [model.pieces[i] for i in normal]
        self.longest = max(map(len, texts))
        self.powers = np.cumprod(np.full(WIDTH + 2, BASE)) * pow(int(BASE), -1, 1 << 64)  # BASE ** 0, 1, ...
        prefixes, lengths = self.prefix_hashes(texts)
        keys = prefixes[np.arange(len(texts)), lengths]
        order = np.argsort(keys)
        self.keys = keys[order]
        self.table = np.vstack([model.probabilities[normal][order], np.zeros(len(model.languages))])
        self.index: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages)))

    def prefix_hashes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        width = max(map(len, texts))
        points = np.array(texts, dtype=f"U{width}").view(np.uint32).reshape(len(texts), width).astype(np.uint64) + 1
        hashes = np.zeros((len(texts), width + 1), np.uint64)
        for i in range(width):
            hashes[:, i + 1] = hashes[:, i] * BASE + points[:, i] * np.uint64(0xBF58476D1CE4E5B9)
        return hashes, np.fromiter(map(len, texts), np.int64, len(texts))

    def forward(self, words: list[str]) -> np.ndarray:
        """Log of the summed probability of all segmentations, for words of at most WIDTH + 1 characters."""
        words = [word.replace("\0", " ") for word in words]
        order = np.argsort([-len(word) for word in words], kind="stable")
        hashes, lengths = self.prefix_hashes([words[i] for i in order])
        total = np.zeros((hashes.shape[1], len(words), self.table.shape[1]))
        total[0] = 1
        for end in range(1, hashes.shape[1]):
            alive = int(np.searchsorted(-lengths, -end, side="right"))  # words of this length at least
            for size in range(1, min(end, self.longest) + 1):
                key = hashes[:alive, end] - hashes[:alive, end - size] * self.powers[size]
                at = np.searchsorted(self.keys, key)
                at[at == len(self.keys)] = 0
                missing = self.keys[at] != key
                chance = self.table[np.where(missing, -1, at)]
                if size == 1:
                    chance[missing] = UNSEEN
                total[end, :alive] += total[end - size, :alive] * chance
        result = np.empty((len(words), self.table.shape[1]))
        result[order] = np.log(total[lengths, np.arange(len(words))])
        return result

    def learn(self, words: set[str]) -> None:
        new = [word for word in words if word not in self.index]
        if len(self.index) + len(new) > CACHED_WORDS:
            self.index.clear()
            self.scores, new = self.scores[:0], list(words)
        if not new:
            return
        found = np.zeros((len(new), self.scores.shape[1]))
        for start in range(0, len(new), 20_000):
            part = [MARK + word[:WIDTH] for word in new[start:start + 20_000]]
            found[start:start + len(part)] = self.forward(part)
        for i, word in enumerate(new):
            if len(word) > WIDTH:
                parts = [word[at:at + WIDTH] for at in range(WIDTH, len(word), WIDTH)]
                found[i] += sum(self.forward(parts[at:at + 20_000]).sum(axis=0) for at in range(0, len(parts), 20_000))
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        self.scores = np.vstack([self.scores, found])

    def score(self, texts: list[str]) -> list[np.ndarray]:
        """Log-probability of each text in every language."""
        split = [text.lower().split() for text in texts]
        self.learn({word for words in split for word in words})
        return [self.scores[[self.index[word] for word in words]].sum(axis=0) for words in split]


def identify(df: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``, the probability of that language among the learned ones.

    A text that is null or has no letter gets ``und`` and 0.  Columns of
    these names are replaced.
    """
    df = df.drop("lang_pred", "score")
    shared = df.sparkSession.sparkContext.broadcast(model)
    state = f"word_scorer_{shared._jbroadcast.id()}"

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = worker_state(state, lambda: WordScorer(shared.value))
        languages = shared.value.languages
        for batch in bounded(batches, text):
            texts = [x if x and languages and has_letter(x) else None for x in batch[text].to_pylist()]
            scored = iter(scorer.score([x for x in texts if x]))
            names, chances = [], []
            for x in texts:
                if x is None:
                    names.append(UNDETERMINED)
                    chances.append(0.0)
                    continue
                logs = next(scored)
                best = int(np.argmax(logs))
                names.append(languages[best])
                chances.append(float(1 / np.exp(logs - logs[best]).sum()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(chances, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"])

    schema = T.StructType([*df.schema.fields]).add("lang_pred", "string").add("score", "double")
    return df.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them, by a hash of the id, is held out of training."""
    docs = read_documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train(docs.where(~held_out), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
