"""Encoding with a merge-type SentencePiece vocabulary, and decoding.

The text between two word marks is encoded once per batch of new words: an
agenda of adjacent symbol pairs, best score first, merges until no pair is in
the vocabulary.  The sentencepiece library encodes the same words of each
Arrow batch, and any difference stops the job.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedline.llm.tables import read_documents
from feedline.llm.workers import bounded, worker_state

MARK = "▁"
CACHED_WORDS = 800_000
#: A word with the spaces before it, or the spaces that end a text.
WORDS = re.compile(r" *[^ ]+| +")


class PieceCodec:
    """Encodes and decodes with the vocabulary of a serialised model.

    The vocabulary must hold word marks only at the start of a piece, so that
    merges never cross from one word into the next.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        self.pieces = [library.id_to_piece(i) for i in range(size)]
        special = {i for i in range(size) if library.is_byte(i) or library.is_control(i) or library.is_unknown(i)}
        self.ids = {piece: i for i, piece in enumerate(self.pieces) if i not in special}
        self.costs = {piece: -library.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes = {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.controls = {i for i in special if library.is_control(i)}
        self.special = special
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("pieces with a word mark inside are not supported")
        self.words: dict[str, tuple[str, str]] = {}
        self.rare: dict[str, tuple[str, str]] = {}  # of the present batch only

    def merge(self, text: str) -> list[int]:
        """Ids of ``text``, whose spaces are already word marks."""
        symbols = list(text)
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        costs = self.costs
        agenda = [(costs[pair], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in costs]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if right < 0 or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue  # one of the two has merged with another symbol since
            symbols[left], symbols[right] = pair, ""
            after[left] = end = after[right]
            if end >= 0:
                before[end] = left
                if (longer := pair + symbols[end]) in costs:
                    heappush(agenda, (costs[longer], left, longer))
            start = before[left]
            if start >= 0 and (longer := symbols[start] + pair) in costs:
                heappush(agenda, (costs[longer], start, longer))
        ids = []
        for symbol in filter(None, symbols):
            known = self.ids.get(symbol)
            ids += [self.byte_ids[b] for b in symbol.encode()] if known is None else [known]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: marks become spaces, the one before the first word goes."""
        if self.special.isdisjoint(ids):
            return "".join([self.pieces[i] for i in ids]).replace(MARK, " ").removeprefix(" ")
        parts = [self.bytes.get(i) or self.pieces[i].encode() for i in ids if i not in self.controls]
        return b"".join(parts).decode(errors="replace").replace(MARK, " ").removeprefix(" ")

    def learn(self, words: set[str]) -> None:
        """Encode ``words``, check them against the library and keep them.

        Frequent words come early; once the cache is full, further words
        last for one batch.
        """
        new = [word for word in words if word not in self.words]
        self.rare = {}
        for word, expected in zip(new, self.library.encode(new, num_threads=1)):
            ids = self.merge(MARK + word.replace(" ", MARK)) if word else [self.ids[MARK]]
            if word and ids != expected:
                raise ValueError(f"encoded {word!r} as {ids}, the library as {expected}")
            kept = self.words if len(self.words) < CACHED_WORDS else self.rare
            kept[word] = " ".join(map(str, ids)), self.decode(ids)

    def encode_batch(self, texts: list[str | None]) -> Iterator[tuple[str, str]]:
        """For each text its ids in decimal, joined by spaces, and what they decode to."""
        split = []
        for text in texts:
            text = (text or "").replace(MARK, " ")
            words = text.split(" ") if text else []
            split.append([x[1:] for x in WORDS.findall(" " + text)] if text and "" in words else words)
        self.learn({word for words in split for word in words})
        for words in split:
            found = [self.words.get(word) or self.rare[word] for word in words]
            yield " ".join([x[0] for x in found]), " ".join([x[1] for x in found])


def encode_documents(docs: DataFrame, model_file: str, end_id: int = 2) -> DataFrame:
    """``doc_id, ids, decoded`` of documents ``doc_id, text``: ids in decimal, joined by spaces, ``end_id`` last.

    A null text counts as empty and has the end id alone.  Rows keep their
    number; other columns are left out.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _encoder(docs, model_file, end_id, digests=False), "doc_id bigint, ids string, decoded string")


def encoding_digests(docs: DataFrame, model_file: str, end_id: int = 2) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of what :func:`encode_documents` returns."""
    return docs.select("doc_id", "text").mapInArrow(
        _encoder(docs, model_file, end_id, digests=True),
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def _encoder(docs: DataFrame, model_file: str, end_id: int, digests: bool):
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_state("piece_codec", lambda: PieceCodec(model.value))
        for batch in bounded(batches, "text"):
            counts, ids_column, texts = [], [], []
            for ids, text in codec.encode_batch(batch["text"].to_pylist()):
                ids = f"{ids} {end_id}" if ids else str(end_id)
                counts.append(ids.count(" ") + 1)
                ids_column.append(hashlib.sha256(ids.encode()).hexdigest() if digests else ids)
                texts.append(hashlib.sha256(text.encode()).hexdigest() if digests else text)
            columns = {"doc_id": batch["doc_id"]}
            if digests:
                columns |= {"n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(ids_column, pa.string()),
                            "decoded_sha256": pa.array(texts, pa.string())}
            else:
                columns |= {"ids": pa.array(ids_column, pa.string()), "decoded": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_pydict(columns)

    return encode


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document encoded with ``$TOKENIZER_DIR/piece_bpe_32k.model`` and decoded again."""
    return encoding_digests(read_documents(spark, tables_dir),
                            os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
