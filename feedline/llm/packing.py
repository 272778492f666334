"""Packing of tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut; what is left over is packed by best
fit, longest pieces first.  Pieces of one length are interchangeable, so the
rounds work on classes: how many pieces have a length, and how many open
sequences have a gap.  Both are at most as many as a sequence has tokens,
however large the corpus is.  Each round matches a class of pieces with the
smallest gap that holds them, by rank, and updates the gaps.  The pieces then
look up their place by their rank within their length, in Spark.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.llm.tables import read_documents
from feedline.llm.workers import bounded, worker_state
from feedline.session import new_work_dir

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 400_000
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def byte_level_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE vocabulary in the ``tokenizers`` file format.

    The format writes each byte as a printable character: printable Latin-1
    bytes stand for themselves, the others follow from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    content = json.loads(tokenizer_json)
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


def added_tokens(tokenizer_json: str) -> dict[str, int]:
    """Tokens outside the byte-level vocabulary, such as an end of text; written out in a text they are one token."""
    return {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}


class WordIds(dict):
    """Token ids (as little-endian 32-bit integers) of the text between two spaces, with its leading space.

    No token spans a space that follows something other than white space, so
    a text can be encoded word by word and frequent words only once.
    """

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int]):
        import tiktoken

        self.added = {token: array("I", [i]).tobytes() for token, i in added.items()}
        self.parted = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")

        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace():
            raise KeyError(word)
        ids = self.encode(" " + word)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        found, start = b"", 0
        for match in self.parted.finditer(text):
            found += self.plain_ids(text[start:match.start()]) + self.added[match[0]]
            start = match.end()
        return found + self.plain_ids(text[start:])

    def plain_ids(self, text: str) -> bytes:
        """Ids of a text without added tokens."""
        first, *words = text.split(" ")
        if not first or first[-1].isspace():
            return self.encode(text)
        try:
            return self.encode(first) + b"".join(map(self.__getitem__, words))
        except KeyError:  # white space beside a space: tokens can span both
            return self.encode(text)


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], added: dict[str, int], size: int = 1024, end_id: int = 2) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of documents ``doc_id, text``, cut to at most ``size`` tokens.

    Every document ends with ``end_id``, so a null or empty text has one
    token.  Of a longer document the first piece takes what the full pieces
    leave over.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast((ranks, added))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_state("byte_level_words", lambda: WordIds(*vocabulary.value))
        end = array("I", [end_id]).tobytes()
        for batch in bounded(batches, "text"):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = memoryview((words.ids(text) if text else b"") + end)
                total = len(ids) // 4
                first = total % size or size
                stops = range(first, total + 1, size)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - size) if piece else 0
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length: rows of ``length, first_rank, n, first_sequence, offset``.

    Pieces ``first_rank`` to ``first_rank + n - 1`` of a length go to as many
    consecutive sequences, all at the same offset.  Longest first, each class
    into the smallest gap that holds it; new sequences open when none does.
    """
    places, opened = [], 0
    gaps: list[tuple[int, int, int]] = []  # gap, first sequence, number of sequences; in order
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length, 0, 0))
            if at == len(gaps):
                n = -(-left // (size // length))
                gaps.append((size, opened, n))
                opened += n
            gap, first, n = gaps.pop(at)
            taken = min(n, left)
            places.append((length, rank, taken, first, size - gap))
            if gap > length:
                insort(gaps, (gap - length, first, taken))
            if n > taken:
                insort(gaps, (gap, first + taken, n - taken))
            rank, left = rank + taken, left - taken
    return places


def pack_pieces(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: gapless sequences of at most ``size`` tokens.

    ``pieces`` should be a stored table: it is read several times.  Ranks come
    from many small windows per length plus the sizes of the windows before,
    so a length that most pieces share is ranked in parallel.
    """
    spark = pieces.sparkSession
    key = ["doc_id", "piece", "start", "ids_crc32"]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)))
    sizes = dealt.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("length", "_bucket").orderBy(*key)
    ranked = dealt.withColumn("_row", F.row_number().over(within) - 1).join(bases, ["length", "_bucket"])
    ranked = ranked.withColumn("_rank", F.col("_base") + F.col("_row"))

    # One row per token length: at most ``size`` rows, whatever the input.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = spark.createDataFrame(
        best_fit(counts, size), "_length bigint, _first bigint, _n bigint, _sequence bigint, offset bigint")
    held = (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("_first"), F.col("_first") + F.col("_n") - 1)
    return ranked.join(F.broadcast(places), held).select(
        *pieces.columns, (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 1024) -> DataFrame:
    """Every document ``doc_id, text`` as pieces with their place in a sequence.

    Repeated ids and equal texts are packed like any other rows; an empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    stored = new_work_dir(spark, "token-pieces")
    token_pieces(docs, byte_level_ranks(tokenizer), added_tokens(tokenizer), size).write.parquet(stored)
    return pack_pieces(spark.read.schema(PIECES).parquet(stored), size)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens of the vocabulary in ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    return pack_documents(read_documents(spark, tables_dir),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
