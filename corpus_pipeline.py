"""The preparation of a training corpus, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
is written as Parquet and read again as the next stage's ``docs``.  All but
the last return the columns of ``documents``; further columns stay as they
are, whatever their names.  An empty table passes through, and a null text
fails the quality rules.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.near_duplicates import drop_near_duplicates
from feedline.llm.packing import pack_documents
from feedline.llm.quality_rules import apply_quality_rules
from feedline.llm.repeated_lines import drop_fuzzy_lines
from feedline.llm.repeated_spans import drop_repeated_spans
from feedline.llm.tables import on_texts, read_documents
from feedline.session import new_work_dir


def _with_size(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` after its texts have changed: ``n_chars`` follows, and documents with nothing left go."""
    return docs.where("trim(text) <> ''").withColumn("n_chars", F.length("text").cast("long")).select(columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that meet the quality rules."""
    return on_texts(docs, lambda texts: apply_quality_rules(texts).where("kept").select(texts.columns))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without lines that an earlier document or line has."""
    return _with_size(on_texts(docs, lambda texts: drop_fuzzy_lines(texts).select(texts.columns)), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_spans(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without any string of 200 bytes that the corpus still holds twice."""
    return _with_size(drop_repeated_spans(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate documents", keep_one_of_near_duplicates),
    ("repeated spans", remove_repeated_spans),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored in the session's shared work folder."""
    docs = read_documents(spark, tables_dir)
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, tables_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
