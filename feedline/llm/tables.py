"""Readers for the text tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.sources.tables import table_path


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, text, lang, source, n_chars``: one row per document."""
    return spark.read.schema("doc_id bigint, text string, lang string, source string, n_chars bigint").parquet(
        table_path(tables_dir, "documents"))


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, url, html``: one row per raw web page."""
    return spark.read.schema("page_id bigint, url string, html string").parquet(table_path(tables_dir, "pages"))


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item_id, text``: one row per item of an evaluation set."""
    return spark.read.schema("item_id bigint, text string").parquet(table_path(tables_dir, "benchmark"))


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, toxic``: judgements of some documents, 1 for toxic ones."""
    return spark.read.schema("doc_id bigint, toxic int").parquet(table_path(tables_dir, "labels"))


def on_texts(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` after ``change``, which sees only ``doc_id`` and ``text`` and may drop rows and rewrite texts.

    All other columns travel in one, so their names can't clash with any that ``change`` uses.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    held = F.struct(F.lit(0).alias("row"), *[docs[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(others)])
    changed = change(docs.select("doc_id", "text", held.alias("_others")))
    return changed.select(*[F.col(f"_others.c{others.index(c)}").alias(c) if c in others else c for c in docs.columns])
