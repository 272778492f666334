"""RSS 2.0 documents to item rows.

A fetched document is accepted only when its HTTP status is 200, it has a
body, and the body (a leading byte-order mark ignored) is well-formed XML
whose root element is ``rss``.  Every ``item`` under ``rss/channel`` gives
one row, in document order.  Element text keeps entities and CDATA resolved
and is never trimmed; a missing element gives null, an empty one ``''``.

Well-formedness needs a strict XML parser, which Spark's record-oriented XML
reader is not (it recovers from truncated input), so parsing runs as a small
``mapInArrow`` step using the standard library's expat-based parser.
Everything around it (status filter, routing, loading) stays in Spark.
"""

from __future__ import annotations

import sys
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

# Executors may not have this package installed: the code that runs inside
# tasks is shipped with them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DC_CREATOR = "{http://purl.org/dc/elements/1.1/}creator"
BOM = "﻿"

ITEM_FIELDS = ["guid", "title", "author", "link", "published", "comments", "description"]

PARSED = StructType(
    [StructField("fetch_id", LongType()), StructField("feed_name", StringType()), StructField("item_index", IntegerType())]
    + [StructField(f, StringType()) for f in ITEM_FIELDS]
    + [StructField("categories", ArrayType(StringType())), StructField("reject_reason", StringType())]
)

ROWS = pa.schema([("fetch_id", pa.int64()), ("feed_name", pa.string()), ("item_index", pa.int32())]
                 + [(f, pa.string()) for f in ITEM_FIELDS] + [("categories", pa.list_(pa.string())), ("reject_reason", pa.string())])
CHARS_AT_ONCE, ROWS_AT_ONCE = 1_000_000, 10_000


def _text(el) -> str | None:
    return None if el is None else "".join(el.itertext())


def _parse_document(fetch_id: int, body: str, out: dict) -> None:
    text = body[1:] if body.startswith(BOM) else body
    try:
        # The body is already decoded text: parsing the string keeps it right
        # whatever encoding the XML declaration names.
        root = ET.fromstring(text)
    except ET.ParseError as exc:
        _reject(out, fetch_id, f"malformed XML: {exc}")
        return
    if root.tag != "rss":
        _reject(out, fetch_id, f"root element is {root.tag}, not rss")
        return
    for idx, item in enumerate(root.iterfind("channel/item"), start=1):
        author = item.find("author")
        if author is None:
            author = item.find(DC_CREATOR)
        values = {
            "guid": _text(item.find("guid")),
            "title": _text(item.find("title")),
            "author": _text(author),
            "link": _text(item.find("link")),
            "published": _text(item.find("pubDate")),
            "comments": _text(item.find("comments")),
            "description": _text(item.find("description")),
        }
        out["fetch_id"].append(fetch_id)
        out["item_index"].append(idx)
        for f in ITEM_FIELDS:
            out[f].append(values[f])
        out["categories"].append([_text(c) for c in item.iterfind("category")])
        out["reject_reason"].append(None)


def _reject(out: dict, fetch_id: int, reason: str) -> None:
    out["fetch_id"].append(fetch_id)
    out["item_index"].append(None)
    for f in ITEM_FIELDS:
        out[f].append(None)
    out["categories"].append(None)
    out["reject_reason"].append(reason)


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the documents ``fetch_id, feed_name, body, reason``, handed on after about ``CHARS_AT_ONCE`` of them are parsed."""
    out, chars = {name: [] for name in ROWS.names}, 0
    for batch in batches:
        for row in zip(*batch.columns):
            fetch_id, feed, body, reason = (value.as_py() for value in row)
            if reason is not None:
                _reject(out, fetch_id, reason)
            else:
                _parse_document(fetch_id, body, out)
                chars += len(body)
            out["feed_name"] += [feed] * (len(out["fetch_id"]) - len(out["feed_name"]))
            if chars >= CHARS_AT_ONCE or len(out["fetch_id"]) >= ROWS_AT_ONCE:
                yield pa.RecordBatch.from_pydict(out, ROWS)
                out, chars = {name: [] for name in ROWS.names}, 0
    yield pa.RecordBatch.from_pydict(out, ROWS)


def parse_fetches(fetches: DataFrame) -> DataFrame:
    """Items and rejects of every fetched document.

    Rows with a null ``reject_reason`` are items; the others carry the
    ``fetch_id`` and reason of a rejected document.  Documents that were not
    fetched (status other than 200, or no body) are rejected without parsing,
    in the same scan.
    """
    status, body = F.col("http_status"), F.col("body")
    fetched = F.coalesce((status == 200) & body.isNotNull(), F.lit(False))
    reason = F.concat(F.when(body.isNull(), "no body, ").otherwise(""), F.lit("http status "), F.coalesce(status.cast("string"), F.lit("unknown")))
    return fetches.select(
        "fetch_id", "feed_name", F.when(fetched, body).alias("body"), F.when(~fetched, reason).alias("reason")
    ).mapInArrow(_parse_batches, PARSED)


def feed_items(parsed: DataFrame) -> DataFrame:
    """Item rows of parsed documents."""
    return parsed.filter(F.col("reject_reason").isNull()).drop("reject_reason", "feed_name")


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """One row per rejected document with its reason."""
    return parsed.filter(F.col("reject_reason").isNotNull()).select("fetch_id", F.col("reject_reason").alias("reason"))
