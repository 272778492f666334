"""RSS parsing and raw loading.

The parser is checked by an exact round trip: item rows made up for the test
are rendered into RSS documents, parsed, and compared with the rows.
"""

from xml.sax.saxutils import escape

import pyarrow as pa
import pytest
from folders import tables
from pyspark.sql import functions as F

from feedline.plans import feeds as FD
from feedline.sources import rss
from feedline.sources.schemas import FEED_FETCHES

FIELDS = ["guid", "title", "author", "link", "published", "comments", "description"]
TAGS = {"guid": "guid", "title": "title", "author": "author", "link": "link", "published": "pubDate",
        "comments": "comments", "description": "description"}

# Items made up for the test, with odd values: padding, entities, markup,
# empty and missing elements, non-Latin text.
ITEMS = [
    {"guid": "https://n.example/item?id=1", "title": "  Padded title  ", "author": "ann", "link": "https://a.example/1",
     "published": "Mon, 05 Jan 2026 10:01:03 +0000", "comments": "https://n.example/c/1",
     "description": "<p>Tom &amp; Jerry <b>bold</b></p>", "categories": ["b", "a", "b"]},
    {"guid": "", "title": "R&D < 5 > 3 \"quoted\" 'single'", "author": None, "link": None, "published": "",
     "comments": None, "description": "", "categories": []},
    {"guid": None, "title": None, "author": "", "link": "", "published": "2026-01-05T10:00:00Z",
     "comments": "", "description": None, "categories": ["ωmega", ""]},
]


def render(items, creator_for=(), cdata=True, bom=False):
    out = ['<?xml version="1.0" encoding="UTF-8"?>\n<rss version="2.0" xmlns:dc="http://purl.org/dc/elements/1.1/">',
           "<channel><title>t</title>"]
    for i, it in enumerate(items):
        out.append("<item>")
        for f in FIELDS:
            v = it[f]
            if v is None:
                continue
            tag = "dc:creator" if (f == "author" and i in creator_for) else TAGS[f]
            if f == "description" and cdata and v:
                out.append(f"<{tag}><![CDATA[{v}]]></{tag}>")
            else:
                out.append(f"<{tag}>{escape(v)}</{tag}>")
        for c in it["categories"]:
            out.append(f"<category>{escape(c)}</category>")
        out.append("</item>")
    out.append("</channel></rss>")
    body = "".join(out)
    return ("﻿" + body) if bom else body


def fetches(spark, rows):
    return spark.createDataFrame(rows, FEED_FETCHES)


def parse(spark, rows):
    parsed = rss.parse_fetches(fetches(spark, rows))
    return rss.feed_items(parsed).orderBy("fetch_id", "item_index").collect(), rss.rejected_documents(parsed).collect()


def test_round_trip_keeps_every_field_exactly(spark):
    rows = [(1, "a-frontpage", None, 200, "x", render(ITEMS)),
            (2, "a-frontpage", None, 200, "x", render(ITEMS, creator_for={0}, cdata=False, bom=True))]
    items, rejects = parse(spark, rows)
    assert not rejects
    assert len(items) == 6
    for r in items:
        want = ITEMS[r["item_index"] - 1]
        assert {f: r[f] for f in FIELDS} == {f: want[f] for f in FIELDS}
        assert r["categories"] == want["categories"]


def test_author_wins_over_creator(spark):
    body = ('<rss xmlns:dc="http://purl.org/dc/elements/1.1/"><channel><item><dc:creator>c</dc:creator>'
            "<author>a</author></item><item><dc:creator>only</dc:creator></item></channel></rss>")
    items, _ = parse(spark, [(1, "f", None, 200, "x", body)])
    assert [r["author"] for r in items] == ["a", "only"]


def test_rejects_malformed_and_unfetched_documents(spark):
    good = render(ITEMS[:1])
    rows = [
        (1, "f", None, 200, "x", good[: len(good) // 2]),
        (2, "f", None, 200, "x", "<feed><channel><item><title>x</title></item></channel></feed>"),
        (3, "f", None, 304, None, None),
        (4, "f", None, 429, "text/html", "<html>slow down</html>"),
        (5, "f", None, 200, "x", "<rss><channel><item><title>a & b</title></item></channel></rss>"),
        (6, "f", None, 200, "x", "<rss><channel></channel></rss>"),
    ]
    items, rejects = parse(spark, rows)
    assert items == []
    assert sorted(r["fetch_id"] for r in rejects) == [1, 2, 3, 4, 5]


def test_items_per_document_match_item_elements(spark):
    d = tables("sf0.01")
    got = FD.parsed_items(spark, d).groupBy("fetch_id").count()
    raw = spark.read.parquet(f"{d}/feed_fetches.parquet")
    expected = raw.filter("http_status = 200 and body is not null").select(
        "fetch_id", (F.size(F.split("body", "<item>")) - 1).alias("items"))
    # No document with items may be missing: only those rejected have none.
    rejected = FD.rss.rejected_documents(FD.rss.parse_fetches(raw)).select("fetch_id")
    joined = expected.join(rejected, "fetch_id", "left_anti").where("items > 0").join(got, "fetch_id", "full")
    assert joined.count() > 0 and joined.filter("not (count <=> items)").count() == 0


def test_ingest_overwrites_only_loaded_tables_and_appends(spark, tmp_path):
    out = str(tmp_path / "out")
    first = [(1, "x-frontpage", None, 200, "x", render(ITEMS[:2])), (2, "y-newest", None, 200, "x", render(ITEMS[:1]))]
    src1 = str(tmp_path / "f1")
    fetches(spark, first).write.parquet(src1)
    FD.ingest_feeds(spark, src1, out)
    second = [(3, "x-frontpage", None, 200, "x", render(ITEMS[2:]))]
    src2 = str(tmp_path / "f2")
    fetches(spark, second).write.parquet(src2)
    loaded = FD.ingest_feeds(spark, src2, out, mode="overwrite")
    per_table = {r["raw_table"]: r["count"] for r in loaded.groupBy("raw_table").count().collect()}
    assert per_table == {"frontpage_items": 1, "newest_items": 1}
    loaded = FD.ingest_feeds(spark, src1, out, mode="append")
    per_table = {r["raw_table"]: r["count"] for r in loaded.groupBy("raw_table").count().collect()}
    assert per_table == {"frontpage_items": 3, "newest_items": 2}
    with pytest.raises(ValueError):
        FD.ingest_feeds(spark, src1, out, mode="upsert")


def test_documents_flow_through_to_the_dimension(spark, tmp_path):
    from feedline.plans import articles as AP

    d = tables("sf0.01")
    out = str(tmp_path / "ingest")
    loaded = FD.ingest_feeds(spark, f"{d}/feed_fetches.parquet", out)
    build = AP.build_articles(spark, f"{out}/raw", str(tmp_path / "build"), target="dev", raw_partitioned=True)
    dim = spark.table(f"`{build.core_schema}`.dim_articles")
    plan = spark.table(f"`{build.staging_schema}`.stg_hot_articles")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(raw_table" in plan and "= frontpage_items)" in plan
    staged = loaded.filter(F.col("raw_table").isin("frontpage_items", "newest_items"))
    want = {(r["guid"], r["title"]) for r in staged.collect()}
    assert {(r["url"], r["title"]) for r in dim.collect()} == want
    assert build.tests.count() == 15


def test_declared_encoding_does_not_garble_decoded_text(spark):
    body = '<?xml version="1.0" encoding="ISO-8859-1"?><rss><channel><item><title>Équipe ω</title></item></channel></rss>'
    items, rejects = parse(spark, [(1, "f", None, 200, "x", body)])
    assert not rejects and items[0]["title"] == "Équipe ω"


def test_declared_raw_table_reads_only_its_partition(spark, tmp_path):
    from feedline.sources.warehouse import read_raw_table

    out = str(tmp_path / "ingest")
    FD.ingest_feeds(spark, f"{tables('sf0.001')}/feed_fetches.parquet", out)
    df = read_raw_table(spark, f"{out}/raw", "frontpage_items")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(raw_table" in plan
    assert {r["raw_table"] for r in df.select("raw_table").distinct().collect()} <= {"frontpage_items"}


def test_rejects_of_every_load_are_kept(spark, tmp_path):
    out = str(tmp_path / "out")
    for number, body in enumerate(["<rss><channel>", "no markup", render(ITEMS[:1])]):
        source = str(tmp_path / f"f{number}")
        status = None if number == 1 else 200
        fetches(spark, [(number, "x-frontpage", None, status, "x", body)]).write.parquet(source)
        loaded = FD.ingest_feeds(spark, source, out)
        assert loaded.count() == (1 if number == 2 else 0)
    assert {r.fetch_id for r in spark.read.parquet(f"{out}/rejected").collect()} == {0, 1}


def test_rows_are_handed_on_while_documents_are_parsed():
    many = 300
    body = render([{**ITEMS[0], "description": "long " * 2000}])
    batch = pa.RecordBatch.from_pydict({"fetch_id": list(range(many)), "feed_name": ["a-b"] * many, "body": [body] * many,
                                        "reason": pa.nulls(many, pa.string())})
    sizes = [(out.num_rows, out.nbytes) for out in rss._parse_batches(iter([batch]))]
    assert sum(rows for rows, _ in sizes) == many
    assert max(size for _, size in sizes) < 2 * rss.CHARS_AT_ONCE < batch.nbytes


def test_ingest_loads_items_of_documents_parsed_in_several_steps(spark, tmp_path):
    body = render([{**ITEMS[0], "description": "long " * 20000}, ITEMS[1]])
    fetches(spark, [(i, "a-b", None, 200, "x", body) for i in range(30)]).coalesce(1).write.parquet(str(tmp_path / "in"))
    loaded = FD.ingest_feeds(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted((r.fetch_id, r.item_index) for r in loaded.collect()) == [(i, k) for i in range(30) for k in (1, 2)]


def test_ingest_hands_documents_on_in_small_batches(spark, tmp_path, monkeypatch):
    def sizes(batches):
        for batch in batches:
            row = {name: [None] for name in rows.names} | {"fetch_id": [0], "reject_reason": [str(batch.nbytes)]}
            yield pa.RecordBatch.from_pydict(row, rows)

    rows = rss.ROWS
    monkeypatch.setattr(rss, "_parse_batches", sizes)
    fetches(spark, [(i, "a-b", None, 200, "x", "made up " * 50_000) for i in range(50)]).coalesce(1).write.parquet(str(tmp_path / "in"))
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    FD.ingest_feeds(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    found = [int(r.reason) for r in spark.read.parquet(f"{tmp_path}/out/rejected").collect()]
    assert sum(found) > 20_000_000 and max(found) < 6_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
