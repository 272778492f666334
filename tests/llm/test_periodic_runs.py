import random

import numpy as np
from llm.rows import ODD_TEXTS, documents
from pyspark.sql import functions as F

from feedline.llm.periodic_runs import collapse_runs, find_runs, summarise_runs


def plain_runs(words, least_words, least_times):
    """Every run by its definition: all periods, smallest first."""
    found = {}
    for period in range(1, len(words) // least_times + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i + period - start
                if i > start and length >= max(least_words, least_times * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_those_of_the_definition():
    chance = random.Random(5)
    for case in range(400):
        words = [chance.randrange(1 + case % 4) for _ in range(chance.randrange(1, 60))]
        if case % 2:
            part = words[:chance.randrange(1, len(words) + 1)]
            words = words[:7] + (part * 9)[:chance.randrange(1, 90)] + words
        for least in ((24, 3), (3, 3), (8, 4)):
            assert list(zip(*(x.tolist() for x in find_runs(np.array(words), *least)))) == plain_runs(words, *least)


def test_documents_with_runs(spark):
    texts = [*ODD_TEXTS, "start " + "a b c\n" * 20 + "a end", "x " * 30, "x " * 30, "x " * 23, "y " * 24 + "z " * 48, "x " * 300_000]
    docs = documents(spark, texts).withColumn("runs", F.lit("taken")).coalesce(1)
    found = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split(" ") if i >= len(ODD_TEXTS) + 1 else None
        if words and len(words) < 1000:
            assert [tuple(r) for r in found[i].runs] == plain_runs([w for w in words if w], 24, 3)
    first = len(ODD_TEXTS)
    assert found[first].text == "start a b c end" and [tuple(r) for r in found[first].runs] == [(1, 61, 3)]
    assert found[first + 1].text == "x" and found[first + 3].text == " ".join("x" * 23)
    assert found[first + 4].text == "y z" and found[first + 5].text == "x"
    assert found[0].text is None and found[0].runs == [] and found[0].source == "made-up"
    assert collapse_runs(docs.where("false")).count() == 0

    summary = {r.doc_id: r for r in summarise_runs(collapse_runs(docs)).collect()}
    assert summary[0].n_runs == 0 and summary[0].start is None and summary[0].collapsed_sha256 == summary[1].collapsed_sha256
    assert tuple(summary[first])[1:6] == (1, 1, 61, 3, 20333)
    assert tuple(summary[first + 4])[1:6] == (2, 24, 48, 1, 48000)
    assert summary[first + 1][1:] == summary[first + 2][1:]


def test_the_most_repetitive_run_is_compared_exactly(spark):
    runs = [[(0, 30, 7), (40, 60, 14), (110, 61, 14)], [(0, 30, 7), (3, 60, 14)]]
    rows = spark.createDataFrame([(i, "", r) for i, r in enumerate(runs)],
                                 "doc_id bigint, text string, runs array<struct<start: bigint, length: bigint, period: bigint>>")
    assert [r.start for r in summarise_runs(rows).orderBy("doc_id").collect()] == [110, 0]
