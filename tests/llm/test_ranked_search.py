import math
import random
import re
from collections import Counter

import pytest
from llm.rows import ODD_TEXTS, documents

from feedline.llm import ranked_search
from feedline.llm.ranked_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(texts, items, most):
    """Every item against every document."""
    docs = [Counter(terms(text)) for text in texts]
    n_docs, total = sum(map(bool, docs)), sum(d.total() for d in docs)
    result = []
    for item_id, text in items:
        found = []
        for doc_id, doc in enumerate(docs):
            score = 0
            for term in set(terms(text)) & set(doc):
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in d for d in docs) + 1)))
                m = 100 - 90 + 90 * doc.total() * n_docs // total
                score += w * (1000000000 * doc[term] // (1000 * doc[term] + 8 * m))
            if score > 0:
                found.append((-score, doc_id))
        result += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:most], 1)]
    return sorted(result)


@pytest.mark.parametrize("cells, at_once", [(1 << 23, 1000), (1, 7)])
def test_equals_a_search_of_every_document(spark, monkeypatch, cells, at_once):
    monkeypatch.setattr(ranked_search, "BLOCK_CELLS", cells)
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", at_once)
    chance = random.Random(2)
    words = ["The", "the", "of", "été", "ÉTÉ", "x1", "a-b", "naïve", "中文", *(f"w{i}" for i in range(60))]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(chance.choices(words, weights, k=chance.choice([2, 5, 30, 200]))) for _ in range(700)]
    texts += [texts[3]] * 150 + ODD_TEXTS
    items = [(i, " ".join(chance.choices(words, k=12))) for i in range(15)] + [(98, "nothing-known"), (99, None), (100, "the The THE")]
    found = best_documents(documents(spark, texts).repartition(3), spark.createDataFrame(items, "item_id bigint, text string"), 10)
    assert sorted(map(tuple, found.collect())) == plain_search(texts, items, 10)


def test_missing_ids_repeated_items_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (1, "c"), (2, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c")], "item_id bigint, text string")
    found = best_documents(docs, items).collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in sorted(found, key=lambda r: (r.item_id is None, r.rank))] == [
        (1, 1, 5), (1, 2, 5), (1, 3, None), (None, 1, 1)]
    assert best_documents(docs.where("false"), items).count() == 0
    assert best_documents(docs, items.where("false")).count() == 0
