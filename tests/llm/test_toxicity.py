import os
import random

from llm.rows import ODD_TEXTS, documents, given_documents
from pyspark.sql import functions as F

from feedline.llm.tables import read_labels
from feedline.llm.toxicity import score_toxicity, train


def test_a_pair_is_toxic_where_its_terms_are_not(spark):
    """Made-up texts: only "zorg" and "blick" together are toxic."""
    chance = random.Random(4)
    rows = []
    for i in range(1200):
        kind = i % 4
        words = [f"word{chance.randrange(300)}" for _ in range(30)] + ["zorg"] * (kind & 1) + ["blick"] * (kind >> 1)
        chance.shuffle(words)
        rows.append((" ".join(words), int(kind == 3)))
    docs = documents(spark, [text for text, _ in rows])
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(rows)], "doc_id bigint, toxic int")
    model = train(docs.where("doc_id < 800"), labels)
    found = score_toxicity(docs.where("doc_id >= 800"), model).collect()
    assert sum(r.predicted == rows[r.doc_id][1] for r in found) >= 0.99 * len(found)


def test_held_out_accuracy(spark):
    docs = given_documents(spark, "sf0.1").select("doc_id", "text")
    labels = read_labels(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1")
    held_out = F.pmod("doc_id", F.lit(3)) == 0
    found = score_toxicity(docs.where(held_out), train(docs.where(~held_out), labels)).join(labels, "doc_id").collect()
    toxic = [r.predicted for r in found if r.toxic]
    assert sum(toxic) >= 0.8 * len(toxic)  # some toxic texts hold no sign of it
    assert sum(r.predicted == r.toxic for r in found) >= 0.98 * len(found)


def test_odd_texts_and_labels(spark):
    docs = documents(spark, [*ODD_TEXTS, "x" * 100_000]).withColumn("score", F.lit("taken"))
    labels = spark.createDataFrame([(1, 1), (1, None), (5, 0), (5, 1), (6, 0), (None, 1), (77, 1)], "doc_id bigint, toxic int")
    for some in (labels, labels.where("false"), labels.where("toxic = 0")):
        found = {r.doc_id: r for r in score_toxicity(docs, train(docs, some)).collect()}
        assert len(found) == len(ODD_TEXTS) + 1 and found[3].score == found[4].score and found[0].score == found[1].score
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found.values())
    assert score_toxicity(docs.where("false"), train(docs.where("false"), labels)).count() == 0
