import os
from itertools import combinations

import numpy as np
import pytest
from llm.rows import ODD_TEXTS, documents, given_documents
from pyspark.sql import functions as F

from feedline.llm.language import PieceModel, WordScorer, identify, train

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no model")


def test_word_probability_sums_all_segmentations():
    pieces = ["a", "b", "ab", "ba", "aba", "▁", "▁a", "<s>"]
    model = PieceModel(["x", "y"], pieces, np.random.default_rng(3).random((len(pieces), 2)))
    scorer = WordScorer(model)
    for word in ("aba", "ababa", "b", "abaabab"):
        text = "▁" + word
        total = np.zeros(2)
        for n in range(len(text)):
            for cuts in combinations(range(1, len(text)), n):
                parts = [text[i:j] for i, j in zip((0, *cuts), (*cuts, len(text)))]
                if all(part in pieces for part in parts):
                    total += np.prod([model.probabilities[pieces.index(part)] for part in parts], axis=0)
        assert np.allclose(np.exp(scorer.score([word])[0]), total)


@needs_vocabulary
def test_held_out_accuracy(spark):
    docs = given_documents(spark, "sf0.01").where("lang is not null")
    held_out = F.pmod("doc_id", F.lit(3)) == 0
    result = identify(docs.where(held_out), train(docs.where(~held_out), MODEL)).collect()
    assert all(0 <= r.score <= 1 for r in result)
    assert sum(r.lang_pred == r.lang for r in result) / len(result) > 0.97


@needs_vocabulary
def test_odd_texts_and_missing_labels(spark):
    labelled = documents(spark, ["the of and", "der die das", None, "un"], ["en", "de", "en", None])
    docs = documents(spark, [*ODD_TEXTS, "1234 !! ² ½ Ⅷ ①", "x" * 5000]).withColumn("score", F.lit("taken"))
    result = {r.doc_id: r for r in identify(docs, train(labelled, MODEL)).collect()}
    assert len(result) == docs.count()
    assert {result[i].lang_pred for i in (0, 1, 2, 5, len(ODD_TEXTS))} == {"und"}
    assert result[6].lang_pred in ("en", "de")
    unlearned = identify(docs, train(labelled.where("false"), MODEL))
    assert {r.lang_pred for r in unlearned.collect()} == {"und"}
