import random

import numpy as np
import pyarrow as pa
from llm.rows import ODD_TEXTS, documents

from feedline.llm.fingerprints import add_fingerprints, fingerprint_likeness, phrase_names, samples


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n))


def test_equal_passages_share_their_inner_phrases():
    rng = random.Random(2)
    passage = prose(rng, 300)
    texts = [prose(rng, k) + passage + prose(rng, 9 - k) for k in range(8)]
    names, items = phrase_names(pa.array(texts))
    sets = [set(names[items == i].tolist()) for i in range(len(texts))]
    shared = set.intersection(*sets)
    assert all(len(shared) > 0.7 * len(s) for s in sets)


def test_a_text_is_parsed_alike_in_any_batch():
    rng = random.Random(3)
    texts = [*ODD_TEXTS, "a" * 500, "ab" * 500, *[prose(rng, n) for n in (1, 5, 50, 500)]]
    together = samples(pa.array(texts * 2, pa.string()))
    for i, text in enumerate(texts):
        alone = samples(pa.array([text], pa.string()))[0]
        assert np.array_equal(alone, together[i]) and np.array_equal(alone, together[i + len(texts)])


def test_likeness_follows_the_shared_part(spark):
    rng = random.Random(4)
    text = prose(rng, 800)
    other = prose(rng, 800)
    docs = documents(spark, [text, text, text[:len(text) // 2] + other[:len(text) // 2], other, None, ""])
    prints = {r.doc_id: r.print for r in add_fingerprints(docs, {"text": "print"}).collect()}
    assert prints[0] == prints[1] and prints[4] == prints[5] == ""
    assert fingerprint_likeness(prints[0], prints[1]) == 1
    assert 0.15 < fingerprint_likeness(prints[0], prints[2]) < 0.55
    assert fingerprint_likeness(prints[0], prints[3]) < 0.1
