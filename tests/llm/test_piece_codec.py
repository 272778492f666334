import hashlib
import os
import random

import pytest
from llm.rows import ODD_TEXTS, documents, given_documents

from feedline.llm.piece_codec import encode_documents, encoding_digests

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no model")


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_random_and_odd_texts_match_the_library(spark, library):
    rng = random.Random(7)
    texts = ["".join(rng.choices("ab c  é\n\t中ß▁🙂<0x>1.,", k=rng.randint(1, 60))) for _ in range(400)]
    docs = documents(spark, [*ODD_TEXTS, "   ", " lead", "trail  ", "ﬁ ½ Å", *texts])
    result = {r.doc_id: r for r in encode_documents(docs, MODEL).collect()}
    for r in docs.collect():
        ids = [*library.encode(r.text or ""), 2]
        assert result[r.doc_id].ids == " ".join(map(str, ids)), repr(r.text)
        assert result[r.doc_id].decoded == library.decode(ids), repr(r.text)


def test_digests_of_given_documents(spark, library):
    docs = given_documents(spark)
    result = {r.doc_id: r for r in encoding_digests(docs, MODEL).collect()}
    for r in docs.collect():
        ids = [*library.encode(r.text or ""), 2]
        found = result[r.doc_id]
        assert found.n_tokens == len(ids)
        assert found.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_empty_table(spark):
    assert encoding_digests(documents(spark, ["x"]).where("false"), MODEL).count() == 0
