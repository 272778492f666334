import os

import corpus_pipeline
import pytest
from llm.rows import given_documents
from pyspark.sql import functions as F


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no vocabularies")
def test_stages_act_on_what_the_one_before_kept(spark):
    docs = given_documents(spark)
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[1] > sizes[3] > 0
    kept = {r.doc_id for r in docs.collect()}
    packed = corpus_pipeline.run(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    assert {r.doc_id for r in packed.select("doc_id").collect()} == kept


def test_stages_keep_columns_of_any_name(spark):
    names = ["root", "text_id", "group_id", "row_id", "kept", "n_lines", "n_removed", "n_words", "spans", "a b"]
    docs = given_documents(spark).limit(60).withColumns({name: F.concat(F.lit(name), "doc_id") for name in names}).cache()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, "")
        assert found.columns == docs.columns, name
        rows = found.collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in names), name
        assert stage(spark, docs.where("false"), "").count() == 0
