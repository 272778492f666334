"""Small document tables, made up for the tests."""

from feedline.llm.tables import read_documents

#: Odd texts: missing, empty, blank, tiny, repeated, with odd white space and scripts.
ODD_TEXTS = [None, "", " ", "a", "a", "\n\n", "one two", "  two  spaces   here ", "tab\tand\x0bvertical \n lines\n",
             "中文文本没有空格", "é" * 3000, "word " * 700, "🙂 mixed ▁ marks <s> </s> \x00 end", "<|endoftext|> it's"]


def documents(spark, texts, langs=None):
    """A documents frame of ``texts``, numbered from 0."""
    langs = langs or [None] * len(texts)
    rows = [(i, text, lang, "made-up", len(text or "")) for i, (text, lang) in enumerate(zip(texts, langs))]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")


def given_documents(spark, size="sf0.001"):
    """The documents of the folder named by TEST_DATA_DIR."""
    import os

    return read_documents(spark, f"{os.environ['TEST_DATA_DIR']}/{size}")
