import re
from collections import Counter

from llm.rows import ODD_TEXTS, documents, given_documents

from feedline.llm.quality_rules import apply_quality_rules


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), failed)


def check(docs):
    result = apply_quality_rules(docs).collect()
    assert len(result) == docs.count()
    for r in result:
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert found == measures(r.text), r.doc_id
        assert not (r.base_failed and r.kept)
    return {r.doc_id: r.kept for r in result}


def test_measures_of_odd_texts(spark):
    check(documents(spark, [*ODD_TEXTS, "a b c a b c a b", "x y z\nx y z\n\nx y z"]))


def test_measures_of_given_documents(spark):
    kept = check(given_documents(spark))
    assert sum(kept.values()) > len(kept) / 2


def test_prose_is_kept_and_junk_is_not(spark):
    prose = " ".join(f"the {a}{b} of {b}{a} and" for a in "abcdefg" for b in "klmnop")
    shouting = " ".join(f"{a}{b}!!" for a in "ABCDEFG" for b in "KLMNOPQRST")
    assert check(documents(spark, [prose, shouting, prose.replace("a", "#$%"), "the " * 80])) == {
        0: True, 1: False, 2: False, 3: False}


def test_empty_table(spark):
    assert apply_quality_rules(documents(spark, ["x"]).where("false")).count() == 0
