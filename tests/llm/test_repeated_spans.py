import random
from collections import Counter

import numpy as np
from llm.rows import ODD_TEXTS, documents, given_documents

from feedline.llm.repeated_spans import cut_repeats, repeated_starts


def expected(texts, length):
    texts = [(t or "").encode() for t in texts]
    times = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    result = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if times[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(t)))
        result.append((bytes(b for b, g in zip(t, gone) if not g), len(t), sum(gone), spans))
    return result


def check(docs, length):
    rows = docs.orderBy("doc_id").collect()
    found = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in cut_repeats(docs, length).collect()}
    assert found == dict(zip([r.doc_id for r in rows], expected([r.text for r in rows], length)))
    return sum(x[2] for x in found.values())


def test_short_strings_over_a_small_alphabet(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(60)]
    assert check(documents(spark, texts), 12)
    assert check(documents(spark, ["ab" * 40, "xyz" + "ab" * 6, "b" * 11, "b" * 12]), 12)


def test_odd_texts_and_shared_passages(spark):
    rng = random.Random(12)
    own = ["".join(rng.choices("abcdefgh é\n", k=500)) for _ in range(8)]
    passage = "".join(rng.choices("abcdefgh é", k=260))
    texts = [x[:i * 40] + passage + x[i * 40:] for i, x in enumerate(own)] + [own[0], own[0][:199], own[1][100:330]]
    assert check(documents(spark, [*ODD_TEXTS, *texts]), 200)


def test_runs_of_short_periods(spark):
    rng = random.Random(13)
    texts = ["-" * 900, "x" + "-" * 450 + "y" * 30, "=-" * 300 + "end", "-" * 200, "=" * 199 + "-" * 199]
    texts += ["".join(rng.choices("abc", k=rng.randint(0, 40))) + rng.choice(["ab", "c", "abcab"]) * rng.randint(1, 200) for _ in range(20)]
    assert check(documents(spark, texts), 200)
    assert check(documents(spark, texts), 12)


def test_a_long_text_in_pieces(spark):
    """Repeats and runs cross the borders of pieces."""
    rng = random.Random(14)
    own = "".join(rng.choices("abcdefghij", k=3 << 20))
    border, passage = 1 << 20, "".join(rng.choices("klmno", k=400))
    text = own[:border - 150] + passage + own[border + 250:2 * border - 5000] + "-" * 10000 + own[2 * border + 5000:]
    rows = {r.doc_id: r for r in cut_repeats(documents(spark, [text, passage, "-" * 11_000_000]), 200).collect()}
    kept = text.replace(passage, "").replace("-" * 10000, "")
    assert [(bytes(r.kept).decode(), r.n_spans) for _, r in sorted(rows.items())] == [(kept, 2), ("", 1), ("", 1)]


def test_given_documents(spark):
    assert check(given_documents(spark), 200)


def test_a_nul_byte_is_part_of_a_repeat():
    rows = [b"x" + b"abc\0defg" + b"y", b"z" + b"abc\0defg" + b"w"]
    assert repeated_starts(rows, np.array([1, 1]), 8).tolist() == [[False, False], [True, True], [False, False]]


def test_empty_table(spark):
    assert cut_repeats(documents(spark, ["x"]).where("false")).count() == 0
