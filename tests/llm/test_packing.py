import os
import struct
import zlib
from collections import defaultdict

import pytest
from llm.rows import ODD_TEXTS, documents, given_documents

from feedline.llm.packing import best_fit, pack_documents

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary")


def check(docs, size=1024):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = {}
    for r in docs.collect():
        expected[r.doc_id] = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, VOCABULARY, size).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == expected.keys()
    for doc_id, found in pieces.items():
        found.sort(key=lambda r: r.piece)
        ids, at = expected[doc_id], 0
        assert [r.piece for r in found] == list(range(len(found)))
        assert all(r.length == size for r in found[1:])
        for r in found:
            part = ids[at:at + r.length]
            assert r.start == at and r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    return len(sequences), sum(map(len, expected.values()))


def test_odd_texts(spark):
    check(documents(spark, ODD_TEXTS))
    check(documents(spark, ["a  b", "a   b", "a \n \n b", "  x  y", "don't  'll x", " lead", "trail ", "a\n b",
                            "a <|endoftext|> b<|endoftext|><|endoftext|>\n", "<|endoftext|"]), 4)


def test_given_documents_fill_their_sequences(spark):
    used, tokens = check(given_documents(spark))
    assert used <= tokens / 1024 * 1.03 + 1


def test_class_sizes_are_placed_whole():
    counts = {1: 5, 3: 1000, 400: 7, 600: 9, 1024: 2}
    placed = defaultdict(int)
    for length, first, n, _, _ in best_fit(counts, 1024):
        assert first == placed[length]
        placed[length] += n
    assert placed == counts


def test_empty_table(spark):
    assert pack_documents(documents(spark, ["x"]).where("false"), VOCABULARY).count() == 0
