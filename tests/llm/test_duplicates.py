import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from llm.rows import ODD_TEXTS, documents, given_documents
from pyspark.sql import functions as F

from feedline.llm.edits import edit_distance as fast_distance, within_edits, word_edits
from feedline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from feedline.llm.repeated_lines import (drop_fuzzy_lines, drop_repeated_paragraphs, missed_pairs, similar_line_groups)
from feedline.llm.shingles import jaccard
from feedline.llm.similar import connected_components, in_company, rare_shingle_pairs, shared_keys
from feedline.session import checkpoint_root

RNG = random.Random(5)


def prose(n):
    return ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 9))) for _ in range(n)]


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def similarity(a, b):
    a, b = shingle_set(a), shingle_set(b)
    return len(a & b) / max(1, len(a | b))


def edited(words, n):
    words = list(words)
    for i in RNG.sample(range(len(words)), n):
        words[i] = "changed"
    return words


def closed(pairs, ids):
    """The smallest connected id of each id."""
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_similarity_matches_sets():
    texts = [x for x in ODD_TEXTS] + ["a b c d e f g", "a b c d e f h", "a b c d e f g a b c d e f g"]
    left, right = zip(*[(a, b) for a in texts for b in texts])
    found = jaccard(pa.array(left, pa.string()), pa.array(right, pa.string()))
    assert np.allclose(found, [similarity(a and a.replace("\x00", "0"), b and b.replace("\x00", "0")) for a, b in zip(left, right)])


def test_components(spark):
    pairs = [(1, 2), (2, 3), (9, 4), (5, 9), (20, 21), (7, 7)] + [(i, i + 1) for i in range(30, 60)]
    found = {r.id: r.root for r in connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    expected = closed([p for p in pairs if p[0] != p[1]], {x for p in pairs if p[0] != p[1] for x in p})
    assert found == expected


def test_near_duplicates_against_all_pairs(spark):
    texts = []
    for size in (30, 80, 300):
        words = prose(size)
        texts += [" ".join(words), " ".join(words), " ".join(edited(words, 1)), " ".join(edited(words, size // 8))]
    texts += [" ".join(prose(40)) for _ in range(20)] + ODD_TEXTS
    docs = documents(spark, texts)
    found = {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()}
    links = [(i, j) for i, a in enumerate(texts) for j, b in enumerate(texts[:i]) if similarity(a, b) >= 0.8]
    expected = closed(links, range(len(texts)))
    groups = defaultdict(set)
    for i, group in found.items():
        groups[group if group is not None else f"none {i}"].add(i)
    together = defaultdict(set)
    for i, root in expected.items():
        together[root].add(i)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, together.values()))
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(together)


def test_no_link_is_missed_among_many_edited_copies(spark):
    words = prose(150)
    texts = [" ".join(edited(words, RNG.randint(1, 9))) for _ in range(80)]
    links = [(i, j) for i, a in enumerate(texts) for j, b in enumerate(texts[:i]) if similarity(a, b) >= 0.8]
    expected = closed(links, range(len(texts)))
    assert 1 < len(set(expected.values())) < len(texts)
    assert {r.doc_id for r in drop_near_duplicates(documents(spark, texts)).collect()} == set(expected.values())


def test_a_passage_repeated_many_times_changes_no_link(spark):
    texts = []
    for _ in range(12):
        words = prose(500)
        texts += [" ".join(words), " ".join(words + words[-60:] * 20)]
    assert all(similarity(a, b) >= 0.8 for a, b in zip(texts[::2], texts[1::2]))
    assert {r.doc_id for r in drop_near_duplicates(documents(spark, texts)).collect()} == set(range(0, 24, 2))


def test_rare_shingles_find_every_similar_pair(spark):
    words = prose(100)
    texts = [" ".join(edited(words, RNG.randint(1, 4))) for _ in range(40)] + ["one two", "one", " ".join(prose(9))]
    items = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string").withColumn("root", F.col("id"))
    found = {tuple(r) for r in rare_shingle_pairs(items.select("id", "root"), items.select("id", "text"), 0.8).collect()}
    assert {(j, i) for i, a in enumerate(texts) for j, b in enumerate(texts[:i]) if similarity(a, b) >= 0.8} <= found


def test_fuzzy_lines(spark):
    line = "Terms of use, version 12: all rights are reserved by us and ours."
    same = "terms of use version 98 all rights are reserved by us and ours"
    own = [" ".join(prose(12)) for _ in range(3)]
    docs = documents(spark, [f"{own[0]}\n{line}", f"{same}\n{own[1]}\nok", f"{own[2]}\n\n{line}\n{line}", None, "", "x\nx"])
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in drop_fuzzy_lines(docs).collect()}
    assert found == {0: (f"{own[0]}\n{line}", 2, 0), 1: (f"{own[1]}\nok", 3, 1), 2: (f"{own[2]}\n", 4, 2),
                     3: (None, 0, 0), 4: ("", 1, 0), 5: ("x\nx", 2, 0)}


def test_lines_with_one_edited_word_are_found(spark):
    lines = []
    for size in [n for n in range(8, 61) for _ in range(3)]:
        words = prose(size)
        at = RNG.randrange(size)
        words[at] = "some"
        lines.append((" ".join(words), " ".join([*words[:at], "any", *words[at + 1:]])))
    lines = [(a, b) for a, b in lines if len(a) >= 40]
    docs = documents(spark, ["\n".join(a for a, _ in lines), "\n".join(b for _, b in lines)])
    found = {r.doc_id: r.n_removed for r in drop_fuzzy_lines(docs).collect()}
    assert found == {0: 0, 1: len(lines)}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_no_alike_lines_under_one_key_are_missed(spark):
    words = prose(12)
    lines = [" ".join(edited(words, RNG.randint(1, 3))) + f" {RNG.choice(words)}" for _ in range(70)]
    links = {(i, j) for j, b in enumerate(lines) for i, a in enumerate(lines[:j])
             if edit_distance(a, b) <= int(max(len(a), len(b)) * 0.1 + 1e-9)}
    expected = closed(links, range(len(lines)))
    assert 1 < len(set(expected.values())) < len(lines)
    texts = spark.createDataFrame(list(enumerate(lines)), "id bigint, text string")
    keys = texts.select("id", F.lit(7).cast("long").alias("key"))
    found = {r.id: r.root for r in similar_line_groups(keys, texts, 0.9).collect()}
    assert {i: found.get(i, i) for i in expected} == expected
    alone = texts.select("id", F.col("id").alias("root"))
    assert links <= {tuple(r) for r in missed_pairs(keys, alone, texts, 0.9, few=1).collect()}


def test_edit_distance():
    texts = ["", "a", "é🙂", "x" * 70, "x" * 64 + "y"] + ["".join(RNG.choices("abé", k=RNG.randint(0, 90))) for _ in range(40)]
    assert all(fast_distance(a, b) == edit_distance(a, b) for a in texts for b in texts)


def test_edit_distances_of_many_pairs():
    # Letters at random, edited at random; made up for this test.
    rng = random.Random(8)
    texts = []
    for size in [0, 1, 30, 200, 700, 900] * 40:
        text = rng.choices("abé🙂 ", k=size)
        texts += ["".join(text), "".join(rng.choice(["", c, c + "a"]) if rng.random() < 0.15 else c for c in text)]
    a = np.arange(0, len(texts), 2)
    exact = np.array([fast_distance(texts[i], texts[i + 1]) for i in a])
    for more in (-1, 0, 1, 70):
        most = np.maximum(exact + more, 0)
        assert (within_edits(pa.array(texts), a, a + 1, most) == (exact <= most)).all()
        assert all((fast_distance(texts[i], texts[i + 1], int(m)) <= m) == (d <= m) for i, d, m in zip(a, exact, most))


def test_edits_word_by_word():
    texts = ["one two three", "one 2 three", "one two three four", "", " ", "é🙂  x ", "one twos three"]
    rng = random.Random(5)
    texts += [" ".join(rng.choices(["a", "bc", "é🙂d", ""], k=rng.randint(0, 9))) for _ in range(40)]
    a, b = (x.ravel() for x in np.indices((len(texts), len(texts))))
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    edits = word_edits(points, np.array([len(t) for t in texts]), a, b).reshape(len(texts), -1)
    assert edits[0, :7].tolist() == [0, 3, 5, 13, 12, 12, 1]
    assert (edits == edits.T).all()
    assert all(edits[i, j] >= edit_distance(s, t) for i, s in enumerate(texts) for j, t in enumerate(texts))


def test_only_alike_lines_leave_a_large_group(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(900)]
    shared = " ".join(words[:40])
    lines = [f"{' '.join(rng.sample(words, 7))} {shared} {i}" for i in range(120)]
    lines += [line.replace(" ", "  ", 3) for line in lines[:6]]
    links = {(i, j) for j, b in enumerate(lines) for i, a in enumerate(lines[:j]) if fast_distance(a, b) < 0.1 * max(len(a), len(b))}
    assert 6 <= len(links) < 200
    texts = spark.createDataFrame(list(enumerate(lines)), "id bigint, text string")
    keys = texts.select("id", F.explode(F.expr("array(7L, 8L)")).alias("key"))
    for few in (50, 1000):
        found = [tuple(r) for r in missed_pairs(keys, texts.select("id", F.col("id").alias("root")), texts, 0.9, few).collect()]
        assert sorted(found) == sorted(links)


def test_unlike_lines_under_one_key_are_not_paired(spark):
    lines = [" ".join(prose(RNG.randint(8, 40))) for _ in range(90)]
    lines += [" ".join(edited(line.split(), 1)) for line in lines[:5]]
    links = {(i, j) for j, b in enumerate(lines) for i, a in enumerate(lines[:j]) if fast_distance(a, b) <= int(max(len(a), len(b)) * 0.1)}
    texts = spark.createDataFrame(list(enumerate(lines)), "id bigint, text string")
    alone = texts.select("id", F.col("id").alias("root"))
    for few in (1, 100):
        found = {tuple(r) for r in missed_pairs(texts.select("id", F.lit(7).cast("long").alias("key")), alone, texts, 0.9, few).collect()}
        assert links <= found and len(found) < len(lines)


def test_repeated_paragraphs(spark):
    passage = prose(60)
    own = [" ".join(prose(30)) for _ in range(3)]
    docs = documents(spark, [f"{own[0]}\n{' '.join(passage)}", f"{' '.join(edited(passage, 1))}\n{own[1]}", own[2], None])
    found = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_paragraphs(docs).collect()}
    assert found == {0: (f"{own[0]}\n{' '.join(passage)}", 0), 1: (own[1], 1), 2: (own[2], 0), 3: (None, 0)}


def test_short_paragraphs_repeat_too(spark):
    line = " ".join(prose(5))
    docs = documents(spark, [f"{line}\nown words", f"{line}\nother words"])
    found = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_paragraphs(docs).collect()}
    assert found == {0: (f"{line}\nown words", 0), 1: ("other words", 1)}


def test_passages_repeated_inside_long_lines(spark):
    shared = [prose(50) for _ in range(40)]
    texts = [" ".join(prose(200) + passage + prose(150)) for passage in shared for _ in range(2)]
    docs = documents(spark, texts + [" ".join(prose(30))])
    found = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_paragraphs(docs).collect()}
    assert found[80][1] == 0
    for i, passage in enumerate(shared):
        assert found[2 * i] == (texts[2 * i], 0)
        text, removed = found[2 * i + 1]
        left = text.split()
        assert removed == 1 and 350 <= len(left) <= 380
        assert left[:200] + left[-150:] == texts[2 * i + 1].split()[:200] + texts[2 * i + 1].split()[-150:]


def test_given_documents_keep_their_rows(spark):
    docs = given_documents(spark)
    for drop in (drop_fuzzy_lines, drop_repeated_paragraphs):
        result = drop(docs)
        assert result.count() == docs.count()
        assert 0 < result.where("n_removed > 0").count() < docs.count()


def test_empty_table(spark):
    nothing = documents(spark, ["x"]).where("false")
    assert [f(nothing).count() for f in (drop_near_duplicates, drop_fuzzy_lines, drop_repeated_paragraphs)] == [0, 0, 0]


def test_shared_keys(spark):
    rows = [[(1, 10), (1, 10), (2, 10), (3, 12)], [(1, 11), (1, 11), (4, 13), (5, 13)], []]
    found = shared_keys([spark.createDataFrame(part, "id bigint, key bigint") for part in rows])
    assert sorted(map(tuple, found.collect())) == [(1, 10), (2, 10), (4, 13), (5, 13)]


def test_shared_keys_of_lines_with_many_keys(spark):
    rng = np.random.default_rng(3)
    keys = [rng.choice(rng.integers(-2**63, 2**63, 2000), rng.integers(0, 9)) for _ in range(500)]
    ids = defaultdict(set)
    for i, some in enumerate(keys):
        for key in some.tolist():
            ids[key].add(i)
    lines = spark.createDataFrame([(i, some.tobytes()) for i, some in enumerate(keys)], "id bigint, key binary")
    found = sorted(map(tuple, shared_keys([lines.repartition(3)]).collect()))
    assert found == sorted((i, key) for key, held in ids.items() if len(held) > 1 for i in held)


def test_values_with_an_equal_neighbour():
    for values in ([], [4], [4, 4], [1, 2, 2, 3], [1, 1, 1, 2, 5, 5]):
        assert in_company(np.array(values, np.int64)).tolist() == [values.count(v) > 1 for v in values]


def test_tables_of_all_lines_do_not_stay_on_disk(spark):
    def held():
        return sum(f.stat().st_size for f in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*.parquet"))

    line = " ".join(prose(12))
    texts = ["\n".join([line, *(" ".join(prose(12)) for _ in range(100))]) for _ in range(20)]
    before = held()
    found = drop_fuzzy_lines(documents(spark, texts))
    assert held() - before < sum(map(len, texts)) / 10
    assert {r.doc_id: r.n_removed for r in found.collect()} == {i: int(i > 0) for i in range(20)}
