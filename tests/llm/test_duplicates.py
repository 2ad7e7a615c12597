import hashlib
import random
from collections import Counter, defaultdict

import pytest

from loadwright.llm import jobs, near_duplicates, repeated_passages
from tests.llm.texts import documents, save


def prose(rng, n):
    return " ".join(rng.choice("aeiou") * rng.randrange(1, 3) + rng.choice("bcdfgé") + str(rng.randrange(300)) for _ in range(n))


def passages():
    rng = random.Random(8)
    shared, line = prose(rng, 60), prose(rng, 15)
    texts = [None, "", "short", "a" * 450, "é" * 130, shared, shared]
    texts += [f"{prose(rng, rng.randrange(50))} {shared} {prose(rng, rng.randrange(50))}" for _ in range(12)]
    texts += [f"{prose(rng, 20)} {line} {prose(rng, 20)}" for _ in range(12)]
    texts += [f"{prose(rng, 30)} {shared[40:260]}{prose(rng, 9)}{shared[100:320]}", shared[:199], "x" + shared[:200]]
    # Exact copies whose middle also stands in another text: one repeated run lies inside another.
    for _ in range(8):
        copied = prose(rng, 80)[:300]
        texts += [copied, copied, f"{prose(rng, 9)} {copied[20:240]} {prose(rng, 9)}"]
    return texts


def brute(texts, size=200):
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + size] for b in data for i in range(len(b) - size + 1))
    for b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - size + 1):
            if seen[b[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        kept = bytes(c for c, g in zip(b, gone, strict=True) if not g)
        yield len(b), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("most", [20_000, 3])
def test_repeated_bytes_match_a_count_of_all_windows(spark, tmp_path, monkeypatch, most):
    """With few segments allowed in a group, common grams go through all longer ones."""
    monkeypatch.setattr(repeated_passages.without_repeats, "__defaults__", ("text", 200, most))
    texts = passages()
    got = {r.doc_id: r for r in jobs.documents_without_repeats(spark, save(spark, tmp_path, texts)).collect()}
    for i, want in enumerate(brute(texts)):
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == want, i


def test_suffix_order_is_sorted():
    rng = random.Random(1)
    for n in (1, 2, 9, 300):
        text = bytes(rng.choices(b"ab", k=n))
        assert repeated_passages.suffix_order(text, n) == sorted(range(n), key=lambda i: text[i:])


def test_segments_alike_on_one_side_only_share_no_window():
    """One partner has the same left side and another the same right side, so no whole window is shared."""
    gram, rng = b"g" * 32, random.Random(5)
    a, b, c, d = (bytes(rng.choices(b"abcdef", k=100)) for _ in range(4))
    segments = [a + gram + b, a + gram + c, d + gram + b]
    assert list(repeated_passages.repeated_windows(segments, [100] * 3, 32)) == []
    assert list(repeated_passages.repeated_windows([*segments, b"x" + segments[0]], [100, 100, 100, 101], 32)) == [(0, 0, 32), (3, 1, 33)]


def test_long_texts_are_filed_in_blocks(monkeypatch):
    text = "".join(random.Random(4).choices("abc ", k=5000)).encode()
    whole = repeated_passages.file_windows(text, 32)
    monkeypatch.setattr(repeated_passages, "BLOCK", 1024)
    windows = [i for a, b in zip(*repeated_passages.file_windows(text, 32)[2:4], strict=True) for i in range(a, b + 1)]
    assert windows == list(range(len(text) - 199)) and whole[2][0] == 0


def test_dropping_repeats_keeps_columns(spark):
    df = documents(spark, passages()).withColumnRenamed("lang", "id").withColumnRenamed("source", "body")
    out = repeated_passages.drop_repeats(df)
    assert out.columns == df.columns and out.count() == df.count()
    assert repeated_passages.drop_repeats(df.limit(0)).count() == 0


def edited(rng, text, n):
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n):
        words[i] += "x"
    return " ".join(words)


def test_near_copies_share_a_class(spark, tmp_path):
    rng = random.Random(6)
    origin, other = prose(rng, 300), prose(rng, 200)
    words = origin.split(" ")
    texts = [origin, origin, *[edited(rng, origin, 3) for _ in range(30)], other, other + " end", " ".join(words[150:] + words[:150])]
    texts += [None, "", "two words", "two words", "two  words", *[prose(rng, 80) for _ in range(10)]]
    got = {r.doc_id: r.class_id for r in jobs.near_duplicate_documents(spark, save(spark, tmp_path, texts)).collect()}
    classes = defaultdict(set)
    for doc, name in got.items():
        classes[name].add(doc)
    assert len(got) == len(texts)
    assert classes[0] in (set(range(32)), set(range(32)) | {34})
    assert classes[32] == {32, 33} and classes[35] == {35, 36} and classes[37] >= {37, 38}
    assert all(got[i] == i for i in range(40, len(texts)))


@pytest.mark.parametrize("most", [1024, 12])
def test_texts_near_the_threshold_share_the_classes_of_a_comparison_of_all_pairs(spark, monkeypatch, most):
    """Copies of edited copies, many of them too far from any one text; larger groups are compared part by part."""
    monkeypatch.setattr(near_duplicates, "MOST_COMPARED", most)
    rng = random.Random(9)
    texts = [prose(rng, 250)]
    while len(texts) < 90:
        texts.append(edited(rng, rng.choice(texts), rng.randrange(3, 9)))
    kmers = [near_duplicates.labelled_kmers(t)[1] for t in texts]
    want = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if want[a] != want[b] and near_duplicates.aligned_similarity(kmers[a], kmers[b]) >= 0.8:
                want = [want[b] if w == want[a] else w for w in want]
    classes = near_duplicates.near_duplicate_classes(documents(spark, texts))
    root = {bytes(r.key): bytes(r.root) for r in classes.collect()}
    got = [root[hashlib.md5(t.encode()).digest()] for t in texts]
    wrong = [(a, b) for a in range(len(texts)) for b in range(a) if (got[a] == got[b]) != (want[a] == want[b])]
    assert len(set(want)) > 1
    assert not wrong


def test_all_texts_of_a_large_band_meet(spark, tmp_path, monkeypatch):
    """Texts of one band but different classes share a group, whether or not their other bands agree."""
    monkeypatch.setattr(near_duplicates, "MOST_COMPARED", 12)
    rng = random.Random(3)
    rows = [(bytes([i]), bytes([i if i % 3 else 0]), 20 if i == 7 else 1, [0, *(10 * b + rng.randrange(2) for b in range(1, 10))]) for i in range(60)]
    texts = spark.createDataFrame(rows, "key binary, root binary, weight long, bands array<long>")
    groups = defaultdict(set)
    for r in near_duplicates.close_groups(texts.drop("root"), texts.select("key", "root"), str(tmp_path)).collect():
        groups[r.group].add((r.key[0], r.root[0]))
    met = {(a, b) for g in groups.values() for a, ra in g for b, rb in g if a < b and ra != rb}
    assert met == {(a, b) for a in range(60) for b in range(a + 1, 60) if rows[a][1] != rows[b][1]}
    assert max(map(len, groups.values())) < 40


def test_order_counts_in_similarity():
    words = [f"w{i}" for i in range(300)]
    a, b = (near_duplicates.labelled_kmers(" ".join(w))[1] for w in (words, words[150:] + words[:150]))
    assert near_duplicates.aligned_similarity(a, a) == 1
    assert near_duplicates.aligned_similarity(a, b) < 0.8


def test_one_row_of_each_class_stays(spark):
    text = prose(random.Random(2), 100)
    df = documents(spark, [text, text, text + " end", "other", None, ""]).withColumnRenamed("lang", "key").withColumnRenamed("source", "n")
    out = near_duplicates.keep_one_of_each(df.union(df))
    assert out.columns == df.columns
    assert sorted(r.doc_id for r in out.collect()) == [0, 3, 4]
    assert near_duplicates.keep_one_of_each(df.limit(0)).count() == 0
