import hashlib
import random
import re

import pytest

from loadwright.llm import exact_duplicates, jobs
from tests.llm.texts import save


def expected(rows):
    """``{doc_id: (keep_id, size, digest)}``, one text after another."""
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    return {i: (min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}


def texts():
    rng = random.Random(7)
    out = [None, "", " \n", "a b", "ab", "a\tb ", "a\xa0b", "é" * 9, "x" * 300_000, "x " * 300_000, "a\x1cb"]
    out += ["".join(rng.choices("ab \n", k=rng.randrange(1, 7))) for _ in range(400)]
    return out + ["one text with very many copies"] * 300


@pytest.mark.parametrize("most_bytes, most_rows", [(48 << 20, 100_000), (2_000, 7)])
def test_groups_match_plain_comparison(spark, tmp_path, monkeypatch, most_bytes, most_rows):
    """Also when tables are so small that most texts spill, round after round."""
    monkeypatch.setattr(exact_duplicates, "MOST_BYTES", most_bytes)
    monkeypatch.setattr(exact_duplicates, "MOST_ROWS", most_rows)
    want = expected(list(enumerate(texts())))
    got = jobs.exact_duplicate_documents(spark, save(spark, tmp_path, texts())).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == want
    assert len(got) == len(want) and all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = [(1, "a", 5), (1, "a", 5), (None, "a ", 6), (None, "b", 7), (2, "b", 8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, part long")
    got = exact_duplicates.exact_duplicates(df).select("row.*", "keep_id", "group_size", "kept").collect()
    assert sorted((r.part, r.group_size) for r in got) == [(5, 3), (5, 3), (6, 3), (7, 2), (8, 2)]
    assert sorted((r.part, r.keep_id) for r in got if r.kept) == [(6, None), (8, 2)]
    assert exact_duplicates.exact_duplicates(df.limit(0)).collect() == []
