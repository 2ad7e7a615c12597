import math
import random
import re
from collections import Counter

import pytest

from loadwright.llm import jobs, lexical_search
from tests.llm.texts import documents, save

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items, k):
    """Every document scored for every item, one term after another."""
    docs = [Counter(terms(t)) for t in texts]
    df = Counter(t for d in docs for t in d)
    n, total, out = sum(map(bool, docs)), sum(d.total() for d in docs), {}
    for i, item in enumerate(items):
        found = []
        for doc, held in enumerate(docs):
            score = 0
            for t in terms(item):
                if tf := held[t]:
                    m = 75 + 25 * held.total() * n // total
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * tf // (1000 * tf + 12 * m))
            if score > 0:
                found.append((-score, doc))
        out |= {(i, r): (doc, -s) for r, (s, doc) in enumerate(sorted(found)[:k], 1)}
    return out


def corpus():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Éa", "ÉA", "x1", "日本", "a\xa0b"]
    text = lambda most: rng.choice([" ", "-", "\n", "\x7f"]).join(w.upper() if rng.random() < 0.1 else w for w in rng.choices(words, k=rng.randrange(1, most)))
    texts = [None, "", "...", "w1 " * 40_000] + [text(60) for _ in range(300)]
    items = [None, "", "?!", "absent", "w1 w1 w1 w2"] + [text(25) for _ in range(40)]
    return texts + texts[5:40] * 2, items


@pytest.mark.parametrize("most_items, most_cells", [(2_000, 2_000_000), (11, 500)])
def test_ranks_match_brute_force(spark, tmp_path, monkeypatch, most_items, most_cells):
    monkeypatch.setattr(lexical_search, "MOST_ITEMS", most_items)
    monkeypatch.setattr(lexical_search, "MOST_CELLS", most_cells)
    texts, items = corpus()
    root = save(spark, tmp_path, texts)
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    got = jobs.benchmark_documents(spark, root).collect()
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in got} == expected(texts, items, 20)
    assert len(got) == len({(r.item_id, r.rank) for r in got})


def test_shared_sets_add_up_to_the_items(spark):
    items = [Counter(terms(t)) for t in corpus()[1]]
    plan = lexical_search.share_terms(items)
    nodes = [Counter({plan.terms[t]: n}) for t, n in plan.leaves]
    for a, b in plan.sums:
        nodes.append(nodes[a] + nodes[b])
    assert [sum((nodes[x] for x in s), Counter()) for s in plan.items] == items
    serves = [{i for i, s in enumerate(plan.items) if x in s} for x in range(len(nodes))]
    for x, pair in reversed(list(enumerate(plan.sums, len(plan.leaves)))):
        for part in pair:
            serves[part] |= serves[x]
    assert plan.sums and all(len(s) > 1 for s in serves[len(plan.leaves) :])


def test_odd_tables(spark):
    docs = documents(spark, ["a b", "a", None]).withColumnRenamed("lang", "score").withColumnRenamed("source", "item")
    items = spark.createDataFrame([(None, "a"), (3, "a"), (3, "b")], "item_id long, text string")
    got = sorted(tuple(r)[:3] for r in lexical_search.search(docs, items.where("item_id = 3")).collect())
    assert got == [(3, 1, 0), (3, 1, 1), (3, 2, 0)]
    assert lexical_search.search(docs, items.where("item_id is null")).count() == 2
    for d, i in ((docs.limit(0), items), (docs, items.limit(0))):
        assert lexical_search.search(d, i).collect() == []
