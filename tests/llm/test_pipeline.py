import random

import corpus_pipeline
from tests.llm.test_duplicates import prose
from tests.llm.texts import documents, save

# A made-up credential.
TOKEN = 'token = "0123456789abcdef0123456789abcdef"'


def good(rng, n=120):
    return "the and of " + prose(rng, n)


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    rng = random.Random(7)
    shared = prose(rng, 60)
    origin = good(rng)
    texts = [origin, origin, origin + " end", "too short", None, f"{good(rng)} {shared} {good(rng)}", f"{good(rng)} {shared} {good(rng)}", f"{good(rng)} {TOKEN} {good(rng)}"]
    docs = documents(spark, texts)
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        out.write.parquet(str(tmp_path / str(n)))
        docs = spark.read.parquet(str(tmp_path / str(n)))
    left = {r.doc_id: r.text for r in docs.collect()}
    assert set(left) == {0, 5, 6, 7}
    assert left[0] == origin
    assert all(shared[20:-20] not in t for t in left.values())
    assert "[secret]" in left[7] and "0123456789abcdef" not in left[7]


def test_run_packs_what_is_left(spark, tmp_path):
    rng = random.Random(1)
    out = corpus_pipeline.run(spark, save(spark, tmp_path, [good(rng), good(rng), None, "x"]))
    assert {r.doc_id for r in out.collect()} == {0, 1}
