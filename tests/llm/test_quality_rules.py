import random
import re

import pytest

from loadwright.llm import jobs, quality_rules
from tests.llm.texts import documents, save


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", "".join(words))), len(lines) - len(set(lines)), len(hit)
    )


def odd_texts():
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "a b", "a b c", "a a a a", " x   é😀 | <b>", "x\r\ny\n\nx\n x"]
    texts += [" ".join(rng.choices("abcdef", k=n)) for n in (5, 40, 300)]
    texts += ["\n".join(" ".join(rng.choices(["the", "of", "w%d" % rng.randrange(900)], k=6)) for _ in range(80))]
    return texts + [" ".join(f"w{i}" for i in range(5000)) + " w1 w2 w3"]


def test_measures_match_a_plain_count(spark, tmp_path):
    texts = odd_texts()
    got = {r.doc_id: r for r in jobs.document_quality(spark, save(spark, tmp_path, texts)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute(text), text and text[:50]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_kept_rows_keep_their_columns(spark):
    good = " ".join(f"the word{i} of" for i in range(30))
    df = documents(spark, [good, "short", None, good]).withColumnRenamed("lang", "n_words").withColumnRenamed("source", "m")
    kept = quality_rules.keep_good(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3]
    assert quality_rules.keep_good(df.limit(0)).count() == 0


@pytest.mark.parametrize("rule", quality_rules.RULES)
def test_rules_read_existing_measures(spark, rule):
    fields = quality_rules.measure(documents(spark, ["x"])).schema["m"].dataType.names
    assert rule.measure in fields
