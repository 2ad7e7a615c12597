"""Encoding, counting and packing, held against the public tokenizer libraries."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loadwright.llm import byte_pair, jobs, packing
from tests.llm.texts import documents, save

os.environ["TOKENIZERS_PARALLELISM"] = "false"


def odd_texts():
    rng = random.Random(5)
    letters = " \n\t'abTs0é.,!<|endoftext|></s>😀ñ中　\xa0́▁ΣİIﬁ²ªº½×÷Ü"
    texts = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(300)]
    fixed = [None, "", " ", "a", "a", "a<|endoftext|> b", "A<|ENDOFTEXT|> b", "<|EndOfText|><|endoftext|>X", " x  y\n\nz ", "x" * 300 + "yz" * 99, "it's I'LL"]
    return fixed + texts + [" ".join(f"word{rng.randrange(4000)}" for _ in range(9000))]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    return save(spark, tmp_path_factory.mktemp("tokens"), odd_texts())


def test_ids_and_round_trip(spark, stored):
    library = Tokenizer.from_file(jobs.vocabulary("byte_bpe_50k.json"))
    got = {r.doc_id: r for r in jobs.encoded_documents(spark, stored).collect()}
    for i, text in enumerate(odd_texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (got[i].n_tokens, got[i].ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()), text
        assert got[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_round_trip_takes_one_worker_and_keeps_rows_beside_their_texts(spark):
    """Runs of few texts are handed on one by one; a second pass in Python would hold a second vocabulary."""
    path = jobs.vocabulary("byte_bpe_50k.json")
    df = documents(spark, odd_texts())
    done = byte_pair.round_trip(df, path)
    plan = done._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "ArrowEvalPython" not in plan
    apart = df.select("doc_id", byte_pair.token_ids(df["text"], path).alias("ids")).select("doc_id", "ids", byte_pair.text_of(F.col("ids"), path).alias("decoded"))
    assert sorted(done.select("row.doc_id", "ids", "decoded").collect()) == sorted(apart.collect())
    assert [r.row for r in byte_pair.round_trip(df.select("text"), path).take(2)] == [None, None]


def test_encoder_forgets_words_without_losing_any(monkeypatch):
    monkeypatch.setattr(byte_pair, "MOST_CACHED", 5)
    encoder = byte_pair.TextEncoder(jobs.vocabulary("byte_bpe_50k.json"))
    for text in ("a b c d e", "c d e f g", "a b c d e f g h"):
        assert encoder.decode(encoder.encode([text])[0]) == text


def test_token_counts(spark, stored):
    library = SentencePieceProcessor(model_file=jobs.vocabulary("piece_bpe_32k.model"))
    got = {r.doc_id: r for r in jobs.document_token_counts(spark, stored).collect()}
    for i, text in enumerate(odd_texts()):
        n = len(library.encode(text or ""))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 4096), text


def test_packing_places_every_id_once(spark, stored):
    library = Tokenizer.from_file(jobs.vocabulary("word_bpe_49k.json"))
    rows = jobs.packed_documents(spark, stored).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(odd_texts()):
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 2], 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 4096


def test_bins_are_first_fit():
    rng, bins, room = random.Random(2), packing.Bins(100), []
    for length in sorted((rng.randrange(1, 101) for _ in range(400)), reverse=True):
        want = next((i for i, r in enumerate(room) if r >= length), len(room))
        if want == len(room):
            room.append(100)
        assert bins.place(length) == (want, 100 - room[want])
        room[want] -= length


def test_empty_table_and_clashing_columns(spark):
    df = documents(spark, ["a b", None]).withColumnRenamed("lang", "ids").withColumnRenamed("source", "start")
    path = jobs.vocabulary("word_bpe_49k.json")
    pieces = packing.cut_documents(df, path)
    assert [r.length for r in packing.pack(pieces, F.col("length")).orderBy("row.doc_id").collect()] == [3, 1]
    assert packing.pack(packing.cut_documents(df.limit(0), path), F.col("length")).count() == 0
    assert byte_pair.round_trip(df, jobs.vocabulary("byte_bpe_50k.json")).where("decoded = 'a b'").count() == 1


@pytest.mark.parametrize("texts", [[], [None, None], ["", " "]])
def test_counts_of_tables_without_words(spark, tmp_path, texts):
    rows = jobs.document_token_counts(spark, save(spark, tmp_path, texts)).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(int(t == " ") for t in texts)
