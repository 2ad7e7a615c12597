"""Token counts by a two-tier lookup on the map side.

A pre-token is a word with the blanks before it; no piece of the vocabulary reaches past one,
so a text has as many tokens as its pre-tokens together. The lengths of the most frequent
pre-tokens travel to every worker as one compact table. The rest are encoded where they turn
up and remembered by the worker. Only the choice of the frequent ones shuffles pre-tokens: each
task's most frequent, a bounded number.
"""

from __future__ import annotations

import functools
import heapq
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

BLANK_MARK = "▁"
MOST_CACHED = 700_000


@functools.lru_cache(maxsize=2)
def processor(model: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model)


class Lengths(dict):
    """Tokens of each pre-token, its first blank left out; new ones are encoded when first asked for."""

    def __init__(self, model: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.model, self.frequent = processor(model), frequent
        self[""] = 1

    def __missing__(self, pretoken: str) -> int:
        n = self[pretoken] = len(self.model.encode(pretoken))
        return n

    def of(self, text: str) -> int:
        if not text:
            return 0
        if BLANK_MARK in text:
            return len(self.model.encode(text))
        if len(self) > MOST_CACHED:
            self.clear()
            self.update(self.frequent, **{"": 1})
        words = text.split(" ")
        if "" in words:
            words = [p[1:] for p in re.findall(" +[^ ]*", " " + text)]
        return sum(map(self.__getitem__, words))


def frequent_pretokens(df: DataFrame, text: str, most: int = 65_536) -> list[str]:
    """The ``most`` most frequent pre-tokens, counted over all texts.

    Each task counts its own words and hands on no more than ``most`` of them, so what is added up
    is bounded by the number of tasks. A word that is rare in every task may be missing, which costs
    time later but changes no count.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for t in batch["t"]:
                seen.update(t.split(" "))
                if len(seen) > 8 * most:
                    seen = Counter(dict(heapq.nlargest(4 * most, seen.items(), key=lambda x: x[1])))
        if top := seen.most_common(most):
            yield pd.DataFrame(top, columns=["word", "n"])

    texts = df.select(F.col(text).alias("t")).where(F.col("t").isNotNull())
    counted = texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    rows = counted.where("n > 1 and word != '' and length(word) < 64").orderBy(F.desc("n"), "word").limit(most).collect()
    return [r.word for r in rows]


def token_count(df: DataFrame, model: str, text: str = "text", most: int = 65_536) -> Column:
    """A column for ``df``: the tokens of its text. A null text counts as empty and has none."""
    words = frequent_pretokens(df, text, most)
    table = dict(zip(words, map(len, processor(model).encode(words)), strict=True)) if words else {}
    shared = df.sparkSession.sparkContext.broadcast(table)
    run = uuid.uuid4().hex

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = _lengths(run, model, shared)
        for batch in batches:
            yield pd.Series([lengths.of(t) for t in batch], dtype="int64")

    return count(F.coalesce(F.col(text), F.lit("")))


_worker: dict[str, Lengths] = {}


def _lengths(run: str, model: str, shared: Broadcast) -> Lengths:
    """The worker's lookup for one run's table; that of an earlier run is let go."""
    if run not in _worker:
        _worker.clear()
        _worker[run] = Lengths(model, shared.value)
    return _worker[run]
