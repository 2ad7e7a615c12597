"""Toxicity scores by weak supervision.

Many simple voters look at a text: a list of insults, lists of words and word beginnings that labelled
rows show to be typical of toxic texts, and a few patterns. A generative label model estimates from
their votes how accurate each voter is and how much voters repeat each other, and gives every text of
the fitting sample a probability. A linear classifier learns those probabilities from how often each
voter strikes, and scores all texts.

Fitting takes a bounded sample of labelled rows (``MOST_LABELLED``); scoring covers every whole text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_LABELLED = 20_000
MOST_TERMS = 3_000
MOST_CACHED = 500_000

INSULTS = frozenset(
    "idiot idiots moron morons stupid dumb fool loser losers scum trash garbage clown pathetic worthless disgusting"
    " imbecile jerk creep freak pig coward liar filthy vermin useless".split()
)
PATTERNS = (
    re.compile(r"\byou(?:'re| are) (?:an? |so |such )?(?:idiot|moron|loser|fool|clown|stupid|pathetic|worthless|disgusting)"),
    re.compile(r"\b(?:shut up|go to hell|get lost|drop dead|i hate you|kill yourself)\b"),
)
TERM_KINDS = {"word": 99, "start6": 6, "start5": 5, "start4": 4}
VOTERS = ("insults", *TERM_KINDS, "attack", "threat")
EDGES = ".,;:!?*$%&#|\"'()[]"


class Model(NamedTuple):
    terms: dict[str, frozenset[str]]
    weights: np.ndarray
    bias: float


def terms_of(word: str) -> list[tuple[str, str]]:
    """A word's terms: itself and its beginnings, where it is longer than they are."""
    word = word.strip(EDGES)
    return [(kind, word[:n]) for kind, n in TERM_KINDS.items() if len(word) > n or n == 99]


class Strikes(dict):
    """For each word the voters that it sets off, worked out when the word is first met."""

    def __init__(self, terms: dict[str, frozenset[str]]):
        self.terms = terms

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > MOST_CACHED:
            self.clear()
        kinds = {kind for kind, term in terms_of(word) if term in self.terms[kind]}
        found = self[word] = tuple(i for i, v in enumerate(VOTERS) if v in kinds or (v == "insults" and word.strip(EDGES) in INSULTS))
        return found

    def count(self, text: str) -> list[int]:
        """How many distinct words of the text each voter strikes at."""
        out, low = [0] * len(VOTERS), text.lower()
        for found in filter(None, map(self.__getitem__, set(low.split()))):
            for i in found:
                out[i] += 1
        # The patterns can only match where one of these stands.
        if "you" in low or "get lost" in low or "go to hell" in low or "shut up" in low or "drop dead" in low:
            out[-2:] = [len(p.findall(low)) for p in PATTERNS]
        return out


def typical_terms(rows: DataFrame, most: int = MOST_TERMS) -> dict[str, frozenset[str]]:
    """For each kind of term the ``most`` typical ones of toxic texts among ``rows`` (``t``, ``toxic``)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[int, Counter] = {0: Counter({("all", ""): 0}), 1: Counter({("all", ""): 0})}
        for batch in batches:
            for text, toxic in zip(batch["t"], batch["toxic"], strict=True):
                seen[toxic]["all", ""] += 1
                seen[toxic].update({term for word in set(text.lower().split()) for term in terms_of(word)})
        keys = [k for k in seen[1] if k[1] or k[0] == "all"]
        yield pd.DataFrame([(*k, seen[1][k], seen[0][k]) for k in keys], columns=["kind", "term", "bad", "good"])
        rest = [k for k in seen[0] if k not in seen[1]]
        yield pd.DataFrame([(*k, 0, seen[0][k]) for k in rest], columns=["kind", "term", "bad", "good"])

    counts = rows.mapInPandas(count, "kind string, term string, bad long, good long").groupBy("kind", "term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    total = rows.agg(F.sum("toxic"), F.count("*")).first()
    bad, good = (total[0] or 0), (total[1] or 0) - (total[0] or 0)
    lift = F.log(((F.col("bad") + 0.5) / (bad + 1)) / ((F.col("good") + 0.5) / (good + 1)))
    strong = counts.where("kind != 'all' and bad >= 3").withColumn("lift", lift).where(F.col("lift") > math.log(12))
    top = strong.orderBy(F.desc(F.col("lift") * F.sqrt("bad")), "kind", "term").limit(most * len(TERM_KINDS)).collect()
    return {kind: frozenset([r.term for r in top if r.kind == kind][:most]) for kind in TERM_KINDS}


def label_model(votes: np.ndarray, known: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each row is toxic, from the ``votes`` (0 or 1) of all voters.

    Rates at which a voter strikes toxic and clean rows are estimated in turn with the rows' probabilities,
    which start from the ``known`` labels. Within a class, voters that strike together repeat each other, so a
    voter's evidence is divided by the voters it amounts to, itself and its correlations with others.
    """
    p = np.clip(known.astype(float), 0.02, 0.98)
    for _ in range(rounds):
        share = np.clip(p.mean(), 1e-3, 1 - 1e-3)
        rates, spare = [], np.zeros((votes.shape[1],) * 2)
        for w in (p, 1 - p):
            rate = (w @ votes + 0.5) / (w.sum() + 1)
            apart = (votes - rate) * np.sqrt(w / max(w.sum(), 1e-9))[:, None]
            cov = apart.T @ apart
            scale = np.sqrt(np.diag(cov)) + 1e-6
            spare += np.abs(cov / np.outer(scale, scale)) / 2
            rates.append(rate)
        weight = 1 / np.maximum(1, spare.sum(axis=1))
        hit, miss = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        evidence = votes @ (weight * hit) + (1 - votes) @ (weight * miss) + math.log(share / (1 - share))
        # A known label is one more voter, taken to be right 19 times in 20.
        p = 1 / (1 + np.exp(-np.clip(evidence + np.where(known > 0.5, 1, -1) * math.log(19), -30, 30)))
    return p


def as_features(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log1p(counts), 3.0)


def linear_fit(x: np.ndarray, target: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by Newton steps."""
    x1 = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x1.shape[1])
    ridge = np.diag([penalty] * x.shape[1] + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
        step = np.linalg.solve((x1 * (p * (1 - p))[:, None]).T @ x1 + ridge, x1.T @ (target - p) - ridge @ w)
        w += np.clip(step, -3, 3)
    return w[:-1], float(w[-1])


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic") -> Model:
    """A model from ``labelled`` rows, which the caller has bounded; rows without a label are left out.

    Terms come from one half of the rows and the voters are judged on the other, where they are news.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(F.coalesce(F.col(text), F.lit("")).alias("t"), F.col(label).cast("int").alias("toxic"))
    half = F.pmod(F.xxhash64("t"), F.lit(2))
    terms = typical_terms(rows.where(half == 0))
    words = Strikes(terms)

    @F.pandas_udf("array<int>")
    def hits(texts: pd.Series) -> pd.Series:
        return pd.Series([words.count(t) for t in texts], dtype=object)

    judged = rows.where(half == 1).select(hits("t").alias("hits"), "toxic").collect()
    counts = np.array([r.hits for r in judged], float).reshape(-1, len(VOTERS))
    if not len(counts):
        return Model(terms, np.ones(len(VOTERS)), -2.0)
    target = label_model((counts > 0).astype(float), np.array([r.toxic for r in judged]))
    return Model(terms, *linear_fit(as_features(counts), target))


def toxicity(text: Column, model: Model) -> Column:
    """A score from 0 to 1, higher where toxic is likelier; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = Strikes(model.terms)
        for batch in batches:
            counts = np.array([words.count(t) for t in batch], float).reshape(-1, len(VOTERS))
            yield pd.Series(1 / (1 + np.exp(-np.clip(as_features(counts) @ model.weights + model.bias, -30, 30))))

    return score(F.coalesce(text, F.lit("")))
