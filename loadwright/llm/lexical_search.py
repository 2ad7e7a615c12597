"""Ranked lexical search for many items at once, sharing what their terms have in common.

Items are taken in blocks. Within a block, pairs of terms that stand in several items are joined over and over, the
most shared first, so that items become sums over a graph of shared term sets. For a run of documents, every set's
partial scores are then added up once, whatever the number of items that use it. Each task keeps only the best
documents of each item, so no table of item and document pairs arises.

A document's score for a term of weight ``w`` is ``w * ((1000000000 * tf) div (1000 * tf + 12 * m))``, where ``m``
grows with the document's length, ``100 - 25 + (25 * n * N) div L``. All of it is whole numbers, so ties are exact.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.session import fresh_run_dir

# Limits of one block of items, which travels to every task. More items make more blocks.
MOST_ITEMS, MOST_TERMS = 2_000, 50_000
# Terms of one item among which shared pairs are looked for: those in the most items.
MOST_PAIRED = 64
# Partial scores held at once.
MOST_CELLS = 2_000_000

# Letters and digits as they are, A to Z in lower case, all other ASCII characters as blanks.
LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """Maximal runs of letters, digits and non-ASCII characters, only A to Z in lower case."""
    return text.translate(LETTERS).split()


class Plan(NamedTuple):
    """How to get a block's scores from those of single terms.

    Nodes are numbered: first ``leaves`` (term, times in the item), then ``sums`` of two earlier nodes each.
    ``items`` lists the nodes that make up each item.
    """

    terms: list[bytes]
    leaves: list[tuple[int, int]]
    sums: list[tuple[int, int]]
    items: list[list[int]]


def share_terms(items: list[Counter]) -> Plan:
    """Mines the term sets that ``items`` (terms with their number of times) share."""
    terms = sorted(set().union(*items))
    number = {t: i for i, t in enumerate(terms)}
    leaves: dict[tuple[int, int], int] = {}
    sets = [{leaves.setdefault((number[t], n), len(leaves)) for t, n in item.items()} for item in items]
    spread = Counter(x for s in sets for x in s)
    users: dict[tuple[int, int], set[int]] = defaultdict(set)
    paired = [sorted((x for x in s if spread[x] > 1), key=lambda x: (-spread[x], x))[:MOST_PAIRED] for s in sets]
    for i, s in enumerate(paired):
        s.sort()
        for at, a in enumerate(s):
            for b in s[at + 1 :]:
                users[a, b].add(i)
    open_, sums = [set(s) for s in paired], []
    queue = [(-len(u), pair) for pair, u in users.items() if len(u) > 1]
    heapq.heapify(queue)
    while queue:
        n, pair = heapq.heappop(queue)
        using = {i for i in users[pair] if pair[0] in open_[i] and pair[1] in open_[i]}
        if len(using) < -n:
            users[pair] = using
            if len(using) > 1:
                heapq.heappush(queue, (-len(using), pair))
            continue
        new = len(leaves) + len(sums)
        sums.append(pair)
        fresh: dict[tuple[int, int], set[int]] = defaultdict(set)
        for i in using:
            for s in (open_[i], sets[i]):
                s.difference_update(pair)
            for other in open_[i]:
                fresh[other, new].add(i)
            open_[i].add(new)
            sets[i].add(new)
        users.update(fresh)
        for p, u in fresh.items():
            if len(u) > 1:
                heapq.heappush(queue, (-len(u), p))
    return Plan(terms, list(leaves), sums, [sorted(s) for s in sets])


def item_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """Items as ``(number, id, terms with their times)``, in blocks of bounded size."""
    block, known = [], set()
    for row in items.toLocalIterator():
        terms = Counter(terms_of((row.text or "").encode()))
        if block and (len(block) >= MOST_ITEMS or len(known | terms.keys()) > MOST_TERMS):
            yield block
            block, known = [], set()
        known |= terms.keys()
        block.append((row.id, terms))
    if block:
        yield block


def postings(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Each document's number of terms ``n``, and which of ``terms`` it holds how often. Texts without a term are left out."""
    number = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = number.value
        for batch in batches:
            n, found, times, ends = [], [], [], [0]
            for text in batch["text"].to_pylist():
                words = terms_of(text)
                held = Counter(x for x in map(known.get, words) if x is not None)
                n.append(len(words))
                found += held.keys()
                times += held.values()
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (found, times)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(n, pa.int64()), *lists], names=["id", "n", "terms", "times"])

    texts = docs.where("text is not null").select("id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "id long, n long, terms array<int>, times array<int>").where("n > 0")


def term_documents(held: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten().to_numpy(), minlength=n_terms)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    out = np.zeros(n_terms, np.int64)
    for r in held.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[r.term] = r.n
    return out


class Best:
    """The ``k`` best documents of each item so far: highest score, then least id."""

    def __init__(self, n_items: int, k: int):
        self.k, self.least = k, np.ones(n_items, np.int64)
        self.rows = np.zeros((3, 0), np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Takes in the ``scores`` (a row for each item) of some documents."""
        item, doc = np.nonzero(scores >= self.least[:, None])
        rows = np.concatenate([self.rows, [item, ids[doc], scores[item, doc]]], 1)
        item, doc, score = rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        self.rows = rows[:, place < self.k]
        last = place == self.k - 1
        self.least[item[last]] = score[last]


def block_scores(plan: Plan, at: np.ndarray, doc: np.ndarray, value: np.ndarray, n_docs: int) -> np.ndarray:
    """Scores of ``n_docs`` documents for every item, from the ``value`` of each term ``at`` in each ``doc``."""
    single = np.zeros((len(plan.terms), n_docs), np.int64)
    single[at, doc] = value
    leaves = np.array(plan.leaves, np.int64).reshape(-1, 2)
    nodes = np.empty((len(leaves) + len(plan.sums), n_docs), np.int64)
    np.multiply(single[leaves[:, 0]], leaves[:, 1:], out=nodes[: len(leaves)])
    for i, (a, b) in enumerate(plan.sums, len(leaves)):
        np.add(nodes[a], nodes[b], out=nodes[i])
    return np.stack([nodes[item].sum(0) for item in plan.items])


def best_documents(held: DataFrame, plan: Plan, k: int) -> DataFrame:
    """The ``k`` best documents of each item of a block: ``item`` (its place in the block), ``id``, ``score``."""
    n_docs, n_terms = held.agg(F.count("*"), F.sum("n")).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in term_documents(held, len(plan.terms)).tolist()], np.int64)
    shared = held.sparkSession.sparkContext.broadcast((plan, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, weights = shared.value
        best = Best(len(plan.items), k)
        step = max(1, MOST_CELLS // (len(plan.terms) + len(plan.leaves) + len(plan.sums)))
        for batch in batches:
            for start in range(0, len(batch), step):
                rows = batch.slice(start, step)
                long = np.array([75 + 25 * n * n_docs // n_terms for n in rows["n"].to_pylist()], np.int64)
                doc = np.repeat(np.arange(len(rows)), rows["terms"].value_lengths().to_numpy())
                at, tf = rows["terms"].flatten().to_numpy(), rows["times"].flatten().to_numpy().astype(np.int64)
                value = weights[at] * (1_000_000_000 * tf // (1000 * tf + 12 * long[doc]))
                best.add(rows["id"].to_numpy(), block_scores(plan, at, doc, value, len(rows)))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.rows], names=["item", "id", "score"])

    return held.where("id is not null").mapInArrow(search, "item long, id long, score long")


def ranked(found: DataFrame, k: int, by: list[str]) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(df: DataFrame, items: DataFrame, k: int = 20, text: str = "text", order: str = "doc_id", item: str = "item_id") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` rows of ``df`` with the highest scores above 0 for each row of ``items``.

    Both tables have a column ``text``. ``order`` and ``item`` name whole-number columns that tell their rows apart; of
    equal scores the least ``order`` comes first. Rows without one count in the statistics but are not ranked. Null
    and empty texts have no terms: such documents count nowhere, such items have no rows. Each row of ``items`` is
    ranked by itself, also where ids repeat.
    """
    spark, base = df.sparkSession, fresh_run_dir(df.sparkSession, "lexical-search")
    docs = df.select(F.col(order).cast("long").alias("id"), F.col(text).alias("text"))
    out = None
    for n, block in enumerate(item_blocks(items.select(F.col(item).cast("long").alias("id"), F.col(text).alias("text")))):
        plan = share_terms([terms for _, terms in block])
        if not plan.terms:
            continue
        postings(docs, plan.terms).write.parquet(f"{base}/{n}")
        held = spark.read.parquet(f"{base}/{n}")
        if held.isEmpty():
            break
        # Tasks' best are cut down in groups of tasks first, so that an item's rows never meet in large numbers.
        found = ranked(best_documents(held, plan, k).withColumn("part", F.spark_partition_id() % 64), k, ["item", "part"])
        names = spark.createDataFrame([(i, id) for i, (id, _) in enumerate(block)], "item long, item_id long")
        found = ranked(found, k, ["item"]).join(F.broadcast(names), "item")
        found = found.select("item_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("doc_id"), "score")
        out = found if out is None else out.unionByName(found)
    return out if out is not None else spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
