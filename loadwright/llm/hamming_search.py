"""Exact top-k search over binary codes by incremental multi-index hashing.

A code is cut into segments, and each segment has an index from its value to the codes that hold it. If two
codes differ in few bits, some segment differs in fewer still. So a search looks up segment values at a radius
of 0, 1, 2 ... bits and stops as soon as its k-th verified distance is no more than what that radius covers.

Codes are dealt into shards and queries into blocks. A block first meets one shard. The k-th distance found there is
passed on to its meetings with the others, which stop as soon as their radius covers it. Equal codes beyond the k that
a query can return are dropped before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.session import fresh_run_dir

BITS, SEGMENTS = 64, 4
WIDTH = BITS // SEGMENTS
SHARD, QUERY_BLOCK = 1_000_000, 8_192
# Queries that are looked up together within a task.
TOGETHER = 128


def sign_code(vector: Column) -> Column:
    """64 bits as a long: which of a vector's first 64 values are above zero; null for a null vector."""
    bits = F.transform(F.slice(vector, 1, BITS), lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def masks(radius: int) -> np.ndarray:
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(WIDTH), radius)], np.int64)


def segment(codes: np.ndarray, s: int) -> np.ndarray:
    return ((codes >> np.uint64(s * WIDTH)) & np.uint64((1 << WIDTH) - 1)).astype(np.int64)


class Index:
    """The codes of one shard, by the value of each segment."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        self.codes, self.ids = codes, ids
        self.orders = [np.argsort(segment(codes, s), kind="stable") for s in range(SEGMENTS)]
        self.edges = [np.searchsorted(segment(codes, s)[o], np.arange((1 << WIDTH) + 1)) for s, o in enumerate(self.orders)]

    def at_radius(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of query and code places whose nearest segment, the first of equals, differs in ``radius`` bits."""
        flips = masks(radius)
        for s in range(SEGMENTS):
            values = (segment(queries, s)[:, None] ^ flips).ravel()
            low, n = self.edges[s][values], self.edges[s][values + 1] - self.edges[s][values]
            query = np.repeat(np.arange(len(values)) // len(flips), n)
            code = self.orders[s][np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)]
            parts = self.codes[code] ^ queries[query]
            parts = np.bitwise_count(parts.view(np.uint16).reshape(-1, SEGMENTS))
            first = parts.argmin(1) == s
            yield query[first], code[first]

    def search(self, queries: np.ndarray, own: np.ndarray, most: np.ndarray, k: int) -> np.ndarray:
        """Rows of query place, distance and id: the ``k`` nearest codes of each query but itself, ties by id.

        ``most`` is a distance that each query's k-th neighbour is known not to exceed; codes beyond it may be missing.
        """
        open_, most, best = np.arange(len(queries)), most.copy(), np.zeros((3, 0), np.int64)
        for radius in range(WIDTH + 1):
            # When the values to look up outnumber the codes, comparing with all of them covers every distance.
            whole = SEGMENTS * math.comb(WIDTH, radius) >= len(self.codes)
            if whole:
                best = best[:, ~np.isin(best[0], open_)]
                pairs = [(np.repeat(np.arange(len(open_)), len(self.codes)), np.tile(np.arange(len(self.codes)), len(open_)))]
            else:
                pairs = self.at_radius(queries[open_], radius)
            for query, code in pairs:
                query = open_[query]
                apart = np.bitwise_count(self.codes[code] ^ queries[query]).astype(np.int64)
                near = (apart <= most[query]) & (self.ids[code] != own[query])
                best = np.concatenate([best, [query[near], apart[near], self.ids[code[near]]]], 1)
            best = best[:, np.lexsort((best[2], best[1], best[0]))]
            place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
            best, last = best[:, place < k], best[:, place == k - 1]
            most[last[0]] = last[1]
            open_ = open_[most[open_] > SEGMENTS * (radius + 1) - 1]
            if whole or not len(open_):
                break
        return best


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, id, distance, rank)``: the ``k`` nearest of ``codes`` for each of ``queries`` (both ``id``, ``code``).

    A query is not its own neighbour. Rows without an id or code take no part, and repeated rows count once.
    """
    spark, base = codes.sparkSession, fresh_run_dir(codes.sparkSession, "nearest-codes")

    def trimmed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates().sort_values("id")
            yield batch[batch.groupby("code").cumcount() <= k]

    codes.select("id", "code").dropna().mapInPandas(trimmed, "id long, code long").write.parquet(f"{base}/codes")
    queries.select("id", "code").dropna().dropDuplicates().write.parquet(f"{base}/queries")
    usable, asked = spark.read.parquet(f"{base}/codes"), spark.read.parquet(f"{base}/queries")
    n, cores = asked.count(), spark.sparkContext.defaultParallelism
    shards = -(-usable.count() // SHARD) or 1
    blocks = max(-(-n // QUERY_BLOCK), min(cores, -(-n // TOGETHER))) or 1
    each = lambda first, last: F.explode(F.sequence(F.lit(first), F.lit(last)))
    index = usable.withColumn("shard", F.pmod(F.xxhash64("code"), F.lit(shards)).cast("int")).withColumn("block", each(0, blocks - 1))
    wanted = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        left, found = left.drop_duplicates(["id", "code"]), []
        if len(left) and len(right):
            shard = Index(left["code"].to_numpy().view(np.uint64), left["id"].to_numpy())
            for at in range(0, len(right), TOGETHER):
                some = right.iloc[at : at + TOGETHER]
                query, apart, id = shard.search(some["code"].to_numpy().view(np.uint64), some["id"].to_numpy(), some["most"].to_numpy(np.int64), k)
                found.append(pd.DataFrame({"query_id": some["id"].to_numpy()[query], "id": id, "distance": apart}))
        return pd.concat(found) if found else pd.DataFrame({c: np.zeros(0, np.int64) for c in ("query_id", "id", "distance")})

    def meetings(index: DataFrame, wanted: DataFrame, parts: int) -> DataFrame:
        """Every block with every shard; the number of tasks is fixed, as the work is far greater than the data."""
        left, right = (df.repartition(parts, "block", "shard").groupBy("block", "shard") for df in (index, wanted))
        return left.cogroup(right).applyInPandas(meet, "query_id long, id long, distance int")

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    start = wanted.withColumns({"shard": F.lit(0), "most": F.lit(BITS)})
    met = meetings(index.where("shard = 0"), start, blocks)
    if shards > 1:
        met.write.parquet(f"{base}/first")
        met = spark.read.parquet(f"{base}/first")
        last = met.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.max("distance")).alias("most"))
        rest = wanted.join(last, "id", "left").withColumn("most", F.coalesce("most", F.lit(BITS))).withColumn("shard", each(1, shards - 1))
        met = met.unionByName(meetings(index.where("shard > 0"), rest, blocks * (shards - 1)))
    return met.withColumn("rank", rank).where(F.col("rank") <= k)
