"""Near-duplicate classes by Order MinHash.

A text is its k-mers of words, each labelled with how often it has occurred before. Every band
of a sketch takes the ``RANKS`` labelled k-mers with the least hashes and keeps them in the order
of the text, so texts meet in a band when they share k-mers in the same order, not just a bag of
them. Texts that meet are compared with the most typical text of the band and linked when an
alignment of their k-mers, held to a band of diagonals, is similar enough. Where texts of a band
are still in different classes, all of them are compared, in groups that fit one task. Classes are the
connected components of the links.

Equal texts are one node throughout, so copies are never compared with each other.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.columns import words_of
from loadwright.llm.components import connected_components
from loadwright.llm.rolling import WORD, Substrings, mix
from loadwright.session import fresh_run_dir

WORDS = 5
SIMILARITY = 0.8
BANDS = 10
RANKS = 2
SPREAD = 64
# A group whose texts are all compared has at most so many, where a long text counts once for every LONG bytes.
MOST_COMPARED = 1024
LONG = 4096

BREAKS = np.zeros(256, bool)
BREAKS[[9, 10, 11, 12, 13, 32]] = True


def labelled_kmers(text: str, k: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's k-mers of words, plain and with their occurrence; a shorter text is one k-mer."""
    data = text.encode()
    gap = np.concatenate([[True], BREAKS[np.frombuffer(data, np.uint8)], [True]])
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    if not len(edges):
        return np.zeros(0, WORD), np.zeros(0, WORD)
    words = Substrings(data).hash(edges[::2], edges[1::2])
    n = max(1, len(words) - k + 1)
    plain = np.zeros(n, WORD)
    for j in range(min(k, len(words))):
        plain = mix(plain * WORD(31) + words[j : j + n])
    order = np.argsort(plain, kind="stable")
    ranked = plain[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    starts = np.flatnonzero(first)
    seen = np.empty(n, WORD)
    seen[order] = (np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))).astype(WORD)
    return plain, mix(plain + seen * WORD(0xD6E8FEB86659FD93))


def sketch(text: str) -> list[int]:
    """One value per band: the ``RANKS`` labelled k-mers with the least hashes, in text order."""
    labelled = labelled_kmers(text)[1]
    n = len(labelled)
    if not n:
        return []
    seeds = np.array([0xA0761D6478BD642F * (band + 1) % (1 << 64) for band in range(BANDS)], WORD)
    value, at_once = np.arange(BANDS).astype(WORD), max(1, (1 << 20) // n)
    for low in range(0, BANDS, at_once):
        h = mix(labelled ^ seeds[low : low + at_once, None])
        least = np.sort(np.argpartition(h, RANKS)[:, :RANKS]) if n > RANKS else np.tile(np.arange(n), (len(h), 1))
        for rank in least.T:
            value[low : low + at_once] = mix(value[low : low + at_once] * WORD(31) + labelled[rank])
    return value.astype(np.int64).tolist()


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared k-mers over all k-mers of two texts, counting only those that align in order.

    ``a`` and ``b`` are labelled k-mers, so each occurs once in a text and the best alignment is the longest
    rising run of matches. At a similarity of ``least`` no match can lie further off the diagonal than the
    k-mers that may be left unmatched, which bounds the band.
    """
    shorter, longer = sorted((len(a), len(b)))
    if shorter < least * longer or not shorter:
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    inside = np.abs(i - j) <= (1 - least) * longer + 1
    i, j = i[inside], j[inside]
    if len(i) < least / (1 + least) * (len(a) + len(b)) - 1e-9:
        return 0.0
    j = j[np.argsort(i)]
    run = len(j)
    if np.any(np.diff(j) < 0):
        tails: list[int] = []
        for x in j.tolist():
            at = bisect_left(tails, x)
            tails[at : at + 1] = [x]
        run = len(tails)
    return run / (len(a) + len(b) - run)


def text_key(text: Column) -> Column:
    """128 bits that stand for a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def first_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """Texts that meet in a band, each paired with the band's most typical text: ``(a, hub)``.

    A text is typical when it meets many others over all its bands, as the original of many copies does.
    Pairs grow with the number of texts, never with the square of a group. Those whose numbers of k-mers differ
    too much to be similar are left out.
    """
    bands = texts.select("key", "kmers", F.explode("bands").alias("band"))
    met = bands.join(bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band")
    typical = met.groupBy("key").agg(F.sum(F.log2("n")).alias("weight"))
    hubs = met.join(typical, "key").groupBy("band").agg(F.max(F.struct("weight", "key", "kmers")).alias("hub"))
    alike = F.least("kmers", "hub.kmers") >= similarity * F.greatest("kmers", "hub.kmers") - 1e-6
    return met.join(hubs, "band").where((F.col("key") != F.col("hub.key")) & alike).select(F.col("key").alias("a"), F.col("hub.key").alias("hub")).distinct()


def links_within(kmers: list[np.ndarray], roots: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """Links that join all classes of a group in which some texts are similar enough, as positions in ``kmers``.

    Shared k-mers of all pairs are counted first; only texts of different classes that share enough are aligned.
    """
    n, sizes = len(kmers), np.array([len(k) for k in kmers], np.float32)
    values, column, times = np.unique(np.concatenate(kmers), return_inverse=True, return_counts=True)
    # K-mers of one text only are shared by no pair.
    common = times > 1
    row, column = np.repeat(np.arange(n), sizes.astype(int))[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    values, order = values[common], np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    shared = np.zeros((n, n), np.float32)
    for low in range(0, len(values), LONG):
        part = slice(*np.searchsorted(column, [low, low + LONG]))
        has = np.zeros((n, LONG), np.float32)
        has[row[part], column[part] - low] = 1
        shared += has @ has.T
    enough = shared >= (similarity * (sizes[:, None] + sizes - shared)) - 1e-3
    _, roots = np.unique(roots, return_inverse=True)
    for a, b in np.argwhere(np.triu(enough & (roots[:, None] != roots), 1)).tolist():
        if roots[a] != roots[b] and aligned_similarity(kmers[a], kmers[b], similarity) >= similarity:
            roots[roots == roots[b]] = roots[a]
            yield a, b


def close_groups(texts: DataFrame, roots: DataFrame, base: str) -> DataFrame:
    """Groups of texts that share a band but not their class, each small enough for one task: ``(group, key, root)``.

    The texts of a larger group are dealt into parts, and every two parts make a group, so all of them still meet.
    A class that fills parts of its own is not compared with itself.
    """
    half = MOST_COMPARED // 2
    split = texts.join(roots, "key").select("key", "root", "weight", F.explode("bands").alias("band"))
    met = split.groupBy("band").agg(F.sum("weight").alias("size"), F.count("*").alias("n"), F.min("root").alias("r1"), F.max("root").alias("r2"))
    # Two texts alone in a band have been compared as a text and its hub.
    split.join(met.where("r1 != r2 and n > 2").select("band", "size"), "band").write.parquet(f"{base}/bands")
    rows = texts.sparkSession.read.parquet(f"{base}/bands")
    small = rows.where(F.col("size") <= MOST_COMPARED).select(F.col("band").alias("group"), "key", "root")

    large = rows.where(F.col("size") > MOST_COMPARED)
    classes = large.groupBy("band", "root").agg(F.sum("weight").alias("filled"))
    # The class that has parts of its own; the others share theirs.
    classes = classes.withColumn("own", F.when(F.col("filled") > half, F.col("root")).otherwise(F.lit(b"")))
    shares = classes.groupBy("band", "own").agg(F.ceil(F.sum("filled") / half).alias("parts"))
    places = classes.join(shares, ["band", "own"]).select("band", "root", "own", "parts")
    part = F.struct("own", F.pmod(F.xxhash64("key"), F.col("parts")).alias("deal"))
    dealt = large.join(places, ["band", "root"]).select("band", "key", "root", part.alias("part"))
    parts = shares.select("band", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("deal"), "own")
    parts = parts.select("band", F.struct("own", "deal").alias("part"))
    a, b = parts.withColumnRenamed("part", "a"), parts.withColumnRenamed("part", "b")
    pairs = a.join(b, "band").where((F.col("a") <= F.col("b")) & ((F.col("a.own") != F.col("b.own")) | (F.col("a.own") == F.lit(b""))))
    sides = pairs.select("band", F.xxhash64("band", "a", "b").alias("group"), F.explode(F.array_distinct(F.array("a", "b"))).alias("part"))
    return small.union(dealt.join(sides, ["band", "part"]).select("group", "key", "root"))


def texts_of(df: DataFrame, keys: DataFrame, text: str) -> DataFrame:
    """``(key, t)``: the texts of ``df`` whose key is among ``keys``, each once."""
    body = df.select(text_key(F.col(text)).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    return body.join(keys.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])


def links_in_groups(df: DataFrame, groups: DataFrame, text: str, similarity: float) -> DataFrame:
    """Links ``(a, b)`` between the classes of each of the ``groups``, from comparing all of its texts."""

    def link(group: pd.DataFrame) -> pd.DataFrame:
        found = list(links_within([labelled_kmers(t)[1] for t in group["t"]], group["root"].to_numpy(), similarity))
        keys = group["key"].to_numpy()
        return pd.DataFrame({"a": [keys[a] for a, _ in found], "b": [keys[b] for _, b in found]})

    return groups.join(texts_of(df, groups, text), "key").groupBy("group").applyInPandas(link, "a binary, b binary")


def similar_pairs(df: DataFrame, pairs: DataFrame, text: str, similarity: float) -> DataFrame:
    """The ``pairs`` whose texts are similar enough, as links ``(a, b)``.

    A hub that very many texts meet is compared in ``SPREAD`` tasks, each with its own copy of the hub's text.
    """
    dealt = pairs.withColumn("deal", F.pmod(F.xxhash64("a"), F.lit(SPREAD)).cast("int"))
    hubs = dealt.select("hub", "deal").distinct().select(F.col("hub").alias("key"), "hub", "deal", F.lit(True).alias("is_hub"))
    wanted = dealt.select(F.col("a").alias("key"), "hub", "deal", F.lit(False).alias("is_hub")).union(hubs)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hub = np.zeros(0, WORD)
        for rows in batches:
            near = []
            for is_hub, t in zip(rows["is_hub"], rows["t"], strict=True):
                kmers = labelled_kmers(t)[1]
                hub = kmers if is_hub else hub
                near.append(not is_hub and aligned_similarity(kmers, hub, similarity) >= similarity)
            yield rows.loc[near, ["key", "hub"]].set_axis(["a", "b"], axis=1)

    # Sorted so that a hub comes right before the texts that are compared with it.
    met = wanted.join(texts_of(df, wanted, text), "key").repartition("hub", "deal")
    return met.sortWithinPartitions("hub", "deal", F.desc("is_hub")).mapInPandas(link, "a binary, b binary")


def near_duplicate_classes(df: DataFrame, text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``(key, root)`` for every distinct text of ``df``: its key and the key that names its class.

    Texts without a word are alike only when equal. Null counts as empty.
    """
    spark = df.sparkSession
    base = fresh_run_dir(spark, "near-duplicates")

    @F.pandas_udf("array<long>")
    def sketches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([sketch(t) for t in batch], dtype=object)

    body = F.coalesce(F.col(text), F.lit(""))
    weight = F.ceil((F.octet_length(body) + 1) / LONG)
    n_kmers = F.greatest(F.lit(1), F.size(words_of(body)) - (WORDS - 1))
    known = df.select(text_key(F.col(text)).alias("key"), weight.alias("weight"), n_kmers.alias("kmers"), sketches(body).alias("bands"))
    known.groupBy("key").agg(F.first("weight").alias("weight"), F.first("kmers").alias("kmers"), F.first("bands").alias("bands")).write.parquet(f"{base}/sketches")
    texts = spark.read.parquet(f"{base}/sketches")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    def with_roots(links: DataFrame) -> DataFrame:
        roots = connected_components(links).withColumnRenamed("node", "key")
        return texts.select("key").join(roots, "key", "left").select("key", F.coalesce("root", "key").alias("root"))

    links = stored(similar_pairs(df, stored(first_pairs(texts, similarity), "pairs"), text, similarity), "links")
    roots = stored(with_roots(links), "roots")
    more = stored(links_in_groups(df, close_groups(texts, roots, base), text, similarity), "closer-links")
    return with_roots(roots.toDF("a", "b").union(more))


def keep_one_of_each(df: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """The rows of ``df`` with one row left of each class: that with the least ``order`` (null last, then by text)."""
    spark = df.sparkSession
    path = fresh_run_dir(spark, "near-duplicate-choice")
    classes = near_duplicate_classes(df, text)
    ids = df.select(text_key(F.col(text)).alias("key"), F.col(order).alias("id")).groupBy("key", "id").agg(F.count("*").alias("n"))
    best = ids.join(classes, "key").groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "key", "n")).alias("first"))
    best.select("first.key", "first.id", "first.n").write.parquet(path)
    chosen = spark.read.parquet(path).withColumnsRenamed({"key": "_key", "id": "_id", "n": "_n"})
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), text_key(F.col(text)).alias("k"), F.col(order).alias("i"))
    kept = rows.join(chosen, (F.col("k") == F.col("_key")) & F.col("i").eqNullSafe(F.col("_id")))
    # Rows that repeat both id and text are told apart by nothing, so any one of them stays.
    return kept.where("_n = 1").select("row.*").union(kept.where("_n > 1").dropDuplicates(["k", "i"]).select("row.*"))
