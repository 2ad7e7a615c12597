"""Removal of passages that occur more than once anywhere in the corpus, by suffix sorting.

A byte goes when a string of ``SIZE`` bytes that covers it also starts somewhere else. Sorting the
suffixes of a whole corpus in one place is out of reach, so the strings that can be equal are first
brought together. Every window of ``SIZE`` bytes is filed under the short gram in it that hashes least.
Equal windows choose equal grams, and neighbouring windows mostly choose the same one, so a text is
filed as few segments:

* segments that occur twice are repeated as a whole, which hashes show;
* different segments with the same gram, as at the edges of a shared passage, are compared by a
  suffix array of their own: only suffixes smaller than their successor are sorted directly, the others
  follow from them in one scan over the buckets, and common prefixes of neighbours show the repeats;
* a gram with very many different segments is filed again under longer grams, until its groups are
  small or the gram is the whole window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.columns import remove
from loadwright.llm.rolling import WORD, Substrings
from loadwright.session import fresh_run_dir

SIZE = 200
GRAMS = (32, 96, 160, 200)
# Different segments of one gram that one task compares, at most 8 MB of text.
MOST_SEGMENTS = 20_000
BLOCK = 1 << 20
# A byte that no UTF-8 text holds.
BREAK = b"\xff"


def file_windows(body: bytes, gram: int, size: int = SIZE) -> tuple[np.ndarray, ...]:
    """The segments of a text: gram hash, segment hash, first and last window, place of the gram."""
    if len(body) > BLOCK:
        step = BLOCK - size + 1
        parts = [[*file_windows(body[at : at + BLOCK], gram, size), at] for at in range(0, len(body) - size + 1, step)]
        return tuple(np.concatenate([p[k] + (p[5] if k > 1 else WORD(0)) for p in parts]) for k in range(5))
    if len(body) < size:
        return np.zeros(0, WORD), np.zeros(0, WORD), *[np.zeros(0, np.int64)] * 3
    text = Substrings(body)
    starts = np.arange(len(body) - gram + 1)
    hashes = text.hash(starts, starts + gram)
    # The low bits hold the place, so the leftmost of equal grams is the least.
    least, reach, wide = (hashes & WORD(2**64 - BLOCK)) | starts.astype(WORD), 1, size - gram + 1
    while 2 * reach <= wide:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if reach < wide:
        least = np.minimum(least[: len(least) - (wide - reach)], least[wide - reach :])
    place = (least & WORD(BLOCK - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    last = np.append(first[1:], len(place)) - 1
    at = place[first]
    return hashes[at], text.hash(first, last + size) ^ (at - first).astype(WORD), first, last, at


def suffix_order(text: bytes, depth: int) -> list[int]:
    """Starts of the suffixes of ``text`` in the order of their first ``depth`` bytes, by two-stage sorting."""
    n = len(text)
    smaller = bytearray(n)
    for i in range(n - 2, -1, -1):
        smaller[i] = text[i] < text[i + 1] or (text[i] == text[i + 1] and smaller[i + 1])
    direct = sorted([i for i in range(n) if smaller[i]], key=lambda i: text[i : i + depth])
    head, at, order = {}, 0, [-1] * n
    sizes, sorted_sizes = Counter(text), Counter(text[i] for i in direct)
    done = 0
    for c in sorted(sizes):
        head[c], at = at, at + sizes[c]
        order[at - sorted_sizes[c] : at] = direct[done : done + sorted_sizes[c]]
        done += sorted_sizes[c]
    last = text[n - 1]
    order[head[last]] = n - 1
    head[last] += 1
    for k in range(n):
        i = order[k] - 1
        if i >= 0 and not smaller[i]:
            order[head[text[i]]] = i
            head[text[i]] += 1
    return order


def _longest_shared(sides: list[bytes]) -> list[int]:
    """For each string the longest prefix that it shares with another one."""
    order = sorted(range(len(sides)), key=sides.__getitem__)
    out = [0] * len(sides)
    for a, b in pairwise(order):
        n = len(commonprefix([sides[a], sides[b]]))
        out[a], out[b] = max(out[a], n), max(out[b], n)
    return out


def repeated_windows(segments: list[bytes], places: list[int], gram: int, size: int = SIZE) -> Iterator[tuple[int, int, int]]:
    """Windows that start in more than one segment, as ``(segment, first, last)``; all segments share the gram at their place."""
    left = _longest_shared([s[:p][::-1] for s, p in zip(segments, places, strict=True)])
    right = _longest_shared([s[p + gram :] for s, p in zip(segments, places, strict=True)])
    able = [k for k in range(len(segments)) if left[k] + gram + right[k] >= size]
    if len(able) < 2:
        return
    cut = [(k, places[k] - left[k]) for k in able]
    parts = [segments[k][at : places[k] + gram + right[k]] for k, at in cut]
    text = BREAK.join(parts) + BREAK
    twice = set()
    order = suffix_order(text, size)
    for a, b in pairwise(order):
        if text[a] == text[b] and text[a : a + size] == text[b : b + size]:
            twice.update((a, b))
    start = 0
    for (k, at), part in zip(cut, parts, strict=True):
        hits = [i for i in range(len(part) - size + 1) if start + i in twice]
        edges = [i for i, h in enumerate(hits) if not i or h != hits[i - 1] + 1]
        for e, after in pairwise([*edges, len(hits)]):
            yield k, at + hits[e], at + hits[after - 1]
        start += len(part) + 1


def text_id(text: Column) -> Column:
    """A binary id of 128 bits for a text; equal texts share it, and null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def file_texts(texts: DataFrame, gram: int, size: int = SIZE) -> DataFrame:
    """The segments of ``texts`` (``id``, ``shift``, ``body``), their windows counted from the start of the whole text."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at : at + 1000]
                found = [file_windows(b, gram, size) for b in rows["body"]]
                times = [len(f[0]) for f in found]
                shift = np.repeat(rows["shift"].to_numpy(), times)
                g, s, first, last, place = (np.concatenate([f[k] for f in found]) for k in range(5))
                yield pd.DataFrame({
                    "gram": g.astype(np.int64), "segment": s.astype(np.int64), "id": np.repeat(rows["id"].to_numpy(), times),
                    "first": first + shift, "last": last + shift, "place": place + shift,
                })

    return texts.mapInPandas(scan, "gram long, segment long, id binary, first long, last long, place long")


def compare_segments(segments: DataFrame, gram: int, size: int = SIZE) -> DataFrame:
    """Repeated windows ``(id, first, last)`` of different segments that share a gram."""

    def groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            # The last group may go on in the next batch.
            ends = batch["gram"].searchsorted(batch["gram"].iloc[-1])
            rest = batch.iloc[ends:]
            yield compared(batch.iloc[:ends])
        if rest is not None:
            yield compared(rest)

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        found, grams = [], rows["gram"].to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1], [True]])) if len(rows) else []
        bodies, ids = rows["body"].tolist(), rows["id"].tolist()
        first, place = rows["first"].tolist(), rows["place"].tolist()
        for a, b in pairwise(edges):
            for k, start, end in repeated_windows(bodies[a:b], [place[i] - first[i] for i in range(a, b)], gram, size):
                found.append((ids[a + k], first[a + k] + start, first[a + k] + end))
        return pd.DataFrame(found, columns=["id", "first", "last"])

    together = segments.repartition("gram").sortWithinPartitions("gram")
    return together.mapInPandas(groups, "id binary, first long, last long")


def repeated_places(df: DataFrame, text: str = "text", size: int = SIZE, most: int = MOST_SEGMENTS, grams: tuple[int, ...] = GRAMS) -> DataFrame:
    """Every window of ``size`` bytes that occurs more than once in ``df``, as ``(id, first, last)`` for runs of starts.

    ``id`` stands for a text, so copies of a text share their rows.
    """
    spark = df.sparkSession
    base = fresh_run_dir(spark, "repeated-passages")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    pieces = df.select(text_id(F.col(text)).alias("id"), F.lit(0).cast("long").alias("shift"), body.alias("body"))
    whole, found = pieces, []
    for gram in grams:
        filed = stored(file_texts(pieces, gram, size), f"{gram}-filed")
        common = filed.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
        shared = stored(filed.join(common, "gram"), f"{gram}-shared")
        remove(spark, f"{base}/{gram}-filed")
        at = F.min(F.struct("id", "first", "last", "place")).alias("at")
        kinds = stored(shared.groupBy("gram", "segment").agg(F.count("*").alias("n"), at), f"{gram}-segments")
        twice = kinds.where("n > 1").select("gram", "segment")
        found.append(shared.join(twice, ["gram", "segment"]).select("id", "first", "last").distinct())
        mixed = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
        wanted = kinds.join(mixed, "gram").select("at.id", F.struct("gram", "at.first", "at.last", "at.place", "kinds").alias("s"))
        lists = wanted.groupBy("id").agg(F.collect_list("s").alias("list"))
        source = whole.join(lists.select("id"), "id", "left_semi").dropDuplicates(["id"])
        cut = source.join(lists, "id").select("id", F.explode(F.transform("list", lambda s: F.struct(
            s["gram"].alias("gram"), s["first"].alias("first"), s["place"].alias("place"), s["kinds"].alias("kinds"),
            F.substring("body", (s["first"] + 1).cast("int"), (s["last"] - s["first"] + size).cast("int")).alias("body"),
        ))).alias("s")).select("id", "s.*")
        segments = stored(cut, f"{gram}-texts")
        found.append(compare_segments(segments.where(F.col("kinds") <= most), gram, size))
        many = segments.where(F.col("kinds") > most)
        if gram == size or many.isEmpty():
            break
        pieces = many.select("id", F.col("first").alias("shift"), "body")
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return stored(out.distinct(), "windows")


def without_repeats(df: DataFrame, text: str = "text", size: int = SIZE, most: int = MOST_SEGMENTS) -> DataFrame:
    """``df`` as a struct ``row``, with ``removed`` (its maximal removed runs, in bytes) and ``kept`` (the other bytes).

    Strings are judged on the texts as given, across and within them; null counts as empty.
    """
    # Runs may lie inside others. With starts and ends sorted apart, a gap follows the k-th end exactly where the next start lies beyond it.
    firsts, lasts = (F.sort_array(F.collect_list(c)).alias(c) for c in ("first", "last"))
    windows = repeated_places(df, text, size, most).groupBy("id").agg(firsts, lasts)
    starts = F.filter("first", lambda x, i: F.coalesce(x > F.get("last", i - 1) + size, F.lit(True)))
    ends = F.filter("last", lambda x, i: F.coalesce(F.get("first", i + 1) > x + size, F.lit(True)))
    runs = windows.select("id", starts.alias("starts"), F.transform(ends, lambda x: x + size).alias("ends"))
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), text_id(F.col(text)).alias("id"))
    joined = rows.join(runs, "id", "left")
    body = F.coalesce(F.col(f"row.{text}"), F.lit("")).cast("binary")
    none = F.array().cast("array<long>")
    data = joined.select("row", body.alias("body"), F.coalesce("starts", none).alias("starts"), F.coalesce("ends", none).alias("ends"))
    gaps = F.transform(F.sequence(F.lit(0), F.size("starts")), lambda i: F.substring(
        "body", (F.coalesce(F.get("ends", i - 1), F.lit(0)) + 1).cast("int"),
        (F.coalesce(F.get("starts", i), F.octet_length("body")) - F.coalesce(F.get("ends", i - 1), F.lit(0))).cast("int"),
    ).cast("string"))
    kept = F.when(F.size("starts") == 0, F.col("body")).otherwise(F.array_join(gaps, "").cast("binary"))
    return data.select("row", F.arrays_zip("starts", "ends").alias("removed"), kept.alias("kept"))


def drop_repeats(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows and columns of ``df`` without the repeated bytes of their texts; characters cut in half go whole. Null stays null."""
    done = without_repeats(df, text)
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    new = F.when(F.size("removed") == 0, F.col(f"row.{text}")).otherwise(whole)
    return done.select(*[(new if c == text else F.col("row")[c]).alias(c) for c in df.columns])
