"""Byte-pair encoding and decoding with a contiguous array of ranks.

A word is held as an array of parts with, beside it, the merge rank of each adjacent pair.
The lowest rank is found by a scan, its boundary deleted and the two neighbouring ranks
refreshed, until no pair can merge. Short words of like length are merged together, one
array row each; a long word, where repeated scans would cost its length squared, takes its
pairs from a heap instead. Each worker keeps the words it has met.
"""

from __future__ import annotations

import functools
import heapq
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NONE = np.int32(2**31 - 1)
# Other white space than the blank and the line feed.
ODD_SPACES = "\t\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
LONGEST_SCAN = 64
# Words merged at a time: their arrays fit in a core's cache.
BLOCK = 4096
# Pieces that a worker remembers, about 40 MB.
MOST_CACHED = 180_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, as ``{character: byte}``."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class RankArray:
    """Merges words, given as bytes, into the ids of a byte-level vocabulary."""

    def __init__(self, tokenizer: str):
        with open(tokenizer, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()
        self.first = np.zeros(256, np.int32)
        self.last = np.zeros(256, np.int32)
        for c, b in letters.items():
            self.first[b], self.last[b] = vocab[c], vocab[c + end]
        self.spelling = {i: bytes(letters[c] for c in t) if all(c in letters for c in t) else t.encode() for t, i in vocab.items()}
        self.spelling |= {i: t.encode() for t, i in self.special.items()}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self._index(np.array([vocab[a] << 20 | vocab[b] for a, b in pairs], np.int64))

    def _index(self, keys: np.ndarray) -> None:
        """An open-addressed table from a pair of ids to its rank, probed for many pairs at a time."""
        self.bits = max(4, int(len(keys)).bit_length() + 2)
        self.keys = np.full((1 << self.bits) + 64, -1, np.int64)
        self.ranks = np.full(len(self.keys), NONE, np.int32)
        slots, self.probes = self._slot(keys), 1
        for rank, (key, slot) in enumerate(zip(keys.tolist(), slots.tolist(), strict=True)):
            at = slot
            while self.keys[at] not in (-1, key):
                at += 1
            if self.keys[at] == -1:
                self.keys[at], self.ranks[at] = key, rank
            self.probes = max(self.probes, at - slot + 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids; NONE for pairs that never merge or hold a filler (-1)."""
        keys = np.where((left < 0) | (right < 0), -2, left.astype(np.int64) << 20 | right).ravel()
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.ranks[slot], NONE)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != -1) & (keys >= 0))
        for step in range(1, self.probes):
            if not len(open_):
                break
            found = self.keys[slot[open_] + step]
            hit = found == keys[open_]
            out[open_[hit]] = self.ranks[slot[open_[hit]] + step]
            open_ = open_[~hit & (found != -1)]
        return out.reshape(left.shape)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, four little-endian bytes each."""
        out = [b""] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        low = 0
        for high in (3, 6, 9, 12, 16, 24, 36, LONGEST_SCAN):
            rows = np.flatnonzero((sizes > low) & (sizes <= high))
            low = high
            for block in np.split(rows, range(BLOCK, len(rows), BLOCK)):
                if len(block):
                    self._merge_block([words[i] for i in block.tolist()], block, sizes[block], high, out)
        for i in np.flatnonzero(sizes > LONGEST_SCAN):
            out[i] = self._merge_long(words[i])
        return out

    def _merge_block(self, words: list[bytes], rows: np.ndarray, sizes: np.ndarray, width: int, out: list[bytes]) -> None:
        text = np.frombuffer(b"".join([w.ljust(width, b"\0") for w in words]), np.uint8).reshape(-1, width)
        parts = np.where(np.arange(width) < sizes[:, None], self.first[text], np.int32(-1))
        line = np.arange(len(words))
        parts[line, sizes - 1] = self.last[text[line, sizes - 1]]
        ranks = np.full(parts.shape, NONE)
        ranks[:, :-1] = self.rank(parts[:, :-1], parts[:, 1:])
        while True:
            at = ranks.argmin(axis=1)
            best = ranks[line, at]
            done = best == NONE
            if done.any():
                ids, wide = parts[done].astype("<i4").tobytes(), 4 * parts.shape[1]
                for k, (row, n) in enumerate(zip(rows[done].tolist(), sizes[done].tolist(), strict=True)):
                    out[row] = ids[k * wide : k * wide + 4 * n]
                live = ~done
                parts, ranks, rows, sizes, at, best = parts[live], ranks[live], rows[live], sizes[live], at[live], best[live]
                line = np.arange(len(at))
                if not len(parts):
                    return
            # Delete the boundary after ``at``: what lies to the right moves one place left.
            stay = np.arange(parts.shape[1] - 1) < at[:, None]
            ranks = np.where(stay, ranks[:, :-1], ranks[:, 1:])
            stay[line[at < stay.shape[1]], at[at < stay.shape[1]]] = True
            parts = np.where(stay, parts[:, :-1], parts[:, 1:])
            sizes = sizes - 1
            new = self.merged[best]
            parts[line, at] = new
            right = np.where(at + 1 < parts.shape[1], parts[line, np.minimum(at + 1, parts.shape[1] - 1)], -1)
            ranks[line, at] = self.rank(new, right)
            inner = np.flatnonzero(at > 0)
            ranks[inner, at[inner] - 1] = self.rank(parts[inner, at[inner] - 1], new[inner])

    def _merge_long(self, word: bytes) -> bytes:
        ids = self.first[np.frombuffer(word, np.uint8)]
        ids[-1] = self.last[word[-1]]
        first_ranks = self.rank(ids[:-1], ids[1:])
        parts, n = ids.tolist(), len(word)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(int(r), int(i), parts[i], parts[i + 1]) for i, r in enumerate(first_ranks) if r != NONE]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue
            parts[i], parts[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n:
                    r = int(self.rank(np.array([parts[left]]), np.array([parts[right]]))[0])
                    if r != NONE:
                        heapq.heappush(heap, (r, left, parts[left], parts[right]))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()


class TextEncoder:
    """Encodes and decodes texts: words between single blanks are looked up, new ones merged together."""

    def __init__(self, tokenizer: str):
        self.ranks = RankArray(tokenizer)
        self.known: dict[str, bytes] = {}
        self.special = {t: np.array([i], "<u4").tobytes() for t, i in self.ranks.special.items()}
        self.any_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.spelt = np.frombuffer(b"".join(self.ranks.spelling.get(i, b"") for i in range(max(self.ranks.spelling) + 1)), np.uint8)
        self.lengths = np.array([len(self.ranks.spelling.get(i, b"")) for i in range(max(self.ranks.spelling) + 1)])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def pieces(self, text: str) -> list[str]:
        """``text`` cut where the split pattern always starts a new match; special strings stand alone.

        A piece is written without the blank that precedes it; one that nothing precedes starts with a null character.
        """
        if any(t in text for t in self.special):
            parts = [p for p in self.any_special.split(text) if p]
            return [q for p in parts for q in (["\0" + p] if p in self.special else self.pieces(p))]
        uneven = any(s in text for s in ("  ", " \n", "\n ", "\n\n", "\0")) or any(c in text for c in ODD_SPACES)
        if uneven or text[:1].isspace() or text[-1:].isspace():
            return ["\0" + p for p in SPLIT.findall(text)]
        cut = text.split(" ")
        cut[0] = "\0" + cut[0]
        return cut

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self.pieces(t) for t in texts]
        needed = set().union(*cut)
        new = needed - self.known.keys()
        if len(self.known) + len(new) > MOST_CACHED:
            self.known = {p: self.known[p] for p in needed - new}
        self.learn(list(new))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def learn(self, new: list[str]) -> None:
        spelt = [p[1:] if p[:1] == "\0" else " " + p for p in new]
        split = [[p] if p in self.special else SPLIT.findall(p) for p in spelt]
        words = list({w for ws in split for w in ws} - self.special.keys())
        ids = self.special | dict(zip(words, self.ranks.merge([w.encode() for w in words]), strict=True))
        self.known.update(zip(new, [ids[ws[0]] if len(ws) == 1 else b"".join([ids[w] for w in ws]) for ws in split], strict=True))

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, "<u4")
        sizes = self.lengths[tokens]
        ends = np.cumsum(sizes)
        where = np.repeat(self.starts[tokens] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self.spelt[where].tobytes().decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def encoder(tokenizer: str) -> TextEncoder:
    """One encoder for each worker process, so that words learnt in one task serve the next."""
    return TextEncoder(tokenizer)


def in_turn(texts: Iterable[str], most: int = 1_000_000) -> Iterator[list[str]]:
    """``texts`` in runs of at most ``most`` characters, or of one longer text."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > most:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def token_ids(text: Column, tokenizer: str) -> Column:
    """The ids of a text as binary, four little-endian bytes each; a null text counts as empty."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([ids for run in in_turn(batch.tolist()) for ids in encoder(tokenizer).encode(run)], dtype=object)

    return encode(F.coalesce(text, F.lit("")))


def text_of(ids: Column, tokenizer: str) -> Column:
    """The text that a binary of token ids spells; bytes that are not UTF-8 become replacement characters."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([encoder(tokenizer).decode(x) for x in batch], dtype=object)

    return decode(ids)


def round_trip(df: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``df`` as a struct ``row`` without its text, with the text's ``ids`` and the text ``decoded`` from them.

    One worker does both, a run of texts at a time, so it holds one vocabulary and few results.
    """

    def encode_and_decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for run in in_turn(value.as_py() for value in batch["t"]):
                ids = encoder(tokenizer).encode(run)
                decoded = [encoder(tokenizer).decode(x) for x in ids]
                yield pa.record_batch([batch["row"].slice(at, len(run)), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["row", "ids", "decoded"])
                at += len(run)

    kept = [F.col(f"`{c}`") for c in df.columns if c != text]
    texts = df.select((F.struct(*kept) if kept else F.lit(None)).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    return texts.mapInArrow(encode_and_decode, StructType([texts.schema["row"]]).add("ids", "binary").add("decoded", "string"))
