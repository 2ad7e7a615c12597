"""Packing: documents' tokens laid into sequences of a fixed length with little padding.

Documents are encoded and cut into pieces no longer than a sequence. Pieces are dealt at random
into groups, and each group is packed on its own, first-fit decreasing: the longest piece first,
into the first sequence with room. That sequence is found in a tournament tree over the room left,
where each node holds the larger of its two children.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from loadwright.llm.byte_pair import RankArray, in_turn
from loadwright.session import fresh_run_dir

SEQUENCE = 4096
END = 2
GROUP_TOKENS = 4_000_000
MOST_CACHED = 700_000


class Bins:
    """Open sequences, and the first of them with room for a piece."""

    def __init__(self, size: int):
        self.size, self.leaves, self.used = size, 1, 0
        self.room = [0, size]

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes the piece, and where in it the piece starts."""
        if self.room[1] < length:
            self._double()
        node = 1
        while node < self.leaves:
            node = 2 * node if self.room[2 * node] >= length else 2 * node + 1
        offset = self.size - self.room[node]
        self.room[node] -= length
        found = node - self.leaves
        while node > 1:
            node //= 2
            self.room[node] = max(self.room[2 * node], self.room[2 * node + 1])
        return found, offset

    def _double(self) -> None:
        leaves = self.room[self.leaves :] + [self.size] * self.leaves
        self.leaves *= 2
        self.room = [0] * self.leaves + leaves
        for node in range(self.leaves - 1, 0, -1):
            self.room[node] = max(self.room[2 * node], self.room[2 * node + 1])


class WordEncoder:
    """Encodes texts with a lower-case vocabulary of words, as the tokenizers library does.

    Words of Latin-1 characters are merged here, many at a time; any other goes to the library itself.
    """

    WORD = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff]+|[0-9\xb2\xb3\xb9\xbc-\xbe]|[^a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff0-9\xb2\xb3\xb9\xbc-\xbe]+")
    PLAIN = re.compile("[\x21-\x7e\xa1-\xff]*")

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library, self.ranks = Tokenizer.from_file(tokenizer), RankArray(tokenizer)
        self.library.no_truncation()
        self.library.no_padding()
        self.known: dict[str, bytes] = {}

    def folded(self, text: str) -> str:
        """A text in lower case, which makes fewer words, unless that would make a special string of ordinary text."""
        low = text.lower() if text.isascii() else text
        return text if any(t in low for t in self.ranks.special) else low

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [self.folded(t).replace("\n", " ").split(" ") for t in texts]
        needed = set().union(*cut)
        new = needed - self.known.keys()
        if len(self.known) + len(new) > MOST_CACHED:
            self.known = {p: self.known[p] for p in needed - new}
        self.learn(new)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def learn(self, new: set[str]) -> None:
        plain, odd = [], []
        for p in new:
            (plain if self.PLAIN.fullmatch(p) and not any(t in p for t in self.ranks.special) else odd).append(p)
        split = [self.WORD.findall(p.lower()) for p in plain]
        words = list({w for ws in split for w in ws})
        ids = dict(zip(words, self.ranks.merge([w.encode() for w in words]), strict=True))
        self.known.update(zip(plain, [ids[ws[0]] if len(ws) == 1 else b"".join([ids[w] for w in ws]) for ws in split], strict=True))
        encoded = self.library.encode_batch(odd, add_special_tokens=False) if odd else []
        self.known.update((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(odd, encoded, strict=True))


@functools.lru_cache(maxsize=2)
def word_encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def cut_documents(df: DataFrame, tokenizer: str, text: str = "text", size: int = SEQUENCE) -> DataFrame:
    """``df`` without its text as a struct ``row``, one row per piece: ``start``, ``length``, ``ids``, ``doc_tokens``.

    A document's ids end with ``END``, so a null or empty text is one piece of one id.
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            yield pd.Series([ids + end for run in in_turn(batch.tolist()) for ids in word_encoder(tokenizer).encode(run)], dtype=object)

    kept = [F.col(f"`{c}`") for c in df.columns if c != text]
    whole = df.select((F.struct(*kept) if kept else F.lit(None)).alias("row"), encode(F.coalesce(F.col(text), F.lit(""))).alias("all"))
    total = (F.octet_length("all") / 4).cast("long")
    starts = whole.select("row", "all", total.alias("doc_tokens"), F.explode(F.sequence(F.lit(0).cast("long"), total - 1, F.lit(size).cast("long"))).alias("start"))
    return starts.select(
        "row", "start", F.least(F.lit(size), F.col("doc_tokens") - F.col("start")).alias("length"),
        F.substring("all", (F.col("start") * 4 + 1).cast("int"), F.lit(4 * size)).alias("ids"), "doc_tokens",
    )


def pack(pieces: DataFrame, length: Column, size: int = SEQUENCE, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` each is given; no sequence holds more than ``size`` tokens.

    Pieces are stored once in the shared folder, so that the number of groups can follow from their tokens.
    Columns of ``pieces`` named ``sequence_id`` or ``offset`` are replaced.
    """
    spark = pieces.sparkSession
    path = fresh_run_dir(spark, "pieces")
    pieces.drop("sequence_id", "offset").withColumn("_length", length.cast("long")).write.parquet(path)
    stored = spark.read.parquet(path)
    tokens = stored.agg(F.sum("_length")).first()[0] or 0
    groups = max(1, -(-tokens // group_tokens))
    order = F.xxhash64(*[F.to_json(c) if stored.schema[c].dataType.typeName() == "struct" else F.col(c) for c in stored.columns if not isinstance(stored.schema[c].dataType, BinaryType)])
    dealt = stored.withColumn("_order", order).withColumn("_group", F.pmod(F.xxhash64("_order"), F.lit(groups)))
    out = StructType([f for f in stored.schema if f.name != "_length"] + [StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["_length", "_order"], ascending=[False, True])
        bins = Bins(size)
        placed = [bins.place(n) for n in group["_length"].tolist()]
        first = int(group["_group"].iloc[0]) << 32
        group["sequence_id"] = [first + b for b, _ in placed]
        group["offset"] = [at for _, at in placed]
        return group[out.names]

    return dealt.groupBy("_group").applyInPandas(fill, out)
