"""Exact duplicates by Grace hash deduplication: partition by hash until a part fits a hash table of whole texts.

Texts are equal when they are the same without ASCII white space. First every task groups its own rows in a
bounded hash table, so that a text with very many copies leaves a task once for each filling of the table. The
groups are then dealt out by a hash of their text. A task holds the texts of its part in an open-addressing table
(a dict of whole texts) of at most ``MOST_BYTES``. What no longer fits goes to a spill table in the shared folder,
which the next round partitions by another hash. Rows only learn the outcome of their group, so no text travels
with them and no task ever sees all copies of one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.session import fresh_run_dir

SPACES = b" \t\n\x0b\x0c\r"
MOST_BYTES = 48 << 20
# Rows of one filling of a task's table; their group is looked up by a join on its number.
MOST_ROWS = 100_000

GROUP = "part long, text binary, n long, chars long, id long, at long"
OUTCOME = GROUP + ", keep_id long, keep_at long, size long, digest string"


class Group:
    """Rows with one text: their number, and the longest original, then the least id, then the first row."""

    __slots__ = ("parts", "n", "best")

    def __init__(self) -> None:
        self.parts: list[int] = []
        self.n, self.best = 0, None

    def add(self, n: int, chars: int, id: int | None, at: int) -> None:
        rank = (-chars, id is None, id or 0, at)
        self.n += n
        if self.best is None or rank < self.best:
            self.best = rank

    def kept(self) -> tuple[int, int | None, int]:
        chars, nameless, id, at = self.best
        return -chars, None if nameless else id, at


def table_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def in_batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Rows whose second field is a text or null, in batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[1] or b"")
        if size > most:
            yield table_of(held, schema)
            held, size = [], 0
    if held:
        yield table_of(held, schema)


def group_rows(df: DataFrame, text: str, order: str) -> DataFrame:
    """``df`` as a struct ``row`` without its text, each with the number of its group, and the groups with their text."""
    kept = [F.col(f"`{c}`") for c in df.columns if c != text]
    source = df.select(F.struct(*kept).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("t"), F.col(order).cast("long").alias("id"))
    source = source.select("row", F.col("t").cast("binary").alias("t"), F.char_length("t").cast("long").alias("chars"), "id")

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        table: dict[bytes, Group] = {}
        size = rows = made = at = 0
        schema = pa.schema([("part", pa.int64()), ("text", pa.binary()), *((c, pa.int64()) for c in ("n", "chars", "id", "at"))])

        def full(row_type: pa.DataType) -> Iterator[pa.RecordBatch]:
            for b in in_batches(((g.parts[0], t, g.n, *g.kept()) for t, g in table.items()), schema):
                yield pa.RecordBatch.from_arrays([pa.nulls(len(b), row_type), *b.columns], names=["row", *schema.names])

        for batch in batches:
            parts, row_type = [], batch.schema.field("row").type
            start = at
            for t, chars, id in zip(*(batch[c].to_pylist() for c in ("t", "chars", "id")), strict=True):
                t = t.translate(None, SPACES)
                if rows >= MOST_ROWS or (table and t not in table and size + len(t) > MOST_BYTES):
                    yield from full(row_type)
                    table, size, rows = {}, 0, 0
                if (g := table.get(t)) is None:
                    g = table[t] = Group()
                    g.parts.append(first + made)
                    made, size = made + 1, size + len(t) + 300
                g.add(1, chars, id, first + at)
                parts.append(g.parts[0])
                at, rows = at + 1, rows + 1
            empty, n = pa.nulls(len(parts), pa.int64()), len(parts)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(parts, pa.int64()), pa.nulls(n, pa.binary()), empty, empty, empty, pa.array(range(first + start, first + at), pa.int64())],
                names=["row", *schema.names])
        if table:
            yield from full(row_type)

    return source.mapInArrow(group, f"row {source.schema['row'].dataType.simpleString()}, {GROUP}")


def settle(groups: DataFrame, parts: int, turn: int) -> DataFrame:
    """Joins groups with equal texts. A row with a text is one that did not fit its part's table."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int64()), ("text", pa.binary()), *((c, pa.int64()) for c in ("n", "chars", "id", "at", "keep_id", "keep_at", "size")), ("digest", pa.string())])
        table: dict[bytes, Group] = {}
        size = 0
        for batch in batches:
            spilled = []
            for part, t, n, chars, id, at in zip(*(batch[c].to_pylist() for c in ("part", "text", "n", "chars", "id", "at")), strict=True):
                if (g := table.get(t)) is None:
                    if table and size + len(t) > MOST_BYTES:
                        spilled.append((part, t, n, chars, id, at, None, None, None, None))
                        continue
                    g = table[t] = Group()
                    size += len(t) + 300
                g.add(n, chars, id, at)
                g.parts.append(part)
            yield from in_batches(iter(spilled), schema)

        def outcomes() -> Iterator[tuple]:
            for t, g in table.items():
                _, id, at = g.kept()
                told = (id, at, g.n, hashlib.sha256(t).hexdigest())
                yield from ((p, None, None, None, None, None, *told) for p in g.parts)

        yield from in_batches(outcomes(), schema)

    return groups.repartition(parts, F.xxhash64("text", F.lit(turn))).mapInArrow(join, OUTCOME)


def exact_duplicates(df: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """Every row of ``df`` as a struct ``row`` without its text, with the group of equal texts that it belongs to.

    ``keep_id`` is the ``order`` value (a whole number) of the group's row that stays: the one with the longest
    original text, then the least id, a null id last. ``kept`` marks that row alone, also among repeated rows with
    one id. ``group_size`` counts the group's rows, and ``digest`` is the SHA-256 of its text without white space.
    A null text counts as empty; an empty table gives no rows.
    """
    spark, base = df.sparkSession, fresh_run_dir(df.sparkSession, "exact-duplicates")
    group_rows(df, text, order).write.option("compression", "zstd").parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")
    groups, turn, settled = rows.where("n is not null").select("part", "text", "n", "chars", "id", "at"), 0, []
    while size := groups.agg(F.sum(F.octet_length("text") + 300)).first()[0]:
        parts = max(1 + 2 * size // MOST_BYTES, spark.sparkContext.defaultParallelism)
        settle(groups, parts, turn).write.option("compression", "zstd").parquet(f"{base}/{turn}")
        done = spark.read.parquet(f"{base}/{turn}")
        settled.append(done.where("text is null").select("part", "keep_id", "keep_at", F.col("size").alias("group_size"), "digest"))
        groups, turn = done.where("text is not null").select("part", "text", "n", "chars", "id", "at"), turn + 1
    members = rows.where("n is null").select("row", "part", "at")
    if not settled:
        return members.select("row", *(F.lit(None).cast(k).alias(c) for c, k in
                                       (("keep_id", "long"), ("group_size", "long"), ("kept", "boolean"), ("digest", "string"))))
    outcome = settled[0]
    for more in settled[1:]:
        outcome = outcome.unionByName(more)
    return members.join(outcome, "part").select("row", "keep_id", "group_size", (F.col("at") == F.col("keep_at")).alias("kept"), "digest")
