"""Secret scan: find credential-like values and tell live ones from copied examples.

Candidates are found by patterns, per text. Then every value is counted over the whole
corpus by the distinct owners and repositories that hold it: a value that many owners
share is a documentation example, one that a single owner holds looks live. Only hashes
of the values are grouped, partly before the shuffle, so a value that a third of all
texts share costs no more than any other.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.columns import let
from loadwright.session import fresh_run_dir

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# kind: (pattern, group that holds the value, least length of the value)
BASE_KINDS = {
    "assign": (ASSIGN, 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# A long unlabelled value of mixed letters and digits: reported only where it looks live.
OPAQUE = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{24,}", 0, 24)
KINDS = {**BASE_KINDS, "opaque": OPAQUE}
MAX_OWNERS = 2


def spans_of(text: Column, kind: str) -> Column:
    """Leftmost non-overlapping matches of one kind: ``(start, rank, kind, end, value)``, code points, end exclusive."""
    pattern, group, least = KINDS[kind]
    rank = list(KINDS).index(kind)

    def placed(parts: Column) -> Column:
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        step = F.aggregate(
            F.arrays_zip(F.slice(parts, 1, F.size(parts) - 1).alias("gap"), found.alias("hit")),
            F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,hit:string>>").alias("spans")),
            lambda acc, x: F.struct(
                (acc["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("at"),
                F.array_append(
                    acc["spans"],
                    F.struct(
                        (acc["at"] + F.length(x["gap"])).alias("start"),
                        (acc["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("end"),
                        x["hit"].alias("hit"),
                    ),
                ).alias("spans"),
            ),
        )["spans"]
        valued = F.transform(
            step,
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end"),
                (F.regexp_extract(s["hit"], pattern, group) if group else s["hit"]).alias("value"),
            ),
        )
        return F.filter(valued, lambda s: F.length(s["value"]) >= least)

    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string>>")
    return let(F.split(text, pattern, -1), lambda parts: F.when(F.size(parts) == 1, none).otherwise(placed(parts)))


def find_candidates(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` as a struct ``row`` and its candidates as an array ``found``, in the order of start, then kind."""
    whole = F.coalesce(F.col(text), F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    split = df.select(row.alias("row"), F.concat(*[spans_of(whole, k) for k in BASE_KINDS]).alias("base"), spans_of(whole, "opaque").alias("more"))
    apart = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    return split.select("row", F.sort_array(F.concat("base", apart)).alias("found"))


def scan_secrets(df: DataFrame, owner: Column, repository: Column, text: str = "text", keep_text: bool = False,
                 max_owners: int = MAX_OWNERS) -> DataFrame:
    """Every row of ``df`` as a struct ``row`` with an array ``secrets``.

    A secret is ``(start, rank, kind, end, n_owners, n_repositories, live)``. ``live`` holds when at most
    ``max_owners`` owners have the value; opaque values that more owners share are left out. A null text has no
    secrets; a null owner or repository counts as one more owner or repository. ``row`` loses its text unless
    ``keep_text`` is set. Candidates are stored once in the shared folder, as both steps below read them.
    """
    spark = df.sparkSession
    kept = [c for c in df.columns if keep_text or c != text]
    row = F.struct(*[F.col("row")[c].alias(c) for c in kept]) if kept else F.lit(None)
    known = df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("all"),
        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
        F.col(text).alias("body"),
    )
    found = find_candidates(known, "body").select(F.col("row.all").alias("row"), "row.owner", "row.repository", "row.body", "found")
    path = fresh_run_dir(spark, "secret-candidates")
    found.select(
        row.alias("row"), "owner", "repository",
        F.xxhash64(F.to_json("row"), "body").alias("id"),
        F.transform("found", lambda s: F.struct(s["start"], s["rank"], s["kind"], s["end"], F.sha2(s["value"], 256).alias("value"))).alias("found"),
    ).write.parquet(path)
    stored = spark.read.parquet(path)

    single = stored.where(F.size("found") > 0).select("id", "owner", "repository", F.explode("found").alias("s"))
    places = single.groupBy(F.col("s.value").alias("value"), "owner", "repository").agg(F.count("*").alias("n"))
    holders = places.groupBy("value").agg(
        F.count_distinct("owner").alias("n_owners"), F.count_distinct("repository").alias("n_repositories")
    )
    judged = single.select("id", "s.*").join(holders, "value").withColumn("live", F.col("n_owners") <= max_owners)
    told = judged.where(F.col("live") | (F.col("kind") != "opaque")).groupBy("id").agg(
        F.sort_array(F.collect_set(F.struct("start", "rank", "kind", "end", "n_owners", "n_repositories", "live"))).alias("secrets")
    )
    none = F.array().cast(told.schema["secrets"].dataType)
    return stored.select("row", "id").join(told, "id", "left").select("row", F.coalesce("secrets", none).alias("secrets"))


def spans_text(secrets: Column) -> Column:
    """Secrets as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(df: DataFrame, owner: Column, repository: Column, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """The rows and columns of ``df``, each live secret replaced by ``mask``; shared examples stay. A null text stays null."""
    found = scan_secrets(df, owner, repository, text, keep_text=True)
    live = F.filter("secrets", lambda s: s["live"])
    body = F.col(f"row.{text}")

    def masked(spans: Column) -> Column:
        done = F.aggregate(
            spans,
            F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
            lambda acc, s: F.when(s["start"] < acc["at"], F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out"))).otherwise(
                F.struct(s["end"].alias("at"), F.concat(acc["out"], F.substring(body, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask)).alias("out"))
            ),
        )
        return let(done, lambda d: F.concat(d["out"], F.substring(body, d["at"] + 1, F.length(body))))

    new = F.when(F.size(live) == 0, body).otherwise(let(live, masked))
    return found.select(*[(new if c == text else F.col("row")[c]).alias(c) for c in df.columns])
