"""Operators on a destination fact table written by audited loads.

Every destination row carries ``etl_task_key``, the run that last wrote it.
Loads append, so a retried append leaves exact copies and an interrupted run
leaves rows stamped with a key that never ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.time import ts

from loadwright.operators.ledger import key_counts


def successful_keys(ledger: DataFrame) -> DataFrame:
    """Keys of runs that ended successfully."""
    return ledger.filter(F.col("successful_processing_ind") == F.lit(True)).select(F.col("task_key").alias("etl_task_key")).distinct()


def committed_rows(destination: DataFrame, ledger: DataFrame) -> DataFrame:
    """Destination rows written by successful runs only (a semi join on the run key)."""
    return destination.join(successful_keys(ledger), "etl_task_key", "left_semi").select(*destination.columns)


def orphan_rows(destination: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows whose load key points to no successful run, counted per key and reason.

    The destination is first reduced to one count per key (a partial aggregate
    over one column), so only that small table meets the ledger.
    """
    counts = key_counts(destination)
    runs = ledger.groupBy(F.col("task_key").alias("etl_task_key")).agg(
        F.max(F.coalesce(F.col("successful_processing_ind"), F.lit(False))).alias("__ok")
    )
    joined = counts.join(runs, "etl_task_key", "left")
    reason = (
        F.when(F.col("etl_task_key").isNull(), F.lit("null_key"))
        .when(F.col("__ok").isNull(), F.lit("unknown_key"))
        .when(~F.col("__ok"), F.lit("unfinished_run"))
    )
    out = joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return out.select("etl_task_key", "reason", F.col("rows").cast("bigint"))


def duplicate_rows(destination: DataFrame) -> DataFrame:
    """Groups of identical rows (all columns equal, nulls equal) stored at least twice, with their copies."""
    cols = destination.columns
    return destination.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def latest_rows(destination: DataFrame, key: str = "time_entry_id") -> DataFrame:
    """One current row per entry: latest ``updated_at``, then highest load key (null lowest); deleted entries dropped."""
    cols = destination.columns
    order = F.struct(F.col("updated_at"), F.coalesce(F.col("etl_task_key"), F.lit(-(2**63))))
    best = destination.groupBy(key).agg(F.max_by(F.struct(*[c for c in cols if c != key]), order).alias("r"))
    out = best.select(key, *[F.col(f"r.{c}").alias(c) for c in cols if c != key]).select(*cols)
    return out.filter(~F.col("is_deleted"))


def stamp_rows(destination: DataFrame, task_key: int, now: dt.datetime, user: str, where: Column | None = None) -> DataFrame:
    """Stamp rows with a run's key, time and user.

    By default only rows carrying no load key are stamped; ``where`` picks other
    rows to re-stamp. Every other row and column is unchanged.
    """
    hit = F.col("etl_task_key").isNull() if where is None else F.coalesce(where, F.lit(False))
    return destination.withColumns(
        {
            "etl_task_key": F.when(hit, F.lit(task_key).cast("bigint")).otherwise(F.col("etl_task_key")),
            "updated_at": F.when(hit, ts(now)).otherwise(F.col("updated_at")),
            "updated_by": F.when(hit, F.lit(user)).otherwise(F.col("updated_by")),
        }
    )


def current_values(destination: DataFrame, fields: list[str], key: str = "time_entry_id") -> DataFrame:
    """Per entry, the values that its current rows hold: an array for each of ``fields``, and whether any row is live.

    Current are the rows with the latest ``updated_at`` and, among them, the highest load key (null lowest). Several
    may tie; those marked deleted hold no values. Rows that tie are first brought down to their different values.
    """
    live = ~F.col("is_deleted")
    order = ["updated_at", F.coalesce("etl_task_key", F.lit(-(2**63))).alias("__key")]
    held = [F.collect_set(F.when(live, F.struct(F.col(f).alias("v")))).alias(f) for f in fields]
    ties = destination.groupBy(key, *order).agg(F.max(live).alias("live"), *held)
    last = ties.groupBy(key).agg(F.max_by(F.struct("live", *fields), F.struct("updated_at", "__key")).alias("r"))
    return last.select(key, "r.*")


def reconcile_records(source: DataFrame, destination: DataFrame, fields: list[str], key: str = "time_entry_id") -> DataFrame:
    """Entries at fault in the destination: 'missing', 'undeleted' or 'different', with the fields that differ.

    ``source`` has the latest change of each entry: ``key``, ``sys_change_version``, ``sys_change_operation`` and the
    ``fields``. A field differs when no current row of the entry holds the source's value; null equals null.
    """
    held = current_values(destination, fields, key).select(key, "live", *[F.col(f).alias(f"__{f}") for f in fields])
    both = source.join(held, key, "left")
    live, deleted = F.coalesce("live", F.lit(False)), F.col("sys_change_operation") == F.lit("D")
    differs = [F.when(~F.array_contains(F.col(f"__{f}"), F.struct(F.col(f).alias("v"))), F.lit(f)) for f in sorted(fields)]
    wrong = F.when(~deleted & live, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    problem = F.when(~deleted & ~live, "missing").when(deleted & live, "undeleted").when(F.size("differing_fields") > 0, "different")
    out = both.withColumn("differing_fields", wrong).withColumn("problem", problem).where(F.col("problem").isNotNull())
    return out.select(key, "problem", "differing_fields", "sys_change_version")
