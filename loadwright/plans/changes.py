"""Jobs over the change feed of the source systems: histories, version windows and checks of what was loaded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.time import ts
from loadwright.operators import changes as ch
from loadwright.operators import destination as dst
from loadwright.operators import ledger as L
from loadwright.operators.keys import assign_keys
from loadwright.plans.audit import BACKFILL_SOURCE, end_records, open_store, with_payload_fields
from loadwright.plans.ledger import NOW
from loadwright.session import fresh_run_dir
from loadwright.sources.ledger_store import LedgerStore
from loadwright.sources.tables import read_table
from loadwright.sources.versions import StoredTables

# The fields in which a destination row must match its source.
RECONCILED_FIELDS = ["billable", "time_in_minutes", "workspace_id"]


def build_record_history(spark: SparkSession, root: str, now: dt.datetime = NOW, history_path: str | None = None) -> DataFrame:
    """Every version of every source record with the period in which it held; replaces the stored history."""
    history = ch.record_history(read_table(spark, root, "source_changes"), now)
    return spark.read.parquet(StoredTables(spark, history_path or fresh_run_dir(spark, "history")).replace(history.write.parquet))


def extract_increment_by_version_window(spark: SparkSession, root: str) -> DataFrame:
    """The changes in the version window of each source's latest run, the same however often the run restarts."""
    feed, runs = read_table(spark, root, "source_changes"), read_table(spark, root, "etl_task")
    out = ch.extract_version_windows(feed, ch.run_version_windows(feed, runs))
    return out.select("task_key", *ch.CHANGE_SOURCE, "record_id", *ch.CHANGE_COLUMNS)


def reconcile_source_records(spark: SparkSession, root: str, source=BACKFILL_SOURCE) -> DataFrame:
    """Time entries that the destination lacks, keeps though deleted at the source, or holds with other values."""
    feed = read_table(spark, root, "source_changes")
    for column, name in zip(ch.CHANGE_SOURCE, source):
        feed = feed.where(F.col(column) == F.lit(name))
    latest = with_payload_fields(ch.latest_change_per_record(feed))
    state = latest.select(F.col("record_id").alias("time_entry_id"), "sys_change_version", "sys_change_operation", *[F.col(f"__f_{f}").alias(f) for f in RECONCILED_FIELDS])
    return dst.reconcile_records(state, read_table(spark, root, "time_entries"), RECONCILED_FIELDS)


# Names the runs of ``apply_missed_changes``.
REPAIR_TASK = "repair missed changes"


def apply_missed_changes(spark: SparkSession, root: str, now: dt.datetime = NOW, store: LedgerStore | None = None,
                         target_path: str | None = None) -> DataFrame:
    """Bring the changes that every load missed into the current-state target; returns each such record and what was done.

    The target is the one that ``merge_increment_into_target`` keeps; before its first merge, it is built from what the
    loads have read. Records that the target holds in a newer version stay as they are. The repaired target takes the old
    one's place when it is complete. Each source's repair is a ledger run with an empty window at the source's mark, so
    the next load goes on from where it would have.
    """
    store = store or open_store(spark, root)
    ledger = store.read_ledger()
    path = fresh_run_dir(spark, "missed-changes")
    ch.loaded_and_missed(read_table(spark, root, "source_changes"), ledger).write.parquet(path)
    records = spark.read.parquet(path)
    repairs = ch.plan_repairs(records)
    tables = StoredTables(spark, target_path or f"{store.path}/current_state")
    target = spark.read.parquet(tables.current()) if tables.current() else ch.loaded_state(records)

    rows_of = lambda df, name: df.groupBy(*ch.CHANGE_SOURCE).agg(F.count("*").alias(name))
    sources = repairs.groupBy(*ch.CHANGE_SOURCE).agg(F.sum("missed_changes").alias("extract_row_count"))
    sources = sources.join(ch.source_marks(ledger), ch.CHANGE_SOURCE).join(rows_of(target, "target_initial_row_count"), ch.CHANGE_SOURCE, "left")
    runs = assign_keys(sources.fillna(0, ["target_initial_row_count"]), ledger, "task_key", ch.CHANGE_SOURCE).select(
        "task_key", F.lit(REPAIR_TASK).alias("task_name"), ts(now).alias("execution_start_date"),
        F.col("mark").alias("cdc_min_date"), F.col("mark").alias("cdc_max_date"), F.col("mark_version").alias("sys_change_version_start"),
        *ch.CHANGE_SOURCE, *[F.col(c).alias(s) for c, s in zip(ch.CHANGE_SOURCE, L.SOURCE)], "target_initial_row_count", "extract_row_count",
    ).checkpoint()
    store.append_starts(runs.drop("extract_row_count"))
    repaired = spark.read.parquet(tables.replace(ch.repair_target(target, repairs).write.parquet))
    final = runs.join(rows_of(repaired, "target_final_row_count"), ch.CHANGE_SOURCE, "left").fillna(0, ["target_final_row_count"])
    ends = end_records(final, now).drop("sys_change_version_end")
    store.append_ends(ends.join(runs.select("task_key", F.col("sys_change_version_start").alias("sys_change_version_end")), "task_key"))
    return repairs.select(*ch.CHANGE_SOURCE, "record_id", "missed_changes", F.col("missed.sys_change_version").alias("missed_version"),
                          F.col("loaded.sys_change_version").alias("loaded_version"), "action")
