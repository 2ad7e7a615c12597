"""Ledger, change-feed and destination reports over a warehouse folder.

Tables read: ``etl_task`` (task ledger), ``etl_message_log``, ``load_requests``,
``source_registry``, ``source_changes`` (change feed) and ``time_entries`` (the
fact table the audited loads write, registered under the destination
EDW.CORE.FACT_TIME_ENTRY).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.time import ts

from loadwright.operators import changes as ch
from loadwright.operators import destination as dst
from loadwright.operators import ledger as L
from loadwright.operators.keys import assign_keys as assign
from loadwright.operators.lineage import parent_links, resolve_roots
from loadwright.session import fresh_run_dir
from loadwright.sources.tables import (
    LOAD_REQUEST_SCHEMA,
    read_message_log_table,
    read_table,
    read_task_ledger_table,
)

# The moment the reports treat as now.
NOW = dt.datetime(2021, 1, 1)

# Destination triples that resolve to a table of the warehouse folder.
DESTINATIONS = {("EDW", "CORE", "FACT_TIME_ENTRY"): "time_entries"}

# Source types a load request may name.
SOURCE_TYPES = ["Table", "View", "File", "Master"]


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_task_ledger_table(spark, root)


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_message_log_table(spark, root)


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_requests", LOAD_REQUEST_SCHEMA)


def read_task_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The task ledger with its fixed 24-column schema; zero rows when absent."""
    return ledger(spark, root)


def read_message_log(spark: SparkSession, root: str) -> DataFrame:
    """The failure message log with its fixed 8-column schema; zero rows when absent."""
    return messages(spark, root)


def last_successful_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each source's last successful run: its key, stop time, mark and end version."""
    return L.last_successful_runs(ledger(spark, root))


def resolve_load_windows(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Each request's change window and start version from the stored high-water marks."""
    out = L.resolve_load_windows(requests(spark, root), ledger(spark, root), now)
    return out.select("request_id", "full_load", "cdc_min_date", "cdc_max_date", "sys_change_version_start")


def task_contexts(spark: SparkSession, root: str) -> DataFrame:
    """Per source, the key and window of its most recently started run."""
    return L.task_contexts(ledger(spark, root))


def task_context_json(spark: SparkSession, root: str) -> DataFrame:
    """Per source, the most recently started run's context as one JSON object, for later load steps."""
    return L.task_context_json(L.task_contexts(ledger(spark, root)))


def assign_keys(spark: SparkSession, root: str) -> DataFrame:
    """New task keys for every load request, above every key in the ledger, in request order."""
    reqs = requests(spark, root).select("request_id", "requested_at")
    out = assign(reqs, ledger(spark, root), "task_key", ["requested_at", "request_id"])
    return out.select("request_id", "task_key")


def destination_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def resolved_row_counts(spark: SparkSession, root: str, destinations=DESTINATIONS) -> dict:
    """Row count of every table a destination resolves to (one count per table)."""
    return {table: destination_table(spark, root, table).count() for table in set(destinations.values())}


def initial_row_counts(spark: SparkSession, root: str, destinations=DESTINATIONS) -> DataFrame:
    """Each requested destination's row count before loading; null when it resolves to no table."""
    dests = requests(spark, root).select(*L.DESTINATION).distinct()
    dests = L.resolve_destination(dests, destinations)
    counts = resolved_row_counts(spark, root, destinations)
    count_expr = F.lit(None).cast("bigint")
    for table, n in counts.items():
        count_expr = F.when(F.col("resolved_table") == F.lit(table), F.lit(n).cast("bigint")).otherwise(count_expr)
    return dests.select(
        *L.DESTINATION, F.col("resolved_table").isNotNull().alias("resolved"), count_expr.alias("target_initial_row_count")
    )


def _runs_loading(spark, root, destinations):
    runs = L.resolve_destination(ledger(spark, root), destinations)
    return runs.filter(F.col("resolved_table").isNotNull())


def run_load_counts(spark: SparkSession, runs: DataFrame, root: str, destinations=DESTINATIONS) -> DataFrame:
    """Load counts of runs (with ``resolved_table``) against the tables they resolve to."""
    parts = []
    for table in sorted(set(destinations.values())):
        dest = destination_table(spark, root, table).select("etl_task_key")
        counts = L.key_counts(dest)
        total = counts.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
        mine = runs.filter(F.col("resolved_table") == F.lit(table))
        parts.append(L.load_counts(mine, counts, int(total)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_counts(spark: SparkSession, root: str, destinations=DESTINATIONS) -> DataFrame:
    """Per run loading a resolvable destination: rows it stamped and the destination's total rows."""
    out = run_load_counts(spark, _runs_loading(spark, root, destinations).select("task_key", "source_type", "resolved_table"), root, destinations)
    return out.select("task_key", "extract_row_count", "target_final_row_count", "max_change_version")


def failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Per task name: runs, unfinished runs, message count and latest message."""
    return L.failure_report(ledger(spark, root), messages(spark, root))


def reconcile_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Successful runs whose final count is not initial plus extracted."""
    return L.reconcile_row_counts(ledger(spark, root))


def window_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gaps and overlaps between consecutive successful windows of each source."""
    return L.window_coverage_gaps(ledger(spark, root))


def high_water_mark_history(spark: SparkSession, root: str) -> DataFrame:
    """Each source's mark run by run, flagging runs that moved it back."""
    return L.high_water_mark_history(ledger(spark, root))


def run_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact run-time statistics per task name."""
    return L.run_duration_percentiles(ledger(spark, root))


def approx_run_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th-percentile run time per task name."""
    return L.approx_run_duration_percentiles(ledger(spark, root))


def daily_load_volume(spark: SparkSession, root: str) -> DataFrame:
    """Daily successful loads and rows extracted per destination table."""
    return L.daily_load_volume(ledger(spark, root))


def stale_running_tasks(spark: SparkSession, root: str, now: dt.datetime = NOW, age: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Runs open for at least ``age`` at ``now``, and whether a failure was logged for them."""
    return L.stale_running_tasks(ledger(spark, root), messages(spark, root), now, age)


def orchestration_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per orchestration run id: tasks, outcomes, messages and time span."""
    return L.orchestration_run_summary(ledger(spark, root), messages(spark, root))


def source_registry_check(spark: SparkSession, root: str) -> DataFrame:
    """Configured sources against those the ledger and the requests use."""
    registry = read_table(spark, root, "source_registry")
    return L.source_registry_check(registry, ledger(spark, root), requests(spark, root))


def failure_message_templates(spark: SparkSession, root: str) -> DataFrame:
    """Logged messages grouped into templates with numbers and quoted names masked."""
    return L.failure_message_templates(messages(spark, root))


def task_tree_roots(spark: SparkSession, root: str) -> DataFrame:
    """Each run's root run and depth along its parent chain; null in a cycle."""
    return resolve_roots(parent_links(ledger(spark, root)))


def request_problems(reqs: DataFrame, registry: DataFrame, destinations=DESTINATIONS) -> DataFrame:
    """Every problem of each load request that would make its start fail or surprise."""
    names = ["source_database_name", "source_schema_name", "source_table_name"]
    known = registry.select(*names).distinct().withColumn("__registered", F.lit(True))
    checked = L.resolve_destination(reqs, destinations).join(known, names, "left")
    checks = [
        ("unresolved_destination", F.col("resolved_table").isNull()),
        ("unregistered_source", F.col("__registered").isNull()),
        ("ambiguous_full_load_ind", ~F.coalesce(F.col("full_load_ind").isin("N", "Y"), F.lit(False))),
        ("non_numeric_cdc_type", ~F.coalesce(F.col("cdc_type").rlike(r"^[0-9]+\z"), F.lit(False))),
        ("unknown_source_type", ~F.coalesce(F.col("source_type").isin(*SOURCE_TYPES), F.lit(False))),
    ]
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return checked.select("request_id", F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("problem"))


# Problems that stop a request before it starts; an ambiguous full-load flag only makes it a full load.
BLOCKING_PROBLEMS = ["unresolved_destination", "unregistered_source", "non_numeric_cdc_type", "unknown_source_type"]


def load_request_validation(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Problems of each load request; requests with a blocking problem are written to quarantine."""
    reqs, quarantine = requests(spark, root), quarantine or fresh_run_dir(spark, "requests") + "/quarantine"
    problems = request_problems(reqs, read_table(spark, root, "source_registry")).checkpoint()
    blocked = problems.filter(F.col("problem").isin(*BLOCKING_PROBLEMS)).groupBy("request_id").agg(
        F.sort_array(F.collect_set("problem")).alias("problems")
    )
    reqs.join(blocked, "request_id", "inner").write.mode("overwrite").parquet(quarantine)
    return problems


def committed_destination_rows(spark: SparkSession, root: str) -> DataFrame:
    """Destination rows written by runs that ended successfully."""
    return dst.committed_rows(read_table(spark, root, "time_entries"), ledger(spark, root))


def orphan_destination_rows(spark: SparkSession, root: str) -> DataFrame:
    """Destination rows whose load key points to no successful run, per key and reason."""
    return dst.orphan_rows(read_table(spark, root, "time_entries"), ledger(spark, root))


def duplicate_destination_rows(spark: SparkSession, root: str) -> DataFrame:
    """Destination rows stored more than once with identical values."""
    return dst.duplicate_rows(read_table(spark, root, "time_entries"))


def latest_time_entries(spark: SparkSession, root: str) -> DataFrame:
    """One current row per time entry, older loads and deleted entries dropped."""
    return dst.latest_rows(read_table(spark, root, "time_entries"))


# Key, user and time stamped onto unkeyed destination rows by ``stamp_rows``.
STAMP_TASK_KEY = 123456789
STAMP_USER = "svc_loader"


def stamp_rows(spark: SparkSession, root: str, task_key: int = STAMP_TASK_KEY, user: str = STAMP_USER, now: dt.datetime = NOW) -> DataFrame:
    """Destination rows with no load key stamped with a run's key, time and user."""
    return dst.stamp_rows(read_table(spark, root, "time_entries"), task_key, now, user)


def changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "source_changes")


def extract_increment(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Each source's changes after its high-water mark, up to now."""
    out = ch.extract_increment(changes(spark, root), ledger(spark, root), now)
    return out.select(*ch.CHANGE_SOURCE, "sys_change_version", "record_id", "sys_change_operation", "changed_at", "payload")


def extract_increment_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Each source's changes above the end version of its last successful run."""
    out = ch.extract_increment_by_version(changes(spark, root), ledger(spark, root))
    return out.select(*ch.CHANGE_SOURCE, "record_id", "sys_change_version", "sys_change_operation", "changed_at", "payload")


def current_state_snapshot(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Each source record's current state rebuilt from the whole change feed."""
    return ch.current_state_snapshot(changes(spark, root), now)


def approx_changed_records_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct records changed per source and day."""
    return ch.approx_changed_records_per_day(changes(spark, root))


def load_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Successful runs whose extract volume strays far from their source's usual volume."""
    return L.load_volume_anomalies(ledger(spark, root))


def predict_task_failure(spark: SparkSession, root: str) -> DataFrame:
    """Failure probability of every run from a model trained on earlier runs' outcomes."""
    from loadwright.operators.failure_model import predict_task_failure as predict

    return predict(ledger(spark, root), messages(spark, root))


def missed_late_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes that arrived after every successful window covering them had closed."""
    return ch.missed_late_changes(changes(spark, root), ledger(spark, root))


def recover_interrupted_loads(spark: SparkSession, root: str, destinations=DESTINATIONS) -> DataFrame:
    """Sources whose latest run never finished: its key, the rows it left and the restart window start."""
    runs = ledger(spark, root)
    latest_fields = ["task_key", "execution_stop_date"] + L.DESTINATION
    latest = runs.groupBy(*L.SOURCE).agg(F.max_by(F.struct(*latest_fields), F.col("task_key")).alias("r")).select(
        *L.SOURCE, *[F.col(f"r.{f}").alias(f) for f in latest_fields]
    )
    open_runs = L.resolve_destination(latest.filter(F.col("execution_stop_date").isNull()), destinations)
    stamped = []
    for table in sorted(set(destinations.values())):
        counts = L.key_counts(destination_table(spark, root, table).select("etl_task_key"))
        stamped.append(counts.select(F.lit(table).alias("resolved_table"), F.col("etl_task_key").alias("task_key"), "rows"))
    stamped_all = stamped[0]
    for s in stamped[1:]:
        stamped_all = stamped_all.unionByName(s)
    marks = L.last_successful_runs(runs).select(*L.SOURCE, F.col("cdc_max_date").alias("__mark"))
    out = open_runs.join(stamped_all, ["resolved_table", "task_key"], "left").join(marks, L.SOURCE, "left")
    return out.select(
        *L.SOURCE, "task_key",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("stamped_rows"),
        F.coalesce(F.col("__mark"), ts(L.EPOCH)).cast("timestamp_ntz").alias("restart_cdc_min_date"),
    )
