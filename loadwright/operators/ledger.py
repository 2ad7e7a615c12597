"""Task-ledger operators: high-water marks, load windows, contexts, counts and reports.

A *source* is the triple (database, schema, table) compared as exact text. The
ledger has one row per run (see ``loadwright.sources.tables.LEDGER_SCHEMA``);
success is only ever true or null, so failed and still-running runs look the
same except for their messages.

Top-1-per-group lookups use ``max_by`` over a struct ordering, which Spark runs
as a partial then final hash aggregate: a source holding most of the runs is
reduced map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.time import ts

SOURCE = ["primary_source_database_name", "primary_source_schema_name", "primary_source_table_name"]
REQUEST_SOURCE = ["source_database_name", "source_schema_name", "source_table_name"]
DESTINATION = ["destination_database_name", "destination_schema_name", "destination_table_name"]

# A window with no high-water mark yet starts here, as does every full load.
EPOCH = dt.datetime(1900, 1, 1)
# Start version of a source that has never loaded successfully.
NO_VERSION = -1


def successful(ledger: DataFrame) -> DataFrame:
    """Runs that ended successfully: success true and a stop time."""
    return ledger.filter((F.col("successful_processing_ind") == F.lit(True)) & F.col("execution_stop_date").isNotNull())


def last_successful_runs(ledger: DataFrame) -> DataFrame:
    """Per source, the successful run with the latest stop time, ties to the highest key.

    Its ``cdc_max_date`` is the high-water mark of the source's next load and its
    ``sys_change_version_end`` the next start version. Overlapping runs can move
    the mark back; that is kept as stored.
    """
    fields = ["task_key", "execution_stop_date", "cdc_max_date", "sys_change_version_end"]
    best = F.max_by(F.struct(*fields), F.struct("execution_stop_date", "task_key")).alias("r")
    out = successful(ledger).groupBy(*SOURCE).agg(best)
    return out.select(*SOURCE, *[F.col(f"r.{f}").alias(f) for f in fields])


def is_full_load(indicator: Column) -> Column:
    """A load is incremental only when its indicator is exactly 'N'; anything else, null included, is full."""
    return ~F.coalesce(indicator == F.lit("N"), F.lit(False))


def resolve_load_windows(requests: DataFrame, ledger: DataFrame, now: dt.datetime) -> DataFrame:
    """Each request's change window ``(cdc_min_date, cdc_max_date]`` and start version.

    The window opens at the source's high-water mark (else 1900-01-01), or at
    1900-01-01 for a full load, and closes at ``now``. The start version is the
    last successful run's end version, else -1, full load or not. Requests see
    only the stored ledger. Adds ``full_load``, ``cdc_min_date``, ``cdc_max_date``,
    ``sys_change_version_start`` to the request columns.
    """
    marks = last_successful_runs(ledger).select(
        *[F.col(s).alias(r) for s, r in zip(SOURCE, REQUEST_SOURCE)],
        F.col("cdc_max_date").alias("__mark"),
        F.col("sys_change_version_end").alias("__version"),
    )
    cond = [requests[r] == marks[r] for r in REQUEST_SOURCE]
    joined = requests.join(marks, cond, "left").drop(*[marks[r] for r in REQUEST_SOURCE])
    full = is_full_load(F.col("full_load_ind"))
    return joined.withColumns(
        {
            "full_load": full,
            "cdc_min_date": F.when(full, ts(EPOCH)).otherwise(F.coalesce(F.col("__mark"), ts(EPOCH))).cast("timestamp_ntz"),
            "cdc_max_date": ts(now),
            "sys_change_version_start": F.coalesce(F.col("__version"), F.lit(NO_VERSION)).cast("bigint"),
        }
    ).drop("__mark", "__version")


def task_contexts(ledger: DataFrame) -> DataFrame:
    """Per source, the key and window of its most recently started (highest-keyed) run, whatever its outcome."""
    fields = ["task_key", "cdc_min_date", "cdc_max_date", "sys_change_version_start", "successful_processing_ind"]
    out = ledger.groupBy(*SOURCE).agg(F.max_by(F.struct(*fields), F.col("task_key")).alias("r"))
    return out.select(*SOURCE, *[F.col(f"r.{f}").alias(f) for f in fields])


def task_context_json(contexts: DataFrame) -> DataFrame:
    """The context of each run as one JSON object, for handing to later steps."""
    return contexts.select("task_key", F.to_json(F.struct(*contexts.columns)).alias("context"))


def resolve_destination(df: DataFrame, destinations: dict, cols=DESTINATION, out: str = "resolved_table") -> DataFrame:
    """Adds ``out``: the table a destination triple resolves to under ``destinations``, else null."""
    expr = None
    for triple, table in destinations.items():
        cond = F.lit(True)
        for c, v in zip(cols, triple):
            cond = cond & (F.col(c) == F.lit(v))
        expr = F.when(cond, F.lit(table)) if expr is None else expr.when(cond, F.lit(table))
    return df.withColumn(out, (expr.otherwise(F.lit(None)) if expr is not None else F.lit(None)).cast("string"))


def key_counts(destination: DataFrame, key: str = "etl_task_key", version_col: str | None = None) -> DataFrame:
    """Rows per load key of a destination table: one grouped scan of one or two columns.

    With ``version_col``, also the largest change version each key wrote (``max_version``).
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    if version_col is not None:
        aggs.append(F.max(F.col(version_col)).cast("bigint").alias("max_version"))
    return destination.groupBy(key).agg(*aggs)


def load_counts(runs: DataFrame, counts: DataFrame, total: int, key: str = "etl_task_key") -> DataFrame:
    """Per run: rows stamped with its key (0 if none) and the destination's total rows.

    A run whose source type is exactly 'Master' reports zeros. ``counts`` is
    ``key_counts`` of the destination and ``total`` its row count. When the
    counts carry ``max_version``, ``max_change_version`` is the largest version
    the run wrote (its start version when it wrote none); otherwise 0.
    """
    with_version = "max_version" in counts.columns
    cols = [F.col(key).alias("task_key"), F.col("rows")] + ([F.col("max_version")] if with_version else [])
    stamped = counts.filter(F.col(key).isNotNull()).select(*cols)
    joined = runs.join(stamped, "task_key", "left")
    master = F.coalesce(F.col("source_type") == F.lit("Master"), F.lit(False))
    version = (
        F.coalesce(F.col("max_version"), F.col("sys_change_version_start") if "sys_change_version_start" in runs.columns else F.lit(None))
        if with_version else F.lit(0)
    )
    return joined.withColumns(
        {
            "extract_row_count": F.when(master, F.lit(0)).otherwise(F.coalesce(F.col("rows"), F.lit(0))).cast("bigint"),
            "target_final_row_count": F.when(master, F.lit(0)).otherwise(F.lit(total)).cast("bigint"),
            "max_change_version": version.cast("bigint"),
        }
    ).drop("rows", *(["max_version"] if with_version else []))


def failure_report(ledger: DataFrame, messages: DataFrame) -> DataFrame:
    """Per task name: runs, unfinished runs, messages logged against its runs and the latest message.

    Messages are first reduced per task key (count and latest by date, then
    key), so the join to the ledger carries one row per run.
    """
    per_key = messages.filter(F.col("task_key").isNotNull()).groupBy("task_key").agg(
        F.count(F.lit(1)).alias("__m"),
        F.max_by(F.struct("message_date", "message_log_key", "message"), F.struct("message_date", "message_log_key")).alias("__last"),
    )
    runs = ledger.select("task_key", "task_name", "execution_stop_date").join(per_key, "task_key", "left")
    return runs.groupBy("task_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("execution_stop_date").isNull()).alias("unfinished_runs"),
        F.coalesce(F.sum("__m"), F.lit(0)).cast("bigint").alias("messages"),
        F.max_by(F.col("__last"), F.struct(F.col("__last.message_date"), F.col("__last.message_log_key"))).alias("__l"),
    ).select(
        "task_name", "runs", "unfinished_runs", "messages",
        F.col("__l.message").alias("latest_message"), F.col("__l.message_date").alias("latest_message_date"),
    )


def reconcile_row_counts(ledger: DataFrame) -> DataFrame:
    """Successful non-Master runs whose final count is not initial plus extracted."""
    counts = ["target_initial_row_count", "extract_row_count", "target_final_row_count"]
    runs = ledger.filter(F.col("successful_processing_ind") == F.lit(True)).filter(
        ~F.coalesce(F.col("source_type") == F.lit("Master"), F.lit(False))
    )
    for c in counts:
        runs = runs.filter(F.col(c).isNotNull())
    diff = F.col("target_final_row_count") - (F.col("target_initial_row_count") + F.col("extract_row_count"))
    return runs.filter(diff != 0).select("task_key", "destination_table_name", *counts, diff.cast("bigint").alias("difference"))


def window_coverage_gaps(ledger: DataFrame) -> DataFrame:
    """Consecutive successful windows of a source that do not meet: 'gap' or 'overlap'.

    Runs are ordered per source by ``cdc_max_date`` then key, and each window's
    start is compared with the previous window's end. The window function
    sorts each source's runs (spilling if needed) and keeps one row of state.
    """
    runs = ledger.filter(F.col("successful_processing_ind") == F.lit(True))
    w = Window.partitionBy(*SOURCE).orderBy("cdc_max_date", "task_key")
    prev = runs.select(
        *SOURCE, "task_key", "cdc_min_date",
        F.lag("task_key").over(w).alias("previous_task_key"),
        F.lag("cdc_max_date").over(w).alias("previous_cdc_max_date"),
        F.row_number().over(w).alias("__n"),
    ).filter(F.col("__n") > 1)
    kind = (
        F.when(F.col("cdc_min_date") > F.col("previous_cdc_max_date"), F.lit("gap"))
        .when(F.col("cdc_min_date") < F.col("previous_cdc_max_date"), F.lit("overlap"))
    )
    return prev.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(
        *SOURCE, "task_key", "previous_task_key", "previous_cdc_max_date", "cdc_min_date", "kind"
    )


def high_water_mark_history(ledger: DataFrame) -> DataFrame:
    """Each successful run's mark next to the previous one's, flagging marks that moved back."""
    w = Window.partitionBy(*SOURCE).orderBy("execution_stop_date", "task_key")
    runs = successful(ledger).select(
        *SOURCE, "task_key", "execution_stop_date", F.col("cdc_max_date").alias("mark"),
        F.lag("cdc_max_date").over(w).alias("previous_mark"),
    )
    return runs.withColumn("moved_back", F.coalesce(F.col("mark") < F.col("previous_mark"), F.lit(False)))


def finished_durations(ledger: DataFrame) -> DataFrame:
    """Finished runs (stop not before start) with their duration in seconds."""
    runs = ledger.filter(F.col("execution_stop_date").isNotNull() & (F.col("execution_stop_date") >= F.col("execution_start_date")))
    seconds = F.timestamp_diff("MICROSECOND", F.col("execution_start_date"), F.col("execution_stop_date")) / 1e6
    return runs.select("task_name", seconds.cast("double").alias("seconds"))


def nearest_rank_percentiles(values: DataFrame, group: str, value: str, percents=(50, 95)) -> DataFrame:
    """Exact nearest-rank percentiles per group: the smallest v with at least p% of values <= v.

    Values are first counted per (group, value), so the sort that follows runs
    over distinct values only; a group is never held in memory as a whole.
    """
    counted = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counted.withColumns({"__cum": F.sum("__c").over(w), "__n": F.sum("__c").over(Window.partitionBy(group))})
    aggs = [F.first("__n").alias("runs"), F.max(value).alias(f"max_{value}")]
    for p in percents:
        rank = F.ceil(F.col("__n") * F.lit(p) / F.lit(100))
        aggs.append(F.min(F.when(F.col("__cum") >= rank, F.col(value))).alias(f"p{p}_{value}"))
    return cum.groupBy(group).agg(*aggs)


def run_duration_percentiles(ledger: DataFrame) -> DataFrame:
    """Exact count, median, 95th percentile and maximum duration of finished runs per task name."""
    out = nearest_rank_percentiles(finished_durations(ledger), "task_name", "seconds")
    return out.select(
        "task_name", F.col("runs").cast("bigint"), F.col("p50_seconds").cast("double"),
        F.col("p95_seconds").cast("double"), F.col("max_seconds").cast("double"),
    )


def approx_run_duration_percentiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th-percentile durations per task name, from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group, so any group size
    costs the same memory; its rank error is at most ``runs / accuracy``.
    """
    return finished_durations(ledger).groupBy("task_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("seconds", [0.5, 0.95], accuracy).alias("__p"),
    ).select("task_name", "runs", F.col("__p")[0].cast("double").alias("p50_seconds"), F.col("__p")[1].cast("double").alias("p95_seconds"))


def daily_load_volume(ledger: DataFrame) -> DataFrame:
    """Successful loads and rows extracted per destination table and day of stop."""
    return successful(ledger).groupBy("destination_table_name", F.to_date("execution_stop_date").alias("load_date")).agg(
        F.count(F.lit(1)).alias("runs"), F.coalesce(F.sum("extract_row_count"), F.lit(0)).cast("bigint").alias("rows_extracted")
    )


def stale_running_tasks(ledger: DataFrame, messages: DataFrame, now: dt.datetime, age: dt.timedelta) -> DataFrame:
    """Runs still without a stop time that started at least ``age`` before ``now``, and whether a message was logged."""
    cutoff = now - age
    open_runs = ledger.filter(F.col("execution_stop_date").isNull() & (F.col("execution_start_date") <= ts(cutoff)))
    logged = messages.filter(F.col("task_key").isNotNull()).select("task_key").distinct().withColumn("__has", F.lit(True))
    hours = F.timestamp_diff("MICROSECOND", F.col("execution_start_date"), ts(now)) / 3.6e9
    return open_runs.join(logged, "task_key", "left").select(
        "task_key", "task_name", "execution_start_date", hours.cast("double").alias("hours_open"),
        F.coalesce(F.col("__has"), F.lit(False)).alias("has_message"),
    )


def orchestration_run_summary(ledger: DataFrame, messages: DataFrame) -> DataFrame:
    """Per orchestration run id: tasks, successes, unfinished runs, messages and time span."""
    runs = ledger.groupBy("pipeline_run_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("successful_processing_ind") == F.lit(True)).alias("succeeded"),
        F.count_if(F.col("execution_stop_date").isNull()).alias("unfinished"),
        F.min("execution_start_date").alias("first_start"),
        F.max("execution_stop_date").alias("last_stop"),
    )
    msgs = messages.groupBy(F.col("pipeline_run_id").alias("__rid")).agg(F.count(F.lit(1)).alias("__m"))
    out = runs.join(msgs, runs["pipeline_run_id"].eqNullSafe(msgs["__rid"]), "left")
    return out.select(
        "pipeline_run_id", "tasks", "succeeded", "unfinished",
        F.coalesce(F.col("__m"), F.lit(0)).cast("bigint").alias("messages"), "first_start", "last_stop",
    )


def source_registry_check(registry: DataFrame, ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Every source seen in the registry, the ledger or the requests, with its use in each."""
    names = ["source_database_name", "source_schema_name", "source_table_name"]
    reg = registry.groupBy(*names).agg(F.lit(True).alias("in_registry"), F.max_by("is_active", "source_id").alias("is_active"))
    runs = ledger.groupBy(*[F.col(s).alias(n) for s, n in zip(SOURCE, names)]).agg(
        F.count(F.lit(1)).alias("ledger_runs"), F.count_if(F.col("successful_processing_ind") == F.lit(True)).alias("successful_runs")
    )
    reqs = requests.groupBy(*names).agg(F.count(F.lit(1)).alias("requests"))
    every = reg.select(*names).union(runs.select(*names)).union(reqs.select(*names)).distinct()

    def attach(left, right):
        cond = [left[n].eqNullSafe(right[f"__r_{n}"]) for n in names]
        return left.join(right, cond, "left").drop(*[f"__r_{n}" for n in names])

    def renamed(df):
        return df.select(*[F.col(n).alias(f"__r_{n}") for n in names], *[c for c in df.columns if c not in names])

    out = attach(attach(attach(every, renamed(reg)), renamed(runs)), renamed(reqs))
    return out.select(
        *names,
        F.coalesce(F.col("in_registry"), F.lit(False)).alias("in_registry"),
        F.col("is_active"),
        F.coalesce(F.col("ledger_runs"), F.lit(0)).cast("bigint").alias("ledger_runs"),
        F.coalesce(F.col("successful_runs"), F.lit(0)).cast("bigint").alias("successful_runs"),
        F.coalesce(F.col("requests"), F.lit(0)).cast("bigint").alias("requests"),
    )


def message_template(message: Column) -> Column:
    """A message with quoted names as '?', digit runs as '#', white space collapsed and trimmed."""
    t = F.regexp_replace(message, r"'[^']*'", "?")
    t = F.regexp_replace(t, r"[0-9]+", "#")
    t = F.regexp_replace(t, r"\s+", " ")
    return F.trim(t)


def failure_message_templates(messages: DataFrame) -> DataFrame:
    """Logged messages grouped by template: counts, tasks and first and last sighting."""
    m = messages.filter(F.col("message").isNotNull()).withColumn("template", message_template(F.col("message")))
    return m.groupBy("template").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("task_key").alias("tasks"),
        F.min("message_date").alias("first_seen"),
        F.max("message_date").alias("last_seen"),
    )


def _join_sources(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``per_source`` for their source; null parts of a source match each other."""
    other = per_source.withColumnsRenamed({c: f"__s_{c}" for c in SOURCE})
    same = [F.col(c).eqNullSafe(F.col(f"__s_{c}")) for c in SOURCE]
    return rows.join(other, same).drop(*[f"__s_{c}" for c in SOURCE])


def load_volume_anomalies(ledger: DataFrame, threshold: float = 3.5, accuracy: int = 10000) -> DataFrame:
    """Successful runs whose extract volume strays far from their source's usual volume.

    Per source, the usual volume is the median extract count and its spread
    the median absolute deviation (MAD), both from ``percentile_approx`` sketches
    so a source of any size costs bounded memory. A run's robust z-score is
    ``0.6745 * (count - median) / MAD`` (MAD below 1 counts as 1); beyond
    ``threshold`` it is flagged. Master runs report zeros and are left out.
    """
    runs = successful(ledger).filter(F.col("extract_row_count").isNotNull()).filter(
        ~F.coalesce(F.col("source_type") == F.lit("Master"), F.lit(False))
    )
    x = F.col("extract_row_count").cast("double")
    med = runs.groupBy(*SOURCE).agg(F.percentile_approx(x, 0.5, accuracy).alias("median_rows"), F.count(F.lit(1)).alias("source_runs"))
    dev = _join_sources(runs, med).withColumn("__dev", F.abs(x - F.col("median_rows")))
    mad = dev.groupBy(*SOURCE).agg(F.percentile_approx("__dev", 0.5, accuracy).alias("mad_rows"))
    scored = _join_sources(dev, mad).withColumn(
        "robust_z", F.lit(0.6745) * (x - F.col("median_rows")) / F.greatest(F.col("mad_rows"), F.lit(1.0))
    )
    return scored.select(
        *SOURCE, "task_key", "execution_stop_date", "extract_row_count", "source_runs",
        F.col("median_rows").cast("double"), F.col("mad_rows").cast("double"), F.col("robust_z").cast("double"),
        (F.abs(F.col("robust_z")) > threshold).alias("is_anomaly"),
    )
