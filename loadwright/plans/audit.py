"""Audited incremental loads: start runs, load their increments, end them, log failures.

A load of one source is: *start* (append a ledger run with its key and change
window), *extract* (the source's changes inside the window), *load* (append the
rows to the destination stamped with the run's key), *end* (append the run's
stop time, counts and success). A failure at any step appends a FAILURE message
instead of the end. Only an end advances a source's high-water mark, so a rerun
after a crash reads the unfinished run's window again.

All jobs take the warehouse folder ``root`` (stored ledger, message log,
requests, change feed, destination) and keep what they append in a
``LedgerStore`` under a fresh folder of the shared folder, which they return
alongside their result when asked.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.functions.time import ts

from loadwright.operators import changes as ch
from loadwright.operators import ledger as L
from loadwright.operators.keys import assign_keys, max_key, reserve_keys, running_sum
from loadwright.plans.ledger import DESTINATIONS, NOW, destination_table, requests, resolved_row_counts, run_load_counts
from loadwright.session import exists, fresh_run_dir
from loadwright.sources.ledger_store import LedgerStore
from loadwright.sources.tables import TIME_ENTRY_SCHEMA, conform, read_table
from loadwright.sources.versions import StoredTables

# Name written as the creating and updating user of loaded rows.
LOAD_USER = "svc_loader"
# Message and location logged for runs that never finished.
UNFINISHED_MESSAGE = "run did not finish"
UNFINISHED_LOCATION = "loader"
MESSAGE_LIMIT = 500


def open_store(spark: SparkSession, root: str, path: str | None = None) -> LedgerStore:
    return LedgerStore(spark, path or fresh_run_dir(spark, "ledger"), base_root=root)


def _cdc_type(col):
    return F.when(F.trim(col).rlike(r"^[0-9]+\z"), F.trim(col).try_cast("bigint"))


def start_records(started: DataFrame, now: dt.datetime) -> DataFrame:
    """Ledger start records for requests that carry ``task_key``, their window and initial count."""
    return started.select(
        "task_key", "parent_task_key", "task_name", "task_group",
        ts(now).alias("execution_start_date"),
        _cdc_type(F.col("cdc_type")).alias("cdc_type"),
        "cdc_min_date", ts(now).alias("cdc_max_date"), "sys_change_version_start",
        *[F.col(r).alias(s) for r, s in zip(L.REQUEST_SOURCE, L.SOURCE)],
        "target_initial_row_count", "source_type", *L.DESTINATION, "destination_object_view_name", "pipeline_run_id",
    )


def start_tasks(spark: SparkSession, root: str, now: dt.datetime = NOW, store: LedgerStore | None = None, destinations=DESTINATIONS) -> DataFrame:
    """Start an audited run for every load request and append it to the ledger.

    Requests whose destination resolves get keys above the ledger's maximum in
    (requested_at, request_id) order, the window of ``resolve_load_windows`` and
    the destination's current row count; the others fail with no ledger row.
    Returns one row per request with the keys assigned here.
    """
    store = store or open_store(spark, root)
    keys = lambda started: assign_keys(started, store.read_ledger(), "task_key", ["requested_at", "request_id"])
    return start_requests(store, requests(spark, root), keys, resolved_row_counts(spark, root, destinations), now, destinations)


def start_requests(store: LedgerStore, reqs: DataFrame, give_keys, counts: dict[str, int], now: dt.datetime, destinations=DESTINATIONS) -> DataFrame:
    """Start a run for every request whose destination resolves; ``give_keys`` adds ``task_key`` to those that do.

    ``counts`` are the rows of the tables that destinations resolve to.
    """
    windows = L.resolve_load_windows(L.resolve_destination(reqs, destinations), store.read_ledger(), now)
    initial = F.lit(None).cast("bigint")
    for table, n in counts.items():
        initial = F.when(F.col("resolved_table") == F.lit(table), F.lit(n).cast("bigint")).otherwise(initial)
    windows = windows.withColumn("target_initial_row_count", initial)
    keyed = give_keys(windows.filter(F.col("resolved_table").isNotNull())).checkpoint()
    store.append_starts(start_records(keyed, now))
    ok = keyed.select("request_id", "task_key", F.lit("Success").alias("status"), "cdc_min_date", "sys_change_version_start", "target_initial_row_count")
    failed = windows.filter(F.col("resolved_table").isNull()).select(
        "request_id", F.lit(None).cast("bigint").alias("task_key"), F.lit("Failure").alias("status"),
        "cdc_min_date", "sys_change_version_start", F.lit(None).cast("bigint").alias("target_initial_row_count"),
    )
    return ok.unionByName(failed)


def start_concurrent_loads(spark: SparkSession, root: str, now: dt.datetime = NOW, store: LedgerStore | None = None, destinations=DESTINATIONS) -> DataFrame:
    """Start the requests of every task group as a load of its own, all of them at the same time in one ledger.

    Every load takes its keys from blocks that it alone has claimed, and appends its runs by itself. Returns each
    request's status and key.
    """
    store = store or open_store(spark, root)
    reqs, counts, ledger = requests(spark, root), resolved_row_counts(spark, root, destinations), store.read_ledger()
    groups = [r.task_group for r in reqs.select("task_group").distinct().collect()]
    keys = lambda started: reserve_keys(started, ledger, "task_key", ["requested_at", "request_id"], f"{store.path}/claimed_keys")

    def start(group: str | None) -> DataFrame:
        started = start_requests(store, reqs.where(F.col("task_group").eqNullSafe(F.lit(group))), keys, counts, now, destinations)
        return started.select("request_id", F.lit(group).cast("string").alias("task_group"), "status", "task_key")

    with ThreadPoolExecutor(max(1, len(groups))) as pool:
        loads = list(pool.map(start, groups))
    return reduce(DataFrame.unionByName, loads) if loads else spark.createDataFrame([], "request_id bigint, task_group string, status string, task_key bigint")


# What a context holds of a request that did not start, besides its own settings.
NO_CONTEXT = {"task_key": -1, "cdc_min_date": L.EPOCH, "cdc_max_date": dt.datetime(9999, 12, 31), "sys_change_version_start": -1}
CONTEXT_COLUMNS = [
    "task_name", "task_group", "task_key", "cdc_type", "cdc_min_date", "cdc_max_date", "sys_change_version_start", "sys_change_version_end",
    "sql_container", "sql_directory", "sql_insert_file_name", *L.REQUEST_SOURCE, "primary_join_keys", *L.DESTINATION, "destination_object_view_name",
    "source_type", "blob_container", "audit_database_name", "status", "error_message",
]


def load_request_contexts(spark: SparkSession, root: str, now: dt.datetime = NOW, store: LedgerStore | None = None, destinations=DESTINATIONS) -> DataFrame:
    """Start every request and give later load steps its full context: run key, window, outcome and the caller's settings.

    The ledger's store also gets each context as one JSON object with all members, nulls included, in ``contexts``.
    """
    store = store or open_store(spark, root)
    started = start_tasks(spark, root, now, store, destinations).drop("target_initial_row_count")
    both = requests(spark, root).join(started.withColumn("cdc_max_date", ts(now)), "request_id")
    failed = F.col("status") == F.lit("Failure")
    value = lambda v: ts(v) if isinstance(v, dt.datetime) else F.lit(v).cast("bigint")
    destination = F.concat_ws(".", *[F.coalesce(c, F.lit("(none)")) for c in L.DESTINATION])
    contexts = both.withColumns({c: F.when(failed, value(v)).otherwise(F.col(c)) for c, v in NO_CONTEXT.items()}).withColumns({
        "sys_change_version_end": F.lit(L.NO_VERSION).cast("bigint"),
        "error_message": F.when(failed, F.concat(F.lit("destination does not resolve: "), destination)).otherwise(F.lit("None")),
    }).select("request_id", *CONTEXT_COLUMNS).checkpoint()
    as_json = F.to_json(F.struct(*CONTEXT_COLUMNS), {"ignoreNullFields": "false"})
    contexts.select("request_id", as_json.alias("context")).write.parquet(f"{store.path}/contexts/{uuid.uuid4().hex}")
    return contexts


def end_records(runs: DataFrame, now: dt.datetime) -> DataFrame:
    """End records for runs carrying load counts: stop now, end version 0, success."""
    return runs.select(
        "task_key", "task_name",
        ts(now).alias("execution_stop_date"),
        F.lit(0).cast("bigint").alias("sys_change_version_end"),
        "extract_row_count", "target_final_row_count",
        F.lit(True).alias("successful_processing_ind"),
    )


def end_tasks(spark: SparkSession, root: str, now: dt.datetime = NOW, store: LedgerStore | None = None, destinations=DESTINATIONS) -> DataFrame:
    """End every unfinished run of a resolvable destination as successful, with its load counts."""
    store = store or open_store(spark, root)
    ledger = L.resolve_destination(store.read_ledger(), destinations)
    open_runs = ledger.filter(F.col("execution_stop_date").isNull() & F.col("resolved_table").isNotNull())
    counted = run_load_counts(spark, open_runs.select("task_key", "task_name", "source_type", "resolved_table"), root, destinations)
    ends = end_records(counted, now).checkpoint()
    store.append_ends(ends)
    return ends.withColumn("status", F.lit("Success"))


def end_task_keys(store: LedgerStore, keys: list[int], counts: DataFrame, now: dt.datetime) -> DataFrame:
    """End the given runs with the given counts (``task_key``, ``extract_row_count``, ``target_final_row_count``).

    Raises ``KeyError`` for a key the ledger has never started.
    """
    known = {r.task_key for r in store.read_ledger().filter(F.col("task_key").isin(*keys)).select("task_key").collect()}
    missing = sorted(set(keys) - known)
    if missing:
        raise KeyError(f"unknown task keys: {missing}")
    runs = store.read_ledger().filter(F.col("task_key").isin(*keys)).select("task_key", "task_name").join(counts, "task_key", "left")
    ends = end_records(runs.fillna(0, ["extract_row_count", "target_final_row_count"]), now).checkpoint()
    store.append_ends(ends)
    return ends.withColumn("status", F.lit("Success"))


def failure_messages(failures: DataFrame, existing: DataFrame, now: dt.datetime, location: str, order_by=("task_key",),
                     message_col: str = "message", message_type: str = "FAILURE") -> DataFrame:
    """Keyed, timestamped message rows for failures (``pipeline_run_id``, ``task_key``, ``task_name``, message).

    Keys follow the log's largest key in ``order_by`` order; messages are cut to
    500 characters and passed as data, so quotes survive.
    """
    keyed = assign_keys(failures, existing, "message_log_key", list(order_by), existing_key="message_log_key")
    return keyed.select(
        "message_log_key", "pipeline_run_id", F.col("task_key").cast("bigint"), "task_name",
        F.lit(message_type).alias("message_type"), ts(now).alias("message_date"),
        F.lit(location).alias("message_location"), F.substring(F.col(message_col), 1, MESSAGE_LIMIT).alias("message"),
    )


def log_failures(spark: SparkSession, root: str, now: dt.datetime = NOW, message: str = UNFINISHED_MESSAGE, location: str = UNFINISHED_LOCATION, store: LedgerStore | None = None) -> DataFrame:
    """Log a FAILURE for every unfinished run that has no message yet; returns the rows appended.

    A failed write does not raise: the rows come back with ``write_status`` set to the error.
    """
    store = store or open_store(spark, root)
    ledger, msgs = store.read_ledger(), store.read_messages()
    logged = msgs.filter(F.col("task_key").isNotNull()).select("task_key").distinct()
    failures = ledger.filter(F.col("execution_stop_date").isNull()).join(logged, "task_key", "left_anti")
    failures = failures.select("pipeline_run_id", "task_key", "task_name", F.lit(message).alias("message"))
    rows = failure_messages(failures, msgs, now, location).checkpoint()
    error = store.append_messages(rows)
    return rows.withColumn("write_status", F.lit(error or "Success")) if error else rows


# Fields of a time-entry change's payload that land in the destination, with their types.
PAYLOAD_FIELDS = {"workspace_id": "bigint", "user_id": "bigint", "story_id": "bigint", "time_in_minutes": "int", "billable": "boolean"}


def with_payload_fields(changes: DataFrame) -> DataFrame:
    """Adds the payload's destination fields as typed columns, parsing each payload once."""
    schema = "struct<" + ", ".join(f"{k}: string" for k in PAYLOAD_FIELDS) + ">"
    parsed = changes.withColumn("__p", F.from_json(F.col("payload"), schema))
    return parsed.withColumns({f"__f_{k}": F.expr(f"try_cast(__p.{k} as {t})") for k, t in PAYLOAD_FIELDS.items()}).drop("__p")


def change_rows_as_time_entries(extracted: DataFrame, now: dt.datetime, user: str = LOAD_USER) -> DataFrame:
    """Destination rows for extracted changes (with ``with_payload_fields``): entry id = record id, stamped with the run's key."""
    return conform(
        extracted.select(
            F.col("record_id").alias("time_entry_id"),
            *[F.col(f"__f_{k}").alias(k) for k in PAYLOAD_FIELDS],
            F.col("task_key").alias("created_task_key"),
            ts(now).alias("created_at"),
            F.lit(user).alias("created_by"),
            F.col("task_key").alias("etl_task_key"),
            ts(now).alias("updated_at"),
            F.lit(user).alias("updated_by"),
            (F.col("sys_change_operation") == F.lit("D")).alias("is_deleted"),
        ),
        TIME_ENTRY_SCHEMA,
    )


def sequential_windows(started: DataFrame, ledger: DataFrame, now: dt.datetime) -> DataFrame:
    """Windows of requests handled one after another, each seeing the runs of earlier ones.

    The first started request of a source opens at the stored mark. Each later
    one follows a run of this batch that ended at ``now`` with mark ``now``;
    that run is the source's last success unless a stored run stopped after
    ``now``. Full loads open at 1900-01-01 regardless.
    """
    marks = L.last_successful_runs(ledger).select(
        *[F.col(s).alias(r) for s, r in zip(L.SOURCE, L.REQUEST_SOURCE)],
        F.col("execution_stop_date").alias("__stop"), F.col("cdc_max_date").alias("__mark"), F.col("sys_change_version_end").alias("__ver"),
    )
    marks = marks
    joined = started.join(marks, [started[r] == marks[r] for r in L.REQUEST_SOURCE], "left").drop(*[marks[r] for r in L.REQUEST_SOURCE])
    rank = F.row_number().over(Window.partitionBy(*L.REQUEST_SOURCE).orderBy("requested_at", "request_id"))
    joined = joined.withColumn("__k", rank)
    follows_batch = (F.col("__k") > 1) & (F.col("__stop").isNull() | (F.col("__stop") <= ts(now)))
    mark = F.when(follows_batch, ts(now)).otherwise(F.coalesce(F.col("__mark"), ts(L.EPOCH)))
    version = F.when(follows_batch, F.lit(0)).otherwise(F.coalesce(F.col("__ver"), F.lit(L.NO_VERSION)))
    full = L.is_full_load(F.col("full_load_ind"))
    return joined.withColumns(
        {
            "full_load": full,
            "cdc_min_date": F.when(full, ts(L.EPOCH)).otherwise(mark).cast("timestamp_ntz"),
            "cdc_max_date": ts(now),
            "sys_change_version_start": version.cast("bigint"),
        }
    ).drop("__stop", "__mark", "__ver", "__k")


def audited_incremental_load(spark: SparkSession, root: str, now: dt.datetime = NOW, store: LedgerStore | None = None,
                             destination_path: str | None = None, destinations=DESTINATIONS) -> DataFrame:
    """Run every load request as an audited load, in (requested_at, request_id) order.

    The batch is planned as a whole but gives the results of handling the
    requests one at a time: keys follow request order, a source's later
    requests open where its earlier ones closed, and each run's counts include
    the rows appended before it. Writes happen in audit order: start records,
    then the loaded rows (stamped with their run's key), then end records;
    unresolved requests get a FAILURE message and no run.
    """
    store = store or open_store(spark, root)
    out_dir = store.path
    destination_path = destination_path or f"{out_dir}/time_entries_loaded"
    ledger = store.read_ledger()
    reqs = L.resolve_destination(requests(spark, root), destinations)
    started = reqs.filter(F.col("resolved_table").isNotNull())
    failed = reqs.filter(F.col("resolved_table").isNull())
    keyed = assign_keys(started, ledger, "task_key", ["requested_at", "request_id"])
    windowed = sequential_windows(keyed, ledger, now).checkpoint()

    table = sorted(set(destinations.values()))[0]
    base = destination_table(spark, root, table).select("etl_task_key")
    if exists(spark, destination_path):
        # Rows of earlier loads count too.
        base = base.unionByName(spark.read.parquet(destination_path).select("etl_task_key"))
    base_counts = L.key_counts(base)
    base_total = int(base_counts.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0])

    open_windows = windowed.filter(F.col("cdc_min_date") < F.col("cdc_max_date")).select("task_key", *L.REQUEST_SOURCE, "cdc_min_date", "cdc_max_date")
    # Copies share a version, so collapse them once in the feed (filtered to the batch's sources
    # and time span) rather than in the join output, which full loads can make many times larger.
    span = open_windows.select(*L.REQUEST_SOURCE).distinct()
    feed = read_table(spark, root, "source_changes").filter(F.col("changed_at") <= ts(now))
    # No window opens before this, so older files need not be read.
    lowest = open_windows.agg(F.min("cdc_min_date")).first()[0]
    if lowest is not None:
        feed = feed.filter(F.col("changed_at") > ts(lowest))
    # Each change may land once per run, so both sides of the join are dealt over all tasks, however small they are.
    spread = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    feed = feed.join(span, L.REQUEST_SOURCE, "left_semi").repartition(spread, "sys_change_version").dropDuplicates(["sys_change_version"])
    feed = with_payload_fields(feed)
    windows = open_windows.select(
        "task_key", *[F.col(c).alias(f"__w_{c}") for c in L.REQUEST_SOURCE], F.col("cdc_min_date").alias("__lo"), F.col("cdc_max_date").alias("__hi")
    ).repartition(spread, "task_key")
    cond = [F.col(c) == F.col(f"__w_{c}") for c in L.REQUEST_SOURCE] + [F.col("changed_at") > F.col("__lo"), F.col("changed_at") <= F.col("__hi")]
    extracted = feed.join(windows, cond).select("task_key", "record_id", "sys_change_operation", *[f"__f_{k}" for k in PAYLOAD_FIELDS])
    loaded = change_rows_as_time_entries(extracted, now)

    # Runs share their windows, so changes are counted once per window and not again for every run.
    bounds = [c for c in windows.columns if c != "task_key"]
    in_window = feed.join(windows.select(*bounds).distinct(), cond).groupBy(*bounds).agg(F.count(F.lit(1)).alias("__appended"))
    appended = windows.join(in_window, bounds).select("task_key", "__appended")
    stamped_before = base_counts.select(F.col("etl_task_key").alias("task_key"), F.col("rows").alias("__prior"))
    counted = windowed.join(appended, "task_key", "left").join(stamped_before, "task_key", "left").fillna(0, ["__appended", "__prior"])
    counted = running_sum(counted, "__appended", ["requested_at", "request_id"], "__cum")
    master = F.coalesce(F.col("source_type") == F.lit("Master"), F.lit(False))
    counted = counted.withColumns(
        {
            "target_initial_row_count": (F.lit(base_total) + F.col("__cum") - F.col("__appended")).cast("bigint"),
            "extract_row_count": F.when(master, F.lit(0)).otherwise(F.col("__appended") + F.col("__prior")).cast("bigint"),
            "target_final_row_count": F.when(master, F.lit(0)).otherwise(F.lit(base_total) + F.col("__cum")).cast("bigint"),
        }
    ).checkpoint()

    store.append_starts(start_records(counted, now))
    try:
        loaded.write.mode("append").parquet(destination_path)
    except Exception as error:
        # The runs stay open, so their windows are read again by the next load.
        broken = counted.select("pipeline_run_id", "task_key", "task_name", "request_id", "requested_at", F.lit(f"append failed: {error}").alias("message"))
        store.append_messages(failure_messages(broken, store.read_messages(), now, "load", order_by=("requested_at", "request_id")))
        raise
    store.append_ends(end_records(counted, now))

    failures = failed.select("pipeline_run_id", F.lit(None).cast("bigint").alias("task_key"), "task_name", "request_id", "requested_at",
                             F.concat(F.lit("destination does not resolve: "), F.concat_ws(".", *L.DESTINATION)).alias("message"))
    store.append_messages(failure_messages(failures, store.read_messages(), now, "start", order_by=("requested_at", "request_id")))

    ok = counted.select("request_id", "task_key", F.lit("Success").alias("status"), "extract_row_count", "target_final_row_count")
    bad = failed.select("request_id", F.lit(None).cast("bigint").alias("task_key"), F.lit("Failure").alias("status"),
                        F.lit(None).cast("bigint").alias("extract_row_count"), F.lit(None).cast("bigint").alias("target_final_row_count"))
    return ok.unionByName(bad)


# The source ``backfill_in_windows`` catches up, and its window size.
BACKFILL_SOURCE = ("OPSHUB", "dbo", "time_entries")
BACKFILL_STEP = dt.timedelta(days=1)
# Windows that are loaded and ended together.
BACKFILL_BATCH = 200


def backfill_in_windows(spark: SparkSession, root: str, now: dt.datetime = NOW, source=BACKFILL_SOURCE, step: dt.timedelta = BACKFILL_STEP,
                        store: LedgerStore | None = None, destination_path: str | None = None) -> DataFrame:
    """Catch one source up from its mark to ``now`` in windows of ``step``, one audited run per window.

    Window k is ``(lower + (k-1)*step, min(lower + k*step, now)]``. Changes are
    placed in their window arithmetically (no range join) and loaded once per
    version, stamped with their window's run. ``BACKFILL_BATCH`` windows at a time are
    started, written and ended, so a rerun goes on from the last batch that ended.
    """
    store = store or open_store(spark, root)
    destination_path = destination_path or f"{store.path}/time_entries_loaded"
    ledger = store.read_ledger()
    cond = F.lit(True)
    for c, v in zip(L.SOURCE, source):
        cond = cond & (F.col(c) == F.lit(v))
    mark = L.last_successful_runs(ledger.filter(cond)).select("cdc_max_date").first()
    lower = mark[0] if mark is not None and mark[0] is not None else L.EPOCH
    step_us = int(step.total_seconds() * 1_000_000)
    n = max(0, math.ceil((now - lower).total_seconds() * 1_000_000 / step_us)) if lower < now else 0
    windows = spark.range(1, n + 1).select(F.col("id").cast("int").alias("iteration"))
    windows = windows.select(
        "iteration",
        F.timestamp_add("MICROSECOND", (F.col("iteration") - 1) * step_us, ts(lower)).alias("cdc_min_date"),
        F.least(F.timestamp_add("MICROSECOND", F.col("iteration") * step_us, ts(lower)), ts(now)).alias("cdc_max_date"),
    )
    feed = read_table(spark, root, "source_changes")
    for c, v in zip(ch.CHANGE_SOURCE, source):
        feed = feed.filter(F.col(c) == F.lit(v))
    feed = feed.filter((F.col("changed_at") > ts(lower)) & (F.col("changed_at") <= ts(now)))
    since = F.timestamp_diff("MICROSECOND", ts(lower), F.col("changed_at"))
    placed = feed.withColumn("iteration", F.ceil(since / F.lit(step_us)).cast("int")).dropDuplicates(["iteration", "sys_change_version"])
    counts = placed.groupBy("iteration").agg(F.count(F.lit(1)).alias("changes"))
    result = windows.join(counts, "iteration", "left").select(
        "iteration", "cdc_min_date", "cdc_max_date", F.coalesce(F.col("changes"), F.lit(0)).cast("bigint").alias("changes")
    ).checkpoint()

    present = destination_table(spark, root, "time_entries").count()
    if exists(spark, destination_path):
        present += spark.read.parquet(destination_path).count()
    base = max_key(ledger, "task_key")
    loaded = change_rows_as_time_entries(with_payload_fields(placed.withColumn("task_key", (F.lit(base) + F.col("iteration")).cast("bigint"))), now)
    runs = running_sum(result, "changes", ["iteration"], "__cum").select(
        (F.lit(base) + F.col("iteration")).cast("bigint").alias("task_key"),
        F.lit("backfill " + ".".join(source)).alias("task_name"),
        ts(now).alias("execution_start_date"),
        "cdc_min_date", "cdc_max_date",
        *[F.lit(v).alias(c) for c, v in zip(L.SOURCE, source)],
        (F.lit(present) + F.col("__cum") - F.col("changes")).cast("bigint").alias("target_initial_row_count"),
        F.lit(str(uuid.uuid4())).alias("pipeline_run_id"),
        F.col("changes").alias("extract_row_count"),
        (F.lit(present) + F.col("__cum")).cast("bigint").alias("target_final_row_count"),
    ).checkpoint()
    for first in range(base + 1, base + n + 1, BACKFILL_BATCH):
        batch = lambda key: F.col(key).between(first, first + BACKFILL_BATCH - 1)
        store.append_starts(runs.where(batch("task_key")).drop("extract_row_count", "target_final_row_count"))
        loaded.where(batch("etl_task_key")).write.mode("append").parquet(destination_path)
        store.append_ends(end_records(runs.where(batch("task_key")).withColumn("task_name", F.lit(None).cast("string")), now))
    return result


# Names the runs of ``merge_increment_into_target``, whose marks are the target's own.
MERGE_TASK = "merge current state"


def merge_increment_into_target(spark: SparkSession, root: str, now: dt.datetime = NOW, store: LedgerStore | None = None,
                                target_path: str | None = None) -> DataFrame:
    """Upsert each source's increment into its current-state target, recorded as one audited run per source.

    The first merge builds the target as of each source's mark; later ones read on from the last merge's. Only the
    changes after that are merged into the stored target. The merged one takes its place when it is complete, so a stop
    halfway leaves the target and its marks as they were.
    """
    store = store or open_store(spark, root)
    ledger, feed = store.read_ledger(), read_table(spark, root, "source_changes")
    tables = StoredTables(spark, target_path or f"{store.path}/current_state")
    if tables.current() is None:
        tables.replace(ch.snapshot_at_marks(feed, ledger).write.parquet)
        marks = ledger
    else:
        marks = ledger.where(F.col("task_name") == F.lit(MERGE_TASK))
    target = spark.read.parquet(tables.current())
    increment = ch.extract_increment(feed, marks, now)

    count = lambda df, name: df.groupBy(*ch.CHANGE_SOURCE).agg(F.count("*").alias(name))
    read = increment.dropDuplicates(["sys_change_version"])
    sources = feed.select(*ch.CHANGE_SOURCE).distinct().join(ch.source_marks(marks), ch.CHANGE_SOURCE, "left")
    sources = sources.join(count(read, "extract_row_count"), ch.CHANGE_SOURCE, "left").join(count(target, "target_initial_row_count"), ch.CHANGE_SOURCE, "left")
    runs = assign_keys(sources, ledger, "task_key", ch.CHANGE_SOURCE).select(
        "task_key", F.lit(MERGE_TASK).alias("task_name"), ts(now).alias("execution_start_date"),
        F.coalesce("mark", ts(L.EPOCH)).alias("cdc_min_date"), ts(now).alias("cdc_max_date"), F.coalesce("mark_version", F.lit(L.NO_VERSION)).alias("sys_change_version_start"),
        *ch.CHANGE_SOURCE, *[F.col(c).alias(s) for c, s in zip(ch.CHANGE_SOURCE, L.SOURCE)],
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("target_initial_row_count", "extract_row_count")],
    ).checkpoint()
    store.append_starts(runs.drop("extract_row_count"))
    merged = spark.read.parquet(tables.replace(ch.merge_increment(target, increment).write.parquet))
    final = runs.join(count(merged, "target_final_row_count"), ch.CHANGE_SOURCE, "left").fillna(0, ["target_final_row_count"])
    store.append_ends(end_records(final, now))
    return merged.select(*ch.CHANGE_SOURCE, "record_id", *ch.CHANGE_COLUMNS)


# The load statement ``run_sql_load`` runs: land each source's changes up to a cut-off.
LOAD_STATEMENT = """
INSERT INTO {target}
SELECT source_database_name, source_schema_name, source_table_name, record_id, sys_change_version,
       sys_change_operation, changed_at, payload
FROM {changes}
WHERE changed_at <= :cutoff
"""


def run_sql_load(spark: SparkSession, root: str, now: dt.datetime = NOW, statement: str = LOAD_STATEMENT) -> DataFrame:
    """Run one load statement against the change feed and report its status and the rows landed.

    The change feed is registered as a view and the target as an external
    Parquet table in a fresh folder; the statement's ``{changes}`` and
    ``{target}`` name them and ``:cutoff`` is bound to ``now``.
    """
    from loadwright.operators.sql_load import run_sql_load as run_statement

    tag = uuid.uuid4().hex[:10]
    changes_view, target = f"changes_{tag}", f"landed_changes_{tag}"
    read_table(spark, root, "source_changes").createOrReplaceTempView(changes_view)
    location = fresh_run_dir(spark, "sql-load") + "/landed_changes"
    spark.sql(
        f"CREATE TABLE {target} (source_database_name string, source_schema_name string, source_table_name string, "
        f"record_id bigint, sys_change_version bigint, sys_change_operation string, changed_at timestamp_ntz, payload string) "
        f"USING parquet LOCATION '{location}'"
    )
    status = run_statement(spark, statement.format(target=target, changes=changes_view), {"cutoff": now})
    landed = spark.read.parquet(location).count()
    return status.withColumn("rows_landed", F.lit(landed).cast("bigint"))
