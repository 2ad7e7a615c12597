"""Audited loads: the hand-built ledger, writes through the ledger store, and a one-at-a-time simulation."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loadwright.operators import ledger as L
from loadwright.plans import audit
from loadwright.sources.tables import LEDGER_SCHEMA

T = dt.datetime


def run(key, table, start, stop, ok):
    row = {f.name: None for f in LEDGER_SCHEMA.fields}
    row.update(
        task_key=key, task_name=f"load {table}", execution_start_date=start, execution_stop_date=stop,
        cdc_min_date=T(1900, 1, 1), cdc_max_date=start, sys_change_version_start=-1,
        sys_change_version_end=0 if stop else None, primary_source_database_name="db",
        primary_source_schema_name="dbo", primary_source_table_name=table, target_initial_row_count=0,
        successful_processing_ind=ok,
    )
    return row


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        run(1, "users", T(2024, 1, 1), T(2024, 1, 1, 0, 10), True),
        run(2, "users", T(2024, 1, 2), T(2024, 1, 2, 0, 10), True),
        run(3, "users", T(2024, 1, 3), None, None),
        run(4, "orders", T(2024, 1, 1, 1), T(2024, 1, 1, 3), True),
        run(5, "orders", T(2024, 1, 1, 2), T(2024, 1, 1, 3), True),
        run(6, "items", T(2024, 1, 1), T(2024, 1, 1, 5), True),
        run(7, "items", T(2024, 1, 1, 1), T(2024, 1, 1, 2), True),
    ]
    return spark.createDataFrame([tuple(r[f.name] for f in LEDGER_SCHEMA.fields) for r in rows], LEDGER_SCHEMA)


def test_next_windows(spark, history):
    reqs = spark.createDataFrame(
        [(1, "users", "N"), (2, "users", "Y"), (3, "orders", "N"), (4, "items", "N"), (5, "parts", "N"), (6, "users", None)],
        "request_id long, source_table_name string, full_load_ind string",
    ).withColumns({"source_database_name": F.lit("db"), "source_schema_name": F.lit("dbo")})
    got = {r.request_id: (r.cdc_min_date, r.sys_change_version_start) for r in L.resolve_load_windows(reqs, history, T(2024, 2, 1)).collect()}
    assert got == {
        1: (T(2024, 1, 2), 0),  # run 3 never finished
        2: (T(1900, 1, 1), 0),  # full load
        3: (T(2024, 1, 1, 2), 0),  # stop-time tie goes to the higher key
        4: (T(2024, 1, 1), 0),  # run 6 stopped last, even though its window ends earlier
        5: (T(1900, 1, 1), -1),  # no history
        6: (T(1900, 1, 1), 0),  # a missing indicator is a full load
    }


def test_load_counts_by_source_type(spark):
    dest = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (4, 22), (5, None)], "user_id long, etl_task_key long")
    runs = spark.createDataFrame([(7, "Table"), (22, "Table"), (99, "Table"), (70, "Master"), (71, "master")], "task_key long, source_type string")
    dest = dest.withColumn("etl_task_key", F.when(F.col("user_id") == 5, None).otherwise(F.col("etl_task_key")))
    counts = L.key_counts(dest).union(spark.createDataFrame([(70, 3), (71, 3)], "etl_task_key long, rows long"))
    got = {r.task_key: (r.extract_row_count, r.target_final_row_count) for r in L.load_counts(runs, counts, 5).collect()}
    assert got == {7: (3, 5), 22: (1, 5), 99: (0, 5), 70: (0, 0), 71: (3, 5)}


def simulate(root, now):
    """Handle the load requests one at a time in plain pandas, as the audited load describes."""
    reqs = pd.read_parquet(f"{root}/load_requests.parquet").sort_values(["requested_at", "request_id"])
    ledger = pd.read_parquet(f"{root}/etl_task.parquet")
    feed = pd.read_parquet(f"{root}/source_changes.parquet")
    dest_keys = list(pd.read_parquet(f"{root}/time_entries.parquet")["etl_task_key"])
    runs = ledger[["task_key", "execution_stop_date", "cdc_max_date", "successful_processing_ind",
                   "primary_source_database_name", "primary_source_schema_name", "primary_source_table_name"]].to_dict("records")
    next_key = int(ledger.task_key.max())
    out = {}
    for r in reqs.to_dict("records"):
        if (r["destination_database_name"], r["destination_schema_name"], r["destination_table_name"]) != ("EDW", "CORE", "FACT_TIME_ENTRY"):
            out[r["request_id"]] = (None, "Failure", None, None)
            continue
        next_key += 1
        src = (r["source_database_name"], r["source_schema_name"], r["source_table_name"])
        ok = [x for x in runs if x["successful_processing_ind"] is True and not pd.isna(x["execution_stop_date"])
              and (x["primary_source_database_name"], x["primary_source_schema_name"], x["primary_source_table_name"]) == src]
        last = max(ok, key=lambda x: (x["execution_stop_date"], x["task_key"]), default=None)
        lo = T(1900, 1, 1) if r["full_load_ind"] != "N" or last is None else last["cdc_max_date"]
        sel = feed[(feed.source_database_name == src[0]) & (feed.source_schema_name == src[1]) & (feed.source_table_name == src[2])
                   & (feed.changed_at > lo) & (feed.changed_at <= now)]
        n = sel.sys_change_version.nunique()
        dest_keys += [next_key] * n
        extract = sum(1 for k in dest_keys if k == next_key)
        final = len(dest_keys)
        if r["source_type"] == "Master":
            extract, final = 0, 0
        runs.append({"task_key": next_key, "execution_stop_date": now, "cdc_max_date": now, "successful_processing_ind": True,
                     "primary_source_database_name": src[0], "primary_source_schema_name": src[1], "primary_source_table_name": src[2]})
        out[r["request_id"]] = (next_key, "Success", extract, final)
    return out


def test_audited_load_matches_one_at_a_time(spark, sf001):
    now = T(2021, 1, 1)
    store = audit.open_store(spark, sf001)
    got = {r.request_id: (r.task_key, r.status, r.extract_row_count, r.target_final_row_count)
           for r in audit.audited_incremental_load(spark, sf001, now, store=store).collect()}
    assert got == simulate(sf001, now)
    ledger = store.read_ledger()
    started = [k for k, s, _, _ in got.values() if s == "Success"]
    assert ledger.filter(F.col("task_key").isin(*started) & F.col("successful_processing_ind")).count() == len(started)
    loaded = spark.read.parquet(f"{store.path}/time_entries_loaded")
    assert loaded.filter(~F.col("etl_task_key").isin(*started)).count() == 0
    failures = sum(1 for _, s, _, _ in got.values() if s == "Failure")
    assert store.read_messages().filter(F.col("message_location") == "start").count() == failures


def test_start_then_end_then_log(spark, sf001):
    store = audit.open_store(spark, sf001)
    started = audit.start_tasks(spark, sf001, store=store)
    ok = started.filter("status = 'Success'").collect()
    keys = sorted(r.task_key for r in ok)
    assert keys == list(range(keys[0], keys[0] + len(keys)))
    ledger = store.read_ledger()
    assert ledger.filter(F.col("task_key").isin(*keys) & F.col("execution_stop_date").isNull()).count() == len(keys)
    ended = audit.end_tasks(spark, sf001, store=store)
    assert set(keys) <= {r.task_key for r in ended.collect()}
    assert store.read_ledger().filter(F.col("execution_stop_date").isNull() & (F.col("destination_table_name") == "FACT_TIME_ENTRY")
                                      & (F.col("destination_schema_name") == "CORE") & (F.col("destination_database_name") == "EDW")).count() == 0
    logged = audit.log_failures(spark, sf001, store=store)
    again = audit.log_failures(spark, sf001, store=store)
    assert logged.count() > 0 and again.count() == 0


def test_failure_model_learns_planted_signal(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from loadwright.operators.failure_model import predict_task_failure
    from loadwright.sources.tables import MESSAGE_LOG_SCHEMA

    # A made-up history: runs of the 'flaky' group never finish, the others succeed.
    rows = []
    for i in range(1, 401):
        r = run(i, f"t{i % 7}", T(2020, 1, 1) + dt.timedelta(hours=i), T(2020, 1, 1) + dt.timedelta(hours=i, minutes=5), True)
        r["task_group"] = "flaky" if i % 3 == 0 else "steady"
        if i % 3 == 0:
            r.update(execution_stop_date=None, successful_processing_ind=None)
        rows.append(tuple(r[f.name] for f in LEDGER_SCHEMA.fields))
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    scored = predict_task_failure(ledger, spark.createDataFrame([], MESSAGE_LOG_SCHEMA))
    held = scored.filter(~F.col("in_training"))
    auc = BinaryClassificationEvaluator().evaluate(held.select(F.col("failed").cast("double").alias("label"), F.col("failure_probability").alias("rawPrediction")))
    assert auc > 0.95
    assert held.filter(F.col("predicted_failure") == F.col("failed")).count() / held.count() > 0.95


def test_volume_anomalies_flag_planted_outlier(spark):
    rows = []
    for i in range(1, 41):
        r = run(i, "orders", T(2020, 1, 1) + dt.timedelta(days=i), T(2020, 1, 1) + dt.timedelta(days=i, hours=1), True)
        r["extract_row_count"] = 100 + (i % 5) if i != 20 else 5000
        r["source_type"] = "Table"
        rows.append(tuple(r[f.name] for f in LEDGER_SCHEMA.fields))
    flagged = [r.task_key for r in L.load_volume_anomalies(spark.createDataFrame(rows, LEDGER_SCHEMA)).filter("is_anomaly").collect()]
    assert flagged == [20]


def test_load_counts_report_written_versions(spark):
    dest = spark.createDataFrame([(7, 10), (7, 12), (22, 5)], "etl_task_key long, version long")
    runs = spark.createDataFrame([(7, "Table", 3), (22, "Table", 1), (99, "Table", 40)], "task_key long, source_type string, sys_change_version_start long")
    counts = L.key_counts(dest, version_col="version")
    got = {r.task_key: r.max_change_version for r in L.load_counts(runs, counts, 3).collect()}
    assert got == {7: 12, 22: 5, 99: 40}
