"""Streaming jobs: results equal the batch answer across micro-batches and restarts."""

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from loadwright.operators import discovery as D
from loadwright.session import fresh_run_dir, local_path
from loadwright.sources.tables import CHANGE_SCHEMA, MESSAGE_LOG_SCHEMA, PAGE_SCHEMA
from loadwright.streaming import jobs

T = dt.datetime


def write_file(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


# Pages made up for the test.
PAGES = [
    ("exports/dev/a/1.json", '{"a":{"1":{"id":"1","x":1}}}', T(2020, 1, 1), 10),
    ("exports/dev/a/2.json", '{"a":{"2":{"id":"2","x":2,"y":null}}}', T(2020, 1, 3), 10),
    ("exports/dev/a/3.json", '{"a":{"3":{"id":"3","y":1', T(2020, 1, 2), 10),
    ("exports/dev/b/1.json", '{"b":{"9":{"z":"q"}}}', T(2020, 1, 5), 10),
]


def test_discover_columns_survives_restart(spark):
    src = fresh_run_dir(spark, "t-pages")
    work = fresh_run_dir(spark, "t-discover")
    write_file(spark, PAGES[:2], PAGE_SCHEMA, src)
    first = {(r.table_name, r.column_name): r.first_landed_at for r in jobs.stream_discover_columns(spark, src, work).collect()}
    assert first == {("a", "x"): T(2020, 1, 1), ("a", "y"): T(2020, 1, 3)}
    write_file(spark, PAGES[2:], PAGE_SCHEMA, src)
    final = {(r.table_name, r.column_name): r.first_landed_at for r in jobs.stream_discover_columns(spark, src, work).collect()}
    batch = D.explode_records(D.parse_pages(spark.createDataFrame(PAGES, PAGE_SCHEMA)), extra=("landed_at",))
    expected = {
        (r.table_name, r.column_name): r.first
        for r in batch.select("table_name", "landed_at", F.explode(F.map_keys("fields")).alias("column_name"))
        .filter("column_name <> 'id'").groupBy("table_name", "column_name").agg(F.min("landed_at").alias("first")).collect()
    }
    assert final == expected
    quarantined = spark.read.parquet(f"{work}/quarantine").select("page_path").collect()
    assert [r.page_path for r in quarantined] == ["exports/dev/a/3.json"]
    # One pass over the pages does it all.
    assert len(os.listdir(f"{local_path(work)}/checkpoints")) == 1


def change(version, record, when, captured, op="U"):
    return (version, "db", "dbo", "t", record, op, when, captured, None if op == "D" else '{"v": %d}' % version)


def test_failure_counts_count_late_rows_once(spark):
    src = fresh_run_dir(spark, "t-msgs")
    work = fresh_run_dir(spark, "t-counts")

    def msg(key, task, when):
        return (key, "run", 1, task, "FAILURE", when, "loader", "boom")

    write_file(spark, [msg(1, "a", T(2020, 1, 1, 10, 5)), msg(2, "a", T(2020, 1, 1, 10, 50)), msg(3, None, T(2020, 1, 1, 11))], MESSAGE_LOG_SCHEMA, src)
    jobs.stream_failure_counts(spark, src, work)
    write_file(spark, [msg(4, "a", T(2020, 1, 1, 10, 59)), msg(5, "b", T(2020, 1, 2))], MESSAGE_LOG_SCHEMA, src)
    got = {(r.task_name, r.window_start): (r.window_end, r.messages) for r in jobs.stream_failure_counts(spark, src, work).collect()}
    assert got == {
        ("a", T(2020, 1, 1, 10)): (T(2020, 1, 1, 11), 3),
        (None, T(2020, 1, 1, 11)): (T(2020, 1, 1, 12), 1),
        ("b", T(2020, 1, 2)): (T(2020, 1, 2, 1), 1),
    }


def test_workspace_minutes_follow_their_entries(spark):
    """Entries change, move, are deleted, come late and come again, over several batches and a restart; payloads are made up for the test."""
    src, work, rng = fresh_run_dir(spark, "t-entries"), fresh_run_dir(spark, "t-minutes"), random.Random(5)
    payloads = [None, "[1]", "no json", '{"workspace_id": "1", "time_in_minutes": 5}', '{"workspace_id": 1, "time_in_minutes": 2.5, "billable": "true"}']
    payloads += [json.dumps({"workspace_id": w, "time_in_minutes": m, "billable": b}) for w in (1, 2, None) for m in (-7, 30, None) for b in (True, False, None)]
    rows = [(v, "OPSHUB", rng.choice(["dbo", "dbo", "dbo", "DBO"]), "time_entries", rng.randrange(25), rng.choice("IUUD"), T(2020, 1, 1), T(2020, 1, 1), rng.choice(payloads)) for v in range(200)]
    rng.shuffle(rows)
    rows += rows[:40]
    for half in (rows[:120], rows[120:]):
        write_file(spark, half[:60], CHANGE_SCHEMA, src)
        write_file(spark, half[60:], CHANGE_SCHEMA, src)
        got = jobs.stream_workspace_minutes(spark, src, work).collect()
    want = {}
    for _, row in sorted({r[4]: r for r in sorted(rows) if r[2] == "dbo"}.items()):
        try:
            p = json.loads(row[-1])
        except (TypeError, ValueError):
            p = None
        p = p if isinstance(p, dict) else {}
        if row[5] != "D":
            whole = lambda name: p.get(name) if isinstance(p.get(name), int) else None
            total = want.setdefault(whole("workspace_id"), [0, 0, 0])
            minutes = whole("time_in_minutes") or 0
            total[:] = total[0] + 1, total[1] + minutes, total[2] + minutes * (p.get("billable") is True)
    assert {r.workspace_id: list(r)[1:] for r in got} == want and len(got) == len(want)


def test_workspace_minutes_store_each_touched_entry_once_per_batch(spark):
    """The second batch touches one entry, several times; payloads are made up for the test."""
    src, work = fresh_run_dir(spark, "t-entries"), fresh_run_dir(spark, "t-minutes")
    row = lambda version, entry, minutes: (version, "OPSHUB", "dbo", "time_entries", entry, "U", T(2020, 1, 1), T(2020, 1, 1), '{"workspace_id": 1, "time_in_minutes": %d}' % minutes)
    for rows in ([row(v, v, 10) for v in range(50)], [row(100 + v, 7, v) for v in range(1, 4)]):
        write_file(spark, rows, CHANGE_SCHEMA, src)
        got = jobs.stream_workspace_minutes(spark, src, work).collect()
    assert [tuple(r) for r in got] == [(1, 50, 493, 0)]
    stored = spark.read.parquet(f"{work}/versions").groupBy("batch_id").count().orderBy("batch_id").collect()
    assert [r["count"] for r in stored] == [50, 1]
