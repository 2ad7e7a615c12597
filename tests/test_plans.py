"""Plan checks: built-in expressions only, a broadcast calendar join, filters pushed to the scan."""

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.operators import calendar as cal
from loadwright.plans import audit, calendar, discovery, ledger
from loadwright.session import fresh_run_dir, local_path
from loadwright.sources.pages import scan_json_pages


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("job", [
    calendar.build_date_dimension_compat, calendar.attach_date_dimension, calendar.work_on_holidays,
    discovery.explode_records, discovery.column_catalog, discovery.field_fill_profile, discovery.nested_value_fields,
    ledger.failure_report, ledger.missed_late_changes, ledger.current_state_snapshot, ledger.latest_time_entries,
    ledger.orphan_destination_rows, ledger.extract_increment, ledger.run_duration_percentiles, ledger.load_counts,
])
def test_no_python_in_plan(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_calendar_is_broadcast_to_facts(spark, sf001):
    assert "BroadcastHashJoin" in plan(calendar.attach_date_dimension(spark, sf001))


def test_increment_filter_reaches_scan(spark, sf001):
    text = plan(ledger.extract_increment(spark, sf001))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "source_changes" in line][0]
    assert "changed_at" in scan.split("PushedFilters:")[1]
    assert "BroadcastHashJoin" in text


def test_report_reads_only_needed_columns(spark, sf001):
    text = plan(calendar.minutes_by_calendar_period(spark, sf001))
    assert "ReadSchema: struct<date_performed:date,time_in_minutes:int>" in text
    assert "Join" not in text


def test_each_page_parsed_once(spark, sf001):
    assert plan(discovery.explode_records(spark, sf001)).count("parseJson") == 1


def test_referring_values_are_not_broadcast(spark, sf001):
    """There are as many values and ids as the export has; no machine need hold one side whole."""
    text = plan(discovery.find_table_references(spark, sf001))
    assert "SortMergeJoin [value#" in text and "BroadcastHashJoin [value#" not in text


def test_scan_json_pages_from_files(spark):
    root = fresh_run_dir(spark, "t-export")
    base = local_path(root)
    # Files made up for the test, in the export layout.
    files = {
        "invoices/p1.json": '{"invoices":{"1":{"id":"1","a":1}}}',
        "invoices/2020/02/p2.json": '{"invoices":{"2":{"id":"2","b":2}}}',
        "stray.json": '{"stray":{}}',
        "invoices/_SUCCESS": "",
    }
    for rel, body in files.items():
        path = os.path.join(base, "exports", "dev", rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(body)
    pages = scan_json_pages(spark, os.path.join(root, "exports"))
    got = sorted(r.page_path for r in pages.collect())
    assert got == ["dev/invoices/2020/02/p2.json", "dev/invoices/_SUCCESS", "dev/invoices/p1.json", "dev/stray.json"]
    from loadwright.operators import discovery as D

    parsed = D.parse_pages(pages, prefix="dev/")
    assert sorted(r.record_id for r in D.explode_records(parsed).collect()) == ["1", "2"]


@settings(max_examples=12, deadline=None)
@given(start=st.dates(dt.date(1990, 1, 1), dt.date(2030, 1, 1)), days=st.integers(-5, 400))
def test_calendar_keys_unique_and_gap_free(spark, start, days):
    end = start + dt.timedelta(days=days)
    ranges = spark.createDataFrame([(1, start, end)], "range_id long, start_date date, end_date date")
    dim = cal.build_date_dimension(ranges).collect()
    known = sorted(r.date for r in dim if r.date_key != -1)
    assert len(dim) == max(days, 0) + 1
    assert known == [start + dt.timedelta(d) for d in range(max(days, 0))]
    assert len({r.date_key for r in dim}) == len(dim)


def test_compat_counts_from_range_start(spark):
    ranges = spark.createDataFrame([(1, dt.date(2019, 11, 20), dt.date(2019, 12, 1))], "range_id long, start_date date, end_date date")
    row = [r for r in cal.build_date_dimension(ranges, compat=True).collect() if r.date == dt.date(2019, 11, 28)][0]
    true_row = [r for r in cal.build_date_dimension(ranges).collect() if r.date == dt.date(2019, 11, 28)][0]
    assert (row.day_of_week_in_month, true_row.day_of_week_in_month) == (2, 4)
    assert true_row.holiday_usa == "Thanksgiving Day" and row.holiday_usa is None


def test_backfill_loads_the_changes_of_each_window(spark, sf001, tmp_path):
    store, path = audit.open_store(spark, sf001), str(tmp_path / "loaded")
    windows = audit.backfill_in_windows(spark, sf001, now=dt.datetime(2021, 1, 1), step=dt.timedelta(days=3650), store=store, destination_path=path).collect()
    landed = {r.etl_task_key: r["count"] for r in spark.read.parquet(path).groupBy("etl_task_key").count().collect()}
    runs = {r.task_key: r for r in store.read_ledger().filter("task_name like 'backfill %'").collect()}
    assert sum(w.changes for w in windows) > 0
    assert sorted(landed.values()) == sorted(w.changes for w in windows if w.changes)
    assert all(runs[k].extract_row_count == n == runs[k].target_final_row_count - runs[k].target_initial_row_count for k, n in landed.items())


def test_consecutive_windows_read_each_change_once(spark, sf001):
    store = audit.open_store(spark, sf001)
    first = audit.backfill_in_windows(spark, sf001, now=dt.datetime(2021, 1, 1), store=store).collect()
    again = audit.backfill_in_windows(spark, sf001, now=dt.datetime(2021, 1, 1), store=store).collect()
    assert again == []
    for a, b in zip(first, first[1:]):
        assert a.cdc_max_date == b.cdc_min_date
