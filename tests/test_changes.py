"""Change-feed jobs on small feeds made up for these tests."""

import datetime as dt
import json
import random
from loadwright.operators import destination as dst
from loadwright.operators import discovery as D
from loadwright.plans import changes as jobs

FEED = """source_database_name string, source_schema_name string, source_table_name string, record_id long, sys_change_version long,
    sys_change_operation string, changed_at timestamp_ntz, captured_at timestamp_ntz, payload string"""
START = dt.datetime(2020, 1, 1)
day = lambda n: START + dt.timedelta(days=n)


def feed(spark, rows):
    return spark.createDataFrame([("D", "s", table, record, version, op, day(at), day(captured), f"{version}") for table, record, version, op, at, captured in rows], FEED)


def test_reconciling_with_tied_rows(spark):
    rows = [  # entry, load key, deleted, a, b
        (1, 5, False, 1, "x"), (1, 5, False, 2, None), (1, 4, False, 9, "old"),
        (2, 5, False, 1, "x"), (2, 5, True, 3, "x"), (3, None, False, 1, "x"), (3, 1, True, 1, "x"), (4, 1, False, 1, "x"), (6, 1, False, 1, None),
    ]
    stored = spark.createDataFrame([(*r, START) for r in rows], "time_entry_id long, etl_task_key long, is_deleted boolean, a int, b string, updated_at timestamp_ntz")
    source = spark.createDataFrame([(1, 1, "U", 2, "x"), (2, 2, "U", 3, "x"), (3, 3, "U", 1, "x"), (4, 4, "D", None, None), (5, 5, "D", None, None), (6, 6, "I", None, None)],
                                   "time_entry_id long, sys_change_version long, sys_change_operation string, a int, b string")
    got = {r.time_entry_id: (r.problem, r.differing_fields) for r in dst.reconcile_records(source, stored, ["a", "b"]).collect()}
    assert got == {2: ("different", ["a"]), 3: ("missing", []), 4: ("undeleted", []), 6: ("different", ["a"])}


def test_each_type_rule(spark):
    columns = {
        "boolean": [[True, False, None]], "bigint": [[5, "-12", "0"], ["9223372036854775807"]],
        "numeric": [[5, 1.5], ["1.50", 7], [10**30], ["9223372036854775808"], [1e300]],
        "date": [["2020-02-29"]], "timestamp": [["2020-02-29T23:59:59Z"]],
        "string": [["007"], ["true"], [True, 1], ["2021-02-29"], ["2020-01-01T24:00:00Z"], ["2020-01-01", "2020-01-01T00:00:00Z"], [" 1"], ["1."], ["+1"], [""], [None], [[1]], [{"a": 1}], ["٣"], ["1\n"], ["-"]],
    }
    want = {f"{kind}{i}": (kind, values) for kind, lists in columns.items() for i, values in enumerate(lists)}
    records = {str(n): {c: v[n] for c, (_, v) in want.items() if n < len(v)} for n in range(3)}
    records["9"] = {"id": 1, "long": "y" * 5001, "fraction": 0}
    body = json.dumps({"t": records}).replace('"fraction": 0', '"fraction": 5.0, "big": ' + "1" * 50 + ', "exponent": 1e2')
    parsed = D.parse_pages(spark.createDataFrame([("exports/dev/t/a.json", body)], "page_path string, body string"), keep_variants=True)
    got = {r.column_name: r for r in D.suggest_column_types(D.record_fields(parsed)).collect()}
    assert {c: got.pop(c).suggested_type for c in want} == {c: kind for c, (kind, _) in want.items()}
    assert {c: (r.suggested_type, r.values_non_null, r.too_long) for c, r in got.items()} == {
        "long": ("string", 1, 1), "fraction": ("numeric", 1, 0), "big": ("numeric", 1, 0), "exponent": ("numeric", 1, 0)}
