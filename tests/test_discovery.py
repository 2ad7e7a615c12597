"""Discovery jobs against a plain-Python reading of the same pages, plus hand-built pages."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadwright.operators import discovery as D
from loadwright.plans import discovery as jobs
from tests import pages_reference as ref


def table_pages(root):
    t = pq.read_table(f"{root}/api_pages.parquet").to_pylist()
    return [(r["page_path"], r["body"]) for r in t]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_validation_reasons(spark, root):
    pages = table_pages(root)
    expected = sorted((p, ref.entity(p), ref.check(p, b)[1]) for p, b in pages if ref.entity(p) and ref.check(p, b)[1])
    got = sorted(tuple(r) for r in jobs.validate_api_pages(spark, root).collect())
    assert got == expected


def test_records_keep_exact_text(spark, root):
    expected = sorted((t, f, i, tuple(sorted(r.items()))) for t, f, i, r in ref.records(table_pages(root)))
    got = sorted((r.table_name, r.source_file, r.record_id, tuple(sorted(r.fields.items()))) for r in jobs.explode_records(spark, root).collect())
    assert got == expected


def test_catalog(spark, root):
    expected = sorted(ref.catalog(table_pages(root)))
    got = sorted(tuple(r) for r in jobs.column_catalog(spark, root).collect())
    assert got == expected


def test_fill_profile(spark, root):
    recs = ref.records(table_pages(root))
    totals, has, non_null = {}, {}, {}
    for t, _, _, r in recs:
        totals[t] = totals.get(t, 0) + 1
        for k, v in r.items():
            if k == "id":
                continue
            has[(t, k)] = has.get((t, k), 0) + 1
            non_null[(t, k)] = non_null.get((t, k), 0) + (v is not None)
    expected = sorted((t, k, totals[t], n, non_null[(t, k)]) for (t, k), n in has.items())
    got = sorted((r.table_name, r.column_name, r.records_total, r.records_with_field, r.records_non_null) for r in jobs.field_fill_profile(spark, root).collect())
    assert got == expected


def test_latest_versions_and_distinct(spark, root):
    rows = pq.read_table(f"{root}/api_pages.parquet").to_pylist()
    best = {}
    for r in rows:
        if ref.entity(r["page_path"]) is None:
            continue
        name, reason, member = ref.check(r["page_path"], r["body"])
        if reason:
            continue
        for rid in member:
            key = (name, rid)
            cand = (r["landed_at"], r["page_path"])
            seen = best.get(key)
            best[key] = (max(seen[0], cand), seen[1] + 1) if seen else (cand, 1)
    got = {(r.table_name, r.record_id): (r.source_file, r.versions_seen) for r in jobs.latest_record_versions(spark, root).collect()}
    assert got == {k: (v[0][1][len(ref.PREFIX):], v[1]) for k, v in best.items()}
    approx = {r.table_name: r.approx_records for r in jobs.approx_distinct_records_per_entity(spark, root).collect()}
    exact = {}
    for name, rid in best:
        exact[name] = exact.get(name, 0) + 1
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.05 * n


def test_landing_tables_round_trip(spark, root):
    out = jobs.write_landing_tables(spark, root)
    counts = {(r.layer, r.table_name): (r.column_count, r.row_count) for r in out.collect()}
    cat = ref.catalog(table_pages(root))
    widths = {}
    for t, _, c in cat:
        widths.setdefault(t, []).append(c)
    clashing = {t for t, cols in widths.items() if len({c.lower() for c in cols}) < len(cols)}
    recs = ref.records(table_pages(root))
    for t, cols in widths.items():
        if t in clashing:
            assert ("stage", t) not in counts
            continue
        assert counts[("target", t)] == (len(cols), 0)
        assert counts[("stage", t)] == (len(cols), sum(1 for r in recs if r[0] == t))
    summary = {r.table_name: r for r in jobs.land_api_pages(spark, root).collect()}
    assert {t for t, r in summary.items() if r.status == "name_clash"} == clashing


# Pages made up for the test, in the export layout; ids and values are invented.
SMALL_PAGES = [
    ("exports/dev/invoices/p1.json", '{"count":2,"invoices":{"11":{"id":"11","Total":10.5,"current":true},"12":{"id":"12","due_date":null,"tags":["a","b"]}}}'),
    ("exports/dev/invoices/2020/01/p2.json", '{"invoices":{"13":{"id":"13","is_current":false,"owner":{"k":1},"big":123456789012345678901234567890}}}'),
    ("exports/dev/Users/p1.json", '{"users":{"7":{"id":"7","email":"u7@example.com"}}}'),
    ("exports/dev/empty/p1.json", '{"empty":{}}'),
    ("exports/dev/stray.json", '{"stray":{}}'),
    ("exports/dev/bad/truncated.json", '{"bad":{"1":{"id":"1"'),
    ("exports/dev/bad/missing.json", '{"other":{}}'),
    ("exports/dev/bad/number.json", '{"bad":{"1":42}}'),
    ("exports/dev/bad/dup.json", '{"bad":{"1":{"id":"1","x":1,"x":2}}}'),
    ("exports/dev/bad/empty_body.json", ""),
    ("exports/dev/bad/array.json", "[1,2]"),
]


def small(spark):
    return spark.createDataFrame(SMALL_PAGES, "page_path string, body string")


def test_small_catalog_and_flatten(spark):
    parsed = D.parse_pages(small(spark))
    recs = D.explode_records(parsed)
    cat = D.column_catalog(D.list_entities(parsed), D.discover_columns(recs))
    by_table = {}
    for r in cat.orderBy("table_name", "ordinal").collect():
        by_table.setdefault(r.table_name, []).append(r.column_name)
    assert by_table["invoices"] == ["ID", "source_file", "big", "current", "due_date", "is_current", "owner", "tags", "Total"]
    assert by_table["Users"] == ["ID", "source_file", "email"]
    assert by_table["empty"] == ["ID", "source_file"]
    assert by_table["bad"] == ["ID", "source_file"]
    assert "stray" not in by_table
    flat = {r.ID: r for r in D.flatten_records(recs.filter(F.col("table_name") == "invoices"), by_table["invoices"]).collect()}
    assert flat["12"].tags == '["a","b"]' and flat["12"].due_date is None and flat["12"].Total is None
    assert flat["11"].Total == "10.5" and flat["11"].current == "true"
    assert flat["13"].owner == '{"k":1}' and flat["13"].big == "123456789012345678901234567890"
    assert flat["13"].source_file == "invoices/2020/01/p2.json"
    reasons = {r.page_path.split("/")[-1]: r.reason for r in D.invalid_pages(parsed).collect()}
    assert reasons == {"truncated.json": "bad_json", "missing.json": "missing_member", "number.json": "record_not_object",
                       "dup.json": "duplicate_key", "empty_body.json": "bad_json", "array.json": "bad_json"}


def test_small_definitions_quote_and_order(spark):
    pages = SMALL_PAGES + [("exports/dev/odd`name/p.json", '{"odd`name":{"1":{"id":"1","a`b":"x"}}}')]
    parsed = D.parse_pages(spark.createDataFrame(pages, "page_path string, body string"))
    cat = D.column_catalog(D.list_entities(parsed), D.discover_columns(D.explode_records(parsed)))
    defs = {(r.layer, r.table_name): r.ddl for r in D.table_definitions(cat).collect()}
    assert defs[("target", "Users")] == "create or replace table discovery_raw.landing.`Users` (`ID` varchar(5000), `source_file` varchar(5000), `email` varchar(5000))"
    assert defs[("stage", "Users")].startswith("create or replace table discovery_raw.stage.`stg_Users` (")
    assert defs[("target", "odd`name")].endswith("`a``b` varchar(5000))")
    assert "create or replace table discovery_raw.landing.`odd``name`" in defs[("target", "odd`name")]


def test_case_clash_blocks_landing(spark):
    pages = [("exports/dev/people/p.json", '{"people":{"1":{"id":"1","Name":"a","name":"b","Id":"x"}}}')]
    parsed = D.parse_pages(spark.createDataFrame(pages, "page_path string, body string"))
    cat = D.column_catalog(D.list_entities(parsed), D.discover_columns(D.explode_records(parsed)))
    clashes = {(r.folded_name, tuple(r.names)) for r in D.case_clashes(cat).collect()}
    assert clashes == {("name", ("Name", "name")), ("id", ("ID", "Id"))}
    assert D.table_definitions(cat).count() == 0


def test_catalog_ignores_page_order(spark):
    a = D.parse_pages(small(spark))
    b = D.parse_pages(small(spark).orderBy(F.col("page_path").desc()).repartition(3))
    ca = D.column_catalog(D.list_entities(a), D.discover_columns(D.explode_records(a)))
    cb = D.column_catalog(D.list_entities(b), D.discover_columns(D.explode_records(b)))
    assert sorted(ca.collect()) == sorted(cb.collect())


def test_nested_fields_and_drift(spark, root):
    import json

    rows = pq.read_table(f"{root}/api_pages.parquet").to_pylist()
    kinds, drift = {}, {}
    for r in rows:
        if ref.entity(r["page_path"]) is None:
            continue
        name, reason, member = ref.check(r["page_path"], r["body"])
        if reason:
            continue
        raw = json.loads(r["body"])[name.lower()]
        seen = set()
        for rec in raw.values():
            for k, v in rec.items():
                if isinstance(v, (dict, list)):
                    o, a = kinds.get((name, k), (0, 0))
                    kinds[(name, k)] = (o + isinstance(v, dict), a + isinstance(v, list))
                if k != "id":
                    seen.add(k)
        for k in seen:
            lo, hi, n = drift.get((name, k), (r["landed_at"].date(), r["landed_at"].date(), 0))
            drift[(name, k)] = (min(lo, r["landed_at"].date()), max(hi, r["landed_at"].date()), n + 1)
    got = {(r.table_name, r.column_name): (r.object_values, r.array_values) for r in jobs.nested_value_fields(spark, root).collect()}
    assert got == kinds
    got = {(r.table_name, r.column_name): (r.first_seen_date, r.last_seen_date, r.pages_with_field) for r in jobs.schema_drift_by_day(spark, root).collect()}
    assert got == drift
