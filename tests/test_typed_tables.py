"""Typed loads of exported records and references between entities, against a plain reading of the same pages."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from loadwright.plans import discovery as jobs
from tests import pages_reference as ref

BEFORE, AFTER = dt.datetime(2019, 6, 1), dt.datetime(2020, 6, 1)
TYPES = ["boolean", "bigint", "numeric", "date", "timestamp", "string"]


def exists(text, form):
    try:
        dt.datetime.strptime(text, form)
        return True
    except ValueError:
        return False


def fits(value):
    text = value if isinstance(value, str) else ""
    found = {"string"}
    if isinstance(value, bool):
        return found | {"boolean"}
    if isinstance(value, (int, float)) or re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?", text, re.ASCII):
        found.add("numeric")
    if isinstance(value, int) or re.fullmatch(r"-?(0|[1-9][0-9]*)", text, re.ASCII):
        found |= {"bigint"} if -(2**63) <= int(value) < 2**63 else set()
    if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII) and exists(text, "%Y-%m-%d"):
        found.add("date")
    if re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", text, re.ASCII) and exists(text, "%Y-%m-%dT%H:%M:%SZ"):
        found.add("timestamp")
    return found


def typed_load(pages):
    """``{(table, column): (type, loaded, rejected, null)}`` from rows of the table of pages."""
    columns, older, newest = defaultdict(set), {}, {}
    for page in pages:
        if not ref.entity(page["page_path"]):
            continue
        table, reason, records = ref.check(page["page_path"], page["body"])
        for key, record in (records or {}).items() if not reason else ():
            at = (page["landed_at"], page["page_path"])
            newest[table, key] = max(newest.get((table, key), (at, record)), (at, record), key=lambda v: v[0])
            for name, value in record.items():
                columns[table].add(name)
                if page["landed_at"] < dt.datetime(2020, 1, 1) and value is not None:
                    older[table, name] = older.get((table, name), set(TYPES)) & fits(value)
    out = {}
    for table, names in columns.items():
        names -= {"id"}
        folded = Counter(n.lower() for n in names | {"ID", "source_file"})
        if max(folded.values()) > 1:
            continue
        for name in names:
            kind = next(t for t in TYPES if t in older[table, name]) if (table, name) in older else "string"
            values = [r.get(name) for (t, _), (_, r) in newest.items() if t == table]
            loaded = sum(v is not None and kind in fits(v) for v in values)
            null = sum(v is None for v in values)
            out[table, name] = (kind, loaded, len(values) - loaded - null, null)
    return out


def references(pages):
    ids, values = defaultdict(set), defaultdict(set)
    for page in pages:
        if not ref.entity(page["page_path"]):
            continue
        table, reason, records = ref.check(page["page_path"], page["body"])
        for key, record in (records or {}).items() if not reason else ():
            ids[table].add(key)
            for name, value in record.items():
                for v in value if isinstance(value, list) else [value]:
                    if name != "id" and isinstance(v, (str, int)) and not isinstance(v, bool):
                        values[table, name].add(str(v))
    return {(t, c, other): (len(v), len(v & keys)) for (t, c), v in values.items() for other, keys in ids.items() if v & keys}


def made_up_pages():
    """Pages made up for the test: each type, misfits after the cutoff, references in arrays, and odd names."""
    old = {"1": {"id": "1", "flag": True, "n": 5, "price": "1.50", "day": "2020-02-29", "at": "2019-01-01T10:00:00Z", "code": "007", "none": None},
           "2": {"flag": False, "n": "-6", "price": 2, "day": "2019-01-31", "ID": "x"}, "3": {}}
    new = {"2": {"flag": "true", "n": 5.0, "price": "1.", "day": "2019-02-30", "at": "2019-01-01", "late": 3, "none": 1},
           "4": {"n": 12345678901234567890, "price": 1e3, "code": ["1", 2, [3], None, 2.0, True]}}
    links = {"1": {"items": [1, "2", "05", 3.0], "one": 4, "text": " 1", "deep": {"a": 1}, "large": 12345678901234567890}, "12345678901234567890": {"one": 1}}
    page = lambda table, n, records, at: {"page_path": f"exports/dev/{table}/{n}.json", "body": json.dumps({table.lower(): records}), "landed_at": at, "byte_size": 1}
    return [page("Items", 1, old, BEFORE), page("Items", 2, new, AFTER), page("links", 1, links, AFTER), page("links", 2, links, BEFORE),
            page("clash", 1, {"1": {"a": 1, "A": 2}}, BEFORE), page("empty", 1, {}, BEFORE)]


@pytest.fixture(scope="module", params=["made_up", "sf001", "odd"])
def root(request, spark, tmp_path_factory):
    if request.param != "made_up":
        return request.getfixturevalue(request.param)
    folder = str(tmp_path_factory.mktemp("pages"))
    schema = "page_path string, body string, landed_at timestamp_ntz, byte_size long"
    spark.createDataFrame(made_up_pages(), schema).coalesce(1).write.parquet(f"{folder}/api_pages.parquet")
    return folder


def test_references_between_entities(spark, root):
    found = jobs.find_table_references(spark, root).collect()
    want = references(pq.read_table(f"{root}/api_pages.parquet").to_pylist())
    assert {tuple(r)[:3]: tuple(r)[3:5] for r in found} == want and len(found) == len(want)
    assert all(r.match_share == r.matched_values / r.distinct_values for r in found)
