"""Pages at the edges of what JSON readers accept, all made up for these tests."""

import json

from loadwright.operators import discovery as D
from loadwright.operators.lineage import parent_links
from loadwright.plans import discovery as plans


def pages(spark, bodies, folder="Users"):
    rows = [(f"exports/dev/{folder}/{i}.json", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_path string, body string")


def test_text_after_the_object_makes_a_page_bad(spark):
    good = '{"users": {"1": {"a": 1}}}'
    parsed = D.parse_pages(pages(spark, [good, good + "\n" + good, good + "," + good, good + " x", f" {good}\n"]))
    reasons = {r.source_file[-6]: r.reason for r in parsed.collect()}
    assert reasons == {"0": None, "1": "bad_json", "2": "bad_json", "3": "bad_json", "4": None}


def test_long_numbers_and_strings_stay_whole(spark):
    nines, text = "9" * 45, "é" * 17_000_000
    bodies = [f'{{"users": {{"1": {{"n": {nines}, "o": {{"x": [1, 2]}}, "z": null}}}}}}', json.dumps({"users": {"2": {"t": text}}}, ensure_ascii=False)]
    records = {r.record_id: r.fields for r in D.explode_records(D.parse_pages(pages(spark, bodies))).collect()}
    assert records["1"] == {"n": nines, "o": '{"x":[1,2]}', "z": None}
    assert records["2"] == {"t": text}


def test_fields_named_like_fixed_columns_clash_and_others_load(spark, tmp_path):
    rows = [("exports/dev/Users/a.json", '{"users": {"1": {"ID": 5}}}'), ("exports/dev/007/b.json", '{"007": {"1": {"x": 5}}}')]
    df = spark.createDataFrame(rows, "page_path string, body string").selectExpr("*", "timestamp_ntz'2020-01-01' landed_at", "1L byte_size")
    df.write.parquet(str(tmp_path / "api_pages.parquet"))
    got = {r.table_name: (r.status, r.record_count) for r in plans.land_api_pages(spark, str(tmp_path)).collect()}
    assert got == {"Users": ("name_clash", 1), "007": ("loaded", 1)}


def test_parent_keys_may_be_padded(spark):
    runs = [(1, None), (2, "\t1 "), (3, "0" * 30 + "2"), (4, "1x"), (5, "9" * 40)]
    links = parent_links(spark.createDataFrame(runs, "task_key long, parent_task_key string"))
    assert {r.task_key: r.parent for r in links.collect()} == {1: None, 2: 1, 3: 2, 4: None, 5: None}


def test_objects_and_arrays_of_a_page_too_large_for_one_variant(spark):
    """The text of one field is longer than the variant parser takes."""
    body = '{"users": {"1": {"long": "' + "x" * 21_000_000 + '", "o": {"a": 1}, "l": [1], "t": "[1]"}, "2": {"l": [2]}}}'
    found = D.nested_value_fields(D.parse_pages(pages(spark, [body]), keep_variants=True)).collect()
    assert sorted(tuple(r) for r in found) == [("Users", "l", 0, 2), ("Users", "o", 1, 0)]


def test_values_keep_their_text_whatever_else_is_on_the_page(spark):
    long = "y" * 21_000_000
    numbers = {"a": "12345678901234567890.5", "b": "1" + "0" * 60, "c": "1e400", "d": "0." + "1234567890" * 5, "e": "-" + "9" * 1500, "f": "1.2345678901234567891e2", "g": "10.5"}
    fields = "".join(f', "{k}": {v}' for k, v in numbers.items())
    body = '{"users": {"1": {"s": "a \\"1%s\\" \\\\"%s, "n": [{"x": %s}, "%s"], "t": "\\\\\\"%s"}}}' % ("0" * 60, fields, numbers["b"], long, long)
    record, = D.explode_records(D.parse_pages(pages(spark, [body]))).collect()
    want = {"s": f'a "1{"0" * 60}" \\', **numbers, "n": '[{"x":%s},"%s"]' % (numbers["b"], long), "t": f'\\"{long}'}
    assert {k: v for k, v in record.fields.items() if v != want[k]} == {} and record.fields.keys() == want.keys()


def test_faults_of_pages_with_outsize_values(spark):
    big, long = "7" * 50, "z" * 21_000_000
    faults = {
        f'{{"users": {{"1": {{"a": {big}, "a": 1}}}}}}': "duplicate_key",
        f'{{"users": {{"1": {{"a": {{"b": 1, "b": 2}}, "c": "{long}"}}}}}}': "duplicate_key",
        f'{{"users": {{"1": {{"a": 0{big}}}}}}}': "bad_json",
        f'{{"users": {{"1": {{{big}: 1}}}}}}': "bad_json",
        f'{{"users": {{"1": {{"a": {big}}}}}}} {{}}': "bad_json",
        '{"users": {}}],[1': "bad_json",
        '{"users": {}, "users": {}} x': "bad_json",
        f'{{"users": {{"1": {big}}}}}': "record_not_object",
        f'{{"users": {big}}}': "missing_member",
    }
    parsed = D.parse_pages(pages(spark, list(faults)))
    assert {int(r.source_file.split("/")[1][0]): r.reason for r in parsed.collect()} == dict(enumerate(faults.values()))
