"""Loads that start at the same time, and the contexts that they hand on."""

import json
from loadwright.plans import audit
from loadwright.plans.ledger import requests


def test_loads_started_together_share_no_key_and_lose_no_run(spark, sf001):
    store = audit.open_store(spark, sf001)
    before, top = store.read_ledger().count(), store.read_ledger().agg({"task_key": "max"}).first()[0]
    alone = {r.request_id: r for r in audit.start_tasks(spark, sf001).collect()}
    for turn in (1, 2):
        got = audit.start_concurrent_loads(spark, sf001, store=store).collect()
        assert {r.request_id: r.status for r in got} == {i: r.status for i, r in alone.items()}
        started = [r for r in got if r.status == "Success"]
        keys = {r.task_key for r in started}
        assert len(keys) == len(started) and min(keys) > top and all(r.task_key is None for r in got if r.status == "Failure")
        asked = {r.request_id: (r.requested_at, r.request_id) for r in requests(spark, sf001).collect()}
        for group in {r.task_group for r in started}:
            order = sorted((r for r in started if r.task_group == group), key=lambda r: asked[r.request_id])
            assert order == sorted(order, key=lambda r: r.task_key)
        runs = {r.task_key: r for r in store.read_ledger().collect() if r.task_key > top}
        assert store.read_ledger().count() == before + turn * len(started) == before + len(runs)
        for r in started:
            assert (runs[r.task_key].cdc_min_date, runs[r.task_key].task_group) == (alone[r.request_id].cdc_min_date, r.task_group)


def test_contexts_as_json_keep_every_member(spark, odd):
    store = audit.open_store(spark, odd)
    rows = {r.request_id: r.asDict() for r in audit.load_request_contexts(spark, odd, store=store).collect()}
    told = {r.request_id: json.loads(r.context) for r in spark.read.option("recursiveFileLookup", "true").parquet(f"{store.path}/contexts").collect()}
    assert told.keys() == rows.keys() and all(list(t) == audit.CONTEXT_COLUMNS and len(t) == 24 for t in told.values())
    assert all(t[c] == rows[i][c] for i, t in told.items() for c in ("task_name", "primary_join_keys", "blob_container", "task_key"))
