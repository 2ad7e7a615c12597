"""Loads that stop halfway and go on, and load statements that fail."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from loadwright.operators.sql_load import LoadStatementError, run_sql_load
from loadwright.plans import audit


def test_backfill_goes_on_from_the_last_batch_that_ended(spark, sf001, monkeypatch, tmp_path):
    monkeypatch.setattr(audit, "BACKFILL_BATCH", 2)
    step, path = dt.timedelta(hours=4), str(tmp_path / "loaded")
    whole = audit.backfill_in_windows(spark, sf001, step=step).orderBy("iteration").collect()
    assert len(whole) > 2
    store, ends = audit.open_store(spark, sf001), []
    append = store.append_ends

    def stop_at_the_second(rows):
        if ends:
            raise RuntimeError("stopped")
        ends.append(append(rows))

    monkeypatch.setattr(store, "append_ends", stop_at_the_second)
    with pytest.raises(RuntimeError):
        audit.backfill_in_windows(spark, sf001, step=step, store=store, destination_path=path)
    monkeypatch.setattr(store, "append_ends", append)
    rest = audit.backfill_in_windows(spark, sf001, step=step, store=store, destination_path=path).orderBy("iteration").collect()
    assert [r[1:] for r in rest] == [r[1:] for r in whole[2:]]
    done = store.read_ledger().where("successful_processing_ind").select(F.col("task_key").alias("etl_task_key"))
    assert spark.read.parquet(path).join(done, "etl_task_key").count() == sum(r.changes for r in whole)


def test_a_load_statement_lands_its_values_or_raises(spark, sf001):
    assert audit.run_sql_load(spark, sf001).first()[:2] == ("Success", None)
    spark.range(3).createOrReplaceTempView("three")
    assert run_sql_load(spark, "CREATE OR REPLACE TEMP VIEW landed AS SELECT id + 1 AS n FROM three WHERE id > 0").first().status == "Success"
    assert [r.n for r in spark.table("landed").collect()] == [2, 3]
    with pytest.raises(LoadStatementError) as missing:
        run_sql_load(spark, "INSERT INTO no_such_table SELECT * FROM three")
    assert (missing.value.condition, missing.value.sql_state) == ("TABLE_OR_VIEW_NOT_FOUND", "42P01") and "no_such_table" in missing.value.message
    with pytest.raises(LoadStatementError) as divided:
        run_sql_load(spark, "SELECT 1 / (id - :n) FROM three", {"n": 1})
    assert divided.value.condition == "DIVIDE_BY_ZERO" and divided.value.sql_state == "22012"
