import pytest

from loadwright.plans import audit
from loadwright.plans.ledger import destination_table


def test_a_failed_append_is_logged_and_moves_no_mark(spark, sf001, tmp_path):
    store = audit.open_store(spark, sf001, str(tmp_path / "ledger"))
    before = store.read_ledger().where("successful_processing_ind").count()
    logged = store.read_messages().count()
    (tmp_path / "file").write_text("a file where the destination's folder should be")
    with pytest.raises(Exception, match="file"):
        audit.audited_incremental_load(spark, sf001, store=store, destination_path=str(tmp_path / "file" / "rows"))
    assert store.read_ledger().where("successful_processing_ind").count() == before
    new = store.read_messages().orderBy("message_log_key").collect()[logged:]
    assert new and all(m.message_type == "FAILURE" and m.message.startswith("append failed") for m in new)


def test_a_second_load_counts_the_rows_of_the_first(spark, sf001, tmp_path):
    store, path = audit.open_store(spark, sf001, str(tmp_path / "ledger")), str(tmp_path / "rows")
    for _ in range(2):
        counts = audit.audited_incremental_load(spark, sf001, store=store, destination_path=path).agg({"target_final_row_count": "max"}).first()[0]
        assert counts == destination_table(spark, sf001, "time_entries").count() + spark.read.parquet(path).count()


def test_loaded_rows_are_written_by_several_tasks(spark, sf001, tmp_path):
    path = str(tmp_path / "rows")
    audit.audited_incremental_load(spark, sf001, destination_path=path).collect()
    assert len(spark.read.parquet(path).inputFiles()) > 1
