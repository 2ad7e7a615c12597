"""Jobs over the registry of configured sources: the nightly load of all of them, and how far behind they are."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.time import ts
from loadwright.operators import ledger as L
from loadwright.plans.audit import LOAD_USER, change_rows_as_time_entries, failure_messages, open_store, with_payload_fields
from loadwright.plans.ledger import DESTINATIONS, NOW, destination_table
from loadwright.session import exists, fresh_run_dir
from loadwright.sources.tables import read_table

# The registry's mark for sources that are read by change version, not by time.
BY_VERSION = "2"
END_SHAPE = """task_key bigint, execution_stop_date timestamp_ntz, sys_change_version_end bigint, extract_row_count bigint,
    target_final_row_count bigint, successful_processing_ind boolean"""
RESULT_SHAPE = """source_id bigint, destination_database_name string, destination_schema_name string, destination_table_name string,
    task_key bigint, target_initial_row_count bigint, extract_row_count bigint, target_final_row_count bigint"""


def destination_name(row: Row) -> str:
    """One text for a destination's three names; dots within a name are written as %2E."""
    return ".".join(row[c].replace("%", "%25").replace(".", "%2E") for c in L.DESTINATION)


def destination_folder(base: str, name: str) -> str:
    """Where a destination's rows lie: one folder for each run that loaded it."""
    return f"{base}/destination={quote(name, safe='.')}"


def landed_changes(changes: DataFrame, now: dt.datetime) -> DataFrame:
    """Changes as rows of a destination that has no columns of its own."""
    return changes.withColumns({"updated_at": ts(now), "updated_by": F.lit(LOAD_USER)})
