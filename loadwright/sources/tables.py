"""Typed readers for the warehouse tables the jobs use.

Every table lives as Parquet under a warehouse folder, as ``<root>/<name>.parquet``
or ``<root>/<name>/``. Readers apply the fixed schemas so that a table that has
not been written yet reads as zero rows with the right columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loadwright.session import exists

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("task_key", T.LongType()),
        T.StructField("parent_task_key", T.StringType()),
        T.StructField("task_name", T.StringType()),
        T.StructField("task_group", T.StringType()),
        T.StructField("execution_start_date", T.TimestampNTZType()),
        T.StructField("execution_stop_date", T.TimestampNTZType()),
        T.StructField("cdc_type", T.LongType()),
        T.StructField("cdc_min_date", T.TimestampNTZType()),
        T.StructField("cdc_max_date", T.TimestampNTZType()),
        T.StructField("sys_change_version_start", T.LongType()),
        T.StructField("sys_change_version_end", T.LongType()),
        T.StructField("primary_source_database_name", T.StringType()),
        T.StructField("primary_source_schema_name", T.StringType()),
        T.StructField("primary_source_table_name", T.StringType()),
        T.StructField("target_initial_row_count", T.LongType()),
        T.StructField("extract_row_count", T.LongType()),
        T.StructField("target_final_row_count", T.LongType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("destination_database_name", T.StringType()),
        T.StructField("destination_schema_name", T.StringType()),
        T.StructField("destination_table_name", T.StringType()),
        T.StructField("destination_object_view_name", T.StringType()),
        T.StructField("pipeline_run_id", T.StringType()),
        T.StructField("successful_processing_ind", T.BooleanType()),
    ]
)

# Columns a run's end record sets; all other ledger columns are fixed at start.
END_COLUMNS = [
    "execution_stop_date",
    "sys_change_version_end",
    "extract_row_count",
    "target_final_row_count",
    "successful_processing_ind",
]

MESSAGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("message_log_key", T.LongType()),
        T.StructField("pipeline_run_id", T.StringType()),
        T.StructField("task_key", T.LongType()),
        T.StructField("task_name", T.StringType()),
        T.StructField("message_type", T.StringType()),
        T.StructField("message_date", T.TimestampNTZType()),
        T.StructField("message_location", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

TIME_ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("time_entry_id", T.LongType()),
        T.StructField("workspace_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("story_id", T.LongType()),
        T.StructField("date_performed", T.DateType()),
        T.StructField("time_in_minutes", T.IntegerType()),
        T.StructField("billable", T.BooleanType()),
        T.StructField("rate_in_cents", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("created_task_key", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("created_by", T.StringType()),
        T.StructField("etl_task_key", T.LongType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("updated_by", T.StringType()),
        T.StructField("is_deleted", T.BooleanType()),
    ]
)

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("sys_change_version", T.LongType()),
        T.StructField("source_database_name", T.StringType()),
        T.StructField("source_schema_name", T.StringType()),
        T.StructField("source_table_name", T.StringType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("sys_change_operation", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_path", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("byte_size", T.LongType()),
    ]
)

LOAD_REQUEST_COLUMNS = [
    "audit_database_name",
    "destination_database_name",
    "destination_schema_name",
    "destination_table_name",
    "destination_object_view_name",
    "source_database_name",
    "source_schema_name",
    "source_table_name",
    "primary_join_keys",
    "pipeline_run_id",
    "parent_task_key",
    "task_name",
    "task_group",
    "cdc_type",
    "full_load_ind",
    "sql_container",
    "sql_directory",
    "sql_insert_file_name",
    "source_type",
    "blob_container",
]

LOAD_REQUEST_SCHEMA = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("requested_at", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in LOAD_REQUEST_COLUMNS]
)

SCHEMAS = {
    "etl_task": LEDGER_SCHEMA,
    "etl_message_log": MESSAGE_LOG_SCHEMA,
    "time_entries": TIME_ENTRY_SCHEMA,
    "source_changes": CHANGE_SCHEMA,
    "api_pages": PAGE_SCHEMA,
    "load_requests": LOAD_REQUEST_SCHEMA,
}


def table_path(spark: SparkSession, root: str, name: str) -> str | None:
    """The stored location of table ``name`` under ``root``, or None when absent."""
    root = root.rstrip("/")
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        if exists(spark, candidate):
            return candidate
    return None


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root``.

    With a schema, columns are selected and cast to it and an absent table reads
    as zero rows. Without one, the table must exist.
    """
    schema = schema if schema is not None else SCHEMAS.get(name)
    path = table_path(spark, root, name)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"table {name!r} not found under {root!r}")
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    if schema is None:
        return df
    return conform(df, schema)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types; missing columns become null."""
    from pyspark.sql import functions as F

    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_task_ledger_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored task ledger, one row per run, with its fixed 24-column schema."""
    return read_table(spark, root, "etl_task", LEDGER_SCHEMA)


def read_message_log_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored failure message log with its fixed 8-column schema."""
    return read_table(spark, root, "etl_message_log", MESSAGE_LOG_SCHEMA)
