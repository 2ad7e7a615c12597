"""Streaming jobs over page, change and message files."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loadwright.functions.time import ts

from loadwright.operators import discovery as D
from loadwright.operators.keys import max_key
from loadwright.sources.ledger_store import LedgerStore
from loadwright.sources.tables import CHANGE_SCHEMA, MESSAGE_LOG_SCHEMA, PAGE_SCHEMA
from loadwright.sources.versions import StoredTables

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _source(spark: SparkSession, schema, path: str, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)


def run_until_caught_up(writer) -> None:
    """Start a stream with an available-now trigger and wait for it to drain its input."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _overwrite_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own partition, replacing it on replay."""
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def _read_partitions(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """The rows that batches have written at ``path``; none is no error."""
    return spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(path)


def stream_discover_columns(spark: SparkSession, pages_dir: str, work_dir: str, max_files: int = 1) -> DataFrame:
    """Keep the column catalog current as pages arrive; returns the catalog after catching up.

    Each page is parsed once. A batch quarantines its invalid pages and brings the earliest landing time of every
    (entity, field) into the stored catalog. Doing that again changes nothing, so a batch that is replayed after a stop
    neither loses nor double-counts pages.
    """
    tables = StoredTables(spark, f"{work_dir}/catalog")

    def take(batch: DataFrame, batch_id: int) -> None:
        bad = F.col("reason").isNotNull()
        pages = D.parse_pages(batch).select("page_path", "table_name", "reason", "landed_at", F.when(bad, F.col("body")).alias("body"), D.field_names().alias("fields")).persist()
        try:
            _overwrite_partition(D.invalid_pages(pages, ("page_path", "table_name", "reason", "landed_at", "body")), f"{work_dir}/quarantine", batch_id)
            seen = pages.select("table_name", F.explode("fields").alias("column_name"), F.col("landed_at").alias("first_landed_at"))
            seen = seen.where(F.col("column_name") != F.lit(D.RECORD_ID_FIELD))
            if tables.current() is not None:
                seen = seen.unionByName(spark.read.parquet(tables.current()))
            tables.replace(seen.groupBy("table_name", "column_name").agg(F.min("first_landed_at").alias("first_landed_at")).write.parquet)
        finally:
            pages.unpersist()

    pages = _source(spark, PAGE_SCHEMA, pages_dir, max_files)
    run_until_caught_up(pages.writeStream.foreachBatch(take).option("checkpointLocation", f"{work_dir}/checkpoints/pages"))
    catalog = spark.read.parquet(tables.current()) if tables.current() else spark.createDataFrame([], "table_name string, column_name string, first_landed_at timestamp_ntz")
    return catalog.select("table_name", "column_name", F.col("first_landed_at").cast("timestamp_ntz"))


def stream_extract_changes(spark: SparkSession, changes_dir: str, work_dir: str, store: LedgerStore, now: dt.datetime | None = None,
                           max_files: int = 1) -> DataFrame:
    """Land captured changes exactly once each, recording every micro-batch as an audited run.

    Copies are dropped by change version in the state store with no watermark,
    since a re-delivery may come any time later; late changes are never
    dropped. The RocksDB state store keeps that state on disk. Each batch
    writes its run's start record, its own partition of the landing table
    (replaced on replay) and the run's end record. The rows are counted where
    they landed, so the state store is asked only once.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    changes = _source(spark, CHANGE_SCHEMA, changes_dir, max_files).dropDuplicates(["sys_change_version"])
    landing = f"{work_dir}/landing"
    stream = str(uuid.uuid5(uuid.NAMESPACE_URL, work_dir))

    def land(batch: DataFrame, batch_id: int) -> None:
        stamp, name = now or dt.datetime.now(), f"stream changes batch {batch_id}"
        ledger = store.read_ledger()
        # A batch that is replayed after a stop goes on with the run that it started then.
        known = ledger.where((F.col("task_name") == F.lit(name)) & (F.col("pipeline_run_id") == F.lit(stream))).agg(F.max("task_key")).first()[0]
        key = known or max_key(ledger, "task_key") + 1
        run = spark.range(1).select(
            F.lit(key).cast("bigint").alias("task_key"), F.lit(name).alias("task_name"), F.lit(stream).alias("pipeline_run_id"),
            ts(stamp).alias("execution_start_date"),
            ts(stamp).alias("cdc_min_date"), ts(stamp).alias("cdc_max_date"),
            F.lit(-1).cast("bigint").alias("sys_change_version_start"), F.lit(0).cast("bigint").alias("target_initial_row_count"),
        )
        if known is None:
            store.append_starts(run)
        _overwrite_partition(batch, landing, batch_id)
        n = _read_partitions(spark, batch.schema, landing).where(F.col("batch_id") == batch_id).count()
        store.append_ends(run.select(
            "task_key", ts(stamp).alias("execution_stop_date"), F.lit(0).alias("sys_change_version_end"),
            F.lit(n).alias("extract_row_count"), F.lit(n).alias("target_final_row_count"), F.lit(True).alias("successful_processing_ind"),
        ))

    run_until_caught_up(changes.writeStream.foreachBatch(land).option("checkpointLocation", f"{work_dir}/checkpoints/changes"))
    return spark.read.parquet(landing).select(
        "source_database_name", "source_schema_name", "source_table_name", "record_id", "sys_change_version",
        "sys_change_operation", "changed_at", "captured_at", "payload",
    )


def stream_failure_counts(spark: SparkSession, messages_dir: str, work_dir: str, max_files: int = 1) -> DataFrame:
    """Failure messages per task name and hour, counted as they are logged; late rows still count.

    A complete-mode hourly aggregate without a watermark: state holds one count
    per (task name, hour), which is bounded by the log's time span, and every
    message updates its hour however late it comes.
    """
    msgs = _source(spark, MESSAGE_LOG_SCHEMA, messages_dir, max_files)
    hourly = msgs.groupBy("task_name", F.window("message_date", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    out = f"{work_dir}/failure_counts"

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "task_name", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"), "messages",
        ).write.mode("overwrite").parquet(out)

    run_until_caught_up(hourly.writeStream.outputMode("complete").foreachBatch(replace).option("checkpointLocation", f"{work_dir}/checkpoints/counts"))
    return spark.read.parquet(out)


# The source whose changes are time entries.
TIME_ENTRY_SOURCE = ("OPSHUB", "dbo", "time_entries")


def logged_minutes(changes: DataFrame) -> DataFrame:
    """What each change leaves of its time entry: its workspace and what it adds to the workspace's totals; a delete adds nothing.

    Fields of another JSON type than theirs count as null, and null minutes as 0.
    """
    payload = F.expr("try_cast(try_parse_json(payload) as map<string, variant>)")
    typed = lambda name, kind, type_: F.when(F.schema_of_variant(F.try_element_at("p", F.lit(name))) == F.lit(kind), F.try_variant_get(F.try_element_at("p", F.lit(name)), "$", type_))
    fields = changes.withColumn("p", payload).select(
        "record_id", "sys_change_version", (F.col("sys_change_operation") != F.lit("D")).cast("long").alias("entries"),
        typed("workspace_id", "BIGINT", "long").alias("workspace_id"), typed("billable", "BOOLEAN", "boolean").alias("billable"),
        F.coalesce(typed("time_in_minutes", "BIGINT", "long"), F.lit(0)).alias("minutes"))
    total = F.col("minutes") * F.col("entries")
    return fields.select("record_id", "sys_change_version", "workspace_id", "entries", total.alias("total_minutes"),
                         F.when(F.col("billable"), total).otherwise(F.lit(0)).alias("billable_minutes"))


def newest(changes: DataFrame) -> Column:
    """The change with the highest version, as an aggregate."""
    return F.max_by(F.struct(*changes.columns), "sys_change_version")


def stream_workspace_minutes(spark: SparkSession, changes_dir: str, work_dir: str, source=TIME_ENTRY_SOURCE, max_files: int = 1) -> DataFrame:
    """Keep each workspace's entries and logged minutes current as changes arrive; returns the totals after catching up.

    Every batch stores the newest version of each entry that it touches, and looks up the version that held before.
    Their difference corrects the totals, also when changes come late, come again, or move an entry to another workspace.
    The totals, one row per workspace, are replaced after every batch. They name the last batch they hold, so one that is
    replayed after a stop isn't added twice.
    """
    changes = _source(spark, CHANGE_SCHEMA, changes_dir, max_files)
    for column, name in zip(["source_database_name", "source_schema_name", "source_table_name"], source, strict=True):
        changes = changes.where(F.col(column) == F.lit(name))
    tables, versions = StoredTables(spark, f"{work_dir}/totals"), f"{work_dir}/versions"
    sums = ["entries", "total_minutes", "billable_minutes"]

    def add(batch: DataFrame, batch_id: int) -> None:
        stored = spark.read.parquet(tables.current()) if tables.current() else None
        last = stored.agg(F.max("batch_id")).first()[0] if stored else None
        if last is not None and last >= batch_id:
            return
        fields = logged_minutes(batch)
        _overwrite_partition(fields.groupBy("record_id").agg(newest(fields).alias("r")).select("r.*"), versions, batch_id)
        known = _read_partitions(spark, fields.schema, versions).where(F.col("batch_id") <= batch_id)
        is_new = F.col("batch_id") == batch_id
        both = known.join(known.where(is_new).select("record_id").hint("merge"), "record_id", "left_semi")
        both = both.groupBy("record_id").agg(newest(fields).alias("now"), F.max_by(F.when(~is_new, F.struct(*fields.columns)), F.when(~is_new, F.col("sys_change_version"))).alias("before"))
        both = both.where(F.col("before").isNull() | (F.col("now.sys_change_version") > F.col("before.sys_change_version")))
        part = lambda side, sign: F.struct(F.col(f"{side}.workspace_id"), *[(F.col(f"{side}.{c}") * sign).alias(c) for c in sums])
        changed = F.array_compact(F.array(part("now", 1), F.when(F.col("before").isNotNull(), part("before", -1))))
        new = both.select(F.explode(changed).alias("c")).select("c.*", F.lit(batch_id).cast("long").alias("batch_id"))
        if stored:
            new = stored.unionByName(new)
        # Workspaces without entries keep a row, which tells the batch.
        tables.replace(new.groupBy("workspace_id").agg(*[F.sum(c).alias(c) for c in sums], F.max("batch_id").alias("batch_id")).write.parquet)

    run_until_caught_up(changes.writeStream.foreachBatch(add).option("checkpointLocation", f"{work_dir}/checkpoints/minutes"))
    totals = spark.read.parquet(tables.current()) if tables.current() else spark.createDataFrame([], f"workspace_id long, {', '.join(f'{c} long' for c in sums)}")
    return totals.where("entries > 0").select("workspace_id", *sums)
