"""Discovery jobs over the ``api_pages`` table of exported JSON pages.

``land_api_pages`` is the whole job: validate every page and quarantine the bad
ones, discover each entity's columns, write the column catalog and one
definition script, and replace each entity's stage table (its flattened
records) and target table (empty, same columns). The other functions expose
its steps and some profiles of the export.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.time import ts
from loadwright.operators import discovery as D
from loadwright.session import fresh_run_dir
from loadwright.sources.pages import read_api_pages, scan_json_pages
from loadwright.sources.tables import read_table
from loadwright.sources.versions import StoredTables

STAGE_PREFIX = "stg_"


def parsed_pages(spark: SparkSession, root: str) -> DataFrame:
    return D.parse_pages(read_api_pages(spark, root))


def records(spark: SparkSession, root: str, extra=()) -> DataFrame:
    return D.explode_records(parsed_pages(spark, root), extra=extra)


def catalog_of(parsed: DataFrame, recs: DataFrame) -> DataFrame:
    return D.column_catalog(D.list_entities(parsed), D.discover_columns(recs))


def list_entities(spark: SparkSession, root: str) -> DataFrame:
    """Entity folders with at least one page."""
    return D.list_entities(parsed_pages(spark, root))


def validate_api_pages(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Pages of entity folders that cannot be loaded, with the reason; they are copied to quarantine."""
    parsed = parsed_pages(spark, root)
    bad = D.invalid_pages(parsed, ("page_path", "table_name", "reason", "landed_at", "body"))
    quarantine = quarantine or fresh_run_dir(spark, "pages") + "/quarantine"
    bad.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine).select("page_path", "table_name", "reason")


def explode_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of every valid page, fields kept as text."""
    return records(spark, root)


def discover_columns(spark: SparkSession, root: str) -> DataFrame:
    """Field names used by any record of each entity's valid pages."""
    return D.discover_columns(records(spark, root))


def column_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Ordered landing columns per entity."""
    parsed = parsed_pages(spark, root)
    return catalog_of(parsed, D.explode_records(parsed))


def column_case_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Landing columns of one entity that collide when case is ignored."""
    return D.case_clashes(column_catalog(spark, root))


def definitions_script(defs: DataFrame) -> DataFrame:
    """The definition statements as script lines: every target first, then every stage, entities by name."""
    order = F.when(F.col("layer") == F.lit("target"), F.lit(0)).otherwise(F.lit(1))
    return defs.select(order.alias("__o"), "table_name", F.concat(F.col("ddl"), F.lit(";")).alias("value")).orderBy("__o", "table_name")


def write_definitions(defs: DataFrame, path: str) -> None:
    """Write all statements to one text file (the script is one line per entity and layer)."""
    definitions_script(defs).select("value").coalesce(1).write.mode("overwrite").text(path)


def table_definitions(spark: SparkSession, root: str, script_path: str | None = None) -> DataFrame:
    """Target and stage create statements per entity; also written as one script."""
    script_path = script_path or fresh_run_dir(spark, "definitions") + "/landing.sql"
    defs = D.table_definitions(column_catalog(spark, root)).checkpoint()
    write_definitions(defs, script_path)
    return defs


# The entity ``flatten_records`` shows when none is named.
DEFAULT_ENTITY = "invoices"


def flatten_records(spark: SparkSession, root: str, entity: str = DEFAULT_ENTITY) -> DataFrame:
    """One entity's records as a wide all-text table over its discovered columns."""
    parsed = parsed_pages(spark, root)
    recs = D.explode_records(parsed)
    cat = catalog_of(parsed, recs).filter(F.col("table_name") == F.lit(entity))
    names = [r.column_name for r in cat.orderBy("ordinal").collect()]
    return D.flatten_records(recs.filter(F.col("table_name") == F.lit(entity)), names)


def stage_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Parse every page once and store the outcome by entity; all later steps of a landing job read that."""
    staged = D.parse_pages(pages).select(
        "page_path", "source_file", "landed_at", "byte_size", "reason", "records", D.field_names().alias("fields"),
        F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"), "table_name",
    )
    staged.write.partitionBy("table_name").parquet(folder)
    # With the schema given, a folder named 007 stays text.
    return pages.sparkSession.read.schema(staged.schema).parquet(folder)


def staged_columns(staged: DataFrame) -> DataFrame:
    """Field names of each entity's records, from the names kept beside them."""
    return staged.select("table_name", F.explode("fields").alias("column_name")).where(F.col("column_name") != F.lit(D.RECORD_ID_FIELD)).distinct()


def columns_of(catalog: DataFrame) -> dict[str, list[str]]:
    """Each entity's columns in order: what the tables' definitions hold, so it fits where they are made."""
    columns: dict[str, list[str]] = {}
    for r in catalog.orderBy("table_name", "ordinal").collect():
        columns.setdefault(r.table_name, []).append(r.column_name)
    return columns


def write_tables(records: DataFrame, columns: dict[str, list], path_of, most_at_once: int = 8, table_of=D.flatten_records) -> list[tuple[str, int, int]]:
    """Write each entity's records at ``path_of(entity)``, several entities at a time; ``table_of`` gives them its columns.

    Returns each table's name, columns and rows, read back from storage.
    """
    def write(name: str) -> tuple[str, int, int]:
        table_of(records.where(F.col("table_name") == F.lit(name)), columns[name]).write.parquet(path_of(name))
        stored = records.sparkSession.read.parquet(path_of(name))
        return name, len(stored.columns), stored.count()

    with ThreadPoolExecutor(most_at_once) as pool:
        return list(pool.map(write, sorted(columns)))


def _land(spark: SparkSession, pages: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, list[tuple[str, str, int, int]]]:
    """Stage pages, store the catalog and write every clash-free entity's stage table and empty target table."""
    staged = stage_pages(pages, f"{folder}/pages")
    D.column_catalog(D.list_entities(staged), staged_columns(staged)).write.parquet(f"{folder}/column_catalog")
    catalog = spark.read.parquet(f"{folder}/column_catalog")
    columns = columns_of(catalog.join(D.clashing_tables(catalog), "table_name", "left_anti"))
    records = D.explode_records(staged)
    stored = [("stage", *t) for t in write_tables(records, columns, lambda name: f"{folder}/stage/{STAGE_PREFIX}{name}")]
    stored += [("target", *t) for t in write_tables(records.limit(0), columns, lambda name: f"{folder}/landing/{name}")]
    return staged, catalog, stored


def write_landing_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Replace each clash-free entity's stage table with its records and its target table with an empty copy.

    Returns, read back from storage, one row per (layer, table_name) with its
    column and row counts. Running twice leaves the same tables.
    """
    rows = []
    tables = StoredTables(spark, out_dir or fresh_run_dir(spark, "landing"))
    tables.replace(lambda folder: rows.extend(_land(spark, read_api_pages(spark, root), folder)[2]))
    return spark.createDataFrame(rows, "layer string, table_name string, column_count int, row_count bigint")


def land_pages(spark: SparkSession, pages: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The whole discovery job over a table of pages; returns what became of each entity.

    Writes ``quarantine`` (invalid pages with reason), ``column_catalog``, ``landing.sql`` (targets first, then
    stages), and the stage and target table of every entity without a case clash. Entities whose columns clash when
    case is ignored get status 'name_clash' and no tables. All of it lies in a new folder under ``out_dir``, which
    takes the place of the last run's when the job is done (``StoredTables(spark, out_dir).current()`` names it).
    """
    def write(folder: str) -> None:
        staged, catalog, _ = _land(spark, pages, folder)
        D.invalid_pages(staged, ("page_path", "table_name", "reason", "landed_at", "body")).write.parquet(f"{folder}/quarantine")
        write_definitions(D.table_definitions(catalog), f"{folder}/landing.sql")
        counts = staged.groupBy("table_name").agg(
            F.coalesce(F.sum(F.when(F.col("records").isNotNull(), F.size("records"))), F.lit(0)).alias("record_count"),
            F.count_if(F.col("reason").isNotNull()).alias("invalid_page_count"),
            F.count("*").alias("file_count"), F.sum("byte_size").alias("byte_count"))
        widths = catalog.groupBy("table_name").agg(F.count("*").cast("int").alias("column_count"))
        clashing = D.clashing_tables(catalog).withColumn("status", F.lit("name_clash"))
        out = counts.join(widths, "table_name").join(clashing, "table_name", "left").withColumn("status", F.coalesce("status", F.lit("loaded")))
        out.select("table_name", "status", "column_count", "record_count", "invalid_page_count", "file_count", "byte_count").write.parquet(f"{folder}/summary")

    return spark.read.parquet(StoredTables(spark, out_dir or fresh_run_dir(spark, "landing")).replace(write) + "/summary")


def land_api_pages(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole discovery job over the table of pages: per entity its status and column, record and invalid-page counts."""
    return land_pages(spark, read_api_pages(spark, root), out_dir).drop("file_count", "byte_count")


def land_exported_files(spark: SparkSession, export_root: str, out_dir: str | None = None) -> DataFrame:
    """The whole discovery job over a folder of exported files, with each entity's files and bytes."""
    return land_pages(spark, scan_json_pages(spark, export_root), out_dir)


# Bytes of pages whose records one task sorts when they are merged.
MERGED_AT_ONCE = 32_000_000


def merge_stage_into_targets(spark: SparkSession, root: str, targets_path: str | None = None) -> DataFrame:
    """Merge each day's exported records by record id into every entity's target table.

    Days merge in order, each over what the earlier ones left. Returns per entity and day the records inserted, updated
    and unchanged, and the target's rows afterwards. The targets under ``targets_path`` are replaced together at the end;
    a run over the same days again finds everything unchanged. Entities whose columns clash keep the targets they had.
    """
    tables = StoredTables(spark, targets_path or fresh_run_dir(spark, "targets"))
    earlier = tables.current()

    def write(folder: str) -> None:
        staged = stage_pages(read_api_pages(spark, root), f"{folder}/pages")
        entities, found = D.list_entities(staged), staged_columns(staged)
        clashing = D.clashing_tables(D.column_catalog(entities, found))
        records = D.explode_records(staged, extra=("landed_at", "page_path")).join(clashing, "table_name", "left_anti")
        stored = spark.read.parquet(f"{earlier}/versions").where("is_current") if earlier else None
        size = staged.agg(F.sum("byte_size")).first()[0] or 0
        if stored is not None:
            # The targets came from pages too.
            size += spark.read.parquet(f"{earlier}/merged_bytes").first()[0]
        spark.range(1).select(F.lit(size).cast("long")).write.parquet(f"{folder}/merged_bytes")
        merged = D.merge_days(records, stored, max(size // MERGED_AT_ONCE + 1, int(spark.conf.get("spark.sql.shuffle.partitions"))))
        merged.write.parquet(f"{folder}/versions")
        merged = spark.read.parquet(f"{folder}/versions")
        current = merged.where("is_current")
        D.merge_counts(merged).write.parquet(f"{folder}/counts")
        known = found.join(clashing, "table_name", "left_anti").unionByName(D.discover_columns(current)).distinct()
        entities = entities.join(clashing, "table_name", "left_anti").unionByName(current.select("table_name")).distinct()
        write_tables(current, columns_of(D.column_catalog(entities, known)), lambda name: f"{folder}/landing/{name}")

    return spark.read.parquet(tables.replace(write) + "/counts")


def field_fill_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many records of each entity carry each field, and carry it non-null."""
    return D.field_fill_profile(records(spark, root))


def schema_drift_by_day(spark: SparkSession, root: str) -> DataFrame:
    """When each entity field first and last appeared in landed pages."""
    return D.schema_drift(records(spark, root, extra=("page_path", "landed_at")))


def latest_record_versions(spark: SparkSession, root: str) -> DataFrame:
    """Newest exported version of every record, with how many pages held it."""
    return D.latest_record_versions(records(spark, root, extra=("page_path", "landed_at")))


def nested_value_fields(spark: SparkSession, root: str) -> DataFrame:
    """Fields holding JSON objects or arrays, with counts of each."""
    return D.nested_value_fields(D.parse_pages(read_api_pages(spark, root), keep_variants=True))


def approx_distinct_records_per_entity(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct record ids per entity."""
    return D.approx_distinct_records(records(spark, root))


def suggest_column_types(spark: SparkSession, root: str) -> DataFrame:
    """A proper type for every all-text landing column, and how many of its values are too long for it."""
    return D.suggest_column_types(D.record_fields(D.parse_pages(read_api_pages(spark, root), keep_variants=True)))


def landing_table_diff(spark: SparkSession, root: str, old: str = "deployed", new: str = "discovered") -> DataFrame:
    """The columns that each landing table would gain and lose if the discovered catalog replaced the deployed one."""
    snapshots = read_table(spark, root, "catalog_snapshots")
    return D.catalog_diff(*[snapshots.where(F.col("snapshot_name") == F.lit(name)) for name in (old, new)])


def find_table_references(spark: SparkSession, root: str) -> DataFrame:
    """Which columns hold record ids of which entity, and for what share of their values: how the landed tables join.

    The pages are parsed once and stored; both the values and the ids are read from there.
    """
    path = fresh_run_dir(spark, "references")
    parsed = D.parse_pages(read_api_pages(spark, root), keep_variants=True)
    parsed.select("table_name", "record_values").write.parquet(path)
    stored = spark.read.parquet(path)
    ids = stored.select("table_name", F.explode(F.map_keys("record_values")).alias("record_id"))
    return D.table_references(D.referring_values(stored), ids)


# Exports landed before this day settle the column types.
TYPES_CUTOFF = dt.datetime(2020, 1, 1)


def load_typed_tables(spark: SparkSession, root: str, cutoff: dt.datetime = TYPES_CUTOFF, tables_path: str | None = None) -> DataFrame:
    """Load the newest version of every exported record into a table with proper column types.

    Types come from the pages landed before ``cutoff``; columns that came later are text. A value that doesn't fit its
    column's type is null in the table and kept in ``quarantine`` with its record and text. Returns per column the
    values loaded, rejected and null. Entities whose column names clash when case is ignored are left out. All tables
    lie under ``tables_path`` and are replaced together when the load is complete.
    """
    def write(folder: str) -> None:
        def stored(rows: DataFrame, name: str, *by: str) -> DataFrame:
            rows.write.partitionBy(*by).parquet(f"{folder}/{name}")
            return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

        versions = stored(D.typed_records(D.parse_pages(read_api_pages(spark, root), keep_variants=True)), "versions")
        entities = versions.select("table_name").distinct()
        found = D.discover_columns(versions)
        clashing = D.case_clashes(D.column_catalog(entities, found)).select("table_name").distinct()
        settled = D.settle_types(versions.where(F.col("landed_at") < ts(cutoff)))
        typed = found.join(clashing, "table_name", "left_anti").join(settled, ["table_name", "column_name"], "left")
        types = stored(typed.fillna("string", ["column_type"]), "column_types")
        newest = D.latest_record_versions(versions.join(clashing, "table_name", "left_anti"))
        records = stored(newest.select("record_id", "fields", "table_name"), "records", "table_name")
        judged = stored(D.judge_values(records, types), "values")
        rejected = judged.where(~F.col("loaded")).select("table_name", "record_id", "column_name", "column_type", "text")
        rejected.write.parquet(f"{folder}/quarantine")
        D.count_typed_values(records, judged, types).write.parquet(f"{folder}/summary")
        columns = {r.table_name: [] for r in records.select("table_name").distinct().collect()}
        for r in types.orderBy("table_name", F.lower("column_name")).collect():
            columns[r.table_name].append((r.column_name, r.column_type))
        write_tables(records, columns, lambda name: f"{folder}/tables/{name}", table_of=D.typed_table)

    return spark.read.parquet(StoredTables(spark, tables_path or fresh_run_dir(spark, "typed")).replace(write) + "/summary")
