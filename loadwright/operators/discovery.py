"""Schema discovery over ragged JSON exports, and flattening into all-text landing tables.

A page belongs to entity F when its path is ``<prefix>F/...`` (any depth); its
body should be ``{"<lower(F)>": {"<record id>": {field: value, ...}}, ...}``.
Pages are parsed with Spark's JSON-to-variant parser, so a field's value keeps
its exact text: strings unescaped, integers with all their digits, objects and
arrays as compact JSON. Nothing leaves the JVM.

Validation, in order: ``bad_json`` (empty, unparseable, or not an object),
``duplicate_key`` (any object repeats a key), ``missing_member`` (no member
``lower(F)``, or not an object), ``record_not_object``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXPORT_PREFIX = "exports/dev/"
ID_COLUMN = "ID"
FILE_COLUMN = "source_file"
# Field name that is the record's own id; it lands as the ID column instead.
RECORD_ID_FIELD = "id"
# Width of every landing column in the generated definitions.
LANDING_WIDTH = 5000
# The plain JSON reader without its limits on the length of strings and numbers.
NO_LIMITS = {"maxStringLen": "2147483647", "maxNumLen": "2147483647"}
# The variant parser takes strings of up to 20 million characters.
LONG_STRING = 1 << 24
# Numbers that a variant would round: over 38 digits, many digits with an exponent, or a large exponent.
ROUNDED = r"(?:[0-9.]{39}|[0-9.]{16,}[eE]|[0-9.]+[eE][+-]?[0-9]{3})"
NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# Characters that Unicode keeps for a program's own use: a stand-in's mark, an escaped backslash, an escaped quote.
MARK, BACKSLASH, QUOTE = "\ufdd0", "\ufdd1", "\ufdd2"
REASONS = ["bad_json", "duplicate_key", "missing_member", "record_not_object"]


def _escape(prefix: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in prefix)


def entity_of(path: Column, prefix: str = EXPORT_PREFIX) -> Column:
    """The entity folder a page path belongs to, else null (e.g. files directly under the prefix)."""
    name = F.regexp_extract(path, "^" + _escape(prefix) + r"([^/]+)/", 1)
    return F.when(name != F.lit(""), name)


def parse_pages(pages: DataFrame, prefix: str = EXPORT_PREFIX, keep_variants: bool = False) -> DataFrame:
    """Pages of entity folders with their validity and records.

    Adds ``table_name``, ``source_file`` (path without the prefix), ``reason``
    (null when the page is valid) and ``records``: map of record id to the
    record's fields as text (null for an invalid page). Pages outside entity
    folders are dropped. With ``keep_variants``, ``record_values`` holds the same
    records with each field as a variant, to inspect value types.

    Each body is parsed once, into a variant. Numbers and strings that a variant can't hold whole are put into the
    body as short stand-ins and put back into the fields' text, so every value keeps its text whatever else is on
    the page. The body's length is parsed behind it, which proves that nothing but the page's one value came before.
    Only a body that the variant parser rejects is read a second time, to tell malformed JSON from a repeated key.
    Without its very long strings, a page may have 128 MB.
    """
    p = pages.withColumn("table_name", entity_of(F.col("page_path"), prefix)).filter(F.col("table_name").isNotNull())
    body = F.col("body")
    outsize = body.rlike(ROUNDED) | (F.length(body) > LONG_STRING)
    p = p.withColumns({
        "source_file": F.substring(F.col("page_path"), len(prefix) + 1, 1 << 30),
        "__parts": F.when(outsize, F.split(F.replace(F.replace(body, F.lit(r"\\"), F.lit(BACKSLASH)), F.lit(r"\""), F.lit(QUOTE)), '"')),
    })
    parts = F.col("__parts")
    p = p.withColumn("__size", F.length(body))
    p = p.withColumn("__safe", F.concat(F.lit("["), F.coalesce(_with_stand_ins(parts), body), F.lit(","), F.col("__size"), F.lit("]")))
    p = p.withColumn("__v", F.expr("try_cast(try_parse_json(__safe) as array<variant>)"))
    whole = F.expr("size(__v) = 2 and try_cast(__v[1] as bigint) = __size")
    p = p.withColumn("__doc", F.when(whole, F.expr("try_cast(__v[0] as map<string, variant>)")))
    p = p.withColumn("__member", F.try_element_at(F.col("__doc"), F.lower(F.col("table_name"))))
    p = p.withColumns(
        {
            "__records": F.expr("try_cast(__member as map<string, map<string, string>>)"),
            "__is_object": F.expr("try_cast(__member as map<string, variant>)").isNotNull(),
        }
    )
    one_value = F.coalesce(F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", NO_LIMITS)) == 1, F.lit(False))
    reason = (
        F.when(body.isNull() | (F.btrim(body, F.lit(" \t\r\n")) == F.lit("")), F.lit("bad_json"))
        .when(F.col("__v").isNull() & one_value, F.lit("duplicate_key"))
        .when(F.col("__doc").isNull(), F.lit("bad_json"))
        .when(F.col("__member").isNull() | ~F.col("__is_object"), F.lit("missing_member"))
        .when(F.exists(F.map_values(F.col("__records")), lambda r: r.isNull()), F.lit("record_not_object"))
    )
    p = p.withColumn("reason", reason)
    restored = F.transform_values("__records", lambda _, r: F.transform_values(r, lambda _, t: _put_back(t, parts)))
    p = p.withColumn("records", F.when(F.col("reason").isNull(), F.when(parts.isNull(), F.col("__records")).otherwise(restored)))
    if keep_variants:
        p = p.withColumn("record_values", F.when(F.col("reason").isNull(), F.expr("try_cast(__member as map<string, map<string, variant>>)")))
    return p.drop("__parts", "__size", "__safe", "__v", "__doc", "__member", "__records", "__is_object")


def _with_stand_ins(parts: Column) -> Column:
    """A body from its ``parts`` between quotes, every second one a string, with marked stand-ins for outsize values."""
    number = rf"(?<![0-9.eE+-])(?=-?{ROUNDED})({NUMBER})(?![0-9.eE+-])(?!\s*:)"
    safe = F.transform(parts, lambda part, i: F.when(i % 2 == 0, F.regexp_replace(part, number, f'"{MARK}N$1"'))
                       .when(F.length(part) > LONG_STRING, F.concat(F.lit(f"{MARK}S"), i)).otherwise(part))
    return _escaped(F.array_join(safe, '"'))


def _escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(QUOTE), F.lit(r"\"")), F.lit(BACKSLASH), F.lit(r"\\"))


def _put_back(text: Column, parts: Column) -> Column:
    """A field's text with the numbers and strings that stand-ins were put in for."""
    part = lambda i: _escaped(F.element_at(parts, i.cast("int") + 1))
    string = F.from_json(F.concat(F.lit('["'), part(F.substring(text, 3, 12)), F.lit('"]')), "array<string>", NO_LIMITS)[0]
    long = F.filter(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: (i % 2 == 1) & (F.length(F.element_at(parts, i + 1)) > LONG_STRING))
    numbers = F.regexp_replace(text, f'"{MARK}N([^"]*)"', "$1")
    inner = F.aggregate(long, numbers, lambda t, i: F.replace(t, F.concat(F.lit(f'"{MARK}S'), i, F.lit('"')), F.concat(F.lit('"'), part(i), F.lit('"'))))
    return (F.when(~F.contains(text, F.lit(MARK)), text).when(text.startswith(f"{MARK}N"), F.substring(text, 3, 1 << 30))
            .when(text.startswith(f"{MARK}S"), string).otherwise(inner))


def list_entities(parsed: DataFrame) -> DataFrame:
    """Entities with at least one page, valid or not, named exactly as their folder."""
    return parsed.select("table_name").distinct()


def invalid_pages(parsed: DataFrame, columns=("page_path", "table_name", "reason")) -> DataFrame:
    """Pages that cannot be loaded, with the first failing check.

    The selection is an outer explode of a zero-or-one-element array rather
    than a filter, so it stays above the parse instead of being pushed below
    it (which would parse every body again just to filter).
    """
    one = F.when(F.col("reason").isNotNull(), F.array(F.struct(*columns)))
    rows = parsed.select(F.explode_outer(one).alias("__p")).filter(F.col("__p").isNotNull())
    return rows.select(*[F.col(f"__p.{c}").alias(c) for c in columns])


def explode_records(parsed: DataFrame, extra=()) -> DataFrame:
    """One row per record of a valid page: table_name, source_file, record_id, fields (+ ``extra`` columns).

    Invalid pages carry no records, so no filter on validity is needed; the
    outer explode keeps the optimizer from pushing a filter below the parse,
    which would parse each body again.
    """
    rows = parsed.select("table_name", "source_file", *extra, F.explode_outer(F.col("records")).alias("record_id", "fields"))
    return rows.filter(F.col("record_id").isNotNull())


def field_names() -> Column:
    """The different field names of a parsed page's records."""
    return F.array_distinct(F.flatten(F.transform(F.map_values("records"), lambda r: F.map_keys(r))))


def discover_columns(records: DataFrame) -> DataFrame:
    """Distinct field names per entity over all records, without the exact name 'id'.

    Null-valued fields count and nested objects are one field. The distinct is
    a partial then final hash aggregate, so repeated names collapse before the
    shuffle whatever the number of records.
    """
    names = records.select("table_name", F.explode(F.map_keys(F.col("fields"))).alias("column_name"))
    return names.filter(F.col("column_name") != F.lit(RECORD_ID_FIELD)).distinct()


def column_catalog(entities: DataFrame, columns: DataFrame) -> DataFrame:
    """Landing columns per entity: 1 'ID', 2 'source_file', then fields by lower-cased name, ties by exact name."""
    fixed = entities.select(
        "table_name",
        F.explode(F.array(
            F.struct(F.lit(1).alias("ordinal"), F.lit(ID_COLUMN).alias("column_name")),
            F.struct(F.lit(2).alias("ordinal"), F.lit(FILE_COLUMN).alias("column_name")),
        )).alias("c"),
    ).select("table_name", "c.ordinal", "c.column_name")
    w = Window.partitionBy("table_name").orderBy(F.lower(F.col("column_name")), F.col("column_name"))
    found = columns.join(entities, "table_name", "left_semi").select(
        "table_name", (F.row_number().over(w) + 2).alias("ordinal"), "column_name"
    )
    return fixed.unionByName(found).select("table_name", F.col("ordinal").cast("int"), "column_name")


def case_clashes(catalog: DataFrame) -> DataFrame:
    """Catalog names of one entity that collide when case is ignored."""
    folded = catalog.groupBy("table_name", F.lower(F.col("column_name")).alias("folded_name")).agg(
        F.array_sort(F.collect_set("column_name")).alias("names")
    )
    return folded.filter(F.size("names") >= 2)


def clashing_tables(catalog: DataFrame) -> DataFrame:
    """Entities that cannot land: two of their columns are equal when case is ignored, fixed ones included."""
    folded = catalog.groupBy("table_name", F.lower("column_name").alias("folded_name")).count()
    return folded.filter("count > 1").select("table_name").distinct()


def _quote(name: Column) -> Column:
    return F.concat(F.lit("`"), F.replace(name, F.lit("`"), F.lit("``")), F.lit("`"))


def table_definitions(catalog: DataFrame, target_ns: str = "discovery_raw.landing", stage_ns: str = "discovery_raw.stage",
                      stage_prefix: str = "stg_", width: int = LANDING_WIDTH) -> DataFrame:
    """A target and a stage create statement per entity without a case clash, columns in ordinal order."""
    clean = catalog.join(clashing_tables(catalog), "table_name", "left_anti")
    col_text = F.concat(_quote(F.col("column_name")), F.lit(f" varchar({width})"))
    per_table = clean.groupBy("table_name").agg(
        F.array_sort(F.collect_list(F.struct(F.col("ordinal"), col_text.alias("t")))).alias("__cols")
    )
    body = F.array_join(F.transform(F.col("__cols"), lambda c: c["t"]), ", ")
    target = per_table.select(
        F.lit("target").alias("layer"), "table_name",
        F.concat(F.lit(f"create or replace table {target_ns}."), _quote(F.col("table_name")), F.lit(" ("), body, F.lit(")")).alias("ddl"),
    )
    stage = per_table.select(
        F.lit("stage").alias("layer"), "table_name",
        F.concat(F.lit(f"create or replace table {stage_ns}."), _quote(F.concat(F.lit(stage_prefix), F.col("table_name"))), F.lit(" ("), body, F.lit(")")).alias("ddl"),
    )
    return target.unionByName(stage)


def flatten_records(records: DataFrame, column_names: list[str]) -> DataFrame:
    """Project one entity's records onto its catalog columns as text; missing fields are null.

    ``column_names`` is the entity's catalog in ordinal order ('ID' and
    'source_file' first); ``ID`` is the record's key in its page.
    """
    cols = []
    for name in column_names:
        if name == ID_COLUMN:
            cols.append(F.col("record_id").alias(ID_COLUMN))
        elif name == FILE_COLUMN:
            cols.append(F.col("source_file").alias(FILE_COLUMN))
        else:
            cols.append(F.try_element_at(F.col("fields"), F.lit(name)).alias(name))
    return records.select(*cols)


def field_fill_profile(records: DataFrame) -> DataFrame:
    """Per entity and field: records in the entity, records with the field, records with a non-null value.

    One pass: every record contributes a marker row (counting the entity's
    records) and one row per field, all in a single grouped aggregate whose
    result (one row per entity and field) is split and joined back.
    """
    marker = F.struct(F.lit(None).cast("string").alias("k"), F.lit(None).cast("string").alias("v"))
    entries = F.concat(F.array(marker), F.transform(F.map_entries(F.col("fields")), lambda e: F.struct(e["key"].alias("k"), e["value"].alias("v"))))
    rows = records.select("table_name", F.explode(entries).alias("e")).select("table_name", F.col("e.k").alias("column_name"), F.col("e.v").alias("value"))
    counted = rows.filter(F.col("column_name").isNull() | (F.col("column_name") != F.lit(RECORD_ID_FIELD))).groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("records_with_field"), F.count(F.col("value")).alias("records_non_null")
    )
    totals = counted.filter(F.col("column_name").isNull()).select("table_name", F.col("records_with_field").alias("records_total"))
    per_field = counted.filter(F.col("column_name").isNotNull())
    out = per_field.join(totals, "table_name")
    return out.select(
        "table_name", "column_name", "records_total", "records_with_field", "records_non_null",
        (F.col("records_non_null") / F.col("records_total")).cast("double").alias("fill_ratio"),
    )


def schema_drift(records: DataFrame) -> DataFrame:
    """Per entity and field: first and last landing day of pages carrying it, and how many pages do.

    Needs ``landed_at`` and ``page_path`` on ``records`` (see ``explode_records``'s ``extra``).
    """
    per_page = records.select("table_name", "page_path", "landed_at", F.explode(F.map_keys(F.col("fields"))).alias("column_name"))
    per_page = per_page.filter(F.col("column_name") != F.lit(RECORD_ID_FIELD)).distinct()
    return per_page.groupBy("table_name", "column_name").agg(
        F.to_date(F.min("landed_at")).alias("first_seen_date"),
        F.to_date(F.max("landed_at")).alias("last_seen_date"),
        F.count(F.lit(1)).alias("pages_with_field"),
    )


def latest_record_versions(records: DataFrame) -> DataFrame:
    """Per entity and record id, the version from the newest page (latest landed_at, then greatest path)."""
    best = F.max_by(F.struct("source_file", "landed_at", "fields"), F.struct("landed_at", "page_path")).alias("r")
    out = records.groupBy("table_name", "record_id").agg(best, F.count(F.lit(1)).alias("versions_seen"))
    return out.select("table_name", "record_id", "r.source_file", "r.landed_at", "r.fields", "versions_seen")


def nested_value_fields(parsed: DataFrame) -> DataFrame:
    """Fields whose values are JSON objects or arrays, with how many records hold each kind.

    ``parsed`` must come from ``parse_pages(..., keep_variants=True)``.
    """
    recs = parsed.select("table_name", F.explode_outer("record_values").alias("record_id", "f")).filter(F.col("record_id").isNotNull())
    fields = recs.select("table_name", F.explode("f").alias("column_name", "v"))
    kinds = fields.select(
        "table_name", "column_name",
        F.expr("try_cast(v as map<string, variant>)").isNotNull().alias("is_object"),
        F.expr("try_cast(v as array<variant>)").isNotNull().alias("is_array"),
    ).filter(F.col("is_object") | F.col("is_array"))
    return kinds.groupBy("table_name", "column_name").agg(
        F.count_if(F.col("is_object")).alias("object_values"), F.count_if(F.col("is_array")).alias("array_values")
    )


def approx_distinct_records(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct record ids per entity (HyperLogLog++, relative error about ``rsd``)."""
    return records.groupBy("table_name").agg(F.approx_count_distinct("record_id", rsd).cast("double").alias("approx_records"))


def newest_per_day(records: DataFrame) -> DataFrame:
    """Per entity, record id and landing day, the version from the newest page (latest landed_at, then greatest path)."""
    version = F.struct("source_file", "landed_at", "page_path", "fields")
    best = records.groupBy("table_name", "record_id", F.to_date("landed_at").alias("load_date")).agg(
        F.max_by(version, F.struct("landed_at", "page_path")).alias("r"))
    return best.select("table_name", "record_id", "load_date", "r.*")


def merge_days(records: DataFrame, stored: DataFrame | None = None, tasks: int = 1) -> DataFrame:
    """What merging each day's records into a target does, all days in one pass.

    ``records`` are exploded records with ``landed_at`` and ``page_path``. ``stored`` are the target's rows so far, as
    this function returned them. A row comes back for each record and day, with its ``outcome``: 'inserted',
    'updated' or 'unchanged', and for each stored row, with none. ``is_current`` marks the version that the target
    holds in the end. A version that isn't newer than the stored one changes nothing, so a day can be merged again.
    Whole records are sorted, so the caller says over how many ``tasks`` they are dealt.

    Fields compare by exact name and text. A missing field equals a null one; the field 'id' and the file don't count.
    """
    dealt = lambda rows: rows.repartition(tasks, "table_name", "record_id")
    days = newest_per_day(dealt(records)).withColumn("stored", F.lit(False))
    if stored is not None:
        days = dealt(days.unionByName(stored.select(*days.columns[:-1]).withColumn("stored", F.lit(True))))
    order = Window.partitionBy("table_name", "record_id").orderBy("landed_at", "page_path", "stored")
    kept = F.map_filter("fields", lambda k, v: (k != F.lit(RECORD_ID_FIELD)) & v.isNotNull())
    days = days.withColumn("__now", F.array_sort(F.map_entries(kept)))
    before = F.lag("__now").over(order)
    newer_stored = F.max("stored").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    outcome = (
        F.when(F.col("stored"), F.lit(None)).when(newer_stored, F.lit("unchanged"))
        .when(before.isNull(), F.lit("inserted")).when(before == F.col("__now"), F.lit("unchanged")).otherwise(F.lit("updated"))
    )
    last = F.lead("stored").over(order).isNull()
    return days.withColumns({"outcome": outcome, "is_current": last}).drop("__now", "stored")


def merge_counts(merged: DataFrame) -> DataFrame:
    """Per entity and day: records inserted, updated and unchanged, and the target's rows afterwards."""
    count = lambda what: F.count_if(F.col("outcome") == F.lit(what)).alias(what)
    days = merged.groupBy("table_name", F.when(F.col("outcome").isNotNull(), F.col("load_date")).alias("load_date")).agg(
        count("inserted"), count("updated"), count("unchanged"), F.count_if(F.col("outcome").isNull()).alias("__stored"))
    so_far = Window.partitionBy("table_name").orderBy(F.asc_nulls_first("load_date"))
    rows = F.sum(F.col("inserted") + F.col("__stored")).over(so_far)
    return days.withColumn("target_rows", rows).where(F.col("load_date").isNotNull()).drop("__stored")


# Column types in the order in which they are tried, each a bit of a value's fit.
COLUMN_TYPES = ["boolean", "bigint", "numeric", "date", "timestamp", "string"]


def fitting_types(text: Column, kind: Column) -> Column:
    """Which of ``COLUMN_TYPES`` a value fits, as bits. ``kind`` is the value's type in JSON, as a variant names it.

    Two sets of values fit what both fit, so a column's type is settled by one bitwise sum over all its values.
    """
    is_text = (kind == F.lit("STRING")) & ~text.isNull()
    number = kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    whole = text.rlike(r"^-?(0|[1-9][0-9]*)\z") & text.try_cast("bigint").isNotNull()
    day = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}") & F.substring(text, 1, 10).try_cast("date").isNotNull()
    fits = [
        kind == F.lit("BOOLEAN"),
        (kind == F.lit("BIGINT")) | (is_text & whole),
        number | (is_text & text.rlike(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?\z")),
        is_text & day & (F.length(text) == 10),
        is_text & day & text.rlike(r"^.{10}T([01][0-9]|2[0-3])(:[0-5][0-9]){2}Z\z"),
        F.lit(True),
    ]
    bits = [F.when(f, F.lit(1 << i)).otherwise(F.lit(0)) for i, f in enumerate(fits)]
    return sum(bits[1:], bits[0])


def first_fitting_type(fits: Column) -> Column:
    """The first of ``COLUMN_TYPES`` among the bits; 'string' where there are none."""
    first = F.lit(COLUMN_TYPES[-1])
    for i, name in reversed(list(enumerate(COLUMN_TYPES))):
        first = F.when(fits.bitwiseAND(1 << i) > 0, F.lit(name)).otherwise(first)
    return first


def json_kind(value: Column) -> Column:
    """The type of a JSON value, as a variant names it."""
    shown = F.schema_of_variant(value)
    # A number that a variant can't hold is kept in it as marked text.
    number = F.coalesce(F.try_variant_get(value, "$", "string").startswith(f"{MARK}N"), F.lit(False))
    return F.when((shown == F.lit("STRING")) & number, F.lit("DECIMAL")).otherwise(shown)


def record_fields(parsed: DataFrame, extra=()) -> DataFrame:
    """One row per field of every record: its ``value`` as text and its ``kind`` in JSON ('VOID' for null).

    ``parsed`` must come from ``parse_pages(..., keep_variants=True)``.
    """
    records = F.arrays_zip(F.map_keys("records").alias("id"), F.map_values("records").alias("f"), F.map_values("record_values").alias("v"))
    rows = parsed.select("table_name", *extra, F.explode_outer(records).alias("r")).where(F.col("r").isNotNull())
    fields = F.arrays_zip(F.map_keys("r.f").alias("k"), F.map_values("r.f").alias("t"), F.map_values("r.v").alias("v"))
    rows = rows.select("table_name", *extra, F.col("r.id").alias("record_id"), F.explode(fields).alias("x"))
    return rows.select("table_name", *extra, "record_id", F.col("x.k").alias("column_name"), F.col("x.t").alias("value"), json_kind(F.col("x.v")).alias("kind"))


def suggest_column_types(fields: DataFrame, width: int = LANDING_WIDTH) -> DataFrame:
    """Per entity and column, the first of ``COLUMN_TYPES`` that all values fit, and how many are too long to land."""
    fields = fields.where(F.col("column_name") != F.lit(RECORD_ID_FIELD))
    given = F.col("value").isNotNull()
    folded = fields.groupBy("table_name", "column_name").agg(
        F.bit_and(F.when(given, fitting_types(F.col("value"), F.col("kind")))).alias("fits"), F.count("value").alias("values_non_null"),
        F.count_if((F.col("kind") == F.lit("STRING")) & (F.length("value") > width)).alias("too_long"))
    return folded.select("table_name", "column_name", first_fitting_type(F.col("fits")).alias("suggested_type"), "values_non_null", "too_long")


def catalog_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per table whose columns differ between two catalogs, the columns that ``new`` adds and drops, names as exact text."""
    side = lambda df, bit: df.select("table_name", "column_name", F.lit(bit).alias("in"))
    columns = side(old, 1).unionByName(side(new, 2)).groupBy("table_name", "column_name").agg(F.bit_or("in").alias("in"))
    only = lambda bit: F.array_sort(F.collect_list(F.when(F.col("in") == bit, F.col("column_name"))))
    tables = columns.groupBy("table_name").agg(F.bit_or("in").alias("in"), only(2).alias("added_columns"), only(1).alias("dropped_columns"))
    status = F.when(F.col("in") == 2, "added").when(F.col("in") == 1, "dropped").otherwise("changed")
    return tables.where("size(added_columns) + size(dropped_columns) > 0").select("table_name", status.alias("status"), "added_columns", "dropped_columns")


# How each of ``COLUMN_TYPES`` is stored. A double holds any number, to about 16 digits.
STORED_TYPES = {"boolean": "boolean", "bigint": "bigint", "numeric": "double", "date": "date", "timestamp": "timestamp", "string": "string"}


def typed_records(parsed: DataFrame) -> DataFrame:
    """One row per record, each of its fields with its text and the types that the text fits.

    ``parsed`` must come from ``parse_pages(..., keep_variants=True)``.
    """
    records = F.arrays_zip(F.map_keys("records").alias("id"), F.map_values("records").alias("f"), F.map_values("record_values").alias("v"))
    rows = parsed.select("table_name", "source_file", "page_path", "landed_at", F.explode_outer(records).alias("r")).where(F.col("r").isNotNull())
    fitted = F.map_zip_with("r.f", "r.v", lambda _, text, v: F.struct(text.alias("text"), fitting_types(text, json_kind(v)).alias("fits")))
    return rows.select("table_name", "source_file", "page_path", "landed_at", F.col("r.id").alias("record_id"), fitted.alias("fields"))


def typed_fields(records: DataFrame) -> DataFrame:
    """``(table_name, record_id, column_name, text, fits)`` for every field of ``typed_records`` but the record's own id."""
    fields = records.select("table_name", "record_id", F.explode("fields").alias("column_name", "f"))
    return fields.where(F.col("column_name") != F.lit(RECORD_ID_FIELD)).select("table_name", "record_id", "column_name", "f.*")


def settle_types(records: DataFrame) -> DataFrame:
    """The first type that all values of a column fit, for the columns of these ``typed_records``."""
    fits = F.bit_and(F.when(F.col("text").isNotNull(), F.col("fits")))
    return typed_fields(records).groupBy("table_name", "column_name").agg(first_fitting_type(fits).alias("column_type"))


def judge_values(records: DataFrame, types: DataFrame) -> DataFrame:
    """Every non-null value of ``typed_records`` with its column's type and whether it is ``loaded`` or rejected."""
    values = typed_fields(records).where(F.col("text").isNotNull()).join(types, ["table_name", "column_name"])
    place = F.array_position(F.array(*map(F.lit, COLUMN_TYPES)), F.col("column_type")).cast("int") - 1
    return values.withColumn("loaded", F.bit_get("fits", place) == 1).drop("fits")


def count_typed_values(records: DataFrame, judged: DataFrame, types: DataFrame) -> DataFrame:
    """Per column, how many of its entity's records hold a loaded value, a rejected one, and none."""
    totals = records.groupBy("table_name").agg(F.count("*").alias("records"))
    counts = judged.groupBy("table_name", "column_name").agg(F.count_if("loaded").alias("loaded_values"), F.count_if(~F.col("loaded")).alias("rejected_values"))
    out = types.join(totals, "table_name").join(counts, ["table_name", "column_name"], "left").fillna(0, ["loaded_values", "rejected_values"])
    return out.select("table_name", "column_name", "column_type", "loaded_values", "rejected_values",
                      (F.col("records") - F.col("loaded_values") - F.col("rejected_values")).alias("null_values"))


def typed_table(records: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """One entity's ``typed_records`` as a table of typed ``columns`` (name, type); values that don't fit are null.

    The record's id comes first, as 'ID', with underscores behind it where a field has that name.
    """
    taken, key = {name.lower() for name, _ in columns}, ID_COLUMN
    while key.lower() in taken:
        key += "_"
    cells = []
    for name, kind in columns:
        field = F.try_element_at("fields", F.lit(name))
        fits = field["fits"].bitwiseAND(1 << COLUMN_TYPES.index(kind)) > 0
        cells.append(F.when(fits, field["text"].try_cast(STORED_TYPES[kind])).alias(name))
    return records.select(F.col("record_id").alias(key), *cells)


def referring_values(parsed: DataFrame) -> DataFrame:
    """The distinct strings and whole numbers of each column, as ``value``, those directly inside arrays included.

    ``parsed`` must come from ``parse_pages(..., keep_variants=True)``.
    """
    records = parsed.select("table_name", F.explode_outer("record_values").alias("record_id", "f")).where(F.col("record_id").isNotNull())
    fields = records.select("table_name", F.explode("f").alias("column_name", "v")).where(F.col("column_name") != F.lit(RECORD_ID_FIELD))
    single = fields.select("table_name", "column_name", F.explode(F.coalesce(F.expr("try_cast(v as array<variant>)"), F.array("v"))).alias("v"))
    kind, text = F.schema_of_variant("v"), F.try_variant_get("v", "$", "string")
    # Whole numbers beyond 64 bits are decimals; one within them, such as 5.0, was written with a fraction.
    large = kind.rlike(r"^DECIMAL\([0-9]+,0\)") & text.try_cast("bigint").isNull()
    marked = text.startswith(f"{MARK}N")
    digits = F.when(F.substring(text, 3, 1 << 30).rlike(r"^-?[0-9]+\z"), F.substring(text, 3, 1 << 30))
    value = F.when(kind == F.lit("STRING"), F.when(marked, digits).otherwise(text)).when((kind == F.lit("BIGINT")) | large, text)
    return single.select("table_name", "column_name", value.alias("value")).where(F.col("value").isNotNull()).distinct()


def table_references(values: DataFrame, records: DataFrame) -> DataFrame:
    """Columns whose ``values`` (see ``referring_values``) are record ids of an entity, with the share that are.

    Both sides of the join are distinct, so a value meets at most one row for each column and entity that has it.
    Exploded columns hold far more than Spark expects of them, so the join must not broadcast a side on that estimate.
    """
    ids = records.select(F.col("table_name").alias("referenced_table"), F.col("record_id").alias("value")).distinct()
    matched = values.join(ids.hint("merge"), "value").groupBy("table_name", "column_name", "referenced_table").agg(F.count("*").alias("matched_values"))
    totals = values.groupBy("table_name", "column_name").agg(F.count("*").alias("distinct_values"))
    return matched.join(totals, ["table_name", "column_name"]).select(
        "table_name", "column_name", "referenced_table", "distinct_values", "matched_values",
        (F.col("matched_values") / F.col("distinct_values")).alias("match_share"))
