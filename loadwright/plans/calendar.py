"""Calendar jobs: build the date dimension per requested range, attach it to facts.

Ranges come from the ``calendar_ranges`` table (``range_id``, ``start_date``,
``end_date``, half open). Fact reports use one range that covers the facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions import calendar as C
from loadwright.functions import holidays as H
from loadwright.operators import calendar as cal
from loadwright.operators.destination import current_values
from loadwright.session import fresh_run_dir
from loadwright.sources.tables import read_table

# The calendar that fact reports attach: it covers every date the facts can hold.
FACT_CALENDAR_START = dt.date(1995, 1, 1)
FACT_CALENDAR_END = dt.date(2021, 1, 1)

# The calendar in which working days are counted.
WORKING_CALENDAR = (dt.date(1995, 1, 1), dt.date(2022, 1, 1))

# A calendar up to this many days is broadcast to the facts; beyond it the join shuffles.
MAX_BROADCAST_DAYS = 400_000


def read_ranges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "calendar_ranges").select(
        F.col("range_id").cast("bigint"), F.col("start_date").cast("date"), F.col("end_date").cast("date")
    )


def single_range(spark: SparkSession, start: dt.date, end: dt.date, range_id: int = 1) -> DataFrame:
    """A one-row range table for a calendar given by its bounds."""
    return spark.range(1).select(
        F.lit(range_id).cast("bigint").alias("range_id"), F.lit(start).alias("start_date"), F.lit(end).alias("end_date")
    )


def _spine(spark, root, keep=("range_id",)):
    return cal.date_spine(read_ranges(spark, root), keep=keep)


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    """One row per range and day of the range."""
    return _spine(spark, root)


def date_keys(spark: SparkSession, root: str) -> DataFrame:
    """Integer key and UK and US date strings per range and day."""
    return cal.with_date_keys(_spine(spark, root)).select("range_id", "date", "date_key", "full_date_uk", "full_date_usa")


def day_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Day numbers, suffix, weekday name and numbers and weekday flag per range and day."""
    return cal.with_day_attributes(_spine(spark, root)).select(
        "range_id", "date", "day_of_month", "day_suffix", "day_name", "day_of_week_usa", "day_of_week_uk", "day_of_year", "is_weekday"
    )


def weekday_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-true occurrence of each date's weekday in its month, year and quarter."""
    return cal.with_weekday_occurrences(_spine(spark, root)).select(
        "range_id", "date", "day_of_week_in_month", "day_of_week_in_year", "day_of_quarter"
    )


def week_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Sunday-started week of month and year, and seven-day block of quarter."""
    return cal.with_week_numbers(_spine(spark, root)).select("range_id", "date", "week_of_month", "week_of_quarter", "week_of_year")


def period_labels(spark: SparkSession, root: str) -> DataFrame:
    """Month, quarter and year numbers, names and labels per range and day."""
    return cal.with_period_labels(_spine(spark, root)).select(
        "range_id", "date", "month", "month_name", "month_of_quarter", "quarter", "quarter_name", "year", "year_name", "month_year", "mmyyyy"
    )


def period_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last day of month, quarter and year per range and day."""
    return cal.with_period_bounds(_spine(spark, root)).select(
        "range_id", "date", "first_day_of_month", "last_day_of_month", "first_day_of_quarter",
        "last_day_of_quarter", "first_day_of_year", "last_day_of_year",
    )


def _named(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNotNull()).select("range_id", "date", column)


def uk_holidays(spark: SparkSession, root: str) -> DataFrame:
    """The UK holidays of each range, by their pinned month and day."""
    return _named(cal.with_uk_holidays(_spine(spark, root)), "holiday_uk")


def us_fixed_holidays(spark: SparkSession, root: str) -> DataFrame:
    """The six fixed-date US holidays and observances of each range."""
    return _named(cal.with_us_fixed_holidays(_spine(spark, root)), "holiday_usa")


def nth_weekday_holidays(spark: SparkSession, root: str) -> DataFrame:
    """The n-th-weekday US holidays of each range."""
    return _named(cal.with_nth_weekday_holidays(_spine(spark, root)), "holiday_usa")


def edge_weekday_holidays(spark: SparkSession, root: str) -> DataFrame:
    """Memorial Day and Labor Day in each range."""
    return _named(cal.with_edge_weekday_holidays(_spine(spark, root)), "holiday_usa")


def election_day(spark: SparkSession, root: str) -> DataFrame:
    """US Election Day in every year of each range."""
    return _named(cal.with_election_day(_spine(spark, root)), "holiday_usa")


def holiday_flags(spark: SparkSession, root: str) -> DataFrame:
    """Both countries' holiday names and flags per range and day."""
    return cal.with_holiday_flags(_spine(spark, root)).select(
        "range_id", "date", "is_holiday_usa", "holiday_usa", "is_holiday_uk", "holiday_uk"
    )


def unknown_member(spark: SparkSession, root: str) -> DataFrame:
    """The unknown-date row of each range's calendar."""
    return cal.unknown_member(read_ranges(spark, root))


def write_date_dimension(dim: DataFrame, path: str) -> DataFrame:
    """Replace the stored calendar at ``path`` with ``dim`` and return the stored table."""
    dim.write.mode("overwrite").parquet(path)
    return dim.sparkSession.read.parquet(path)


def build_date_dimension(spark: SparkSession, root: str, path: str | None = None, compat: bool = False) -> DataFrame:
    """Build the 36-column calendar of every requested range and replace the stored table.

    Returns the stored table as read back. Without ``path`` it is written to a
    fresh folder under the shared folder.
    """
    dim = cal.build_date_dimension(read_ranges(spark, root), compat=compat)
    path = path or fresh_run_dir(spark, "calendar") + "/date_dimension"
    return write_date_dimension(dim, path)


def build_date_dimension_compat(spark: SparkSession, root: str) -> DataFrame:
    """The calendar as the legacy calendar build computed it, for side-by-side comparison.

    Only the six fixed-date US rules fire, 4 July is 'Independance Day', and the
    weekday occurrence counters start at the range's first date.
    """
    return cal.build_date_dimension(read_ranges(spark, root), compat=True)


def fact_calendar(spark: SparkSession, start: dt.date = FACT_CALENDAR_START, end: dt.date = FACT_CALENDAR_END) -> DataFrame:
    """The single-range calendar fact reports attach, unknown row included."""
    return cal.build_date_dimension(single_range(spark, start, end)).drop("range_id")


def attach_to_time_entries(facts: DataFrame, spark: SparkSession, start=FACT_CALENDAR_START, end=FACT_CALENDAR_END) -> DataFrame:
    """Attach the fact calendar to time entries on ``date_performed``.

    The calendar holds one row per day of its range; it is broadcast when that
    count is within ``MAX_BROADCAST_DAYS``, else joined by shuffle.
    """
    days = (end - start).days
    return cal.attach_date_dimension(
        facts, "date_performed", fact_calendar(spark, start, end), broadcast_calendar=days <= MAX_BROADCAST_DAYS
    )


def attach_date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Every time entry with its calendar key and attributes; unmatched dates get the unknown row."""
    facts = read_table(spark, root, "time_entries").select("time_entry_id", "date_performed")
    out = attach_to_time_entries(facts, spark)
    return out.select(
        "time_entry_id", "date_performed", "date_key", "year", "quarter", "month", "is_weekday",
        "is_holiday_usa", "holiday_usa", "is_holiday_uk", "holiday_uk",
    )


def in_fact_calendar(d, start=FACT_CALENDAR_START, end=FACT_CALENDAR_END):
    """Whether date column ``d`` has a row in the fact calendar."""
    col = F.col(d)
    return col.isNotNull() & (col >= F.lit(start)) & (col < F.lit(end))


def minutes_by_calendar_period(spark: SparkSession, root: str) -> DataFrame:
    """Total logged time by calendar year, quarter and US-holiday flag.

    The calendar attributes are computed in place on ``date_performed`` (the
    same values the dimension holds), so the facts feed a partial aggregate
    straight from the scan with no join. Dates outside the calendar group as
    the unknown row: year 0, quarter 0, not a holiday.
    """
    te = read_table(spark, root, "time_entries").select("date_performed", "time_in_minutes")
    known = in_fact_calendar("date_performed")
    d = F.col("date_performed")
    keyed = te.select(
        F.when(known, F.year(d)).otherwise(F.lit(0)).alias("year"),
        F.when(known, F.quarter(d)).otherwise(F.lit(0)).alias("quarter"),
        (known & H.holiday_name(d, H.US_RULES).isNotNull()).alias("is_holiday_usa"),
        F.col("time_in_minutes").cast("bigint").alias("m"),
    )
    return keyed.groupBy("year", "quarter", "is_holiday_usa").agg(
        F.count(F.lit(1)).alias("entries"), F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("total_minutes")
    )


def work_on_holidays(spark: SparkSession, root: str) -> DataFrame:
    """Time logged on each named UK or US holiday, per year; a date that is both counts for each."""
    te = read_table(spark, root, "time_entries").select("date_performed", "time_in_minutes", "user_id")
    d = F.col("date_performed")
    te = te.filter(in_fact_calendar("date_performed"))
    named = te.select(
        F.year(d).alias("year"),
        "time_in_minutes",
        "user_id",
        F.explode(
            F.filter(
                F.array(
                    F.struct(F.lit("US").alias("country"), H.holiday_name(d, H.US_RULES).alias("holiday_name")),
                    F.struct(F.lit("UK").alias("country"), H.holiday_name(d, H.UK_RULES).alias("holiday_name")),
                ),
                lambda x: x["holiday_name"].isNotNull(),
            )
        ).alias("h"),
    )
    return named.groupBy(F.col("h.country").alias("country"), F.col("h.holiday_name").alias("holiday_name"), "year").agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum(F.col("time_in_minutes").cast("bigint")), F.lit(0)).cast("bigint").alias("total_minutes"),
        F.countDistinct("user_id").alias("users"),
    )


def weekend_work_share(spark: SparkSession, root: str) -> DataFrame:
    """Per workspace, the share of logged minutes on Saturdays or Sundays; unknown dates left out."""
    te = read_table(spark, root, "time_entries").select("workspace_id", "date_performed", "time_in_minutes")
    te = te.filter(in_fact_calendar("date_performed"))
    m = F.col("time_in_minutes").cast("bigint")
    agg = te.groupBy("workspace_id").agg(
        F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias("total_minutes"),
        F.coalesce(F.sum(F.when(~C.is_weekday("date_performed"), m).otherwise(F.lit(0))), F.lit(0)).cast("bigint").alias("weekend_minutes"),
    )
    return agg.withColumn(
        "weekend_share",
        F.when(F.col("total_minutes") != 0, F.col("weekend_minutes") / F.col("total_minutes")).cast("double"),
    )


def _working_days(spark: SparkSession) -> DataFrame:
    return cal.working_days(cal.build_date_dimension(single_range(spark, *WORKING_CALENDAR)))


def logging_delay_in_working_days(spark: SparkSession, root: str) -> DataFrame:
    """Per workspace, how many working days pass between doing work and logging it."""
    entries = read_table(spark, root, "time_entries").select("workspace_id", "date_performed", F.to_date("created_at").alias("created"))
    delays = cal.delay_in_working_days(entries, _working_days(spark), "date_performed", "created")
    return delays.groupBy("workspace_id").agg(F.count("*").alias("entries"), F.avg("delay").alias("average_delay"), F.max("delay").alias("longest_delay"))


def unlogged_working_days(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a user logged no time on any working day, between their first and last logged day."""
    entries = read_table(spark, root, "time_entries").withColumn("logged", F.struct("user_id", F.col("date_performed").alias("date")))
    current = current_values(entries, ["logged"]).select(F.explode("logged.v").alias("v")).select("v.*").distinct()
    return cal.unlogged_runs(current, _working_days(spark), "user_id")
