"""Calendar dimension operators.

A calendar is built per requested range: ``date_spine`` gives one row per day
of each half-open range, the ``with_*`` operators add column groups (they work
on any DataFrame with a date column, fact tables included), and
``build_date_dimension`` composes them into the 36-column dimension with one
unknown member per range. Everything is a projection over the spine: no
shuffle, no Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions import calendar as C
from loadwright.functions import holidays as H

# The 36 calendar columns, in table order.
CALENDAR_COLUMNS = [
    "date_key", "date", "full_date_uk", "full_date_usa", "day_of_month", "day_suffix", "day_name",
    "day_of_week_usa", "day_of_week_uk", "day_of_week_in_month", "day_of_week_in_year",
    "day_of_quarter", "day_of_year", "week_of_month", "week_of_quarter", "week_of_year",
    "month", "month_name", "month_of_quarter", "quarter", "quarter_name", "year", "year_name",
    "month_year", "mmyyyy", "first_day_of_month", "last_day_of_month", "first_day_of_quarter",
    "last_day_of_quarter", "first_day_of_year", "last_day_of_year", "is_holiday_usa",
    "is_weekday", "holiday_usa", "is_holiday_uk", "holiday_uk",
]

UNKNOWN_DATE = dt.date(1990, 1, 1)
UNKNOWN_KEY = -1

# Values of the unknown member, which facts with missing or unmatched dates point to.
UNKNOWN_MEMBER = {
    "date_key": (UNKNOWN_KEY, "int"),
    "date": (UNKNOWN_DATE, "date"),
    "full_date_uk": ("1/1/1990", "string"),
    "full_date_usa": ("1/1/1990", "string"),
    "day_of_month": (0, "int"),
    "day_suffix": ("NA", "string"),
    "day_name": ("NA", "string"),
    "day_of_week_usa": (0, "int"),
    "day_of_week_uk": (0, "int"),
    "day_of_week_in_month": (0, "int"),
    "day_of_week_in_year": (0, "int"),
    "day_of_quarter": (0, "int"),
    "day_of_year": (0, "int"),
    "week_of_month": (0, "int"),
    "week_of_quarter": (0, "int"),
    "week_of_year": (0, "int"),
    "month": (0, "int"),
    "month_name": ("NA", "string"),
    "month_of_quarter": ("NA", "string"),
    "quarter": (0, "int"),
    "quarter_name": ("NA", "string"),
    "year": (0, "int"),
    "year_name": ("NA", "string"),
    "month_year": ("NA", "string"),
    "mmyyyy": ("NA", "string"),
    "first_day_of_month": (UNKNOWN_DATE, "date"),
    "last_day_of_month": (UNKNOWN_DATE, "date"),
    "first_day_of_quarter": (UNKNOWN_DATE, "date"),
    "last_day_of_quarter": (UNKNOWN_DATE, "date"),
    "first_day_of_year": (UNKNOWN_DATE, "date"),
    "last_day_of_year": (UNKNOWN_DATE, "date"),
    "is_holiday_usa": (False, "boolean"),
    "is_weekday": (False, "boolean"),
    "holiday_usa": ("NA", "string"),
    "is_holiday_uk": (False, "boolean"),
    "holiday_uk": ("NA", "string"),
}


def unknown_value(name: str) -> Column:
    value, dtype = UNKNOWN_MEMBER[name]
    return F.lit(value).cast(dtype)


def date_spine(ranges: DataFrame, start: str = "start_date", end: str = "end_date", keep=("range_id",)) -> DataFrame:
    """One row per day of each half-open range ``start <= date < end``.

    A range with ``start >= end`` gives no rows. The output keeps the ``keep``
    columns of the range and adds ``date``. Each range expands inside one task,
    which is bounded by the length of a calendar, not by data volume.
    """
    s, e = F.col(start), F.col(end)
    days = F.when(s < e, F.sequence(s, F.date_sub(e, 1), F.expr("interval 1 day")))
    return ranges.select(*keep, F.explode(days).alias("date"))


def date_spine_between(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day from ``start`` up to but excluding ``end``, via ``spark.range``."""
    start = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end = dt.date.fromisoformat(end) if isinstance(end, str) else end
    n = max((end - start).days, 0)
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def with_date_keys(df: DataFrame, d: str = "date") -> DataFrame:
    """Adds ``date_key`` (yyyyMMdd) and the UK (dd/MM/yyyy) and US (MM/dd/yyyy) date strings."""
    return df.withColumns(
        {"date_key": C.date_key(d), "full_date_uk": C.full_date_uk(d), "full_date_usa": C.full_date_usa(d)}
    )


def with_day_attributes(df: DataFrame, d: str = "date") -> DataFrame:
    """Adds day of month and year, ordinal suffix, day name, US and UK weekday numbers and the weekday flag."""
    col = F.col(d)
    return df.withColumns(
        {
            "day_of_month": F.dayofmonth(col),
            "day_suffix": C.day_suffix(col),
            "day_name": F.date_format(col, "EEEE"),
            "day_of_week_usa": C.day_of_week_usa(col),
            "day_of_week_uk": C.day_of_week_uk(col),
            "day_of_year": F.dayofyear(col),
            "is_weekday": C.is_weekday(col),
        }
    )


def with_weekday_occurrences(df: DataFrame, d: str = "date", count_from: str | None = None) -> DataFrame:
    """Adds which occurrence of its weekday each date is in its month, year and quarter.

    ``day_of_quarter`` is that occurrence within the quarter (1-14), not a day
    count. Values are calendar-true; with ``count_from`` naming a start-date
    column, dates before it are not counted (as the legacy calendar build counted).
    """
    return df.withColumns(
        {
            "day_of_week_in_month": C.occurrence_in_month(d, count_from),
            "day_of_week_in_year": C.occurrence_in_year(d, count_from),
            "day_of_quarter": C.occurrence_in_quarter(d, count_from),
        }
    )


def with_week_numbers(df: DataFrame, d: str = "date") -> DataFrame:
    """Adds Sunday-started week of month and year, and seven-day block of quarter."""
    return df.withColumns(
        {"week_of_month": C.week_of_month(d), "week_of_quarter": C.week_of_quarter(d), "week_of_year": C.week_of_year(d)}
    )


def with_period_labels(df: DataFrame, d: str = "date") -> DataFrame:
    """Adds month, quarter and year numbers, names and labels."""
    col = F.col(d)
    return df.withColumns(
        {
            "month": F.month(col),
            "month_name": F.date_format(col, "MMMM"),
            "month_of_quarter": C.month_of_quarter(col),
            "quarter": F.quarter(col),
            "quarter_name": C.quarter_name(col),
            "year": F.year(col),
            "year_name": C.year_name(col),
            "month_year": F.date_format(col, "MMM-yyyy"),
            "mmyyyy": F.date_format(col, "MMyyyy"),
        }
    )


def with_period_bounds(df: DataFrame, d: str = "date") -> DataFrame:
    """Adds the first and last day of the month, quarter and year."""
    col = F.col(d)
    return df.withColumns(
        {
            "first_day_of_month": F.trunc(col, "month"),
            "last_day_of_month": F.last_day(col),
            "first_day_of_quarter": F.trunc(col, "quarter"),
            "last_day_of_quarter": C.last_day_of_quarter(col),
            "first_day_of_year": F.trunc(col, "year"),
            "last_day_of_year": C.last_day_of_year(col),
        }
    )


def with_uk_holidays(df: DataFrame, d: str = "date", rules=H.UK_RULES) -> DataFrame:
    """Adds ``holiday_uk``: the UK holiday's name, else null."""
    return df.withColumn("holiday_uk", H.holiday_name(d, rules))


def with_us_fixed_holidays(df: DataFrame, d: str = "date", rules=H.US_FIXED_RULES) -> DataFrame:
    """Adds ``holiday_usa`` from the six fixed-date US holidays and observances."""
    return df.withColumn("holiday_usa", H.holiday_name(d, rules))


def with_nth_weekday_holidays(df: DataFrame, d: str = "date", rules=H.US_NTH_WEEKDAY_RULES) -> DataFrame:
    """Adds ``holiday_usa`` from the n-th-weekday-of-month US holidays."""
    return df.withColumn("holiday_usa", H.holiday_name(d, rules))


def with_edge_weekday_holidays(df: DataFrame, d: str = "date", rules=H.US_EDGE_WEEKDAY_RULES) -> DataFrame:
    """Adds ``holiday_usa`` for the last Monday of May and the first Monday of September."""
    return df.withColumn("holiday_usa", H.holiday_name(d, rules))


def with_election_day(df: DataFrame, d: str = "date", rules=H.US_ELECTION_RULES) -> DataFrame:
    """Adds ``holiday_usa`` = 'Election Day' on the Tuesday after the first Monday of November."""
    return df.withColumn("holiday_usa", H.holiday_name(d, rules))


def with_holiday_flags(df: DataFrame, d: str = "date", us_rules=H.US_RULES, uk_rules=H.UK_RULES) -> DataFrame:
    """Adds both countries' holiday names and flags; a flag is set exactly when a name is."""
    return df.withColumns(
        {"holiday_usa": H.holiday_name(d, us_rules), "holiday_uk": H.holiday_name(d, uk_rules)}
    ).withColumns(
        {"is_holiday_usa": F.col("holiday_usa").isNotNull(), "is_holiday_uk": F.col("holiday_uk").isNotNull()}
    )


def calendar_attributes(df: DataFrame, d: str = "date", compat: bool = False, count_from: str | None = None) -> DataFrame:
    """Adds all 36 calendar columns for date column ``d`` (``date`` is ``d`` itself).

    ``compat`` reproduces the legacy calendar build: only the fixed-date US rules,
    its spelling of 4 July, and occurrence counts from ``count_from``.
    """
    us_rules = H.US_COMPAT_RULES if compat else H.US_RULES
    out = with_date_keys(df, d)
    out = with_day_attributes(out, d)
    out = with_weekday_occurrences(out, d, count_from if compat else None)
    out = with_week_numbers(out, d)
    out = with_period_labels(out, d)
    out = with_period_bounds(out, d)
    return with_holiday_flags(out, d, us_rules=us_rules)


def unknown_member(keys: DataFrame, keep=("range_id",)) -> DataFrame:
    """One unknown-date row per row of ``keys``, with the ``keep`` columns and the 36 calendar columns."""
    return keys.select(*keep, *[unknown_value(c).alias(c) for c in CALENDAR_COLUMNS])


def build_date_dimension(ranges: DataFrame, compat: bool = False, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """The 36-column date dimension of every range, plus exactly one unknown row per range.

    ``ranges`` holds ``range_id``, ``start``, ``end``. An empty range still gets
    its unknown row. ``date_key`` is unique within a range.
    """
    spine = date_spine(ranges, start, end, keep=("range_id", start))
    days = calendar_attributes(spine, "date", compat=compat, count_from=start)
    days = days.select("range_id", *CALENDAR_COLUMNS)
    return days.unionByName(unknown_member(ranges))


def attach_date_dimension(facts: DataFrame, date_col: str, calendar: DataFrame, columns=CALENDAR_COLUMNS, broadcast_calendar: bool = True) -> DataFrame:
    """Gives each fact its calendar row; null or out-of-range dates get the unknown member.

    ``calendar`` is one range's dimension (unknown row optional). It is joined
    on the date, broadcast when ``broadcast_calendar`` (its size is bounded by
    the days of its range, which callers check), so the facts never shuffle.
    Fact rows are kept one for one, repeats included.
    """
    days = calendar.filter(F.col("date_key") != UNKNOWN_KEY).select(
        F.col("date").alias("__cal_join_day"), *[F.col(c).alias(f"__cal_{c}") for c in columns]
    )
    if broadcast_calendar:
        days = F.broadcast(days)
    joined = facts.join(days, F.col(date_col) == F.col("__cal_join_day"), "left")
    matched = F.col("__cal_join_day").isNotNull()
    attrs = {c: F.when(matched, F.col(f"__cal_{c}")).otherwise(unknown_value(c)) for c in columns}
    out = joined.withColumns(attrs)
    return out.drop("__cal_join_day", *[f"__cal_{c}" for c in columns])


def working_days(calendar: DataFrame) -> DataFrame:
    """Each day of one range's calendar with ``working`` (a weekday that is no UK holiday) and ``so_far``, the working
    days up to and including it.

    The working days between two dates are then one subtraction. The running count goes over the calendar alone, whose
    size is the days of its range.
    """
    days = calendar.filter(F.col("date_key") != UNKNOWN_KEY).select("date", (F.col("is_weekday") & ~F.col("is_holiday_uk")).alias("working"))
    return days.withColumn("so_far", F.count_if("working").over(Window.orderBy("date")).cast("int"))


def delay_in_working_days(facts: DataFrame, days: DataFrame, done: str, logged: str) -> DataFrame:
    """Adds ``delay``: the working days after the date ``done`` up to the date ``logged``.

    Rows with a null date, a date outside ``days``, or ``logged`` before ``done`` are left out. The days are broadcast,
    so the facts don't shuffle.
    """
    day = lambda name: F.broadcast(days.select(F.col("date").alias(f"__{name}"), F.col("so_far").alias(f"__{name}_days")))
    met = facts.where(F.col(logged) >= F.col(done)).join(day("done"), F.col(done) == F.col("__done")).join(day("logged"), F.col(logged) == F.col("__logged"))
    return met.withColumn("delay", F.col("__logged_days") - F.col("__done_days")).drop("__done", "__done_days", "__logged", "__logged_days")


def unlogged_runs(logged: DataFrame, days: DataFrame, by: str) -> DataFrame:
    """Per ``by``, the longest runs of working days without a logged ``date`` between the first and the last one.

    ``logged`` holds each ``by`` and date once. Only logged working days, and the first and last logged day of any kind,
    part runs, so each run is what lies between two neighbours of these. No day is made a row.
    """
    known = logged.join(F.broadcast(days), "date")
    all_dates, order = Window.partitionBy(by), Window.partitionBy(by).orderBy("date")
    ends = (F.col("date") == F.min("date").over(all_dates)) | (F.col("date") == F.max("date").over(all_dates))
    parts = known.withColumn("__ends", ends).where(F.col("working") | F.col("__ends"))
    runs = parts.select(by, (F.lag("so_far").over(order) + 1).alias("__from"), (F.col("so_far") - F.col("working").cast("int")).alias("__to")).where("__to >= __from")
    place = lambda name: F.broadcast(days.where("working").select(F.col("so_far").alias(f"__{name}"), F.col("date").alias(f"{name}_day")))
    return runs.join(place("first"), F.col("__from") == F.col("__first")).join(place("last"), F.col("__to") == F.col("__last")).select(
        by, "first_day", "last_day", (F.col("__to") - F.col("__from") + 1).alias("working_days"))
