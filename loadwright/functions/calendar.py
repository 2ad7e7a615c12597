"""Calendar column expressions over a date column.

Weekday numbers follow the US convention, Sunday = 1 (Spark's ``dayofweek``).
Week numbers are *not* ISO weeks: a week starts on Sunday and week 1 is the
partial week holding the first day of the month or year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the quarters, first to fourth, as the calendar labels them.
QUARTER_NAMES = ["First", "Second", "Third", "Fourth"]


def _c(d: str | Column) -> Column:
    return F.col(d) if isinstance(d, str) else d


def _div7_plus1(days: Column) -> Column:
    return (F.floor(days / 7) + 1).cast("int")


def date_key(d) -> Column:
    """yyyyMMdd as an integer, e.g. 20190105."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def full_date_uk(d) -> Column:
    return F.date_format(_c(d), "dd/MM/yyyy")


def full_date_usa(d) -> Column:
    return F.date_format(_c(d), "MM/dd/yyyy")


def day_suffix(d) -> Column:
    """Day number with its English ordinal suffix: 1st, 2nd, 3rd, 4th, 11th, 21st."""
    day = F.dayofmonth(_c(d))
    suffix = (
        F.when(day.isin(11, 12, 13), F.lit("th"))
        .when(day % 10 == 1, F.lit("st"))
        .when(day % 10 == 2, F.lit("nd"))
        .when(day % 10 == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )
    return F.concat(day.cast("string"), suffix)


def day_of_week_usa(d) -> Column:
    """Sunday = 1 ... Saturday = 7."""
    return F.dayofweek(_c(d)).cast("int")


def day_of_week_uk(d) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return (F.weekday(_c(d)) + 1).cast("int")


def is_weekday(d) -> Column:
    """Monday to Friday, holidays or not."""
    return F.dayofweek(_c(d)).between(2, 6)


def first_day_of_quarter(d) -> Column:
    return F.trunc(_c(d), "quarter")


def occurrence_in_month(d, lower=None) -> Column:
    """Which occurrence of its weekday the date is within its month (1-5).

    ``lower`` optionally names a first date to count from (dates before it are
    not counted), which is how a calendar built only from a range start counts.
    """
    d = _c(d)
    start = F.trunc(d, "month")
    if lower is not None:
        start = F.greatest(start, _c(lower))
    return _div7_plus1(F.datediff(d, start))


def occurrence_in_year(d, lower=None) -> Column:
    """Which occurrence of its weekday the date is within its year (1-53)."""
    d = _c(d)
    start = F.trunc(d, "year")
    if lower is not None:
        start = F.greatest(start, _c(lower))
    return _div7_plus1(F.datediff(d, start))


def occurrence_in_quarter(d, lower=None) -> Column:
    """Which occurrence of its weekday the date is within its quarter (1-14)."""
    d = _c(d)
    start = F.trunc(d, "quarter")
    if lower is not None:
        start = F.greatest(start, _c(lower))
    return _div7_plus1(F.datediff(d, start))


def week_of_month(d) -> Column:
    """Sunday-started week of the month, 1-6."""
    d = _c(d)
    return _div7_plus1(F.dayofmonth(d) + F.dayofweek(F.trunc(d, "month")) - 2)


def week_of_quarter(d) -> Column:
    """Seven-day block of the quarter, 1-14."""
    d = _c(d)
    return _div7_plus1(F.datediff(d, F.trunc(d, "quarter")))


def week_of_year(d) -> Column:
    """Sunday-started week of the year, 1-54."""
    d = _c(d)
    return _div7_plus1(F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2)


def month_of_quarter(d) -> Column:
    """'1', '2' or '3', as text."""
    return ((F.month(_c(d)) - 1) % 3 + 1).cast("string")


def quarter_name(d) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in QUARTER_NAMES]), F.quarter(_c(d)))


def year_name(d) -> Column:
    return F.concat(F.lit("CY "), F.year(_c(d)).cast("string"))


def last_day_of_quarter(d) -> Column:
    return F.last_day(F.add_months(F.trunc(_c(d), "quarter"), 2))


def last_day_of_year(d) -> Column:
    return F.make_date(F.year(_c(d)), F.lit(12), F.lit(31))
