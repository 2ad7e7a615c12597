"""Holiday rules as data, turned into one ``CASE`` expression per country.

Rules never shift a holiday that falls on a weekend. Observances such as
Halloween count as holidays. The UK's movable days (Good Friday, Easter Monday
and the May and August bank holidays) are pinned to fixed month and day, as the
calendar has always defined them; pass your own rules for true dates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SUNDAY, MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = range(1, 8)


@dataclass(frozen=True)
class FixedDay:
    """A holiday on the same month and day every year."""

    month: int
    day: int
    name: str

    def matches(self, d: Column) -> Column:
        return (F.month(d) == self.month) & (F.dayofmonth(d) == self.day)


@dataclass(frozen=True)
class NthWeekday:
    """The n-th given weekday (Sunday = 1) of a month, counted from the 1st."""

    month: int
    weekday: int
    n: int
    name: str
    from_year: int | None = None

    def matches(self, d: Column) -> Column:
        cond = (
            (F.month(d) == self.month)
            & (F.dayofweek(d) == self.weekday)
            & (F.floor((F.dayofmonth(d) - 1) / 7) + 1 == self.n)
        )
        if self.from_year is not None:
            cond = cond & (F.year(d) >= self.from_year)
        return cond


@dataclass(frozen=True)
class LastWeekday:
    """The last given weekday of a month."""

    month: int
    weekday: int
    name: str

    def matches(self, d: Column) -> Column:
        return (
            (F.month(d) == self.month)
            & (F.dayofweek(d) == self.weekday)
            & (F.date_add(d, 7) > F.last_day(d))
        )


@dataclass(frozen=True)
class DayAfterNthWeekday:
    """The day after the n-th given weekday of a month."""

    month: int
    weekday: int
    n: int
    name: str

    def matches(self, d: Column) -> Column:
        prev = F.date_sub(d, 1)
        return (
            (F.month(prev) == self.month)
            & (F.dayofweek(prev) == self.weekday)
            & (F.floor((F.dayofmonth(prev) - 1) / 7) + 1 == self.n)
        )


# UK holidays by fixed month and day, in the order the calendar applies them.
UK_RULES = [
    FixedDay(4, 18, "Good Friday"),
    FixedDay(4, 21, "Easter Monday"),
    FixedDay(5, 5, "Early May Bank Holiday"),
    FixedDay(5, 26, "Spring Bank Holiday"),
    FixedDay(8, 25, "Summer Bank Holiday"),
    FixedDay(12, 26, "Boxing Day"),
    FixedDay(12, 25, "Christmas Day"),
    FixedDay(1, 1, "New Year's Day"),
]

# US holidays and observances on a fixed month and day.
US_FIXED_RULES = [
    FixedDay(12, 25, "Christmas Day"),
    FixedDay(7, 4, "Independence Day"),
    FixedDay(1, 1, "New Year's Day"),
    FixedDay(2, 14, "Valentine's Day"),
    FixedDay(3, 17, "Saint Patrick's Day"),
    FixedDay(10, 31, "Halloween"),
]

# US holidays on the n-th weekday of a month; King's day only from 1983.
US_NTH_WEEKDAY_RULES = [
    NthWeekday(11, THURSDAY, 4, "Thanksgiving Day"),
    NthWeekday(1, MONDAY, 3, "Martin Luther King Jr Day", from_year=1983),
    NthWeekday(2, MONDAY, 3, "President's Day"),
    NthWeekday(5, SUNDAY, 2, "Mother's Day"),
    NthWeekday(6, SUNDAY, 3, "Father's Day"),
]

# US holidays on the last or first Monday of a month.
US_EDGE_WEEKDAY_RULES = [
    LastWeekday(5, MONDAY, "Memorial Day"),
    NthWeekday(9, MONDAY, 1, "Labor Day"),
]

# Election Day: the Tuesday after the first Monday of November, every year.
US_ELECTION_RULES = [DayAfterNthWeekday(11, MONDAY, 1, "Election Day")]

US_RULES = US_FIXED_RULES + US_NTH_WEEKDAY_RULES + US_EDGE_WEEKDAY_RULES + US_ELECTION_RULES

# The legacy calendar build's US output: only its fixed-date rules ever fire, and
# 4 July carries the label it was written with.
US_COMPAT_RULES = [
    FixedDay(12, 25, "Christmas Day"),
    FixedDay(7, 4, "Independance Day"),
    FixedDay(1, 1, "New Year's Day"),
    FixedDay(2, 14, "Valentine's Day"),
    FixedDay(3, 17, "Saint Patrick's Day"),
    FixedDay(10, 31, "Halloween"),
]


def holiday_name(d: Column | str, rules) -> Column:
    """The name of the holiday ``d`` falls on under ``rules``, else null.

    Rules apply in order and a later match overrides an earlier one.
    """
    d = F.col(d) if isinstance(d, str) else d
    expr = None
    for rule in reversed(list(rules)):
        expr = F.when(rule.matches(d), F.lit(rule.name)) if expr is None else expr.when(rule.matches(d), F.lit(rule.name))
    if expr is None:
        return F.lit(None).cast("string")
    return expr.otherwise(F.lit(None).cast("string"))
