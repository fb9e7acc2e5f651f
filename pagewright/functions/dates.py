"""Date expressions: strict, padding-optional parsing with null for bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# day.month.year as the quote tables write it; day and month of 1 or 2 digits.
DAY_MONTH_YEAR = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})\z"
# year-month-day as requests and offer pages write it.
YEAR_MONTH_DAY = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def _ymd(y: Column, m: Column, d: Column) -> Column:
    text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_day_month_year(c: Column) -> Column:
    """``6.2.2024`` or ``06.02.2024`` to a date; impossible dates and other text give null."""
    def part(i):
        return F.regexp_extract(c, DAY_MONTH_YEAR, i)

    return F.when(c.rlike(DAY_MONTH_YEAR), _ymd(part(3), part(2), part(1)))


def parse_year_month_day(c: Column) -> Column:
    """``2021-3-7`` or ``2021-03-07`` to a date; impossible dates and other text give null."""
    def part(i):
        return F.regexp_extract(c, YEAR_MONTH_DAY, i)

    return F.when(c.rlike(YEAR_MONTH_DAY), _ymd(part(1), part(2), part(3)))
