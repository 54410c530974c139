"""Date expressions: month keys and the export's ``Mon-YY`` dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")

# Two-digit years from this value up mean 19YY; below it 20YY.
CENTURY_PIVOT = 69


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")


def month_index(d: Column) -> Column:
    """year * 12 + month: a month counter that ignores the day."""
    return F.year(d) * 12 + F.month(d)


def parse_month_year(text: Column) -> Column:
    """``Dec-11`` to 2011-12-01: month abbreviation in any case, two-digit year, day 1.

    Years from 69 to 99 are 19YY, others 20YY. Any other text (``Dec-2011``,
    padded values) gives NULL.
    """
    pattern = r"^([A-Za-z]{3})-([0-9]{2})$"
    mon = F.lower(F.regexp_extract(text, pattern, 1))
    yy = F.regexp_extract(text, pattern, 2)
    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS)
                            for x in (F.lit(m), F.lit(i + 1))])
    month = F.try_element_at(months, mon)
    year_2 = F.when(yy != "", yy.cast("int"))
    year = F.when(year_2 >= CENTURY_PIVOT, year_2 + 1900).otherwise(year_2 + 2000)
    return F.when(text.rlike(pattern) & month.isNotNull(), F.make_date(year, month, F.lit(1)))
