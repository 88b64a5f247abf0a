"""Calendar-month keys for the text `month` column of the monthly table.

Month values are stored as text.  A value counts as a month only when it
reads YYYY-M or YYYY-MM with a month from 1 to 12; anything else (NULL,
`2026-13`, surrounding blanks) has no key and is left out of ordered
analyses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, a dash, then month 1-12 with an optional leading zero.
MONTH_PATTERN = r"^([0-9]{4})-(0?[1-9]|1[0-2])$"


def month_index(c: Column) -> Column:
    """Months since year 0 (year * 12 + month - 1), or NULL when the text is not a month."""
    year = F.regexp_extract(c, MONTH_PATTERN, 1)
    month = F.regexp_extract(c, MONTH_PATTERN, 2)
    return F.when(
        c.rlike(MONTH_PATTERN), year.cast("int") * 12 + month.cast("int") - 1
    )


def month_label(index: Column) -> Column:
    """`YYYY-MM` text for a month index."""
    year = F.floor(index / 12).cast("int")
    month = (index - year * 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)


def month_of(d: Column) -> Column:
    """Month index of a date or timestamp."""
    return F.year(d) * 12 + F.month(d) - 1


def month_start(index: Column) -> Column:
    """First day of a month index, as a date."""
    year = F.floor(index / 12).cast("int")
    month = (index - year * 12 + 1).cast("int")
    return F.make_date(year, month, F.lit(1))
