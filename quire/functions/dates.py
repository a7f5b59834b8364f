"""Order dates written day, month abbreviation, year: ``05-Mar-2009``.

A value is valid when it is exactly two digits, a hyphen, an English three-letter month
abbreviation in any case, a hyphen and four digits, and names a real calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MONTH_YEAR = r"\A[0-9]{2}-(?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{4}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_day_month_year(col: Column | str) -> Column:
    """The parsed DATE, or NULL when the text is not a valid day-month-year date."""
    c = _c(col)
    # try_to_date rejects impossible days (31-Feb) and reads month names in any case.
    return F.when(F.coalesce(c.rlike(DAY_MONTH_YEAR), F.lit(False)), F.try_to_date(c, "dd-MMM-yyyy"))


def valid_day_month_year(col: Column | str) -> Column:
    return parse_day_month_year(col).isNotNull()
