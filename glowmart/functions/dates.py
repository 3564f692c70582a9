"""Displayed review dates, relative ('3 days ago') or absolute ('5 Feb 2025')."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from glowmart.functions.names import _col

DAYS_AGO = r"(\d+) days ago"
HOURS_AGO = r"\d+ hours ago"
# Absolute dates: one or two day digits, an English month abbreviation as
# written, a four-digit year.
ABSOLUTE_DATE = r"^\d{1,2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4}\z"
ABSOLUTE_FORMAT = "d MMM yyyy"
EARLIEST_DATE = "0001-01-01"


def review_date(text, as_of) -> Column:
    """Date text to a date, relative forms counted back from ``as_of``.

    'a day ago' is as_of - 1, 'N days ago' is as_of - N, 'N hours ago' is
    as_of; otherwise the text must be an absolute date naming a real day.
    Anything else ('an hour ago', '1 day ago', '31 Feb 2025') is NULL.
    """
    t, as_of = _col(text), _col(as_of)
    n = F.regexp_extract(t, DAYS_AGO, 1).try_cast("int")
    in_range = n.isNotNull() & (n <= F.datediff(as_of, F.lit(EARLIEST_DATE).cast("date")))
    absolute = F.when(t.rlike(ABSOLUTE_DATE), F.try_to_date(t, ABSOLUTE_FORMAT))
    return (
        F.when(t.contains("a day ago"), F.date_sub(as_of, 1))
        .when(t.rlike(DAYS_AGO), F.when(in_range, F.date_sub(as_of, n)))
        .when(t.rlike(HOURS_AGO), as_of)
        .otherwise(absolute)
    )
