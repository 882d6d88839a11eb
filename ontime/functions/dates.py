"""Date helpers for the flight date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ontime.schemas import FL_DATE_FORMAT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_flight_date(c: Column | str, fmt: str = FL_DATE_FORMAT) -> Column:
    """Parse text such as ``3/7/2021 12:00:00 AM`` into a DATE.

    Text that does not match the format exactly (surrounding spaces, a
    missing seconds field, ISO dates, impossible calendar dates, header
    text) gives NULL instead of failing the job.
    """
    return F.try_to_date(_col(c), fmt)


def unix_day(c: Column | str) -> Column:
    """Days since 1970-01-01 of a DATE, used to order dates inside structs."""
    return F.unix_date(_col(c))


def year_month_label(year: Column | str, month: Column | str) -> Column:
    """Unpadded label such as ``2022-1``; NULL when either part is NULL.

    The label is for display only: sort on the numeric year and month.
    """
    return F.concat(_col(year).cast("string"), F.lit("-"), _col(month).cast("string"))
