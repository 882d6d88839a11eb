"""Numeric helpers shared by the statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: Column | str) -> Column:
    """Round half away from zero to two decimals, as a DOUBLE; NaN stays NaN."""
    return F.round(_col(c).cast("double"), 2)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, other values pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def zero_if_missing(c: Column | str, dtype: str = "double") -> Column:
    """NULL or NaN becomes 0, cast to ``dtype``."""
    c = _col(c)
    return F.when(c.isNull() | F.isnan(c), F.lit(0)).otherwise(c).cast(dtype)


def time_recovered(dep: Column | str, arr: Column | str) -> Column:
    """Minutes made up between departure and arrival; NULL propagates."""
    return _col(dep).cast("double") - _col(arr).cast("double")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a DOUBLE, NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
