"""Deterministic calendar terms used as regression features.

Day of week uses Monday = 0 (``weekday``), and Fourier terms use the elapsed
fraction of the month or year, so the same date always gives the same row of
features whatever series it belongs to.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January..December, mapped to 1..12.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June",
               "July", "August", "September", "October", "November", "December"]


def month_number(name) -> Column:
    """Exact English month name to 1..12; any other spelling gives null."""
    name_col = F.col(name) if isinstance(name, str) else name
    pairs = []
    for i, m in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(m), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), name_col).cast("int")


def days_in_month(d) -> Column:
    d = F.col(d) if isinstance(d, str) else d
    return F.dayofmonth(F.last_day(d))


def days_in_year(d) -> Column:
    d = F.col(d) if isinstance(d, str) else d
    return F.dayofyear(F.make_date(F.year(d), F.lit(12), F.lit(31)))


def month_fraction(d) -> Column:
    """(day of month - 1) / days in month."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.dayofmonth(d) - 1) / days_in_month(d)


def year_fraction(d) -> Column:
    """(day of year - 1) / days in year."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.dayofyear(d) - 1) / days_in_year(d)


def fourier_pair(fraction: Column, order: int) -> tuple[Column, Column]:
    angle = F.lit(2.0 * math.pi * order) * fraction
    return F.sin(angle), F.cos(angle)


def dow_monday0(d) -> Column:
    """Day of week, Monday = 0 .. Sunday = 6."""
    d = F.col(d) if isinstance(d, str) else d
    return F.weekday(d)


def seasonal_design(date_col: str, t: Column, monthly_order: int = 4, dow_dropped: int = 0) -> dict[str, Column]:
    """Constant, trend, day-of-week indicators (one dropped), monthly Fourier pairs, New Year flag."""
    cols: dict[str, Column] = {"const": F.lit(1.0), "t": t.cast("double")}
    dow = dow_monday0(date_col)
    for k in range(7):
        if k != dow_dropped:
            cols[f"dow_{k}"] = (dow == k).cast("double")
    frac = month_fraction(date_col)
    for k in range(1, monthly_order + 1):
        s, c = fourier_pair(frac, k)
        cols[f"m_sin_{k}"] = s
        cols[f"m_cos_{k}"] = c
    cols["new_year"] = ((F.month(date_col) == 1) & (F.dayofmonth(date_col) == 1)).cast("double")
    return cols
