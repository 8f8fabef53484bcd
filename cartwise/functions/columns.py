"""Shared column expressions.

Everything here is a composition of built-in ``pyspark.sql.functions`` so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last day covered by the purchase data; later basket dates are errors.
CUTOFF_DATE = datetime.date(2019, 6, 19)

# Leading or trailing Unicode white space (tabs, line breaks, no-break and em
# spaces included). Java's (?U) flag makes \s follow the Unicode definition.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def rnd(col: Column, digits: int) -> Column:
    """Round a double half away from zero as round(x * 10^d) / 10^d.

    Scaling first, in double precision, makes 0.575 round to 0.57 the way a
    binary float really lies, instead of to its printed decimal form.
    """
    scale = float(10 ** digits)
    return F.round(col.cast("double") * F.lit(scale), 0) / F.lit(scale)


def utrim(col: Column) -> Column:
    """Strip surrounding Unicode white space (``trim`` keeps tabs)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def sunday_week(date: Column) -> Column:
    """Week of year with weeks starting on Sunday; days before the first
    Sunday of the year are week 0 (2019-01-01 is week 0, 2018-12-31 week 52)."""
    return F.floor((F.dayofyear(date) + F.lit(7) - F.dayofweek(date)) / F.lit(7)).cast("long")


def week_start(date: Column) -> Column:
    """The Sunday on or before ``date``."""
    return F.date_sub(date, F.dayofweek(date) - F.lit(1))


def day_name(date: Column) -> Column:
    """Full English day name, e.g. ``Saturday``."""
    return F.date_format(date, "EEEE")


def line_key(customer_id: Column, product_id: Column, basket_date: Column) -> Column:
    """Surrogate key of a purchase line: hex MD5 of 'customer-product-date'.
    Lines that lack one of the three are dropped before they get a key."""
    return F.md5(F.concat_ws("-", *[c.cast("string") for c in (customer_id, product_id, basket_date)]))


def utc_date(time: Column) -> Column:
    """The day in UTC on which ``time`` lies, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))
