"""Typed readings of raw text cells.

Every raw feed column arrives as text. These helpers turn a text column into a
date, a money amount or a clock time with built-in Spark expressions only, so
they stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Accepted date layouts of the bank feed.
ISO_DATE = r"^\d{4}-\d{1,2}-\d{1,2}$"
US_DATE = r"^(\d{1,2}/\d{1,2})/(\d{2}|\d{4})$"

# Two-digit years up to this value are read as 20xx, above it as 19xx.
SHORT_YEAR_PIVOT = "68"

# A signed decimal number with at most two fraction digits.
PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})$"

# A clock time HH:MM:SS on a 24-hour clock.
CLOCK_TIME = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"


def parse_date(col: Column | str) -> Column:
    """Parse a feed date cell: ISO y-m-d, else m/d/yy, else m/d/yyyy; anything else is null.

    Impossible calendar dates (Feb 30, month 13) give null. The cell is not trimmed.
    """
    c = F.col(col) if isinstance(col, str) else col
    day = F.regexp_extract(c, US_DATE, 1)  # and month, as m/d
    year = F.regexp_extract(c, US_DATE, 2)
    century = F.when(F.length(year) == 4, "").when(year <= SHORT_YEAR_PIVOT, "20").otherwise("19")
    us = F.concat(century, year, F.lit("-"), F.translate(day, "/", "-"))
    return F.when(c.contains("/"), us.try_cast("date")).otherwise(parse_iso_date(c))


def parse_iso_date(col: Column | str) -> Column:
    """Parse only the ISO y-m-d layout (one- or two-digit month and day)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, ISO_DATE, 0).try_cast("date")


def parse_plain_decimal(col: Column | str) -> Column:
    """Read text that is already a plain signed decimal (no '$' or ',') as money, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(MONEY))


def parse_money(col: Column | str) -> Column:
    """Read feed money text: drop every ',' and '$', then require a plain signed decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return parse_plain_decimal(F.regexp_replace(c, r"[,$]", ""))


def parse_clock_time(col: Column | str) -> Column:
    """Keep a time cell only when it is a valid HH:MM:SS clock time."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(CLOCK_TIME), c)


def week_start_sunday(col: Column | str) -> Column:
    """First day of the week containing the date, weeks starting on Sunday."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_sub(c, F.dayofweek(c) - 1)


def money_text(col: Column | str) -> Column:
    """Money as text with exactly two decimals, e.g. '-12.30'."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY).cast("string")
