"""Scalar column helpers: region names, money, dates, roles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def region_name(c: str | Column = "region") -> Column:
    """Trimmed, each word capitalised and the rest lower case: '  NORTH america' -> 'North America'."""
    return F.initcap(F.trim(col(c)))


def cents_half_up(c: str | Column, precision: int = 10) -> Column:
    """Round a decimal half-up to cents; null if it does not fit decimal(precision, 2)."""
    return F.round(col(c), 2).try_cast(f"decimal({precision},2)")


def as_printed(c: str | Column) -> Column:
    """A double as the decimal it prints as (2.675 stays 2.675); null from ten billion on.

    Times a decimal(10,0) it still fits 38 digits, so such a product is exact.
    """
    return col(c).cast("string").try_cast("decimal(27,17)")


def printed_price(c: str | Column, precision: int = 10) -> Column:
    """A double price taken as printed, rounded half-up to cents."""
    return cents_half_up(as_printed(c), precision)


def average_half_up(total: str | Column, count: str | Column) -> Column:
    """total / count rounded half-up to cents, exactly, as decimal(38,2).

    Works on whole cents with integral division, so the quotient is never
    rounded twice.  Null when count is 0 or null, or total is null.
    """
    cents = (col(total) * 100).cast("decimal(38,0)")
    n = col(count)
    whole = F.call_function("div", F.abs(cents) * 2 + n, n * 2)
    signed = F.when(cents < 0, -whole).otherwise(whole)
    return F.when((n > 0) & cents.isNotNull(),
                  (signed.cast("decimal(38,0)") / 100).cast("decimal(38,2)"))


def minute_of(ts: str | Column) -> Column:
    """A timestamp_ntz cut to its minute.

    The seconds are subtracted because date_trunc goes through the session's
    time zone, which moves wall-clock times that a clock change skips.
    """
    return col(ts) - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), col(ts)))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970 of a timestamp_ntz, whatever the session's time zone."""
    since = col(ts) - F.lit("1970-01-01").cast("timestamp_ntz")
    day, hour, minute, second = (F.extract(F.lit(unit), since) for unit in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return ((day.cast("long") * 24 + hour) * 60 + minute) * 60_000_000 + (second * 1_000_000).cast("long")


def masked(c: str | Column, role: str, hidden_from: tuple[str, ...] = ("DEVELOPER",)) -> Column:
    """Null for the listed roles (trimmed, case-insensitive), the value otherwise; keeps the type."""
    value = col(c)
    if role.strip().upper() in {r.strip().upper() for r in hidden_from}:
        return F.when(F.lit(False), value)
    return value
