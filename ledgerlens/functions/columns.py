"""Column expressions shared by the reports, checks and loads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens import schema as S


def month_start(col: Column | str) -> Column:
    """First day of the calendar month, as a DATE (NULL stays NULL)."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def quarter_start(col: Column | str) -> Column:
    """First day of the calendar quarter, as a DATE."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "quarter")


def as_of_date(as_of: dt.date | str | None) -> Column:
    """The reporting date: a fixed date if given, else today's date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def is_open(status: Column | str = "status") -> Column:
    """An invoice still owed: status present and not exactly Paid or Rejected."""
    s = F.col(status) if isinstance(status, str) else status
    return s.isNotNull() & ~s.isin("Paid", "Rejected")


def meets_slo(days: Column | str = "days_to_approve",
              target: Column | str = "slo_target_days") -> Column:
    """True when the approval took no longer than its target.

    A missing duration or target is not met, so the flag is never NULL.
    """
    d = F.col(days) if isinstance(days, str) else days
    t = F.col(target) if isinstance(target, str) else target
    return F.coalesce(d <= t, F.lit(False))


def round_half_up(col: Column, digits: int) -> Column:
    """Round half away from zero and return a DOUBLE.

    Spark's ``round`` rounds half away from zero for decimals and for
    doubles (on their shortest decimal form), unlike ``bround``.
    """
    return F.round(col, digits).cast("double")


def ratio_pct(numerator: Column, denominator: Column, digits: int,
              scale: int = 100) -> Column:
    """Exactly rounded ``scale * numerator / denominator`` as a DOUBLE.

    Works on integer or decimal inputs of equal scale with whole-number
    arithmetic, so a value lying exactly halfway rounds away from zero and
    nothing else is rounded on the way. NULL when the denominator is 0 or
    NULL.
    """
    factor = scale * 10 ** digits
    wide = "decimal(38,0)"
    n = (numerator * 100).cast(wide)
    d = (denominator * 100).cast(wide)
    an, ad = F.abs(n), F.abs(d)
    x = an * F.lit(Decimal(2 * factor)) + ad
    y = ad * F.lit(Decimal(2))
    whole = ((x - x % y) / y).cast("decimal(38,0)")
    sign = F.signum(n) * F.signum(d)
    value = whole.cast("double") * sign / F.lit(float(10 ** digits))
    return F.when(d != 0, value)


def strict_date(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD`` naming a real calendar date; anything else is NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_date(t, "yyyy-MM-dd"))


def strict_decimal(text: Column | str, precision: int, scale: int) -> Column:
    """Parse plain decimal text that fits DECIMAL(precision, scale); else NULL.

    Accepts an optional minus, 1 to ``precision - scale`` digits and an
    optional point with 1 to ``scale`` digits. Thousands separators, spaces,
    words and empty text give NULL.
    """
    t = F.col(text) if isinstance(text, str) else text
    whole = precision - scale
    frac = rf"(\.[0-9]{{1,{scale}}})?" if scale else ""
    pattern = rf"^-?[0-9]{{1,{whole}}}{frac}\z"
    return F.when(t.rlike(pattern), t.try_cast(f"decimal({precision},{scale})"))


def strict_amount(text: Column | str) -> Column:
    """Parse an amount: optional minus, 1 to 13 digits, optional 1-2 decimals."""
    return strict_decimal(text, S.MONEY.precision, S.MONEY.scale)


def too_long(col: Column | str, limit: int) -> Column:
    """True when a text value has more than ``limit`` characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.char_length(c) > limit, F.lit(False))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
