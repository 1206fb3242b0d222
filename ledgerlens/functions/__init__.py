"""Column helpers: calendar periods, exact rounding and strict parsing.

All helpers return Spark Columns built from built-in expressions, so they
stay inside whole-stage code generation.
"""

from ledgerlens.functions.columns import (
    as_of_date,
    is_open,
    meets_slo,
    month_start,
    quarter_start,
    ratio_pct,
    round_half_up,
    strict_amount,
    strict_date,
    strict_decimal,
    too_long,
    utc_date,
)

__all__ = [
    "as_of_date",
    "is_open",
    "meets_slo",
    "month_start",
    "quarter_start",
    "ratio_pct",
    "round_half_up",
    "strict_amount",
    "strict_date",
    "strict_decimal",
    "too_long",
    "utc_date",
]
