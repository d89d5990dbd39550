"""Arithmetic helpers: seconds between timestamps and exact rounding.

Ratios of counts and means of whole seconds are rounded half up by integer
arithmetic, so the result does not depend on how a double happens to represent
the exact quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (NULL if either is NULL)."""
    return F.unix_seconds(col(end)) - F.unix_seconds(col(start))


def _dec(x: Column) -> Column:
    return x.cast("decimal(20,0)")


def _div_half_up(num: Column, den: Column) -> Column:
    """round(num / den) half away from zero for integral num and positive den."""
    q = F.floor((_dec(F.abs(num)) * 2 + _dec(den)) / (_dec(den) * 2)).cast("long")
    return F.when(num < 0, -q).otherwise(q)


def ratio(num: Column | str, den: Column | str, digits: int = 4,
          on_zero: Column | float | None = 0.0) -> Column:
    """num / den rounded half up to ``digits`` decimals; ``on_zero`` when den is 0.

    Both operands are counts or other integers. The quotient is formed exactly:
    floor((2 * num * 10^d + den) / (2 * den)) / 10^d.
    """
    n, d = col(num).cast("long"), col(den).cast("long")
    scale = 10 ** digits
    q = (F.floor((_dec(n) * (2 * scale) + _dec(d)) / (_dec(d) * 2)).cast("long")
         / F.lit(float(scale)))
    zero = on_zero if isinstance(on_zero, Column) else F.lit(on_zero).cast("double")
    return F.when(d == 0, zero).otherwise(q)


def mean_half_up(total: Column | str, n: Column | str) -> Column:
    """Mean of integers rounded half up to a whole number, as a double."""
    t, c = col(total).cast("long"), col(n).cast("long")
    return F.when(c > 0, _div_half_up(t, c).cast("double"))


def round_half_up(x: Column | str, digits: int = 0) -> Column:
    """Half-up rounding of a double through its decimal form."""
    return F.round(col(x).cast("decimal(38,12)"), digits).cast("double")


def round_half_even(x: Column | str, digits: int = 0) -> Column:
    """Half-to-even rounding of a double."""
    return F.bround(col(x), digits).cast("double")


def not_null_or(x: Column | str, default) -> Column:
    return F.coalesce(col(x), F.lit(default))


def digits_removed(x: Column | str) -> Column:
    return F.regexp_replace(col(x), "[0-9]", "")


def empty_to_null(x: Column | str) -> Column:
    c = col(x)
    return F.when(c != "", c)
