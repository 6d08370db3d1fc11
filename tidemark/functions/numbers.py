"""Numeric coercion and exact decimal rounding.

Reports round means, sums and shares half away from zero *as if computed
exactly in decimal*.  Floating-point means can land on the wrong side of a
rounding boundary, and their value depends on summation order, so these
builders sum exact decimals and round once, at the end, which gives the same
answer however Spark splits the work.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a decimal number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.  NaN, Infinity, hex and
# suffixed forms such as "1d" are not numbers here.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_decimal_text(c: Column) -> Column:
    """True when the text holds a decimal number (null stays null)."""
    return c.rlike(DECIMAL_TEXT)


def coerce_number(c: Column) -> Column:
    """Text cell -> double; null, NaN and any other text become null."""
    return F.when(is_decimal_text(c), c.try_cast("double"))


def weather_code_value(c: Column) -> Column:
    """Weather code cell -> bigint truncated toward zero; missing becomes -1."""
    return F.coalesce(coerce_number(c).try_cast("bigint"), F.lit(-1).cast("bigint"))


def half_even_2dp(x: Column) -> Column:
    """Round half to even at 2 decimals by scaling, as array libraries do.

    Adding 0.0 turns a negative zero into zero.
    """
    return F.rint(x * 100.0) / 100.0 + F.lit(0.0)


# Holds every reading with up to 18 decimals below 10**20.
_EXACT = "decimal(38,18)"


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for integers with b > 0.

    a - pmod(a, b) is an exact multiple of b, so the decimal quotient is an
    integer and no intermediate rounding can move it.
    """
    multiple = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return (multiple / b.cast("decimal(38,0)")).cast("decimal(38,0)")


def _round_ratio(num: Column, den: Column, digits: int) -> Column:
    """round_half_away(num / den, digits) for integer num and positive integer den."""
    p = 10**digits
    mag = _floor_div(F.abs(num) * (2 * p) + den, den * 2)
    return F.signum(num) * mag.cast("double") / float(p) + F.lit(0.0)


def _rounded(exact: Column, x: Column, plain: Column, digits: int) -> Column:
    """Round ``exact``, or ``plain`` where a value of ``x`` or their sum is too large for a decimal."""
    fits = (F.count(x) == F.count(x.try_cast(_EXACT))) & exact.isNotNull()
    return F.when(fits, F.round(exact, digits).cast("double")).otherwise(F.round(plain, digits))


def exact_mean(x: Column, digits: int) -> Column:
    """Aggregate: mean of non-null ``x`` rounded half away from zero to ``digits``.

    Null when every input is null.
    """
    total = F.try_sum(x.try_cast(_EXACT))
    return F.when(F.count(x) > 0, _rounded(F.try_divide(total, F.count(x)), x, F.avg(x), digits))


def exact_sum(x: Column, digits: int) -> Column:
    """Aggregate: sum of non-null ``x`` rounded half away from zero to ``digits``.

    Null when every input is null.
    """
    return _rounded(F.try_sum(x.try_cast(_EXACT)), x, F.sum(x), digits)


def stored_total(x: Column) -> Column:
    """Aggregate: what ``exact_mean`` and ``exact_sum`` need of ``x``, to be stored and added up later.

    ``exact`` is null where a value or the sum is too large for a decimal.
    """
    exact, n = F.try_sum(x.try_cast(_EXACT)), F.count(x)
    complete = n == F.count(x.try_cast(_EXACT))
    zero = F.lit(0).cast(_EXACT)
    return F.struct(
        F.when(complete, F.when(n > 0, exact).otherwise(zero)).alias("exact"),
        F.coalesce(F.sum(x), F.lit(0.0)).alias("plain"),
        n.alias("n"),
    )


def _rounded_parts(part: Column, digits: int, mean: bool) -> Column:
    n, exact = F.sum(part["n"]), F.try_sum(part["exact"])
    complete = (F.count(part["exact"]) == F.count(part["n"])) & exact.isNotNull()
    plain = F.sum(part["plain"])
    if mean:
        exact, plain = F.try_divide(exact, n), F.try_divide(plain, n)
    rounded = F.when(complete, F.round(exact, digits).cast("double")).otherwise(F.round(plain, digits))
    return F.when(n > 0, rounded)


def mean_of_totals(part: Column, digits: int) -> Column:
    """Aggregate over ``stored_total`` values: equals ``exact_mean`` over all their rows."""
    return _rounded_parts(part, digits, mean=True)


def sum_of_totals(part: Column, digits: int) -> Column:
    """Aggregate over ``stored_total`` values: equals ``exact_sum`` over all their rows."""
    return _rounded_parts(part, digits, mean=False)


def rounded_share_pct(part: Column, whole: Column, digits: int = 1) -> Column:
    """100 * part / whole rounded half away from zero, exactly, for counts."""
    return F.when(whole > 0, _round_ratio(part * 100, whole, digits))
