"""Exact decimal ratios.

Rates are reported to four places, rounded half away from zero from the exact
quotient. Dividing doubles, or rounding a decimal quotient that Spark already
rounded to a fixed scale, can land on the wrong side of a half; these helpers
work on integers (counts, or money in cents) and are exact for any size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def cents(money: Column) -> Column:
    """A money value with two decimal places as a whole number of cents."""
    return (money.cast("decimal(38,2)") * F.lit(100)).cast(_WIDE)


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for a >= 0, b > 0 whole decimals, without rounding the quotient."""
    return ((a - a % b) / b).cast(_WIDE)


def div_round_half_up(num: Column, den: Column) -> Column:
    """num / den for whole numbers, rounded half away from zero to a whole number (DECIMAL(38,0)).

    NULL when den is 0 or NULL.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    q = _floor_div(F.abs(n) * F.lit(2) + F.abs(d), F.abs(d) * F.lit(2))
    sign = F.signum(n) * F.signum(d)
    return F.when(d != 0, (q * sign.cast("int")).cast(_WIDE))


def ratio4(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to 4 places, as DOUBLE; NULL when den is 0.

    num and den must be whole numbers: counts, or money converted with ``cents``.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    q = div_round_half_up(n * F.lit(10000), d)
    return q.cast("double") / F.lit(10000.0)


def ratio4_from_rates(sum_rates: Column, n_rates: Column) -> Column:
    """Mean of rates already rounded to 4 places, rounded again to 4 places exactly.

    ``sum_rates`` is the sum of the rates in ten-thousandths (whole numbers).
    """
    return ratio4(sum_rates, n_rates.cast(_WIDE) * F.lit(10000))


def to_ten_thousandths(rate: Column) -> Column:
    """A DOUBLE rate that has 4 decimal places as a whole number of ten-thousandths."""
    return F.round(rate * F.lit(10000.0)).cast("long")
