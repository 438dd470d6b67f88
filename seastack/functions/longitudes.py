"""Longitude arithmetic.

Longitudes are compared modulo 360. The modulus is taken in decimal so that
350.16 maps to -9.84 exactly rather than to -9.839999999999918.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,18)"


def _as_decimal(c: Column) -> Column:
    # The shortest text of the double is the value the user typed.
    return c.cast("string").cast(_EXACT)


def longitude_lower(c: Column) -> Column:
    """Map a longitude into [-180, 180)."""
    d = _as_decimal(c)
    return (F.pmod(d + F.lit(180), F.lit(360)) - F.lit(180)).cast("double")


def longitude_upper(c: Column) -> Column:
    """Map a longitude into (-180, 180], as used for upper bounds."""
    d = _as_decimal(c)
    return (F.lit(180) - F.pmod(F.lit(180) - d, F.lit(360))).cast("double")


def longitude_lower_value(x: float | None) -> float | None:
    """Driver-side twin of `longitude_lower` for a single request bound."""
    if x is None:
        return None
    from decimal import Decimal

    m = (Decimal(repr(float(x))) + 180) % 360
    if m < 0:
        m += 360
    return float(m - 180)


def longitude_upper_value(x: float | None) -> float | None:
    """Driver-side twin of `longitude_upper` for a single request bound."""
    if x is None:
        return None
    from decimal import Decimal

    m = (180 - Decimal(repr(float(x)))) % 360
    if m < 0:
        m += 360
    return float(180 - m)
