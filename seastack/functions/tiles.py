"""Chunk (tile) indices of axis values in a chunked array store.

An arithmetic axis is cut into runs of `length` steps; a geometric axis (used
for depth) grows its chunks by `factor` away from a reference coordinate.
The same indices give partition keys that keep neighbouring cells together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def arithmetic_tile(v: Column, ref: Column, length: Column | float, step: Column | float) -> Column:
    """floor((v - ref) / (length * step))."""
    return F.floor((v - ref) / (F.lit(length) * F.lit(step))).cast("long")


def geometric_tile(v: Column, ref: Column | float, length: Column | float, factor: Column | float | None) -> Column:
    """Symmetric geometric chunk index around `ref`.

    With d = |v - ref|: 0 when d < length; floor(d / length) when the factor
    is 1 or absent; else ceil(ln(d / length) / ln(factor)); negated below ref.
    """
    ref = F.lit(ref) if not isinstance(ref, Column) else ref
    length = F.lit(length) if not isinstance(length, Column) else length
    fac = F.lit(factor) if not isinstance(factor, Column) else factor
    d = F.abs(v - ref)
    plain = F.floor(d / length)
    grown = F.ceil(F.log(d / length) / F.log(fac))
    idx = (
        F.when(d < length, F.lit(0))
        .when(fac.isNull() | (fac == 1), plain)
        .otherwise(grown)
    ).cast("long")
    return F.when(v < ref, -idx).otherwise(idx)
