"""Rounding and numeric parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Scale, round half to even, scale back: the rounding of numpy/pandas on doubles."""
    scale = float(10 ** digits)
    return F.rint(_col(c).cast("double") * scale) / scale


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round halves away from zero, exactly, in decimal arithmetic; returns a double."""
    return F.round(_col(c).cast("decimal(38,12)"), digits).cast("double")


def ratio_half_up(numerator: Column | str, divisor: int | float, digits: int) -> Column:
    """``numerator / divisor`` rounded half away from zero, computed exactly in decimal."""
    q = _col(numerator).cast("decimal(30,0)") / F.lit(divisor).cast("decimal(30,6)")
    return F.round(q, digits).cast("double")


def parse_decimal_text(c: Column | str) -> Column:
    """Text with optional surrounding blanks read as a plain decimal number, else NULL.

    Only sign, digits and one decimal point are accepted: placeholders such as ``x`` or
    ``-`` and texts like ``NaN`` or ``1e3`` give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.cast("double"))
