"""Ratio and rounding expressions with the business rules for zero and NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double; NULL when the denominator is 0 or NULL.

    Both sides are cast to double before dividing, so the result does not
    depend on decimal scale rules.
    """
    n, d = _col(num), _col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double; 0 when the denominator is 0 or NULL.

    A NULL numerator over a valid denominator stays NULL.
    """
    n, d = _col(num), _col(den)
    return F.when(d.isNull() | (d == 0), F.lit(0.0)).otherwise(n.cast("double") / d.cast("double"))


def round_money(c: Column | str, scale: int = 2, precision: int = 18) -> Column:
    """Round half away from zero to ``scale`` places as ``decimal(precision, scale)``."""
    return F.round(_col(c), scale).cast(f"decimal({precision},{scale})")


def count_true(c: Column | str) -> Column:
    """Number of rows where a flag is true; NULL counts as not."""
    return F.count_if(F.coalesce(_col(c), F.lit(False)))
