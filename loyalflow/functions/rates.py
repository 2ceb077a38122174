"""Percentages and the two one-decimal rounding rules used by the reports.

Two rules coexist because two displays round differently:

* ``round_scaled_half_even``: multiply by ten in double, round to the nearest integer with
  halves to even, divide by ten. 1 completion in 16 (6.25) gives 6.2; 3 in 2000 (0.15)
  gives 0.2 because 0.15 * 10 is exactly 1.5 in double.
* ``round_exact_half_even``: round the exact binary value of the double to one decimal,
  halves to even. 0.15 is stored as 0.1499999..., so it gives 0.1. ``format_number`` rounds
  the exact binary value (java.text.DecimalFormat, HALF_EVEN).

Spark's ``round`` (half up) and ``bround`` (via the shortest decimal string) match neither.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` in double, NULL when ``whole`` is 0 (ANSI-safe division)."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def pct_or_zero(part: Column, whole: Column) -> Column:
    """``pct`` with 0.0 in place of NULL, for rates over an empty set."""
    return F.coalesce(pct(part, whole), F.lit(0.0))


def round_scaled_half_even(x: Column) -> Column:
    """One decimal: ``rint(x * 10) / 10``."""
    return F.rint(x * F.lit(10.0)) / F.lit(10.0)


def round_exact_half_even(x: Column) -> Column:
    """One decimal by the exact binary value of ``x``, halves to even."""
    return F.regexp_replace(F.format_number(x, 1), ",", "").cast("double")
