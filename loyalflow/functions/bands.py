"""Interval binning and label order, as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the left-closed interval ``[edges[i], edges[i+1])`` holding ``value``.

    Values outside the outer edges, and NULL, get NULL: the last band is bounded.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need exactly one more edge than labels")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        test = (value >= F.lit(lo)) & (value < F.lit(hi))
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr


def label_position(label: Column, labels: Sequence[str]) -> Column:
    """Position 1..n of ``label`` in ``labels``; NULL for anything else."""
    expr = None
    for i, name in enumerate(labels, start=1):
        test = label == F.lit(name)
        expr = F.when(test, F.lit(i)) if expr is None else expr.when(test, F.lit(i))
    return expr.cast("int")
