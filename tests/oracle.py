"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
from collections import Counter

import duckdb

from loyalflow.schemas import BASE_TABLES


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in BASE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return columns, rows


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, digits)
    if isinstance(value, int):
        return float(value) if abs(value) < 2**53 else value
    return value


def compare(spark_df, sf_dir: str, sql: str, digits: int = 6, ignore: tuple[str, ...] = ()) -> list[str]:
    """Differences between the Spark rows and the SQL rows as multisets (empty when equal).

    Numbers are compared after rounding to ``digits`` decimals, so a sum taken in another
    order or a quantile off in the last bit still matches.
    """
    want_cols, want_rows = duckdb_rows(sf_dir, sql)
    got_cols = [c for c in spark_df.columns if c not in ignore]
    problems = []
    if [c for c in want_cols if c not in ignore] != got_cols:
        problems.append(f"columns differ: spark {got_cols} sql {want_cols}")
        return problems
    keep = [want_cols.index(c) for c in got_cols]
    got = Counter(tuple(_norm(r[c], digits) for c in got_cols) for r in spark_df.collect())
    want = Counter(tuple(_norm(r[i], digits) for i in keep) for r in want_rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        problems.append(
            f"rows differ ({sum(got.values())} spark vs {sum(want.values())} sql); "
            f"only in spark: {extra}; only in sql: {missing}"
        )
    return problems
