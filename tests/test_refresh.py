"""Marts refreshed file by file equal those of one run over everything."""

from __future__ import annotations

import pytest

from loyalflow.plans import marts, refresh
from loyalflow.sources.tables import read_table, table_path


def _same(a, b):
    assert a.columns == b.columns and dict(a.dtypes) == dict(b.dtypes)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_refreshes_equal_a_full_run(spark, sf001, tmp_path, monkeypatch):
    source, root, whole = (str(tmp_path / name) for name in ("source", "root", "whole"))
    parts = {name: read_table(spark, sf001, name).randomSplit([1.0, 2.0, 1.0], seed=3) for name in refresh.FEEDS}
    for name in ("members", "promotions"):
        read_table(spark, sf001, name).write.parquet(table_path(source, name))

    def land(name, turn):
        parts[name][turn].coalesce(1).write.mode("append").parquet(table_path(source, name))

    land("purchases", 0)  # no deliveries yet
    assert len(refresh.refresh_marts(spark, source, root)) == 1
    kpis = refresh.read_refreshed(spark, root, "global_kpis").collect()
    for name, turn in (("deliveries", 0), ("deliveries", 1), ("purchases", 1)):
        land(name, turn)

    # The refresh fails near its end: nothing changes, and the next one reads the files again.
    with monkeypatch.context() as broken:
        broken.setattr(refresh.kpis, "kpi_record", lambda row: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_marts(spark, source, root)
    assert refresh.read_refreshed(spark, root, "global_kpis").collect() == kpis
    assert len(refresh.refresh_marts(spark, source, root)) == 3
    for name in refresh.FEEDS:
        land(name, 2)
    assert len(refresh.refresh_marts(spark, source, root)) == 2
    assert refresh.refresh_marts(spark, source, root) == []

    marts.write_marts(spark, source, whole)
    for name in marts.MARTS:
        _same(refresh.read_refreshed(spark, root, name), marts.read_mart(spark, whole, name))
    figures = {tuple(row[:3]): row["value"] for row in refresh.report_figures(spark, root).collect()}
    assert figures["funnel", "Transaction Made", "count"] == read_table(spark, sf001, "purchases").count()
