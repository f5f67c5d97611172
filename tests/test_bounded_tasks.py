"""Large tables are dealt over more partitions, so that one task's groups stay few, with the same results."""

from __future__ import annotations

from waybill.operators import integrity
from waybill.plans import sales


def _plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_keys_of_large_tables_are_counted_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(integrity, "ROWS_PER_COUNT", 1)
    rows = [(i, i, 1) for i in range(100)] + [(7, 200, 1), (300, 5, 1), (None, None, 1)]
    found = integrity.key_findings(spark.createDataFrame(rows, "id int, a int, b int"), "t", "id", [("u", ["a", "b"])])
    assert "hashpartitioning(id" in _plan(found) and ", 103)" in _plan(found)
    assert {(r.rule, r.item, r.row_count) for r in found.collect()} == {
        ("primary_key", "7", 2), ("primary_key", None, 1), ("u", "5|1", 2)}


def test_orders_are_paired_in_more_partitions(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sales, "ITEMS_PER_PARTITION", 1)
    lines = spark.range(60).selectExpr("cast(id div 2 as int) orderid", "cast(id % 2 as int) productid")
    lines.write.parquet(str(tmp_path / "order_details.parquet"))
    pairs = sales.products_bought_together(spark, str(tmp_path))
    assert ", 60)" in _plan(pairs)
    assert [tuple(r) for r in pairs.collect()] == [(0, 1, 30, 1.0)]
