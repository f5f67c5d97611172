"""Build small table folders from hand-written rows."""

from __future__ import annotations

import os

from waybill.sources.schemas import ALL_DDL, columns_of, schema_of


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame of ``table`` from dicts; absent columns are NULL."""
    cols = columns_of(table)
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema_of(table))


def write_tables(spark, folder: str, **tables: list[dict]) -> str:
    """Write every table (empty unless given) as ``<folder>/<name>.parquet``; returns ``folder``."""
    for name in ALL_DDL:
        frame(spark, name, tables.get(name, [])).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
