"""Ingesting raw table files: declared types, quarantine and load reports.

Loaders read each raw file with its declared schema and refuse a file whose
stored types differ. The transport loader evaluates every single-row rule of
the schema: clean rows become the table, and the others go to a quarantine
folder with the names of the rules they break. Key, unique-key and reference
findings concern several rows at once; they are reported beside the tables, not
quarantined. A rerun replaces its outputs.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from waybill.operators.integrity import broken_rules
from waybill.sources.schemas import SALES_TABLES, TRANSPORT_TABLES, schema_of
from waybill.sources.tables import read_table, table_path
from waybill.sources.writes import write_output


class LoadMismatch(RuntimeError):
    """The rows written do not add up to the rows read."""


def each_table(tables: tuple[str, ...], job):
    """Run ``job(table)`` for every table, submitting the independent Spark jobs from a few threads
    so the scheduler can overlap them; results come back in table order."""
    with ThreadPoolExecutor(max_workers=max(1, min(len(tables), 6))) as pool:
        return list(pool.map(job, tables))


def load_tables(spark: SparkSession, base_dir: str, out_dir: str, tables: tuple[str, ...] = SALES_TABLES) -> DataFrame:
    """Copy raw tables unchanged into ``out_dir`` with declared types, where all reports can read them.

    Returns ``(table_name, rows_read, rows_written)``; rows_read counts the
    source, rows_written the stored output.
    """
    def load(name: str) -> tuple[str, int, int]:
        src = read_table(spark, base_dir, name, strict=True)
        path = table_path(out_dir, name)
        write_output(src, path)
        return name, src.count(), spark.read.parquet(path).count()

    rows = each_table(tables, load)
    for name, read, written in rows:
        if read != written:
            raise LoadMismatch(f"{name}: {written} rows stored, source has {read}")
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")


def _quarantine(out_dir: str) -> str:
    return os.path.join(out_dir, "quarantine")


def read_clean(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The clean rows of a table written by :func:`load_with_quarantine`."""
    return read_table(spark, out_dir, table)


def read_quarantined(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The quarantined rows of a table, with the names of the rules each breaks."""
    schema = StructType(schema_of(table).fields).add("broken_rules", ArrayType(StringType()))
    return spark.read.schema(schema).parquet(table_path(_quarantine(out_dir), table))


def load_with_quarantine(spark: SparkSession, base_dir: str, out_dir: str, rules_of,
                         tables: tuple[str, ...] = TRANSPORT_TABLES) -> DataFrame:
    """Load tables, keeping rows that break a single-row rule in a quarantine folder of their own.

    ``rules_of(table)`` gives the table's row rules. Clean rows have the
    declared columns only. Returns ``(table_name, rows_read, rows_written,
    rows_quarantined)`` counted from the written outputs; raises
    :class:`LoadMismatch` if they do not add up to the rows of the source.
    """
    def load(name: str) -> tuple[str, int, int, int]:
        src = read_table(spark, base_dir, name, strict=True)
        flagged = src.withColumn("broken_rules", broken_rules(rules_of(name)))
        broken = F.size("broken_rules") > 0
        write_output(flagged.where(~broken).drop("broken_rules"), table_path(out_dir, name))
        write_output(flagged.where(broken), table_path(_quarantine(out_dir), name))
        return (name, src.count(), read_clean(spark, out_dir, name).count(),
                read_quarantined(spark, out_dir, name).count())

    rows = each_table(tables, load)
    for name, read, written, quarantined in rows:
        if read != written + quarantined:
            raise LoadMismatch(f"{name}: {written + quarantined} rows stored, source has {read}")
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint")
