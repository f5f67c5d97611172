"""Ingest jobs: load the raw sales and transport files into typed tables."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from waybill.operators.integrity import key_findings
from waybill.plans.audits import (
    AUDIT_FORMATS_SQL, AUDIT_REQUIRED_VALUES_SQL, AUDIT_TEXT_LENGTHS_SQL, AUDIT_VALUE_CHECKS_SQL, CURRENT_YEAR,
    PRIMARY_KEYS, UNIQUE_KEYS, audit_references, row_rules,
)
from waybill.session import output_dir
from waybill.sources.loaders import load_tables, load_with_quarantine
from waybill.sources.schemas import SALES_TABLES, TRANSPORT_TABLES
from waybill.sources.tables import Tables
from waybill.sources.writes import write_output


def load_sales_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the six sales files unchanged (repeated order lines kept) with declared types."""
    return load_tables(spark, base_dir, out_dir or output_dir(spark, "sales-tables"), SALES_TABLES)


LOAD_SALES_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM {t}" for t in SALES_TABLES)


def load_transport_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          current_year: int = CURRENT_YEAR) -> DataFrame:
    """Load the six transport files, quarantining rows that break a single-row rule.

    Writes the tables (clean and quarantined partitions) and, beside them,
    the key and unique-key findings (one aggregation per table) and the
    reference findings over the raw input.
    """
    out = out_dir or output_dir(spark, "transport-tables")
    summary = load_with_quarantine(spark, base_dir, out, lambda t: row_rules(t, current_year), TRANSPORT_TABLES)
    findings = os.path.join(out, "_findings")
    t = Tables(spark, base_dir)
    keys = reduce(lambda a, b: a.unionByName(b), [
        key_findings(t[n], n, PRIMARY_KEYS[n], [(c, cols) for tb, c, cols in UNIQUE_KEYS if tb == n])
        for n in TRANSPORT_TABLES])
    write_output(keys, os.path.join(findings, "keys"))
    write_output(audit_references(spark, base_dir, TRANSPORT_TABLES), os.path.join(findings, "references"))
    return summary


def _load_summary_sql() -> str:
    bad = " UNION ALL ".join(f"SELECT table_name, row_key FROM ({q})" for q in (
        AUDIT_REQUIRED_VALUES_SQL, AUDIT_VALUE_CHECKS_SQL, AUDIT_FORMATS_SQL, AUDIT_TEXT_LENGTHS_SQL))
    per_table = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, count(*) AS rows_read, "
        f"count(*) FILTER (WHERE CAST({k} AS VARCHAR) NOT IN (SELECT row_key FROM bad WHERE table_name = '{t}')) "
        f"AS rows_written, "
        f"count(*) FILTER (WHERE CAST({k} AS VARCHAR) IN (SELECT row_key FROM bad WHERE table_name = '{t}')) "
        f"AS rows_quarantined FROM {t}"
        for t, k in [(t, PRIMARY_KEYS[t]) for t in TRANSPORT_TABLES])
    return f"WITH bad AS (SELECT DISTINCT table_name, row_key FROM ({bad}) WHERE row_key IS NOT NULL)\n{per_table}"


# Rows are named by their first column, which identifies a row (ticket copies are identical).
LOAD_TRANSPORT_TABLES_SQL = _load_summary_sql()
