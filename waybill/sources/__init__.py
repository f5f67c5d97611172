"""Declared schemas, table readers and raw-file loaders."""

from waybill.sources.schemas import ALL_DDL, SALES_TABLES, TRANSPORT_TABLES, schema_of
from waybill.sources.tables import (
    SchemaMismatch, Tables, read_table, register_views, table_path,
)

__all__ = [
    "ALL_DDL", "SALES_TABLES", "TRANSPORT_TABLES", "schema_of",
    "SchemaMismatch", "Tables", "read_table", "register_views", "table_path",
]
