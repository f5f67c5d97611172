"""Reading the tables with their declared schemas.

A table is one Parquet file or folder ``<base_dir>/<name>.parquet``. Reading
with the declared schema lets Spark prune columns and push filters into the
Parquet scan; checking the file's own footer schema first turns a changed
upstream type into an error instead of silently widened or NULL values.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from waybill.sources.schemas import schema_of


class SchemaMismatch(ValueError):
    """A stored file does not have the declared column types."""


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def _types(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(spark: SparkSession, path: str, declared: StructType) -> None:
    """Raise :class:`SchemaMismatch` if the schema of any file in ``path`` differs from ``declared``.

    Only Parquet footers are read, in a distributed job. Merging takes decimals
    of different precision for the widest, so tables with decimals are also
    compared file by file.
    """
    try:
        found = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as error:
        if "MERGE_SCHEMA" not in str(error) and "Failed merging schema" not in str(error):
            raise
        raise SchemaMismatch(f"{path}: its files disagree on the column types") from error
    if _types(found) != _types(declared):
        raise SchemaMismatch(f"{path}: declared {_types(declared)}, found {_types(found)}")
    if any(isinstance(f.dataType, DecimalType) for f in declared):
        files = spark.read.schema(declared).parquet(path).inputFiles()
        if len(files) > 1:
            with ThreadPoolExecutor(16) as pool:
                for file, schema in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files)):
                    if _types(schema) != _types(declared):
                        raise SchemaMismatch(f"{file}: declared {_types(declared)}, found {_types(schema)}")


def read_table(spark: SparkSession, base_dir: str, name: str, strict: bool = False) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema.

    With ``strict`` the stored types must equal the declared ones exactly.
    """
    path = table_path(base_dir, name)
    declared = schema_of(name)
    if strict:
        check_schema(spark, path, declared)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).orders_headers``.

    Each attribute is read on first use. Tests build one from in-memory
    DataFrames with :meth:`of`.
    """

    def __init__(self, spark: SparkSession, base_dir: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._frames = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            if self.base_dir is None:
                raise AttributeError(f"no table {name!r}")
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def register_views(spark: SparkSession, base_dir: str, names=None) -> list[str]:
    """Register the tables of ``base_dir`` as temporary views for SQL; returns the view names.

    Views are lazy: each query reads the files again, with Spark's pruning
    and filter pushdown.
    """
    from waybill.sources.schemas import ALL_DDL

    registered = []
    for name in names or ALL_DDL:
        if os.path.exists(table_path(base_dir, name)) or "://" in base_dir:
            read_table(spark, base_dir, name).createOrReplaceTempView(name)
            registered.append(name)
    return registered

