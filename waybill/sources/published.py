"""Tables that change together, and only where something changed.

A :class:`TableFolder` holds several tables. One small file names the folders
that make up each table at present; a change writes new folders beside the old
ones and then publishes a new file of that kind. Readers thus see all tables of a
change or none of them, data is never renamed or written over, and a stop
halfway leaves the state before the change.

Tables in :data:`MONTHLY` are kept by calendar month. Adding rows writes new
files alone, and editing rows rewrites only the months that hold them.

Folders that no state names any more can be deleted once nobody reads them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.versioning import diff_snapshots
from waybill.sources.schemas import schema_of

#: The date whose month decides where a row is kept.
MONTHLY = {"trips": "date_depart", "order_headers": "orderdate"}
WHOLE = "all"
STATES = "_states"


class ConcurrentChange(RuntimeError):
    """Another change was published first; read the tables again and repeat the change."""


def month_of(name: str) -> Column:
    """The part of table ``name`` that a row belongs to; rows without a date have a part of their own."""
    if name not in MONTHLY:
        return F.lit(WHOLE)
    return F.coalesce(F.date_format(MONTHLY[name], "yyyy-MM"), F.lit("none"))


class TableFolder:
    """The tables published in the folder ``root``, which every executor must reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, *parts: str):
        path = self._hadoop.Path("/".join([self.root, *parts]))
        return path, path.getFileSystem(self._conf)

    def version(self) -> int:
        """The number of the latest state; 0 if nothing has been published."""
        path, fs = self._path(STATES)
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)

    def parts(self, version: int | None = None) -> dict[str, dict[str, list[str]]]:
        """The folders of each part of each table, in the latest state or an earlier one."""
        version = self.version() if version is None else version
        if not version:
            return {}
        path, fs = self._path(STATES, f"{version:010d}.json")
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Table ``name`` as last published, or as it was in state ``version``."""
        return self._read(name, self.parts(version)[name])

    def _read(self, name: str, parts: dict[str, list[str]]) -> DataFrame:
        folders = [f"{self.root}/{folder}" for part in sorted(parts) for folder in parts[part]]
        if not folders:
            return self.spark.createDataFrame([], schema_of(name))
        return self.spark.read.schema(schema_of(name)).parquet(*folders)

    def changed_rows(self, name: str, key: list[str], since: int, until: int | None = None) -> DataFrame:
        """``(key..., change)`` for rows added, removed or changed between two states of a table.

        Months that both states keep in the same folders are not read.
        """
        old, new = self.parts(since).get(name, {}), self.parts(until).get(name, {})
        moved = [part for part in old.keys() | new.keys() if old.get(part) != new.get(part)]
        before, after = (self._read(name, {part: parts[part] for part in moved if part in parts}) for parts in (old, new))
        return diff_snapshots(before, after, key)

    def change(self) -> Change:
        """Begin a change; leaving its ``with`` block publishes it, an error drops it."""
        return Change(self)

    def _publish(self, version: int, parts: dict) -> None:
        draft, fs = self._path(STATES, f"draft-{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(json.dumps(parts, ensure_ascii=False).encode())
        stream.close()
        target, _ = self._path(STATES, f"{version:010d}.json")
        context = self._hadoop.FileContext.getFileContext(draft.toUri(), self._conf)
        options = self.spark.sparkContext._gateway.new_array(self._hadoop.Options.Rename, 0)
        try:
            context.rename(draft, target, options)  # refuses to replace a file
        except Py4JJavaError as error:
            fs.delete(draft, False)
            if "FileAlreadyExists" in str(error.java_exception.getClass()):
                raise ConcurrentChange(f"{self.root}: state {version} was published by another change") from error
            raise


class Change:
    """New contents of one or more tables, visible to others once all are complete."""

    def __init__(self, folder: TableFolder):
        self.folder, self.base = folder, folder.version()
        self.tables = folder.parts(self.base)

    def __enter__(self) -> Change:
        return self

    def __exit__(self, kind, *_) -> None:
        if kind is None:
            self.folder._publish(self.base + 1, self.tables)

    def read(self, name: str) -> DataFrame:
        """Table ``name`` with what this change has done so far."""
        return self.folder._read(name, self.tables[name])

    def create(self, name: str) -> None:
        """Make sure that the table exists; a new one is empty."""
        self.tables.setdefault(name, {})

    def add(self, name: str, rows: DataFrame) -> None:
        """Append rows in files of their own."""
        parts = {part: list(folders) for part, folders in self.tables.get(name, {}).items()}
        for part, folder in self._write(name, rows).items():
            parts.setdefault(part, []).append(folder)
        self.tables[name] = parts

    def replace(self, name: str, rows: DataFrame, months: list[str] | None = None) -> None:
        """Make ``rows`` the whole content of the table, or of the given months of it."""
        old = self.tables.get(name, {})
        kept = {} if months is None else {part: f for part, f in old.items() if part not in months}
        new = self._write(name, rows)
        if not kept.keys().isdisjoint(new):
            raise ValueError(f"rows of {name} lie in months that are not to be replaced: {sorted(kept.keys() & new)}")
        self.tables[name] = kept | {part: [folder] for part, folder in new.items()}

    def edit(self, name: str, touched: DataFrame, edit: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Apply ``edit`` to the months that hold the rows ``touched``; returns those months.

        The edit must keep each row in its month and leave other rows as they are.
        """
        months = sorted(r[0] for r in touched.select(month_of(name).alias("part")).distinct().collect())
        held = {part: folders for part, folders in self.tables[name].items() if part in months}
        if held:
            self.replace(name, edit(self.folder._read(name, held)), months)
        return months

    def merge(self, name: str, rows: DataFrame, key: str) -> None:
        """Put ``rows`` in place of those with the same ``key``, and add the others.

        Only months that hold a replaced row are rewritten. ``rows`` is read
        several times and should be stored.
        """
        months = sorted(r[0] for r in self.read(name).join(rows.select(key), key, "left_semi")
                        .select(month_of(name).alias("part")).distinct().collect())
        here = month_of(name).isin(months)
        if months:
            held = {part: folders for part, folders in self.tables[name].items() if part in months}
            kept = self.folder._read(name, held).join(rows.select(key), key, "left_anti")
            self.replace(name, kept.unionByName(rows.where(here)), months)
        self.add(name, rows.where(~here))

    def _write(self, name: str, rows: DataFrame) -> dict[str, str]:
        """Store rows in a new folder; returns the folder of each part that has rows."""
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(name).fields]
        new = f"data/{name}-{uuid.uuid4().hex}"
        # Files follow the size of a month: large months are split, small ones are not scattered over all tasks.
        (rows.select(*columns, month_of(name).alias("part")).hint("rebalance", "part")
         .write.partitionBy("part").parquet(f"{self.folder.root}/{new}"))
        path, fs = self.folder._path(new)
        names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
        return {n.removeprefix("part="): f"{new}/{n}" for n in names if n.startswith("part=")}


def publish_tables(spark: SparkSession, base_dir: str, root: str, names: list[str]) -> TableFolder:
    """Take tables of ``base_dir`` over into a new folder of published tables."""
    from waybill.sources.tables import read_table

    folder = TableFolder(spark, root)
    with folder.change() as change:
        for name in names:
            change.replace(name, read_table(spark, base_dir, name))
    return folder
