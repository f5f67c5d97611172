"""Bulk data changes as functions from old table to new table.

Parquet tables cannot be updated in place, so every change here takes a whole
DataFrame of changes and returns the new table; the caller writes it to a new
location. Each change is one declarative plan: a projection for updates and
defaults, a join for lookups and upserts, an anti join for deletes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.session import cut_lineage, shuffle_partitions


class DuplicateKeys(ValueError):
    """Incoming rows repeat a key that must be unique."""


class ColumnExists(ValueError):
    """A rename would overwrite an existing column."""


def _conform(rows: DataFrame, target: DataFrame) -> DataFrame:
    """``rows`` with the target's columns, order and types; absent columns are NULL."""
    cols = []
    for f in target.schema.fields:
        c = F.col(f.name) if f.name in rows.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def insert_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to ``target``; columns are matched by name."""
    return target.unionByName(_conform(rows, target))


def fill_defaults(rows: DataFrame, defaults: dict[str, object], types: dict[str, str] | None = None,
                  given: str | None = None) -> DataFrame:
    """Replace omitted values of each defaulted column by its default; add absent defaulted columns.

    A NULL means that the value was omitted, unless the row says otherwise:
    ``given`` names an array column with the columns that the row does supply,
    whose NULLs then stay. That column is dropped. A defaulted column missing
    from ``rows`` is added holding its default, typed by ``types`` (a Spark
    type name) or by the default value itself.
    """
    def filled(c: str) -> Column:
        default = F.lit(defaults[c]).cast(rows.schema[c].dataType)
        if given:
            supplied = F.coalesce(F.array_contains(given, c), F.lit(False))
            return F.when(F.col(c).isNull() & ~supplied, default).otherwise(F.col(c)).alias(c)
        return F.coalesce(F.col(c), default).alias(c)

    out = [filled(c) if c in defaults else F.col(c) for c in rows.columns if c != given]
    for c, value in defaults.items():
        if c not in rows.columns:
            lit = F.lit(value)
            out.append((lit.cast(types[c]) if types and c in types else lit).alias(c))
    return rows.select(*out)


def update_where(target: DataFrame, condition: Column, assignments: dict[str, Column | object]) -> DataFrame:
    """Set ``assignments`` on rows where ``condition`` is true; NULL conditions change nothing."""
    hit = condition.eqNullSafe(True)
    out = []
    for c in target.columns:
        if c in assignments:
            v = assignments[c]
            new = v if isinstance(v, Column) else F.lit(v)
            out.append(F.when(hit, new.cast(target.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return target.select(*out)


def delete_where(target: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is NULL stay."""
    return target.where(~condition.eqNullSafe(True))


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename ``old`` to ``new`` keeping data and column order; refuses to overwrite a column."""
    if new in df.columns:
        raise ColumnExists(f"column {new!r} already exists")
    if old not in df.columns:
        raise KeyError(old)
    return df.withColumnRenamed(old, new)


def require_unique(df: DataFrame, key: list[str], what: str = "rows") -> None:
    """Raise :class:`DuplicateKeys` if two rows of ``df`` share ``key``.

    One aggregation job; only whether a repeat exists returns to the driver.
    """
    repeated = df.groupBy(*key).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise DuplicateKeys(f"{what} repeat a value of {key}")


def upsert(target: DataFrame, incoming: DataFrame, key: list[str], columns: list[str] | None = None,
           check_unique: bool = True) -> DataFrame:
    """Insert ``incoming`` rows, or overwrite ``columns`` of the target row with the same key.

    A full outer join with presence flags: a matched row takes the incoming
    values, NULLs included (unlike ``coalesce``); incoming-only rows are
    inserted; target-only rows stay. Applying the same incoming set twice
    gives the same table. Incoming rows repeating a key are refused.
    """
    if check_unique:
        require_unique(incoming, key, "incoming rows")
    columns = [c for c in (columns or target.columns) if c not in key]
    t = target.select(*[F.col(c).alias(f"t_{c}") if c not in key else F.col(c) for c in target.columns],
                      F.lit(True).alias("_in_target"))
    i = _conform(incoming, target).select(
        *[F.col(c).alias(f"i_{c}") if c not in key else F.col(c) for c in target.columns],
        F.lit(True).alias("_incoming"))
    j = t.join(i, key, "full")
    out = []
    for c in target.columns:
        if c in key:
            out.append(F.col(c))
        elif c in columns:
            out.append(F.when(F.col("_incoming"), F.col(f"i_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            out.append(F.when(F.col("_in_target"), F.col(f"t_{c}")).otherwise(F.col(f"i_{c}")).alias(c))
    return j.select(*out)


def assign_ids(rows: DataFrame, order_by: list[Column], id_column: str, start_after: DataFrame | int = 0,
               partitions: int | None = None) -> DataFrame:
    """Number ``rows`` ``start_after + 1, + 2, ...`` in ``order_by`` order, with no gaps.

    The result does not depend on how the input is split. Rows are range
    partitioned and sorted on ``order_by`` and stored in the shared checkpoint
    folder, so every later step sees the same partitions; each partition's
    row count goes into a small table (one row per partition) whose prefix
    sums give each partition's first id; a row's id adds its position inside
    its partition. No step gathers the data in one task.

    ``start_after`` is an integer or a one-row, one-column DataFrame such as
    the current largest id (NULL counts as 0); only that scalar reaches the
    driver.
    """
    if isinstance(start_after, DataFrame):
        start_after = start_after.first()[0] or 0
    n = partitions or shuffle_partitions(rows.sparkSession)
    ordered = cut_lineage(rows.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by))
    located = ordered.select(
        "*", F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("_pos"))
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    prefix = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("_part", F.coalesce(F.sum("_n").over(prefix), F.lit(0)).alias("_before"))
    base = F.lit(int(start_after))
    numbered = located.join(F.broadcast(firsts), "_part")
    return numbered.select(
        *[c for c in rows.columns if c != id_column],
        (base.cast("long") + F.col("_before") + F.col("_pos") + 1).alias(id_column))


def lookup_unique(requests: DataFrame, dimension: DataFrame, on: list[str], take: str, alias: str,
                  count_alias: str | None = None, ambiguous: str = "null") -> DataFrame:
    """Resolve natural keys to an id: ``alias`` is ``take`` of the single matching dimension row.

    Dimension rows are grouped by ``on`` with a match count and one
    candidate id, then left-joined to the requests: no match gives NULL, a
    unique match its id, several matches NULL with the count kept in
    ``count_alias`` (or, with ``ambiguous="error"``, a failed job, as a
    scalar subquery returning several rows would). NULL parts match nothing;
    text compares exactly.
    """
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in on])
    grouped = (dimension.where(complete).groupBy(*on)
               .agg(F.count(F.lit(1)).alias("_matches"), F.min(take).alias("_candidate")))
    j = requests.join(grouped, on, "left")
    matches = F.coalesce(F.col("_matches"), F.lit(0)).cast("bigint")
    found = F.when(matches == 1, F.col("_candidate"))
    if ambiguous == "error":
        found = F.when(matches > 1, F.raise_error(F.lit(f"several rows match on {on}"))
                       .cast(dimension.schema[take].dataType)).otherwise(found)
    out = j.withColumn(alias, found)
    if count_alias:
        out = out.withColumn(count_alias, matches)
    return out.drop("_matches", "_candidate")


def insert_keeping_ids(target: DataFrame, rows: DataFrame, id_column: str, order_by: list[Column]) -> DataFrame:
    """Append ``rows``, keeping the ids they supply (such as a placeholder row 0) and numbering
    only the rows whose id is NULL, after the largest id of the target and of the supplied ids."""
    supplied = rows.where(F.col(id_column).isNotNull())
    missing = rows.where(F.col(id_column).isNull())
    start = target.select(id_column).union(supplied.select(id_column)).agg(F.max(id_column))
    numbered = assign_ids(missing.drop(id_column), order_by, id_column, start)
    return insert_rows(insert_rows(target, supplied), numbered)
