"""Referential actions: what happens to child rows when parents change or go.

* cascade: changed parent keys are carried into the children;
* set null / set default: references to removed parents are cleared or
  pointed at a placeholder parent;
* refuse: :func:`waybill.operators.integrity.blocked_deletes` reports the
  parents that children still reference;
* retention: children of expired parents are removed before the parents;
* several tables at once: each foreign key follows its own one of these rules.

The key maps and removed-key sets are DataFrames; they are reduced to
distinct keys before joining, and Spark broadcasts them only when its
runtime size statistics show they are small.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.changes import require_unique
from waybill.session import cut_lineage


def _keys(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def cascade_key_update(child: DataFrame, key_map: DataFrame, column: str,
                       old: str = "old_key", new: str = "new_key") -> DataFrame:
    """Replace ``column`` by the new key wherever it names a changed parent key.

    ``key_map`` holds one row per changed key: ``(old, new)``. Children
    naming unchanged or missing parents keep their value.
    """
    m = key_map.select(F.col(old).alias("_old"), F.col(new).alias("_new")).where(F.col("_old").isNotNull())
    require_unique(m, ["_old"], "key changes")
    j = child.join(m, child[column] == m["_old"], "left")
    return j.select(*[F.when(F.col("_old").isNotNull(), F.col("_new")).otherwise(F.col(c)).alias(c)
                      if c == column else F.col(c) for c in child.columns])


def rekey(parent: DataFrame, key_map: DataFrame, key: str, old: str = "old_key", new: str = "new_key") -> DataFrame:
    """The parent table with its changed keys replaced."""
    return cascade_key_update(parent, key_map, key, old, new)


def delete_set_null(child: DataFrame, removed: DataFrame, column: str, removed_key: str | None = None) -> DataFrame:
    """Clear ``column`` where it names a removed parent; other values, even dangling ones, stay."""
    gone = _keys(removed, removed_key or removed.columns[0], "_gone")
    j = child.join(gone, child[column] == gone["_gone"], "left")
    return j.select(*[F.when(F.col("_gone").isNotNull(), F.lit(None).cast(child.schema[c].dataType))
                      .otherwise(F.col(c)).alias(c) if c == column else F.col(c) for c in child.columns])


class MissingPlaceholder(ValueError):
    """The placeholder parent that references would point at does not exist."""


def delete_set_default(child: DataFrame, removed: DataFrame, column: str, default: object,
                       removed_key: str | None = None, parent_keys: DataFrame | None = None) -> DataFrame:
    """Point ``column`` at the placeholder parent ``default`` where it names a removed parent.

    With ``parent_keys`` (one column), the placeholder must be among them,
    otherwise :class:`MissingPlaceholder` is raised before anything changes.
    """
    if parent_keys is not None:
        key = parent_keys.columns[0]
        if parent_keys.where(F.col(key) == F.lit(default)).limit(1).count() == 0:
            raise MissingPlaceholder(f"no parent {default!r} to point at")
    gone = _keys(removed, removed_key or removed.columns[0], "_gone")
    j = child.join(gone, child[column] == gone["_gone"], "left")
    return j.select(*[F.when(F.col("_gone").isNotNull(), F.lit(default).cast(child.schema[c].dataType))
                      .otherwise(F.col(c)).alias(c) if c == column else F.col(c) for c in child.columns])


def remove_children(child: DataFrame, removed_parents: DataFrame, column: str,
                    removed_key: str | None = None) -> DataFrame:
    """Child rows whose ``column`` does not name a removed parent (NULL and dangling ones stay)."""
    gone = _keys(removed_parents, removed_key or removed_parents.columns[0], column)
    return child.join(gone, column, "left_anti").select(*child.columns)


def purge_with_children(parent: DataFrame, key: str, expired: Column, child: DataFrame,
                        child_column: str) -> tuple[DataFrame, DataFrame]:
    """Retention: ``(remaining parents, remaining children)`` after removing expired parents.

    Children of expired parents go first, so no remaining child points at a
    removed parent. ``expired`` is a condition on parent rows; NULL keeps them.
    """
    gone = parent.where(expired.eqNullSafe(True)).select(key)
    children = remove_children(child, gone, child_column, key)
    parents = parent.where(~expired.eqNullSafe(True))
    return parents, children


@dataclass(frozen=True)
class ForeignKey:
    """``child.column`` names ``parent.key``; ``on_delete`` is ``refuse``, ``set null`` or a placeholder to point at."""

    child: str
    column: str
    parent: str
    key: str
    on_delete: object = "refuse"


def delete_across(tables: dict[str, DataFrame], doomed: dict[str, Column], keys: list[ForeignKey]
                  ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete rows of several tables under each foreign key's own rule.

    ``doomed`` has a condition per table; rows for which it is NULL stay. A
    doomed row must stay while a remaining row names it through a key that
    refuses; since that row may itself have to stay, children are decided
    before their parents. References to parents that go are then cleared or
    pointed at the placeholder. Returns the remaining tables and the rows that
    had to stay: ``table_name, row_key`` (the key they are named by, as text)
    and ``remaining_rows``. Tables whose keys form a cycle are refused.
    """
    left, stay = {}, {}
    for name in _children_first(tables, keys):
        table = tables[name]
        if name not in doomed:
            left[name] = table
            continue
        hit = doomed[name].eqNullSafe(True)
        refusing = [k for k in keys if k.parent == name and k.on_delete == "refuse"]
        left[name] = table.where(~hit)
        if refusing:
            key = refusing[0].key
            named = reduce(DataFrame.unionAll, [left[k.child].select(F.col(k.column).alias(key)) for k in refusing])
            # Counted before the join, so a parent with very many children is one row of it.
            counts = named.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("remaining_rows"))
            stay[name] = cut_lineage(table.where(hit).select(key).distinct().join(counts, key))
            left[name] = left[name].unionByName(table.where(hit).join(stay[name].select(key), key, "left_semi"))
    for k in keys:
        if k.on_delete != "refuse" and k.parent in doomed:
            # A key that another row still has is not gone.
            gone = (tables[k.parent].where(doomed[k.parent].eqNullSafe(True)).select(k.key)
                    .join(left[k.parent].select(k.key), k.key, "left_anti"))
            left[k.child] = (delete_set_null(left[k.child], gone, k.column) if k.on_delete == "set null"
                             else delete_set_default(left[k.child], gone, k.column, k.on_delete,
                                                     parent_keys=left[k.parent].select(k.key)))
    blocked = [rows.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).cast("string").alias("row_key"),
                           "remaining_rows") for name, rows in stay.items()]
    if not blocked:
        spark = next(iter(tables.values())).sparkSession
        blocked = [spark.createDataFrame([], "table_name string, row_key string, remaining_rows bigint")]
    return left, reduce(DataFrame.unionAll, blocked)


def _children_first(tables: dict[str, DataFrame], keys: list[ForeignKey]) -> list[str]:
    parents = {name: {k.child for k in keys if k.parent == name} for name in tables}
    try:
        return list(TopologicalSorter(parents).static_order())
    except CycleError as error:
        raise ValueError(f"the foreign keys of {error.args[1]} form a cycle") from error
