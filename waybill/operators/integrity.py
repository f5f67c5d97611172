"""Integrity rules evaluated as Spark jobs.

A database rejects a statement that breaks a rule; here rules scan stored
tables and return their violations as rows, so a whole table is audited in one
pass and the findings can be counted, written and joined like any data.

NULL means different things to different rules, following SQL:

* a required column fails on NULL;
* a check or format rule passes on NULL (only a definite FALSE fails);
* a composite unique key exempts rows with any NULL part;
* a foreign key passes a NULL reference.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.session import cut_lineage, partitions_for

#: So many missing values, of a few dozen bytes each, are sent to every executor.
FEW_VALUES = 500_000
#: Rows whose keys one task counts; a file of narrow rows can hold many times as many.
ROWS_PER_COUNT = 2_000_000


@dataclass(frozen=True)
class RowRule:
    """A rule judged on each row alone: ``broken`` is true where the row violates it."""

    name: str
    broken: Column


def required(column: str) -> RowRule:
    """``not_null:<column>``: the column must hold a value (an empty string is a value)."""
    return RowRule(f"not_null:{column}", F.col(column).isNull())


def check(column: str, condition: Column) -> RowRule:
    """``check:<column>``: ``condition`` must not be FALSE; NULL passes."""
    return RowRule(f"check:{column}", condition.eqNullSafe(False))


def text_format(column: str, pattern: str) -> RowRule:
    """``format:<column>``: the text must match ``pattern``; NULL passes."""
    return RowRule(f"format:{column}", F.col(column).rlike(pattern).eqNullSafe(False))


def max_length(column: str, width: int) -> RowRule:
    """``max_length:<column>``: at most ``width`` characters (Unicode code points); NULL passes."""
    return RowRule(f"max_length:{column}", F.coalesce(F.length(column) > width, F.lit(False)))


def broken_rules(rules: list[RowRule]) -> Column:
    """Array of the names of the rules a row breaks; empty for a clean row."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(r.broken, F.lit(r.name)) for r in rules]))


def row_key(df: DataFrame) -> Column:
    """The first column of a table, as text: how findings name a row."""
    return F.col(df.columns[0]).cast("string")


def row_violations(df: DataFrame, table: str, rules: list[RowRule]) -> DataFrame:
    """``(table_name, rule, row_key)`` per distinct broken rule and row key.

    All rules of a table are evaluated in one scan: each row yields the array
    of rules it breaks, which is exploded; clean rows yield nothing.
    """
    if not rules:
        return df.sparkSession.createDataFrame([], "table_name string, rule string, row_key string")
    return (df.select(row_key(df).alias("row_key"), F.explode(broken_rules(rules)).alias("rule"))
            .select(F.lit(table).alias("table_name"), "rule", "row_key")
            .distinct())


def key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Primary-key values that are NULL or held by several rows: ``(table_name, key_value, row_count)``."""
    counts = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("k").isNull() | (F.col("row_count") > 1)).select(
        F.lit(table).alias("table_name"), F.col("k").cast("string").alias("key_value"), "row_count")


def key_text(columns: list[str]) -> Column:
    """Parts of a composite key as text (dates as ``yyyy-mm-dd``) joined by ``|``."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in columns])


def unique_violations(df: DataFrame, table: str, constraint: str, columns: list[str]) -> DataFrame:
    """Values of a composite unique key held by two or more rows; rows with a NULL part are exempt.

    ``(table_name, constraint_name, key_text, row_count)``.
    """
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return (df.where(complete).groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(constraint).alias("constraint_name"),
                    key_text(columns).alias("key_text"), "row_count"))


def orphans(child: DataFrame, child_table: str, column: str, parent_keys: DataFrame) -> DataFrame:
    """Child rows whose non-NULL ``column`` names no parent key.

    ``parent_keys`` has one column of key values, reduced to distinct values
    before the join. One anti join of the child's (row key, value) pairs
    against them: the child is shuffled once, or not at all when Spark's size
    statistics let it broadcast the keys, and AQE splits a child partition
    that a very common value makes large.
    Output ``(child_table, child_column, row_key, missing_value)``, distinct.
    """
    pk = parent_keys.select(F.col(parent_keys.columns[0]).alias("value")).distinct()
    rows = child.select(row_key(child).alias("row_key"), F.col(column).alias("value")).where(
        F.col("value").isNotNull())
    return (rows.join(pk, "value", "left_anti")
            .select(F.lit(child_table).alias("child_table"), F.lit(column).alias("child_column"), "row_key",
                    F.col("value").cast("string").alias("missing_value"))
            .distinct())


def all_orphans(references: list[tuple[DataFrame, str, str, DataFrame]]) -> DataFrame:
    """What :func:`orphans` returns for each of ``references`` (its arguments), over tables of any size.

    The distinct values of each column are compared with the parent keys first,
    so no common value gathers rows in one task. Then the rows that hold a missing
    value are fetched; children aren't shuffled for that unless more than
    :data:`FEW_VALUES` values are missing.
    """
    missing = []
    for number, (child, _, column, parent_keys) in enumerate(references):
        values = child.select(F.col(column).alias("value")).where("value IS NOT NULL").distinct()
        keys = parent_keys.select(F.col(parent_keys.columns[0]).alias("value"))
        missing.append(values.join(keys, "value", "left_anti").select(
            F.lit(number).alias("reference"), F.col("value").cast("string").alias("missing_value")))
    stored = cut_lineage(reduce(DataFrame.unionByName, missing))
    few = stored.count() <= FEW_VALUES
    found = []
    for number, (child, table, column, _) in enumerate(references):
        absent = stored.where(F.col("reference") == number).select("missing_value")
        rows = child.select(F.lit(table).alias("child_table"), F.lit(column).alias("child_column"),
                            row_key(child).alias("row_key"), F.col(column).cast("string").alias("missing_value"))
        found.append(rows.join(F.broadcast(absent) if few else absent, "missing_value", "left_semi")
                     .select("child_table", "child_column", "row_key", "missing_value"))
    return reduce(DataFrame.unionByName, found).distinct()


def blocked_deletes(requested: DataFrame, key: str, child: DataFrame, child_column: str) -> DataFrame:
    """Requested parent keys that children still reference: ``(key, referencing rows)``.

    Children are counted per referenced key first (a map-side aggregation),
    then matched with the request.
    """
    refs = child.groupBy(F.col(child_column).alias(key)).agg(F.count(F.lit(1)).alias("referencing"))
    return requested.select(key).distinct().join(refs, key)


def key_findings(df: DataFrame, table: str, primary_key: str,
                 unique_keys: list[tuple[str, list[str]]]) -> DataFrame:
    """Primary-key and composite unique-key findings of one table from a single aggregation.

    The key and every unique column list are counted together as grouping
    sets, so the table is read once however many keys it has. Nearly every key
    is distinct, so a large table is dealt over more partitions before, and no
    task holds more than the keys of about :data:`ROWS_PER_COUNT` rows.
    Output ``(table_name, rule, item, row_count)``: rule ``primary_key`` for
    key values that are NULL or repeated, the constraint name for unique-key
    values (no NULL part) held by two or more rows; item is the value as text,
    parts joined by ``|``.
    """
    sets = [[primary_key]] + [cols for _, cols in unique_keys]
    names = ["primary_key"] + [name for name, _ in unique_keys]
    columns = list(dict.fromkeys(c for cols in sets for c in cols))

    def gid(cols: list[str]) -> int:
        return sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in cols)

    rows = df.count()
    if rows > ROWS_PER_COUNT:
        df = df.select(*columns).repartition(partitions_for(df.sparkSession, rows, ROWS_PER_COUNT), *columns)
    counted = df.groupingSets(sets, *columns).agg(F.count(F.lit(1)).alias("row_count"),
                                                  F.grouping_id().alias("_gid"))
    rule, item, keep = None, None, None
    for name, cols in zip(names, sets):
        mine = F.col("_gid") == F.lit(gid(cols))
        if name == "primary_key":
            ok = F.col(primary_key).isNull() | (F.col("row_count") > 1)
            text = F.col(primary_key).cast("string")
        else:
            ok = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]) & (F.col("row_count") > 1)
            text = key_text(cols)
        rule = F.when(mine, F.lit(name)) if rule is None else rule.when(mine, F.lit(name))
        item = F.when(mine, text) if item is None else item.when(mine, text)
        keep = (mine & ok) if keep is None else keep | (mine & ok)
    return counted.where(keep).select(F.lit(table).alias("table_name"), rule.alias("rule"), item.alias("item"),
                                      "row_count")
