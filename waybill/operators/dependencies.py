"""Discovery of functional dependencies: which columns of a table determine which others.

The search goes level by level over the sets of columns, smallest first, and
looks only at what no smaller set determines already. Two records that agree
on a set and differ in another column refute a dependency, so most candidates
fall on a sample of the records. Others follow from what is known: sets that
determine each other determine the same columns, so one of them is tested for all.
What remains is tested on all records, whose values are stored as 64-bit codes; each
test also tells which larger sets can't determine a column.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType

from waybill.session import output_dir
from waybill.sources.writes import remove_own

#: Records that refute candidates before the table is asked; the result doesn't depend on their number.
SAMPLE_ROWS = 50_000
#: Column sets tested in one job.
SETS_PER_PASS = 12


class _Sample:
    """Distinct value combinations of sampled records, counted by column set."""

    def __init__(self, table: DataFrame, rows: int):
        columns = table.columns
        total = table.count()
        # Records that share a value are the ones that can refute something, so they are drawn together.
        share = max(1, -(-total * len(columns) // rows))
        picked = [table.where(F.pmod(F.xxhash64(c), F.lit(share)) == 0).limit(rows // len(columns)) for c in columns]
        drawn = picked[0]
        for part in picked[1:]:
            drawn = drawn.union(part)
        frame = drawn.select([F.xxhash64(c, F.col(c).isNull()).alias(c) for c in columns]).toPandas()
        self.codes = {frozenset([c]): pd.factorize(frame[c])[0] for c in columns}
        self.codes[frozenset()] = np.zeros(len(frame), np.int64)

    def groups(self, columns: frozenset) -> np.ndarray:
        """The number of each record's group when records are grouped by ``columns``."""
        if columns not in self.codes:
            last = max(columns)
            rest, one = self.groups(columns - {last}), self.codes[frozenset([last])]
            self.codes[columns] = pd.factorize(rest * (one.max(initial=0) + 1) + one)[0]
        return self.codes[columns]

    def refutes(self, determinant: frozenset, column: str) -> bool:
        sizes = (self.groups(s).max(initial=-1) for s in (determinant, determinant | {column}))
        return len(set(sizes)) > 1


def _coded(table: DataFrame, seed: int = 0) -> DataFrame:
    """The table with a 64-bit number in place of each value; NULL stays NULL."""
    def code(field):
        c = F.col(field.name)
        if isinstance(field.dataType, IntegralType):
            return c.cast("bigint")
        return F.unix_date(c).cast("bigint") if isinstance(field.dataType, DateType) else _hash(field.name, seed)

    return table.select(*[code(field).alias(field.name) for field in table.schema])


def _hash(column: str, seed: int):
    return F.when(F.col(column).isNotNull(), F.xxhash64(F.lit(seed), column))


def _clash(table: DataFrame, seed: int) -> bool:
    """Whether two different values of a column have the same hash."""
    hashed = [f.name for f in table.schema if not isinstance(f.dataType, (IntegralType, DateType))]
    clashes = [table.select(F.col(c).alias("value"), _hash(c, seed).alias("code")).distinct().groupBy("code").count()
               .where("count > 1").select("code") for c in hashed]
    return bool(clashes) and not reduce(DataFrame.union, clashes).isEmpty()


def _closure(columns: frozenset, found: dict[str, list[frozenset]]) -> frozenset:
    """All columns that ``columns`` determine by the dependencies found so far."""
    closed = set(columns)
    while more := [c for c in found if c not in closed and any(known <= closed for known in found[c])]:
        closed.update(more)
    return frozenset(closed)


def minimal_dependencies(table: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[tuple[tuple[str, ...], str]]:
    """All minimal dependencies of ``table`` as (determinant columns in alphabetical order, dependent column).

    NULL equals NULL and differs from every value. A constant column is
    determined by every single column. ``table`` is read several times, so
    store it first if it is costly to compute.
    """
    spark, seed = table.sparkSession, 0
    while _clash(table, seed):
        seed += 1
    folder = output_dir(spark, "dependencies")
    _coded(table, seed).write.parquet(folder)
    found = _search(spark.read.parquet(folder), sample_rows)
    remove_own(spark, folder)
    return sorted((tuple(sorted(d)), column) for column, sets in found.items() for d in sets)


def _search(table: DataFrame, sample_rows: int) -> dict[str, list[frozenset]]:
    """The minimal determinants of each column."""
    sample, columns = _Sample(table, sample_rows), sorted(table.columns)
    found: dict[str, list[frozenset]] = {c: [] for c in columns}
    nulls = table.agg(*[F.max(F.col(c).isNull()).alias(c) for c in columns]).first()
    with_nulls = {c for c in columns if nulls[c]}
    # Sets of columns on which some records agree that don't all agree on any other column.
    agreed: set[frozenset] = set()

    def refuted(chosen: frozenset, column: str) -> bool:
        return any(chosen <= s and column not in s for s in agreed) or sample.refutes(chosen, column)

    for size in range(1, len(columns)):
        held: list[tuple[frozenset, str]] = []
        alike: dict[frozenset, list[frozenset]] = {}
        for chosen in map(frozenset, combinations(columns, size)):
            closed = _closure(chosen, found)
            held += [(chosen, c) for c in closed - chosen]
            alike.setdefault(closed, []).append(chosen)
        # Sets with the same closure determine the same columns.
        waiting = list(alike)
        while waiting:
            tested = {}
            while waiting and len(tested) < SETS_PER_PASS:
                closed = waiting.pop()
                if not all(refuted(alike[closed][0], c) for c in columns if c not in closed):
                    tested[closed] = alike[closed][0]
            for closed, groups in _agreements(table, tested, with_nulls).items():
                agreed |= groups
                held += [(chosen, c) for c in frozenset(columns).intersection(*groups) - closed for chosen in alike[closed]]
        for determinant, column in held:
            if not any(known < determinant for known in found[column]):
                found[column].append(determinant)
    return found


def _agreements(table: DataFrame, tested: dict[frozenset, frozenset], with_nulls: set[str]) -> dict[frozenset, set[frozenset]]:
    """For each set of columns, on which columns the records of a group agree when records are grouped by the set.

    ``tested`` maps all columns that a set determines for certain to the set.
    """
    if not tested:
        return {}

    def same(c: str) -> Column:
        # Within a group, the column has one value or is NULL throughout.
        one = F.min(c) == F.max(c)
        return (F.count(c) == 0) | (one & (F.count(c) == F.count(F.lit(1)))) if c in with_nulls else one

    tests, closures, columns = [], list(tested), table.columns
    for i, closed in enumerate(closures):
        bits = [F.when(same(c), F.lit(1 << at)).otherwise(F.lit(0)).cast("bigint")
                for at, c in enumerate(columns) if c not in closed]
        tests.append(table.groupBy(*sorted(tested[closed])).agg(reduce(Column.__add__, bits).alias("same"))
                     .groupBy("same").agg(F.lit(i).alias("set")))
    found: dict[frozenset, set[frozenset]] = {closed: set() for closed in closures}
    for row in reduce(DataFrame.union, tests).collect():
        closed = closures[row["set"]]
        found[closed].add(closed | {c for at, c in enumerate(columns) if row["same"] >> at & 1})
    return found
