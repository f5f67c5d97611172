"""Data-model checks: normalisation into entities, functional dependencies,
lossless decomposition and required relationship cardinality.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalize(flat: DataFrame, entities: dict[str, list[str]]) -> dict[str, DataFrame]:
    """Split a wide table into entities: the distinct rows of each column list (NULL equals NULL)."""
    return {name: flat.select(*cols).distinct() for name, cols in entities.items()}


def rejoin(entities: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Join entities back together on the given key columns, in order."""
    out, _ = entities[0]
    for df, on in entities[1:]:
        out = out.join(df, on)
    return out


def dependency_breaks(df: DataFrame, name: str, lhs: list[str], rhs: list[str]) -> DataFrame:
    """Left-hand values carrying two or more distinct right-hand values.

    ``(dependency, lhs_text, rhs_count)``; ``lhs_text`` joins the parts by
    ``|`` with NULL parts as empty text. NULL is a right-hand value of its
    own. Distinct (lhs, rhs) pairs are formed first, then counted per lhs,
    both as partial aggregations, so a common left value is never gathered
    in one task.
    """
    pairs = df.select(*lhs, *rhs).distinct()
    counts = pairs.groupBy(*lhs).agg(F.count(F.lit(1)).alias("rhs_count")).where(F.col("rhs_count") > 1)
    text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in lhs])
    return counts.select(F.lit(name).alias("dependency"), text.alias("lhs_text"), "rhs_count")


def lossless_check(flat: DataFrame, left: list[str], right: list[str], on: list[str]) -> DataFrame:
    """Rows lost or invented when ``flat`` is split into ``left`` and ``right`` and rejoined on ``on``.

    ``left`` and ``right`` together name every column of ``flat`` and share
    exactly ``on``. Output: the flat columns plus ``kind`` (``lost`` or
    ``spurious``); NULL equals NULL.

    Without building the whole rejoin: a flat row whose join value has no
    NULL always rejoins, so the lost rows are those with a NULL join value;
    and a join group with a single distinct left part (or right part)
    rejoins into exactly its flat rows, so spurious rows can only come from
    groups with at least two of each. Only those groups are rejoined, which
    keeps the work within the size of the input plus the output instead of
    pairing every left part with every right part of a large group.
    """
    cols = flat.columns
    if set(left) | set(right) != set(cols) or set(left) & set(right) != set(on):
        raise ValueError("left and right must cover the columns and share exactly the join columns")
    original = flat.distinct()
    a = flat.select(*left).distinct()
    b = flat.select(*right).distinct()
    complete = reduce(lambda x, y: x & y, [F.col(c).isNotNull() for c in on])
    lost = original.where(~complete).withColumn("kind", F.lit("lost"))
    wide = (a.groupBy(*on).agg(F.count(F.lit(1)).alias("_na"))
            .join(b.groupBy(*on).agg(F.count(F.lit(1)).alias("_nb")), on)
            .where((F.col("_na") > 1) & (F.col("_nb") > 1)).select(*on))
    rejoined = (a.join(wide, on, "left_semi").join(b.join(wide, on, "left_semi"), on)
                .select(*cols))
    spurious = rejoined.subtract(original).withColumn("kind", F.lit("spurious"))
    return lost.unionByName(spurious)


def childless_parents(parent: DataFrame, key: str, child: DataFrame, child_column: str) -> DataFrame:
    """Parents that no child references, where the model requires at least one."""
    used = child.select(F.col(child_column).alias(key)).distinct()
    return parent.join(used, key, "left_anti").select(*parent.columns)
