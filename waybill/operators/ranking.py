"""Ranking within groups without gathering a group in one task.

``rank() OVER (PARTITION BY g ORDER BY v DESC)`` sends each group to a
single task. When one group can hold a large share of the rows, the rank is
computed instead from the distinct ``(g, v)`` values: they are range
partitioned and sorted (so one group may span several balanced partitions),
the counts above each value are summed inside each partition, the totals of
the earlier partitions of the same group are added (a table with at most one
row per partition and group), and the rank is joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.session import cut_lineage, shuffle_partitions


def rank_desc(df: DataFrame, group: list[str], value: str, out: str = "rank",
              partitions: int | None = None) -> DataFrame:
    """``df`` with ``out`` = 1 + the number of rows of the same group with a strictly greater ``value``.

    Equal values share a rank and gaps follow; NULL values rank after all
    others. Equivalent to ``rank()`` over ``value DESC NULLS LAST``.
    """
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    order = [F.col(c).asc_nulls_first() for c in group] + [F.col(value).desc_nulls_last()]
    values = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_ties"))
    ordered = cut_lineage(values.repartitionByRange(n, *order).sortWithinPartitions(*order))
    located = ordered.withColumn("_part", F.spark_partition_id())

    before_parts = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (located.groupBy("_part", *group).agg(F.sum("_ties").alias("_in_part"))
               .select("_part", *group, F.coalesce(F.sum("_in_part").over(before_parts), F.lit(0)).alias("_before")))

    above_in_part = (Window.partitionBy("_part", *group).orderBy(F.col(value).desc_nulls_last())
                     .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (located.select("_part", *group, value,
                             F.coalesce(F.sum("_ties").over(above_in_part), F.lit(0)).alias("_above"))
              .join(offsets, ["_part", *group])
              .select(*[F.col(c).alias(f"_r_{c}") for c in group], F.col(value).alias("_r_value"),
                      (F.col("_before") + F.col("_above") + 1).cast("int").alias(out)))
    cond = [df[c].eqNullSafe(ranked[f"_r_{c}"]) for c in group] + [df[value].eqNullSafe(ranked["_r_value"])]
    return df.join(ranked, cond).select(*df.columns, out)


def running_max_before(df: DataFrame, order: str, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``out`` = the largest ``value`` among rows with a smaller ``order`` (NULL for none).

    The same as ``max(value) OVER (ORDER BY order ROWS BETWEEN UNBOUNDED
    PRECEDING AND 1 PRECEDING)`` for distinct ``order`` values, without the
    single task such a window needs: rows are range partitioned on
    ``order`` and stored, each partition's maximum is carried forward over
    the earlier partitions (one row per partition), and the running maximum
    inside each partition is added.
    """
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    ordered = cut_lineage(df.repartitionByRange(n, F.col(order).asc_nulls_first())
                          .sortWithinPartitions(F.col(order).asc_nulls_first()))
    located = ordered.withColumn("_part", F.spark_partition_id())
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (located.groupBy("_part").agg(F.max(value).alias("_pmax"))
               .select("_part", F.max("_pmax").over(earlier).alias("_carried")))
    inside = Window.partitionBy("_part").orderBy(F.col(order).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    with_inside = located.withColumn("_inside", F.max(value).over(inside))
    return (with_inside.join(F.broadcast(carried), "_part")
            .withColumn(out, F.greatest("_carried", "_inside"))
            .select(*df.columns, out))
