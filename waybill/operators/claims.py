"""Deciding which of many claims can be met together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.session import cut_lineage


def first_come(claims: DataFrame, order: str, keys: list[list[str]]) -> DataFrame:
    """The claims that are met if they come one after another by ``order``, which must be unique.

    A claim is met unless one met before it has the same value of any of
    ``keys``, such as a seat or a passenger; NULL parts never clash. All claims
    that are first for each of their values are met together, and those that
    clash with them are out. What is left is decided in the same way, so there
    are as many rounds as the longest row of claims that wait for each other.
    """
    met, waiting = [], cut_lineage(claims)
    while waiting.limit(1).count():
        ranked = waiting
        for k, key in enumerate(keys):
            ranked = ranked.join(waiting.dropna(subset=key).groupBy(*key).agg(F.min(order).alias(f"_first_{k}")), key, "left")
        first = reduce(lambda a, b: a & b, [F.coalesce(F.col(f"_first_{k}"), F.col(order)) == F.col(order)
                                            for k in range(len(keys))])
        met.append(cut_lineage(ranked.where(first).select(*claims.columns)))
        waiting = waiting.join(met[-1].select(order), order, "left_anti")
        for key in keys:
            waiting = waiting.join(met[-1].select(*key), key, "left_anti")
        waiting = cut_lineage(waiting.select(*claims.columns))
    return reduce(DataFrame.unionByName, met, waiting)
