"""Data-model checks on the stored tables: dependencies and decompositions."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from waybill.operators.dependencies import minimal_dependencies
from waybill.operators.modeling import dependency_breaks, lossless_check, normalize, rejoin
from waybill.session import cut_lineage
from waybill.sources.tables import Tables
from waybill.sources.writes import write_output

# Dependencies the data model expects: (name, table, left-hand columns, right-hand columns).
EXPECTED_DEPENDENCIES = [
    ("customer_city_country", "customers", ["city"], ["country"]),
    ("customer_city_region", "customers", ["city"], ["region"]),
    ("ship_city_country", "order_headers", ["shipcity"], ["shipcountry"]),
    ("route_distance", "routes", ["depart", "arrive"], ["distance"]),
]


def check_functional_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Left-hand values that break an expected dependency, with their number of right-hand values."""
    t = Tables(spark, base_dir)
    found = [dependency_breaks(t[table], name, lhs, rhs) for name, table, lhs, rhs in EXPECTED_DEPENDENCIES]
    return reduce(lambda a, b: a.unionByName(b), found)


CHECK_FUNCTIONAL_DEPENDENCIES_SQL = """
SELECT 'customer_city_country' AS dependency, coalesce(city, '') AS lhs_text, count(*) AS rhs_count
FROM (SELECT DISTINCT city, country FROM customers) GROUP BY city HAVING count(*) > 1
UNION ALL
SELECT 'customer_city_region', coalesce(city, ''), count(*)
FROM (SELECT DISTINCT city, region FROM customers) GROUP BY city HAVING count(*) > 1
UNION ALL
SELECT 'ship_city_country', coalesce(shipcity, ''), count(*)
FROM (SELECT DISTINCT shipcity, shipcountry FROM order_headers) GROUP BY shipcity HAVING count(*) > 1
UNION ALL
SELECT 'route_distance', coalesce(depart, '') || '|' || coalesce(arrive, ''), count(*)
FROM (SELECT DISTINCT depart, arrive, distance FROM routes) GROUP BY depart, arrive HAVING count(*) > 1
"""


def check_lossless_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows lost or invented when customer locations are split into (custid, city) and
    (city, region) and joined back on city."""
    flat = Tables(spark, base_dir).customers.select("custid", "city", "region")
    return lossless_check(flat, ["custid", "city"], ["city", "region"], ["city"])


CHECK_LOSSLESS_SPLIT_SQL = """
WITH flat AS (SELECT DISTINCT custid, city, region FROM customers),
a AS (SELECT DISTINCT custid, city FROM flat),
b AS (SELECT DISTINCT city, region FROM flat),
re AS (SELECT DISTINCT a.custid, a.city, b.region FROM a JOIN b ON a.city = b.city)
(SELECT *, 'lost' AS kind FROM (SELECT * FROM flat EXCEPT SELECT * FROM re))
UNION ALL
(SELECT *, 'spurious' AS kind FROM (SELECT * FROM re EXCEPT SELECT * FROM flat))
"""


class LossyDecomposition(RuntimeError):
    """Rejoining the entities does not give back the flat records."""


def normalize_records(flat: DataFrame, entities: dict[str, list[str]], join_order: list[tuple[str, list[str]]],
                      out_dir: str) -> dict[str, str]:
    """Split flat records into entities, write each, and prove the split lossless.

    ``entities`` maps an entity name to its columns; ``join_order`` lists
    ``(entity, join columns)`` for rejoining, the first entry's columns
    unused. The written entities are joined back and compared with the
    distinct flat records both ways; any difference raises
    :class:`LossyDecomposition`. Returns the written paths by entity.
    """
    spark = flat.sparkSession
    cols = sorted(set(c for cs in entities.values() for c in cs))
    flat = cut_lineage(flat.select(*cols))
    paths = {}
    for name, df in normalize(flat, entities).items():
        paths[name] = os.path.join(out_dir, name)
        write_output(df, paths[name])
    stored = [(spark.read.parquet(paths[name]), on) for name, on in join_order]
    back = rejoin(stored).select(*cols)
    original = flat.select(*cols).distinct()
    if back.subtract(original).limit(1).count() or original.subtract(back).limit(1).count():
        raise LossyDecomposition("rejoined entities differ from the flat records")
    return paths


def find_functional_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which columns of the flat trip records determine which others, in their smallest form."""
    t = Tables(spark, base_dir)
    flat = (t.trips.join(t.routes, "route_id").join(t.vehicles, "vin")
            .select("schedule_id", "route_id", "depart", "arrive", "distance", "vin", "model", "number_plate",
                    "number_of_seats", "date_depart", "time_depart"))
    found = minimal_dependencies(flat)
    return spark.createDataFrame([(",".join(lhs), rhs) for lhs, rhs in found], "determinant string, dependent string")
