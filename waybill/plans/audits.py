"""Integrity audits of the stored tables against the transport and sales schemas.

The rules below are the schema's declared constraints: required columns,
value checks, text formats and widths, primary, unique and foreign keys. Each
audit returns its findings as rows; :func:`audit_transport_tables` writes the
detailed findings and a per-rule summary.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.formats import CATEGORY_PATTERN, DOCUMENT_PATTERN, DURATION_FORMAT_PATTERN, PLATE_PATTERN
from waybill.operators.integrity import (
    RowRule, all_orphans, check, key_findings, key_violations, max_length, orphans, required, row_violations, text_format,
    unique_violations,
)
from waybill.session import output_dir
from waybill.sources.schemas import TRANSPORT_TABLES, columns_of
from waybill.sources.tables import Tables
from waybill.sources.writes import write_output

CURRENT_YEAR = 2027

# Vehicle types a vehicle may reference; 'not set' is the placeholder type.
VEHICLE_TYPES = ["bus", "minibus", "coach", "trolleybus", "articulated", "not set"]

REQUIRED = {
    "routes": ["route_id", "depart", "arrive", "distance", "trip_time", "active"],
    "drivers": [c for c in columns_of("drivers") if c != "patronymic"],
    "vehicles": ["vin", "model", "number_plate", "year_of_manufacture", "number_of_seats", "resource", "mileage"],
    "passengers": ["pass_id", "lastname", "firstname", "passport", "birthday"],
    "trips": [c for c in columns_of("trips") if c != "driver_id"],
    "tickets": ["ticket_id", "schedule_id", "pass_id", "cost"],
}


def _non_empty(c: str) -> Column:
    return F.col(c) != F.lit("")


def _within(c: str, lo: int, hi: int) -> Column:
    return F.col(c).between(lo, hi)


def value_checks(current_year: int = CURRENT_YEAR) -> dict[str, list[RowRule]]:
    """The schema's check constraints per table; ``current_year`` bounds manufacture years."""
    return {
        "routes": [check("depart", _non_empty("depart")), check("arrive", _non_empty("arrive")),
                   check("distance", F.col("distance") > 0)],
        "drivers": [check("lastname", _non_empty("lastname")), check("firstname", _non_empty("firstname"))],
        "vehicles": [check("vin", _non_empty("vin")),
                     check("year_of_manufacture", _within("year_of_manufacture", 1901, current_year)),
                     check("number_of_seats", _within("number_of_seats", 0, 100)),
                     check("resource", _within("resource", 0, 19)),
                     check("mileage", F.col("mileage") >= 0)],
        "passengers": [check("lastname", _non_empty("lastname")), check("firstname", _non_empty("firstname"))],
        "trips": [check("vin", _non_empty("vin")), check("tickets_available", _within("tickets_available", 0, 100))],
        "tickets": [check("cost", F.col("cost") >= 0), check("place_number", _within("place_number", 1, 100))],
    }


def format_rules() -> dict[str, list[RowRule]]:
    """The schema's text-format rules per table."""
    return {
        "drivers": [text_format("passport", DOCUMENT_PATTERN), text_format("drivers_license", DOCUMENT_PATTERN),
                    text_format("drivers_license_category", CATEGORY_PATTERN)],
        "passengers": [text_format("passport", DOCUMENT_PATTERN)],
        "vehicles": [text_format("number_plate", PLATE_PATTERN)],
        "routes": [text_format("trip_time", DURATION_FORMAT_PATTERN)],
    }


WIDTHS = {
    "routes": {"depart": 30, "arrive": 30, "trip_time": 30},
    "drivers": {"lastname": 30, "firstname": 30, "patronymic": 30, "drivers_license_category": 30,
                "passport": 12, "drivers_license": 12},
    "passengers": {"lastname": 30, "firstname": 30, "patronymic": 30, "passport": 12},
    "vehicles": {"model": 30, "type": 30, "fuel_type": 30, "vin": 17, "number_plate": 12},
    "trips": {"vin": 17},
}

PRIMARY_KEYS = {
    "routes": "route_id", "drivers": "driver_id", "vehicles": "vin", "passengers": "pass_id",
    "trips": "schedule_id", "tickets": "ticket_id", "customers": "custid", "employees": "empid",
    "products": "productid", "order_headers": "orderid", "shippers": "shipperid",
}

UNIQUE_KEYS = [
    ("routes", "route_endpoints", ["depart", "arrive", "distance"]),
    ("drivers", "driver_identity", ["lastname", "firstname", "passport", "birthday"]),
    ("vehicles", "vehicle_identity", ["model", "number_plate", "year_of_manufacture"]),
    ("passengers", "passenger_identity", ["lastname", "firstname", "passport", "birthday"]),
    ("trips", "vehicle_departure", ["vin", "date_depart", "time_depart"]),
    ("tickets", "passenger_per_trip", ["schedule_id", "pass_id"]),
    ("tickets", "seat_per_trip", ["schedule_id", "place_number"]),
]

# (child table, child column, parent table, parent key)
FOREIGN_KEYS = [
    ("trips", "route_id", "routes", "route_id"),
    ("trips", "vin", "vehicles", "vin"),
    ("trips", "driver_id", "drivers", "driver_id"),
    ("tickets", "schedule_id", "trips", "schedule_id"),
    ("tickets", "pass_id", "passengers", "pass_id"),
    ("order_headers", "custid", "customers", "custid"),
    ("order_headers", "empid", "employees", "empid"),
    ("order_headers", "shipperid", "shippers", "shipperid"),
    ("order_details", "orderid", "order_headers", "orderid"),
    ("order_details", "productid", "products", "productid"),
    ("employees", "mgrid", "employees", "empid"),
]


def row_rules(table: str, current_year: int = CURRENT_YEAR, kinds: tuple[str, ...] = (
        "required", "checks", "formats", "lengths")) -> list[RowRule]:
    """All single-row rules of ``table`` of the given kinds."""
    rules: list[RowRule] = []
    if "required" in kinds:
        rules += [required(c) for c in REQUIRED.get(table, [])]
    if "checks" in kinds:
        rules += value_checks(current_year).get(table, [])
    if "formats" in kinds:
        rules += format_rules().get(table, [])
    if "lengths" in kinds:
        rules += [max_length(c, w) for c, w in WIDTHS.get(table, {}).items()]
    return rules


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _row_audit(t: Tables, kind: str, current_year: int = CURRENT_YEAR) -> DataFrame:
    return _union([row_violations(t[name], name, row_rules(name, current_year, (kind,)))
                   for name in TRANSPORT_TABLES])


def audit_required_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transport rows with a NULL in a required column, one row per (table, rule, row key)."""
    return _row_audit(Tables(spark, base_dir), "required")


def audit_value_checks(spark: SparkSession, base_dir: str, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Transport rows breaking a check constraint (empty text, ranges, future years, negative cost)."""
    return _row_audit(Tables(spark, base_dir), "checks", current_year)


def audit_formats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transport rows whose documents, licence categories, plates or durations are malformed."""
    return _row_audit(Tables(spark, base_dir), "formats")


def audit_text_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transport text values longer than their declared widths."""
    return _row_audit(Tables(spark, base_dir), "lengths")


def audit_primary_keys(spark: SparkSession, base_dir: str, tables: tuple[str, ...] | None = None) -> DataFrame:
    """Primary-key values that are NULL or repeated, in every table with a declared key."""
    t = Tables(spark, base_dir)
    names = [n for n in PRIMARY_KEYS if tables is None or n in tables]
    return _union([key_violations(t[n], n, PRIMARY_KEYS[n]) for n in names])


def audit_unique_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values of the composite unique keys held by two or more rows."""
    t = Tables(spark, base_dir)
    return _union([unique_violations(t[table], table, name, cols) for table, name, cols in UNIQUE_KEYS])


def _vehicle_type_keys(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(v,) for v in VEHICLE_TYPES], "type string")


def audit_references(spark: SparkSession, base_dir: str, tables: tuple[str, ...] | None = None) -> DataFrame:
    """Rows whose foreign-key values name no parent; NULL references pass."""
    t = Tables(spark, base_dir)
    return all_orphans(_references(t, tables))


def _references(t: Tables, tables: tuple[str, ...] | None = None) -> list[tuple[DataFrame, str, str, DataFrame]]:
    """Every reference that the given tables hold, or all tables: rows, table, column and parent keys."""
    held = [(t[child], child, col, t[parent].select(key))
            for child, col, parent, key in FOREIGN_KEYS if tables is None or child in tables]
    if tables is None or "vehicles" in tables:
        held.append((t.vehicles, "vehicles", "type", _vehicle_type_keys(t.spark)))
    return held


# ------------------------------------------------------------ full report

@dataclass
class AuditReport:
    summary: DataFrame
    details_path: str
    clean: bool


def all_findings(t: Tables, current_year: int, tables: tuple[str, ...] = TRANSPORT_TABLES) -> DataFrame:
    """Every finding over the given transport tables as ``(table_name, rule, item)``.

    Row rules, primary and unique keys of those tables (one grouping-sets
    aggregation per table), and the references they hold (as children) are
    included.
    """
    rows = _union([row_violations(t[n], n, row_rules(n, current_year)) for n in tables]).select(
        "table_name", "rule", F.col("row_key").alias("item"))
    keys = _union([key_findings(t[n], n, PRIMARY_KEYS[n], [(name, cols) for tb, name, cols in UNIQUE_KEYS if tb == n])
                   for n in tables]).select("table_name", "rule", "item")
    found = [rows, keys]
    references = _references(t, tables)
    if references:
        found.append(all_orphans(references).select(
            F.col("child_table").alias("table_name"), F.concat(F.lit("references:"), "child_column").alias("rule"),
            F.concat_ws("|", "row_key", "missing_value").alias("item")))
    return _union(found)


def scoped_findings(t: Tables, scope: dict[str, DataFrame], current_year: int = CURRENT_YEAR) -> DataFrame:
    """Findings that involve the rows in ``scope`` (table name -> rows of that table).

    Row rules and references are judged on the scoped rows; primary and
    unique keys on every row of the table sharing a key value with a scoped
    row. Comparing the scoped findings of two states of the tables tells what
    a change broke, at a cost that follows the size of the change rather than
    of the tables (the key groups are fetched with semi joins).
    """
    spark = t.spark
    found = []
    for name, rows in scope.items():
        found.append(row_violations(rows, name, row_rules(name, current_year)).select(
            "table_name", "rule", F.col("row_key").alias("item")))
        pk = PRIMARY_KEYS[name]
        group = t[name].join(rows.select(pk).distinct(), pk, "left_semi")
        found.append(key_violations(group, name, pk).select(
            "table_name", F.lit("primary_key").alias("rule"), F.col("key_value").alias("item")))
        for tb, cname, cols in UNIQUE_KEYS:
            if tb == name:
                group = t[name].join(rows.select(*cols).dropna().distinct(), cols, "left_semi")
                found.append(unique_violations(group, name, cname, cols).select(
                    "table_name", F.col("constraint_name").alias("rule"), F.col("key_text").alias("item")))
        for c, col, parent, key in FOREIGN_KEYS:
            if c == name:
                found.append(orphans(rows, c, col, t[parent].select(key)).select(
                    F.col("child_table").alias("table_name"),
                    F.concat(F.lit("references:"), "child_column").alias("rule"),
                    F.concat_ws("|", "row_key", "missing_value").alias("item")))
        if name == "vehicles":
            found.append(orphans(rows, "vehicles", "type", F.broadcast(_vehicle_type_keys(spark))).select(
                F.col("child_table").alias("table_name"), F.lit("references:type").alias("rule"),
                F.concat_ws("|", "row_key", "missing_value").alias("item")))
    return _union(found).distinct()


def run_transport_audit(spark: SparkSession, base_dir: str, out_dir: str,
                        current_year: int = CURRENT_YEAR) -> AuditReport:
    """Write every transport finding to ``out_dir/details`` and a per-rule count to ``out_dir/summary``.

    The findings are computed once and written; the summary is aggregated
    from the written findings, so both always agree. ``clean`` is true only
    when no finding exists; ``out_dir/status`` records it (``success``).
    """
    details = os.path.join(out_dir, "details")
    summary_path = os.path.join(out_dir, "summary")
    write_output(all_findings(Tables(spark, base_dir), current_year), details, ["table_name"])
    # A write without rows leaves no file to take the columns from.
    written = spark.read.schema("rule string, row_key string, table_name string").parquet(details)
    write_output(written.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations")), summary_path)
    summary = spark.read.parquet(summary_path).select("table_name", "rule", "violations")
    clean = summary.limit(1).count() == 0
    status = spark.createDataFrame([("clean" if clean else "violations_found", clean)], "status string, success boolean")
    write_output(status.coalesce(1), os.path.join(out_dir, "status"))
    return AuditReport(summary, details, clean)


def audit_transport_tables(spark: SparkSession, base_dir: str, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Violation counts per transport table and rule; details are written beside them."""
    return run_transport_audit(spark, base_dir, output_dir(spark, "transport-audit"), current_year).summary


# ------------------------------------------------------------- check SQL

_WS = r"[ \t\n\x0B\f\r]"
_CODES = "(A|A1|B|B1|BE|C|C1|CE|C1E|D|D1|DE|D1E|E|M|Tb|Tm)"
_L = "[АВЕКМНОРСТУХ]"

AUDIT_REQUIRED_VALUES_SQL = "\nUNION\n".join(
    f"SELECT '{t}' AS table_name, 'not_null:{c}' AS rule, CAST({cols[0]} AS VARCHAR) AS row_key "
    f"FROM {t} WHERE {c} IS NULL"
    for t, cs, cols in [
        ("routes", REQUIRED["routes"], ["route_id"]),
        ("drivers", REQUIRED["drivers"], ["driver_id"]),
        ("vehicles", REQUIRED["vehicles"], ["vin"]),
        ("passengers", REQUIRED["passengers"], ["pass_id"]),
        ("trips", REQUIRED["trips"], ["schedule_id"]),
        ("tickets", REQUIRED["tickets"], ["ticket_id"]),
    ] for c in cs)

AUDIT_VALUE_CHECKS_SQL = """
SELECT 'routes' AS table_name, 'check:depart' AS rule, CAST(route_id AS VARCHAR) AS row_key FROM routes WHERE depart = ''
UNION SELECT 'routes', 'check:arrive', CAST(route_id AS VARCHAR) FROM routes WHERE arrive = ''
UNION SELECT 'routes', 'check:distance', CAST(route_id AS VARCHAR) FROM routes WHERE distance <= 0
UNION SELECT 'drivers', 'check:lastname', CAST(driver_id AS VARCHAR) FROM drivers WHERE lastname = ''
UNION SELECT 'drivers', 'check:firstname', CAST(driver_id AS VARCHAR) FROM drivers WHERE firstname = ''
UNION SELECT 'vehicles', 'check:vin', vin FROM vehicles WHERE vin = ''
UNION SELECT 'vehicles', 'check:year_of_manufacture', vin FROM vehicles
      WHERE year_of_manufacture < 1901 OR year_of_manufacture > 2027
UNION SELECT 'vehicles', 'check:number_of_seats', vin FROM vehicles WHERE number_of_seats < 0 OR number_of_seats > 100
UNION SELECT 'vehicles', 'check:resource', vin FROM vehicles WHERE resource < 0 OR resource > 19
UNION SELECT 'vehicles', 'check:mileage', vin FROM vehicles WHERE mileage < 0
UNION SELECT 'passengers', 'check:lastname', CAST(pass_id AS VARCHAR) FROM passengers WHERE lastname = ''
UNION SELECT 'passengers', 'check:firstname', CAST(pass_id AS VARCHAR) FROM passengers WHERE firstname = ''
UNION SELECT 'trips', 'check:vin', CAST(schedule_id AS VARCHAR) FROM trips WHERE vin = ''
UNION SELECT 'trips', 'check:tickets_available', CAST(schedule_id AS VARCHAR) FROM trips
      WHERE tickets_available < 0 OR tickets_available > 100
UNION SELECT 'tickets', 'check:cost', CAST(ticket_id AS VARCHAR) FROM tickets WHERE cost < 0
UNION SELECT 'tickets', 'check:place_number', CAST(ticket_id AS VARCHAR) FROM tickets
      WHERE place_number < 1 OR place_number > 100
"""

AUDIT_FORMATS_SQL = rf"""
SELECT 'drivers' AS table_name, 'format:passport' AS rule, CAST(driver_id AS VARCHAR) AS row_key FROM drivers
  WHERE NOT regexp_matches(passport, '^[0-9]{{2}}{_WS}[0-9]{{2}}{_WS}[0-9]{{6}}')
UNION SELECT 'drivers', 'format:drivers_license', CAST(driver_id AS VARCHAR) FROM drivers
  WHERE NOT regexp_matches(drivers_license, '^[0-9]{{2}}{_WS}[0-9]{{2}}{_WS}[0-9]{{6}}')
UNION SELECT 'drivers', 'format:drivers_license_category', CAST(driver_id AS VARCHAR) FROM drivers
  WHERE NOT regexp_full_match(drivers_license_category, '{_CODES}({_WS}*,{_WS}*{_CODES})*')
UNION SELECT 'passengers', 'format:passport', CAST(pass_id AS VARCHAR) FROM passengers
  WHERE NOT regexp_matches(passport, '^[0-9]{{2}}{_WS}[0-9]{{2}}{_WS}[0-9]{{6}}')
UNION SELECT 'vehicles', 'format:number_plate', vin FROM vehicles
  WHERE NOT ((regexp_full_match(number_plate, '{_L}[0-9]{{3}}{_L}{{2}}[0-9]{{2,3}}RUS')
              AND substr(number_plate, 2, 3) <> '000')
          OR (regexp_full_match(number_plate, '{_L}{{2}}[0-9]{{3}}[0-9]{{2,3}}RUS')
              AND substr(number_plate, 3, 3) <> '000'))
UNION SELECT 'routes', 'format:trip_time', CAST(route_id AS VARCHAR) FROM routes
  WHERE NOT regexp_matches(trip_time, '([0-9]{{1,2}}{_WS}+days?{_WS}+)?[0-2]?[0-9]:[0-5][0-9]$')
"""

AUDIT_TEXT_LENGTHS_SQL = "\nUNION\n".join(
    f"SELECT '{t}' AS table_name, 'max_length:{c}' AS rule, CAST({k} AS VARCHAR) AS row_key "
    f"FROM {t} WHERE length({c}) > {w}"
    for t, k in [("routes", "route_id"), ("drivers", "driver_id"), ("passengers", "pass_id"),
                 ("vehicles", "vin"), ("trips", "schedule_id")]
    for c, w in {
        "routes": {"depart": 30, "arrive": 30, "trip_time": 30},
        "drivers": {"lastname": 30, "firstname": 30, "patronymic": 30, "drivers_license_category": 30,
                    "passport": 12, "drivers_license": 12},
        "passengers": {"lastname": 30, "firstname": 30, "patronymic": 30, "passport": 12},
        "vehicles": {"model": 30, "type": 30, "fuel_type": 30, "vin": 17, "number_plate": 12},
        "trips": {"vin": 17},
    }[t].items())

AUDIT_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS row_count FROM {t} "
    f"GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in [("routes", "route_id"), ("drivers", "driver_id"), ("vehicles", "vin"), ("passengers", "pass_id"),
                 ("trips", "schedule_id"), ("tickets", "ticket_id"), ("customers", "custid"),
                 ("employees", "empid"), ("products", "productid"), ("order_headers", "orderid"),
                 ("shippers", "shipperid")])

AUDIT_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{n}' AS constraint_name, "
    f"concat_ws('|', {', '.join(f'CAST({c} AS VARCHAR)' for c in cs)}) AS key_text, count(*) AS row_count "
    f"FROM {t} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cs)} GROUP BY {', '.join(cs)} HAVING count(*) > 1"
    for t, n, cs in [
        ("routes", "route_endpoints", ["depart", "arrive", "distance"]),
        ("drivers", "driver_identity", ["lastname", "firstname", "passport", "birthday"]),
        ("vehicles", "vehicle_identity", ["model", "number_plate", "year_of_manufacture"]),
        ("passengers", "passenger_identity", ["lastname", "firstname", "passport", "birthday"]),
        ("trips", "vehicle_departure", ["vin", "date_depart", "time_depart"]),
        ("tickets", "passenger_per_trip", ["schedule_id", "pass_id"]),
        ("tickets", "seat_per_trip", ["schedule_id", "place_number"]),
    ])

AUDIT_REFERENCES_SQL = "\nUNION\n".join(
    [f"SELECT '{c}' AS child_table, '{col}' AS child_column, CAST(x.{first} AS VARCHAR) AS row_key, "
     f"CAST(x.{col} AS VARCHAR) AS missing_value FROM {c} x "
     f"WHERE x.{col} IS NOT NULL AND x.{col} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL)"
     for c, col, p, k, first in [
         ("trips", "route_id", "routes", "route_id", "schedule_id"),
         ("trips", "vin", "vehicles", "vin", "schedule_id"),
         ("trips", "driver_id", "drivers", "driver_id", "schedule_id"),
         ("tickets", "schedule_id", "trips", "schedule_id", "ticket_id"),
         ("tickets", "pass_id", "passengers", "pass_id", "ticket_id"),
         ("order_headers", "custid", "customers", "custid", "orderid"),
         ("order_headers", "empid", "employees", "empid", "orderid"),
         ("order_headers", "shipperid", "shippers", "shipperid", "orderid"),
         ("order_details", "orderid", "order_headers", "orderid", "orderid"),
         ("order_details", "productid", "products", "productid", "orderid"),
         ("employees", "mgrid", "employees", "empid", "empid"),
     ]]
    + ["SELECT 'vehicles', 'type', vin, type FROM vehicles WHERE type IS NOT NULL AND type NOT IN "
       "('bus', 'minibus', 'coach', 'trolleybus', 'articulated', 'not set')"])

_TRANSPORT_LIST = ", ".join(f"'{t}'" for t in TRANSPORT_TABLES)

AUDIT_TRANSPORT_TABLES_SQL = f"""
WITH d AS (
  SELECT table_name, rule FROM ({AUDIT_REQUIRED_VALUES_SQL})
  UNION ALL SELECT table_name, rule FROM ({AUDIT_VALUE_CHECKS_SQL})
  UNION ALL SELECT table_name, rule FROM ({AUDIT_FORMATS_SQL})
  UNION ALL SELECT table_name, rule FROM ({AUDIT_TEXT_LENGTHS_SQL})
  UNION ALL SELECT table_name, 'primary_key' FROM ({AUDIT_PRIMARY_KEYS_SQL}) WHERE table_name IN ({_TRANSPORT_LIST})
  UNION ALL SELECT table_name, constraint_name FROM ({AUDIT_UNIQUE_KEYS_SQL})
  UNION ALL SELECT child_table, 'references:' || child_column FROM ({AUDIT_REFERENCES_SQL})
            WHERE child_table IN ({_TRANSPORT_LIST})
)
SELECT table_name, rule, count(*) AS violations FROM d GROUP BY table_name, rule
"""
