"""Declared column types of the tables.

Money is ``decimal(19,2)``, discounts ``decimal(4,3)``, calendar days ``date``.
Durations and departure times stay text: they arrive in free formats that are
read by expressions in :mod:`waybill.functions`.
"""

from __future__ import annotations

import re

from pyspark.sql.types import StructType

MONEY = "decimal(19,2)"

SALES_DDL = {
    "shippers": "shipperid bigint, companyname string, phone string",
    "customers": (
        "custid bigint, companyname string, contactname string, contacttitle string, address string, "
        "city string, region string, postalcode string, country string, phone string, fax string, tag string"
    ),
    "employees": (
        "empid bigint, lastname string, firstname string, title string, titleofcourtesy string, "
        "birthdate date, hiredate date, address string, city string, region string, postalcode string, "
        "country string, phone string, mgrid bigint"
    ),
    "products": (
        f"productid bigint, productname string, supplierid bigint, categoryid int, unitprice {MONEY}, "
        "discontinued boolean"
    ),
    "order_headers": (
        f"orderid bigint, custid bigint, empid bigint, orderdate date, requireddate date, shipperid bigint, "
        f"freight {MONEY}, shipname string, shipaddress string, shipcity string, shipregion string, "
        "shippostalcode string, shipcountry string, shippeddate date"
    ),
    "order_details": f"orderid bigint, productid bigint, unitprice {MONEY}, qty int, discount decimal(4,3)",
}

TRANSPORT_DDL = {
    "routes": "route_id bigint, depart string, arrive string, distance int, trip_time string, active boolean",
    "vehicles": (
        "vin string, model string, number_plate string, year_of_manufacture int, number_of_seats int, "
        "type string, fuel_type string, resource int, mileage int, decommissioned boolean"
    ),
    "drivers": (
        "driver_id bigint, lastname string, firstname string, patronymic string, passport string, "
        "birthday date, date_of_employment date, drivers_license string, drivers_license_category string, "
        "date_of_issue_license date"
    ),
    "passengers": (
        "pass_id bigint, lastname string, firstname string, patronymic string, passport string, birthday date"
    ),
    "trips": (
        "schedule_id bigint, route_id bigint, vin string, date_depart date, time_depart string, "
        "driver_id bigint, tickets_available int"
    ),
    "tickets": f"ticket_id bigint, schedule_id bigint, pass_id bigint, cost {MONEY}, place_number int",
}

OFFICE_DDL = {
    "office_requests": (
        "request_id bigint, kind string, ticket_id bigint, schedule_id bigint, depart string, arrive string, "
        "distance int, number_plate string, date_depart date, time_depart string, lastname string, firstname string, "
        f"passport string, drivers_license_category string, cost {MONEY}, place_number int"
    ),
}

ALL_DDL = {**SALES_DDL, **TRANSPORT_DDL, **OFFICE_DDL}

SALES_TABLES = tuple(SALES_DDL)
TRANSPORT_TABLES = tuple(TRANSPORT_DDL)


def schema_of(table: str) -> StructType:
    """The declared schema of ``table`` as a ``StructType``."""
    return StructType.fromDDL(ALL_DDL[table])


def columns_of(table: str) -> list[str]:
    """Column names of ``table`` in declared order (needs no Spark session)."""
    return [part.split()[0] for part in re.split(r",\s*(?![^()]*\))", ALL_DDL[table])]
