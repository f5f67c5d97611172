"""Sales reports: filters, joins, set operations, subqueries and money totals.

Each report is a function ``(spark, base_dir, **parameters) -> DataFrame``
over the tables stored in ``base_dir``. Beside each report stands the same
question written as plain SQL over tables of the same names (``*_SQL``); the
tests run that SQL on DuckDB and compare.

Plan notes. Order lines are the largest table by far and one product (or one
order) may hold a large share of them. Reports that need order totals first
aggregate lines per ``orderid`` (a partial, map-side aggregation that absorbs
skew) and only then join the much smaller per-order result to headers and
customers. Anti and semi joins against a fact table first reduce it to its
distinct key values for the same reason.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.money import money_sum, order_line_total
from waybill.functions.text import before_first, e_mail, field, full_name, trim_spaces
from waybill.session import cut_lineage, partitions_for
from waybill.sources.tables import Tables

CUSTOMER_BRIEF = ["contactname", "city", "tag", "custid"]
CUSTOMER_DETAILS = ["custid", "companyname", "contactname", "contacttitle", "address", "city", "region", "postalcode"]
LOCATION = ["country", "region", "city"]
#: Items of orders that one task pairs with each other.
ITEMS_PER_PARTITION = 1_000_000

# Line totals as SQL, shared by the check queries below.
LINE_TOTAL_SQL = "CAST(round_even(d.unitprice * d.qty * (1 - d.discount), 2) AS DECIMAL(19,2))"


def order_totals(details: DataFrame) -> DataFrame:
    """``(orderid, total)`` per order: the sum of its non-NULL line totals.

    Repeated lines count each time; the total is NULL when every line of the
    order has a NULL total. Aggregating before any join keeps the later joins
    one row per order, whatever the skew of lines per order or product.
    """
    return details.groupBy("orderid").agg(money_sum(order_line_total()).alias("total"))


# ---------------------------------------------------------------- filters

def employee_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every employee with a sanitised ``first.last@monitor.ru`` address."""
    emp = Tables(spark, base_dir).employees
    return emp.select("empid", "lastname", "firstname", e_mail("firstname", "lastname").alias("e_mail"))


EMPLOYEE_EMAILS_SQL = r"""
SELECT empid, lastname, firstname,
       regexp_replace(lower(coalesce(firstname, '') || '.' || coalesce(lastname, '') || '@monitor.ru'),
                      '[^\p{L}\p{Nd}_.-@]', '_', 'g') AS e_mail
FROM employees
"""


def customer_by_id(spark: SparkSession, base_dir: str, custid: int = 30) -> DataFrame:
    """The customer with id ``custid`` (zero or one row)."""
    return Tables(spark, base_dir).customers.where(F.col("custid") == F.lit(custid)).select(*CUSTOMER_BRIEF)


CUSTOMER_BY_ID_SQL = "SELECT contactname, city, tag, custid FROM customers WHERE custid = 30"


def orders_after_date(spark: SparkSession, base_dir: str, cutoff: str = "2008-04-10") -> DataFrame:
    """Orders dated strictly after ``cutoff``, all columns; the date filter reaches the Parquet scan."""
    oh = Tables(spark, base_dir).order_headers
    return oh.where(F.col("orderdate") > F.lit(cutoff).cast("date"))


ORDERS_AFTER_DATE_SQL = "SELECT * FROM order_headers WHERE orderdate > DATE '2008-04-10'"


def products_in_price_range(spark: SparkSession, base_dir: str, low: str = "100.00", high: str = "250.00") -> DataFrame:
    """Products priced within ``[low, high]``, both bounds included."""
    p = Tables(spark, base_dir).products
    price = F.col("unitprice")
    return p.where(price.between(F.lit(low).cast("decimal(19,2)"), F.lit(high).cast("decimal(19,2)"))).select(
        "productid", "productname", "unitprice")


PRODUCTS_IN_PRICE_RANGE_SQL = """
SELECT productid, productname, unitprice FROM products WHERE unitprice BETWEEN 100.00 AND 250.00
"""


def customers_in_cities(spark: SparkSession, base_dir: str,
                        cities: tuple[str, ...] = ("Paris", "Berlin", "Madrid")) -> DataFrame:
    """Customers living in one of ``cities`` (exact text)."""
    c = Tables(spark, base_dir).customers
    return c.where(F.col("city").isin(list(cities))).select(*CUSTOMER_BRIEF)


CUSTOMERS_IN_CITIES_SQL = """
SELECT contactname, city, tag, custid FROM customers WHERE city IN ('Paris', 'Berlin', 'Madrid')
"""


def employees_without_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees whose region is NULL; an empty region is a value."""
    e = Tables(spark, base_dir).employees
    return e.where(F.col("region").isNull()).select("empid", "lastname", "firstname", "city", "mgrid")


EMPLOYEES_WITHOUT_REGION_SQL = """
SELECT empid, lastname, firstname, city, mgrid FROM employees WHERE region IS NULL
"""


def _alternation(words: tuple[str, ...]) -> str:
    return "(?:" + "|".join(re.escape(w) for w in words) + ")"


def customers_excluding_names(spark: SparkSession, base_dir: str,
                              names: tuple[str, ...] = ("Linda", "Robert", "Ann")) -> DataFrame:
    """Customers whose contact first name (after the comma) is none of ``names``.

    The whole contact name must read ``<anything>,<spaces><name><spaces>`` to
    be excluded; ``Anna`` or ``linda`` stay. NULL contact names are dropped.
    """
    c = Tables(spark, base_dir).customers
    pattern = r"(?s)\A.*,\s*" + _alternation(names) + r"\s*\z"
    return c.where(~F.col("contactname").rlike(pattern)).select(*CUSTOMER_BRIEF)


CUSTOMERS_EXCLUDING_NAMES_SQL = r"""
SELECT contactname, city, tag, custid FROM customers
WHERE NOT regexp_full_match(contactname, '(?s).*,[ \t\n\x0B\f\r]*(Linda|Robert|Ann)[ \t\n\x0B\f\r]*')
"""


def _like_prefix(initial: str) -> str:
    return initial.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_") + "%,%"


def customers_by_initial(spark: SparkSession, base_dir: str, initials: tuple[str, ...] = ("B", "R", "N")) -> DataFrame:
    """Customers whose raw contact name starts with one of ``initials`` and has a comma after it."""
    c = Tables(spark, base_dir).customers
    cond = None
    for i in initials:
        one = F.col("contactname").like(_like_prefix(i))
        cond = one if cond is None else cond | one
    return c.where(cond).select(*CUSTOMER_BRIEF)


CUSTOMERS_BY_INITIAL_SQL = """
SELECT contactname, city, tag, custid FROM customers
WHERE contactname LIKE 'B%,%' OR contactname LIKE 'R%,%' OR contactname LIKE 'N%,%'
"""


def customer_name_parts(spark: SparkSession, base_dir: str, surname_initials: str = "SK",
                        first_initials: str = "PM") -> DataFrame:
    """Surname and first name of customers whose names start with the given letters.

    The surname is the text before the first comma, the first name the text
    between the first and second comma; both lose outer spaces.
    """
    c = Tables(spark, base_dir).customers
    pattern = (r"(?s)\A\s*[" + re.escape(surname_initials) + r"].+,\s*[" + re.escape(first_initials) + r"].+")
    return c.where(F.col("contactname").rlike(pattern)).select(
        "custid",
        trim_spaces(before_first("contactname", ",")).alias("last_name"),
        trim_spaces(field("contactname", ",", 2)).alias("first_name"),
    )


CUSTOMER_NAME_PARTS_SQL = r"""
SELECT custid,
       trim(split_part(contactname, ',', 1)) AS last_name,
       trim(split_part(contactname, ',', 2)) AS first_name
FROM customers
WHERE regexp_matches(contactname, '(?s)^[ \t\n\x0B\f\r]*[SK].+,[ \t\n\x0B\f\r]*[PM].+')
"""


# ------------------------------------------------------------------ joins

def employee_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with the name of the employee who took it, oldest first."""
    t = Tables(spark, base_dir)
    emp = t.employees.select("empid", full_name("lastname", "firstname").alias("employee_name"))
    return (t.order_headers.select("orderid", "orderdate", "empid")
            .join(emp, "empid")
            .select("employee_name", "orderid", "orderdate")
            .orderBy(F.col("orderdate").asc_nulls_last()))


EMPLOYEE_ORDERS_SQL = """
SELECT concat_ws(' ', e.lastname, e.firstname) AS employee_name, o.orderid, o.orderdate
FROM order_headers o JOIN employees e ON o.empid = e.empid
ORDER BY o.orderdate
"""


def order_line_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order line with its header fields and its discounted, cent-rounded total."""
    t = Tables(spark, base_dir)
    oh = t.order_headers.select("orderid", "custid", "empid", "orderdate")
    return (t.order_details.join(oh, "orderid")
            .select("orderid", "custid", "empid", "orderdate", "productid", "unitprice", "qty", "discount",
                    order_line_total().alias("line_total")))


ORDER_LINE_TOTALS_SQL = f"""
SELECT o.orderid, o.custid, o.empid, o.orderdate, d.productid, d.unitprice, d.qty, d.discount,
       {LINE_TOTAL_SQL} AS line_total
FROM order_details d JOIN order_headers o ON d.orderid = o.orderid
"""


def same_city_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose customer and employee live in the same city."""
    t = Tables(spark, base_dir)
    oh = t.order_headers.select("orderid", "custid", "empid", "shipperid", "orderdate")
    cust = t.customers.select("custid", "companyname", "contactname", F.col("city").alias("cust_city"))
    emp = t.employees.select("empid", F.col("city").alias("emp_city"))
    ship = t.shippers.select("shipperid", F.col("companyname").alias("shipper_name"))
    return (oh.join(cust, "custid").join(emp, "empid").join(ship, "shipperid")
            .where(F.col("cust_city") == F.col("emp_city"))
            .select("orderid", "companyname",
                    trim_spaces(before_first("contactname", ",")).alias("contact_surname"),
                    "orderdate", "shipper_name"))


SAME_CITY_ORDERS_SQL = """
SELECT o.orderid, c.companyname, trim(split_part(c.contactname, ',', 1)) AS contact_surname,
       o.orderdate, s.companyname AS shipper_name
FROM order_headers o
JOIN customers c ON o.custid = c.custid
JOIN employees e ON o.empid = e.empid
JOIN shippers s ON o.shipperid = s.shipperid
WHERE c.city = e.city
"""


# --------------------------------------------------------- set operations

def _locations(df: DataFrame) -> DataFrame:
    return df.select(*LOCATION)


def all_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (country, region, city) of employees or customers; NULL equals NULL."""
    t = Tables(spark, base_dir)
    return _locations(t.employees).union(_locations(t.customers)).distinct()


ALL_LOCATIONS_SQL = """
SELECT country, region, city FROM employees UNION SELECT country, region, city FROM customers
"""


def employee_only_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employee locations where no customer lives (distinct difference, NULL equals NULL)."""
    t = Tables(spark, base_dir)
    return _locations(t.employees).subtract(_locations(t.customers))


EMPLOYEE_ONLY_LOCATIONS_SQL = """
SELECT country, region, city FROM employees EXCEPT SELECT country, region, city FROM customers
"""


def shared_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locations where both employees and customers live."""
    t = Tables(spark, base_dir)
    return _locations(t.employees).intersect(_locations(t.customers))


SHARED_LOCATIONS_SQL = """
SELECT country, region, city FROM employees INTERSECT SELECT country, region, city FROM customers
"""


# ----------------------------------------------------------- aggregations

def product_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest, lowest and mean unit price over all products."""
    p = Tables(spark, base_dir).products
    return p.agg(F.max("unitprice").alias("max_price"), F.min("unitprice").alias("min_price"),
                 (F.sum("unitprice").cast("double") / F.count("unitprice")).alias("avg_price"))


PRODUCT_PRICE_STATS_SQL = """
SELECT max(unitprice) AS max_price, min(unitprice) AS min_price, avg(unitprice)::DOUBLE AS avg_price FROM products
"""


def products_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products per category, by category, NULL category last."""
    p = Tables(spark, base_dir).products
    return (p.groupBy("categoryid").agg(F.count(F.lit(1)).alias("quantity"))
            .orderBy(F.col("categoryid").asc_nulls_last()))


PRODUCTS_PER_CATEGORY_SQL = """
SELECT categoryid, count(*) AS quantity FROM products GROUP BY categoryid ORDER BY categoryid NULLS LAST
"""


def orders_per_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined-row counts per (order empid, employee name) over a full outer join.

    Orders are first counted per empid, so the full join pairs one row per
    empid with at most one employee; an employee without orders contributes
    one joined row, as in the row-level join.
    """
    t = Tables(spark, base_dir)
    per_emp = t.order_headers.groupBy("empid").agg(F.count(F.lit(1)).alias("n"))
    emp = t.employees.select(F.col("empid").alias("e_empid"), "firstname", "lastname")
    joined = per_emp.join(emp, per_emp.empid == emp.e_empid, "full")
    return (joined.groupBy(F.col("empid").alias("g"), full_name("firstname", "lastname").alias("employee_name"))
            .agg(F.sum(F.coalesce(F.col("n"), F.lit(1))).cast("bigint").alias("orders"))
            .select("orders", "employee_name"))


ORDERS_PER_EMPLOYEE_SQL = """
SELECT count(*) AS orders, concat_ws(' ', e.firstname, e.lastname) AS employee_name
FROM order_headers o FULL JOIN employees e ON o.empid = e.empid
GROUP BY o.empid, concat_ws(' ', e.firstname, e.lastname)
"""


def top_customers(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` customers who spent most over all their orders, for key-account lists.

    Lines are summed per order and orders per customer before the names are joined.
    """
    t = Tables(spark, base_dir)
    spent = (order_totals(t.order_details).join(t.order_headers.select("orderid", "custid"), "orderid")
             .groupBy("custid").agg(money_sum("total").alias("total_spent")))
    return (spent.join(t.customers.select("custid", "contactname"), "custid")
            .select("custid", trim_spaces(F.replace(F.col("contactname"), F.lit(","), F.lit(" "))).alias("customer"),
                    "total_spent")
            .orderBy(F.col("total_spent").desc_nulls_first(), "custid").limit(k))


TOP_CUSTOMERS_SQL = f"""
SELECT c.custid, trim(replace(c.contactname, ',', ' ')) AS customer,
       CAST(sum({LINE_TOTAL_SQL}) AS DECIMAL(19,2)) AS total_spent
FROM order_details d JOIN order_headers o ON d.orderid = o.orderid JOIN customers c ON o.custid = c.custid
GROUP BY c.custid, c.contactname
ORDER BY total_spent DESC NULLS FIRST, c.custid LIMIT 5
"""


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often two products are in one order, and how much more often than by chance, for cross-selling.

    Lines are first reduced to each order's distinct products; pairs then form
    within orders, so a best seller's lines are never matched with each other.
    Orders are dealt over as many partitions as there are items for, so that the
    pairs counted in one task stay few however large the table is.
    """
    items = cut_lineage(Tables(spark, base_dir).order_details.select("orderid", "productid").distinct())
    orders = items.select("orderid").distinct().count()
    by_order = items.repartition(partitions_for(spark, items.count(), ITEMS_PER_PARTITION), "orderid")
    sold = items.groupBy("productid").count()
    first, second = sold.toDF("product_a", "orders_a"), sold.toDF("product_b", "orders_b")
    pairs = (by_order.toDF("orderid", "product_a").join(by_order.toDF("orderid", "product_b"), "orderid")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    return pairs.join(first, "product_a").join(second, "product_b").select(
        "product_a", "product_b", "orders_together",
        (F.col("orders_together").cast("double") * orders / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT orderid, productid FROM order_details),
sold AS (SELECT productid, count(*) AS n FROM items GROUP BY 1)
SELECT a.productid AS product_a, b.productid AS product_b, count(*) AS orders_together,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT orderid) FROM items) / (any_value(x.n) * any_value(y.n)) AS lift
FROM items a JOIN items b ON a.orderid = b.orderid AND a.productid < b.productid
JOIN sold x ON x.productid = a.productid JOIN sold y ON y.productid = b.productid
GROUP BY 1, 2
"""


def top_orders(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` orders with the largest discounted totals, with the customer's contact name.

    Lines are summed per order before the joins; ``orderBy(...).limit(k)``
    becomes a per-partition top-k, so only ``k`` rows per partition move.
    """
    t = Tables(spark, base_dir)
    totals = order_totals(t.order_details)
    oh = t.order_headers.select("orderid", "custid")
    cust = t.customers.select("custid", "contactname")
    return (totals.join(oh, "orderid").join(cust, "custid")
            .select(F.col("orderid").alias("order_id"),
                    trim_spaces(F.replace(F.col("contactname"), F.lit(","), F.lit(" "))).alias("customer"),
                    F.col("total").alias("total_order_price"))
            .orderBy(F.col("total_order_price").desc_nulls_first(), F.col("order_id").asc())
            .limit(k))


TOP_ORDERS_SQL = f"""
SELECT o.orderid AS order_id, trim(replace(c.contactname, ',', ' ')) AS customer,
       CAST(sum({LINE_TOTAL_SQL}) AS DECIMAL(19,2)) AS total_order_price
FROM order_details d JOIN order_headers o ON d.orderid = o.orderid JOIN customers c ON o.custid = c.custid
GROUP BY o.orderid, c.contactname
ORDER BY total_order_price DESC NULLS FIRST, order_id
LIMIT 5
"""


def yearly_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and distinct ordering customers per calendar year."""
    oh = Tables(spark, base_dir).order_headers
    return oh.groupBy(F.year("orderdate").alias("year")).agg(
        F.count(F.lit(1)).alias("count_orders"), F.count_distinct("custid").alias("count_customers"))


YEARLY_ORDERS_SQL = """
SELECT CAST(year(orderdate) AS INTEGER) AS year, count(*) AS count_orders, count(DISTINCT custid) AS count_customers
FROM order_headers GROUP BY 1
"""


def large_orders(spark: SparkSession, base_dir: str, threshold: str = "1000.00") -> DataFrame:
    """Orders with a header whose total exceeds ``threshold``, largest first."""
    t = Tables(spark, base_dir)
    headers = t.order_headers.select("orderid")
    return (order_totals(t.order_details).join(headers, "orderid", "left_semi")
            .where(F.col("total") > F.lit(threshold).cast("decimal(19,2)"))
            .select(F.col("orderid").alias("order_id"), F.col("total").alias("total_order_price"))
            .orderBy(F.col("total_order_price").desc_nulls_first()))


LARGE_ORDERS_SQL = f"""
SELECT d.orderid AS order_id, CAST(sum({LINE_TOTAL_SQL}) AS DECIMAL(19,2)) AS total_order_price
FROM order_details d WHERE d.orderid IN (SELECT orderid FROM order_headers)
GROUP BY d.orderid HAVING sum({LINE_TOTAL_SQL}) > 1000.00
ORDER BY total_order_price DESC
"""


# ------------------------------------------------------------- subqueries

def newest_customer_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders of the customer with the highest id.

    The largest id is a scalar subquery, so the comparison reaches the scan.
    """
    t = Tables(spark, base_dir)
    newest = t.customers.agg(F.max("custid")).scalar()
    return t.order_headers.where(F.col("custid") == newest).select("custid", "orderid", "orderdate")


NEWEST_CUSTOMER_ORDERS_SQL = """
SELECT custid, orderid, orderdate FROM order_headers WHERE custid = (SELECT max(custid) FROM customers)
"""


def _last_day_orders(t: Tables) -> DataFrame:
    last_day = t.order_headers.agg(F.max("orderdate")).scalar()
    return t.order_headers.select("orderdate", "custid").where(F.col("orderdate") == last_day)


def last_day_customers_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers who ordered on the latest order date, once per such order."""
    t = Tables(spark, base_dir)
    return _last_day_orders(t).join(t.customers, "custid").select(*CUSTOMER_DETAILS)


LAST_DAY_CUSTOMERS_JOIN_SQL = """
SELECT c.custid, c.companyname, c.contactname, c.contacttitle, c.address, c.city, c.region, c.postalcode
FROM customers c JOIN order_headers o ON c.custid = o.custid
WHERE o.orderdate = (SELECT max(orderdate) FROM order_headers)
"""


def last_day_customers_semi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers who ordered on the latest order date, once per customer."""
    t = Tables(spark, base_dir)
    return t.customers.join(_last_day_orders(t), "custid", "left_semi").select(*CUSTOMER_DETAILS)


LAST_DAY_CUSTOMERS_SEMI_SQL = """
SELECT custid, companyname, contactname, contacttitle, address, city, region, postalcode
FROM customers
WHERE custid IN (SELECT custid FROM order_headers WHERE orderdate = (SELECT max(orderdate) FROM order_headers))
"""


def customers_without_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose id appears in no order."""
    t = Tables(spark, base_dir)
    ordering = t.order_headers.select("custid").where(F.col("custid").isNotNull()).distinct()
    return t.customers.join(ordering, "custid", "left_anti").select(
        "custid", "companyname", "contactname", "address", "city")


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT custid, companyname, contactname, address, city FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.custid = c.custid)
"""


def orders_by_customer_country(spark: SparkSession, base_dir: str, country: str = "Mexico") -> DataFrame:
    """Orders of customers living in ``country``; the ship-to country plays no part."""
    t = Tables(spark, base_dir)
    local = t.customers.where(F.col("country") == F.lit(country)).select("custid")
    return t.order_headers.join(local, "custid", "left_semi").select("custid", "orderid", "orderdate", "shipcountry")


ORDERS_BY_CUSTOMER_COUNTRY_SQL = """
SELECT custid, orderid, orderdate, shipcountry FROM order_headers
WHERE custid IN (SELECT custid FROM customers WHERE country = 'Mexico')
"""


def priciest_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product at its category's highest price; ties all kept, NULL category never.

    The per-category maximum is a small aggregate joined back on
    ``(categoryid, unitprice)``, so no category is gathered into one task.
    """
    p = Tables(spark, base_dir).products
    top = (p.where(F.col("categoryid").isNotNull())
           .groupBy("categoryid").agg(F.max("unitprice").alias("unitprice")))
    return p.join(top, ["categoryid", "unitprice"], "left_semi").select(
        "productid", "productname", "supplierid", "categoryid", "unitprice", "discontinued")


PRICIEST_PER_CATEGORY_SQL = """
SELECT productid, productname, supplierid, categoryid, unitprice, discontinued FROM products
WHERE (categoryid, unitprice) IN (SELECT categoryid, max(unitprice) FROM products GROUP BY categoryid)
"""
