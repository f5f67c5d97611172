"""Names that are one typing error apart, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.sources.tables import Tables


def one_edit_apart(names: DataFrame) -> DataFrame:
    """Pairs of different names of one ``kind`` that a single inserted, removed or replaced character tells apart.

    ``names`` has one row per ``kind`` and ``name``. Every name is indexed with
    one character left out at each position. A name with a character too many
    then equals the other name; names that differ in one character are equal
    with the same position left out. Both are equi-joins on hashes, checked on
    the texts. Returns ``(kind, a, b)``, each pair once, and further columns of
    ``names`` for both names, with ``a_`` and ``b_`` before their own names.

    The index is many times larger than the names it is made from, which its
    estimated size doesn't show, so both joins are asked to sort and merge
    instead of sending one side to every executor.
    """
    more = [c for c in names.columns if c not in ("kind", "name")]
    rest = F.struct(F.expr("substring(name, 1, at - 1)"), F.expr("substring(name, at + 1)"))
    gaps = (names.where("length(name) > 0").select("*", F.explode(F.expr("sequence(1, length(name))")).alias("at"))
            .withColumn("rest", F.xxhash64(F.concat(rest["col1"], rest["col2"]))))
    # Leaving out any one of several equal characters in a row gives the same text, so the last of them stands for all.
    longer = gaps.where("at = length(name) OR substring(name, at, 1) <> substring(name, at + 1, 1)").alias("x")
    whole = names.withColumn("rest", F.xxhash64("name")).alias("y")
    inserted = longer.join(whole.hint("merge"), ["kind", "rest"]).where(
        "concat(substring(x.name, 1, at - 1), substring(x.name, at + 1)) = y.name")
    x, y = gaps.alias("x"), gaps.alias("y")
    replaced = x.join(y.hint("merge"), ["kind", "at", "rest"]).where("""x.name < y.name AND length(x.name) = length(y.name)
        AND substring(x.name, 1, at - 1) = substring(y.name, 1, at - 1)
        AND substring(x.name, at + 1) = substring(y.name, at + 1)""")
    pair = ["kind", F.col("x.name").alias("a"), F.col("y.name").alias("b"),
            *[F.col(f"{side}.{c}").alias(f"{to}_{c}") for side, to in (("x", "a"), ("y", "b")) for c in more]]
    return inserted.select(*pair).union(replaced.select(*pair))


def similar_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names of people, towns and companies that are one typing error apart, the rarer one first."""
    t = Tables(spark, base_dir)
    person = F.concat("lastname", F.lit(" "), "firstname")
    names = (t.passengers.select(F.lit("person").alias("kind"), person.alias("name"))
             .union(t.drivers.select(F.lit("person"), person))
             .union(t.routes.select(F.lit("town"), F.explode(F.array("depart", "arrive"))))
             .union(t.customers.select(F.lit("company"), "companyname")))
    uses = names.where("name IS NOT NULL").groupBy("kind", "name").agg(F.count(F.lit(1)).alias("uses"))
    a, b = F.struct(F.col("a_uses").alias("uses"), F.col("a").alias("name")), F.struct(
        F.col("b_uses").alias("uses"), F.col("b").alias("name"))
    pairs = one_edit_apart(uses).select("kind", F.least(a, b).alias("rare"), F.greatest(a, b).alias("common"))
    return pairs.select("kind", F.col("rare.name").alias("rare_name"), F.col("common.name").alias("common_name"),
                        F.col("rare.uses").alias("rare_uses"), F.col("common.uses").alias("common_uses"))


SIMILAR_SPELLINGS_SQL = """
WITH used AS (
  SELECT 'person' AS kind, lastname || ' ' || firstname AS name FROM passengers
  UNION ALL SELECT 'person', lastname || ' ' || firstname FROM drivers
  UNION ALL SELECT 'town', depart FROM routes UNION ALL SELECT 'town', arrive FROM routes
  UNION ALL SELECT 'company', companyname FROM customers),
names AS (SELECT kind, name, count(*) AS uses FROM used WHERE name IS NOT NULL GROUP BY ALL),
gaps AS (
  SELECT kind, name, uses, pos, name[1:pos - 1] AS head, name[pos + 1:] AS tail
  FROM (SELECT *, unnest(range(1, length(name) + 1)) AS pos FROM names WHERE name <> '')),
pairs AS (
  SELECT DISTINCT g.kind, g.name AS a, g.uses AS m, n.name AS b, n.uses AS k
  FROM gaps g JOIN names n ON n.kind = g.kind AND n.name = g.head || g.tail
  UNION ALL
  SELECT x.kind, x.name, x.uses, y.name, y.uses
  FROM gaps x JOIN gaps y USING (kind, pos, head, tail) WHERE x.name < y.name)
SELECT kind, CASE WHEN (m, a) < (k, b) THEN a ELSE b END AS rare_name, CASE WHEN (m, a) < (k, b) THEN b ELSE a END AS common_name,
       least(m, k) AS rare_uses, greatest(m, k) AS common_uses
FROM pairs
"""
