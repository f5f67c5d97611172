"""Column expressions on hand-built values, including awkward ones."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from waybill.functions.durations import duration_minutes
from waybill.functions.formats import CATEGORY_PATTERN, DOCUMENT_PATTERN, DURATION_FORMAT_PATTERN, PLATE_PATTERN
from waybill.functions.money import line_total, raise_percent
from waybill.functions.text import e_mail, full_name


def _one(spark, expr, schema, value):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


def test_raise_percent_truncates_cents_in_order(spark):
    df = spark.createDataFrame([(Decimal("230.00"),), (Decimal("7550.00"),), (Decimal("-10.55"),)],
                               "p decimal(19,2)")
    once = df.select(raise_percent(F.col("p"), 13).alias("p"))
    twice = once.select(raise_percent(F.col("p"), 30).alias("p"))
    assert [r.p for r in once.collect()] == [Decimal("259.90"), Decimal("8531.50"), Decimal("-11.30")]
    assert twice.first().p == Decimal("336.70")


def test_line_total_rounds_half_to_even_once(spark):
    rows = [(Decimal("0.25"), 1, Decimal("0.500")),    # 0.125 -> 0.12
            (Decimal("0.35"), 1, Decimal("0.500")),    # 0.175 -> 0.18
            (Decimal("12.35"), 3, Decimal("0.125")),   # 32.41875 -> 32.42
            (Decimal("9.99"), -2, Decimal("0.000")),   # negative quantity
            (Decimal("9.99"), 2, None)]                # missing discount
    df = spark.createDataFrame(rows, "p decimal(19,2), q int, d decimal(4,3)")
    got = [r.t for r in df.select(line_total("p", "q", "d").alias("t")).collect()]
    assert got == [Decimal("0.12"), Decimal("0.18"), Decimal("32.42"), Decimal("-19.98"), None]


def test_duration_minutes(spark):
    cases = {
        "07:45": 465, "7:05": 425, "2 days 4:05": 2 * 1440 + 245, "1 day 00:00": 1440, "3 days": 4320,
        "1 day": 1440, "23:59": 1439, "99:00": 5940,
        "approx 07:45": None, "7:60": None, " 07:45": None, "07:45 ": None, "2 days": 2880, "days 1:00": None,
        "": None, "1 days  4:05": None, "12:3": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.m for r in df.select("t", duration_minutes("t").alias("m")).collect()}
    for text, minutes in cases.items():
        assert got[text] == minutes, text
    assert got[None] is None


def test_e_mail_sanitising(spark):
    # Names made up for the test.
    rows = [("Anna-Marie", "O'Neil"), (" Tom", "Van Dam "), ("Zoë", "Kühn"), (None, "Reed"), ("A/b:c", "x?y=z"),
            ("Ivan", "Толмачёв")]
    df = spark.createDataFrame(rows, "f string, l string")
    got = [r.e for r in df.select(e_mail("f", "l").alias("e")).collect()]
    assert got == ["anna_marie.o_neil@monitor.ru", "_tom.van_dam_@monitor.ru", "zoë.kühn@monitor.ru",
                   ".reed@monitor.ru", "a/b:c.x?y=z@monitor.ru", "ivan.толмачёв@monitor.ru"]


def test_decomposed_accent_is_not_a_letter(spark):
    decomposed = "Ku\u0308hn"
    got = _one(spark, e_mail(F.lit("a"), F.col("l")), "l string", decomposed)
    assert got == "a.ku_hn@monitor.ru"


def test_full_name_skips_null_keeps_empty(spark):
    df = spark.createDataFrame([("A", "B", None), ("A", "B", ""), (None, None, None)], "a string, b string, c string")
    got = [r.n for r in df.select(full_name("a", "b", "c").alias("n")).collect()]
    assert got == ["A B", "A B ", ""]


def _matches(spark, pattern, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r.m for r in df.select(F.col("v").rlike(pattern).alias("m")).collect()]


def test_document_format(spark):
    assert _matches(spark, DOCUMENT_PATTERN, ["11 22 333444", "11 22 333444 extra", "1122333444", "11  22 333444",
                                              "11\t22 333444"]) == [True, True, False, False, True]


def test_category_format(spark):
    values = ["B", "B, C1E", "A1,B1 , Tm", "B;C", "X", "b", "", "B,", "C1E,D1E"]
    assert _matches(spark, CATEGORY_PATTERN, values) == [True, True, True, False, False, False, False, False, True]


def test_plate_format(spark):
    values = ["К321МН77RUS", "КМ32177RUS", "КМ321777RUS", "К000МН77RUS", "КМ00077RUS", "K321MH77RUS",
              "К321МН77RUS ", "К 321МН77RUS", "К321МН7RUS"]
    assert _matches(spark, PLATE_PATTERN, values) == [True, True, True, False, False, False, False, False, False]


def test_duration_format(spark):
    values = ["07:45", "2 days 4:05", "junk 7:45", "7:60", "2 days", "29:59", "7:45\n"]
    assert _matches(spark, DURATION_FORMAT_PATTERN, values) == [True, True, True, False, False, True, False]
