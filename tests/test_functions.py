"""Column functions on small hand-built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tradeflow.functions.dates import dotted_date, month_name, year_third
from tradeflow.functions.money import decimal_mean, line_value
from tradeflow.functions.text import bracket_label, contains_ignoring_case, name_key, starts_with_ignoring_case


def test_bracket_label(spark):
    df = spark.createDataFrame([("Corner Shop (Milltown, XX)",), ("No brackets",), ("Open (only",),
                                ("Two (a) (b)",), (None,)], "s string")
    got = [r[0] for r in df.select(bracket_label("s")).collect()]
    assert got == ["Milltown, XX", None, None, "a", None]


def test_name_patterns_ignore_case(spark):
    df = spark.createDataFrame([("URGENT box",), ("animal toy",), ("toy animal",), (None,), (" Animal hat",)],
                               "name string")
    kept = df.where(contains_ignoring_case("name", "urgent") | starts_with_ignoring_case("name", "Animal"))
    assert sorted(r[0] for r in kept.collect()) == ["URGENT box", "animal toy"]


def test_name_key_ignores_case_and_trailing_spaces(spark):
    df = spark.createDataFrame([("Air Freight  ",), ("AIR FREIGHT",), (" air freight",)], "s string")
    assert [r[0] for r in df.select(name_key("s")).collect()] == ["air freight", "air freight", " air freight"]


def test_date_texts(spark):
    df = spark.createDataFrame([(dt.date(2013, 1, 5),), (dt.date(2014, 4, 30),), (dt.date(2015, 5, 1),),
                                (dt.date(2016, 12, 31),)], "d date")
    rows = df.select(dotted_date("d"), month_name("d"), year_third("d")).collect()
    assert [tuple(r) for r in rows] == [("05.01.2013", "January", 1), ("30.04.2014", "April", 1),
                                        ("01.05.2015", "May", 2), ("31.12.2016", "December", 3)]


def test_line_value_and_mean_are_exact(spark):
    df = spark.createDataFrame([(3, Decimal("0.10")), (1, None), (2, Decimal("0.25"))],
                               "quantity int, unit_price decimal(18,2)")
    total = df.agg(F.sum(line_value()).alias("t"), decimal_mean(F.sum("unit_price"), F.count("unit_price")).alias("m"))
    row = total.first()
    assert row.t == Decimal("0.80")
    assert row.m == Decimal("0.175000")


def test_mean_rounds_half_up(spark):
    df = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.01"),), (Decimal("0.02"),)], "p decimal(18,2)")
    m = df.agg(decimal_mean(F.sum("p"), F.count("p"))).first()[0]
    assert m == Decimal("0.013333")
    df2 = spark.createDataFrame([(Decimal("0.00"),)] * 7 + [(Decimal("0.01"),)], "p decimal(18,2)")
    assert df2.agg(decimal_mean(F.sum("p"), F.count("p"))).first()[0] == Decimal("0.001250")


# Made-up custom-field documents for the test; one is deliberately cut off.
DOCS = [
    '{"CountryOfManufacture": "China", "Tags": ["Vintage", "Vintage"]}',
    '{"CountryOfManufacture": "USA", "Tags": []}',
    '{"CountryOfManufacture": 14.50}',
    '{"CountryOfManufacture": {"a": 1}, "Tags": {"b": 2, "a": 1}}',
    '{"CountryOfManufacture": null, "Tags": null}',
    '{"CountryOfManufacture": "Cut", "Tags": ["V"',
    None,
    '{"Tags": ["vintage ", null, 3, "x"]}',
]
