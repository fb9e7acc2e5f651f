"""Value parsers on hand-made inputs, including the irregular spellings pages carry."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pagewright.functions.dates import parse_day_month_year, parse_year_month_day
from pagewright.functions.numbers import (
    first_digit_run,
    parse_floor,
    parse_grouped_number,
    parse_spaced_number,
    price_from_labels,
    round_half_even,
)
from pagewright.functions.text import link_key, trim_unicode

NBSP = " "


def one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_price_from_labels(spark):
    # Price labels made up for the test.
    cases = [
        (["450 000 zł"], Decimal("450000")),
        (["1 250 000 zł"], Decimal("1250000")),
        (["450 000,50 zł"], Decimal("450000.50")),
        ([f"450{NBSP}000 zł"], Decimal("450000")),
        (["Zapytaj o cenę"], Decimal("0")),
        ([], Decimal("0")),
        (None, Decimal("0")),
        (["450 000 zł", "440 000 zł"], Decimal("440000")),
        (["Poprzednia cena 707 700 zł", "674 000 ZŁ"], Decimal("674000")),
        (["674 000 zł", "Cena do negocjacji"], Decimal("674000")),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "labels array<string>")
    got = [r[0] for r in df.select(price_from_labels(F.col("labels"))).collect()]
    assert got == [e for _, e in cases]


def test_grouped_numbers(spark):
    got = one_column(spark, ["48,5 m²", "9 m²", None, "650 zł", "1 200 zł", "brak informacji", f"1{NBSP}289 zł"],
                     parse_grouped_number)
    assert got == [Decimal("48.5"), Decimal("9"), None, Decimal("650"), Decimal("1200"), None, Decimal("1289")]


def test_floor_and_first_int(spark):
    assert one_column(spark, ["parter", "suterena", "> 10", "3/10", "poddasze", " parter\n", None], parse_floor) == [
        0, -1, 10, 3, None, 0, None
    ]
    assert one_column(spark, ["więcej niż 10", "brak", "1987", None], first_digit_run) == [10, None, 1987, None]


def test_dates(spark):
    got = one_column(spark, ["26.02.2021", "6.2.2024", "31.02.2024", "b.d.", " 6.2.2024", "06.02.24", "6.2.2024\n"],
                     parse_day_month_year)
    assert got == [dt.date(2021, 2, 26), dt.date(2024, 2, 6), None, None, None, None, None]
    got = one_column(spark, ["2021-3-7", "2021-03-07", "2023-02-30", "2021/03/07", "21-3-7"], parse_year_month_day)
    assert got == [dt.date(2021, 3, 7), dt.date(2021, 3, 7), None, None, None]


def test_spaced_number(spark):
    got = one_column(spark, ["1 020.50", "-", "", " ", f"1{NBSP}020", "12 400", "-3.5", "1.2.3"],
                     lambda c: parse_spaced_number(c, "decimal(20,4)"))
    assert got == [Decimal("1020.5"), None, None, None, None, Decimal("12400"), Decimal("-3.5"), None]


def test_round_half_even(spark):
    got = one_column(spark, [Decimal("0.0625"), Decimal("0.0635"), Decimal("1.0005"), Decimal("2.0015")],
                     lambda c: round_half_even(c, 3), "decimal(18,4)")
    assert got == [0.062, 0.064, 1.0, 2.002]


def test_trim_and_link_key(spark):
    assert one_column(spark, [f"\n  beton{NBSP}\t", "a b"], trim_unicode) == ["beton", "a b"]
    got = one_column(spark, ["https://x.example/Oferta-Łąka ", " https://x.example/a"], link_key)
    assert got == ["https://x.example/oferta-laka", " https://x.example/a"]


def test_letters_of_every_alphabet_lose_their_accents(spark):
    spellings = {"ǿ": "o", "ά": "α", "й": "и", "Ł": "l", "Ǻ": "a", "ệ": "e", "한": "한"}
    rows = spark.createDataFrame(list(spellings.items()), "link string, base string")
    assert {r.base: r.k for r in rows.select("base", link_key(F.col("link")).alias("k")).collect()} == {b: b for b in spellings.values()}
