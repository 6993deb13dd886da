"""Column functions on small rows built here, including odd inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tenderflow.functions import dates, numbers, recode, text
from tenderflow.operators import paths


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


def test_archive_period_and_kind(spark):
    names = ["x_2021.zip", "x_202205.zip", "menores_perfiles_2019.zip", "perfiles_completo_202313.zip",
             "plataformas_agregadas_202401.zip", "no_period.zip", None]
    assert one_column(spark, names, dates.archive_period) == [
        dt.date(2021, 12, 1), dt.date(2022, 5, 1), dt.date(2019, 12, 1), None, dt.date(2024, 1, 1), None, None]
    assert one_column(spark, names, dates.archive_kind) == [
        None, None, "minors", "insiders", "outsiders", None, None]
    assert one_column(spark, names, dates.archive_span_start)[:2] == [dt.date(2021, 1, 1), dt.date(2022, 5, 1)]


def test_deadline_timestamp(spark):
    df = spark.createDataFrame([("2023-05-02", "09:30:00"), ("2023-05-02", None), ("2023-02-30", "10:00:00"),
                                (None, "10:00:00"), ("2023-05-02", "25:00:00")], "d string, t string")
    got = [r.x for r in df.select(dates.deadline_timestamp("d", "t").alias("x")).collect()]
    assert got == [dt.datetime(2023, 5, 2, 9, 30), None, None, None, None]


def test_utc_timestamp(spark):
    got = one_column(spark, ["2023-01-10T00:30:00.250+01:00", "2024-03-07T01:01:26", "2024-02-06T01:01:26.000Z",
                             "2021-03-16", "sin fecha", None, "2021-02-30"], dates.utc_timestamp)
    assert got == [dt.datetime(2023, 1, 9, 23, 30, 0, 250000), dt.datetime(2024, 3, 7, 1, 1, 26),
                   dt.datetime(2024, 2, 6, 1, 1, 26), dt.datetime(2021, 3, 16), None, None, None]


def test_normalize_date(spark):
    got = one_column(spark, ["1/2/2021", "1/2/75", "1/2/68", "31/2/2021", "2020-12-04T22:18:05", "2020-12-04",
                             "04/03/2022", "2020-12-04 22:18:05", "abc", None], dates.normalize_date)
    assert got == [dt.date(2021, 2, 1), dt.date(1975, 2, 1), dt.date(2068, 2, 1), None, dt.date(2020, 12, 4),
                   dt.date(2020, 12, 4), dt.date(2022, 3, 4), None, None, None]
    spaced = one_column(spark, ["2020-12-04 22:18:05"], lambda c: dates.normalize_date(c, allow_space=True))
    assert spaced == [dt.date(2020, 12, 4)]


def test_duration_days(spark):
    got = one_column(spark, ["2 anys 3 mesos 4 dies", "1 any 2 mesos", "01/01/2024 a 01/03/2024",
                             "2024-01-01 00:00:00", "30", None, "24 mesos", "1.5 anys 2 mesos",
                             "3 mesos 1 anys", "anys"], dates.duration_days)
    assert got == [824, 60, 60, 0, None, None, 720, 0, 455, 0]


def test_publisher_domain(spark):
    df = spark.createDataFrame([("https://A.example:8443/p", "https://legal.example/x"),
                                ("no-scheme/p", "https://legal.example/x"),
                                (None, "https://legal.example/x?q=1"), (None, None),
                                ("http://h.example#frag", None)], "p string, l string")
    got = [r.d for r in df.select(text.publisher_domain("p", "l").alias("d")).collect()]
    assert got == ["A.example:8443", "", "legal.example", None, "h.example"]


def test_match_key(spark):
    df = spark.createDataFrame([("Road Works", "E-1", "ES511", "Town"), (None, None, None, "TÓWN"),
                                ("  x" + "y" * 60, "F", None, "B")], "t string, f string, r string, b string")
    keys = [r.k for r in df.select(text.match_key("t", "f", "r", "b").alias("k")).collect()]
    assert keys[0] == "road works&e-1&es511&town"
    assert keys[1] == "&&&tówn"
    assert keys[2] == ("  x" + "y" * 47) + "&f&&b"
    feed_keys = [r.k for r in df.select(text.match_key("t", "f", "r", "b", null_title_matches=False).alias("k"))
                 .collect()]
    assert feed_keys[1] is None


def test_parse_euro_amount(spark):
    got = one_column(spark, ["1.234,56 €", "12.5", "n/a", None, "1.000.000,00 €", "1,2,3", " 7 €"],
                     numbers.parse_euro_amount)
    assert got == [Decimal("1234.56"), Decimal("125.00"), None, None, Decimal("1000000.00"), None, Decimal("7.00")]


def test_parse_decimal_comma(spark):
    got = one_column(spark, ["1,5", "1.234,5", "998.71", " -3 ", "12345678D", None, ""], numbers.parse_decimal_comma)
    assert got == [1.5, None, 998.71, -3.0, None, None, None]


def test_number_to_text(spark):
    full = one_column(spark, [1200.0, 34928530.0, 998.75, 0.1, None], numbers.number_to_text, "double")
    assert full == [["1200.0"], ["34928530.0"], ["998.75"], ["0.1"], None]
    one = one_column(spark, [998.75, 1200.0, 0.05, None], lambda c: numbers.number_to_text(c, one_decimal=True),
                     "double")
    assert one == [["998.8"], ["1200.0"], ["0.1"], None]


def test_strip_list_text_and_first_number(spark):
    assert one_column(spark, ["['3.0', '4.05']", "\"['10.0']\"", "l'aigua", None], text.strip_list_text) == [
        "3, 4.05", "10", "laigua", None]
    got = one_column(spark, ["['7.5', '9']", "abc", "[]", "['x']", "12", "[1, 2]", "['7.5', nan]", None],
                     numbers.first_number)
    assert got == [7.5, None, None, None, 12.0, 1.0, None, None]


def test_code_list_and_unwrap_url(spark):
    assert one_column(spark, ["a||b||c", "a", None, " a || b"], text.code_list_text) == [
        "a,b,c", "a", None, " a , b"]
    assert one_column(spark, ["a||b||c", "a", None], text.code_list) == [["a", "b", "c"], ["a"], None]
    got = one_column(spark, ["{'url': 'http://a.example'}", "http://b.example", '{"url": "http://c.example"}',
                             "{'other': 'x'}", None], text.unwrap_url)
    assert got == ["http://a.example", "http://b.example", "http://c.example", "{'other': 'x'}", None]


def test_sme_flag(spark):
    assert one_column(spark, ["SI", "NO", "si", " SI", None], recode.sme_flag) == [True, False, None, None, None]


def test_blank(spark):
    # Text made only of spaces, tabs, line breaks or no-break spaces is blank.
    got = one_column(spark, ["", " \t\n", " ", "n/a", "None", None, "x"], text.blank)
    assert got == [True, True, True, False, False, True, False]


def test_recode_keeps_or_drops_unknown(spark):
    labels = spark.createDataFrame([("s", "Obres", "3"), ("s", "Obres", "3"), ("s", "Serveis", "2")],
                                   "scheme string, label string, code string")
    df = spark.createDataFrame([(1, "Obres"), (2, "obres"), (3, None)], "i int, v string")
    kept = recode.recode(df, labels, "v", "s", "code", keep_unknown=True).orderBy("i").collect()
    dropped = recode.recode(df, labels, "v", "s", "code", keep_unknown=False).orderBy("i").collect()
    assert [r.code for r in kept] == ["3", "obres", None]
    assert [r.code for r in dropped] == ["3", None, None]
    both = recode.recode_all(df, labels, [("v", "s", "kept", True), ("v", "s", "dropped", False),
                                          ("v", "other", "none", False)]).orderBy("i").collect()
    assert [(r.kept, r.dropped, r.none) for r in both] == [("3", "3", None), ("obres", None, None),
                                                             (None, None, None)]


@pytest.mark.parametrize("value,numeric", [("1", True), ("2.5", True), (" -3 ", True), ("12345678D", False),
                                           ("1,5", False), ("08001", True), ("1.", False), ("", False)])
def test_numeric_rule(spark, value, numeric):
    assert one_column(spark, [value], paths.is_numeric) == [numeric]
