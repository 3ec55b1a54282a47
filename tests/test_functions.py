"""Value cases of the column standardisers."""
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline import functions as L
from ledgerline.functions import text


def apply(spark, fn, values, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(fn(L.null_tokens(F.col("v")))).collect()]


def test_null_tokens_are_exact(spark):
    values = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", " NA", "na", None]
    assert apply(spark, lambda c: c, values) == [None] * 11 + [" NA", "na", None]


def test_ids_and_codes(spark):
    assert apply(spark, L.upper_code, [" c-7 ", "T-7", "\tt-7\t", None, "   "]) == ["C-7", "T-7", "T-7", None, ""]


def test_status_sentinel(spark):
    assert apply(spark, L.clean_status, [" none ", "None", "NONE", "active ", "  "]) == [None, None, None, "ACTIVE", ""]


def test_names_and_types(spark):
    names = ["  mia   d'arcy-lowe ", "3rd", "PhD", "ÉLISE  o'neil", None]
    assert apply(spark, L.clean_name, names) == ["Mia D'Arcy-Lowe", "3Rd", "Phd", "Élise O'Neil", None]
    assert apply(spark, L.clean_type, ["checking ", " SAVINGS"]) == ["Checking", "Savings"]
    assert apply(spark, L.collapse_whitespace, [" a \t b  c ", "   "]) == ["a b c", ""]


def test_email_phone_country(spark):
    assert apply(spark, L.clean_email, [" Mia+X@Example.COM "]) == ["mia+x@example.com"]
    phones = ["(202) 555-0143", "+1-202-555-0143", "555-0143", "001-202-555-0143", "202-555-0143x12", None]
    assert apply(spark, L.clean_phone, phones) == ["+12025550143", "+12025550143", None, None, None, None]
    countries = ["U.S.", "u s a", " United States", "United States of America", " peru ", "US"]
    assert apply(spark, L.clean_country, countries) == ["USA", "USA", "USA", "United States of America", "peru",
                                                        "USA"]


def test_currencies(spark):
    values = ["$usd", " g bp", None, "$", "NULL", "  ", " eur ", "GBP"]
    assert apply(spark, L.currency_lenient_txn, values) == ["USD", "GBP", "USD", None, "USD", "USD", "EUR", "GBP"]
    assert apply(spark, L.currency_lenient_account, values) == ["USD", "GBP", "USD", None, "USD", None, "EUR", "GBP"]
    assert apply(spark, L.currency_strict, values) == ["USD", "USD", None, "USD", None, "USD", "EUR", "USD"]


def test_amounts(spark):
    values = ["$1,234.50", "usd 1234.5", "-5", "1E3", "EUR 5", "(5)", "12D", "inf", "1.005", "99999999999999999",
              " 12 ", "USD1234.50"]
    expected = [Decimal("1234.50"), Decimal("1234.50"), Decimal("-5.00"), Decimal("1000.00"), None, None, None,
                None, Decimal("1.01"), None, Decimal("12.00"), Decimal("1234.50")]
    assert apply(spark, L.parse_amount, values) == expected


def test_birth_dates(spark):
    values = ["2/3/1991", "1980-01-05", "19800101", "2/30/2021", "31/31/1980", "soon", None]
    expected = [dt.date(1991, 2, 3), dt.date(1980, 1, 5), dt.date(1980, 1, 1), None, None, None, None]
    assert apply(spark, L.parse_birth_date, values) == expected


@pytest.mark.parametrize("text, lenient, utc", [
    ("2022-06-01T10:00:00+02:00", dt.datetime(2022, 6, 1, 10), dt.datetime(2022, 6, 1, 8)),
    ("2022-06-01T10:00:00-05:30", dt.datetime(2022, 6, 1, 10), dt.datetime(2022, 6, 1, 15, 30)),
    ("2024-09-19T18:44:53Z", dt.datetime(2024, 9, 19, 18, 44, 53), dt.datetime(2024, 9, 19, 18, 44, 53)),
    ("2020-01-01 1:02:03.999", dt.datetime(2020, 1, 1, 1, 2, 3), dt.datetime(2020, 1, 1, 1, 2, 3)),
    ("5/26/2021 11:54", dt.datetime(2021, 5, 26, 11, 54), dt.datetime(2021, 5, 26, 11, 54)),
    ("5/26/2021", dt.datetime(2021, 5, 26), dt.datetime(2021, 5, 26)),
    ("2020/01/22 02:12", dt.datetime(2020, 1, 22, 2, 12), dt.datetime(2020, 1, 22, 2, 12)),
    ("10-21-2022", dt.datetime(2022, 10, 21), dt.datetime(2022, 10, 21)),
    ("2021-03-21", dt.datetime(2021, 3, 21), dt.datetime(2021, 3, 21)),
    ("2021-02-30T10:00:00", dt.datetime(1970, 1, 1), None),
    ("soon", dt.datetime(1970, 1, 1), None),
    ("NaN", dt.datetime(1970, 1, 1), None),
    ("1/2/2020 24:00", dt.datetime(1970, 1, 1), None),
    (None, dt.datetime(1970, 1, 1), None),
])
def test_times(spark, text, lenient, utc):
    assert apply(spark, L.timestamp_lenient, [text]) == [lenient]
    assert apply(spark, L.timestamp_utc, [text]) == [utc]


def test_strip_removes_what_python_strips_without_a_regular_expression(spark):
    every = [chr(i) for i in range(1, 0x10000) if not 0xD800 <= i < 0xE000]
    texts = spark.createDataFrame([(f"{c}a{c}b{c}",) for c in every], "t string").select("t", text.strip("t").alias("out"))
    assert [r for r in texts.collect() if r["out"] != r["t"].strip()] == []
    assert "regexp" not in texts._jdf.queryExecution().toString().lower()
