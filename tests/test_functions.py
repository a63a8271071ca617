"""Cleaning and strict parsing of delivered text, on made-up values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions.docs import doc_key, doc_kind, doc_valid, phone_digits
from strata.functions.mask import mask_doc, mask_email
from strata.functions.parse import parse_date, parse_decimal, parse_int, parse_timestamp
from strata.functions.text import clean, collapse_spaces


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


def test_clean_blank_and_spaces(spark):
    assert one(spark, "  ", clean) is None
    assert one(spark, " 7 ", clean) == "7"
    assert one(spark, None, clean) is None
    assert one(spark, "  Ana   de  Sá ", collapse_spaces) == "Ana de Sá"


def test_dates_are_strict(spark):
    both = lambda c: parse_date(c, ("yyyy-MM-dd", "dd/MM/yyyy"))
    assert one(spark, "2024-02-29", both) == dt.date(2024, 2, 29)
    assert one(spark, "2024-02-30", both) is None
    assert one(spark, "2025-13-01", both) is None
    assert one(spark, "31/01/2025", both) == dt.date(2025, 1, 31)
    assert one(spark, "2025-1-5", both) is None
    assert one(spark, "31/01/2025", parse_date) is None
    for text in ("2025-01-31\n", "31/01/2025\n", " 2025-01-31", "30/02/2024"):
        assert one(spark, text, both) is None


def test_timestamp(spark):
    assert one(spark, "2025-03-04 05:06:07", parse_timestamp) == dt.datetime(2025, 3, 4, 5, 6, 7)
    assert one(spark, "2025-02-30 05:06:07", parse_timestamp) is None
    assert one(spark, "2025-03-04 25:06:07", parse_timestamp) is None


def test_numbers(spark):
    assert one(spark, "-12.5", parse_decimal) == Decimal("-12.50")
    assert one(spark, "12,50", parse_decimal) is None
    assert one(spark, "n/a", parse_decimal) is None
    assert one(spark, "1.505", parse_decimal) is None
    assert one(spark, "7", parse_int) == 7
    assert one(spark, "1.5", parse_int) is None
    assert one(spark, "99999999999", parse_int) is None


def test_documents(spark):
    assert one(spark, "412.272.505-07", doc_key) == "41227250507"
    assert one(spark, " 51.512.409/0001-33 ", doc_key) == "51512409000133"
    assert one(spark, "N/A", doc_key) is None
    assert one(spark, "41227250507", doc_kind) == "person"
    assert one(spark, "123", doc_kind) is None
    assert one(spark, "00000000000", doc_valid) is False
    assert one(spark, "+5553927083067", phone_digits) == "53927083067"
    assert one(spark, "(41) 96006-3817", phone_digits) == "41960063817"


def test_masks(spark):
    assert one(spark, "41227250507", mask_doc) == "412******07"
    assert one(spark, "ana.silva@x.example", mask_email) == "a***@x.example"
    assert one(spark, None, mask_email) is None
