"""Column functions on small invented rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from procurelake.functions import cleaning as C
from procurelake.functions import formatting as FM
from tests import record_by_record as RB


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


DATE_CASES = {
    "03-JAN-2022": dt.date(2022, 1, 3),
    "03-01-2022": dt.date(2022, 3, 1),
    "2022-01-03": dt.date(2022, 1, 3),
    "01/03/2022": dt.date(2022, 1, 3),
    "03.01.2022": dt.date(2022, 3, 1),
    "2022/01/03": dt.date(2022, 1, 3),
    "03-Jan-22": dt.date(2022, 1, 3),
    "20220103": dt.date(2022, 1, 3),
    "03JAN2022": dt.date(2022, 1, 3),
    "03012022": dt.date(2022, 3, 1),
    " 3 January 2022 ": dt.date(2022, 1, 3),
    "03.01.22": dt.date(2022, 3, 1),
    "28-08-2022": dt.date(2022, 8, 28),
    "03-06-2022": dt.date(2022, 3, 6),
    "13012022": dt.date(2022, 1, 13),
    "29-02-2024": dt.date(2024, 2, 29),
    "Jan 3, 2022": dt.date(2022, 1, 3),
    "31-02-2023": None,
    "29-02-2023": None,
    "N/A": None,
    "TBC": None,
    "0000-01-01": None,
    "2022-13-01": None,
    "": None,
    None: None,
}


def test_date_masks(spark):
    df = C.with_normalized_dates(one_column(spark, list(DATE_CASES)), {"d": "v"})
    got = {r["v"]: r["d"] for r in df.collect()}
    assert got == DATE_CASES


def test_filter_on_dates_normalizes_each_text_once(spark):
    df = C.with_normalized_dates(one_column(spark, list(DATE_CASES)), {"d": "v"}).where("d is null")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    filters = [step for step in plan.splitlines() if "Filter" in step]
    assert sum(step.count("regexp_replace") for step in filters or [plan]) == 1


def test_dates_match_record_by_record_parser(spark, data_dir):
    texts = set()
    for r in pq.read_table(data_dir / "sf0.01" / "po_extract.parquet", columns=["order_date", "invoice_date"]).to_pylist():
        texts.update(v for v in r.values() if v)
    df = C.with_normalized_dates(one_column(spark, sorted(texts)), {"d": "v"})
    got = {r["v"]: r["d"] for r in df.collect()}
    assert got == {t: RB.parse_date(t) for t in texts}


@pytest.mark.parametrize(
    "text,amount",
    [
        ("10,000", "10000"), ("581,9625", "5819625"), ("25oo", "25"), ("S,000", "0"), ("I200", "200"),
        ("12.50", "1250"), ("-5", "5"), (None, "0"), ("", "0"), ("N/A", "0"), (" 1 234 ", "1234"),
        ("12345678901234567", None),
    ],
)
def test_clean_amount(spark, text, amount):
    got = one_column(spark, [text]).select(C.clean_amount(F.col("v"))).first()[0]
    assert got == (None if amount is None else Decimal(amount).quantize(Decimal("0.01")))


def test_repair_digits(spark):
    df = one_column(spark, ["25oo", "S,000", "I200", "3,4S0", "O1l"])
    got = [r[0] for r in df.select(C.clean_amount(C.repair_amount_digits(F.col("v")))).collect()]
    assert got == [Decimal(x).quantize(Decimal("0.01")) for x in ("2500", "5000", "1200", "3450", "1")]


def test_phone_pieces(spark):
    df = one_column(spark, ["555 0101, 5555 0102", "55550103.", "555 0101 / 5555 0102", None, ",.,"])
    got = [tuple(r) for r in df.select(C.phone_piece(F.col("v"), 0), C.phone_piece(F.col("v"), 1)).collect()]
    assert got == [("5550101", "55550102"), ("55550103", None), ("5550101/55550102", None), (None, None), (None, None)]


def test_address_and_names(spark):
    df = one_column(spark, ["12 Road, -, Town", ", - ,", "-, Lane", None])
    assert [r[0] for r in df.select(C.clean_address(F.col("v"))).collect()] == ["12 Road, Town", ", - ,", "-, Lane", None]
    names = one_column(spark, ["  Acme Ltd ", "ACME LTD", "   ", "\tTab "])
    assert [r[0] for r in names.select(C.strip_spaces(F.col("v"))).collect()] == ["Acme Ltd", "ACME LTD", None, "\tTab"]


def test_split_order_ref(spark):
    refs = ["PO000123-4", "PO000123-A", "PO000123-1a", "PO000123-", "PO000123- 2", "PO1-99999999999999999999"]
    df = one_column(spark, refs).select(C.parent_ref(F.col("v")), C.line_number(F.col("v")))
    assert [tuple(r) for r in df.collect()] == [
        ("PO000123", 4), ("PO000123", None), ("PO000123", None), ("PO000123", None), ("PO000123", 2), ("PO1", None)
    ]


def test_format_amount(spark):
    values = ["750000", "0", "99999999.99", "100000000", "-100000000", "-1234.5", "2.345", None]
    df = spark.createDataFrame([(None if v is None else Decimal(v),) for v in values], "v decimal(20,3)")
    got = [r[0] for r in df.select(FM.format_amount(F.col("v"))).collect()]
    assert got == [
        "    750,000.00", "          0.00", " 99,999,999.99", "#" * 14, "#" * 14, "     -1,234.50", "          2.35", None
    ]


def test_format_phone(spark):
    df = one_column(spark, ["5550101", "55550102", "0123", "123456789", "5741254S", "555 0101", None, "0000"])
    got = [r[0] for r in df.select(FM.format_phone(F.col("v"))).collect()]
    assert got == ["  555-0101", " 5555-0102", "       123", "#" * 10, "5741254S", "555 0101", None, "         0"]


def test_title_case(spark):
    df = one_column(spark, ["BA'LOKIRU CO. LTD.", "KIPO-ZAVU & SONS", "3M UNIT", "NÖRDA LTD", "  spaced  out "])
    got = [r[0] for r in df.select(FM.title_case(F.col("v"))).collect()]
    assert got == ["Ba'Lokiru Co. Ltd.", "Kipo-Zavu & Sons", "3m Unit", "Nörda Ltd", "  Spaced  Out "]


def test_dates_printed(spark):
    df = spark.createDataFrame([(dt.date(2022, 1, 10),), (dt.date(2022, 9, 5),), (dt.date(2022, 5, 3),)], "d date")
    got = [tuple(r) for r in df.select(FM.order_period(F.col("d")), FM.long_date(F.col("d"))).collect()]
    assert got == [("JAN-2022", "January   10, 2022"), ("SEP-2022", "September 05, 2022"), ("MAY-2022", "May       03, 2022")]


def test_invoice_action(spark):
    df = one_column(spark, [None, "Pending", "pending", " Pending", "Paid"])
    got = [r[0] for r in df.select(FM.invoice_action(F.col("v"))).collect()]
    assert got == ["To verify", "To follow up", "OK", "OK", "OK"]


def test_order_number(spark):
    df = one_column(spark, ["PO007", "PO000123", "POX12", "PO99999999999999999999", "PO"])
    assert [r[0] for r in df.select(FM.order_number(F.col("v"))).collect()] == [7, 123, None, None, None]
