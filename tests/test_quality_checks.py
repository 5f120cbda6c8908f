"""Extract quality checks against plain-Python counts over the same rows."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from procurelake import jobs
from procurelake.schemas import EXTRACT_TEXT_COLUMNS
from tests import record_by_record as RB


def python_quality(folder):
    rows = pq.read_table(folder / "po_extract.parquet").to_pylist()
    orders = {r["order_ref"] for r in pq.read_table(folder / "po_order.parquet").to_pylist()}
    recs = RB.records(rows)
    is_header = [r["order_ref"] is not None and "-" not in r["order_ref"] for r in recs]
    is_line = [r["order_ref"] is not None and "-" in r["order_ref"] for r in recs]
    header_refs = {r["order_ref"] for r, h in zip(recs, is_header) if h}
    texts = Counter(tuple(r[c] for c in EXTRACT_TEXT_COLUMNS) for r in recs)
    checks = Counter()
    unreadable = set()
    for r, h, ln in zip(recs, is_header, is_line):
        checks["null_order_ref"] += r["order_ref"] is None
        if ln:
            parent, number = RB.parent_and_number(r["order_ref"])
            checks["bad_line_number"] += number is None
            checks["orphan_line"] += parent not in header_refs and parent not in orders
            if r["invoice_date"] is not None and RB.parse_date(r["invoice_date"]) is None:
                checks["unreadable_invoice_date"] += 1
                unreadable.add((r["_seq"], "invoice_date", r["invoice_date"]))
            long_text = len(r["order_description"] or "") > 200 or len(r["invoice_description"] or "") > 200
            checks["over_long_text"] += long_text
        if h:
            if r["order_date"] is not None and RB.parse_date(r["order_date"]) is None:
                checks["unreadable_order_date"] += 1
                unreadable.add((r["_seq"], "order_date", r["order_date"]))
            checks["over_long_text"] += len(r["order_description"] or "") > 250
        amounts = (r["order_total_amount"], r["order_line_amount"], r["invoice_amount"])
        checks["letters_in_amount"] += any(a is not None and re.search("[A-Za-z]", a) for a in amounts)
    checks["copied_record"] = sum(n - 1 for n in texts.values())
    checks["resent_row"] = len(rows) - len(recs)
    return checks, unreadable


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quality_report_and_unreadable_dates(spark, data_dir, scale):
    folder = data_dir / scale
    expected, unreadable = python_quality(folder)
    got = {r["check_name"]: r["records"] for r in jobs.extract_quality_report(spark, str(folder)).collect()}
    names = ("null_order_ref", "bad_line_number", "orphan_line", "unreadable_order_date", "unreadable_invoice_date",
             "letters_in_amount", "copied_record", "resent_row", "over_long_text")
    assert got == {n: expected[n] for n in names}
    dates = {tuple(r) for r in jobs.unparseable_dates(spark, str(folder)).collect()}
    assert dates == unreadable
