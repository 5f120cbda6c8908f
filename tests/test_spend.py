"""Spend analyses against plain-Python versions that try every combination or compare every pair."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from procurelake.operators import records as REC
from procurelake.plans import spend
from procurelake.plans.inputs import Inputs
from tests import invented as I
from tests import record_by_record as plain
from tests.conftest import as_multiset


def readings(text):
    repaired = text and text.translate(str.maketrans("oIS", "015"))
    return {v for v in (plain.clean_amount(text), plain.clean_amount(repaired)) if v is not None}, plain.clean_amount(repaired)


def by_trying_all(headers, lines):
    """{_seq: (order_ref, readings, amount)} by adding up every combination of readings."""
    totals, parts = {}, defaultdict(dict)
    for r in sorted(headers, key=lambda r: r._seq):
        totals.setdefault(r.order_ref, (r._seq, readings(r.order_total_amount)[0]))
    for r in sorted(lines, key=lambda r: r._seq):
        parent, number = plain.parent_and_number(r.order_ref)
        found, repaired = readings(r.order_line_amount)
        item = parts[parent].setdefault((number, r.order_description, repaired), (r._seq, set()))
        item[1].update(found)
    out = {}
    for ref, total in totals.items():
        items = [total, *parts[ref].values()]
        open_items = [item for item in items if len(item[1]) > 1]
        solutions = []
        if len(items) > 1 and len(open_items) <= 20 and all(item[1] for item in items):
            solutions = [c for c in itertools.product(*[sorted(item[1]) for item in items]) if sum(c[1:]) == c[0]]
        for place, (seq, values) in enumerate(items):
            if len(values) > 1:
                picked = {c[place] for c in solutions}
                out[seq] = (ref, sorted(values), picked.pop() if len(picked) == 1 else None)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_amounts_are_read_so_that_orders_add_up(spark, data_dir, folder):
    extract = Inputs(spark, str(data_dir / folder)).extract_raw()
    headers, lines = REC.header_rows(extract), REC.line_rows(extract)
    found = {r._seq: (r.order_ref, r.readings, r.amount) for r in spend.amounts_by_total(headers, lines).collect()}
    assert found == by_trying_all(headers.collect(), lines.collect())
    assert any(amount is not None for *_, amount in found.values())


def test_orders_with_many_amounts_in_doubt(spark, tmp_path):
    def order(ref, first, doubtful, total):
        return [I.header(first, ref, "2022-01-01", "Acme", total)] + [
            I.line(first + n, f"{ref}-{n}", f"Item {n}", "1o" if n <= doubtful else "7") for n in range(1, 23)
        ]

    # 20 lines that read 1 or 10, and two of 7. Only all ones give 34, and only all tens give 214.
    extract = order("PO1", 100, 20, "34") + order("PO2", 200, 20, "214") + order("PO3", 300, 20, "43") + order("PO4", 400, 21, "28")
    folder = I.write_folder(spark, tmp_path / "in", extract)
    found = defaultdict(Counter)
    for r in spend.repair_amounts_by_total(spark, folder).collect():
        found[r.order_ref][r.amount] += 1
    assert found == {"PO1": {I.money(1): 20}, "PO2": {I.money(10): 20}, "PO3": {None: 20}, "PO4": {None: 21}}


def warehouse(rng):
    """Invented bills of two suppliers for two items, on close days at close amounts."""
    orders = [{"order_id": n, "order_ref": f"PO{n}", "order_date": dt.date(2022, 1, 1) + dt.timedelta(rng.randrange(500)),
               "order_total_amount": I.money(rng.randrange(999)), "order_description": "Desks", "status": "Open",
               "supplier_id": rng.choice([1, 1, 2, 9])} for n in range(30)]
    lines = [{"order_line_id": n, "order_id": rng.randrange(31), "order_line_description": rng.choice(["Pens", "Ink"]),
              "order_line_number": 1, "order_line_status": "Received", "order_line_amount": I.money(5)} for n in range(120)]
    invoices = [{"invoice_id": n, "invoice_reference": f"INV_{rng.randrange(90)}", "invoice_status": "Paid", "invoice_hold_reason": None,
                 "invoice_date": dt.date(2022, 1, 1) + dt.timedelta(rng.randrange(200))} for n in range(150)]
    billed = [{"invoice_line_id": n, "invoice_id": rng.randrange(151), "invoice_amount": rng.choice([Decimal(100), Decimal(101), Decimal("101.02"), Decimal(99), Decimal(0), Decimal(-5)]),
               "invoice_description": None, "order_line_id": rng.randrange(121)} for n in range(200)]
    suppliers = [{"supplier_id": n, "name": "Acme", "address": "x", "contact_number_1": "1", "contact_number_2": None,
                  "contact_person": "x", "email_address": "x"} for n in (1, 2)]
    return {"supplier": suppliers, "orders": orders, "order_line": lines, "invoice": invoices, "invoice_line": billed}


@pytest.mark.parametrize("days, percent", [(30, 1), (0, 0), (7, 2.5)])
def test_repeated_bills_equal_those_of_comparing_all(spark, tmp_path, days, percent):
    t = warehouse(random.Random(days))
    folder = I.write_folder(spark, tmp_path / "in", [], **t)
    orders, lines = {o["order_id"]: o for o in t["orders"]}, {x["order_line_id"]: x for x in t["order_line"]}
    invoices, rows = {i["invoice_id"]: i for i in t["invoice"]}, []
    for b in t["invoice_line"]:
        line, invoice = lines.get(b["order_line_id"]), invoices.get(b["invoice_id"])
        order = line and orders.get(line["order_id"])
        if order and invoice and order["supplier_id"] in (1, 2) and b["invoice_amount"] > 0:
            rows.append((invoice["invoice_date"], b["invoice_line_id"], b["invoice_amount"], invoice["invoice_reference"],
                         (order["supplier_id"], line["order_line_description"])))
    want = Counter()
    for date, number, amount, reference, item in rows:
        repeated = [r for r in rows if r[:2] < (date, number) and r[4] == item and r[3] != reference and (date - r[0]).days <= days
                    and abs(r[2] - amount) * 100 <= max(r[2], amount) * Decimal(str(percent))]
        if repeated:
            last = max(repeated)
            want[number, item[0], I.money(amount), last[1], I.money(last[2]), (date - last[0]).days] += 1
    assert as_multiset(spend.repeat_billing_in_window(spark, folder, days, percent).collect()) == want
    assert want


def test_every_level_adds_up(spark, tmp_path):
    t = warehouse(random.Random(1))
    folder = I.write_folder(spark, tmp_path / "in", [], **t)
    want = defaultdict(lambda: [0, Decimal(0)])
    for o in t["orders"]:
        if o["supplier_id"] in (1, 2):
            year, month, supplier = o["order_date"].year, o["order_date"].month, o["supplier_id"]
            for key in (("month_supplier", year, month, supplier, "Acme"), ("year_supplier", year, None, supplier, "Acme"),
                        ("supplier", None, None, supplier, "Acme"), ("month", year, month, None, None), ("year", year, None, None, None),
                        ("total", None, None, None, None)):
                want[key][0] += 1
                want[key][1] += o["order_total_amount"]
    assert as_multiset(spend.spend_by_level(spark, folder).collect()) == Counter((*key, *value) for key, value in want.items())
    empty = I.write_folder(spark, tmp_path / "empty", [])
    assert [tuple(r) for r in spend.spend_by_level(spark, empty).collect()] == [("total", None, None, None, None, 0, I.money(0))]


def test_quantiles_of_any_span_stay_within_the_error(spark, tmp_path):
    rng = random.Random(6)
    headers = [(n, rng.randint(1, 6), f"PO{n}", rng.choice([" Acme", "Acme", "Bolt", None]), str(int(rng.paretovariate(1) * 100))) for n in range(20_000)]
    headers += [(n + 50_000, 1, f"PO{n}", "Late", "1") for n in range(50)] + [(90_000, 3, "POx", "Solo", "12o")]
    table = spark.createDataFrame(headers, "_seq long, batch_no int, order_ref string, supplier_name string, order_total_amount string")
    spend.store_total_summaries(table, str(tmp_path / "summaries"))
    for span in ((1, 6), (2, 4), (3, 3)):
        totals = defaultdict(list)
        for _, batch, _, name, total in headers[:20_000] + headers[-1:]:
            if name and span[0] <= batch <= span[1]:
                totals[name.strip()].append(plain.clean_amount(total))
        found = {r.name: r for r in spend.total_quantiles(spark.read.parquet(str(tmp_path / "summaries")), *span).collect()}
        assert {name: r.orders for name, r in found.items()} == {name: len(values) for name, values in totals.items()}
        for name, values in totals.items():
            for column, share in spend.QUANTILES.items():
                value = found[name][column]
                assert value in values
                assert sum(v < value for v in values) <= (share + 0.02) * len(values)
                assert sum(v <= value for v in values) >= (share - 0.02) * len(values)
