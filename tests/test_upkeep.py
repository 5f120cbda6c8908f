"""Upkeep of a loaded warehouse. All rows are invented for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from procurelake.plans import runs, upkeep
from procurelake.plans.inputs import Inputs
from procurelake.plans.migration import STORE_SCHEMAS
from procurelake.schemas import BUSINESS_TABLES
from procurelake.session import run_folder
from procurelake.sources.warehouse import WarehouseStore
from tests import invented as I


def supplier(number, name):
    return {
        "supplier_id": number, "name": name, "address": "2 Lane", "contact_number_1": "5550101", "contact_number_2": None,
        "contact_person": "Bo Example", "email_address": "bo@example.invalid",
    }


def order(number, ref, total, supplier_id):
    return {
        "order_id": number, "order_ref": ref, "order_date": dt.date(2022, 1, 1), "order_total_amount": I.money(total),
        "order_description": "Desks", "status": "Open", "supplier_id": supplier_id,
    }


@pytest.mark.parametrize("text, extracted, corrected", [
    ("03-06-2022", dt.datetime(2022, 7, 3), dt.date(2022, 6, 3)),
    ("03-06-2022", dt.datetime(2022, 4, 3), None),  # 3 June had not come yet
    ("03-06-2022", dt.datetime(2022, 6, 3), dt.date(2022, 6, 3)),
    ("03.06.22", dt.datetime(2022, 7, 3), dt.date(2022, 6, 3)),
    ("03062022", dt.datetime(2022, 7, 3), dt.date(2022, 6, 3)),
    ("03-06-2022", dt.datetime(2021, 1, 1), None),  # both readings lie after the extraction
    ("28-08-2022", dt.datetime(2022, 9, 9), None),
    ("N/A", dt.datetime(2022, 9, 9), None),
    (None, dt.datetime(2022, 9, 9), None),
])
def test_ambiguous_dates_follow_the_extraction_day(spark, tmp_path, text, extracted, corrected):
    record = I.header(1, "PO1", text, "Acme", "1") | {"extracted_at": extracted}
    folder = I.write_folder(spark, tmp_path / "in", [record, record])
    rows = upkeep.correct_order_dates(spark, folder).collect()
    assert [r.corrected_date for r in rows] == ([corrected] if corrected else [])


def test_history_ignores_older_records_and_counts_returning_values(spark, tmp_path):
    extract = [
        I.header(5, "PO1", "2022-01-01", " Acme ", "1", batch=1, contact="A"),
        I.header(3, "PO2", "2022-01-01", "Acme", "1", batch=2, contact="late, and older than what is known"),
        I.header(7, "PO3", "2022-01-01", "Acme", "1", batch=3, contact=None),
        I.header(8, "PO4", "2022-01-01", "Acme", "1", batch=4, contact="A"),
        I.header(9, "PO5", "2022-01-01", None, "1", batch=4),
    ]
    folder = I.write_folder(spark, tmp_path / "in", extract, supplier=[supplier(1, "Bolt")])
    rows = upkeep.supplier_history(spark, folder).where("attribute = 'contact_person'").collect()
    assert sorted((r.name, r.version, r.value, r.batch_no, r._seq) for r in rows if r.name == "Acme") == [
        ("Acme", 1, "A", 1, 5), ("Acme", 2, None, 3, 7), ("Acme", 3, "A", 4, 8)
    ]
    assert [(r.version, r.value, r.batch_no) for r in rows if r.name == "Bolt"] == [(1, "Bo Example", None)]


def test_spellings_merge_and_no_order_is_lost(spark, tmp_path):
    names = ["Acme West Ltd", "ACME-WEST LTD.", "Acme Wést Ltd", "--", "..", "acme west ltd"]
    folder = I.write_folder(
        spark, tmp_path / "in", [I.header(1, "PO9", "2022-01-01", "acme west, ltd", "7")],
        supplier=[supplier(n, name) for n, name in enumerate(names, 1)],
        orders=[order(1, "PO1", "10", 1), order(2, "PO2", "20", 2), order(3, "PO3", "5", 3)],
    )
    rows = {r.name: r for r in upkeep.merge_duplicate_suppliers(spark, folder).collect()}
    assert sorted(rows) == ["--", "..", "ACME-WEST LTD.", "Acme Wést Ltd"]
    kept = rows["ACME-WEST LTD."]
    assert kept.merged_names == ["Acme West Ltd", "acme west, ltd", "acme west ltd"]
    assert (kept.orders, kept.order_total) == (3, I.money("37"))
    assert (rows["--"].orders, rows["--"].order_total, rows["--"].merged_names) == (0, I.money("0"), [])


@pytest.mark.parametrize("rows", [0, 3, 40])
def test_compaction_keeps_every_row(spark, tmp_path, rows):
    given = [order(n, f"PO{n}", "1.50", 1) for n in range(rows)]
    tables = Inputs(spark, I.write_folder(spark, tmp_path / "in", [], orders=given)).warehouse()
    store = WarehouseStore(spark, run_folder(spark, "test"), STORE_SCHEMAS)
    parts = {table: [] for table in STORE_SCHEMAS}
    parts["orders"] = [
        store.write_part("orders", tables["orders"].where(f"order_id % 3 = {n}"), f"run{n}") for n in range(3)
    ]
    store.publish(parts, {"applied": "7"})
    old = store.latest()
    report = {r.table_name: r for r in upkeep.compact(store).collect()}
    assert set(report) == set(BUSINESS_TABLES)
    assert (report["orders"].row_count, report["orders"].amount_total) == (rows, I.money("1.5") * rows)
    assert (report["orders"].id_total, report["orders"].files_after) == (sum(range(rows)), 1)
    assert report["supplier"].amount_total is None and report["invoice_line"].amount_total == 0
    fresh = WarehouseStore(spark, store.root, STORE_SCHEMAS)
    assert fresh.latest().version == old.version + 1 and fresh.latest().notes == {"applied": "7"}
    ordered = lambda snapshot: sorted(fresh.tables(snapshot)["orders"].collect())
    assert ordered(fresh.latest()) == ordered(old) == sorted(tables["orders"].collect())


def test_withdrawn_delivery_leaves_later_ones(spark, tmp_path):
    extract = [
        I.header(1, "PO1", "2022-01-01", "Acme", "10", batch=1),
        I.line(2, "PO1-1", "Paper", "10", "INV_PO1", batch=1),
        I.header(3, "PO2", "2022-01-02", "Bolt", "20", batch=2),
        I.line(4, "PO2-1", "Ink", "20", batch=3),  # loses its order with delivery 2
        I.header(5, "PO3", "2022-01-03", "Acme", "30", batch=3),
    ]
    folder = I.write_folder(spark, tmp_path / "in", extract)
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in runs.withdraw_delivery(spark, folder, 2).collect()}
    assert counts.pop("quarantine")[0] == 0
    assert counts == {
        "supplier": (2, 1), "orders": (3, 2), "order_line": (2, 1), "invoice": (1, 1), "invoice_line": (1, 1)
    }
    same = runs.withdraw_delivery(spark, folder, 99).collect()
    assert all(r.rows_before == r.rows_after for r in same)


def test_ids_count_from_a_given_record(spark, tmp_path):
    records = [I.header(n, f"PO{n}", "2022-01-01", "Acme", "10", batch=n) for n in (1, 2, 3)]
    folder = I.write_folder(spark, tmp_path / "in", records)
    ids = []
    for first in (1, 2):
        work = runs.Workspace(spark, folder, "test")
        work.migrate(work.inputs.extract_raw().where(f"batch_no >= {first}"), mode="quarantine", floor=1)
        ids.append({r.order_ref: r.order_id for r in work.store.tables()["orders"].collect()})
    assert ids[1] == {ref: number for ref, number in ids[0].items() if ref != "PO1"}


def test_withdrawing_a_suppliers_first_delivery_keeps_its_id(spark, tmp_path):
    extract = [
        I.header(1, "PO1", "2022-01-01", "Acme", "1", batch=1), I.header(2, "PO2", "2022-01-01", "Acme", "1", batch=2),
        I.header(3, "PO3", "2022-01-01", "Bolt", "1", batch=2),
    ]
    folder = I.write_folder(spark, tmp_path / "in", extract, supplier=[supplier(7, "Cord")])
    ws = runs.Workspace(spark, folder, "test")
    ws.migrate(mode="quarantine")
    loaded = {r.name: r.supplier_id for r in ws.store.tables()["supplier"].collect()}
    without = runs.Workspace(spark, folder, "test")
    without.migrate(without.inputs.extract_raw().where("batch_no <> 1"), mode="quarantine", floor=1)
    runs._keep_supplier_ids(without.store, ws.store.tables()["supplier"])
    left = without.store.tables()
    assert {r.name: r.supplier_id for r in left["supplier"].collect()} == loaded
    assert {r.order_ref: r.supplier_id for r in left["orders"].collect()} == {"PO2": loaded["Acme"], "PO3": loaded["Bolt"]}


def test_upkeep_of_a_live_warehouse_between_two_migrations(spark, tmp_path):
    extract = [
        I.header(1, "PO1", "2022-01-01", "Acme", "10", batch=1), I.line(2, "PO1-1", "Ink", "10", "INV_PO1", batch=1),
        I.header(3, "PO2", "2022-01-01", "ACME", "20", batch=1),
        I.header(4, "PO1", "2022-01-01", "Acme", "10", batch=2, status="Closed"),
        I.line(5, "PO1-1", "Ink", "10", "INV_PO1", batch=2, inv_status="Held"),
        I.header(6, "PO3", "2022-01-01", "Bolt", "30", batch=2),
    ]
    ws = runs.Workspace(spark, I.write_folder(spark, tmp_path / "in", extract), "test")
    staging = ws.inputs.extract_raw()
    ws.migrate(staging.where("batch_no = 1"))
    ids = {r.name: r.supplier_id for r in ws.store.tables()["supplier"].collect()}

    merged = upkeep.merge_spellings(ws.store).collect()
    assert [(r.name, r.merged_names, r.orders, r.order_total) for r in merged] == [("ACME", ["Acme"], 2, I.money("30"))]
    version = ws.store.latest().version
    assert upkeep.merge_spellings(ws.store).first().merged_names == []
    assert ws.store.latest().version == version  # nothing was left to merge

    seen = {(r.table_name, r.old_status, r.new_status, r._seq) for r in upkeep.update_statuses(ws.store, staging).collect()}
    assert seen == {("orders", "Open", "Closed", 4), ("invoice", "Paid", "Held", 5)}
    version = ws.store.latest().version
    assert upkeep.update_statuses(ws.store, staging).isEmpty() and ws.store.latest().version == version

    after = ws.migrate(staging.where("batch_no = 2"))
    assert (after.rows_before["supplier"], after.rows_after["orders"]) == (1, 3)
    tables = ws.store.tables()
    assert {r.order_ref: r.status for r in tables["orders"].collect()} == {"PO1": "Closed", "PO2": "Open", "PO3": "Open"}
    new = {r.name: r.supplier_id for r in tables["supplier"].collect()}
    assert new["ACME"] == ids["ACME"] and not {new["Acme"], new["Bolt"]} & set(ids.values())  # no id is given twice
