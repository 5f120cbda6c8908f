"""Jobs that write tables or texts, by the rows that are read back."""

from __future__ import annotations

from procurelake import jobs
from procurelake.plans import runs
from procurelake.plans.inputs import Inputs
from procurelake.schemas import BUSINESS_TABLES
from tests import invented as I
from tests.conftest import as_multiset
from tests.test_upkeep import order, supplier


def test_staging_keeps_every_row_as_it_came(spark, data_dir):
    folder = str(data_dir / "odd")
    raw = Inputs(spark, folder).extract_raw()
    loaded = jobs.staging_load(spark, folder)
    assert loaded.columns == raw.columns
    assert as_multiset(loaded.collect()) == as_multiset(raw.collect())


def test_report_order_numbers_every_order(spark, data_dir):
    folder = str(data_dir / "odd")
    rows = Inputs(spark, folder).table("orders").collect()
    newest_first = sorted(rows, key=lambda r: (-r.order_date.toordinal(), r.order_id))
    found = sorted(jobs.sort_report(spark, folder).collect(), key=lambda r: r.sort_position)
    assert [(r.order_id, r.sort_position) for r in found] == [(r.order_id, n) for n, r in enumerate(newest_first, 1)]


def test_written_tables_have_the_given_rows(spark, data_dir):
    folder = str(data_dir / "odd")
    given = Inputs(spark, folder).warehouse()
    found = {r.table_name: r.row_count for r in runs.warehouse_write(spark, folder).collect()}
    assert found == {table: given[table].count() for table in BUSINESS_TABLES}


def test_second_highest_orders_are_exported_as_text(spark, tmp_path):
    line = {"order_line_id": 1, "order_id": 2, "order_line_description": "Pens", "order_line_number": 1,
            "order_line_status": "Received", "order_line_amount": I.money(5)}
    folder = I.write_folder(
        spark, tmp_path / "in", [], supplier=[supplier(1, "Acme")], order_line=[line],
        orders=[order(1, "PO001", "30", 1), order(2, "PO002", "20", 1), order(3, "PO003", "10", 1)],
    )
    text, = (r.line for r in jobs.export_second_highest_order(spark, folder).collect())
    parts = text.split(" \u00a6 ")
    assert [part.strip() for part in parts[:1] + parts[2:5]] == ["2", "ACME", "20.00", "Open"]
    assert [len(part) for part in parts[:5]] == [12, 9, 30, 20, 15]
