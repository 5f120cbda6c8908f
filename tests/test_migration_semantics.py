"""The set-based migration adds exactly what a record-by-record migration adds."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from procurelake.plans.full_plan import FullPlan
from procurelake.plans.inputs import Inputs
from tests import record_by_record as RB
from tests.conftest import as_multiset


def rows(folder, table):
    return pq.read_table(folder / f"{table}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    folder = data_dir / request.param
    inputs = Inputs(spark, str(folder))
    plan = FullPlan.of(inputs.extract_raw(), inputs.warehouse())
    expected = RB.migrate(
        rows(folder, "po_extract"),
        rows(folder, "po_supplier"),
        rows(folder, "po_order"),
        rows(folder, "po_order_line"),
        rows(folder, "po_invoice"),
        rows(folder, "po_invoice_line"),
    )
    return inputs, plan, expected


def test_supplier_next_state(case):
    _, plan, expected = case
    got = plan.supplier_next().drop("supplier_id").collect()
    assert as_multiset(got) == as_multiset(expected["supplier"])


def test_supplier_ids_kept_for_known_names(case):
    inputs, plan, _ = case
    old = {r["name"]: r["supplier_id"] for r in inputs.table("supplier").collect()}
    new = {r["name"]: r["supplier_id"] for r in plan.supplier_next().collect()}
    assert all(new[n] == i for n, i in old.items())
    added = [i for n, i in new.items() if n not in old]
    assert len(set(added)) == len(added)
    assert not set(added) & set(old.values())


def test_new_orders(case):
    inputs, plan, expected = case
    names = plan.supplier_next().select("supplier_id", F.col("name").alias("supplier_name"))
    new = plan.order_inserts().select(
        "order_ref", "order_date", "order_total_amount", "order_description", "status", "supplier_id"
    ).join(names, "supplier_id", "left").drop("supplier_id")
    assert as_multiset(new.collect()) == as_multiset(expected["new_orders"])


def test_new_lines(case):
    _, plan, expected = case
    ins = plan.line_inserts()
    got = ins.select("parent_ref", "order_line_number", "order_line_description", "order_line_status", "order_line_amount")
    assert as_multiset(got.collect()) == as_multiset(expected["new_lines"])


def test_new_invoices(case):
    _, plan, expected = case
    got = plan.line_inserts().where(F.col("invoice_reference").isNotNull()).select(
        "parent_ref",
        "order_line_number",
        "invoice_reference",
        "invoice_date",
        "invoice_status",
        "invoice_hold_reason",
        "invoice_amount",
        "invoice_description",
    )
    assert as_multiset(got.collect()) == as_multiset(expected["new_invoices"])


def test_added_ids_are_unique_and_new(case):
    inputs, plan, _ = case
    keys = plan.added_keys().collect()
    per_table = Counter((r["table_name"], r["id"]) for r in keys)
    assert all(n == 1 for n in per_table.values())
    existing = {
        "supplier": "supplier_id",
        "orders": "order_id",
        "order_line": "order_line_id",
        "invoice": "invoice_id",
        "invoice_line": "invoice_line_id",
    }
    for table, pk in existing.items():
        old = {r[0] for r in inputs.table(table).select(pk).collect()}
        assert not old & {r["id"] for r in keys if r["table_name"] == table}
