"""Physical plans stay inside the JVM, avoid cartesian products and push filters to the scan."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from procurelake import jobs
from procurelake.operators import migrate
from procurelake.operators.records import first_deliveries
from procurelake.plans.inputs import Inputs
from tests import invented as I

LAZY_JOBS = [
    "header_rows", "line_rows", "split_invoiced", "split_order_ref", "clean_amounts", "normalize_dates",
    "split_phones", "clean_addresses", "trim_names", "order_numbers", "format_dates", "format_amounts",
    "format_phones", "case_names", "invoice_action", "orders_in_period", "nth_highest_amount",
    "orders_at_amount", "order_invoice_join", "supplier_order_join", "supplier_totals",
    "invoice_reference_list", "order_invoice_summary", "second_highest_order", "supplier_order_info",
    "resolve_supplier", "resolve_order", "match_suppliers", "new_orders", "new_uninvoiced_lines",
    "new_invoiced_lines", "distinct_suppliers", "supplier_variants", "extract_quality_report",
    "duplicate_extract_rows", "orphan_lines", "unparseable_dates", "invoice_reference_conflicts",
    "lines_billed_twice", "orders_without_lines", "order_total_reconciliation", "amount_digit_repair",
    "late_rows_by_batch", "staging_scan",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_python_or_cartesian_operators(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, str(data_dir / "sf0.01")))
    assert not [op for op in FORBIDDEN if op in text]


def test_period_filter_reaches_the_scan(spark, data_dir):
    text = plan_text(jobs.orders_in_period(spark, str(data_dir / "sf0.01")))
    assert "GreaterThanOrEqual(order_date,2022-01-01)" in text and "LessThanOrEqual(order_date,2022-08-31)" in text


def test_header_filter_reaches_the_scan(spark, data_dir):
    text = plan_text(jobs.header_rows(spark, str(data_dir / "sf0.01")))
    assert "PushedFilters: [IsNotNull(order_ref), Not(EqualTo(order_ref,))" in text


def test_scans_read_only_needed_columns(spark, data_dir):
    text = plan_text(jobs.order_numbers(spark, str(data_dir / "sf0.01")))
    assert "ReadSchema: struct<order_id:bigint,order_ref:string>" in text


def test_no_order_line_is_shuffled_by_invoice(spark, data_dir):
    """Invoice lines meet their invoices below the join with order lines, which comes last."""
    text = jobs.order_invoice_join(spark, str(data_dir / "sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in text.splitlines() if "Join " in line]
    assert "order_line_id" in joins[0] and "invoice_id" in joins[-1]


def test_loaded_lines_are_restricted_before_their_invoices(spark, data_dir):
    tables = Inputs(spark, str(data_dir / "sf0.001")).warehouse()
    some = tables["orders"].select("order_id").limit(3)
    keys = migrate.loaded_invoiced_keys(tables["order_line"], tables["invoice_line"], tables["invoice"], some)
    text = keys._jdf.queryExecution().optimizedPlan().toString()
    depth = {kind: next(n for n, line in enumerate(text.splitlines()) if kind in line) for kind in ("LeftSemi", "Join Inner")}
    assert depth["Join Inner"] < depth["LeftSemi"]
    inner = [line for line in text.splitlines() if "Join Inner" in line]
    assert "invoice_id" in inner[0] and "order_line_id" in inner[1]


def test_new_lines_shuffles_records_once_and_adds_one_of_their_copies(spark):
    # Made-up records: a line already loaded under INV_1, sent again, billed twice more, and a line without a number.
    amount = Decimal("5.00")
    record = lambda seq, number, reference: (seq, 1, number, "Pens", amount, reference)
    rows = [record(1, 1, "INV_1"), record(2, 1, "INV_2"), record(2, 1, "INV_2"), record(3, 1, "INV_2"), record(4, 1, None),
            record(5, 2, None), record(5, 2, None), record(6, 2, "INV_3"), record(7, None, None)]
    names = "_seq bigint, order_id bigint, order_line_number bigint, order_line_description string, order_line_amount decimal(18,2), invoice_reference string"
    resolved = spark.createDataFrame(rows, names)
    for column in set(migrate.LINE_FIELDS) - set(resolved.columns):
        resolved = resolved.withColumn(column, F.lit(None).cast("string"))
    loaded = spark.createDataFrame([(9, *rows[0][1:5])], names.replace("_seq", "order_line_id").rsplit(",", 1)[0])
    billed = spark.createDataFrame([(9, 8)], "order_line_id bigint, invoice_id bigint")
    invoice = spark.createDataFrame([(8, "INV_1")], "invoice_id bigint, invoice_reference string")
    added = migrate.new_lines(resolved, loaded, billed, invoice)
    assert sorted(r._seq for r in added.collect()) == [2, 5, 6]
    plan = migrate.new_lines(resolved, loaded, billed, invoice)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(order_id#\d+L, order_line_number", plan)) == 1
    # Order 1 is known; an order that the run adds has no loaded lines to look up.
    new = resolved.where("_seq = 5").selectExpr("* except(order_id)", "2L as order_id")
    added = migrate.new_lines(resolved.unionByName(new), loaded, billed, invoice, last_order=1)
    assert sorted(r._seq for r in added.collect()) == [2, 5, 5, 6]
    plan = added._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\((order_line_id|invoice_id|order_id)#\d+L, \d+\)", plan)


def test_deliveries_are_told_apart_without_shuffling_texts(spark, tmp_path):
    rows = [I.header(1, "PO1", None, "Acme", "1", batch=1), I.header(1, "PO1", None, "Acme", "1", batch=2), I.header(2, "PO2", None, "Acme", "1", batch=2)]
    found = first_deliveries(Inputs(spark, I.write_folder(spark, tmp_path / "in", rows)).extract_raw())
    assert sorted((r._seq, r.batch_no) for r in found.collect()) == [(1, 1), (2, 2)]
    assert not re.search(r"Exchange hashpartitioning\([^)]*order_ref", found._jdf.queryExecution().executedPlan().toString())
