"""Runnable jobs: each takes a session and a folder of Parquet tables and returns a DataFrame.

The folder holds ``po_extract`` (the staging extract) and the delivered warehouse tables
``po_supplier``, ``po_order``, ``po_order_line``, ``po_invoice`` and ``po_invoice_line``. Jobs that
write (migrations, exports, logs) create a fresh store under the session's shared checkpoint
folder and never write into the input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.functions import cleaning as C
from procurelake.functions import formatting as FM
from procurelake.operators import lookups as LK
from procurelake.operators import records as REC
from procurelake.operators.ordering import global_positions
from procurelake.plans import exports as X
from procurelake.plans import quality as Q
from procurelake.plans import reports as R
from procurelake.plans import runs
from procurelake.plans.full_plan import FullPlan
from procurelake.plans.inputs import Inputs
from procurelake.session import run_folder
from procurelake.sources import extract as SRC


def _headers(spark: SparkSession, folder: str) -> DataFrame:
    return REC.header_rows(Inputs(spark, folder).extract_raw())


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return REC.line_rows(Inputs(spark, folder).extract_raw())


# -- records of the extract ----------------------------------------------------------------
def header_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _headers(spark, folder)


def line_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, folder)


def split_invoiced(spark: SparkSession, folder: str) -> DataFrame:
    return REC.split_invoiced(_lines(spark, folder))


def split_order_ref(spark: SparkSession, folder: str) -> DataFrame:
    return REC.split_order_ref(_lines(spark, folder))


def clean_amounts(spark: SparkSession, folder: str) -> DataFrame:
    recs = REC.distinct_records(Inputs(spark, folder).staging(), Q.AMOUNT_TEXTS)
    return recs.select("_seq", *[C.clean_amount(F.col(c)).alias(c) for c in Q.AMOUNT_TEXTS])


def amount_digit_repair(spark: SparkSession, folder: str) -> DataFrame:
    recs = REC.distinct_records(Inputs(spark, folder).staging(), Q.AMOUNT_TEXTS)
    return recs.select(
        "_seq", *[C.clean_amount(C.repair_amount_digits(F.col(c))).alias(c) for c in Q.AMOUNT_TEXTS]
    )


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    recs = REC.distinct_records(Inputs(spark, folder).staging(), ("order_date", "invoice_date"))
    return C.with_normalized_dates(recs, {"order_date": "order_date", "invoice_date": "invoice_date"})


def split_phones(spark: SparkSession, folder: str) -> DataFrame:
    phone = F.col("supp_contact_number")
    return _headers(spark, folder).select(
        "_seq", C.phone_piece(phone, 0).alias("contact_number_1"), C.phone_piece(phone, 1).alias("contact_number_2")
    )


def clean_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return _headers(spark, folder).select("_seq", C.clean_address(F.col("supp_address")).alias("address"))


def trim_names(spark: SparkSession, folder: str) -> DataFrame:
    return _headers(spark, folder).select("_seq", C.strip_spaces(F.col("supplier_name")).alias("name"))


# -- printing warehouse values -------------------------------------------------------------
def order_numbers(spark: SparkSession, folder: str) -> DataFrame:
    orders = Inputs(spark, folder).table("orders")
    return orders.select("order_id", FM.order_number(F.col("order_ref")).alias("order_number"))


def format_dates(spark: SparkSession, folder: str) -> DataFrame:
    orders = Inputs(spark, folder).table("orders")
    d = F.col("order_date")
    return orders.select("order_id", FM.order_period(d).alias("order_period"), FM.long_date(d).alias("order_date_long"))


def format_amounts(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    orders = inp.table("orders").select(
        F.lit("order").alias("source"), F.col("order_id").alias("id"), FM.format_amount(F.col("order_total_amount")).alias("amount_text")
    )
    lines = inp.table("invoice_line").select(
        F.lit("invoice_line").alias("source"), F.col("invoice_line_id").alias("id"), FM.format_amount(F.col("invoice_amount")).alias("amount_text")
    )
    return orders.unionByName(lines)


def format_phones(spark: SparkSession, folder: str) -> DataFrame:
    s = Inputs(spark, folder).table("supplier")
    return s.select(
        "supplier_id",
        FM.format_phone(F.col("contact_number_1")).alias("contact_no_1"),
        FM.format_phone(F.col("contact_number_2")).alias("contact_no_2"),
    )


def case_names(spark: SparkSession, folder: str) -> DataFrame:
    s = Inputs(spark, folder).table("supplier")
    return s.select("supplier_id", FM.title_case(F.col("name")).alias("name_title"), FM.upper_case(F.col("name")).alias("name_upper"))


def invoice_action(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    billed = inp.table("invoice_line").select("invoice_line_id", "invoice_id", "order_line_id").join(
        inp.table("invoice").select("invoice_id", "invoice_status"), "invoice_id", "left"
    )
    rows = inp.table("order_line").select("order_line_id").join(billed, "order_line_id", "left")
    return rows.select("order_line_id", "invoice_line_id", "invoice_status", FM.invoice_action(F.col("invoice_status")).alias("action"))


# -- report building blocks ----------------------------------------------------------------
def orders_in_period(spark: SparkSession, folder: str, start=R.DEFAULT_PERIOD[0], end=R.DEFAULT_PERIOD[1]) -> DataFrame:
    return R.orders_in_period(Inputs(spark, folder).table("orders"), start, end).select("order_id", "order_date")


def sort_report(spark: SparkSession, folder: str) -> DataFrame:
    orders = Inputs(spark, folder).table("orders").select("order_id", "order_date")
    return global_positions(
        orders, [F.col("order_date").desc(), F.col("order_id").asc()], run_folder(spark, "sort_report"), "sort_position"
    )


def nth_highest_amount(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    return R.nth_highest_amount(Inputs(spark, folder).table("orders"), n)


def orders_at_amount(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    return R.orders_at_amount(Inputs(spark, folder).table("orders"), n).select("order_id", "order_total_amount")


def order_invoice_join(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder).warehouse()
    return R.order_invoice_join(t["orders"], t["order_line"], t["supplier"], t["invoice_line"], t["invoice"])


def supplier_order_join(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return R.supplier_order_join(inp.table("supplier"), inp.table("orders"))


def supplier_totals(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return R.supplier_totals(inp.table("supplier"), inp.table("orders"))


def invoice_reference_list(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder).warehouse()
    rows = R.order_invoice_rows(t["orders"], t["order_line"], t["supplier"], t["invoice_line"], t["invoice"])
    return R.invoice_reference_list(rows)


# -- reports -------------------------------------------------------------------------------
def order_invoice_summary(spark: SparkSession, folder: str) -> DataFrame:
    return runs.reported(
        spark, lambda: R.order_invoice_summary(Inputs(spark, folder).warehouse()).select(*R.SUMMARY_COLUMNS)
    )


def second_highest_order(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    return runs.reported(
        spark,
        lambda: R.second_highest_order(Inputs(spark, folder).warehouse(), n).select(*R.SECOND_HIGHEST_COLUMNS),
        when_empty=runs.NO_SECOND_HIGHEST,
    )


def supplier_order_info(
    spark: SparkSession, folder: str, start=R.DEFAULT_PERIOD[0], end=R.DEFAULT_PERIOD[1]
) -> DataFrame:
    return runs.reported(
        spark,
        lambda: R.supplier_order_info(Inputs(spark, folder).warehouse(), start, end).select(*R.SUPPLIER_INFO_COLUMNS),
    )


def pending_invoice_aging(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return R.pending_invoice_aging(Inputs(spark, folder).warehouse(), as_of)


def export_order_invoice_summary(spark: SparkSession, folder: str) -> DataFrame:
    return runs.exported(spark, "order_invoice_summary", X.export_order_invoice_summary(Inputs(spark, folder).warehouse()))


def export_second_highest_order(spark: SparkSession, folder: str) -> DataFrame:
    return runs.exported(spark, "second_highest_order", X.export_second_highest_order(Inputs(spark, folder).warehouse()))


def export_supplier_order_info(spark: SparkSession, folder: str) -> DataFrame:
    return runs.exported(spark, "supplier_order_info", X.export_supplier_order_info(Inputs(spark, folder).warehouse()))


# -- lookups -------------------------------------------------------------------------------
def resolve_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return LK.resolve_supplier(_headers(spark, folder), Inputs(spark, folder).table("supplier"))


def resolve_order(spark: SparkSession, folder: str) -> DataFrame:
    return LK.resolve_order(_lines(spark, folder), Inputs(spark, folder).table("orders"))


def match_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return LK.match_suppliers(_headers(spark, folder), Inputs(spark, folder).table("supplier"))


def new_orders(spark: SparkSession, folder: str) -> DataFrame:
    return LK.new_orders(_headers(spark, folder), Inputs(spark, folder).table("orders"))


def new_uninvoiced_lines(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return LK.new_uninvoiced_lines(_lines(spark, folder), inp.table("orders"), inp.table("order_line"))


def new_invoiced_lines(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return LK.new_invoiced_lines(
        _lines(spark, folder), inp.table("orders"), inp.table("order_line"), inp.table("invoice_line"), inp.table("invoice")
    )


# -- migration planning (read-only) --------------------------------------------------------
def _plan(spark: SparkSession, folder: str) -> FullPlan:
    inp = Inputs(spark, folder)
    return FullPlan.of(inp.extract_raw(), inp.warehouse())


def distinct_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return Q.distinct_suppliers(_headers(spark, folder))


def supplier_variants(spark: SparkSession, folder: str) -> DataFrame:
    return Q.supplier_variants(_headers(spark, folder))


def supplier_upsert_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).supplier_upsert().select("name", "change")


def assign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).added_keys()


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).violations()


# -- quality checks ------------------------------------------------------------------------
def extract_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return Q.extract_quality_report(inp.staging(), inp.table("orders"))


def duplicate_extract_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_extract_rows(Inputs(spark, folder).extract_raw())


def orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    return Q.orphan_lines(_headers(spark, folder), _lines(spark, folder), Inputs(spark, folder).table("orders"))


def unparseable_dates(spark: SparkSession, folder: str) -> DataFrame:
    return Q.unparseable_dates(_headers(spark, folder), _lines(spark, folder))


def invoice_reference_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.invoice_reference_conflicts(Inputs(spark, folder).table("invoice"))


def lines_billed_twice(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return Q.lines_billed_twice(inp.table("order_line"), inp.table("invoice_line"), inp.table("invoice"))


def orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return Q.orders_without_lines(inp.table("orders"), inp.table("order_line"))


def order_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return Q.order_total_reconciliation(inp.table("orders"), inp.table("order_line"), inp.table("invoice_line"))


def late_rows_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    return Q.late_rows_by_batch(Inputs(spark, folder).staging())


# -- staging -------------------------------------------------------------------------------
def staging_scan(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).staging()


def staging_load(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs(spark, folder).extract_raw()
    store = run_folder(spark, "staging") + "/staging"
    for batch in SRC.delivery_numbers(raw):
        SRC.staging_load(raw.where(F.col("batch_no") == batch), store)
    return SRC.read_staging_store(spark, store)

