"""The three warehouse reports and the joins, aggregates and top-k they are built from.

Every report is a lazy DataFrame over the five tables; formatting is the last projection. Orders
are pre-aggregated per supplier before they meet the supplier table, so a supplier that carries a
large share of the orders costs one row per partition in the shuffle, not one row per order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.functions import formatting as FM
from procurelake.schemas import MONEY_SUM

DEFAULT_PERIOD = (dt.date(2022, 1, 1), dt.date(2022, 8, 31))


def _date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def orders_in_period(orders: DataFrame, start=DEFAULT_PERIOD[0], end=DEFAULT_PERIOD[1]) -> DataFrame:
    """Orders dated within [start, end]; the bounds are literals, so they reach the Parquet scan."""
    return orders.where(F.col("order_date").between(F.lit(_date(start)), F.lit(_date(end))))


def order_invoice_rows(
    orders: DataFrame, order_line: DataFrame, supplier: DataFrame, invoice_line: DataFrame, invoice: DataFrame
) -> DataFrame:
    """Orders with their lines and supplier (required) and each line's invoice lines (optional).

    Invoice lines meet their invoices first: no order line is shuffled by an invoice id that it lacks.
    """
    o = orders.select("order_id", "order_ref", "order_date", "order_total_amount", F.col("status").alias("order_status"), "supplier_id")
    ol = order_line.select("order_line_id", "order_id")
    s = supplier.select("supplier_id", F.col("name").alias("supplier_name"))
    il = invoice_line.select("invoice_line_id", "invoice_id", "order_line_id", "invoice_amount")
    inv = invoice.select("invoice_id", "invoice_reference", "invoice_status")
    return ol.join(o, "order_id").join(s, "supplier_id").join(il.join(inv, "invoice_id", "left"), "order_line_id", "left")


def order_invoice_join(orders, order_line, supplier, invoice_line, invoice) -> DataFrame:
    return order_invoice_rows(orders, order_line, supplier, invoice_line, invoice).select(
        "order_id", "order_line_id", "supplier_id", "invoice_line_id", "invoice_id"
    )


def supplier_order_join(supplier: DataFrame, orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "supplier_id").join(supplier.select("supplier_id", "name"), "supplier_id").select(
        "order_id", "supplier_id", "name"
    )


def supplier_totals(supplier: DataFrame, orders: DataFrame) -> DataFrame:
    """Order count and exact total per (name, contact person, both phones) of paired suppliers."""
    per_supplier = orders.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("order_total_amount").alias("total")
    )
    keys = ("name", "contact_person", "contact_number_1", "contact_number_2")
    return (
        per_supplier.join(supplier.select("supplier_id", *keys), "supplier_id")
        .groupBy(*keys)
        .agg(F.sum("n").alias("total_orders"), F.sum("total").cast(MONEY_SUM).alias("order_total_amount"))
    )


def nth_highest_amount(orders: DataFrame, n: int = 2) -> DataFrame:
    """The n-th largest distinct order total: zero or one row.

    Distinct totals are reduced map-side, then a top-n with offset picks the value, so there is no
    global sort.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    totals = orders.select(F.col("order_total_amount").alias("amount")).where(F.col("amount").isNotNull()).distinct()
    return totals.orderBy(F.col("amount").desc()).offset(n - 1).limit(1)


def orders_at_amount(orders: DataFrame, n: int = 2) -> DataFrame:
    """Every order whose total equals the n-th highest distinct total, with all columns; ties kept."""
    amount = nth_highest_amount(orders, n)  # one row at most
    return orders.join(F.broadcast(amount), orders.order_total_amount == amount.amount, "left_semi")


def invoice_reference_list(rows: DataFrame) -> DataFrame:
    """Per order, its non-NULL invoice references sorted by code point and joined with '|'."""
    refs = F.array_sort(F.collect_list("invoice_reference"))
    return rows.groupBy("order_id").agg(
        F.when(F.size(refs) > 0, F.array_join(refs, "|")).alias("invoice_references")
    )


def sort_key_newest_first() -> list:
    return [F.col("order_date").desc(), F.col("order_id").asc()]


def order_invoice_summary(tables: dict[str, DataFrame], sort: bool = True) -> DataFrame:
    """Every order line with its invoice, formatted amounts and follow-up action, newest first."""
    t = tables
    rows = order_invoice_rows(t["orders"], t["order_line"], t["supplier"], t["invoice_line"], t["invoice"])
    out = rows.select(
        "order_date",
        "order_id",
        "order_line_id",
        "invoice_line_id",
        FM.order_number(F.col("order_ref")).alias("order_number"),
        FM.order_period(F.col("order_date")).alias("order_period"),
        FM.title_case(F.col("supplier_name")).alias("supplier_name"),
        FM.format_amount(F.col("order_total_amount")).alias("order_total_amount"),
        "order_status",
        "invoice_reference",
        FM.format_amount(F.col("invoice_amount")).alias("invoice_total_amount"),
        "invoice_status",
        FM.invoice_action(F.col("invoice_status")).alias("action"),
    )
    if sort:
        out = out.orderBy(*sort_key_newest_first(), F.col("order_line_id"), F.col("invoice_line_id"))
    return out


SUMMARY_COLUMNS = (
    "order_number",
    "order_period",
    "supplier_name",
    "order_total_amount",
    "order_status",
    "invoice_reference",
    "invoice_total_amount",
    "invoice_status",
    "action",
)


def second_highest_order(tables: dict[str, DataFrame], n: int = 2) -> DataFrame:
    """Orders at the n-th highest distinct total that have lines, with all their references.

    The few orders come first; each join then carries only their lines, invoice lines and invoices.
    """
    t = tables
    per_order = (
        orders_at_amount(t["orders"], n)
        .select("order_id", "order_ref", "order_date", "order_total_amount", F.col("status").alias("order_status"), "supplier_id")
        .join(t["supplier"].select("supplier_id", F.col("name").alias("supplier_name")), "supplier_id")
        .join(t["order_line"].select("order_id", "order_line_id"), "order_id")
        .join(t["invoice_line"].select("order_line_id", "invoice_id"), "order_line_id", "left")
        .join(t["invoice"].select("invoice_id", "invoice_reference"), "invoice_id", "left")
        .groupBy("order_id", "order_ref", "order_date", "order_total_amount", "order_status", "supplier_name")
        .agg(F.array_sort(F.collect_list("invoice_reference")).alias("refs"))
    )
    return per_order.select(
        "order_id",
        FM.order_number(F.col("order_ref")).alias("order_number"),
        FM.long_date(F.col("order_date")).alias("order_date"),
        FM.upper_case(F.col("supplier_name")).alias("supplier_name"),
        FM.format_amount(F.col("order_total_amount")).alias("order_total_amount"),
        "order_status",
        F.when(F.size("refs") > 0, F.array_join("refs", "|")).alias("invoice_references"),
    ).orderBy("order_id")


SECOND_HIGHEST_COLUMNS = (
    "order_number",
    "order_date",
    "supplier_name",
    "order_total_amount",
    "order_status",
    "invoice_references",
)


def supplier_order_info(tables: dict[str, DataFrame], start=DEFAULT_PERIOD[0], end=DEFAULT_PERIOD[1]) -> DataFrame:
    """Per supplier: contact details, orders and total within the period, by name."""
    totals = supplier_totals(tables["supplier"], orders_in_period(tables["orders"], start, end))
    return totals.select(
        F.col("name").alias("supplier_name"),
        F.col("contact_person").alias("supplier_contact_name"),
        FM.format_phone(F.col("contact_number_1")).alias("supplier_contact_no_1"),
        FM.format_phone(F.col("contact_number_2")).alias("supplier_contact_no_2"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        FM.format_amount(F.col("order_total_amount")).alias("order_total_amount"),
        F.col("contact_number_1").alias("_c1"),
        F.col("contact_number_2").alias("_c2"),
    ).orderBy("supplier_name", "supplier_contact_name", "_c1", "_c2")


SUPPLIER_INFO_COLUMNS = (
    "supplier_name",
    "supplier_contact_name",
    "supplier_contact_no_1",
    "supplier_contact_no_2",
    "total_orders",
    "order_total_amount",
)


AGE_BANDS = (("days_0_30", 0, 30), ("days_31_60", 31, 60), ("days_61_90", 61, 90), ("days_over_90", 91, None))


def pending_invoice_aging(tables: dict[str, DataFrame], as_of: dt.date | str | None = None) -> DataFrame:
    """Per supplier, what is billed on pending invoices, by the days they have waited until ``as_of``.

    ``as_of`` is by default the latest invoice date. Pending invoices are selected first, so each join
    only carries their lines. An invoice counts for the supplier of every order that its lines belong to.
    """
    day = _date(as_of) if as_of else tables["invoice"].agg(F.max("invoice_date")).first()[0]
    pending = tables["invoice"].where((F.col("invoice_status") == "Pending") & (F.col("invoice_date") <= F.lit(day)))
    age = F.datediff(F.lit(day), F.col("invoice_date"))
    billed = (
        pending.select("invoice_id", "invoice_date", age.alias("age"))
        .join(tables["invoice_line"].select("invoice_id", "order_line_id", "invoice_amount"), "invoice_id")
        .join(tables["order_line"].select("order_line_id", "order_id"), "order_line_id")
        .join(tables["orders"].select("order_id", "supplier_id"), "order_id")
        .join(tables["supplier"].select("supplier_id", F.col("name").alias("supplier_name")), "supplier_id")
    )
    amounts = []
    for name, low, high in AGE_BANDS:
        inside = F.col("age") >= low if high is None else F.col("age").between(low, high)
        amount = F.when(inside, F.col("invoice_amount")).otherwise(0).cast("decimal(18,2)")
        amounts.append(F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)").alias(name))
    return billed.groupBy("supplier_id", "supplier_name").agg(
        F.countDistinct("invoice_id").alias("invoices"), F.min("invoice_date").alias("oldest_date"), *amounts
    )
