"""Lookups of extract records against the warehouse: the source's per-row probes as joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.functions import cleaning as C
from procurelake.operators.migrate import key_matches

LINE_KEY_PARTS = ("order_id", "line_number", "order_description", "amount")
WAREHOUSE_LINE_KEY = ("order_id", "order_line_number", "order_line_description", "order_line_amount")


def resolve_supplier(headers: DataFrame, supplier: DataFrame) -> DataFrame:
    """Per header record: how many suppliers carry its trimmed name, and the id when exactly one."""
    keys = key_matches(supplier, "name", "supplier_id", "s")
    name = C.strip_spaces(F.col("supplier_name"))
    return (
        headers.select("_seq", name.alias("_name"))
        .join(keys, F.col("_name") == F.col("s_key"), "left")
        .select("_seq", F.coalesce("s_matches", F.lit(0)).cast("bigint").alias("match_count"), F.col("s_id").alias("supplier_id"))
    )


def resolve_order(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per line record: how many orders carry its parent reference, and the id when exactly one."""
    keys = key_matches(orders, "order_ref", "order_id", "o")
    return (
        lines.select("_seq", C.parent_ref(F.col("order_ref")).alias("_parent"))
        .join(keys, F.col("_parent") == F.col("o_key"), "left")
        .select("_seq", F.coalesce("o_matches", F.lit(0)).cast("bigint").alias("match_count"), F.col("o_id").alias("order_id"))
    )


def match_suppliers(headers: DataFrame, supplier: DataFrame) -> DataFrame:
    """Distinct trimmed incoming names, each marked known when the warehouse has exactly it."""
    names = headers.select(C.strip_spaces(F.col("supplier_name")).alias("name")).where(F.col("name").isNotNull()).distinct()
    known = supplier.select(F.col("name").alias("known_name")).where(F.col("known_name").isNotNull()).distinct()
    return names.join(known, F.col("name") == F.col("known_name"), "left").select(
        "name", F.col("known_name").isNotNull().alias("known")
    )


def new_orders(headers: DataFrame, orders: DataFrame) -> DataFrame:
    """Header references not yet in the warehouse, with their first record and record count."""
    refs = headers.groupBy("order_ref").agg(F.min("_seq").alias("first_seq"), F.count(F.lit(1)).alias("records"))
    return refs.join(orders.select("order_ref").distinct(), "order_ref", "left_anti")


def line_keys(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Line records with the four-part key: resolved order, line number, description, amount."""
    keys = key_matches(orders, "order_ref", "order_id", "o")
    ref = F.col("order_ref")
    return lines.join(keys, C.parent_ref(ref) == F.col("o_key"), "left").select(
        "_seq",
        F.col("o_id").alias("order_id"),
        C.line_number(ref).alias("line_number"),
        "order_description",
        C.clean_amount(F.col("order_line_amount")).alias("amount"),
        "invoice_reference",
    )


def new_uninvoiced_lines(lines: DataFrame, orders: DataFrame, order_line: DataFrame) -> DataFrame:
    """Uninvoiced line records whose four-part key matches no loaded line (NULL never matches)."""
    keyed = line_keys(lines.where(F.col("invoice_reference").isNull()), orders)
    loaded = order_line.select(*[F.col(c).alias("w_" + c) for c in WAREHOUSE_LINE_KEY])
    cond = [F.col(a) == F.col("w_" + b) for a, b in zip(LINE_KEY_PARTS, WAREHOUSE_LINE_KEY)]
    return keyed.join(loaded, cond, "left_anti").select("_seq")


def new_invoiced_lines(
    lines: DataFrame, orders: DataFrame, order_line: DataFrame, invoice_line: DataFrame, invoice: DataFrame
) -> DataFrame:
    """Invoiced line records with no loaded line of the same key billed under the same reference."""
    keyed = line_keys(lines.where(F.col("invoice_reference").isNotNull()), orders)
    billed = (
        order_line.select("order_line_id", *[F.col(c).alias("w_" + c) for c in WAREHOUSE_LINE_KEY])
        .join(invoice_line.select("order_line_id", "invoice_id"), "order_line_id")
        .join(invoice.select("invoice_id", F.col("invoice_reference").alias("billed_ref")), "invoice_id")
    )
    cond = [F.col(a) == F.col("w_" + b) for a, b in zip(LINE_KEY_PARTS, WAREHOUSE_LINE_KEY)]
    cond.append(F.col("invoice_reference") == F.col("billed_ref"))
    return keyed.join(billed, cond, "left_anti").select("_seq")
