"""Data-quality checks on the extract and the warehouse, run before or after a migration.

All of them are aggregations and anti joins. Where a count of distinct combinations is needed,
it is computed as two grouping levels rather than ``countDistinct``, so NULLs compare equal and
each level is partially aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelake.functions import cleaning as C
from procurelake.operators.records import distinct_records
from procurelake.schemas import EXTRACT_TEXT_COLUMNS, MONEY_SUM

SUPPLIER_RAW = ("supplier_name", "supp_address", "supp_contact_name", "supp_contact_number", "supp_email")
AMOUNT_TEXTS = ("order_total_amount", "order_line_amount", "invoice_amount")


def distinct_suppliers(headers: DataFrame) -> DataFrame:
    """Distinct raw supplier variants of the header records, with latest arrival and count."""
    return headers.groupBy(*SUPPLIER_RAW).agg(
        F.max("_seq").alias("last_seq"), F.count(F.lit(1)).alias("records")
    )


def supplier_variants(headers: DataFrame) -> DataFrame:
    """Per trimmed name: raw variants, header records and the winning (latest) record."""
    per_variant = headers.groupBy(C.strip_spaces(F.col("supplier_name")).alias("name"), *SUPPLIER_RAW).agg(
        F.count(F.lit(1)).alias("n"), F.max("_seq").alias("last")
    )
    return (
        per_variant.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("n").alias("records"),
            F.max("last").alias("winning_seq"),
        )
    )


def duplicate_extract_rows(staging: DataFrame) -> DataFrame:
    """Groups of records with identical texts under different ``_seq``, or re-sent rows."""
    per_record = staging.groupBy("_seq", *EXTRACT_TEXT_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    groups = per_record.groupBy(*EXTRACT_TEXT_COLUMNS).agg(
        F.min("_seq").alias("first_seq"),
        F.count(F.lit(1)).alias("copies"),
        F.sum("rows").alias("row_count"),
    )
    return groups.where((F.col("copies") >= 2) | (F.col("row_count") > F.col("copies"))).select(
        "first_seq", "copies", "row_count"
    )


def orphan_lines(headers: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Line records whose parent has neither a header record nor a warehouse order."""
    parents = lines.select("_seq", C.parent_ref(F.col("order_ref")).alias("parent_ref"))
    known = headers.select(F.col("order_ref").alias("k")).unionByName(orders.select(F.col("order_ref").alias("k"))).distinct()
    return parents.join(known, F.col("parent_ref") == F.col("k"), "left_anti")


def unparseable_dates(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Header order dates and line invoice dates that no date mask reads."""
    def bad(df: DataFrame, column: str) -> DataFrame:
        text = F.col(column)
        typed = C.with_normalized_dates(df.select("_seq", column), {"_typed": column})
        return typed.where(text.isNotNull() & F.col("_typed").isNull()).select(
            "_seq", F.lit(column).alias("column_name"), text.alias("value")
        )

    return bad(headers, "order_date").unionByName(bad(lines, "invoice_date"))


def invoice_reference_conflicts(invoice: DataFrame) -> DataFrame:
    """References whose invoice rows disagree on status or date.

    Rows are first reduced to one per (reference, status, date), so a reference with very many
    invoices reaches the final grouping as a few rows; distinct dates are then counted from the
    (reference, date) groups rather than collected.
    """
    per_value = invoice.groupBy("invoice_reference", "invoice_status", "invoice_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_date = per_value.groupBy("invoice_reference", "invoice_date").agg(F.sum("n").alias("n"))
    dates = per_date.groupBy("invoice_reference").agg(
        F.count("invoice_date").alias("dates"), F.sum("n").alias("invoices")
    )
    statuses = per_value.groupBy("invoice_reference").agg(
        F.array_sort(F.collect_set("invoice_status")).alias("statuses")
    )
    g = dates.join(statuses, "invoice_reference").select(
        "invoice_reference", F.col("invoices").cast("bigint"), "statuses", F.col("dates").cast("bigint")
    )
    return g.where((F.size("statuses") > 1) | (F.col("dates") > 1))


def lines_billed_twice(order_line: DataFrame, invoice_line: DataFrame, invoice: DataFrame) -> DataFrame:
    """Line keys billed under two or more distinct invoice references."""
    key = ("order_id", "order_line_number", "order_line_description", "order_line_amount")
    refs = (
        order_line.select("order_line_id", *key)
        .join(invoice_line.select("order_line_id", "invoice_id"), "order_line_id")
        .join(invoice.select("invoice_id", "invoice_reference"), "invoice_id")
        .select(*key, "invoice_reference")
        .distinct()
    )
    g = refs.groupBy(*key).agg(F.array_sort(F.collect_list("invoice_reference")).alias("invoice_refs"))
    return g.where(F.size("invoice_refs") >= 2)


def orders_without_lines(orders: DataFrame, order_line: DataFrame) -> DataFrame:
    return orders.join(order_line.select("order_id"), "order_id", "left_anti").select("order_id", "order_ref")


def order_total_reconciliation(orders: DataFrame, order_line: DataFrame, invoice_line: DataFrame) -> DataFrame:
    """Each order's total against the sum of its lines and the sum invoiced against them."""
    line_totals = order_line.groupBy("order_id").agg(F.sum("order_line_amount").alias("line_total"))
    billed = invoice_line.groupBy("order_line_id").agg(F.sum("invoice_amount").alias("billed"))
    invoiced = (
        order_line.select("order_line_id", "order_id")
        .join(billed, "order_line_id")
        .groupBy("order_id")
        .agg(F.sum("billed").alias("invoiced_total"))
    )
    zero = F.lit(0).cast(MONEY_SUM)
    return (
        orders.select("order_id", "order_total_amount")
        .join(line_totals, "order_id", "left")
        .join(invoiced, "order_id", "left")
        .select(
            "order_id",
            "order_total_amount",
            F.coalesce(F.col("line_total").cast(MONEY_SUM), zero).alias("line_total"),
            F.coalesce(F.col("invoiced_total").cast(MONEY_SUM), zero).alias("invoiced_total"),
        )
        .withColumn("lines_match", F.col("order_total_amount") == F.col("line_total"))
    )


def late_rows_by_batch(staging: DataFrame) -> DataFrame:
    """Per delivery: rows, rows extracted before an earlier delivery's latest row, and lines
    delivered after or before their order's first header.

    The running maximum runs over the per-delivery aggregate (one row per delivery), never over
    the rows themselves.
    """
    per_batch = staging.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("row_count"), F.max("extracted_at").alias("latest")
    )
    earlier = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    bounds = per_batch.withColumn("earlier_latest", F.max("latest").over(earlier))
    late = (
        staging.select("batch_no", "extracted_at")
        .join(F.broadcast(bounds.select("batch_no", "earlier_latest")), "batch_no")
        .groupBy("batch_no")
        .agg(F.sum(F.when(F.col("extracted_at") < F.col("earlier_latest"), 1).otherwise(0)).alias("late_rows"))
    )
    records = distinct_records(staging, ("batch_no", "order_ref"))
    header_batch = (
        records.where(C.is_header(F.col("order_ref")))
        .groupBy("order_ref")
        .agg(F.min("batch_no").alias("header_batch"))
    )
    line_counts = (
        records.where(C.is_line(F.col("order_ref")))
        .groupBy("batch_no", C.parent_ref(F.col("order_ref")).alias("parent_ref"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    placed = (
        line_counts.join(header_batch, F.col("parent_ref") == F.col("order_ref"))
        .groupBy("batch_no")
        .agg(
            F.sum(F.when(F.col("header_batch") < F.col("batch_no"), F.col("n")).otherwise(0)).alias("lines_after_header"),
            F.sum(F.when(F.col("header_batch") > F.col("batch_no"), F.col("n")).otherwise(0)).alias("lines_before_header"),
        )
    )
    return (
        bounds.select("batch_no", "row_count")
        .join(late, "batch_no", "left")
        .join(placed, "batch_no", "left")
        .select(
            "batch_no",
            "row_count",
            F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
            F.coalesce("lines_after_header", F.lit(0)).cast("bigint").alias("lines_after_header"),
            F.coalesce("lines_before_header", F.lit(0)).cast("bigint").alias("lines_before_header"),
        )
    )


def extract_quality_report(staging: DataFrame, orders: DataFrame) -> DataFrame:
    """Records flagged by each known defect of the extract, every check listed."""
    records = distinct_records(staging)
    ref = F.col("order_ref")
    header = C.is_header(ref)
    line = F.coalesce(C.is_line(ref), F.lit(False))
    parent = C.parent_ref(ref)
    letters = F.lit(False)
    for c in AMOUNT_TEXTS:
        letters = letters | F.coalesce(F.col(c).rlike("[A-Za-z]"), F.lit(False))
    over_long = (header & (F.length("order_description") > 250)) | (
        line & ((F.length("order_description") > 200) | (F.length("invoice_description") > 200))
    )
    known_refs = (
        records.where(header).select(F.col("order_ref").alias("k"))
        .unionByName(orders.select(F.col("order_ref").alias("k")))
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    records = C.with_normalized_dates(records, {"_order_day": "order_date", "_invoice_day": "invoice_date"})
    flagged = records.join(known_refs, parent == F.col("k"), "left").select(
        "_seq",
        *EXTRACT_TEXT_COLUMNS,
        ref.isNull().alias("null_order_ref"),
        (line & C.line_number(ref).isNull()).alias("bad_line_number"),
        (line & F.col("_known").isNull()).alias("orphan_line"),
        (header & F.col("order_date").isNotNull() & F.col("_order_day").isNull()).alias("unreadable_order_date"),
        (line & F.col("invoice_date").isNotNull() & F.col("_invoice_day").isNull()).alias("unreadable_invoice_date"),
        letters.alias("letters_in_amount"),
        F.coalesce(over_long, F.lit(False)).alias("over_long_text"),
    )
    copies = records.groupBy(*EXTRACT_TEXT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    copied_row = copies.agg(
        F.lit("copied_record").alias("check_name"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("records"),
    )
    resent_row = (
        staging.groupBy("_seq")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.lit("resent_row").alias("check_name"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("records"),
        )
    )
    checks = (
        "null_order_ref",
        "bad_line_number",
        "orphan_line",
        "unreadable_order_date",
        "unreadable_invoice_date",
        "letters_in_amount",
        "over_long_text",
    )
    counts = flagged.agg(*[F.sum(F.col(c).cast("int")).alias(c) for c in checks])
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("check_name"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("records"))
                    for c in checks
                ]
            )
        ).alias("x")
    ).select("x.*")
    return stacked.unionByName(copied_row).unionByName(resent_row)
