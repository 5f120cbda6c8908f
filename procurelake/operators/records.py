"""Header and line records of the extract, and their cleaned fields.

Rows that share ``_seq`` are copies of one record, so every record-level operator first collapses
them. The collapse is a hash aggregate on ``_seq`` with map-side partial aggregation, so even a
record re-sent many times costs one row per input partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.functions import cleaning as C
from procurelake.schemas import HEADER_COLUMNS, LINE_COLUMNS
from procurelake.session import materialize


def distinct_records(staging: DataFrame, columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """One row per ``_seq``, keeping the given columns (all by default).

    Rows sharing ``_seq`` are identical copies, so a plain ``distinct`` over the kept columns
    collapses them; it is a hash aggregate on the grouping keys only, with no per-column buffers.
    """
    cols = list(columns) if columns is not None else [c for c in staging.columns if c != "_seq"]
    return staging.select("_seq", *cols).distinct()


def first_deliveries(staging: DataFrame) -> DataFrame:
    """The rows of ``staging`` without those that repeat a record of an earlier delivery.

    Only record and delivery numbers are shuffled to find the repeated records, which are stored; whole rows only meet
    them in a join.
    """
    sent = staging.groupBy("_seq").agg(F.min("batch_no").alias("_first"), F.max("batch_no").alias("_last"))
    again = materialize(sent.where("_first < _last").select("_seq", "_first"), "records-sent-again")
    return staging.join(again, "_seq", "left").where("_first is null or batch_no = _first").select(*staging.columns)


def _scanned(df: DataFrame, columns: tuple[str, ...], also: tuple[str, ...] = ()) -> DataFrame:
    return df.select("_seq", *[C.empty_to_null(F.col(c)).alias(c) for c in columns], *also)


def header_rows(extract: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Header records: a present reference without '-', with their raw supplier and order fields.

    ``also`` names delivery columns, such as ``batch_no``, to keep beside them.

    ``extract`` may be the stored extract or its staging scan: the filter is written on the raw
    reference (present, not empty, no '-') so that it reaches the Parquet scan, and empty texts
    become NULL afterwards.
    """
    return distinct_records(header_copies(extract, also), HEADER_COLUMNS + also)


def header_copies(extract: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """As ``header_rows``, with every copy of a record. No row is shuffled."""
    ref = F.col("order_ref")
    headers = extract.where(ref.isNotNull() & (ref != F.lit("")) & ~ref.contains("-"))
    return _scanned(headers, HEADER_COLUMNS, also)


def line_rows(extract: DataFrame) -> DataFrame:
    """Line records: a reference containing '-', with their raw line and invoice fields."""
    return distinct_records(line_copies(extract), LINE_COLUMNS)


def line_copies(extract: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """As ``line_rows``, with every copy of a record. No row is shuffled."""
    return _scanned(extract.where(F.col("order_ref").contains("-")), LINE_COLUMNS, also)


def split_invoiced(lines: DataFrame) -> DataFrame:
    """Mark each line record invoiced when it carries an invoice reference."""
    return lines.select("_seq", F.col("invoice_reference").isNotNull().alias("invoiced"))


def split_order_ref(lines: DataFrame) -> DataFrame:
    """Parent order reference and numeric line number of each line record."""
    ref = F.col("order_ref")
    return lines.select("_seq", C.parent_ref(ref).alias("parent_ref"), C.line_number(ref).alias("line_number"))


def typed_headers(headers: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Header records with the cleaned fields the supplier and order stages use, and the columns ``also``."""
    return headers.select(
        "_seq",
        "order_ref",
        C.strip_spaces(F.col("supplier_name")).alias("name"),
        "supplier_name",
        "supp_address",
        "supp_contact_name",
        "supp_contact_number",
        "supp_email",
        "order_date",
        C.clean_amount(F.col("order_total_amount")).alias("order_total_amount"),
        "order_description",
        F.col("order_status").alias("status"),
        *also,
    ).transform(lambda df: C.with_normalized_dates(df, {"order_date": "order_date"}))


def typed_lines(lines: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Line records with the cleaned fields the line and invoice stages use, and the columns ``also``."""
    ref = F.col("order_ref")
    return lines.select(
        "_seq",
        C.parent_ref(ref).alias("parent_ref"),
        C.line_number(ref).alias("order_line_number"),
        F.col("order_description").alias("order_line_description"),
        F.col("order_status").alias("order_line_status"),
        C.clean_amount(F.col("order_line_amount")).alias("order_line_amount"),
        "invoice_reference",
        "invoice_date",
        "invoice_status",
        "invoice_hold_reason",
        C.clean_amount(F.col("invoice_amount")).alias("invoice_amount"),
        "invoice_description",
        *also,
    ).transform(lambda df: C.with_normalized_dates(df, {"invoice_date": "invoice_date"}))
