"""Fixed schemas of the staging extract and the typed warehouse, plus the constraint specs.

Nothing is inferred: staging is always read under ``STAGING_SCHEMA`` and every warehouse
table is cast to its declared ``StructType`` before it is written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
# Sums of money keep ten more integer digits, as Spark's sum() of decimal(18,2) does.
MONEY_SUM = DecimalType(28, 2)

# The 17 text columns of the source extract, in the source's column order.
EXTRACT_TEXT_COLUMNS = (
    "order_ref",
    "order_date",
    "supplier_name",
    "supp_contact_name",
    "supp_address",
    "supp_contact_number",
    "supp_email",
    "order_total_amount",
    "order_description",
    "order_status",
    "order_line_amount",
    "invoice_reference",
    "invoice_date",
    "invoice_status",
    "invoice_hold_reason",
    "invoice_amount",
    "invoice_description",
)

STAGING_SCHEMA = StructType(
    [
        StructField("_seq", LongType(), False),
        StructField("batch_no", IntegerType(), False),
        StructField("extracted_at", TimestampType(), False),
    ]
    + [StructField(c, StringType(), True) for c in EXTRACT_TEXT_COLUMNS]
)

# Header-record projection: supplier and order fields.
HEADER_COLUMNS = (
    "order_ref",
    "order_date",
    "supplier_name",
    "supp_contact_name",
    "supp_address",
    "supp_contact_number",
    "supp_email",
    "order_total_amount",
    "order_description",
    "order_status",
)

# Line-record projection: line and invoice fields.
LINE_COLUMNS = (
    "order_ref",
    "order_description",
    "order_status",
    "order_line_amount",
    "invoice_reference",
    "invoice_date",
    "invoice_status",
    "invoice_hold_reason",
    "invoice_amount",
    "invoice_description",
)

SUPPLIER_SCHEMA = StructType(
    [
        StructField("supplier_id", LongType()),
        StructField("name", StringType()),
        StructField("address", StringType()),
        StructField("contact_number_1", StringType()),
        StructField("contact_number_2", StringType()),
        StructField("contact_person", StringType()),
        StructField("email_address", StringType()),
    ]
)

ORDERS_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("order_ref", StringType()),
        StructField("order_date", DateType()),
        StructField("order_total_amount", MONEY),
        StructField("order_description", StringType()),
        StructField("status", StringType()),
        StructField("supplier_id", LongType()),
    ]
)

ORDER_LINE_SCHEMA = StructType(
    [
        StructField("order_line_id", LongType()),
        StructField("order_id", LongType()),
        StructField("order_line_description", StringType()),
        StructField("order_line_number", LongType()),
        StructField("order_line_status", StringType()),
        StructField("order_line_amount", MONEY),
    ]
)

INVOICE_SCHEMA = StructType(
    [
        StructField("invoice_id", LongType()),
        StructField("invoice_reference", StringType()),
        StructField("invoice_date", DateType()),
        StructField("invoice_status", StringType()),
        StructField("invoice_hold_reason", StringType()),
    ]
)

INVOICE_LINE_SCHEMA = StructType(
    [
        StructField("invoice_line_id", LongType()),
        StructField("invoice_id", LongType()),
        StructField("invoice_amount", MONEY),
        StructField("invoice_description", StringType()),
        StructField("order_line_id", LongType()),
    ]
)

MIGRATION_LOG_SCHEMA = StructType(
    [
        StructField("m_log_id", LongType()),
        StructField("migration_timestamp", TimestampType()),
        StructField("message", StringType()),
        StructField("exception_message", StringType()),
    ]
)

ERROR_LOG_SCHEMA = StructType(
    [
        StructField("e_log_id", LongType()),
        StructField("error_timestamp", TimestampType()),
        StructField("error_message", StringType()),
        StructField("exception_message", StringType()),
    ]
)

QUARANTINE_SCHEMA = StructType(
    [
        StructField("stage", StringType()),
        StructField("_seq", LongType()),
        StructField("column_name", StringType()),
        StructField("rule", StringType()),
    ]
)

VIOLATION_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("_seq", LongType()),
        StructField("column_name", StringType()),
        StructField("rule", StringType()),
    ]
)

# Typed line records a streaming migration holds until their order arrives.
HELD_LINE_SCHEMA = StructType(
    [
        StructField("_seq", LongType()),
        StructField("parent_ref", StringType()),
        StructField("order_line_number", LongType()),
        StructField("order_line_description", StringType()),
        StructField("order_line_status", StringType()),
        StructField("order_line_amount", MONEY),
        StructField("invoice_reference", StringType()),
        StructField("invoice_date", DateType()),
        StructField("invoice_status", StringType()),
        StructField("invoice_hold_reason", StringType()),
        StructField("invoice_amount", MONEY),
        StructField("invoice_description", StringType()),
    ]
)

# Business tables in load order, with their declared schema and primary key.
BUSINESS_TABLES = {
    "supplier": (SUPPLIER_SCHEMA, "supplier_id"),
    "orders": (ORDERS_SCHEMA, "order_id"),
    "order_line": (ORDER_LINE_SCHEMA, "order_line_id"),
    "invoice": (INVOICE_SCHEMA, "invoice_id"),
    "invoice_line": (INVOICE_LINE_SCHEMA, "invoice_line_id"),
}

# The names under which a delivered warehouse arrives next to the extract.
SOURCE_TABLE_NAMES = {
    "supplier": "po_supplier",
    "orders": "po_order",
    "order_line": "po_order_line",
    "invoice": "po_invoice",
    "invoice_line": "po_invoice_line",
}


@dataclass(frozen=True)
class TableRules:
    """Column rules one target table enforces on the rows a migration adds or changes."""

    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)


# Column rules of the target tables: NOT NULL columns and maximum lengths in characters.
TABLE_RULES = {
    "supplier": TableRules(
        not_null=("name", "address", "contact_number_1", "contact_person", "email_address"),
        max_length={
            "name": 200,
            "address": 500,
            "contact_number_1": 200,
            "contact_number_2": 200,
            "contact_person": 50,
            "email_address": 100,
        },
    ),
    "orders": TableRules(
        not_null=("order_date", "order_description", "status"),
        max_length={"order_ref": 20, "order_description": 250, "status": 50},
    ),
    "order_line": TableRules(
        not_null=("order_line_description", "order_line_status"),
        max_length={"order_line_description": 200, "order_line_status": 10},
    ),
    "invoice": TableRules(
        not_null=("invoice_date", "invoice_status"),
        max_length={"invoice_reference": 20, "invoice_status": 10, "invoice_hold_reason": 100},
    ),
    "invoice_line": TableRules(max_length={"invoice_description": 200}),
}

__all__ = [
    "BUSINESS_TABLES",
    "ERROR_LOG_SCHEMA",
    "EXTRACT_TEXT_COLUMNS",
    "HELD_LINE_SCHEMA",
    "HEADER_COLUMNS",
    "INVOICE_LINE_SCHEMA",
    "INVOICE_SCHEMA",
    "LINE_COLUMNS",
    "MIGRATION_LOG_SCHEMA",
    "MONEY",
    "MONEY_SUM",
    "ORDER_LINE_SCHEMA",
    "ORDERS_SCHEMA",
    "QUARANTINE_SCHEMA",
    "SOURCE_TABLE_NAMES",
    "STAGING_SCHEMA",
    "SUPPLIER_SCHEMA",
    "TABLE_RULES",
    "VIOLATION_SCHEMA",
]
