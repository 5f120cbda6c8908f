"""Small invented input folders: an extract and a warehouse written as Parquet for one test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from procurelake.schemas import (
    EXTRACT_TEXT_COLUMNS,
    INVOICE_LINE_SCHEMA,
    INVOICE_SCHEMA,
    ORDER_LINE_SCHEMA,
    ORDERS_SCHEMA,
    STAGING_SCHEMA,
    SUPPLIER_SCHEMA,
)

TS = dt.datetime(2023, 1, 1, 12, 0, 0)


def header(seq, ref, date, name, total, batch=1, desc="Stationery", status="Open", phone="555 0101, 5555 0102",
           address="1 Road, -, Town", contact="Ann Example", email="ann@example.invalid"):
    row = dict.fromkeys(EXTRACT_TEXT_COLUMNS)
    row.update(order_ref=ref, order_date=date, supplier_name=name, supp_contact_name=contact, supp_address=address,
               supp_contact_number=phone, supp_email=email, order_total_amount=total, order_description=desc,
               order_status=status)
    return {"_seq": seq, "batch_no": batch, "extracted_at": TS, **row}


def line(seq, ref, desc, amount, invoice=None, inv_date="2023-02-01", inv_status="Paid", batch=1, status="Received",
         inv_amount=None):
    row = dict.fromkeys(EXTRACT_TEXT_COLUMNS)
    row.update(order_ref=ref, order_description=desc, order_status=status, order_line_amount=amount,
               invoice_reference=invoice)
    if invoice is not None:
        row.update(invoice_date=inv_date, invoice_status=inv_status, invoice_amount=inv_amount or amount)
    return {"_seq": seq, "batch_no": batch, "extracted_at": TS, **row}


def write_folder(spark, folder, extract, supplier=(), orders=(), order_line=(), invoice=(), invoice_line=()):
    """Write the invented tables under their delivered names and return the folder."""
    tables = {
        "po_extract": (extract, STAGING_SCHEMA),
        "po_supplier": (supplier, SUPPLIER_SCHEMA),
        "po_order": (orders, ORDERS_SCHEMA),
        "po_order_line": (order_line, ORDER_LINE_SCHEMA),
        "po_invoice": (invoice, INVOICE_SCHEMA),
        "po_invoice_line": (invoice_line, INVOICE_LINE_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        data = [tuple(r[f.name] for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def money(v):
    return Decimal(v).quantize(Decimal("0.01"))
