"""A plain-Python migration that processes the extract one record at a time.

It follows the loader's rules literally — probe, then insert or update, record after record in
arrival order — and is used only to check the set-based Spark migration on small tables.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]


def empty_to_none(v):
    return None if v == "" else v


def strip_spaces(v):
    if v is None:
        return None
    v = v.strip(" ")
    return v or None


def clean_amount(v):
    digits = re.sub(r"[^0-9]", "", v or "")
    if not digits:
        return Decimal("0.00")
    value = int(digits)
    if value >= 10**16:
        return None
    return Decimal(value).quantize(Decimal("0.01"))


def _month(p, allow_name=True):
    if re.fullmatch(r"[0-9]{1,2}", p):
        return int(p)
    if allow_name and p.lower() in MONTHS:
        return MONTHS.index(p.lower()) + 1
    if allow_name and p.lower() in [m[:3] for m in MONTHS]:
        return [m[:3] for m in MONTHS].index(p.lower()) + 1
    return None


def _date(y, m, d):
    if y is None or m is None or d is None or y < 1:
        return None
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def parse_date(text):
    """The first reading of the text that is a calendar date, trying the source's masks in order."""
    if text is None:
        return None
    t = text.strip(" ")
    norm, run = [], False
    for ch in t:
        if ch.isalnum():
            norm.append(ch)
            run = False
        elif not run:
            norm.append("-")
            run = True
    t = "".join(norm)
    parts = t.split("-")
    if len(parts) == 3:
        a, b, c = parts

        def day(p):
            return int(p) if re.fullmatch(r"[0-9]{1,2}", p) else None

        def year4(p):
            return int(p) if re.fullmatch(r"[0-9]{4}", p) else None

        def year2(p):
            return 2000 + int(p) if re.fullmatch(r"[0-9]{2}", p) else None

        for y, m, d in (
            (year4(a), _month(b), day(c)),
            (year4(c), _month(a), day(b)),
            (year4(c), _month(b), day(a)),
            (year2(c), _month(a), day(b)),
            (year2(c), _month(b), day(a)),
        ):
            got = _date(y, m, d)
            if got:
                return got
        return None
    if len(parts) == 1:
        if re.fullmatch(r"[0-9]{8}", t):
            for y, m, d in ((t[0:4], t[4:6], t[6:8]), (t[4:8], t[0:2], t[2:4])):
                got = _date(int(y), int(m), int(d))
                if got:
                    return got
        named = re.fullmatch(r"([0-9]{1,2})([^\W\d_]+)([0-9]{4})", t)
        if named:
            m = _month(named.group(2))
            got = _date(int(named.group(3)), m, int(named.group(1))) if m and not named.group(2).isdigit() else None
            if got:
                return got
        if re.fullmatch(r"[0-9]{8}", t):
            return _date(int(t[4:8]), int(t[2:4]), int(t[0:2]))
    return None


def phone_pieces(v):
    if v is None:
        return None, None
    pieces = [p for p in re.split(r"[,.]", v.replace(" ", "")) if p]
    return (pieces[0] if pieces else None), (pieces[1] if len(pieces) > 1 else None)


def parent_and_number(ref):
    runs = [r for r in ref.split("-") if r]
    parent = runs[0] if runs else None
    number = None
    if runs and not ref.endswith("-"):
        last = runs[-1].strip(" ")
        if re.fullmatch(r"[0-9]+", last) and int(last) < 2**63:
            number = int(last)
    return parent, number


def records(extract_rows):
    """One dict per _seq, empty text as None."""
    out = {}
    for r in extract_rows:
        out.setdefault(r["_seq"], {k: (empty_to_none(v) if isinstance(v, str) else v) for k, v in r.items()})
    return [out[k] for k in sorted(out)]


def migrate(extract_rows, supplier, orders, order_line, invoice, invoice_line):
    """Next states of the five tables, without ids where the loader would generate them.

    Returns dicts of lists of plain tuples keyed by natural content.
    """
    recs = records(extract_rows)
    headers = [r for r in recs if r["order_ref"] is not None and "-" not in r["order_ref"]]
    lines = [r for r in recs if r["order_ref"] is not None and "-" in r["order_ref"]]

    # suppliers: the latest record per trimmed name overwrites or inserts
    latest = {}
    for h in headers:
        name = strip_spaces(h["supplier_name"])
        if name is not None and (name not in latest or h["_seq"] > latest[name]["_seq"]):
            latest[name] = h
    sup = {s["name"]: dict(s) for s in supplier}
    for name, h in latest.items():
        c1, c2 = phone_pieces(h["supp_contact_number"])
        values = {
            "address": None if h["supp_address"] is None else h["supp_address"].replace(" -,", ""),
            "contact_number_1": c1,
            "contact_number_2": c2,
            "contact_person": h["supp_contact_name"],
            "email_address": h["supp_email"],
        }
        sup.setdefault(name, {"supplier_id": None, "name": name}).update(values)

    # orders: the first header per reference, if the reference is new
    existing_refs = {o["order_ref"] for o in orders}
    first = {}
    for h in headers:
        if h["order_ref"] not in first:
            first[h["order_ref"]] = h
    new_orders = []
    for ref, h in first.items():
        if ref in existing_refs:
            continue
        name = strip_spaces(h["supplier_name"])
        new_orders.append(
            {
                "order_ref": ref,
                "order_date": parse_date(h["order_date"]),
                "order_total_amount": clean_amount(h["order_total_amount"]),
                "order_description": h["order_description"],
                "status": h["order_status"],
                "supplier_name": name if name in sup else None,
            }
        )
    ref_count = {}
    for o in list(orders) + new_orders:
        ref_count[o["order_ref"]] = ref_count.get(o["order_ref"], 0) + 1

    # lines: in arrival order, probing loaded and already added lines
    ol_by_id = {ol["order_line_id"]: ol for ol in order_line}
    order_ref_of = {o["order_id"]: o["order_ref"] for o in orders}
    keys = set()
    keyrefs = set()
    for ol in order_line:
        keys.add((order_ref_of.get(ol["order_id"]), ol["order_line_number"], ol["order_line_description"], ol["order_line_amount"]))
    inv_ref = {i["invoice_id"]: i["invoice_reference"] for i in invoice}
    for il in invoice_line:
        ol = ol_by_id.get(il["order_line_id"])
        if ol is not None:
            k = (order_ref_of.get(ol["order_id"]), ol["order_line_number"], ol["order_line_description"], ol["order_line_amount"])
            keyrefs.add((k, inv_ref.get(il["invoice_id"])))
    added_lines, added_invoices = [], []
    for r in lines:
        parent, number = parent_and_number(r["order_ref"])
        if parent is None or ref_count.get(parent, 0) != 1 or number is None:
            continue
        amount = clean_amount(r["order_line_amount"])
        key = (parent, number, r["order_description"], amount)
        has_null = any(p is None for p in key)
        ref = r["invoice_reference"]
        if ref is None:
            found = (not has_null) and key in keys
        else:
            found = (not has_null) and (key, ref) in keyrefs
        if found:
            continue
        added_lines.append((parent, number, r["order_description"], r["order_status"], amount))
        if not has_null:
            keys.add(key)
            if ref is not None:
                keyrefs.add((key, ref))
        if ref is not None:
            added_invoices.append(
                (
                    parent,
                    number,
                    ref,
                    parse_date(r["invoice_date"]),
                    r["invoice_status"],
                    r["invoice_hold_reason"],
                    clean_amount(r["invoice_amount"]),
                    r["invoice_description"],
                )
            )
    return {
        "supplier": [
            (s["name"], s["address"], s["contact_number_1"], s["contact_number_2"], s["contact_person"], s["email_address"])
            for s in sup.values()
        ],
        "new_orders": [
            (o["order_ref"], o["order_date"], o["order_total_amount"], o["order_description"], o["status"], o["supplier_name"])
            for o in new_orders
        ],
        "new_lines": added_lines,
        "new_invoices": added_invoices,
    }
