"""Supplier analyses against plain-Python versions that look at every pair or every record."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from procurelake.operators import records as REC
from procurelake.operators.groups import connected_groups
from procurelake.plans import runs, suppliers
from procurelake.plans.inputs import Inputs
from tests import record_by_record as plain
from tests.conftest import as_multiset


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_no_misspelled_name_is_missed(spark, most):
    rng = random.Random(most)
    names = ["Acme West", "ACME-WEST", "", " ", "--", None, "a", "b", "ab", "Éa", "é b"]
    for _ in range(12):
        name = [rng.choice("abcd é") for _ in range(rng.randint(1, 9))]
        for _ in range(5):
            names += ["".join(name)] * rng.randint(1, 3)
            at = rng.randrange(len(name) + 1)
            name[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "d"])
    counts = Counter(name.strip(" ") for name in names if name and name.strip(" "))
    keys = {name: "".join(c for c in name.lower() if c not in " -") for name in counts}
    want = Counter()
    for name in counts:
        for other in counts:
            changes = distance(keys[name], keys[other])
            if (-counts[other], other) < (-counts[name], name) and keys[name] and keys[other] and 0 < changes <= most:
                want[name, other, changes, counts[name], counts[other]] += 1
    headers = spark.createDataFrame([(name,) for name in names], "supplier_name string")
    assert as_multiset(suppliers.misspelled_suppliers(headers, most).collect()) == want
    assert len(want) > 10


def test_groups_follow_long_chains(spark):
    rng = random.Random(4)
    pairs = [(n, n // 2) for n in range(2000, 2100)] + [(n, -n // 2) for n in range(2001, 2099)]  # one chain
    pairs += [(rng.randrange(300), 5000 + rng.randrange(300)) for _ in range(260)]
    label = {member: member for member, _ in pairs}
    for _ in label:
        best = {}
        for member, value in pairs:
            best[value] = min(best.get(value, member), label[member])
        new = {member: min([best[v] for m, v in pairs if m == member]) for member in label}
        if new == label:
            break
        label = new
    found = connected_groups(spark.createDataFrame(sorted(set(pairs)), "member long, value long"))
    assert {r.member: r.label for r in found.collect()} == label


def test_shared_contacts_link_suppliers(spark):
    rows = [
        ("Acme", "555", None, "x@example.invalid"), ("Bolt", "1", "555", " X@Example.invalid "), ("Cord", "2", "1", None),
        ("Dyer", " ", "", ""), ("Echo", " ", "", " "), ("Fern", "3", "3", None), ("acme", "4", None, "İ@example.invalid"),
        ("Gale", None, "5", "i@example.invalid"), (None, "555", None, None),
    ]
    table = spark.createDataFrame(rows, "name string, contact_number_1 string, contact_number_2 string, email_address string")
    found = {tuple(r) for r in suppliers.sharing_contacts(table).collect()}
    assert found == {("Acme", "Acme", 3), ("Bolt", "Acme", 3), ("Cord", "Acme", 3), ("Gale", "Gale", 2), ("acme", "Gale", 2)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_details_are_those_known_on_the_order_date(spark, data_dir, folder):
    folder = str(data_dir / folder)
    inputs = Inputs(spark, folder)
    records = {}
    for r in REC.header_rows(inputs.extract_raw(), ("extracted_at",)).collect():
        name = plain.strip_spaces(r.supplier_name)
        if name is not None:
            records.setdefault(name, []).append((r.extracted_at, r._seq, r))
    given = {r.name: r for r in inputs.table("supplier").collect()}
    want = Counter()
    for order in runs.migrate_orders(spark, folder).collect():
        values = (None,) * 6
        if order.supplier_name is not None and order.order_date is not None:
            known = [x for x in records.get(order.supplier_name, []) if x[0].date() <= order.order_date]
            if known:
                r = max(known, key=lambda x: x[:2])[2]
                address = r.supp_address and r.supp_address.replace(" -,", "")
                values = (address, *plain.phone_pieces(r.supp_contact_number), r.supp_contact_name, r.supp_email, r._seq)
            elif order.supplier_name in given:
                s = given[order.supplier_name]
                values = (s.address, s.contact_number_1, s.contact_number_2, s.contact_person, s.email_address, None)
        want[(order.order_ref, order.order_date, order.supplier_name, *values)] += 1
    assert as_multiset(suppliers.order_supplier_details(spark, folder).collect()) == want


def test_later_records_never_change_an_orders_details(spark):
    orders = spark.createDataFrame([("PO1", dt.date(2022, 5, 1), "Acme"), ("PO2", None, "Acme")], "order_ref string, order_date date, supplier_name string")
    given = spark.createDataFrame([("Acme", "old", None, None, None, None)], "name string, address string, contact_number_1 string, contact_number_2 string, contact_person string, email_address string")
    day = lambda n, hour: dt.datetime(2022, 5, n, hour, 59)
    records = [(n, when, " Acme ", f"address {n}", "1,2", None, None) for n, when in ((5, day(2, 0)), (3, day(1, 23)), (4, day(1, 9)))]
    schema = "_seq long, extracted_at timestamp, supplier_name string, supp_address string, supp_contact_number string, supp_contact_name string, supp_email string"
    for kept, address in ((records, "address 3"), (records[:1], "old")):
        found = {r.order_ref: r for r in suppliers.details_on_day(orders, spark.createDataFrame(kept, schema), given).collect()}
        assert (found["PO1"].address, found["PO2"].address) == (address, None)
