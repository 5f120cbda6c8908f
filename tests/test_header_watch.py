"""Overdue order headers, against a look at all records at once."""

from __future__ import annotations

import pytest

from procurelake.plans.inputs import Inputs
from procurelake.streaming import header_watch
from tests import invented as I
from tests import record_by_record as plain
from tests.test_upkeep import order


def overdue(rows, orders, wait):
    """Lines without an order up to ``wait`` deliveries later, if the stream went on so long."""
    found = set()
    for r in rows:
        if r["order_ref"] and "-" in r["order_ref"]:
            parent, last = plain.parent_and_number(r["order_ref"])[0], r["batch_no"] + wait
            known = orders | {h["order_ref"] for h in rows if h["batch_no"] <= last}
            if parent not in known and max(h["batch_no"] for h in rows) >= last:
                found.add((r["_seq"], parent, r["batch_no"]))
    return found


def records():
    """Invented records of deliveries 1, 2, 4 and 5."""
    ref = [(1, "PO1"), (1, "PO1-1"), (1, "PO2-1"), (1, "PO3-1"), (1, "PO4-1"), (2, "PO2"), (2, "PO5-1"), (2, "-"), (4, "PO3"),
           (4, "PO5"), (4, "PO6-1"), (4, "PO7-1"), (5, "PO6"), (5, "PO8-1"), (5, None), (5, "PO9-1")]
    return [I.header(n, r, None, "Acme", "1", batch=batch) for n, (batch, r) in enumerate(ref)]


@pytest.mark.parametrize("wait", [0, 1, 2])
def test_warnings_equal_a_look_at_all_records(spark, tmp_path, wait):
    rows = records()
    folder = I.write_folder(spark, tmp_path / "in", [*rows, rows[2], rows[4]], orders=[order(1, "PO9", "1", 1)])
    found = [tuple(r) for r in header_watch.overdue_headers(spark, folder, wait).collect()]
    assert len(found) == len(set(found))
    assert set(found) == overdue(rows, {"PO9"}, wait) != set()


def test_warnings_come_in_time_and_once_after_a_stop(spark, tmp_path, monkeypatch):
    rows = records()
    folder = I.write_folder(spark, tmp_path / "in", rows)
    inputs, root = Inputs(spark, folder), str(tmp_path / "watch")
    watch = header_watch.HeaderWatch(spark, root, inputs.table("orders"))
    for batch_no in (1, 2, 4, 5):
        watch.land(inputs.extract_raw().where(f"batch_no = {batch_no}"), batch_no)
        if batch_no == 4:
            publish = watch.store.publish

            def stop(*args):
                publish(*args)
                raise RuntimeError("stopped after publishing")

            monkeypatch.setattr(watch.store, "publish", stop)
            with pytest.raises(Exception, match="stopped after publishing"):
                watch.run()
            watch = header_watch.HeaderWatch(spark, root, inputs.table("orders"))
        watch.run()
        found = sorted(tuple(r) for r in watch.warnings().collect())
        assert found == sorted(overdue([r for r in rows if r["batch_no"] <= batch_no], set(), 1), key=lambda r: r[0])
