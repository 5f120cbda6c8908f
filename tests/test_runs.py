"""Migration runs, re-runs, restarts, quarantine, logs and exports."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from procurelake.operators.records import header_rows, line_rows
from procurelake.plans import exports, reports, runs
from procurelake.plans.full_plan import FullPlan
from procurelake.plans.inputs import Inputs
from procurelake.plans.migration import StopRequested, run_counts
from procurelake.schemas import BUSINESS_TABLES
from procurelake.sources.logs import read_error_log, read_migration_log
from procurelake.sources.extract import read_staging_store
from procurelake.streaming import extract_stream
from tests import invented as I
from tests.conftest import as_multiset


def snapshot(store):
    return {t: sorted(map(tuple, df.collect())) for t, df in store.tables().items() if t in BUSINESS_TABLES}


def test_strict_failure_writes_nothing_for_the_failed_stage(spark, tmp_path):
    # Invented rows: the second order has a date no mask reads, so the orders stage must fail.
    folder = I.write_folder(
        spark,
        tmp_path / "in",
        [
            I.header(1, "PO001", "03-JAN-2022", "Acme Ltd", "1,000"),
            I.header(2, "PO002", "TBC", "Acme Ltd", "500"),
            I.line(3, "PO001-1", "Paper", "1,000", "INV_PO001"),
        ],
    )
    ws = runs.Workspace(spark, folder, "test")
    result = ws.migrate()
    assert result.outcomes == {
        "supplier": "loaded", "orders": "failed", "order_line": "skipped", "invoice": "skipped", "invoice_line": "skipped"
    }
    assert result.message == "Migration Failed, Error occurred at Order with reference PO002"
    tables = ws.store.tables()
    assert tables["supplier"].count() == 1
    assert tables["orders"].count() == 0 and tables["order_line"].count() == 0
    log = read_migration_log(spark, ws.migration_log).collect()
    assert [r["message"] for r in log] == [result.message]


def test_match_rules_within_one_batch(spark, tmp_path):
    # Invented rows: a line billed twice, an exact copy, a line first uninvoiced then invoiced and the reverse.
    folder = I.write_folder(
        spark,
        tmp_path / "in",
        [
            I.header(1, "PO001", "2022-01-03", "  Acme Ltd  ", "3,000"),
            I.line(2, "PO001-1", "Paper", "1,000", "INV_PO001.1"),
            I.line(3, "PO001-1", "Paper", "1,000", "INV_PO001.2"),
            I.line(4, "PO001-1", "Paper", "1,000", "INV_PO001.2"),
            I.line(5, "PO001-2", "Pens", "500"),
            I.line(6, "PO001-2", "Pens", "500", "INV_PO001.3"),
            I.line(7, "PO001-3", "Ink", "200", "INV_PO001.4"),
            I.line(8, "PO001-3", "Ink", "200"),
            I.line(9, "PO001-4", None, "100"),
            I.line(10, "PO001-4", None, "100"),
        ],
    )
    ws = runs.Workspace(spark, folder, "test")
    result = ws.migrate(mode="quarantine")
    tables = ws.store.tables()
    lines = sorted((r["order_line_number"], r["order_line_description"] or "") for r in tables["order_line"].collect())
    # The two lines without a description never match each other, so both are candidates, and
    # both break not_null: they are quarantined rather than loaded.
    assert lines == [(1, "Paper"), (1, "Paper"), (2, "Pens"), (2, "Pens"), (3, "Ink")]
    assert tables["invoice"].count() == tables["invoice_line"].count() == 4
    assert result.outcomes["order_line"] == "loaded"
    orders = tables["orders"].collect()
    supplier = tables["supplier"].collect()
    assert orders[0]["supplier_id"] == supplier[0]["supplier_id"]
    quarantined = tables["quarantine"].collect()
    assert {(r["_seq"], r["rule"]) for r in quarantined} == {(9, "not_null"), (10, "not_null")}


def test_rerun_changes_nothing(spark, data_dir):
    ws = runs.Workspace(spark, str(data_dir / "sf0.001"), "test")
    ws.migrate(mode="quarantine")
    first = snapshot(ws.store)
    ws.migrate(mode="quarantine")
    assert snapshot(ws.store) == first
    assert read_migration_log(spark, ws.migration_log).count() == 2


def test_restart_after_stop_equals_one_run(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    once = runs.Workspace(spark, folder, "test")
    once.migrate(mode="quarantine")
    stopped = runs.Workspace(spark, folder, "test")

    def stop(step):
        if step == "order_line":
            raise StopRequested(step)

    try:
        stopped.migrate(mode="quarantine", on_progress=stop)
    except StopRequested:
        pass
    given = snapshot(runs.Workspace(spark, folder, "test").store)
    assert snapshot(stopped.store) == given
    stopped.migrate(mode="quarantine")
    assert snapshot(stopped.store) == snapshot(once.store)


def test_foreign_keys_resolve_after_quarantine_run(spark, data_dir):
    ws = runs.Workspace(spark, str(data_dir / "odd"), "test")
    ws.migrate(mode="quarantine")
    t = ws.store.tables()
    assert t["orders"].join(t["supplier"], "supplier_id", "left_anti").count() == 0
    assert t["order_line"].join(t["orders"], "order_id", "left_anti").count() == 0
    assert t["invoice_line"].join(t["invoice"], "invoice_id", "left_anti").count() == 0
    assert t["invoice_line"].join(t["order_line"], "order_line_id", "left_anti").count() == 0
    for name, (_, pk) in BUSINESS_TABLES.items():
        assert t[name].groupBy(pk).count().where("count > 1").count() == 0


def three_deliveries(spark, folder):
    # Invented rows over three deliveries: PO002's first line arrives a delivery before its header,
    # PO003's line never gets a header, and delivery 3 re-sends a row of delivery 2.
    rows = [
        I.header(1, "PO001", "2022-01-03", "Acme Ltd", "300", batch=1),
        I.line(2, "PO001-1", "Paper", "100", "INV_PO001", batch=1),
        I.line(3, "PO002-1", "Pens", "50", "INV_PO002", batch=1),
        I.header(4, "PO002", "2022-02-03", "Bolt Co", "50", batch=2, phone="123 4567"),
        I.line(5, "PO001-2", "Ink", "200", batch=2),
        I.line(6, "PO003-1", "Glue", "10", batch=2),
        I.header(7, "PO004", "2022-03-03", "Acme Ltd", "75", batch=3, contact="Ann Other"),
        I.line(8, "PO004-1", "Tape", "75", "INV_PO004", batch=3),
    ]
    rows.append(dict(rows[4]))
    return I.write_folder(spark, folder, rows)


def test_incremental_runs_grow_monotonically(spark, tmp_path):
    folder = three_deliveries(spark, tmp_path / "in")
    df = runs.incremental_batch_migration(spark, folder).orderBy("batch_no").collect()
    # A line whose order never arrives fails the lines stage in every run, so no line loads.
    assert [(r["batch_no"], r["orders"], r["order_lines"], r["invoices"], r["outcome"]) for r in df] == [
        (1, 1, 0, 0, "lines"),
        (2, 2, 0, 0, "lines"),
        (3, 3, 0, 0, "lines"),
    ]


def test_runs_in_turn_judge_again_only_what_can_still_load(spark, tmp_path):
    folder = three_deliveries(spark, tmp_path / "in")
    in_turn, whole = runs.Workspace(spark, folder, "test"), runs.Workspace(spark, folder, "test")
    again = [sorted(r._seq for r in result.read.lines.collect()) for _, result in in_turn.migrate_in_turn("quarantine")]
    assert again == [[3], [6], [6]]
    for batch in (1, 2, 3):
        whole.migrate(whole.inputs.extract_raw().where(f"batch_no <= {batch}"), mode="quarantine")
    for table, rows in whole.store.tables().items():
        assert sorted(map(str, in_turn.store.tables()[table].collect())) == sorted(map(str, rows.collect()))


def test_run_all_logs_an_empty_second_highest_report(spark, tmp_path):
    # Invented rows: two orders with the same total, so there is no second-highest total.
    folder = I.write_folder(
        spark,
        tmp_path / "in",
        [I.header(1, "PO001", "2022-03-01", "Acme Ltd", "100"), I.header(2, "PO002", "2022-03-02", "Acme Ltd", "100"),
         I.line(3, "PO001-1", "Paper", "100", "INV_PO001"), I.line(4, "PO002-1", "Paper", "100")],
    )
    ws = runs.Workspace(spark, folder, "test")
    lines, log_path = runs._run_all(ws)
    reports = {r["report"] for r in lines.collect()}
    assert reports == {"order_invoice_summary", "supplier_order_info"}
    messages = [r["error_message"] for r in read_error_log(spark, log_path).collect()]
    assert messages == [runs.NO_SECOND_HIGHEST]


def test_export_widths(spark, data_dir):
    tables = Inputs(spark, str(data_dir / "sf0.01")).warehouse()
    summary = [r["line"] for r in runs.exported(spark, "summary", exports.export_order_invoice_summary(tables)).collect()]
    assert summary and all(len(x) == 12 + 15 + 30 + 20 + 15 + 20 + 20 + 20 + 20 + 8 * 3 for x in summary)
    ordered = [r["line"] for r in exports.export_order_invoice_summary(tables).collect()]
    months = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
    keys = [(int(p[4:8]), months.index(p[:3])) for p in (line.split(" | ")[1] for line in ordered)]
    assert keys == sorted(keys, reverse=True)


def test_summary_is_newest_first(spark, data_dir):
    rows = reports.order_invoice_summary(Inputs(spark, str(data_dir / "sf0.01")).warehouse()).select("order_date").collect()
    dates = [r[0] for r in rows]
    assert dates == sorted(dates, reverse=True)


def test_supplier_info_in_period(spark, tmp_path):
    # Invented rows: orders on the first and last day of the period and one just after it.
    folder = I.write_folder(
        spark,
        tmp_path / "in",
        [I.header(1, "PO001", "2022-01-01", "Acme Ltd", "100"), I.header(2, "PO002", "2022-08-31", "Acme Ltd", "250"),
         I.header(3, "PO003", "2022-09-01", "Acme Ltd", "999"), I.header(4, "PO004", "2022-05-05", "Bolt Co", "123456789", phone="123456789")],
    )
    ws = runs.Workspace(spark, folder, "test")
    ws.migrate()
    got = [tuple(r) for r in reports.supplier_order_info(ws.store.tables()).select(*reports.SUPPLIER_INFO_COLUMNS).collect()]
    assert got == [
        ("Acme Ltd", "Ann Example", "  555-0101", " 5555-0102", 2, "        350.00"),
        ("Bolt Co", "Ann Example", "#" * 10, None, 1, "#" * 14),
    ]


def test_stream_holds_lines_until_their_order_arrives(spark, tmp_path):
    folder = three_deliveries(spark, tmp_path / "in")
    counts = {r["table_name"]: r["row_count"] for r in extract_stream.stream_extract_migration(spark, folder).collect()}
    assert counts == {"supplier": 2, "orders": 3, "order_line": 4, "invoice": 3, "invoice_line": 3, "quarantine": 1}


def test_stream_restart_equals_uninterrupted_stream(spark, tmp_path):
    folder = three_deliveries(spark, tmp_path / "in")
    plain = extract_stream._start(spark, folder, "test")
    plain.run()
    plain.finish()
    restarted = extract_stream._start(spark, folder, "test")
    stops = [(2, "orders"), (3, "order_line")]

    def stop(batch_no, step):
        if stops and stops[0] == (batch_no, step):
            stops.pop(0)
            raise StopRequested(f"stopped in delivery {batch_no} after {step}")

    for _ in range(3):
        try:
            restarted.run(on_progress=stop)
            break
        except Exception as exc:
            assert "stopped in delivery" in str(exc)
    restarted.finish()
    assert not stops
    assert snapshot(restarted.store) == snapshot(plain.store)


def test_stream_supplier_upsert_equals_batch_upsert(spark, tmp_path):
    folder = three_deliveries(spark, tmp_path / "in")
    streamed = extract_stream.stream_supplier_upsert(spark, folder).collect()
    batch = runs.migrate_suppliers(spark, folder).collect()
    assert sorted(map(tuple, streamed), key=str) == sorted(map(tuple, batch), key=str)


def test_supplier_stream_takes_older_and_late_records_of_staged_deliveries(spark, tmp_path):
    acme, bolt = I.header(10, "PO1", "2022-01-01", "Acme", "1", batch=2), I.header(5, "PO2", "2022-01-01", "Bolt", "1", batch=1)
    late = I.header(12, "PO3", "2022-01-01", "Acme", "1", batch=2, contact="New Example")
    root, calls = str(tmp_path / "root"), [[acme], [acme, bolt, late], [acme, bolt, late, I.header(13, "PO4", None, "Cord", "1")]]
    ids = {}
    for n, extract in enumerate(calls):
        folder = I.write_folder(spark, tmp_path / f"in{n}", extract)
        streamed = extract_stream.stream_supplier_upsert(spark, folder, root).collect()
        batch = runs.migrate_suppliers(spark, folder).collect()
        assert sorted(tuple(r)[1:] for r in streamed) == sorted(tuple(r)[1:] for r in batch)
        assert len({r.supplier_id for r in streamed}) == len(streamed)
        assert ids.items() <= {r.name: r.supplier_id for r in streamed}.items()
        ids = {r.name: r.supplier_id for r in streamed}


def test_run_report_counts_every_record_once(spark, tmp_path):
    extract = [
        I.header(1, "PO1", "2022-01-01", "Acme", "10", batch=1), I.header(2, "PO1", "2022-01-01", "Acme", "10", batch=1),
        I.header(3, "PO2", "no date", "Bolt", "10", batch=1), I.line(4, "PO1-1", "Pens", "5", "INV_1", batch=1),
        I.line(5, "PO1-1", "Pens", "5", "INV_1", batch=1), I.line(6, "PO9-1", "Ink", "5", batch=1),
        I.header(7, "PO3", "2022-01-01", "Acme", "10", batch=2, contact="New Example"), I.line(8, "PO3-x", "Ink", "5", batch=2),
    ]
    folder = I.write_folder(spark, tmp_path / "in", [*extract, extract[0]])
    assert sorted(map(tuple, runs.migration_run_report(spark, folder).collect())) == [
        (1, "lines", 1, 0, 1, 1), (1, "orders", 1, 0, 1, 1), (1, "supplier", 2, 0, 0, 1),
        (2, "lines", 0, 0, 2, 2), (2, "orders", 1, 0, 1, 2), (2, "supplier", 0, 1, 0, 3),
    ]


def test_run_counts_equal_what_the_run_wrote(spark, data_dir):
    ws = runs.Workspace(spark, str(data_dir / "odd"), "test")
    before = {t: df.count() for t, df in ws.store.tables().items()}
    ws.migrate(mode="quarantine", notes={"run:name": "odd"})
    ws.store.publish(ws.store.latest().parts, ws.store.latest().notes)  # as a later job does
    tables = ws.store.tables()
    set_aside = {r.stage: r.n for r in tables["quarantine"].groupBy("stage").agg(F.countDistinct("_seq").alias("n")).collect()}
    found = {r.stage: r for r in run_counts(ws.store, "name").collect()}
    headers, lines = header_rows(ws.inputs.extract_raw()).count(), line_rows(ws.inputs.extract_raw()).count()
    for stage, table, records in (("supplier", "supplier", headers), ("orders", "orders", headers), ("lines", "order_line", lines)):
        row = found[stage]
        assert row.added == tables[table].count() - before[table]
        assert row.quarantined == set_aside.get(stage, 0)
        assert row.added + row.updated + row.quarantined + row.left_out == records


def test_stage_jobs_write_what_they_return(spark, data_dir):
    """Rows that break a rule are in the written state too, and their rules in its quarantine table."""
    folder = str(data_dir / "odd")
    tables = runs.next_tables(spark, folder, "lines")
    inputs = Inputs(spark, folder)
    plan = FullPlan.of(inputs.extract_raw(), inputs.warehouse())
    for table, expected in (
        ("supplier", plan.supplier_next()), ("orders", plan.orders_next()), ("order_line", plan.order_line_next()),
        ("invoice", plan.invoice_next()), ("invoice_line", plan.invoice_line_next()),
    ):
        columns = expected.columns
        assert as_multiset(tables[table].select(*columns).collect()) == as_multiset(expected.collect())
    assert tables["quarantine"].count() == plan.stage_violations("lines").count() > 0


def test_a_run_stopped_before_its_log_row_is_logged_by_the_next(spark, tmp_path):
    ws = runs.Workspace(spark, I.write_folder(spark, tmp_path / "in", [I.header(1, "PO1", "TBC", "Acme", "1")]), "test")

    def stop(step):
        if step == "log":
            raise StopRequested(step)

    with pytest.raises(StopRequested):
        ws.migrate(on_progress=stop)
    assert read_migration_log(spark, ws.migration_log).count() == 0
    results = [ws.migrate(), ws.migrate(ws.inputs.extract_raw().where("false"))]
    log = {r.m_log_id: (r.message, r.exception_message) for r in read_migration_log(spark, ws.migration_log).collect()}
    failed = (results[0].message, results[0].exception)
    assert log == {results[0].version - 1: failed, results[0].version: failed, results[1].version: ("Migration Succeeded", None)}


def test_deliveries_land_together_and_are_taken_one_by_one(spark, tmp_path):
    extract = Inputs(spark, three_deliveries(spark, tmp_path / "in")).extract_raw()
    landings, taken = extract_stream.Landings(spark, str(tmp_path / "root")), []

    def each(notices, epoch):
        for batch_no, landing in notices.collect():
            rows = read_staging_store(spark, f"{landings.staging}/landing={landing}").collect()
            taken.append((batch_no, sorted(r._seq for r in rows)))

    landings.land_all(extract)
    landings.take(each)
    assert taken == [(1, [1, 2, 3]), (2, [4, 5, 5, 6]), (3, [7, 8])]


def test_a_run_stores_each_loaded_line_record_twice(spark, tmp_path):
    """With its order, and with its ids; tables are written from the latter."""
    rows = [I.header(1, "PO1", "2022-01-01", "Acme", "5"), I.line(2, "PO1-1", "Pens", "5", "INV_1"), I.line(2, "PO1-1", "Pens", "5", "INV_1")]
    ws = runs.Workspace(spark, I.write_folder(spark, tmp_path / "in", rows), "test")
    scratch = Path(ws.migrate().scratch)
    stored = [spark.read.parquet(str(path)) for path in scratch.iterdir()]
    assert len([df for df in stored if "invoice_description" in df.columns and not df.isEmpty()]) == 2
    assert ws.store.tables()["order_line"].count() == 1
