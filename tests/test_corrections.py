"""Deliveries in any order, folder names, exports in several files, report errors and odd texts.

All rows are invented for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from procurelake import jobs
from procurelake.functions import cleaning, formatting
from procurelake.plans import exports, runs
from procurelake.plans.inputs import Inputs
from procurelake.session import run_folder
from procurelake.sources.logs import read_error_log
from procurelake.streaming.extract_stream import DeliveryStream
from tests import invented as I


def records():
    return [
        I.header(1, "PO001", "2022-03-01", "Acme Ltd", "100"),
        I.line(2, "PO001-1", "Paper", "100", "INV_PO001"),
        I.header(3, "PO002", "2022-03-02", "Bolt Co", "200"),
        I.line(4, "PO002-1", "Ink", "200"),
    ]


def test_late_and_repeated_deliveries_load_once(spark, tmp_path):
    folder = I.write_folder(spark, tmp_path / "in put", records())
    inputs = Inputs(spark, folder)
    raw = inputs.extract_raw()
    stream = DeliveryStream(spark, run_folder(spark, "test"), inputs)
    stream.land(raw.where("_seq = 3"), 2)
    stream.run()
    stream.land(raw.where("_seq <= 2"), 1)  # an earlier delivery that lands later
    stream.land(raw.where("_seq = 4"), 2)  # more of a delivery that has been applied

    def stop(batch_no, step):
        if batch_no == 1 and step == "orders" and not stopped:
            stopped.append(step)
            raise RuntimeError("stopped for the test")

    stopped = []
    with pytest.raises(Exception, match="stopped for the test"):
        stream.run(stop)
    stream.run()
    stream.run()
    tables = stream.store.tables()
    assert sorted(r.order_ref for r in tables["orders"].collect()) == ["PO001", "PO002"]
    assert tables["order_line"].count() == 2 and tables["quarantine"].count() == 0


def test_publication_after_a_stopped_manifest_write(spark, tmp_path):
    ws = runs.Workspace(spark, I.write_folder(spark, tmp_path / "in", records()), "test")
    rest = spark.createDataFrame([("half",)], "value string")  # what a stopped write leaves behind
    rest.write.text(f"{ws.store.root}/manifest/_temporary/0/version=2")
    ws.migrate()
    latest = ws.store.latest(refresh=True)
    assert latest.version == 2 and ws.store.tables()["orders"].count() == 2
    assert len(latest.parts["orders"]) == 2


def test_export_keeps_its_order_over_many_files(spark):
    lines = spark.range(5000).select(F.format_string("%05d", "id").alias("line"))
    ordered = lines.repartition(7).repartitionByRange(6, F.desc("line")).sortWithinPartitions(F.desc("line"))
    got = [r.line for r in runs.exported(spark, "many", ordered).collect()]
    assert got == sorted(got, reverse=True) and len(got) == 5000


def test_counts_over_9999_overflow(spark):
    row = spark.range(1).select(*(formatting.count_text(F.lit(n), 5) for n in (9999, 10000))).first()
    assert tuple(row) == (" 9999", "#####")
    assert "#" in {align for _, _, align, _ in exports.SUPPLIER_INFO_LAYOUT}


def test_reports_log_failures_and_empty_results(spark, tmp_path):
    folder = I.write_folder(spark, tmp_path / "in", records())
    log = runs.report_error_log(spark)
    before = read_error_log(spark, log).count()
    assert jobs.second_highest_order(spark, folder, n=9).count() == 0
    with pytest.raises(Exception):
        jobs.supplier_order_info(spark, str(tmp_path / ("missing" * 30)))
    rows = read_error_log(spark, log).orderBy("e_log_id").collect()[before:]
    assert [r.error_message for r in rows] == [runs.NO_SECOND_HIGHEST, runs.DISPLAY_ERROR]
    long_text = "x" * 5000

    def fail():
        raise ValueError(long_text)

    with pytest.raises(ValueError):
        runs.reported(spark, fail, error_log=f"{log}-long")
    assert read_error_log(spark, f"{log}-long").first().exception_message == long_text


def test_a_report_is_computed_once_and_failures_at_any_row_are_logged(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(n):
        seen.add(1)
        return n

    rows = spark.range(1000).select(counted("id").alias("n")).orderBy(F.desc("n"))
    assert [r.n for r in runs.reported(spark, lambda: rows).collect()] == list(range(999, -1, -1))
    assert seen.value <= 2000  # once for the ranges of the sort, once for the sort
    log = str(tmp_path / "error_log")
    with pytest.raises(Exception):
        runs.reported(spark, lambda: spark.range(1000).select(F.expr("1 div (999 - id)").alias("n")), error_log=log)
    assert read_error_log(spark, log).count() == 1


def test_period_is_a_parameter(spark, tmp_path):
    order = {"order_id": 1, "order_ref": "PO1", "order_date": dt.date(2021, 3, 2), "order_total_amount": I.money(5),
             "order_description": "Desks", "status": "Open", "supplier_id": 1}
    folder = I.write_folder(spark, tmp_path / "in", records(), orders=[order])
    assert jobs.orders_in_period(spark, folder).count() == 0
    assert jobs.orders_in_period(spark, folder, "2021-03-02", "2021-03-02").count() == 1
    assert jobs.orders_in_period(spark, folder, "2021-03-03", "2021-04-02").count() == 0


def test_trailing_newlines_and_simple_case(spark):
    text = lambda value: F.lit(value)
    row = spark.range(1).select(
        formatting.order_number(text("PO123\n")),
        formatting.order_number(text("PO123")),
        cleaning.line_number(text("PO1-2\n")),
        formatting.format_phone(text("5550101\n")),
        formatting.upper_case(text("Straße ñ")),
        formatting.title_case(text("ΟΔΟΣ-STRAßE 3M")),
        formatting.title_case(text("DİYAR ᾳΒ")),
        formatting.upper_case(text("ᾳῃῳᾀᾷ")),
    ).first()
    assert tuple(row) == (None, 123, None, "5550101\n", "STRAßE Ñ", "Οδοσ-Straße 3m", "Diyar ᾼβ", "ᾼῌῼᾈᾷ")
