"""Jobs that migrate, publish, log and export: each works in a fresh folder of its own.

Every job opens a new warehouse store under the session's shared checkpoint folder, starting
from the delivered tables (their files become the store's first parts; nothing is copied), and
returns a small DataFrame describing what it did.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.operators import migrate as M
from procurelake.operators.records import first_deliveries, header_copies, line_copies, typed_headers, typed_lines
from procurelake.plans import exports as X
from procurelake.plans.full_plan import FullPlan
from procurelake.plans.inputs import Inputs
from procurelake.plans.migration import (
    STAGES,
    STORE_SCHEMAS,
    EarlierRecords,
    Migration,
    MigrationResult,
    StopRequested,
    open_store,
    RUN,
    outcome_frame,
    run_counts,
)
from procurelake.schemas import BUSINESS_TABLES
from procurelake.session import materialize, run_folder, shared_folder
from procurelake.sources.extract import delivery_numbers
from procurelake.sources.logs import append_error_log, read_error_log, read_migration_log
from procurelake.sources.warehouse import WarehouseStore

NO_SECOND_HIGHEST = "Display Error => No data found for the second highest order"
DISPLAY_ERROR = "Display Error "
MIGRATION_ERROR = "Migration Failed"
REPORTS = ("order_invoice_summary", "second_highest_order", "supplier_order_info")


class Workspace:
    """One job's folder: a warehouse store started from the given tables, plus scratch space."""

    def __init__(self, spark: SparkSession, folder: str, purpose: str):
        self.spark = spark
        self.inputs = Inputs(spark, folder)
        self.root = run_folder(spark, purpose)
        self.store = open_store(spark, f"{self.root}/warehouse", self.inputs.warehouse(), self.inputs.locations())

    def migrate(
        self,
        staging: DataFrame | tuple[DataFrame, DataFrame] | None = None,
        mode: str = "strict",
        until: str = "lines",
        on_progress: Callable[[str], None] | None = None,
        floor: int | None = None,
        notes: dict[str, str] | None = None,
        earlier: EarlierRecords | None = None,
    ) -> MigrationResult:
        staging = self.inputs.extract_raw() if staging is None else staging
        scratch = f"{self.root}/scratch/{uuid.uuid4().hex}"
        return Migration(self.spark, self.store, scratch, mode, on_progress).run(
            staging, until, floor=floor, notes=notes, earlier=earlier
        )

    def migrate_in_turn(self, mode: str = "strict") -> Iterator[tuple[int, MigrationResult]]:
        """Migrate staging up to each delivery in turn, each run continuing from the last.

        All records are typed and stored once, by the first delivery that brings them. A run reads those of its own
        delivery, and earlier ones for as long as a run may still load them.
        """
        staging, sent = first_deliveries(self.inputs.extract_raw()), ("batch_no",)
        records = [
            self._by_delivery(typed_headers(header_copies(staging, sent), sent), "headers"),
            self._by_delivery(typed_lines(line_copies(staging, sent), sent), "lines"),
        ]
        earlier = None
        for batch in delivery_numbers(self.inputs.extract_raw()):
            new = tuple(rows.where(F.col("batch_no") == batch).drop("batch_no") for rows in records)
            result = self.migrate(new, mode, notes={f"{RUN}batch_no": str(batch)}, earlier=earlier)
            earlier = result.read
            yield batch, result

    def _by_delivery(self, records: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/records/{name}"
        records.write.partitionBy("batch_no").parquet(path)
        return self.spark.read.schema(records.schema).parquet(path)

    @property
    def migration_log(self) -> str:
        return f"{self.store.root}/migration_log"

    @property
    def error_log(self) -> str:
        return f"{self.store.root}/error_log"


def migrate_extract(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder, "migrate_extract")
    return outcome_frame(spark, ws.migrate())


def migrate_extract_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder, "migrate_extract_quarantine")
    ws.migrate(mode="quarantine")
    return ws.store.tables()["quarantine"]


def migration_log_append(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder, "migration_log_append")
    ws.migrate()
    return read_migration_log(spark, ws.migration_log)


def _table_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    return {t: tables[t].count() for t in BUSINESS_TABLES}


def remigrate_unchanged(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder, "remigrate_unchanged")
    ws.migrate()
    first = _table_counts(ws.store.tables())
    log_first = read_migration_log(spark, ws.migration_log).count()
    ws.migrate()
    second = _table_counts(ws.store.tables())
    log_second = read_migration_log(spark, ws.migration_log).count()
    rows = [(t, first[t], second[t]) for t in BUSINESS_TABLES] + [("migration_log", log_first, log_second)]
    return spark.createDataFrame(rows, "table_name string, rows_first bigint, rows_second bigint")


def resume_after_stop(spark: SparkSession, folder: str, stop_at: str = "supplier") -> DataFrame:
    """Stop a run after it writes ``stop_at`` (mid-stage), then run again from the start."""
    ws = Workspace(spark, folder, "resume_after_stop")

    def stop(step: str) -> None:
        if step == stop_at:
            raise StopRequested(f"stopped after writing {step}")

    try:
        ws.migrate(on_progress=stop)
    except StopRequested:
        pass
    ws.migrate()
    counts = _table_counts(ws.store.tables())
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def incremental_batch_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate staging up to each delivery in turn, each run continuing from the last."""
    ws = Workspace(spark, folder, "incremental_batch_migration")
    rows = []
    for batch, result in ws.migrate_in_turn():
        after = result.rows_after
        rows.append(
            (batch, after["supplier"], after["orders"], after["order_line"], after["invoice"], result.failed_stage or "succeeded")
        )
    return spark.createDataFrame(
        rows, "batch_no int, suppliers bigint, orders bigint, order_lines bigint, invoices bigint, outcome string"
    )


def migration_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """What became of the records that each run read, when deliveries are migrated one after another.

    Every run judges all deliveries up to its own and sets invalid records aside. It leaves its counts with the version
    that it publishes; the report reads them back and migrates nothing.
    """
    ws = Workspace(spark, folder, "migration_run_report")
    for _ in ws.migrate_in_turn("quarantine"):
        pass
    return run_counts(ws.store, "batch_no").withColumn("batch_no", F.col("batch_no").cast("int"))


def withdraw_delivery(spark: SparkSession, folder: str, batch_no: int = 8) -> DataFrame:
    """Take one delivery back out of a loaded warehouse, as if it had never arrived.

    What a record loads can depend on every record before it, so the other deliveries are migrated again
    from the given tables. Ids count from the same record as before, so rows keep theirs. All tables and
    the quarantine change together, in one new version. Returns the rows of each before and after.
    """
    ws = Workspace(spark, folder, "withdraw_delivery")
    staging = ws.inputs.extract_raw()
    ws.migrate(mode="quarantine")
    loaded = ws.store.tables()

    without = Workspace(spark, folder, "without_delivery")
    floor = staging.where("order_ref <> ''").agg(F.min("_seq")).first()[0] or 0
    without.migrate(staging.where(F.col("batch_no") != batch_no), mode="quarantine", floor=floor)
    _keep_supplier_ids(without.store, loaded["supplier"])
    state = without.store.latest()
    ws.store.publish(state.parts, state.notes)
    left = ws.store.tables()
    return spark.createDataFrame(
        [(t, loaded[t].count(), left[t].count()) for t in (*BUSINESS_TABLES, "quarantine")],
        "table_name string, rows_before bigint, rows_after bigint",
    )


def _keep_supplier_ids(store: WarehouseStore, loaded: DataFrame) -> None:
    """Give the suppliers of ``store``, and their orders, the ids that their names have in ``loaded``.

    A supplier is numbered by the first record that names it, which may be gone while later ones stay.
    """
    state, tables = store.latest(), store.tables()
    known = loaded.select("name", F.col("supplier_id").alias("_to"))
    moved = materialize(
        tables["supplier"].join(loaded.select("supplier_id", "name"), ["supplier_id", "name"], "left_anti")
        .join(known, "name").select(F.col("supplier_id").alias("_from"), "_to"),
        "moved-suppliers",
    )
    if moved.isEmpty():
        return
    token, parts = store.new_token(), dict(state.parts)
    # The first part of the orders is as delivered; its suppliers keep their ids in any run.
    again = {"supplier": tables["supplier"], "orders": store.read_parts("orders", state.parts["orders"][1:])}
    for table, rows in again.items():
        named = rows.join(moved, F.col("supplier_id") == F.col("_from"), "left")
        written = store.write_part(table, named.withColumn("supplier_id", F.coalesce("_to", "supplier_id")), token)
        parts[table] = [written] if table == "supplier" else [*state.parts["orders"][:1], written]
    store.publish(parts, state.notes | {"max_id:supplier": str(loaded.agg(F.max("supplier_id")).first()[0] or 0)})


def warehouse_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the delivered tables as new parts and publish them together."""
    inputs = Inputs(spark, folder)
    store = WarehouseStore(spark, f"{run_folder(spark, 'warehouse_write')}/warehouse")
    store.bootstrap(inputs.warehouse())
    tables = store.tables()
    return spark.createDataFrame(list(_table_counts(tables).items()), "table_name string, row_count bigint")


# -- stage-level jobs: plan one stage, check its rows, write its tables, return what was written ----
def next_tables(spark: SparkSession, folder: str, stage: str) -> dict[str, DataFrame]:
    """The tables of ``next_store``."""
    return next_store(spark, folder, stage).tables()


def next_store(spark: SparkSession, folder: str, stage: str) -> WarehouseStore:
    """A new store with the state of the warehouse after ``stage``, written and published.

    Every planned row is written, also those that break a rule; the broken rules go to the quarantine table.
    Loaded orders, lines and invoices never change, so they stay where they are and only the added
    rows are written, as one more part.
    """
    inputs = Inputs(spark, folder)
    plan = FullPlan.of(inputs.extract_raw(), inputs.warehouse())
    store = WarehouseStore(spark, f"{run_folder(spark, f'migrate-{stage}')}/warehouse", STORE_SCHEMAS)
    token = store.new_token()
    parts = {table: [place] for table, place in inputs.locations().items()}
    parts["supplier"] = [store.write_part("supplier", plan.supplier_next(), token)]
    reached = STAGES[: STAGES.index(stage) + 1]
    added = {}
    if "orders" in reached:
        added["orders"] = plan.order_inserts()
    if "lines" in reached:
        inserts = plan.line_inserts()
        added |= {
            "order_line": M.order_line_rows(inserts),
            "invoice": M.invoice_rows(inserts),
            "invoice_line": M.invoice_line_rows(inserts),
        }
    for table, rows in added.items():
        parts[table].append(store.write_part(table, rows, token))
    broken = plan.stage_violations(stage).withColumn("stage", F.lit(stage))
    parts["quarantine"] = [store.write_part("quarantine", broken, token)]
    store.publish(parts | {"held": []})
    return store


def migrate_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return next_tables(spark, folder, "supplier")["supplier"]


def migrate_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = next_tables(spark, folder, "orders")
    names = t["supplier"].select("supplier_id", F.col("name").alias("supplier_name"))
    return t["orders"].join(names, "supplier_id", "left").select(
        "order_id", "order_ref", "order_date", "order_total_amount", "order_description", "status", "supplier_id", "supplier_name"
    )


def migrate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = next_tables(spark, folder, "lines")
    return t["order_line"].join(t["orders"].select("order_id", "order_ref"), "order_id", "left").select(
        "order_line_id", "order_id", "order_ref", "order_line_number", "order_line_description", "order_line_status", "order_line_amount"
    )


def migrate_invoices(spark: SparkSession, folder: str) -> DataFrame:
    t = next_tables(spark, folder, "lines")
    lines = t["order_line"].select("order_line_id", "order_id", "order_line_number").join(
        t["orders"].select("order_id", "order_ref"), "order_id", "left"
    )
    return (
        t["invoice_line"]
        .join(t["invoice"], "invoice_id", "left")
        .join(lines, "order_line_id", "left")
        .select(
            "invoice_line_id",
            "invoice_id",
            "order_ref",
            "order_line_number",
            "invoice_reference",
            "invoice_date",
            "invoice_status",
            "invoice_hold_reason",
            "invoice_amount",
            "invoice_description",
        )
    )


# -- run_all and exports ---------------------------------------------------------------------
def report_error_log(spark: SparkSession) -> str:
    """The error log of reports that are run on their own."""
    return f"{shared_folder(spark)}/procurelake/error_log"


def reported(
    spark: SparkSession, report: Callable[[], DataFrame], when_empty: str | None = None, error_log: str | None = None
) -> DataFrame:
    """A report that logs its own failure, and with ``when_empty`` also that it has no rows.

    The report is computed once and stored with the place of each row, and read back in that order. So whatever
    fails, at any row, fails here and is logged.
    """
    log = error_log or report_error_log(spark)
    try:
        stored = materialize(report().withColumn("_place", F.monotonically_increasing_id()), "report")
    except Exception as exc:
        append_error_log(spark, log, DISPLAY_ERROR, str(exc))
        raise
    if when_empty and stored.isEmpty():
        append_error_log(spark, log, when_empty, None)
    return stored.orderBy("_place").drop("_place")


def _export(tables: dict[str, DataFrame], report: str) -> DataFrame:
    if report == "order_invoice_summary":
        return X.export_order_invoice_summary(tables)
    if report == "second_highest_order":
        return X.export_second_highest_order(tables)
    return X.export_supplier_order_info(tables)


def exported(spark: SparkSession, report: str, lines: DataFrame, root: str | None = None) -> DataFrame:
    """Write an export's lines as text under a fresh folder and return them as written."""
    path = f"{root or run_folder(spark, 'export')}/exports/{report}"
    X.write_lines(lines, path)
    return X.read_lines(spark, path)


def run_all(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate, then export the three reports from the published warehouse."""
    return _run_all(Workspace(spark, folder, "run_all"))[0]


def _run_all(ws: Workspace) -> tuple[DataFrame, str]:
    spark = ws.spark
    try:
        ws.migrate()
    except Exception as exc:  # an unexpected abort is logged and the reports still run
        append_error_log(spark, ws.error_log, MIGRATION_ERROR, str(exc))
    tables = {t: df for t, df in ws.store.tables().items() if t in BUSINESS_TABLES}
    written = []
    for report in REPORTS:
        path = f"{ws.root}/exports/{report}"
        try:
            lines = _export(tables, report)
            X.write_lines(lines, path)
            if report == "second_highest_order" and spark.read.text(path).isEmpty():
                append_error_log(spark, ws.error_log, NO_SECOND_HIGHEST, None)
            written.append((report, path))
        except Exception as exc:  # one failing report must not stop the next
            append_error_log(spark, ws.error_log, DISPLAY_ERROR, str(exc))
    out = None
    for report, path in written:
        part = X.read_lines(spark, path).select(F.lit(report).alias("report"), "line")
        out = part if out is None else out.unionByName(part)
    if out is None:
        out = spark.createDataFrame([], "report string, line string")
    return out, ws.error_log


def error_log_append(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder, "error_log_append")
    _, path = _run_all(ws)
    return read_error_log(spark, path)


__all__ = [
    "Workspace",
    "error_log_append",
    "exported",
    "incremental_batch_migration",
    "migrate_extract",
    "migrate_extract_quarantine",
    "migrate_invoices",
    "migrate_order_lines",
    "migrate_orders",
    "migrate_suppliers",
    "migration_log_append",
    "migration_run_report",
    "remigrate_unchanged",
    "resume_after_stop",
    "run_all",
    "warehouse_write",
]
