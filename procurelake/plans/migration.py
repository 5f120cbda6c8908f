"""Migration runs: suppliers, then orders, then lines with invoices, validated before writing.

A run reads the latest published warehouse state, plans each stage as set-based DataFrame
operations, writes the stage's candidates (with their rule checks) once to the run's scratch
folder, and only then decides: in ``strict`` mode any violation fails the stage, which writes
nothing and skips the later stages; in ``quarantine`` mode invalid candidates are set aside and the
rest load. Loaded stages write new parts, and one manifest publication at the end makes all of
them visible together. The scratch copies cut the lineage, so each stage reads the previous
stage's output from storage, not by recomputing the plan that made it.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.operators import migrate as M
from procurelake.operators.constraints import VIOLATIONS, explode_violations, is_valid
from procurelake.operators.records import header_copies, line_copies, typed_headers, typed_lines
from procurelake.schemas import BUSINESS_TABLES, HELD_LINE_SCHEMA, QUARANTINE_SCHEMA
from procurelake.sources.logs import append_migration_log, read_migration_log
from procurelake.sources.warehouse import Snapshot, WarehouseStore, observe

STAGES = ("supplier", "orders", "lines")
STAGE_TABLES = {
    "supplier": ("supplier",),
    "orders": ("orders",),
    "lines": ("order_line", "invoice", "invoice_line"),
}
FAILURE_PREFIX = {
    "supplier": "Migration Failed, Error occurred at Supplier ",
    "orders": "Migration Failed, Error occurred at Order with reference ",
    "lines": "Migration Failed, Error occurred at Invoice associated to Order with reference ",
}
SUCCESS_MESSAGE = "Migration Succeeded"

STORE_SCHEMAS = {name: spec[0] for name, spec in BUSINESS_TABLES.items()} | {
    "quarantine": QUARANTINE_SCHEMA,
    "held": HELD_LINE_SCHEMA,
}
SIDE_TABLES = ("quarantine", "held")
# What a run did with the records that a stage read. Each record counts once.
COUNTS = ("added", "updated", "quarantined", "left_out")
# Manifest notes of the run that published a version start with this.
RUN = "run:"


def _sizes() -> dict:
    """Sizes observed while candidates are written: all rows, and rows breaking a rule."""
    return {"rows": F.count(F.lit(1)), "invalid": F.count(F.when(F.size(VIOLATIONS) > 0, 1))}


def _records(df: DataFrame) -> tuple[int, int | None]:
    """How many records ``df`` has, copies not counted, and their smallest ``_seq``."""
    return tuple(df.agg(F.countDistinct("_seq"), F.min("_seq")).first())


def _count_and_max(pk: str) -> dict:
    return {"n": F.count(F.lit(1)), "top": F.max(pk)}


class StopRequested(RuntimeError):
    """Raised by a progress callback to stop a run midway."""


@dataclass
class EarlierRecords:
    """What earlier runs read and the next run has to judge again, as typed records.

    ``lines`` lacks those that no later run can load: loaded lines, and records that another one with the same values
    precedes. ``headers`` and the counts are of all records read so far, ``lowest`` is their smallest ``_seq``. Frames
    may hold copies of a record; counts are without them.
    """

    headers: DataFrame
    lines: DataFrame
    header_count: int
    line_count: int
    lowest: int | None


@dataclass
class MigrationResult:
    """What one run did: per-table counts and outcomes, the log entry, and the published version."""

    outcomes: dict[str, str]
    rows_before: dict[str, int]
    rows_after: dict[str, int]
    message: str
    exception: str | None
    version: int
    failed_stage: str | None = None
    scratch: str = ""
    read: EarlierRecords | None = None


def open_store(
    spark: SparkSession, root: str, given: dict[str, DataFrame] | None = None, locations: dict[str, str] | None = None
) -> WarehouseStore:
    """A warehouse store at ``root``, publishing ``given`` tables first if nothing is there yet.

    With ``locations``, where the given tables lie as Parquet, those tables become the first parts and
    nothing is copied. Otherwise each table is written as a new part.
    """
    store = WarehouseStore(spark, root, STORE_SCHEMAS)
    if store.latest() is None:
        if given is None:
            raise ValueError(f"no warehouse under {root} and no tables to start from")
        tables = dict(given)
        token = store.new_token()
        parts = {}
        for name in STORE_SCHEMAS:
            if name in SIDE_TABLES:
                parts[name] = []
                continue
            df = tables[name]
            if locations:
                parts[name] = [locations[name]]
            else:
                parts[name] = [store.write_part(name, df, token)]
        store.publish(parts, counters(tables))
    return store


def counters(tables: dict[str, DataFrame]) -> dict[str, str]:
    """Row counts and largest ids of business tables: the notes that a version needs for a migration to follow."""
    notes = {}
    for name in BUSINESS_TABLES.keys() & tables.keys():
        pk = BUSINESS_TABLES[name][1]
        row = tables[name].agg(F.count(F.lit(1)), F.max(pk)).first()
        notes[f"rows:{name}"] = str(row[0])
        notes[f"max_id:{name}"] = str(row[1] or 0)
    return notes


def publish_changed(store: WarehouseStore, changed: dict[str, DataFrame]) -> int:
    """Publish a version with the ``changed`` tables written anew and all others where they lie.

    Row counts and largest ids follow. A largest id never falls, so the id of a row that is gone isn't given again.
    """
    old, token = store.latest(), store.new_token()
    parts = old.parts | {table: [store.write_part(table, rows, token)] for table, rows in changed.items()}
    recount = [table for table in BUSINESS_TABLES if table in changed or f"rows:{table}" not in old.notes]
    notes = counters({table: store.read_parts(table, parts[table]) for table in recount})
    for key in notes:
        if key.startswith("max_id:"):
            notes[key] = str(max(int(notes[key]), int(old.notes.get(key, 0))))
    return store.publish(parts, old.notes | notes)


class Migration:
    """One migration of a staging extract into a warehouse store."""

    def __init__(
        self,
        spark: SparkSession,
        store: WarehouseStore,
        scratch: str,
        mode: str = "strict",
        on_progress: Callable[[str], None] | None = None,
        log_path: str | None = None,
    ):
        if mode not in ("strict", "quarantine"):
            raise ValueError("mode must be 'strict' or 'quarantine'")
        self.spark = spark
        self.store = store
        self.scratch = scratch.rstrip("/")
        self.mode = mode
        self.on_progress = on_progress or (lambda step: None)
        self.log_path = log_path or f"{store.root}/migration_log"

    # -- helpers -----------------------------------------------------------------------------
    def _materialize(self, df: DataFrame, name: str, metrics: dict | None = None):
        """Write ``df`` to the run's scratch folder and read it back, cutting the lineage.

        With ``metrics`` (name to aggregate Column), also returns those aggregates, computed
        during the same write.
        """
        path = f"{self.scratch}/{name}"
        observed, result = observe(df, metrics)
        observed.write.mode("errorifexists").parquet(path)
        back = self.spark.read.parquet(path)
        return (back, result()) if metrics else back

    def _first_violation(self, violations: DataFrame) -> dict | None:
        """The violation of the earliest record, with the record's key, or None (one small job)."""
        row = violations.orderBy("_seq", "table_name", "column_name", "rule").first()
        return row.asDict() if row is not None else None

    def _log_unlogged(self, snap: Snapshot) -> None:
        """Log the last run if it published its version but was stopped before it wrote its log row."""
        outcome = snap.notes.get(f"{RUN}outcome")
        if outcome is None:
            return
        version, message, exception = json.loads(outcome)
        if read_migration_log(self.spark, self.log_path).where(F.col("m_log_id") == version).isEmpty():
            append_migration_log(self.spark, self.log_path, message, exception, log_id=version)

    # -- the run -----------------------------------------------------------------------------
    def run(
        self,
        staging: DataFrame | tuple[DataFrame, DataFrame],
        until: str = "lines",
        extra_lines: DataFrame | None = None,
        hold_unresolved: bool = False,
        notes: dict[str, str] | None = None,
        floor: int | None = None,
        earlier: EarlierRecords | None = None,
    ) -> MigrationResult:
        """Migrate ``staging``; ``until`` names the last stage to run (later ones are skipped).

        ``staging`` is an extract, or its typed header and line records if they are stored already.

        ``extra_lines`` are typed line records carried over from earlier runs (held lines). With
        ``hold_unresolved``, line records whose order cannot be resolved are kept in the ``held``
        table for a later run instead of being reported. ``notes`` are published with the run. New ids
        count from ``floor``, by default the smallest ``_seq`` of the run; give the floor of an earlier run
        to get its ids again from fewer records.

        With ``earlier``, from the result of the run before, this run gives what it would give with the staging of all
        those runs, but reads only ``staging``, which must not repeat their records.
        """
        last = STAGES.index(until)
        strict = self.mode == "strict"
        snap: Snapshot = self.store.latest()
        self._log_unlogged(snap)
        tables = self.store.tables(snap)
        before = {t: int(snap.notes[f"rows:{t}"]) for t in BUSINESS_TABLES}
        bases = {t: int(snap.notes[f"max_id:{t}"]) for t in BUSINESS_TABLES}
        parts = {t: list(snap.parts.get(t, [])) for t in STORE_SCHEMAS}
        after = dict(before)
        outcomes = {t: "skipped" for t in BUSINESS_TABLES}
        token = self.store.new_token()

        stored = isinstance(staging, tuple)
        headers, lines = staging if stored else (typed_headers(header_copies(staging)), typed_lines(line_copies(staging)))
        if extra_lines is not None:
            lines = lines.unionByName(extra_lines.select(*lines.columns))
        # Independent of each other, so their jobs share the executors. Lines are stored with their orders, later.
        headers, (header_count, *lows), (line_count, low) = _together(
            lambda: headers if stored else self._materialize(headers, "headers"), lambda: _records(headers), lambda: _records(lines)
        )
        lows.append(low)
        if earlier is not None:
            headers, lines = headers.unionByName(earlier.headers), lines.unionByName(earlier.lines)
            header_count, line_count = header_count + earlier.header_count, line_count + earlier.line_count
            lows.append(earlier.lowest)
        lowest = min([v for v in lows if v is not None], default=None)
        if floor is None:
            floor = lowest or 0
        read = EarlierRecords(headers, lines, header_count, line_count, lowest)
        self.on_progress("records")
        records = {"supplier": header_count, "orders": header_count, "lines": line_count}
        done = {stage: dict.fromkeys(COUNTS, 0) for stage in STAGES}

        quarantine: list[DataFrame] = []
        failed: str | None = None
        message, exception = SUCCESS_MESSAGE, None

        def stage_violations(stage: str, violations: DataFrame, invalid: int | None = None) -> dict | None:
            """Strict: the first violation, if any. Quarantine: keep the violations for the end."""
            if invalid == 0:
                return None
            if strict:
                return self._first_violation(violations)
            quarantine.append(violations.select(F.lit(stage).alias("stage"), "_seq", "column_name", "rule"))
            return None

        # Suppliers ------------------------------------------------------------------------
        groups, sizes = self._materialize(M.supplier_group_checks(M.supplier_groups(headers)), "supplier_groups", _sizes())
        first = stage_violations("supplier", explode_violations(groups, "supplier", key="name"), sizes["invalid"])
        if first is not None:
            failed, message = "supplier", FAILURE_PREFIX["supplier"] + (first["key"] or "")
            exception = _describe(first)
        else:
            loadable = groups if strict else groups.where(is_valid())
            nxt = M.supplier_upsert(loadable, tables["supplier"], bases["supplier"], floor)
            changes = {c: F.count(F.when(F.col("change") == c, 1)) for c in ("insert", "update")}
            loc, m = self.store.write_part_observed("supplier", nxt, token, _count_and_max("supplier_id") | changes)
            done["supplier"] |= {"added": m["insert"], "updated": m["update"], "quarantined": sizes["invalid"]}
            self.on_progress("supplier")
            supplier_next = self.store.read_parts("supplier", [loc])
            parts["supplier"] = [loc]
            after["supplier"] = m["n"]
            bases["supplier"] = max(bases["supplier"], m["top"] or 0)
            outcomes["supplier"] = "loaded"

        # Orders ---------------------------------------------------------------------------
        if failed is None and last >= 1:
            last_order = bases["orders"]
            # Loaded orders that the delivery names: the only ones that its orders and lines can meet.
            met = tables["orders"].select("order_id", "order_ref")
            met = self._materialize(M.named_orders(met, lines, headers), "orders_met")
            new = M.new_orders(M.order_firsts(headers), met)
            inserts, sizes = self._materialize(
                M.order_checks(M.order_inserts(new, supplier_next, bases["orders"], floor)),
                "order_inserts",
                _sizes(),
            )
            first = stage_violations(
                "orders", explode_violations(inserts, "orders", key="order_ref"), sizes["invalid"]
            )
            if first is not None:
                failed, message = "orders", FAILURE_PREFIX["orders"] + (first["key"] or "")
                exception = _describe(first)
            else:
                loadable = inserts if strict else inserts.where(is_valid())
                done["orders"] |= {"added": sizes["rows"] - sizes["invalid"], "quarantined": sizes["invalid"]}
                orders_next = met
                if sizes["rows"] > sizes["invalid"]:
                    loc, m = self.store.write_part_observed("orders", loadable, token, _count_and_max("order_id"))
                    parts["orders"].append(loc)
                    after["orders"] = before["orders"] + m["n"]
                    bases["orders"] = max(bases["orders"], m["top"] or 0)
                    orders_next = met.unionByName(self.store.read_parts("orders", [loc]).select("order_id", "order_ref"))
                self.on_progress("orders")
                outcomes["orders"] = "loaded"

        # Lines and invoices ---------------------------------------------------------------
        if failed is None and last >= 2:
            resolved = self._materialize(M.resolve_lines(lines, orders_next, named=True), "lines_resolved")
            left_out = M.left_out_lines(resolved)
            if hold_unresolved:
                unresolved = left_out.where(F.col("order_id").isNull()).select(*HELD_LINE_SCHEMA.fieldNames())
                parts["held"] = [self.store.write_part("held", unresolved, token)]
                left_out = left_out.where(F.col("order_id").isNotNull())
            added = M.new_lines(resolved, tables["order_line"], tables["invoice_line"], tables["invoice"], last_order)
            valid = lambda column: F.when(is_valid(), column)
            loaded = {"lines": F.count(valid(F.lit(1))), "invoices": F.count(valid(F.col("invoice_id")))}
            tops = {t: F.max(valid(F.col(f"{t}_id"))) for t in STAGE_TABLES["lines"]}
            (left_out, placed), (inserts, m) = _together(
                lambda: self._materialize(M.left_out_checks(left_out), "lines_left_out", {"no_place": F.count(F.lit(1))}),
                lambda: self._materialize(M.line_inserts(added, bases, floor), "line_inserts", _sizes() | loaded | tops),
            )
            violations = explode_violations(inserts, F.col("v.table_name"), key="parent_ref").unionByName(
                explode_violations(left_out, F.col("v.table_name"), key="parent_ref")
            )
            first = stage_violations("lines", violations)
            if first is not None:
                failed, message = "lines", FAILURE_PREFIX["lines"] + (first["key"] or "")
                exception = _describe(first)
            else:
                loadable = inserts if strict else inserts.where(is_valid())
                read.lines = left_out.select(*lines.columns).unionByName(
                    inserts.where(~is_valid()).select(*lines.columns)
                )
                done["lines"] |= {"added": m["lines"], "quarantined": placed["no_place"] + m["invalid"]}
                added_rows = {"order_line": m["lines"], "invoice": m["invoices"], "invoice_line": m["invoices"]}
                pending = [
                    (table, rows)
                    for table, rows in (
                        ("order_line", M.order_line_rows(loadable)),
                        ("invoice", M.invoice_rows(loadable)),
                        ("invoice_line", M.invoice_line_rows(loadable)),
                    )
                    if added_rows[table]
                ]
                written = _together(*[lambda t=t, r=r: self.store.write_part(t, r, token) for t, r in pending])
                for (table, _), loc in zip(pending, written):
                    parts[table].append(loc)
                for table in ("order_line", "invoice", "invoice_line"):
                    self.on_progress(table)
                    after[table] = before[table] + added_rows[table]
                    bases[table] = max(bases[table], m[table] or 0)
                    outcomes[table] = "loaded"

        if failed is not None:
            for stage in STAGES[STAGES.index(failed):]:
                for t in STAGE_TABLES[stage]:
                    outcomes[t] = "failed" if stage == failed else "skipped"
                    after[t] = before[t]

        if quarantine:
            q = quarantine[0]
            for extra in quarantine[1:]:
                q = q.unionByName(extra)
            loc = f"{self.store.root}/parts/quarantine/{token}"
            q.write.mode("errorifexists").parquet(loc)
            parts["quarantine"].append(loc)

        notes = {key: note for key, note in snap.notes.items() if not key.startswith(RUN)} | dict(notes or {})
        notes[f"{RUN}id"] = token
        notes[f"{RUN}outcome"] = json.dumps([snap.version + 1, message, exception])
        for stage, count in done.items():
            count["left_out"] = records[stage] - sum(count.values())
            notes |= {f"{RUN}{stage}:{name}": str(n) for name, n in count.items()}
        for t in BUSINESS_TABLES:
            notes[f"rows:{t}"] = str(after[t])
            notes[f"max_id:{t}"] = str(bases[t])
        self.on_progress("publish")
        version = self.store.publish(parts, notes)
        self.on_progress("log")
        append_migration_log(self.spark, self.log_path, message, exception, log_id=version)
        return MigrationResult(outcomes, before, after, message, exception, version, failed, self.scratch, read)


def _together(*actions: Callable[[], object]) -> list:
    """Run independent Spark actions from separate threads and return their results in order."""
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        return [f.result() for f in [pool.submit(a) for a in actions]]


def _describe(v: dict) -> str:
    return f"{v['rule']} violated by {v['table_name']}.{v['column_name']} (record _seq {v['_seq']})"


def outcome_frame(spark: SparkSession, result: MigrationResult) -> DataFrame:
    """One row per business table: rows before and after the run, and its outcome."""
    rows = [(t, result.rows_before[t], result.rows_after[t], result.outcomes[t]) for t in BUSINESS_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, outcome string")


def run_counts(store: WarehouseStore, label: str) -> DataFrame:
    """(label, stage, added, updated, quarantined, left_out) of every run that was given a note ``label``.

    The counts come from the store's manifests, where each run left them. A version that another job published on top
    of a run repeats that run's notes; a run counts once.
    """
    note = lambda key: F.max(F.when(F.col("key") == key, F.col("note")))
    stages = F.array(*[
        F.struct(F.lit(stage).alias("stage"), *[note(f"{RUN}{stage}:{name}").cast("bigint").alias(name) for name in COUNTS])
        for stage in STAGES
    ])
    by_version = store.notes().groupBy("version").agg(note(f"{RUN}id").alias("run"), note(RUN + label).alias(label), stages.alias("stages"))
    return by_version.where(F.col(label).isNotNull()).dropDuplicates(["run"]).select(label, F.inline("stages"))
