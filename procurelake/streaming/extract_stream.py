"""Structured Streaming migration of extract deliveries.

Deliveries land in a staging store partitioned by ``batch_no``; each landed delivery also drops a
one-row notice into a notices folder. The streaming query reads the notices folder one file per
trigger, so every micro-batch is exactly one delivery, and ``foreachBatch`` migrates that delivery
into the warehouse store in quarantine mode. Line records whose order has not arrived are kept in
the store's ``held`` table and join every later delivery with their own ``_seq``.

Exactly once: every landing of rows has an id of its own. The streaming checkpoint records which
notices were processed, and every publication names the landings applied so far. A micro-batch
replayed after a crash skips landings the warehouse already shows, and one interrupted midway left
only unpublished parts, so the replay starts it cleanly. Deliveries may land in any order and in
several pieces. The checkpoint and the store live under the
session's shared checkpoint folder.

The supplier upsert stream keeps, in Spark's state store, the latest record per supplier name
(``max_by`` over ``_seq``, so arrival order does not matter) and merges each micro-batch's updated
names into the supplier table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from procurelake.functions import cleaning as C
from procurelake.operators import migrate as M
from procurelake.operators.constraints import explode_violations
from procurelake.operators.records import typed_headers
from procurelake.plans.inputs import Inputs
from procurelake.plans.migration import Migration, StopRequested, open_store
from procurelake.schemas import BUSINESS_TABLES, STAGING_SCHEMA, SUPPLIER_SCHEMA
from procurelake.session import run_folder
from procurelake.sources.extract import delivery_numbers, read_staging_store, staging_load, staging_scan
from procurelake.sources.warehouse import WarehouseStore

# Manifest notes that name applied landings start with this.
APPLIED = "applied:"
# Staging files read per micro-batch of the supplier stream, unless a call says otherwise.
FILES_PER_TRIGGER = 1000
NOTICE_SCHEMA = "batch_no int, landing string"


class Landings:
    """Deliveries as they land, for a stream that takes them one by one: a staging store, notices and a checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.staging = f"{self.root}/staging"
        self.notices = f"{self.root}/notices"
        self.checkpoint = f"{self.root}/checkpoint"

    def land(self, delivery: DataFrame, batch_no: int) -> None:
        """Add rows of one delivery to staging, then announce them with a one-row notice file."""
        landing = uuid.uuid4().hex
        staging_load(delivery, f"{self.staging}/landing={landing}")
        self._announce(landing, batch_no)

    def land_all(self, extract: DataFrame) -> None:
        """Add the rows of all deliveries to staging in one pass, then announce them one by one, in order."""
        landing = uuid.uuid4().hex
        named = extract.withColumn("landing", F.concat(F.lit(f"{landing}-"), "batch_no"))
        named.write.mode("append").partitionBy("landing", "batch_no").parquet(self.staging)
        for batch_no in delivery_numbers(extract):
            self._announce(f"{landing}-{batch_no}", batch_no)

    def _announce(self, landing: str, batch_no: int) -> None:
        self.spark.createDataFrame([(batch_no, landing)], NOTICE_SCHEMA).coalesce(1).write.mode("append").json(self.notices)

    def take(self, each: Callable[[DataFrame, int], None]) -> None:
        """Call ``each`` with every notice that the checkpoint doesn't know yet, in order of landing, and its number."""
        notices = self.spark.readStream.schema(NOTICE_SCHEMA).option("maxFilesPerTrigger", 1).json(self.notices)
        query = (
            notices.writeStream.foreachBatch(each)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


class DeliveryStream(Landings):
    """A streaming migration of landing deliveries into a warehouse."""

    def __init__(self, spark: SparkSession, root: str, inputs: Inputs):
        super().__init__(spark, root)
        self.store = open_store(spark, f"{self.root}/warehouse", inputs.warehouse(), inputs.locations())

    def applied(self) -> set[str]:
        """The landings that the published warehouse holds."""
        return {note.removeprefix(APPLIED) for note in self.store.latest().notes if note.startswith(APPLIED)}

    def apply_landing(self, landing: str, batch_no: int, on_progress: Callable[[str], None] | None = None) -> None:
        if landing in self.applied():
            return
        rows = read_staging_store(self.spark, f"{self.staging}/landing={landing}")
        held = self.store.tables()["held"]
        scratch = f"{self.root}/scratch/{uuid.uuid4().hex}"
        Migration(self.spark, self.store, scratch, "quarantine", on_progress).run(
            rows, extra_lines=held, hold_unresolved=True, notes={f"{APPLIED}{landing}": str(batch_no)}
        )

    def run(self, on_progress: Callable[[int, str], None] | None = None) -> None:
        """Process every announced landing not yet applied, one micro-batch per landing."""

        def each(batch: DataFrame, epoch: int) -> None:
            for k, landing in batch.distinct().orderBy("batch_no", "landing").collect():
                progress = (lambda step, k=k: on_progress(k, step)) if on_progress else None
                self.apply_landing(landing, k, progress)

        self.take(each)

    def finish(self) -> None:
        """Quarantine the lines still held once no delivery is left (rule no_parent)."""
        snap = self.store.latest()
        applied = str(len(self.applied()))
        if snap.notes.get("finished") == applied:
            return
        held = self.store.tables(snap)["held"]
        checks = M.left_out_checks(held.withColumn("order_id", F.lit(None).cast("bigint")))
        rows = explode_violations(checks, F.col("v.table_name")).select(
            F.lit("lines").alias("stage"), "_seq", "column_name", "rule"
        )
        token = self.store.new_token()
        loc = f"{self.store.root}/parts/quarantine/{token}"
        rows.write.mode("errorifexists").parquet(loc)
        parts = {t: list(v) for t, v in snap.parts.items()}
        parts["quarantine"] = parts.get("quarantine", []) + [loc]
        parts["held"] = []
        self.store.publish(parts, dict(snap.notes) | {"finished": applied})

    def counts(self) -> DataFrame:
        tables = self.store.tables()
        names = list(BUSINESS_TABLES) + ["quarantine"]
        return self.spark.createDataFrame(
            [(t, tables[t].count()) for t in names], "table_name string, row_count bigint"
        )


def _start(spark: SparkSession, folder: str, purpose: str) -> DeliveryStream:
    inputs = Inputs(spark, folder)
    stream = DeliveryStream(spark, run_folder(spark, purpose), inputs)
    stream.land_all(inputs.extract_raw())
    return stream


def stream_extract_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Land every delivery, stream them through the migration, and count the final tables."""
    stream = _start(spark, folder, "stream_extract_migration")
    stream.run()
    stream.finish()
    return stream.counts()


def stream_restart_from_checkpoint(spark: SparkSession, folder: str, stops: tuple[tuple[int, str], ...] | None = None) -> DataFrame:
    """Stop the streaming migration midway (by default inside the second and the last
    delivery), restart it from its checkpoint each time, and count the final tables."""
    stream = _start(spark, folder, "stream_restart_from_checkpoint")
    batches = delivery_numbers(read_staging_store(spark, stream.staging))
    if stops is None:
        stops = ((batches[min(1, len(batches) - 1)], "orders"), (batches[-1], "order_line"))
    pending = list(stops)

    def stop(batch_no: int, step: str) -> None:
        if pending and pending[0] == (batch_no, step):
            pending.pop(0)
            raise StopRequested(f"stopped in delivery {batch_no} after {step}")

    for _ in range(len(stops) + 1):
        try:
            stream.run(on_progress=stop)
            break
        except Exception as exc:  # the query ends with the stop; restart from the checkpoint
            if "stopped in delivery" not in str(exc):
                raise
    stream.finish()
    return stream.counts()


# -- supplier upsert stream ------------------------------------------------------------------
# The supplier table plus the arrival number of the record its values came from.
SUPPLIER_STATE = StructType(SUPPLIER_SCHEMA.fields + [StructField("_win_seq", LongType())])


def _latest_per_name(headers: DataFrame) -> DataFrame:
    """Streaming aggregate: the latest header record per trimmed supplier name."""
    latest = F.max_by(
        F.struct("supp_address", "supp_contact_number", "supp_contact_name", "supp_email"), "_seq"
    )
    return (
        headers.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.max("_seq").alias("_win_seq"), F.min("_seq").alias("_first_seq"), latest.alias("w"))
        .select(
            "name",
            "_win_seq",
            "_first_seq",
            C.clean_address(F.col("w.supp_address")).alias("address"),
            C.phone_piece(F.col("w.supp_contact_number"), 0).alias("contact_number_1"),
            C.phone_piece(F.col("w.supp_contact_number"), 1).alias("contact_number_2"),
            F.col("w.supp_contact_name").alias("contact_person"),
            F.col("w.supp_email").alias("email_address"),
        )
    )


def stream_supplier_upsert(
    spark: SparkSession, folder: str, root: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Keep the supplier table current from the header records of the extract stream.

    ``root`` holds the staged rows, the progress and the supplier table. A call with the same root stages the records
    that are new, of whatever delivery, and goes on where the last call ended.

    A new supplier's id counts from the smallest arrival number, as in a batch run. If records with smaller numbers
    come later, numbering starts anew above all ids given so far.
    """
    inputs = Inputs(spark, folder)
    root = root or run_folder(spark, "stream_supplier_upsert")
    staging = f"{root}/staging"
    store = WarehouseStore(spark, f"{root}/warehouse", {"supplier": SUPPLIER_STATE})
    if store.latest() is None:
        given = inputs.table("supplier").withColumn("_win_seq", F.lit(None).cast("bigint"))
        store.publish({"supplier": [store.write_part("supplier", given, store.new_token())]}, {"epoch": "-1"})
    fresh = inputs.extract_raw()
    try:
        fresh = fresh.join(read_staging_store(spark, staging).select("_seq"), "_seq", "left_anti")
    except AnalysisException:  # nothing has been staged yet
        pass
    # Known before the rows are staged, so that a stop in between repeats both steps.
    lowest = fresh.where(F.col("order_ref") != "").agg(F.min("_seq")).first()[0]
    snap = store.latest()
    if lowest is not None and lowest < int(snap.notes.get("floor", lowest + 1)):
        largest = store.tables(snap)["supplier"].agg(F.max("supplier_id")).first()[0] or 0
        store.publish(snap.parts, snap.notes | {"floor": str(lowest), "base": str(largest)})
    staging_load(fresh, staging)

    def merge(updates: DataFrame, epoch: int) -> None:
        snap = store.latest()
        if epoch <= int(snap.notes["epoch"]):
            return
        merged = M.supplier_merge(
            updates, store.tables(snap)["supplier"], int(snap.notes.get("base", 0)), int(snap.notes.get("floor", 0))
        )
        loc = store.write_part("supplier", merged, store.new_token())
        store.publish({"supplier": [loc]}, snap.notes | {"epoch": str(epoch)})

    rows = spark.readStream.schema(STAGING_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(staging)
    headers = typed_headers(staging_scan(rows).where(C.is_header(F.col("order_ref"))))
    query = (
        _latest_per_name(headers)
        .writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.tables()["supplier"].drop("_win_seq")
