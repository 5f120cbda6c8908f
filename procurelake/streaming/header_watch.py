"""Warnings, during the extract stream, about lines whose order header does not arrive in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from procurelake.functions import cleaning as C
from procurelake.plans.inputs import Inputs
from procurelake.session import materialize, run_folder
from procurelake.sources.extract import delivery_numbers, read_staging_store
from procurelake.sources.warehouse import WarehouseStore
from procurelake.streaming.extract_stream import Landings

LINES = StructType([StructField("_seq", LongType()), StructField("parent_ref", StringType()), StructField("batch_no", IntegerType())])
# Orders that are known, and the delivery that brought them first.
HEADERS = StructType([StructField("order_ref", StringType()), StructField("batch_no", IntegerType())])
BEFORE_ALL = -(2**31)


class HeaderWatch(Landings):
    """Watches landing deliveries for lines without an order.

    Between deliveries the store keeps which orders are known, which lines wait, and the warnings given. Each delivery
    publishes all three in one step together with its number in the stream, so one that is taken again after a stop
    changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, orders: DataFrame, wait: int = 1):
        if wait < 0:
            raise ValueError("wait must not be negative")
        super().__init__(spark, root)
        self.wait = wait
        self.store = WarehouseStore(spark, f"{self.root}/watch", {"headers": HEADERS, "waiting": LINES, "warnings": LINES})
        if self.store.latest() is None:
            known = orders.select("order_ref", F.lit(BEFORE_ALL).alias("batch_no"))
            first = self.store.write_part("headers", known, self.store.new_token())
            self.store.publish({"headers": [first], "waiting": [], "warnings": []}, {"epoch": "-1", "reached": str(BEFORE_ALL)})

    def apply(self, landing: str, batch_no: int, epoch: int) -> None:
        """Take in one delivery and warn about every line whose time is up."""
        state = self.store.latest()
        if epoch <= int(state.notes["epoch"]):
            return
        reached, token = max(batch_no, int(state.notes["reached"])), self.store.new_token()
        rows = read_staging_store(self.spark, f"{self.staging}/landing={landing}")
        ref = F.col("order_ref")
        heads = rows.where(C.is_header(ref) & (ref != "")).groupBy("order_ref").agg(F.min("batch_no").alias("batch_no"))
        headers = [*state.parts["headers"], self.store.write_part("headers", heads, token)]
        lines = rows.where(C.is_line(ref)).select("_seq", C.parent_ref(ref).alias("parent_ref"), "batch_no").distinct()

        open_lines = self.store.tables(state)["waiting"].unionByName(lines)
        known = self.store.read_parts("headers", headers).withColumnRenamed("batch_no", "arrived")
        in_time = (F.col("parent_ref") == F.col("order_ref")) & (F.col("arrived") <= F.col("batch_no") + self.wait)
        missing = materialize(open_lines.join(known, in_time, "left_anti"), "lines-without-order")
        due = F.col("batch_no") + self.wait <= reached
        waiting = self.store.write_part("waiting", missing.where(~due), token)
        warned = self.store.write_part("warnings", missing.where(due), token)
        self.store.publish(
            {"headers": headers, "waiting": [waiting], "warnings": [*state.parts["warnings"], warned]},
            {"epoch": str(epoch), "reached": str(reached)},
        )

    def run(self) -> None:
        """Take in every delivery that has landed since the last run."""

        def each(batch: DataFrame, epoch: int) -> None:
            for batch_no, landing in batch.collect():  # one notice
                self.apply(landing, batch_no, epoch)

        self.take(each)

    def warnings(self) -> DataFrame:
        """(_seq, parent_ref, batch_no) of every line that was warned about."""
        return self.store.tables()["warnings"]


def overdue_headers(spark: SparkSession, folder: str, wait: int = 1) -> DataFrame:
    """Lines whose order had not arrived ``wait`` deliveries after them, with the extract as a stream of deliveries."""
    inputs = Inputs(spark, folder)
    watch = HeaderWatch(spark, run_folder(spark, "overdue_headers"), inputs.table("orders"), wait)
    extract = inputs.extract_raw()
    for batch_no in delivery_numbers(extract):
        watch.land(extract.where(F.col("batch_no") == batch_no), batch_no)
    watch.run()
    return watch.warnings()
