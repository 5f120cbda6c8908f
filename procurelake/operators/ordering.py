"""Distributed global positions (1..N) in a sort order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Here the rows are
range-partitioned on the sort key (ties broken by the remaining key columns, so even one hot value
is spread over several partitions), each row records its partition and its place in it, and that
is written once so the numbering is fixed. The per-partition counts — one row per partition — then
give each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row's place in its low 33 bits


def global_positions(df: DataFrame, order: list[Column], scratch: str, name: str = "position") -> DataFrame:
    """``df`` with a ``name`` column numbering its rows 1..N in ``order``.

    ``order`` must make the order total (end with a unique key) for the positions to be
    repeatable; rows equal in every key may otherwise take their positions in any order.
    """
    spark: SparkSession = df.sparkSession
    placed = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_place", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
    )
    placed.write.mode("errorifexists").parquet(scratch)
    fixed = spark.read.parquet(scratch)
    counts = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a running sum over a few thousand rows at most.
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    return (
        fixed.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_place") + 1).cast("bigint"))
        .drop("_part", "_place", "_offset")
    )
