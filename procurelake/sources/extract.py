"""The staging extract: reading it under its fixed schema, and appending deliveries to a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.functions.cleaning import empty_to_null
from procurelake.schemas import EXTRACT_TEXT_COLUMNS, STAGING_SCHEMA

STAGING_COLUMNS = tuple(f.name for f in STAGING_SCHEMA.fields)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Scan an extract stored as Parquet under the fixed staging schema, texts as stored."""
    return spark.read.schema(STAGING_SCHEMA).parquet(path).select(*STAGING_COLUMNS)


def staging_scan(raw: DataFrame) -> DataFrame:
    """Staging as the loader sees it: every empty text becomes NULL, all else unchanged."""
    return raw.select(
        "_seq",
        "batch_no",
        "extracted_at",
        *[empty_to_null(F.col(c)).alias(c) for c in EXTRACT_TEXT_COLUMNS],
    )


def staging_load(delivery: DataFrame, store_path: str) -> None:
    """Append one delivery's raw rows to the staging store, unvalidated and unchanged.

    The store is partitioned by ``batch_no`` so that later reads of "staging up to delivery k"
    prune whole folders.
    """
    delivery.select(*STAGING_COLUMNS).write.mode("append").partitionBy("batch_no").parquet(
        store_path
    )


def read_staging_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the staging store back in staging column order."""
    return spark.read.schema(STAGING_SCHEMA).parquet(store_path).select(*STAGING_COLUMNS)


def delivery_numbers(extract: DataFrame) -> list[int]:
    """The batch numbers present in an extract, ascending (one small aggregate)."""
    rows = extract.select("batch_no").distinct().orderBy("batch_no").collect()
    return [r[0] for r in rows]
