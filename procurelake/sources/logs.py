"""Append-only migration and error logs.

Each append writes one small Parquet file under the log folder; the new id is one above the
largest id already logged. A failed log write is reported as a warning and never stops the run.
"""

from __future__ import annotations

import warnings

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from procurelake.schemas import ERROR_LOG_SCHEMA, MIGRATION_LOG_SCHEMA


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _append(
    spark: SparkSession, path: str, schema: StructType, message: str | None, exception: str | None, log_id: int | None
) -> int | None:
    id_col, ts_col, msg_col, exc_col = (f.name for f in schema.fields)
    try:
        if log_id is None:
            last = read_log(spark, path, schema).agg(F.max(id_col)).first()[0]
            log_id = (last or 0) + 1
        new_id = log_id
        row = spark.createDataFrame([(new_id, message, exception)], f"{id_col} bigint, {msg_col} string, {exc_col} string")
        row.select(id_col, F.current_timestamp().alias(ts_col), msg_col, exc_col).coalesce(1).write.mode(
            "append"
        ).parquet(path)
        return new_id
    except Exception as exc:  # a log write must never stop the run it reports on
        warnings.warn(f"could not append to log {path}: {exc}", RuntimeWarning, stacklevel=2)
        return None


def append_migration_log(
    spark: SparkSession, path: str, message: str, exception: str | None = None, log_id: int | None = None
) -> int | None:
    """Record one migration outcome; returns the new m_log_id, or None if the write failed.

    A migration passes the warehouse version it published as ``log_id``: versions only grow, so
    the id is unique in the log without reading it.
    """
    return _append(spark, path, MIGRATION_LOG_SCHEMA, message, exception, log_id)


def append_error_log(spark: SparkSession, path: str, message: str, exception: str | None = None) -> int | None:
    """Record one run or report failure; returns the new e_log_id, or None if the write failed."""
    return _append(spark, path, ERROR_LOG_SCHEMA, message, exception, None)


def read_migration_log(spark: SparkSession, path: str) -> DataFrame:
    return read_log(spark, path, MIGRATION_LOG_SCHEMA)


def read_error_log(spark: SparkSession, path: str) -> DataFrame:
    return read_log(spark, path, ERROR_LOG_SCHEMA)
