"""Loading the extract and a delivered warehouse from one folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from procurelake.schemas import BUSINESS_TABLES, SOURCE_TABLE_NAMES
from procurelake.sources.extract import read_extract, staging_scan
from procurelake.sources.warehouse import conform


@dataclass
class Inputs:
    """The tables of one folder: ``po_extract`` and the five ``po_*`` warehouse tables."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def extract_raw(self) -> DataFrame:
        """The extract exactly as stored."""
        return read_extract(self.spark, self.path("po_extract"))

    def staging(self) -> DataFrame:
        """The extract as the loader sees it: empty text is NULL."""
        return staging_scan(self.extract_raw())

    def table(self, name: str) -> DataFrame:
        """A warehouse table under its target name (supplier, orders, ...), declared types."""
        schema = BUSINESS_TABLES[name][0]
        return conform(self.spark.read.parquet(self.path(SOURCE_TABLE_NAMES[name])), schema)

    def locations(self) -> dict[str, str]:
        """Where each warehouse table lies."""
        return {name: self.path(SOURCE_TABLE_NAMES[name]) for name in BUSINESS_TABLES}

    def warehouse(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in BUSINESS_TABLES}
