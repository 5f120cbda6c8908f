"""Deliveries that arrive as comma-separated text files, loaded into the staging store.

Every file begins with a line of column names, in any order. Its values go to the columns of those names.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from procurelake.schemas import STAGING_SCHEMA
from procurelake.session import materialize
from procurelake.sources.extract import staging_load
from procurelake.sources.quoted_records import read_records, same_blocks

REQUIRED = ("_seq", "batch_no", "extracted_at")
# Quotes are doubled within quoted text, backslashes mean themselves, and only an unquoted empty field is NULL. The
# reader marks such fields by a control character that no text consists of. Records come one at a time, so the same
# character stands for the end of a line, and all line breaks belong to values.
FORMAT = {
    "multiLine": "true", "escape": '"', "nullValue": "\x00", "emptyValue": "", "lineSep": "\x00", "mode": "PERMISSIVE",
    "maxCharsPerColumn": "-1", "columnNameOfCorruptRecord": "unreadable",
}


def _file_schema(names: list[str]) -> tuple[StructType, dict[str, str]]:
    """The schema of files with these column names, and the field that holds each staging column."""
    types = {field.name: field.dataType for field in STAGING_SCHEMA}
    fields, held = [], {}
    for number, name in enumerate(names):
        name = name.strip()
        if name in types and name not in held:
            held[name] = f"field_{number}"
        fields.append(StructField(f"field_{number}", types[name] if held.get(name) == f"field_{number}" else StringType()))
    return StructType([*fields, StructField("unreadable", StringType())]), held


def _first_line(spark: SparkSession, path: str) -> tuple[tuple[str, ...], str] | None:
    """The column names of a file and what ends its lines; None for an empty file."""
    start = F.regexp_extract("value", r"(?s)^([^\r]*)(\r.?)?", 0)
    first = spark.read.text(path, lineSep="\n").select(start.alias("value")).head()  # reads no further than the first line
    if not first:
        return None
    names, mark, following = first.value.removeprefix("\ufeff").partition("\r")
    return tuple(next(csv.reader([names]))), "\n" if not mark else "\r" if following else "\r\n"


def read_delivery_files(spark: SparkSession, files: Iterable[str]) -> DataFrame:
    """(file, unreadable, staging columns) for every line of the delivery ``files``.

    ``unreadable`` is the text of a line that has too few or too many fields, or no readable record number,
    delivery number or extraction time; it is NULL for good lines. Columns that staging lacks are left out,
    missing ones are NULL, and of two columns with one name the first counts. Empty lines are skipped. A line
    break within quotes belongs to the value. Many tasks read a large file; what they find is kept as Parquet.
    """
    alike = defaultdict(list)
    for path in files:
        if first := _first_line(spark, path):
            alike[first].append(path)
    texts = StructType([StructField("file", StringType()), StructField("unreadable", StringType())])
    found = spark.createDataFrame([], StructType([*texts, *STAGING_SCHEMA]))
    with same_blocks(spark):
        for (names, line_end), paths in alike.items():
            schema, held = _file_schema(list(names))
            records = read_records(spark, paths, line_end)
            rows = records.select(
                F.substring_index("path", "/", -1).alias("file"), F.from_csv("text", schema.toDDL(), FORMAT).alias("fields")
            ).select("file", "fields.*")
            if line_end != "\n":  # such breaks within values become plain ones too
                texts_held = [field.name for field in schema[:-1] if field.dataType == StringType()]
                rows = rows.withColumns({name: F.replace(name, F.lit(line_end), F.lit("\n")) for name in texts_held})
            columns = {
                field.name: F.col(held[field.name]) if field.name in held else F.lit(None).cast(field.dataType)
                for field in STAGING_SCHEMA
            }
            fields = [F.col(name) for name in schema.names[:-1]]
            lacking = F.greatest(*(columns[name].isNull() for name in REQUIRED))
            line = F.when(lacking, F.to_csv(F.struct(*fields), {"escape": '"'}))
            found = found.unionByName(rows.select(
                "file", F.coalesce("unreadable", line).alias("unreadable"),
                *(column.alias(name) for name, column in columns.items()),
            ))
        return materialize(found, "delivery-lines")


def import_delivery_files(spark: SparkSession, files: Iterable[str], store_path: str, quarantine_path: str) -> None:
    """Append the good lines of ``files`` to the staging store, and the others to the quarantine (file, line)."""
    lines = read_delivery_files(spark, files)
    staging_load(lines.where("unreadable is null"), store_path)
    unreadable = lines.where("unreadable is not null").select("file", F.col("unreadable").alias("line"))
    unreadable.write.mode("append").parquet(quarantine_path)
