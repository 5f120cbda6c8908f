"""Fixed-width text exports of the three reports.

Each export is one ``line`` column built with native padding expressions, so it is written by the
executors in parallel (``DataFrame.write.text``) instead of being printed by one process. Lines keep
the report's order through the final projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.functions.formatting import align_left, align_right, count_text
from procurelake.plans import reports as R

# Field widths of each export, in field order: (column, width, alignment, NULL text).
SUMMARY_LAYOUT = (
    ("order_number", 12, "R", ""),
    ("order_period", 15, "L", ""),
    ("supplier_name", 30, "L", ""),
    ("order_total_amount", 20, "R", ""),
    ("order_status", 15, "L", ""),
    ("invoice_reference", 20, "L", "-"),
    ("invoice_total_amount", 20, "R", "-"),
    ("invoice_status", 20, "L", "-"),
    ("action", 20, "L", ""),
)
SECOND_HIGHEST_LAYOUT = (
    ("order_number", 12, "R", ""),
    ("order_date", 9, "L", ""),
    ("supplier_name", 30, "L", ""),
    ("order_total_amount", 20, "R", ""),
    ("order_status", 15, "L", ""),
    ("invoice_references", None, None, ""),
)
SUPPLIER_INFO_LAYOUT = (
    ("supplier_name", 30, "L", ""),
    ("supplier_contact_name", 25, "L", ""),
    ("supplier_contact_no_1", 15, "R", ""),
    ("supplier_contact_no_2", 15, "R", "-"),
    ("total_orders", 5, "#", ""),
    ("order_total_amount", 20, "R", ""),
)
PIPE = " | "
BROKEN_BAR = " ¦ "


def fixed_width(report: DataFrame, layout, separator: str) -> DataFrame:
    """One ``line`` per report row: fields aligned and cut to their widths, joined by ``separator``."""
    fields = []
    for name, width, align, missing in layout:
        value = F.col(name)
        if align == "#":
            fields.append(F.coalesce(count_text(value, width), F.lit(" " * width)))
        elif align is None:
            fields.append(F.coalesce(value.cast("string"), F.lit(missing)))
        else:
            text = F.coalesce(value.cast("string"), F.lit(missing))
            fields.append(align_right(text, width) if align == "R" else align_left(text, width))
    return report.select(F.concat_ws(separator, *fields).alias("line"))


def export_order_invoice_summary(tables: dict[str, DataFrame]) -> DataFrame:
    return fixed_width(R.order_invoice_summary(tables), SUMMARY_LAYOUT, PIPE)


def export_second_highest_order(tables: dict[str, DataFrame], n: int = 2) -> DataFrame:
    return fixed_width(R.second_highest_order(tables, n), SECOND_HIGHEST_LAYOUT, BROKEN_BAR)


def export_supplier_order_info(tables: dict[str, DataFrame], start=R.DEFAULT_PERIOD[0], end=R.DEFAULT_PERIOD[1]) -> DataFrame:
    return fixed_width(R.supplier_order_info(tables, start, end), SUPPLIER_INFO_LAYOUT, PIPE)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write an export as text files, one line per row, in the frame's order."""
    lines.write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a written export, in the order of its files and of the lines in them."""
    place = [F.col("_metadata.file_name"), F.col("_metadata.file_block_start"), F.monotonically_increasing_id()]
    lines = spark.read.text(path).select(F.col("value").alias("line"), F.struct(*place).alias("place"))
    return lines.orderBy("place").select("line")
