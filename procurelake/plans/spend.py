"""What is spent and billed: amounts that are hard to read, repeated bills, subtotals and the spread of order totals."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.functions import cleaning as C
from procurelake.operators import records as REC
from procurelake.plans import reports as R
from procurelake.plans.inputs import Inputs
from procurelake.schemas import MONEY
from procurelake.session import materialize, run_folder

MONEY_SUM = "decimal(28,2)"
# With more amounts in doubt than this, an order has too many combinations to try.
MOST_IN_DOUBT = 20


# -- amounts in doubt ----------------------------------------------------------------------
def _readings(text: Column) -> Column:
    return F.array(C.clean_amount(text), C.clean_amount(C.repair_amount_digits(text)))


def amounts_by_total(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """(_seq, order_ref, readings, amount) of every total and line amount that can be read in several ways.

    ``amount`` is the reading with which, in every way to make the order's lines add up to its total, the amount is
    read. It is NULL if there is no such way, if they disagree, or if over 20 amounts of the order are in doubt.
    """
    total = F.min_by(F.struct("_seq", "order_total_amount"), "_seq").alias("r")
    totals = headers.groupBy("order_ref").agg(total).select(
        "order_ref", F.col("r._seq").alias("_seq"), F.lit(-1).alias("sign"),
        F.array_sort(F.array_distinct(F.array_compact(_readings(F.col("r.order_total_amount"))))).alias("readings"),
    )
    ref, text = F.col("order_ref"), F.col("order_line_amount")
    # Records that are equal once repaired are one line, which has the readings of all their texts.
    parts = lines.select(
        C.parent_ref(ref).alias("order_ref"), C.line_number(ref).alias("line_number"), "order_description",
        C.clean_amount(C.repair_amount_digits(text)).alias("repaired"), "_seq", C.clean_amount(text).alias("plain"),
    ).where("order_ref is not null")
    items = parts.groupBy("order_ref", "line_number", "order_description", "repaired").agg(
        F.min("_seq").alias("_seq"), F.collect_set("plain").alias("plain")
    ).select(
        "order_ref", "_seq", F.lit(1).alias("sign"),
        F.array_sort(F.array_distinct(F.concat("plain", F.array_compact(F.array("repaired"))))).alias("readings"),
    )
    signed = F.transform("readings", lambda r: (r * F.col("sign")).cast(MONEY_SUM))
    rows = totals.unionByName(items).withColumn("signed", signed)
    # Amounts with one reading only count as a sum, so an order of many lines stays small.
    doubt = F.size("readings") > 1
    orders = rows.groupBy("order_ref").agg(
        F.sum(F.when(F.size("readings") == 1, F.get("signed", F.lit(0)))).cast(MONEY_SUM).alias("certain"),
        F.collect_list(F.when(doubt, F.struct("_seq", "sign", "readings", "signed"))).alias("open"),
        F.min(F.size("readings")).alias("fewest"), F.min("sign").alias("has_total"), F.max("sign").alias("has_lines"),
    ).where(F.size("open") > 0).where("has_total = -1")
    # The sums that the order's other amounts can reach, for each amount in doubt.
    each = orders.select("*", F.explode("open").alias("own")).withColumn(
        "others", F.filter("open", lambda other: other["_seq"] != F.col("own._seq"))
    )
    add = lambda sums, other: F.array_distinct(F.flatten(
        F.transform(sums, lambda s: F.transform(other["signed"], lambda r: (s + r).cast(MONEY_SUM)))
    ))
    solvable = (F.size("open") <= MOST_IN_DOUBT) & (F.col("fewest") > 0) & (F.col("has_lines") == 1)
    start = F.array(F.coalesce("certain", F.lit(0).cast(MONEY_SUM)))
    each = each.withColumn("sums", F.when(solvable, F.reduce("others", start, add)))
    fits = F.filter("own.readings", lambda r: F.array_contains("sums", (-r * F.col("own.sign")).cast(MONEY_SUM)))
    return each.withColumn("fits", fits).select(
        F.col("own._seq").alias("_seq"), "order_ref", F.col("own.readings").alias("readings"),
        F.when(F.size("fits") == 1, F.get("fits", F.lit(0))).cast(MONEY).alias("amount"),
    )


def repair_amounts_by_total(spark: SparkSession, folder: str) -> DataFrame:
    """How to read the extract's amounts with look-alike letters, judged by what makes an order add up."""
    extract = Inputs(spark, folder).extract_raw()
    return amounts_by_total(REC.header_rows(extract), REC.line_rows(extract))


# -- repeated bills ------------------------------------------------------------------------
def repeat_billing_in_window(spark: SparkSession, folder: str, days: int = 30, percent: float = 1) -> DataFrame:
    """Invoice lines that bill a supplier's same item again within some days at nearly the same amount.

    Lines meet only in neighbouring stretches of time and of amount, each as wide as the limit, so a supplier's many
    bills for one item aren't all compared.
    """
    if days < 0 or not 0 <= percent < 100:
        raise ValueError("days must not be negative, and percent must be from 0 to less than 100")
    t = Inputs(spark, folder).warehouse()
    billed = (
        t["invoice_line"].where("invoice_amount > 0").select("invoice_line_id", "invoice_id", "order_line_id", "invoice_amount")
        .join(t["invoice"].select("invoice_id", "invoice_reference", "invoice_date"), "invoice_id")
        .join(t["order_line"].select("order_line_id", "order_id", "order_line_description"), "order_line_id")
        .join(t["orders"].select("order_id", "supplier_id"), "order_id")
        .join(t["supplier"].select("supplier_id"), "supplier_id")
    )
    step = max(-math.log1p(-percent / 100), 1e-9) * (1 + 1e-9)
    billed = materialize(billed.select(
        "supplier_id", "order_line_description", F.floor(F.datediff("invoice_date", F.lit("1970-01-01")) / (days + 1)).alias("_time"),
        F.floor(F.log("invoice_amount") / step).alias("_size"), "invoice_reference", "invoice_date", "invoice_line_id", "invoice_amount",
    ), "billed-lines")
    near = lambda column, steps: F.explode(F.array(*[F.col(column) + n for n in steps])).alias(column)
    first = ["supplier_id", "order_line_description"]
    details = ("invoice_reference", "invoice_date", "invoice_line_id", "invoice_amount")
    earlier = billed.select(*first, near("_time", (0, 1)), "_size", *[F.col(c).alias(f"_{c}") for c in details])
    earlier = earlier.select(*first, "_time", near("_size", (-1, 0, 1)), *[f"_{c}" for c in details])
    apart = F.datediff("invoice_date", "_invoice_date")
    is_earlier = F.struct("_invoice_date", "_invoice_line_id") < F.struct("invoice_date", "invoice_line_id")
    limit = F.greatest("invoice_amount", "_invoice_amount") * F.lit(str(percent)).cast("decimal(9,6)")
    repeats = billed.join(earlier, [*first, "_time", "_size"]).where(
        is_earlier & (F.col("invoice_reference") != F.col("_invoice_reference")) & (apart <= days)
        & (F.abs(F.col("invoice_amount") - F.col("_invoice_amount")) * 100 <= limit)
    )
    latest = F.max(F.struct("_invoice_date", "_invoice_line_id", "_invoice_amount")).alias("e")
    return repeats.groupBy("invoice_line_id", "supplier_id", "invoice_amount", "invoice_date").agg(latest).select(
        "invoice_line_id", "supplier_id", "invoice_amount", F.col("e._invoice_line_id").alias("earlier_line_id"),
        F.col("e._invoice_amount").alias("earlier_amount"), F.datediff("invoice_date", "e._invoice_date").alias("days_apart"),
    )


# -- subtotals -----------------------------------------------------------------------------
LEVELS = {
    "month_supplier": ("year", "month", "supplier_id"), "year_supplier": ("year", "supplier_id"), "supplier": ("supplier_id",),
    "month": ("year", "month"), "year": ("year",),
}


def spend_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and spend by month, year and supplier, with all subtotals and the total.

    Orders are added up by month and supplier first; the levels are grouping sets over these few rows.
    """
    inputs = Inputs(spark, folder)
    names = inputs.table("supplier").select("supplier_id", F.col("name").alias("supplier_name"))
    columns = ("year", "month", "supplier_id")
    orders = inputs.table("orders").select(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"), "supplier_id", "order_total_amount"
    )
    added = lambda count, amount: (F.sum(count).alias("orders"), F.sum(amount).cast(MONEY_SUM).alias("order_total_amount"))
    monthly = orders.groupBy(*columns).agg(*added(F.lit(1), "order_total_amount")).join(names, "supplier_id")
    monthly = materialize(monthly, "monthly-spend")
    # Bit n of the grouping id is set when the n-th column from the right is left out.
    ids = {level: sum(1 << (2 - n) for n, c in enumerate(columns) if c not in kept) for level, kept in LEVELS.items()}
    level = F.coalesce(*[F.when(F.grouping_id() == number, F.lit(name)) for name, number in ids.items()])
    sets = [[F.col(c) for c in kept] for kept in LEVELS.values()]
    levels = monthly.groupingSets(sets, *columns).agg(
        level.alias("level"), F.when(F.grouping("supplier_id") == 0, F.first("supplier_name")).alias("supplier_name"),
        *added("orders", "order_total_amount"),
    )
    total = monthly.agg(
        F.lit("total").alias("level"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("order_total_amount"), F.lit(0)).cast(MONEY_SUM).alias("order_total_amount"),
    )
    return levels.unionByName(total, allowMissingColumns=True).select(
        "level", *columns, "supplier_name", "orders", "order_total_amount"
    )


# -- spread of order totals ----------------------------------------------------------------
QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}
# Size of a stored summary. Its quantiles are less than half a percent off, and exact for fewer totals than this.
SUMMARY_SIZE = 800


def store_total_summaries(headers: DataFrame, path: str) -> None:
    """Write one summary of order totals for each supplier and delivery; ``headers`` keep their ``batch_no``."""
    first = F.min_by(F.struct("batch_no", "supplier_name", "order_total_amount"), "_seq").alias("r")
    orders = headers.groupBy("order_ref").agg(first).select(
        F.col("r.batch_no").alias("batch_no"), C.strip_spaces(F.col("r.supplier_name")).alias("name"),
        (C.clean_amount(F.col("r.order_total_amount")) * 100).cast("bigint").alias("cents"),
    ).where("name is not null and cents is not null")
    summary = F.kll_sketch_agg_bigint("cents", SUMMARY_SIZE).alias("summary")
    orders.groupBy("batch_no", "name").agg(F.count(F.lit(1)).alias("orders"), summary).write.partitionBy("batch_no").parquet(path)


def total_quantiles(summaries: DataFrame, first_batch: int, last_batch: int) -> DataFrame:
    """(name, orders, q25, q50, q75, q95) of the order totals of some deliveries, from their stored summaries."""
    merged = summaries.where(F.col("batch_no").between(first_batch, last_batch)).groupBy("name").agg(
        F.sum("orders").alias("orders"), F.kll_merge_agg_bigint("summary").alias("summary")
    )
    value = lambda share: (F.kll_sketch_get_quantile_bigint("summary", F.lit(share)).cast("decimal(20,0)") / 100).cast(MONEY)
    return merged.select("name", "orders", *[value(share).alias(name) for name, share in QUANTILES.items()])


def order_total_quantiles(spark: SparkSession, folder: str, first_batch: int = 5, last_batch: int = 8) -> DataFrame:
    """The spread of order totals per supplier over a span of deliveries."""
    path = f"{run_folder(spark, 'order-totals')}/summaries"
    store_total_summaries(REC.header_rows(Inputs(spark, folder).extract_raw(), ("batch_no",)), path)
    return total_quantiles(spark.read.parquet(path), first_batch, last_batch)
