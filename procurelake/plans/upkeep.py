"""Upkeep of a loaded warehouse: corrections, merged suppliers, fresh statuses, history and compaction.

The migration only adds orders, lines and invoices, and overwrites suppliers. These jobs do what it leaves
open. Each writes the tables it changes to new locations and publishes them in one step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.functions import cleaning as C
from procurelake.functions.formatting import lower_case
from procurelake.operators import migrate as M
from procurelake.operators import records as REC
from procurelake.plans.inputs import Inputs
from procurelake.plans.migration import STORE_SCHEMAS, publish_changed
from procurelake.plans.runs import next_store
from procurelake.schemas import BUSINESS_TABLES, TABLE_RULES
from procurelake.session import materialize, run_folder
from procurelake.sources.warehouse import WarehouseStore

MONEY_SUM = "decimal(28,2)"
AMOUNTS = {"orders": "order_total_amount", "order_line": "order_line_amount", "invoice_line": "invoice_amount"}


# -- order dates ---------------------------------------------------------------------------
def correct_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Header records whose date was read month first though another reading fits better.

    No order is dated after the day it was extracted, and most are extracted soon after. So of all dates
    that the text can mean, the latest one up to that day (in UTC) is taken; if there is none, the loaded
    date stays.
    """
    headers = REC.header_rows(Inputs(spark, folder).extract_raw(), ("extracted_at",))
    dated = C.with_possible_dates(
        headers.select("_seq", "order_ref", "order_date", "extracted_at"), "order_date", "possible"
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds("extracted_at") / 86400).cast("int"))
    loaded = F.get("possible", F.lit(0))
    return (
        dated.where(F.size("possible") > 1)
        .withColumns({"day": day, "loaded_date": loaded})
        .withColumn("corrected_date", F.array_max(F.filter("possible", lambda d: d <= F.col("day"))))
        .where("corrected_date <> loaded_date")
        .select("_seq", "order_ref", "order_date", "loaded_date", "corrected_date")
    )


# -- suppliers -----------------------------------------------------------------------------
def supplier_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every value each supplier's details have taken, numbered, with the delivery and record that set it.

    Records are reduced to the latest one per name and delivery first, so the windows see at most one row
    per delivery for a name, however many orders it has.
    """
    inputs = Inputs(spark, folder)
    headers = REC.header_rows(inputs.extract_raw(), ("batch_no",))
    named = headers.withColumn("name", C.strip_spaces(F.col("supplier_name"))).where("name is not null")
    columns = ["name", "batch_no", "_seq", *M.SUPPLIER_VALUES]
    given = inputs.table("supplier").where("name is not null").withColumns(
        {"batch_no": F.lit(None).cast("int"), "_seq": F.lit(None).cast("bigint")}
    )
    states = given.select(*columns).unionByName(M.supplier_groups(named, "batch_no").select(*columns))

    in_order = F.col("batch_no").asc_nulls_first()
    before = Window.partitionBy("name").orderBy(in_order).rowsBetween(Window.unboundedPreceding, -1)
    latest = states.withColumn("_before", F.max("_seq").over(before)).where(
        "_seq is null or _before is null or _seq > _before"
    )
    values = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in M.SUPPLIER_VALUES])
    taken = latest.select("name", "batch_no", "_seq", F.inline(values))
    per_value = Window.partitionBy("name", "attribute").orderBy(in_order)
    changed = taken.withColumns(
        {"_place": F.row_number().over(per_value), "_last": F.lag("value").over(per_value)}
    ).where((F.col("_place") == 1) | ~F.col("value").eqNullSafe(F.col("_last")))
    version = F.row_number().over(per_value).cast("bigint")
    return changed.select("name", "attribute", version.alias("version"), "value", "batch_no", "_seq")


def spelling_key(name: Column) -> Column:
    """What spellings of one name share: its text in lower case without white space and ASCII punctuation."""
    return F.regexp_replace(lower_case(name), r"[\p{IsWhite_Space}\p{Punct}]+", "")


def merge_duplicate_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """``merge_spellings`` on the warehouse as the migration of the extract's suppliers and orders leaves it."""
    return merge_spellings(next_store(spark, folder, "orders"))


def merge_spellings(store: WarehouseStore) -> DataFrame:
    """Merge suppliers of ``store`` whose names differ only in spelling and move their orders to the one kept.

    The name that comes first by code point is kept with its id and details. A name of nothing but white space
    and punctuation stays alone. Suppliers and orders change together, in one new version; where no spellings
    meet, none is published. Returns every kept supplier with the names merged into it and its orders.
    """
    tables = store.tables()
    suppliers, orders = tables["supplier"], tables["orders"]
    keyed = suppliers.select("supplier_id", "name", spelling_key(F.col("name")).alias("_key"))
    keyed = keyed.withColumn("_alone", F.when(F.col("_key") == "", F.col("name")))
    groups = materialize(
        keyed.groupBy("_key", "_alone").agg(
            F.min(F.struct("name", "supplier_id")).alias("kept"),
            F.collect_list(F.struct("name", "supplier_id")).alias("members"),
        ),
        "supplier-spellings",
    )
    moved = groups.select(F.col("kept.supplier_id").alias("_to"), F.explode("members").alias("m")).select(
        F.col("m.supplier_id").alias("_from"), "_to"
    ).where("_from <> _to")
    if not moved.isEmpty():
        pointed = orders.join(moved, orders.supplier_id == moved["_from"], "left").withColumn(
            "supplier_id", F.coalesce("_to", "supplier_id")
        )
        kept = suppliers.join(moved, suppliers.supplier_id == moved["_from"], "left_anti")
        publish_changed(store, {"supplier": kept, "orders": pointed})
    written = store.tables()

    totals = written["orders"].where("supplier_id is not null").groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total_amount").alias("order_total")
    )
    others = F.array_sort(F.array_remove(F.array_distinct("members.name"), F.col("kept.name")))
    merged = groups.select(F.col("kept.supplier_id").alias("supplier_id"), others.alias("merged_names"))
    return (
        written["supplier"].select("supplier_id", "name").join(merged, "supplier_id").join(totals, "supplier_id", "left")
        .select(
            "name", "merged_names", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("order_total", F.lit(0)).cast(MONEY_SUM).alias("order_total"),
        )
    )


# -- statuses ------------------------------------------------------------------------------
def _latest(records: DataFrame, keys: list[str], table: str, status: str, *also: str) -> DataFrame:
    """Per key, the latest record with a status that ``table`` can hold; ``status`` names its column there."""
    fits = F.length(status) <= TABLE_RULES[table].max_length[status]
    latest = F.max_by(F.struct(F.col(status).alias("new_status"), *also), "_seq").alias("r")
    return records.where(fits).groupBy(*keys).agg(F.max("_seq").alias("_seq"), latest).select(*keys, "_seq", "r.*")


def refresh_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """``update_statuses`` of the delivered warehouse by the extract."""
    inputs = Inputs(spark, folder)
    store = WarehouseStore(spark, f"{run_folder(spark, 'refresh-statuses')}/warehouse", STORE_SCHEMAS)
    store.publish({table: [] for table in STORE_SCHEMAS} | {table: [place] for table, place in inputs.locations().items()})
    return update_statuses(store, inputs.extract_raw())


def update_statuses(store: WarehouseStore, extract: DataFrame) -> DataFrame:
    """Bring the statuses of orders, lines and invoices in ``store`` up to date with the latest matching records.

    Records without a status, or with one too long for its table, are passed over. An invoice takes its
    hold reason from the same record. The tables in which anything changed are written anew and published
    together. Returns one row for every status that changed.
    """
    tables = store.tables()
    headers = REC.header_rows(extract).withColumnRenamed("order_status", "status")
    lines = materialize(
        M.resolve_lines(REC.typed_lines(REC.line_rows(extract)), tables["orders"]).where("order_id is not null"),
        "lines-of-orders",
    )
    key = list(M.LINE_KEY)
    loaded = tables["order_line"].select("order_line_id", "order_line_status", *key)

    fresh = {"orders": tables["orders"].select("order_id", "order_ref", F.col("status").alias("old_status")).join(
        _latest(headers, ["order_ref"], "orders", "status"), "order_ref"
    )}
    fresh["order_line"] = loaded.withColumnRenamed("order_line_status", "old_status").join(
        _latest(lines, key, "order_line", "order_line_status"), key
    )
    billed = (
        _latest(lines.where("invoice_reference is not null"), [*key, "invoice_reference"], "invoice", "invoice_status",
                "invoice_hold_reason")
        .join(loaded, key)
        .join(tables["invoice_line"].select("invoice_id", "order_line_id"), "order_line_id")
        .join(tables["invoice"].select("invoice_id", "invoice_reference", F.col("invoice_status").alias("old_status"),
                                       F.col("invoice_hold_reason").alias("old_reason")), ["invoice_id", "invoice_reference"])
    )
    fresh["invoice"] = billed.groupBy("invoice_id").agg(
        F.max_by(F.struct("old_status", "new_status", "old_reason", "invoice_hold_reason", "_seq"), "_seq").alias("r")
    ).select("invoice_id", "r.*")

    statuses = {"orders": "status", "order_line": "order_line_status", "invoice": "invoice_status"}
    changed, changes = {}, []
    for table, status in statuses.items():
        id_col, differs = BUSINESS_TABLES[table][1], ~F.col("old_status").eqNullSafe(F.col("new_status"))
        values, either = {status: "new_status"}, differs
        if table == "invoice":
            values["invoice_hold_reason"] = "new_reason"
            fresh[table] = fresh[table].withColumnRenamed("invoice_hold_reason", "new_reason")
            either = differs | ~F.col("old_reason").eqNullSafe(F.col("new_reason"))
        found = materialize(fresh[table].where(either), f"fresh-{table}")
        if not found.isEmpty():
            new = found.select(F.col(id_col).alias("_id"), *values.values())
            rows = tables[table].join(new, F.col(id_col) == F.col("_id"), "left")
            changed[table] = rows.withColumns({
                c: F.when(F.col("_id").isNotNull(), F.col(value)).otherwise(F.col(c)) for c, value in values.items()
            })
        changes.append(found.where(differs).select(
            F.lit(table).alias("table_name"), F.col(id_col).alias("id"), "old_status", "new_status", "_seq"
        ))
    if changed:
        publish_changed(store, changed)
    return reduce(DataFrame.unionByName, changes)


# -- compaction ----------------------------------------------------------------------------
def _files(spark: SparkSession, locations: list[str]) -> tuple[int, int]:
    """Number and total bytes of the Parquet files in some locations."""
    if not locations:
        return 0, 0
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(locations)
    found = files.agg(F.count("length"), F.coalesce(F.sum("length"), F.lit(0))).first()
    return found[0], found[1]


def compact(store: WarehouseStore, target_mb: int = 128) -> DataFrame:
    """Rewrite each table's many parts as files of about ``target_mb`` and publish them as one version.

    Files hold ranges of ids, so that reads of some ids skip the others. The old parts stay, and readers of
    the old version can finish. Progress notes and side tables are carried over. Returns, per table, what
    the new version holds and its number of files before and after.
    """
    if target_mb <= 0:
        raise ValueError("target_mb must be positive")
    spark, old, token = store.spark, store.latest(), store.new_token()
    parts, before = dict(old.parts), {}
    for table in BUSINESS_TABLES:
        before[table], size = _files(spark, old.parts[table])
        wanted = max(1, -(-size // (target_mb << 20)))
        rows = store.read_parts(table, old.parts[table])
        merged = rows.coalesce(1) if wanted == 1 else rows.repartitionByRange(wanted, BUSINESS_TABLES[table][1])
        parts[table] = [store.write_part(table, merged, token)]
    store.publish(parts, old.notes)

    reports = []
    for table in BUSINESS_TABLES:
        amount = F.sum(AMOUNTS[table]) if table in AMOUNTS else None
        total = F.lit(None) if amount is None else F.coalesce(amount, F.lit(0))
        reports.append(store.read_parts(table, parts[table]).agg(
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(F.col(BUSINESS_TABLES[table][1]).cast("decimal(28,0)")), F.lit(0))
            .cast("decimal(38,0)").alias("id_total"),
            total.cast(MONEY_SUM).alias("amount_total"),
            F.lit(before[table]).cast("bigint").alias("files_before"),
            F.lit(_files(spark, parts[table])[0]).cast("bigint").alias("files_after"),
        ))
    return reduce(DataFrame.unionByName, reports)
