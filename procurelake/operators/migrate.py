"""Set-based migration stages: suppliers, orders, and lines with their invoices.

The source loads record by record, probing the target tables for every row. Here each stage is
one plan — aggregate the records to the one that wins per match key, anti-join against what is
already loaded, resolve parents by equi-join, assign ids — so rows cross the network only at the
aggregation and join shuffles and never enter Python.

Surrogate ids: a row added by a run gets ``base + (_seq - floor + 1)``, where ``base`` is the
largest id already in its table, ``_seq`` is the arrival number of the record it came from (for a
supplier, the first record that carried its name) and ``floor`` the smallest arrival number the
run sees. Every
added row comes from a different record, so ids are unique, above every existing id, and the same
however the data is partitioned or however often a task is retried. No sequence, shuffle or
global sort is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelake.functions import cleaning as C
from procurelake.operators.constraints import VIOLATIONS, rule_checks
from procurelake.session import materialize

SUPPLIER_VALUES = ("address", "contact_number_1", "contact_number_2", "contact_person", "email_address")
LINE_KEY = ("order_id", "order_line_number", "order_line_description", "order_line_amount")


def new_ids(seq: Column, base: int, floor: int) -> Column:
    """Surrogate id of a row added from the record with arrival number ``seq``."""
    return (F.lit(int(base)) + (seq - F.lit(int(floor))) + F.lit(1)).cast("bigint")


# --------------------------------------------------------------------------------------------
# Suppliers
# --------------------------------------------------------------------------------------------
def supplier_groups(headers: DataFrame, *also_by: str) -> DataFrame:
    """One row per trimmed supplier name, NULL included: the latest record's cleaned values.

    ``also_by`` names further grouping columns, such as the delivery.

    ``headers`` are typed header records. ``max_by`` is a partial aggregate, so the supplier that
    carries a large share of the extract is reduced map-side before the shuffle.
    """
    latest = F.max_by(
        F.struct("supp_address", "supp_contact_number", "supp_contact_name", "supp_email"), "_seq"
    )
    g = headers.groupBy("name", *also_by).agg(
        F.max("_seq").alias("_seq"), F.min("_seq").alias("_first_seq"), latest.alias("w"), F.count("*").alias("records")
    )
    return g.select(
        "name",
        *also_by,
        "_seq",
        "_first_seq",
        "records",
        C.clean_address(F.col("w.supp_address")).alias("address"),
        C.phone_piece(F.col("w.supp_contact_number"), 0).alias("contact_number_1"),
        C.phone_piece(F.col("w.supp_contact_number"), 1).alias("contact_number_2"),
        F.col("w.supp_contact_name").alias("contact_person"),
        F.col("w.supp_email").alias("email_address"),
    )


def supplier_group_checks(groups: DataFrame) -> DataFrame:
    """Supplier groups with the array of rules each breaks."""
    return groups.withColumn(VIOLATIONS, rule_checks("supplier"))


def supplier_upsert(groups: DataFrame, supplier: DataFrame, base: int, floor: int) -> DataFrame:
    """Full next state of the supplier table, with a ``change`` and the winning ``_seq``.

    A known name keeps its id and takes all five values, NULLs included; a new name gets a new
    id from the first record that carried it (the record that introduces the name, in batch and
    streaming runs alike); names no header carries are untouched. Groups with a NULL name are
    never loaded.
    """
    g = groups.where(F.col("name").isNotNull()).select(
        F.col("name").alias("g_name"),
        F.col("_seq"),
        F.col("_first_seq"),
        *[F.col(c).alias("g_" + c) for c in SUPPLIER_VALUES],
    )
    e = supplier.select(
        "supplier_id", F.col("name").alias("e_name"), *[F.col(c).alias("e_" + c) for c in SUPPLIER_VALUES]
    )
    j = e.join(g, F.col("e_name") == F.col("g_name"), "full")
    known = F.col("supplier_id").isNotNull()
    carried = F.col("g_name").isNotNull()
    same = F.lit(True)
    for c in SUPPLIER_VALUES:
        same = same & F.col("e_" + c).eqNullSafe(F.col("g_" + c))
    change = (
        F.when(~known, F.lit("insert"))
        .when(~carried, F.lit("untouched"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return j.select(
        F.when(known, F.col("supplier_id")).otherwise(new_ids(F.col("_first_seq"), base, floor)).alias("supplier_id"),
        F.coalesce(F.col("e_name"), F.col("g_name")).alias("name"),
        *[
            F.when(carried, F.col("g_" + c)).otherwise(F.col("e_" + c)).alias(c)
            for c in SUPPLIER_VALUES
        ],
        change.alias("change"),
        "_seq",
    )


def supplier_merge(updates: DataFrame, current: DataFrame, base: int, floor: int) -> DataFrame:
    """Merge the latest record per name into a supplier table that remembers where values came from.

    ``updates`` has name, ``_win_seq``, ``_first_seq`` and the five values; ``current`` is the
    supplier table with ``_win_seq`` (NULL for rows no record has touched). A name takes the
    update's values only when its record is later than the one that supplied the current values,
    so records arriving out of order never roll a supplier back. A new name gets its id from its
    first record, as in ``supplier_upsert``.
    """
    u = updates.select(
        F.col("name").alias("u_name"),
        F.col("_win_seq").alias("u_seq"),
        F.col("_first_seq").alias("u_first"),
        *[F.col(c).alias("u_" + c) for c in SUPPLIER_VALUES],
    )
    j = current.join(u, F.col("name") == F.col("u_name"), "full")
    known = F.col("supplier_id").isNotNull()
    newer = F.col("u_name").isNotNull() & (F.col("_win_seq").isNull() | (F.col("u_seq") > F.col("_win_seq")))
    return j.select(
        F.when(known, F.col("supplier_id")).otherwise(new_ids(F.col("u_first"), base, floor)).alias("supplier_id"),
        F.coalesce(F.col("name"), F.col("u_name")).alias("name"),
        *[F.when(newer, F.col("u_" + c)).otherwise(F.col(c)).alias(c) for c in SUPPLIER_VALUES],
        F.when(newer, F.col("u_seq")).otherwise(F.col("_win_seq")).alias("_win_seq"),
    )


# --------------------------------------------------------------------------------------------
# Orders
# --------------------------------------------------------------------------------------------
ORDER_FIELDS = ("_seq", "name", "order_date", "order_total_amount", "order_description", "status")


def order_firsts(headers: DataFrame) -> DataFrame:
    """Per exact order reference, the header record that arrived first, plus its record count."""
    first = F.min_by(F.struct(*ORDER_FIELDS), "_seq")
    return headers.groupBy("order_ref").agg(first.alias("r"), F.count("*").alias("records")).select(
        "order_ref", "records", "r.*"
    )


def key_matches(table: DataFrame, key: str, id_col: str, alias: str) -> DataFrame:
    """Per key value, how many rows carry it and the id when exactly one does."""
    return table.groupBy(key).agg(
        F.count("*").alias(alias + "_matches"), F.max(id_col).alias(alias + "_id")
    ).select(
        F.col(key).alias(alias + "_key"),
        alias + "_matches",
        F.when(F.col(alias + "_matches") == 1, F.col(alias + "_id")).alias(alias + "_id"),
    )


def new_orders(firsts: DataFrame, orders: DataFrame) -> DataFrame:
    """Order references not yet loaded (exact text).

    An anti join needs no distinct right side, so the loaded references are only scanned and
    shuffled (or broadcast when adaptive execution finds them small), never de-duplicated.
    """
    return firsts.join(orders.select("order_ref"), "order_ref", "left_anti")


def order_inserts(
    new: DataFrame, supplier_next: DataFrame, base: int, floor: int
) -> DataFrame:
    """Typed new orders linked to the one supplier of the next state with their trimmed name."""
    keys = key_matches(supplier_next, "name", "supplier_id", "s")
    j = new.join(keys, F.col("name") == F.col("s_key"), "left")
    return j.select(
        new_ids(F.col("_seq"), base, floor).alias("order_id"),
        "order_ref",
        "order_date",
        "order_total_amount",
        "order_description",
        "status",
        F.col("s_id").alias("supplier_id"),
        "_seq",
        F.col("name").alias("supplier_name"),
    )


def order_checks(inserts: DataFrame) -> DataFrame:
    return inserts.withColumn(
        VIOLATIONS, rule_checks("orders", [("supplier_id", "no_parent", F.col("supplier_id").isNull())])
    )


# --------------------------------------------------------------------------------------------
# Lines and invoices
# --------------------------------------------------------------------------------------------
LINE_FIELDS = (
    "_seq",
    "order_id",
    "parent_ref",
    "order_line_number",
    "order_line_description",
    "order_line_status",
    "order_line_amount",
    "invoice_reference",
    "invoice_date",
    "invoice_status",
    "invoice_hold_reason",
    "invoice_amount",
    "invoice_description",
)
# The arrival number of lines that are loaded already: before any record's.
LOADED = -(1 << 63)


def named_orders(orders: DataFrame, lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """The ``orders`` whose reference some line record, or header record if given, names."""
    wanted = lines.select(F.col("parent_ref").alias("order_ref"))
    if headers is not None:
        wanted = wanted.unionByName(headers.select("order_ref"))
    return orders.join(wanted.where(F.col("order_ref").isNotNull()).distinct(), "order_ref", "left_semi")


def resolve_lines(lines: DataFrame, orders_next: DataFrame, named: bool = False) -> DataFrame:
    """Typed line records with ``order_id`` of the one next-state order of their parent reference.

    Only orders whose reference some line record names are counted, so the work follows the
    size of the delivery rather than of the whole orders table. ``named`` says that ``orders_next`` is
    limited to the delivery's orders already.
    """
    orders = orders_next if named else named_orders(orders_next, lines)
    keys = key_matches(orders, "order_ref", "order_id", "o")
    j = lines.join(keys, F.col("parent_ref") == F.col("o_key"), "left")
    return j.select(*[c for c in lines.columns], F.col("o_id").alias("order_id"))


def left_out_lines(resolved: DataFrame) -> DataFrame:
    """Each record the line stage cannot place, once: unresolved order or non-numeric line number."""
    return resolved.where(F.col("order_id").isNull() | F.col("order_line_number").isNull()).distinct()


def loaded_line_keys(order_line: DataFrame, for_orders: DataFrame | None = None) -> DataFrame:
    """Four-part keys of loaded lines, restricted to the given orders when they are known."""
    ol = order_line
    if for_orders is not None:
        ol = ol.join(for_orders, "order_id", "left_semi")
    return ol.select(*LINE_KEY)


def loaded_invoiced_keys(
    order_line: DataFrame, invoice_line: DataFrame, invoice: DataFrame, for_orders: DataFrame | None = None
) -> DataFrame:
    """Four-part keys of loaded lines with every invoice reference billed against them.

    The lines are restricted first, so that each join carries only what the given orders have.
    """
    ol = order_line
    if for_orders is not None:
        ol = ol.join(for_orders, "order_id", "left_semi")
    return (
        ol.select("order_line_id", *LINE_KEY)
        .join(invoice_line.select("order_line_id", "invoice_id"), "order_line_id")
        .join(invoice.select("invoice_id", "invoice_reference"), "invoice_id")
        .select(*LINE_KEY, "invoice_reference")
    )


def loaded_matches(
    order_line: DataFrame, invoice_line: DataFrame, invoice: DataFrame, for_orders: DataFrame
) -> DataFrame:
    """Four-part keys of the loaded lines of ``for_orders``: each once alone, and with every reference billed against it.

    The lines found are stored before their invoices are looked up. So where a delivery has few orders that were
    loaded before it, Spark knows that and sends those to the loaded tables, which are scanned and never shuffled.
    """
    lines = materialize(
        order_line.join(for_orders, "order_id", "left_semi").select("order_line_id", *LINE_KEY), "loaded-lines"
    )
    billed = materialize(
        lines.join(invoice_line.select("order_line_id", "invoice_id"), "order_line_id").select(*LINE_KEY, "invoice_id"),
        "billed-lines",
    )
    return lines.select(*LINE_KEY, F.lit(None).cast("string").alias("invoice_reference")).unionByName(
        billed.join(invoice.select("invoice_id", "invoice_reference"), "invoice_id").select(*LINE_KEY, "invoice_reference")
    )


def new_lines(
    resolved: DataFrame,
    order_line: DataFrame,
    invoice_line: DataFrame,
    invoice: DataFrame,
    last_order: int | None = None,
) -> DataFrame:
    """The records that the source's two match rules add to the loaded lines.

    Taking records by ``_seq``, an invoiced record is added unless a line with its four-part key
    and reference was added before, and an uninvoiced one unless any line with its key was. So an
    invoiced record is added when it is first for (key, reference), and an uninvoiced one
    when it is first among *all* records with its key. Loaded lines count as records that came before
    all others. NULL key parts never match, so such a record forms a group of its own.

    ``resolved`` may hold copies of a record, of which one is added. It is read twice and should be stored. Both rules
    are windows over one key's rows in one order, so records and loaded lines are shuffled and sorted once.

    ``last_order`` is the largest order id from before the run. Later orders are new and have no loaded lines, so only
    the others are looked up, at once.
    """
    placeable = resolved.where(F.col("order_id").isNotNull() & F.col("order_line_number").isNotNull()).select(*LINE_FIELDS)
    touched = placeable.select("order_id").distinct()
    if last_order is None:
        loaded = loaded_line_keys(order_line, touched).withColumn("invoice_reference", F.lit(None).cast("string")).unionByName(
            loaded_invoiced_keys(order_line, invoice_line, invoice, touched)
        )
    else:
        known = materialize(touched.where(F.col("order_id") <= last_order), "orders-known")
        loaded = loaded_matches(order_line, invoice_line, invoice, known)
    rows = placeable.unionByName(loaded.withColumn("_seq", F.lit(LOADED)), allowMissingColumns=True)
    has_null = F.lit(False)
    for c in LINE_KEY:
        has_null = has_null | F.col(c).isNull()
    rows = rows.withColumn("_solo", F.when(has_null, F.col("_seq")))
    of_key = Window.partitionBy(*LINE_KEY, "_solo").orderBy("invoice_reference", "_seq")
    of_reference = Window.partitionBy(*LINE_KEY, "_solo", "invoice_reference").orderBy("_seq")
    ranked = rows.withColumn(
        "_key_first", F.min("_seq").over(of_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ).withColumn("_place", F.row_number().over(of_reference))
    first = (F.col("_place") == 1) & (F.col("invoice_reference").isNotNull() | (F.col("_seq") == F.col("_key_first")))
    return ranked.where(first & (F.col("_seq") != LOADED)).select(*LINE_FIELDS)


def line_inserts(added: DataFrame, bases: dict[str, int], floor: int) -> DataFrame:
    """Added line records with their order line, invoice and invoice line ids and checks."""
    invoiced = F.col("invoice_reference").isNotNull()
    df = added.select(
        *LINE_FIELDS,
        new_ids(F.col("_seq"), bases["order_line"], floor).alias("order_line_id"),
        F.when(invoiced, new_ids(F.col("_seq"), bases["invoice"], floor)).alias("invoice_id"),
        F.when(invoiced, new_ids(F.col("_seq"), bases["invoice_line"], floor)).alias("invoice_line_id"),
    )
    return df.select(
        "*",
        F.array_union(
            F.transform(rule_checks("order_line"), lambda v: v.withField("table_name", F.lit("order_line"))),
            F.when(
                invoiced,
                F.concat(
                    F.transform(rule_checks("invoice"), lambda v: v.withField("table_name", F.lit("invoice"))),
                    F.transform(
                        rule_checks("invoice_line"), lambda v: v.withField("table_name", F.lit("invoice_line"))
                    ),
                ),
            ).otherwise(F.array().cast("array<struct<column_name:string,rule:string,table_name:string>>")),
        ).alias(VIOLATIONS),
    )


def left_out_checks(left_out: DataFrame) -> DataFrame:
    """Order-line checks of the records the line stage leaves out."""
    extra = [
        ("order_line_number", "not_numeric", F.col("order_line_number").isNull()),
        ("order_id", "no_parent", F.col("order_id").isNull()),
    ]
    return left_out.select(
        "*",
        F.transform(
            rule_checks("order_line", extra), lambda v: v.withField("table_name", F.lit("order_line"))
        ).alias(VIOLATIONS),
    )


def order_line_rows(inserts: DataFrame) -> DataFrame:
    return inserts.select(
        "order_line_id", "order_id", "order_line_description", "order_line_number", "order_line_status", "order_line_amount"
    )


def invoice_rows(inserts: DataFrame) -> DataFrame:
    return inserts.where(F.col("invoice_reference").isNotNull()).select(
        "invoice_id", "invoice_reference", "invoice_date", "invoice_status", "invoice_hold_reason"
    )


def invoice_line_rows(inserts: DataFrame) -> DataFrame:
    return inserts.where(F.col("invoice_reference").isNotNull()).select(
        "invoice_line_id", "invoice_id", "invoice_amount", "invoice_description", "order_line_id"
    )
