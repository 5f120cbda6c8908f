"""What the extract tells about suppliers: misspelled names, shared contacts, and details as they were on a day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.functions import cleaning as C
from procurelake.functions.formatting import lower_case
from procurelake.operators import migrate as M
from procurelake.operators import records as REC
from procurelake.operators.groups import connected_groups
from procurelake.plans import runs
from procurelake.plans.full_plan import FullPlan
from procurelake.plans.inputs import Inputs
from procurelake.plans.upkeep import spelling_key


# -- misspelled names ----------------------------------------------------------------------
def _shortened(text: Column, most: int) -> Column:
    """The text and every text that is left when up to ``most`` of its characters are deleted."""
    without_one = lambda t: F.transform(
        F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t)))
    )
    # sequence(1, 0) would count down, so an empty text has nothing to delete.
    shorter = lambda t: F.when(F.length(t) > 0, without_one(t)).otherwise(F.array().cast("array<string>"))
    more = lambda texts: F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, shorter))))
    return reduce(lambda texts, _: more(texts), range(most), F.array(text))


def misspelled_suppliers(headers: DataFrame, max_changes: int = 2) -> DataFrame:
    """(name, likely_name, changes, records, likely_records): names that are a few letters from one another.

    ``headers`` are header records. Names compare without case, white space and punctuation. The name on more
    records is the likely one; on a tie, the first by code point.

    Two texts within n changes of each other become equal when at most n characters are deleted from each. So names meet
    on their shortened texts instead of each with every other, and no pair is missed.
    """
    name = C.strip_spaces(F.col("supplier_name"))
    names = headers.select(name.alias("name")).where("name is not null").groupBy("name").agg(F.count(F.lit(1)).alias("records"))
    names = names.withColumn("key", spelling_key(F.col("name"))).where("key <> ''")
    cut = names.select("key").distinct().select("key", F.explode(_shortened(F.col("key"), max_changes)).alias("cut"))
    cut = cut.select("key", F.xxhash64("cut").alias("cut"))
    met = cut.join(cut.withColumnRenamed("key", "other"), "cut").where("key < other").select("key", "other").distinct()
    close = met.withColumn("changes", F.levenshtein("key", "other", max_changes)).where("changes > 0")

    side = lambda prefix, key: names.select(F.col("key").alias(key), F.struct((-F.col("records")).alias("order"), "name").alias(prefix))
    pairs = close.join(side("a", "key"), "key").join(side("b", "other"), "other").select(
        F.least("a", "b").alias("likely"), F.greatest("a", "b").alias("less"), "changes"
    )
    return pairs.select(
        F.col("less.name").alias("name"), F.col("likely.name").alias("likely_name"), "changes",
        (-F.col("less.order")).alias("records"), (-F.col("likely.order")).alias("likely_records"),
    )


# -- shared contacts -----------------------------------------------------------------------
def sharing_contacts(suppliers: DataFrame) -> DataFrame:
    """(name, group_name, suppliers): suppliers linked by a phone number or e-mail address, directly or through others."""
    phone = lambda column: F.struct(F.lit("phone").alias("kind"), F.col(column).alias("text"))
    email = F.struct(F.lit("email").alias("kind"), C.strip_spaces(lower_case(F.col("email_address"))).alias("text"))
    contacts = F.explode(F.array(phone("contact_number_1"), phone("contact_number_2"), email))
    pairs = suppliers.where("name is not null").select(F.col("name").alias("member"), contacts.alias("value"))
    pairs = pairs.where(C.strip_spaces(F.col("value.text")).isNotNull()).distinct()
    groups = connected_groups(pairs)
    sizes = groups.groupBy("label").agg(F.count(F.lit(1)).alias("suppliers")).where("suppliers > 1")
    return groups.join(sizes, "label").select(F.col("member").alias("name"), F.col("label").alias("group_name"), "suppliers")


def suppliers_sharing_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers that may be one business, by the contacts they have after the migration of the extract."""
    inputs = Inputs(spark, folder)
    return sharing_contacts(FullPlan.of(inputs.extract_raw(), inputs.warehouse()).supplier_next())


# -- details on a day ----------------------------------------------------------------------
def details_on_day(orders: DataFrame, headers: DataFrame, given: DataFrame) -> DataFrame:
    """``orders`` (order_ref, order_date, supplier_name) with the supplier's details known on the order's date.

    They come from the latest header record extracted up to the end of that day (UTC), else from the ``given``
    suppliers. Records and orders are reduced to one per name and day before they meet, so a supplier with a large
    share of the orders has no more rows to sort than there are days.
    """
    raw = ("supp_address", "supp_contact_number", "supp_contact_name", "supp_email")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("extracted_at") / 86400).cast("int"))
    name = C.strip_spaces(F.col("supplier_name"))
    known = headers.select(name.alias("name"), day.alias("day"), "extracted_at", "_seq", *raw).where("name is not null")
    known = known.groupBy("name", "day").agg(F.max_by(F.struct("_seq", *raw), F.struct("extracted_at", "_seq")).alias("record"))
    asked = orders.where("supplier_name is not null and order_date is not null").select(
        F.col("supplier_name").alias("name"), F.col("order_date").alias("day")
    ).distinct()
    so_far = Window.partitionBy("name").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = known.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    found = both.withColumn("record", F.last("record", ignorenulls=True).over(so_far)).where("asked").select(
        F.col("name").alias("supplier_name"), F.col("day").alias("order_date"), "record"
    )
    stored = given.select(F.col("name").alias("supplier_name"), F.struct(*M.SUPPLIER_VALUES).alias("stored"))
    phone = F.col("record.supp_contact_number")
    cleaned = {
        "address": C.clean_address(F.col("record.supp_address")), "contact_number_1": C.phone_piece(phone, 0),
        "contact_number_2": C.phone_piece(phone, 1), "contact_person": F.col("record.supp_contact_name"),
        "email_address": F.col("record.supp_email"),
    }
    value = lambda column: F.when(F.col("record").isNotNull(), cleaned[column]).when(
        F.col("order_date").isNotNull(), F.col(f"stored.{column}")
    )
    return orders.join(found, ["supplier_name", "order_date"], "left").join(stored, "supplier_name", "left").select(
        "order_ref", "order_date", "supplier_name", *[value(column).alias(column) for column in M.SUPPLIER_VALUES],
        F.col("record._seq").alias("details_seq"),
    )


def order_supplier_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with the supplier details that were known on its date, not today's."""
    inputs = Inputs(spark, folder)
    headers = REC.header_rows(inputs.extract_raw(), ("extracted_at",))
    orders = runs.migrate_orders(spark, folder).select("order_ref", "order_date", "supplier_name")
    return details_on_day(orders, headers, inputs.table("supplier"))
