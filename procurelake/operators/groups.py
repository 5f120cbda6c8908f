"""Groups of rows that are connected through values they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.session import materialize


def connected_groups(pairs: DataFrame) -> DataFrame:
    """(member, label) for distinct ``pairs`` (member, value): members that share a value have one label.

    The label is the smallest member of the group. In each pass every member takes the smallest label among those it
    shares a value with, then that label's own label, so distances halve. Both are minima that are combined before
    the shuffle; nothing is compared within a value, however many members have it.
    """
    labels = pairs.groupBy("member").agg(F.min("member").alias("label"))
    before = None
    while True:
        best = pairs.join(labels, "member").groupBy("value").agg(F.min("label").alias("label"))
        nearest = materialize(pairs.join(best, "value").groupBy("member").agg(F.min("label").alias("label")), "group-labels")
        ahead = nearest.select(F.col("member").alias("label"), F.col("label").alias("_further"))
        labels = materialize(nearest.join(ahead, "label").select("member", F.col("_further").alias("label")), "group-labels")
        # Labels only ever fall, so equal sums mean that none has changed.
        now = labels.agg(F.sum(F.xxhash64("member", "label").cast("decimal(38,0)"))).first()[0]
        if now == before:
            return labels
        before = now
