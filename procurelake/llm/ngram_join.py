"""Documents that share most of their word sequences, by counting partial overlaps.

All word n-grams have one global order, that of their hashes, which is cut into fragments. The overlap of two
documents is counted in each fragment on its own and summed per pair. Only pairs that can reach the similarity are
counted: they must share one of the rarest n-grams at the front of the order, and a bitmap of each set bounds how much
they differ. Groups of near copies are joined through few of their members, so they never give all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelake.llm.arrow_text import slices
from procurelake.llm.components import connected_components
from procurelake.session import materialize

FRAGMENT_BITS = 3  # eight fragments
# One in so many n-grams is looked at besides those that similar documents must share one of; as many of the
# most frequent ones are then left out.
SPARE = 10
# Members of a bucket that are compared with in one task.
BLOCK = 8192
# Rows of three numbers that are sent to every task at most.
FEW = 500_000
# In each round so many times more members of a bucket are compared with the others.
GROWTH = 64


def ngrams(text: bytes | None, words: int) -> np.ndarray:
    """The hashes of the distinct word n-grams of a text, sorted. A shorter text is one n-gram, an empty one has none."""
    found = (text or b"").lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not found:
        return np.empty(0, np.uint64)
    joined, digest = b" ".join(found), xxhash.xxh3_64_intdigest
    starts = [0, *np.cumsum([len(word) + 1 for word in found]).tolist()]
    ends = starts[min(words, len(found)) :]
    return np.unique(np.array([digest(joined[a : b - 1]) for a, b in zip(starts, ends)], np.uint64))


def bitmap(grams: np.ndarray) -> bytes:
    """Bits that tell of every n-gram hash value, cut short, whether an odd number has it; four to eight bits per n-gram.

    Bitmaps of two sets differ in no more bits than the sets in n-grams. Halves laid over each other give the
    shorter bitmap of the same set.
    """
    width = 1 << max(6, (len(grams) - 1).bit_length() + 2)
    odd = np.bincount((grams & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _needed(size: Column | int, percent: int):
    """The fewest n-grams that a set must share with any set as similar as ``percent``."""
    return -((-size * percent) // 100)


def _front(size: int, percent: int) -> int:
    """How many n-grams of the global order to look at, so that similar sets share at least size // SPARE + 1 of them."""
    return min(size, size - _needed(size, percent) + size // SPARE + 1)


def ngram_sets(docs: DataFrame, words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """(row, id, text_key, size, digest, bits, front, looked_at) of every document; ``row`` is a number of its own."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            sets = [ngrams(text, words) for text in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch({
                "id": batch["id"], "text_key": batch["text_key"], "size": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                "bits": pa.array(map(bitmap, sets), pa.binary()),
                "front": pa.array([s[: _front(len(s), percent)].view(np.int64) for s in sets], pa.list_(pa.int64())),
                "looked_at": pa.array([_front(len(s), percent) for s in sets], pa.int64()),
            })

    found = _texts(docs, id_col, text_col).mapInArrow(
        work, "id long, text_key long, size long, digest binary, bits binary, front array<long>, looked_at long"
    )
    return materialize(found.withColumn("row", F.monotonically_increasing_id()), "ngram-sets")


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def rare_ngrams(sets: DataFrame, percent: int) -> DataFrame:
    """(gram, row, alone): n-grams of which two similar sets share at least one.

    Of the n-grams at the front of a set, the most frequent ones are left out, as many as similar sets share in
    excess of one. ``alone`` is the part of its front that no other set has.
    """
    grams = sets.select("row", F.explode("front").alias("gram"))
    often = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    shared = grams.join(often, "gram").join(sets.select("row", "size", "looked_at"), "row")
    own = Window.partitionBy("row")
    alone = F.col("looked_at") - F.count(F.lit(1)).over(own)
    place = alone + F.row_number().over(own.orderBy("sets", "gram"))
    left_out = F.expr(f"cast(ceil(size * {percent} / 100.0) as long) div {SPARE}")
    return shared.select(
        "gram", "row", (alone / F.col("looked_at")).alias("alone"), (place <= F.col("looked_at") - left_out).alias("kept")
    ).where("kept").drop("kept")


def buckets(rare: DataFrame) -> DataFrame:
    """(gram, row, members, turn): sets that share an n-gram, without n-grams that the same sets share.

    ``turn`` is the round in which a set is compared with all others of its bucket that have the same or a later one:
    first the set with most in common with others, then ever more.
    """
    groups = rare.groupBy("gram").agg(
        F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("row")).alias("x"),
        F.bit_xor(F.xxhash64("row", F.lit(1))).alias("y"), F.min(F.struct("alone", "row")).alias("centre"),
    ).where("members > 1")
    groups = groups.groupBy("members", "x", "y").agg(F.min(F.struct("gram", "centre.row")).alias("one")).select(
        "members", F.col("one.gram").alias("gram"), F.col("one.row").alias("centre")
    )
    share = (F.pmod(F.xxhash64("row", F.lit(2)), F.lit(1 << 20)) + 1) / (1 << 20)
    later = F.greatest(F.lit(1), F.ceil(F.log(share * F.col("members")) / math.log(GROWTH))).cast("int")
    return rare.select("gram", "row").join(groups, "gram").select(
        "gram", "row", "members", F.when(F.col("row") == F.col("centre"), 0).otherwise(later).alias("turn")
    )


class _Held:
    """The members of one bucket, by the width of their bitmaps."""

    def __init__(self, rows: list[tuple]):
        by_width: dict[int, list[tuple]] = {}
        for row in rows:
            by_width.setdefault(len(row[3]), []).append(row)
        self.groups = {
            width: (*(np.array(column, np.int64) for column in list(zip(*some))[:3]),
                    np.frombuffer(b"".join(row[3] for row in some), np.uint64).reshape(len(some), -1))
            for width, some in by_width.items()
        }

    def close_to(self, row: int, group: int, size: int, bits: bytes, percent: int) -> list[tuple[int, int]]:
        """(row, size) of the members of other groups that can be as similar as ``percent``."""
        found = []
        for width in (len(bits) // 2, len(bits), 2 * len(bits)):
            if width not in self.groups:
                continue
            rows, groups, sizes, theirs = self.groups[width]
            fits = np.flatnonzero(
                (groups != group) & (100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size))
            )
            own, theirs = np.frombuffer(bits, np.uint64), theirs[fits]
            if width < len(bits):
                own = own[: len(own) // 2] ^ own[len(own) // 2 :]
            elif width > len(bits):
                theirs = theirs[:, : len(own)] ^ theirs[:, len(own) :]
            apart = np.bitwise_count(theirs ^ own).sum(1, dtype=np.int64)
            both = sizes[fits] + size
            near = fits[apart <= both - 2 * -(-both * percent // (100 + percent))]
            found += zip(rows[near].tolist(), sizes[near].tolist())
        return found


def possible_pairs(members: DataFrame, turn: int, percent: int) -> DataFrame:
    """(a, b, size_a, size_b): pairs of ``members`` (gram, row, members, turn, component, size, bits) to be counted.

    Only sets of different components are compared. A large bucket is held in parts by several tasks.
    """
    own = F.col("turn") == turn
    parts = F.ceil(F.col("members") / BLOCK).cast("int")
    part = F.pmod(F.xxhash64("row"), parts).cast("int")
    columns = ("row", "component", "size", "bits", "turn")
    held = members.select("gram", part.alias("part"), F.lit(False).alias("asks"), *columns)
    asking = members.where(own).select("gram", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.lit(True).alias("asks"), *columns)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, rows, held = None, [], None
        for batch in batches:
            pairs = []
            for gram, part, asks, *row, its_turn in zip(*(column.to_pylist() for column in batch.columns)):
                if cell != (gram, part):
                    cell, rows, held = (gram, part), [], None
                if not asks:
                    rows.append((*row, its_turn))
                    continue
                held = held or _Held(rows)
                pairs += [(row[0], other, row[2], size) for other, size in held.close_to(*row, percent)]
            columns = zip(*pairs) if pairs else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "size_a", "size_b"])

    cells = held.unionByName(asking).repartition("gram", "part").sortWithinPartitions("gram", "part", "asks")
    pairs = cells.mapInArrow(work, "a long, b long, size_a long, size_b long")
    swap = F.col("a") > F.col("b")
    return pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
        F.when(swap, F.col("size_b")).otherwise(F.col("size_a")).alias("size_a"),
        F.when(swap, F.col("size_a")).otherwise(F.col("size_b")).alias("size_b"),
    ).distinct()


def fragments(docs: DataFrame, wanted: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """(row, fragment, grams): the n-grams of the ``wanted`` sets (row, id, text_key), cut by the global order."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.arange(1, 1 << FRAGMENT_BITS, dtype=np.uint64) << np.uint64(64 - FRAGMENT_BITS)
        for batch in slices(batches, "text", 1 << 20):
            rows, numbers, grams = [], [], []
            for row, text in zip(batch["row"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                found = ngrams(text, words)
                for number, part in enumerate(np.split(found, np.searchsorted(found, edges))):
                    if len(part):
                        rows.append(row), numbers.append(number), grams.append(part.view(np.int64))
            yield pa.record_batch({
                "row": pa.array(rows, pa.int64()), "fragment": pa.array(numbers, pa.int32()), "grams": pa.array(grams, pa.list_(pa.int64())),
            })

    texts = _texts(docs, id_col, text_col).withColumnRenamed("id", "_id")
    same = F.col("_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("text_key"))
    wanted = materialize(wanted, "sets-to-compare")
    if wanted.count() <= FEW:
        wanted = F.broadcast(wanted)  # so that no text moves
    chosen = texts.withColumnRenamed("text_key", "key").join(wanted, same).select("row", "text")
    return materialize(chosen.mapInArrow(work, "row long, fragment int, grams array<long>"), "ngram-fragments")


def similar(pairs: DataFrame, cut: DataFrame, percent: int) -> DataFrame:
    """The pairs whose overlaps, counted fragment by fragment, add up to the similarity."""
    first = cut.select(F.col("row").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    second = cut.select(F.col("row").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    # A document that comes twice, with its id, has each fragment twice.
    partial = pairs.join(first, "a").join(second, ["b", "fragment"]).groupBy("a", "b", "size_a", "size_b", "fragment").agg(
        F.max(overlap).alias("overlap")
    )
    return partial.groupBy("a", "b", "size_a", "size_b").agg(F.sum("overlap").alias("overlap")).where(
        f"100 * overlap >= {percent} * (size_a + size_b - overlap)"
    ).select("a", "b")


def similar_documents(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Documents are linked if at least ``percent`` percent of the distinct word n-grams of both are in both.
    component_id is the smallest id reachable over links. Words are what ASCII white space separates, A-Z
    lower-cased; a text with fewer than ``words`` words is one n-gram. Null, empty and blank texts have none and are
    linked with nothing. Rows that repeat an id are returned as often as they come, each with its own text's component.
    An empty table gives an empty result, and other columns are ignored.
    """
    sets = ngram_sets(docs, words, percent, id_col, text_col)
    # Equal sets are one: the row with the smallest number stands for all.
    classes = materialize(
        sets.where("size > 0").groupBy("digest").agg(F.min("row").alias("row"), F.min("id").alias("first_id")), "ngram-classes"
    )
    rare = rare_ngrams(sets, percent).join(classes.select("row"), "row", "left_semi")
    together = materialize(buckets(materialize(rare, "rare-ngrams")), "ngram-buckets")
    members = together.join(sets.select("row", "size", "bits"), "row")
    wanted = sets.join(together.select("row").distinct(), "row", "left_semi").select("row", "id", "text_key")
    cut = fragments(docs, wanted, words, id_col, text_col)

    links, found = None, together.select(F.col("row").alias("node"), F.col("row").alias("component")).limit(0)
    for turn in range((together.agg(F.max("turn")).first()[0] or 0) + 1):
        placed = members.where(F.col("turn") >= turn).join(found, F.col("row") == F.col("node"), "left").withColumn(
            "component", F.coalesce("component", "row")
        )
        new = materialize(similar(possible_pairs(placed, turn, percent), cut, percent), "ngram-links")
        if new.isEmpty():
            continue
        links = new if links is None else links.unionByName(new)
        found = materialize(connected_components(links), "ngram-components")

    placed = classes.join(found, F.col("row") == F.col("node"), "left").withColumn("component", F.coalesce("component", "row"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "component").select("digest", "component_id")
    return sets.join(named, "digest", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )
