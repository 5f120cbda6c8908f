"""Benchmark passages in training texts, found by winnowed fingerprints.

Of every SPAN consecutive words, the smallest hash of the GRAM-word sequences in them is kept, in
documents and benchmark items alike. Two texts that share SPAN words therefore share a fingerprint.
Shared fingerprints are extended to the windows around them, whose exact words decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.session import materialize

SPAN = 10
GRAM = 5
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Runs of digits, a-z and non-ASCII characters, after lower-casing A-Z; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _located_grams(size: int) -> Column:
    """A long for each position of column ``words``: the hash of ``size`` words, then the position."""
    gram = lambda word, i: F.hash(word, *(F.get("words", i + k) for k in range(1, size)))
    located = F.transform("words", lambda word, i: F.shiftleft(gram(word, i).cast("long"), 32) + i)
    return F.slice(located, 1, F.greatest(F.size("words") - (size - 1), F.lit(0)))


def _winnowed(span: int, gram: int) -> Column:
    """The smallest of every ``span - gram + 1`` consecutive values of column ``grams``, without repeats."""
    window = span - gram + 1
    smallest = F.transform("grams", lambda g, i: F.least(g, *(F.get("grams", i + k) for k in range(1, window))))
    return F.array_distinct(F.slice(smallest, 1, F.greatest(F.size("grams") - (window - 1), F.lit(0))))


def _fingerprints(texts: DataFrame, span: int, gram: int) -> DataFrame:
    """(id, located): winnowed fingerprints of ``texts`` (id, words)."""
    return (
        texts.select("id", "words", _located_grams(gram).alias("grams"))
        .select("id", F.explode(_winnowed(span, gram)).alias("located"))
    )


def _hash_of(located: str) -> Column:
    return F.shiftright(located, 32).cast("int")


def _position_of(located: str) -> Column:
    return F.col(located).bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")


def _passage(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start + 1, length), " ")


def _passages(items: DataFrame, span: int) -> DataFrame:
    """(item, length, passage): every window of ``span`` words of an item, or the whole of a shorter one."""
    length = F.least(F.size("words"), F.lit(span))
    starts = F.sequence(F.lit(0), F.size("words") - length)
    windows = F.array_distinct(F.transform(starts, lambda start: _passage(start, length)))
    return items.select(F.col("id").alias("item"), length.alias("length"), F.explode(windows).alias("passage"))


def _hits(texts: DataFrame, items: DataFrame, short: list[int], span: int, gram: int) -> DataFrame:
    """(id, position, length): where ``texts`` share a fingerprint with an item of that window length."""

    def matching(located: DataFrame, prints: DataFrame, length: int) -> DataFrame:
        marks = materialize(prints.select(_hash_of("located").alias("mark")).distinct(), "benchmark-fingerprints")
        return located.join(marks, _hash_of("located") == marks.mark, "left_semi").select(
            "id", _position_of("located").alias("position"), F.lit(length).alias("length")
        )

    found = matching(
        _fingerprints(texts, span, gram), _fingerprints(items.where(F.size("words") >= span), span, gram), span
    )
    for length in short:  # too short to winnow: every sequence is compared with the item's first words
        size = min(length, gram)
        whole = items.where(F.size("words") == length)
        first = whole.select(_located_grams(size).alias("grams")).select(F.col("grams")[0].alias("located"))
        every = texts.select("id", F.explode(_located_grams(size)).alias("located"))
        found = found.unionByName(matching(every, first, length))
    return found


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    span: int = SPAN,
    gram: int = GRAM,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(id, n_words, hits, items) for every row of ``docs``.

    ``hits`` lists the (start, length) windows of the text that also stand in a benchmark item, by word
    position; ``items`` lists the ids of those items. A window is ``span`` consecutive words of an item,
    or the whole of a shorter item. Null and wordless texts have no windows, and an empty benchmark
    leaves both lists empty. An item without an id marks words but is not listed. Every row
    has the hits of its own text, also if its id is null or repeated. Other columns are ignored.
    """
    # The id alone may be null or repeated; rows that share id and text share their hits anyway.
    raw = docs.select(
        F.col(id_col).alias("own_id"), F.xxhash64(id_col, text_col).alias("id"), F.col(text_col).alias("text")
    )
    texts = raw.select("id", words(F.col("text")).alias("words"))
    items = benchmark.select(F.col(item_col).alias("id"), words(F.col(item_text_col)).alias("words"))
    passages = materialize(_passages(items.where(F.size("words") > 0), span), "benchmark-passages")
    # At most span - 1 lengths.
    short = sorted(r.length for r in passages.where(F.col("length") < span).select("length").distinct().collect())
    shared = materialize(
        _hits(texts, items, short, span, gram)
        .groupBy("id")
        .agg(F.collect_set(F.struct("position", "length")).alias("shared")),
        "fingerprint-hits",
    )

    def around(hit: Column) -> Column:
        """The windows that a shared fingerprint can lie in, each as one long; a short item's window starts at it."""
        before = F.when(hit.length < span, 0).otherwise(span - gram)
        starts = F.sequence(F.greatest(hit.position - before, F.lit(0)), hit.position)
        return F.transform(starts, lambda start: F.shiftleft(start.cast("long"), 32) + hit.length)

    # Longs are told apart by hashing; structs would be compared pair by pair.
    distinct = F.array_distinct(F.flatten(F.transform("shared", around)))
    windows = F.filter(
        F.transform(distinct, lambda both: F.struct(
            F.shiftright(both, 32).cast("int").alias("start"),
            both.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("length"),
        )),
        lambda w: w.start + w.length <= F.size("words"),
    )
    spread = (
        raw.join(shared, "id")
        .select("id", "shared", words(F.col("text")).alias("words"))
        .select("id", F.explode(F.transform(windows, lambda w: F.struct(
            w.alias("hit"), w.length.alias("length"), _passage(w.start, w.length).alias("passage")
        ))).alias("window"))
        .select("id", "window.*")
    )
    confirmed = (
        spread.join(passages, ["length", "passage"])
        .groupBy("id")
        .agg(F.collect_set("hit").alias("hits"), F.collect_set("item").alias("items"))
    )
    return (
        raw.select("own_id", "id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
        .join(confirmed, "id", "left")
        .select(
            F.col("own_id").alias(id_col),
            "n_words",
            F.coalesce("hits", F.array().cast("array<struct<start:int,length:int>>")).alias("hits"),
            F.coalesce("items", F.array().cast(passages.schema["item"].dataType.simpleString().join(["array<", ">"])))
            .alias("items"),
        )
    )


def covered_words(hits: Column) -> Column:
    """How many words the windows in ``hits`` cover together."""
    step = lambda so_far, hit: F.struct(
        (so_far.total + F.greatest(hit.start + hit.length - F.greatest(so_far.end, hit.start), F.lit(0)))
        .cast("long").alias("total"),
        F.greatest(so_far.end, hit.start + hit.length).alias("end"),
    )
    zero = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(hits), zero, step, lambda so_far: so_far.total)
