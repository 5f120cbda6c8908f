"""Repeated passages, found by cutting texts into content-defined chunks.

A gear hash rolls over each text, and the text is cut where the hashes of its words say so, not at fixed places.
Words that are inserted or left out thus change only the chunks around them, and copies of a passage are cut
alike wherever they stand. Chunks are compared by digest. Around those that occur twice, the words themselves are
compared, so that a passage is cut out whole, up to its first and last word. The first copy stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.llm.arrow_text import slices
from procurelake.session import materialize

WINDOW = 32  # bytes that a 32-bit gear hash remembers
GEAR = np.array([xxhash.xxh32_intdigest(bytes([byte]), 1) for byte in range(256)], np.uint32)
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
MIX = 0x9E3779B97F4A7C15
PLACE = np.uint64(2**24 - 1)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash h = 2h + GEAR[byte] after every byte, by doubling the bytes summed up."""
    hashes = GEAR[data]
    width = 1
    while width < WINDOW:
        hashes[width:] += hashes[:-width] << np.uint32(width)
        width *= 2
    return hashes


def word_places(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and end, words being what white space separates."""
    solid = ~SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    return edges[::2], edges[1::2]


class Chunks(NamedTuple):
    """Chunks of texts whose words are numbered on from text to text, and the windows of words that hold them."""

    first: np.ndarray  # first word of each window
    at: np.ndarray  # a chunk that lies within each window
    owner: np.ndarray  # the text that each chunk is in
    start: np.ndarray  # first word of each chunk
    stop: np.ndarray  # word after the last one
    digest: np.ndarray
    following: np.ndarray  # 32 bits of the next chunk's digest, or 0; few bits, as each of them is shuffled


def cut_chunks(texts: list[bytes], least_words: int) -> Chunks:
    """Chunks of ``texts``, so short that each window of ``least_words`` words holds one.

    A text is cut before the words whose hash is the smallest of ``near`` in a row. A chunk goes on to the end
    of the words that the next cut depends on. Both cuts of the chunk that belongs to a window depend on words of
    that window alone, so equal windows hold equal chunks.
    """
    data = b" ".join(texts)
    starts, ends = word_places(data)
    if len(starts) < least_words:
        return Chunks(*(np.empty(0, np.int64) for _ in range(7)))
    rolled = np.concatenate([np.zeros(1, np.uint32), gear_hashes(np.frombuffer(data, np.uint8))])
    sizes = (ends - starts).astype(np.uint32)
    before = np.where(sizes < WINDOW, rolled[starts] << np.minimum(sizes, WINDOW - 1), 0)
    grams = (rolled[ends] - before.astype(np.uint32)).astype(np.uint64)
    for long in np.flatnonzero(sizes >= WINDOW):
        grams[long] = xxhash.xxh32_intdigest(data[starts[long] : ends[long]])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * np.cumprod(np.full(len(grams), MIX, np.uint64)))])
    width = 1
    while 8 * width <= least_words:
        grams = grams[:-width] * np.uint64(pow(MIX, width, 2**64)) + grams[width:]
        width *= 2
    grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(MIX)
    grams ^= grams >> np.uint64(29)
    # The upper bits are compared; the lower ones tell the place, and let the first of equal ones win.
    order = (grams & ~PLACE) | (np.arange(len(grams), dtype=np.uint64) & PLACE)
    near, covered = (least_words - width + 1) // 2, 1
    while covered < near:
        step = min(covered, near - covered)
        order = np.minimum(order[:-step], order[step:])
        covered += step
    owner = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), starts, "right")
    inside = np.flatnonzero(owner[: len(order)] == owner[near + width - 2 :])
    cuts = inside + (((order[inside] & PLACE).astype(np.int64) - inside) & int(PLACE))
    new = np.diff(cuts, prepend=-1) != 0
    first = np.flatnonzero(owner[: len(owner) - least_words + 1] == owner[least_words - 1 :])
    used, at = np.unique((np.cumsum(new) - 1)[np.searchsorted(inside, first)], return_inverse=True)
    cuts = cuts[new]
    start, stop = cuts[used], cuts[used + 1] + width
    back = np.cumprod(np.full(len(starts), pow(MIX, -1, 2**64), np.uint64))
    digest = (sums[stop] - sums[start]) * back[start]
    following = np.where(np.append(owner[start[1:]] == owner[start[:-1]], False), np.roll(digest, -1) >> np.uint64(32), 0)
    return Chunks(first, at, owner[start], start, stop, digest.view(np.int64), following.astype(np.uint32).view(np.int32))


def _chunks(docs: DataFrame, least_words: int) -> DataFrame:
    """(key, chunk, following) for each chunk of ``docs`` (key, text)."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            found = cut_chunks(batch["text"].cast(pa.binary()).fill_null(b"").to_pylist(), least_words)
            yield pa.record_batch({
                "key": batch["key"].take(pa.array(found.owner)), "chunk": found.digest, "following": found.following,
            })

    return docs.mapInArrow(work, "key long, chunk long, following int")


def _spans(found: Chunks, shared: pa.StructArray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, windows) of what is to be compared: single windows, and chains of them.

    Two neighbouring chunks are linked if the first is always followed by the second, and both occur equally
    often. Then neither occurs without the other, so all windows within linked chunks have their copies in the
    same places, and are compared as one.
    """
    known, which = np.unique(shared.field("chunk").to_numpy(), return_index=True)
    if not len(known) or not len(found.start):
        return tuple(np.empty(0, np.int64) for _ in range(3))
    # A chunk that one text shares is shared wherever it is found.
    near = np.minimum(np.searchsorted(known, found.digest), len(known) - 1)
    held = known[near] == found.digest
    times = np.where(held, shared.field("n").to_numpy()[which][near], 0)
    steady = held & shared.field("steady").to_numpy(zero_copy_only=False)[which][near]
    linked = steady[:-1] & (times[:-1] == times[1:]) & (found.owner[:-1] == found.owner[1:])
    chain = np.cumsum(np.concatenate([[True], ~linked])) - 1
    heads = np.flatnonzero(np.diff(chain, prepend=-1))
    tails = np.append(heads[1:], len(chain)) - 1
    begin, last = found.start[heads], found.stop[tails] - least_words
    whole = held[heads] & (last >= begin)
    of = chain[found.at]
    single = held[found.at] & ~((found.first >= begin[of]) & (found.first <= last[of]))
    return (
        np.concatenate([found.owner[heads][whole], found.owner[found.at][single]]),
        np.concatenate([begin[whole], found.first[single]]),
        np.concatenate([(last - begin + 1)[whole], np.ones(single.sum(), np.int64)]),
    )


def _windows(docs: DataFrame, least_words: int) -> DataFrame:
    """(id, key, place, windows, digest) of the windows of ``docs`` (id, key, text, chunks) that hold shared chunks.

    ``place`` is the number of the first word, ``windows`` how many windows follow each other from there. White
    space doesn't count for the digest.
    """

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            owner, first, windows = _spans(cut_chunks(texts, least_words), batch["chunks"].flatten(), least_words)
            words = [text.split() for text in texts]
            before = np.cumsum([0, *map(len, words)])
            plain = b" ".join(word for text in words for word in text)
            starts = np.cumsum([0, *(len(word) + 1 for text in words for word in text)])
            spans = zip(starts[first].tolist(), (starts[first + windows + least_words - 1] - 1).tolist())
            rows = pa.array(owner)
            yield pa.record_batch({
                "id": batch["id"].take(rows), "key": batch["key"].take(rows),
                "place": (first - before[owner]).astype(np.int32), "windows": windows.astype(np.int32),
                "digest": pa.array([xxhash.xxh3_128_digest(plain[a:b]) for a, b in spans], pa.binary()),
            })

    return docs.mapInArrow(work, "id long, key long, place int, windows int, digest binary")


def _runs(places: list[dict], data: bytes, least_words: int) -> list[tuple[int, int]]:
    """The repeated windows as passages in bytes, each with the white space after it."""
    if not places:
        return []
    starts = [*word_places(data)[0].tolist(), len(data)]
    starts[0] = 0
    runs: list[list[int]] = []
    for place, windows in sorted((p["place"], p["windows"]) for p in places):
        stop = place + windows - 1 + least_words
        if runs and place <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], stop)
        else:
            runs.append([place, stop])
    return [(starts[a], starts[b]) for a, b in runs]


def without_repeats(
    docs: DataFrame, least_words: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with repeated passages cut out of the text, and what was cut in ``removed``.

    ``removed`` lists (start, length) in characters of the old text. A passage is cut out, from its first to
    its last word, if each ``least_words`` consecutive words of it also stand in a text with a smaller id, or
    further to the front in the same text without overlapping. So the first copy of everything stays, and
    shorter phrases are left alone. White space may differ between copies. A document that repeats others
    entirely keeps its row, with an empty text. A null text stays null. A null id counts as the smallest.
    Rows that repeat both id and text count as one document. All other columns are returned as they are, but for
    one called ``removed``, which is replaced.
    """
    if least_words < 2:
        raise ValueError("a passage has at least two words")
    docs = docs.drop("removed")
    key = lambda: F.xxhash64(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), key().alias("key"), F.col(text_col).cast("string").alias("text")
    )
    chunks = _chunks(texts.select("key", "text"), least_words)
    # Counts per key are written before they are joined. Spark can then split the join of a key that very many
    # texts share; it can't where the join goes on in the stage that counted.
    twice = materialize(
        chunks.groupBy("chunk")
        .agg(F.count(F.lit(1)).alias("n"), F.min("following").alias("least"), F.max("following").alias("most"))
        .where("n > 1").select("chunk", "n", F.expr("least = most and least <> 0").alias("steady")),
        "chunk-counts",
    )
    # Written before the texts are shuffled, so that the far larger shuffles of all chunks can go.
    shared = materialize(
        chunks.select("key", "chunk").join(twice, "chunk")
        .groupBy("key").agg(F.collect_set(F.struct("chunk", "n", "steady")).alias("chunks")),
        "shared-chunks",
    )
    windows = materialize(_windows(texts.join(shared, "key"), least_words), "repeated-windows")
    first = materialize(
        windows.groupBy("digest").agg(F.min(F.struct("id", "key", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("digest", "first"),
        "first-windows",
    )
    repeated = materialize(
        windows.join(first, "digest").where(f"key <> first.key or place >= first.place + {int(least_words)}")
        .groupBy("key").agg(F.collect_set(F.struct("place", "windows")).alias("repeated")),
        "repeated-places",
    )
    taken = "".join(docs.columns).lower()  # no column is called like the two together
    of, places = f"of_{taken}", f"places_{taken}"
    marked = docs.join(repeated.toDF(of, places), key() == F.col(f"`{of}`"), "left").drop(of)
    target = docs.withColumn("removed", F.expr("cast(null as array<struct<start:int,length:int>>)")).schema
    at = docs.columns.index(text_col)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            texts, removed = batch[text_col].to_pylist(), []
            for row, found in enumerate(batch[places].to_pylist()):
                data = (texts[row] or "").encode()
                runs = _runs(found or [], data, least_words)
                removed.append([
                    {"start": len(data[:a].decode()), "length": len(data[a:b].decode())} for a, b in runs
                ])
                if runs:
                    kept = zip([0, *(b for _, b in runs)], [*(a for a, _ in runs), len(data)])
                    texts[row] = b"".join(data[a:b] for a, b in kept).decode()
            columns = list(batch.drop_columns(places).columns)
            columns[at] = pa.array(texts, columns[at].type)
            kind = pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32()}))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, kind)], target.names)

    return marked.mapInArrow(work, target)
