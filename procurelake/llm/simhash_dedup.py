"""Near-duplicate documents by 64-bit similarity fingerprints compared in bit planes.

A fingerprint bit is the majority of that bit over the hashes of all word shingles, so similar texts
differ in few bits. Fingerprints within the distance limit are linked, and links are followed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.llm.arrow_text import slices
from procurelake.llm.components import connected_components
from procurelake.session import materialize

BITS = 64
HASH_SEED = 42
# Fingerprints compared in one block; a larger bucket is compared block against block.
BLOCK = 8192


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text; 0 for a null text or one without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.concatenate([[0], np.cumsum([len(w) + 1 for w in words])])
    shingles = max(1, len(words) - shingle_words + 1)
    ends = starts[min(shingle_words, len(words)) :] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:shingles].tolist(), ends.tolist())], "<u8"
    )
    counts = np.zeros(BITS, np.int64)
    for at in range(0, shingles, 1 << 16):
        part = hashes[at : at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every row, the fingerprint as a signed long holding the 64 bits."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            marks = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(marks.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(work, "id long, fingerprint long")


def close_pairs(marks: np.ndarray, buckets: np.ndarray, distance: int, labels: np.ndarray) -> None:
    """Give rows of one bucket that are linked within ``distance`` bits a common label, in place.

    ``buckets`` is sorted. Bit plane k holds bit k of all rows as one long integer, so XOR with the
    plane shifted by s compares every row with the row s places on. Carry-save counters add these
    differences up for all rows at once and stick at distance + 1; when every row has passed the
    distance, the remaining planes are skipped.
    """
    columns = np.unpackbits(marks.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = [int.from_bytes(np.packbits(columns[:, k], bitorder="little").tobytes(), "little") for k in range(BITS)]
    width = (distance + 1).bit_length()
    start = 2**width - 1 - distance  # counters start here, so that they overflow just past the distance
    n = len(marks)
    for shift in range(1, n):
        together = buckets[shift:] == buckets[:-shift]
        if not together.any():
            break
        rows = int.from_bytes(np.packbits(together, bitorder="little").tobytes(), "little")
        counters = [rows if start >> k & 1 else 0 for k in range(width)]
        near = rows
        for plane in planes:
            carry = (plane ^ (plane >> shift)) & near
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            near ^= carry
            if not near:
                break
        if near:
            hits = np.frombuffer(near.to_bytes((n + 7) // 8, "little"), np.uint8)
            first = np.flatnonzero(np.unpackbits(hits, bitorder="little", count=n - shift))
            _join(labels, first, first + shift)


def _join(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the labels of linked rows: only links between different labels cost more than a comparison."""

    def root(i: int) -> int:
        while labels[i] != i:
            labels[i] = labels[labels[i]]
            i = labels[i]
        return i

    apart = labels[left] != labels[right]
    for i, j in zip(left[apart].tolist(), right[apart].tolist()):
        i, j = root(i), root(j)
        labels[max(i, j)] = min(i, j)
    if apart.any():
        _flatten(labels)


def _flatten(labels: np.ndarray) -> None:
    while not np.array_equal(up := labels[labels], labels):
        labels[:] = up


def _pieces(distance: int, rows: int) -> int:
    """How many pieces to cut the bits into.

    With p pieces, fingerprints within d bits agree in at least p - d of them. More pieces give longer
    keys but more of them; the smallest p whose keys outnumber the rows keeps buckets small at any
    size. Every choice finds every pair.
    """
    pieces = distance + 1
    while pieces < 2 * distance and (pieces - distance) * (BITS // pieces) < rows.bit_length():
        pieces += 1
    return pieces


def near_links(marks: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) with the same connected groups as all pairs within ``distance`` bits.

    ``marks`` holds distinct fingerprints. Every pair within the distance shares a key, and so a bucket; a
    bucket ties each of its linked fingerprints to the first of its group, and returns no pairs besides. A bucket over BLOCK rows is split into parts, and
    every two parts meet in a cell of their own, so that no task gets the whole bucket.
    """
    rows = marks.count()
    count = _pieces(distance, max(rows, 1))
    edges = [BITS * i // count for i in range(count + 1)]
    piece = [
        F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1 if b - a < BITS else -1))
        for a, b in zip(edges, edges[1:])
    ]
    keys = [F.xxhash64(F.lit(n), *chosen) for n, chosen in enumerate(combinations(piece, count - distance))]
    keyed = marks.select("fingerprint", F.explode(F.array(*keys)).alias("bucket"))
    large = keyed.groupBy("bucket").count().where(F.col("count") > 1)
    parts = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64(F.lit(1), "fingerprint"), F.col("parts")).cast("int")
    # Cell (i, j) holds the rows of parts i and j.
    cells = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least("own", other), F.greatest("own", other))
    )
    dealt = (
        keyed.join(large.select("bucket", parts.alias("parts")), "bucket")
        .withColumn("own", own)
        .select("fingerprint", "bucket", F.explode(cells).alias("parts"))
        .select("fingerprint", F.xxhash64("bucket", "parts").alias("cell"))
    )

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.empty(0, np.int64), np.empty(0, np.int64))
        for batch in batches:
            cell, mark = (
                np.concatenate([old, batch.column(k).to_numpy()]) for old, k in zip(held, ("cell", "fingerprint"))
            )
            if not len(cell):
                continue
            cut = int(np.searchsorted(cell, cell[-1]))  # the last cell may go on in the next batch
            held = (cell[cut:], mark[cut:])
            yield linked(cell[:cut], mark[:cut])
        yield linked(*held)

    def linked(cell: np.ndarray, mark: np.ndarray) -> pa.RecordBatch:
        labels = np.arange(len(mark))
        if len(mark) > 1:
            close_pairs(mark, cell, distance, labels)
        tied = np.flatnonzero(labels != np.arange(len(mark)))
        return pa.RecordBatch.from_arrays([pa.array(mark[tied]), pa.array(mark[labels[tied]])], ["a", "b"])

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(work, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    component_id is the smallest id reachable over links of at most ``distance`` differing bits.
    Shingles run over words split at ASCII white space, A-Z lower-cased; a text with fewer words is one
    shingle. Null, empty and blank texts have fingerprint 0 and are linked like any other. Rows that
    repeat an id are returned as often as they come. An empty table gives an empty result, and other
    columns are ignored.
    """
    marked = materialize(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    classes = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    links = near_links(classes.select("fingerprint"), distance)
    first = classes.select(F.col("fingerprint").alias("a"), F.col("first_id").alias("ida"))
    second = classes.select(F.col("fingerprint").alias("b"), F.col("first_id").alias("idb"))
    by_id = links.join(first, "a").join(second, "b").select(F.col("ida").alias("a"), F.col("idb").alias("b"))
    found = connected_components(by_id)
    named = (
        classes.join(found, classes.first_id == found.node, "left")
        .select("fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    )
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
