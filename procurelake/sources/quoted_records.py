"""Records of comma-separated text files, read by many tasks although quoted values may hold line breaks.

Spark divides a large file into blocks of lines. Whether a block begins within a quoted value depends on the text before
it, so the files are read twice: first to see what each block does to a value that is open or not where it begins, then to
put the lines of each block together. Records that reach over several blocks are joined from their pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# From the start of a field to the end of a line that leaves a quoted value open. A quote opens a value only as its first
# character; text between a closing quote and the next comma belongs to the value.
_LEFT_OPEN = r'(?:(?:"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*)?,)*"(?:[^"]|"")*\z'
FROM_CLOSED = "^" + _LEFT_OPEN
FROM_OPEN = r'^(?:[^"]|"")*(?:\z|"(?:[^",][^,]*)?,' + _LEFT_OPEN + ")"


@contextmanager
def same_blocks(spark: SparkSession) -> Iterator[None]:
    """Keep Spark dividing the same files into the same blocks, also if executors come or go meanwhile."""
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    spark.conf.set(name, before or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.Array, np.ndarray, np.ndarray]]:
    """Each batch's lines by their block (path, start), and whether a value is open after each line.

    The first array holds for a value that is not open before the line, the second for one that is.
    """
    for batch in batches:
        path, start, lines = batch.columns
        closed, opened = (
            pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False) for pattern in (FROM_CLOSED, FROM_OPEN)
        )
        other = pc.or_(pc.not_equal(path[1:], path[:-1]), pc.not_equal(start[1:], start[:-1]))
        cuts = [0, *(np.flatnonzero(other.to_numpy(zero_copy_only=False)) + 1).tolist(), len(lines)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield (path[a].as_py(), start[a].as_py()), lines[a:b], closed[a:b], opened[a:b]


def _open_after(closed: np.ndarray, opened: np.ndarray, before: bool) -> np.ndarray:
    """Whether a value is open after each line, if that is ``before`` ahead of the first."""
    settled = np.maximum.accumulate(np.where(closed == opened, np.arange(len(closed)), -1))  # the last line that decides alone
    turns = np.cumsum(closed & ~opened)
    known = settled >= 0
    return np.where(known, closed[settled], before) ^ ((turns - np.where(known, turns[settled], 0)) % 2 == 1)


def _block_effects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(path, start, closed, opened): whether a value is open after each block, by whether one was before it."""
    found: dict[tuple[str, int], tuple[bool, bool]] = {}
    for block, _, closed, opened in _stretches(batches):
        found[block] = tuple(bool(_open_after(closed, opened, x)[-1]) for x in found.get(block, (False, True)))
    rows = [(*block, *ends) for block, ends in found.items()]
    yield pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.bool_(), pa.bool_()))],
        ["path", "start", "closed", "opened"],
    )


def _joined(
    batches: Iterable[pa.RecordBatch], open_before: dict[tuple[str, int], bool], line_end: str
) -> Iterator[pa.RecordBatch]:
    """(path, start, begins, text) of every record but the files' first ones.

    ``begins`` is NULL for whole records. Else ``text`` is a piece: the one that begins the record, or a later one.
    """
    def rows(block: tuple[str, int], begins: bool | None, texts: pa.Array) -> pa.RecordBatch:
        n = len(texts)
        columns = [pa.repeat(pa.scalar(block[0], pa.string()), n), pa.repeat(pa.scalar(block[1], pa.int64()), n)]
        columns += [pa.repeat(pa.scalar(begins, pa.bool_()), n), texts]
        return pa.RecordBatch.from_arrays(columns, ["path", "start", "begins", "text"])

    def one(lines: list[pa.Array]) -> pa.Array:
        whole = pa.concat_arrays(lines)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(whole)], pa.int32()), whole), line_end.encode())

    now, rest, is_open, continues = None, [], False, False
    for block, lines, closed, opened in _stretches(batches):
        if block != now:
            if rest:
                yield rows(now, not continues, one(rest))
            now, rest, is_open, first = block, [], open_before[block], block[1] == 0
            continues = is_open
        after = _open_after(closed, opened, is_open)
        is_open = bool(after[-1])
        ends = np.flatnonzero(~after) + 1
        if not len(ends):
            rest.append(lines)
            continue
        ends += sum(map(len, rest))
        lines = pa.concat_arrays([*rest, lines])
        rest = [lines[int(ends[-1]):]] if ends[-1] < len(lines) else []
        if continues:
            yield rows(block, False, one([lines[: int(ends[0])]]))
        skipped = int(continues or first)
        continues = first = False
        if len(ends) == len(lines):
            texts = lines[skipped:]
        else:
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            texts = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), line_end.encode())[skipped:]
        yield rows(block, None, texts)
    if rest:
        yield rows(now, not continues, one(rest))


def read_records(spark: SparkSession, paths: list[str], line_end: str) -> DataFrame:
    """(path, text) of every record of the files, without their first ones, which name the columns.

    Empty lines between records are left out. Call this and run what it returns within ``same_blocks``.
    """
    lines = spark.read.text(paths, lineSep=line_end).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
        F.col("value").cast("binary").alias("value"),
    )
    effects = lines.mapInArrow(_block_effects, "path string, start long, closed boolean, opened boolean").collect()
    open_before, last, is_open, any_divided = {}, None, False, False
    for path, start, closed, opened in sorted(effects):  # a row for each block
        is_open = is_open and path == last
        open_before[path, start] = is_open
        last, is_open = path, opened if is_open else closed
        any_divided |= is_open
    found = lines.mapInArrow(
        lambda batches: _joined(batches, open_before, line_end), "path string, start long, begins boolean, text binary"
    ).withColumn("text", F.col("text").cast("string"))
    order = Window.partitionBy("path").orderBy("start", "begins")
    pieces = found.where("begins is not null").withColumn("record", F.sum(F.col("begins").cast("int")).over(order))
    parts = F.array_sort(F.collect_list(F.struct("start", "begins", "text")))
    divided = pieces.groupBy("path", "record").agg(F.array_join(F.transform(parts, lambda part: part.text), line_end).alias("text"))
    whole = found.where("begins is null").select("path", "text")
    return (whole.unionByName(divided.select("path", "text")) if any_divided else whole).where("text != ''")
