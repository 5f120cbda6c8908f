"""Conversations as marked-up training text, with the spans that a model is trained on.

A turn is written as ``[INST] role [/INST]text</s>``. These control strings are escaped inside roles and
texts, so no text can forge a turn, and reading the output gives every turn back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.llm.arrow_text import slices

OPEN, MIDDLE, CLOSE = "[INST] ", " [/INST]", "</s>"
# A control string, or one that has been escaped before, gets one more backslash after its first character.
CONTROL = r"([\[<])(\\*)(/?INST\]|/s>)"
TURN = re.compile(r"\[INST\] (.*?) \[/INST\](.*?)</s>", re.S)
PART = 1 << 20  # bytes that are indexed at once, each by a number of eight bytes
ESCAPED = re.compile(r"([\[<])\\(\\*)(/?INST\]|/s>)")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def _scatter(into: np.ndarray, starts: np.ndarray, texts: pa.Array) -> None:
    """Copy each text's bytes into ``into`` from its start on, with one index for each PART bytes of texts."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])  # so that the buffers begin at this array's rows
    ends = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        stop = max(first + 1, int(np.searchsorted(ends, ends[first] + PART, "right")) - 1)
        if stop == first + 1:  # a long text needs no index
            into[starts[first] :][: ends[stop] - ends[first]] = data[ends[first] : ends[stop]]
        else:
            sizes = np.diff(ends[first : stop + 1])
            index = np.repeat(starts[first:stop] - ends[first:stop], sizes) + np.arange(ends[first], ends[stop])
            into[index] = data[ends[first] : ends[stop]]
        first = stop


def _assemble(turns: pa.ListArray, trained_role: str) -> tuple[pa.Array, pa.Array]:
    """One text for each list of turns, and the spans of the trained role's texts in it, in bytes."""
    flat = turns.flatten()
    role = flat.field("role").fill_null("")
    # flatten() of a struct array keeps child buffers whole; fields are sliced like their parent.
    text = pc.replace_substring_regex(flat.field("text").fill_null(""), CONTROL, r"\1\\\2\3")
    head = pc.binary_join_element_wise(OPEN, pc.replace_substring_regex(role, CONTROL, r"\1\\\2\3"), MIDDLE, "")
    tail = pa.array([CLOSE] * len(flat), pa.string())
    parts = (head, text, tail)
    sizes = np.stack([pc.binary_length(part).to_numpy(zero_copy_only=False) for part in parts], 1).astype(np.int64)
    ends = np.cumsum(sizes.reshape(-1)).reshape(-1, 3)
    starts = ends - sizes
    data = np.empty(ends[-1, -1] if len(flat) else 0, np.uint8)
    for k, part in enumerate(parts):
        _scatter(data, starts[:, k], part)
    turn_bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(turns).fill_null(0).to_numpy())])
    bounds = np.concatenate([[0], ends[:, -1]])[turn_bounds]
    formatted = pa.Array.from_buffers(
        pa.large_string(), len(turns), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    ).cast(pa.string())
    trained = np.flatnonzero(pc.equal(role, trained_role).to_numpy(zero_copy_only=False))
    conversation = np.searchsorted(turn_bounds, trained, "right") - 1
    spans = pa.StructArray.from_arrays(
        [
            pa.array((starts[trained, 1] - bounds[conversation]).astype(np.int32)),
            pa.array(sizes[trained, 1].astype(np.int32)),
        ],
        ["start", "length"],
    )
    span_bounds = np.searchsorted(trained, turn_bounds).astype(np.int32)
    return formatted, pa.ListArray.from_arrays(pa.array(span_bounds), spans)


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """(conversation, formatted, trained) for every conversation in ``turns``, a row per turn.

    ``trained`` lists (start, length) of the trained role's texts in the UTF-8 bytes of ``formatted``.
    Turns are ordered by number, then role and text, nulls first; repeated rows are turns of their own. A
    null role or text is empty. An empty table gives no conversations, and other columns are ignored.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    whole = turns.groupBy(F.col(conv_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "turns"):
            formatted, trained = _assemble(batch["turns"], trained_role)
            yield pa.record_batch({"id": batch["id"], "formatted": formatted, "trained": trained})

    kind = whole.schema["id"].dataType.simpleString()
    return whole.mapInArrow(
        work, f"id {kind}, formatted string, trained array<struct<start:int,length:int>>"
    ).withColumnRenamed("id", conv_col)
