"""Byte-pair encoding through a table of distinct words, and decoding through the vocabulary.

The tokenizer never merges across white space, so a text's ids are the ids of its words in order. Texts
are gathered in chunks. Each chunk sends its distinct words to the tasks that own them, where a word is
encoded once for the whole corpus, and gets their ids back by position.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.llm.arrow_text import return_memory, slices

CHUNK_BYTES = 8 << 20
WORDS_AT_ONCE = 200_000


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def read_definition(path: str) -> str:
    """The tokenizer's JSON, read once where the job is built; tasks get its content, not the path."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    if json.loads(definition).get("decoder"):
        raise ValueError("only tokenizers without a decoder are supported: their pieces are joined by spaces")
    return definition


def _packed(level: int = 3, **columns: pa.Array) -> bytes:
    """Columns as one compressed Arrow stream."""
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=level))
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.RecordBatch:
    with pa.ipc.open_stream(data) as reader:
        return reader.read_next_batch()


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Ends of each text's words, each word's place among the distinct words, and those words."""
    listed = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    words = listed.flatten().dictionary_encode()
    ends = np.cumsum(pc.list_value_length(listed).to_numpy())
    return ends, words.indices.to_numpy(), words.dictionary


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Chunks of texts, each named by a digest of its content.

    The chunks are cut twice. Should the rows come in another order the second time, their names
    differ and the job fails; it never mixes up two chunks.
    """
    for batch in slices(batches, "text", CHUNK_BYTES):
        name = xxhash.xxh3_64()
        for column in (batch["id"], batch["text"].fill_null("")):
            part = pa.concat_arrays([column])  # a slice's buffers hold its neighbours as well
            for buffer in part.buffers()[1:]:
                name.update(buffer or b"")
        yield name.intdigest() - (1 << 63), batch


def _by_owner(words: pa.Array, owners: int) -> tuple[np.ndarray, list[int], np.ndarray]:
    """The places of ``words`` in order of the owners that encode them, where owners change, and each owner."""
    owner = np.array([xxhash.xxh32_intdigest(w) % owners for w in words.to_pylist()], np.int32)
    order = np.argsort(owner, kind="stable")
    owner = owner[order]
    cuts = np.flatnonzero(np.diff(owner, prepend=-1))
    return order, [*cuts.tolist(), len(owner)], owner[cuts]


def _words(owners: int):
    """Packs (owner, chunk, packed) of a chunk's distinct words, one for each owner."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, batch in _chunks(batches):
            words = _split(batch["text"])[2].cast(pa.string())
            order, cuts, owner = _by_owner(words, owners)
            words = words.take(pa.array(order))
            packed = [_packed(word=pa.concat_arrays([words[a:b]])) for a, b in zip(cuts, cuts[1:])]
            yield pa.record_batch(
                {"owner": owner, "chunk": np.full(len(owner), name), "packed": pa.array(packed, pa.binary())}
            )

    return work


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for name, batch in _chunks(batches):
        packed = _packed(level=9, id=batch["id"], text=batch["text"])
        yield pa.record_batch({"chunk": [name], "packed": pa.array([packed], pa.binary())})


def _gather(values: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists that end at ``ends`` in ``values``, in the order ``chosen``, and where each then ends."""
    starts = np.concatenate([[0], ends[:-1]])
    sizes = (ends - starts)[chosen]
    new_ends = np.cumsum(sizes)
    index = np.arange(new_ends[-1] if len(new_ends) else 0)
    index += np.repeat(starts[chosen] - new_ends + sizes, sizes)
    return values[index], new_ends


def _encoder(definition: str):
    """Replaces the words of each pack by their ids. A word's packs all come to one task, which keeps its ids."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        known: dict[str, int] = {}
        ids, ends = array("i"), array("q")
        kind = np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.int32
        for batch in batches:
            answers = []
            for packed in batch["packed"].to_pylist():
                words = _unpacked(packed)["word"].to_pylist()
                new = [w for w in words if w not in known]
                for word, found in zip(new, tokenizer.encode_batch(new, add_special_tokens=False)):
                    known[word] = len(known)
                    ids.extend(found.ids)
                    ends.append(len(ids))
                which = np.array([known[w] for w in words], np.int64)
                flat, after = _gather(np.frombuffer(ids, np.int32), np.frombuffer(ends, np.int64), which)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], after]).astype(np.int32), flat.astype(kind))
                answers.append(_packed(ids=lists))
            yield pa.record_batch(
                {"owner": batch["owner"], "chunk": batch["chunk"], "packed": pa.array(answers, pa.binary())}
            )
        del known, ids, ends
        return_memory()

    return work


def _assembler(owners: int):
    """Puts together the ids of a chunk's texts from its packed texts and the ids of its distinct words."""

    def work(texts: pa.Table, found: pa.Table) -> pa.Table:
        answers = dict(zip(found["owner"].to_pylist(), found["packed"].to_pylist()))
        out = []
        for packed in texts["packed"].to_pylist():
            batch = _unpacked(packed)
            word_ends, words, distinct = _split(batch["text"])
            order, _, owner = _by_owner(distinct.cast(pa.string()), owners)
            if owner.tolist() != sorted(answers):
                raise RuntimeError("the texts came in another order when read again; write them to a table first")
            lists = pa.concat_arrays([_unpacked(answers[o])["ids"] for o in owner.tolist()])
            ends = np.cumsum(pc.list_value_length(lists).to_numpy(), dtype=np.int64)
            at = np.empty(len(order), np.int64)
            at[order] = np.arange(len(order))
            ids, row, done = lists.flatten().to_numpy(), 0, 0
            while row < len(word_ends):  # some texts at a time: the index is larger than what it finds
                stop = max(row + 1, int(np.searchsorted(word_ends, done + WORDS_AT_ONCE, "right")))
                found_ids, id_ends = _gather(ids, ends, at[words[done : word_ends[stop - 1]]])
                bounds = np.concatenate([[0], id_ends])[np.concatenate([[0], word_ends[row:stop] - done])]
                tokens = pa.ListArray.from_arrays(bounds.astype(np.int32), found_ids.astype(np.int32))
                out.append(pa.record_batch({"id": batch["id"][row:stop], "token_ids": tokens}))
                row, done = stop, int(word_ends[stop - 1])
        return_memory()
        return pa.Table.from_batches(out, pa.schema({"id": pa.int64(), "token_ids": pa.list_(pa.int32())}))

    return work


def encode(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, token_ids) for every row of ``docs``, as the tokenizer encodes the whole text.

    No special tokens are added; those written in a text are recognized. Null, empty and blank texts have
    no ids. Repeated rows are encoded row by row, and other columns are ignored. ``docs`` is read twice
    and must return its rows in the same order both times, as a stored table does.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    owners = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = rows.mapInArrow(_words(owners), "owner int, chunk long, packed binary")
    found = words.repartition(owners, "owner").mapInArrow(
        _encoder(definition), "owner int, chunk long, packed binary"
    )
    texts = rows.mapInArrow(_texts, "chunk long, packed binary")
    encoded = (
        texts.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
            _assembler(owners), "id long, token_ids array<int>"
        )
    )
    return encoded.withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, definition: str, ids_col: str = "token_ids", to_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ids in ``to_col``: each id's piece, joined by single spaces.

    The vocabulary, which never grows with the data, goes to every task and is joined by id there. Ids
    outside it are left out; a null or empty list gives an empty text.
    """
    target = encoded.drop(to_col).withColumn(to_col, F.lit("")).schema
    vocabulary = {number: piece for piece, number in _tokenizer(definition).get_vocab(with_added_tokens=True).items()}
    pieces = [vocabulary.get(number) for number in range(max(vocabulary) + 1)]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(pieces, pa.string())
        for batch in slices(batches, ids_col, 1 << 19):
            lists = batch[ids_col].fill_null([])
            ids = lists.flatten().to_numpy()
            ids = np.where((ids >= 0) & (ids < len(table)), ids, -1)
            known = pa.array(ids, mask=ids < 0)
            bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
            found = table.take(known)
            if found.null_count:
                keep = found.is_valid().to_numpy(zero_copy_only=False)
                bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
                found = found.drop_null()
            texts = pc.binary_join(pa.ListArray.from_arrays(bounds.astype(np.int32), found), " ")
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in target.names[:-1]), texts], target.names)

    return encoded.drop(to_col).mapInArrow(work, target)
