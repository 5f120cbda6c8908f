"""Token counts of a corpus as an exact histogram of encoded lengths.

The histogram answers, for every context limit at once, how many tokens fit, how many documents are cut
and where the quantiles lie; no document is read again.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelake.llm.arrow_text import slices
from procurelake.session import materialize

# How the byte-level vocabularies split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space as the split pattern knows it, when there is so much that splitting it could overflow the encoder's stack.
LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
# Lengths per group of neighbouring lengths; a group is summed by one task.
GROUP = 4096


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str):
    import tiktoken

    merges = {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def token_count(text: str, ranks: bytes, pattern: str = SPLIT) -> int:
    """The number of tokens of a text. The patterns take white space up to its last character before a word as one piece."""
    encode, count, at = _encoding(ranks, pattern).encode_ordinary, 0, 0
    for gap in LONG_GAP.finditer(text):
        end = gap.end() if gap.end() == len(text) else gap.end() - 1
        count += len(encode(text[at : gap.start()])) + len(_encoding(ranks, r"\s+").encode_ordinary(text[gap.start() : end]))
        at = end
    return count + len(encode(text[at:]))


def token_lengths(docs: DataFrame, ranks: bytes, pattern: str = SPLIT, text_col: str = "text") -> DataFrame:
    """(length) for every row of ``docs``: the number of tokens of its whole text, 0 for null.

    ``ranks`` is the content of a rank file: a base64 piece and its rank on each line.
    """

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch({"length": pa.array([token_count(t, ranks, pattern) if t else 0 for t in batch["text"].to_pylist()], pa.int64())})

    return docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(work, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """What every context limit at which a count changes means for the corpus.

    For each encoded length that occurs: ``documents`` of that length; ``documents_longer``;
    ``tokens_within``, all tokens when each document is cut to that length; ``share_within``, the part of
    the documents that fit whole, which makes the table a quantile function. Limits in between follow from
    the next smaller length: each of its ``documents_longer`` adds one token per step. An empty table has
    no lengths. Sums run over groups of neighbouring lengths and then over the groups' totals, so no task
    sees more than one group or one total per group.
    """
    counts = materialize(lengths.groupBy("length").agg(F.count(F.lit(1)).alias("documents")), "token-lengths")
    counts = counts.withColumn("group", F.floor(F.col("length") / GROUP))
    totals = counts.groupBy("group").agg(
        F.sum("documents").alias("group_documents"), F.sum(F.col("documents") * F.col("length")).alias("group_tokens")
    )
    after = Window.orderBy(F.desc("group")).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    totals = totals.select(
        "group",
        F.coalesce(F.sum("group_documents").over(after), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("group_tokens").over(before), F.lit(0)).alias("earlier_tokens"),
        F.sum("group_documents").over(everything).alias("all_documents"),
    )
    longer = Window.partitionBy("group").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    shorter = Window.partitionBy("group").orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    return (
        counts.join(totals, "group")
        .select(
            "length",
            "documents",
            (F.col("later_documents") + F.coalesce(F.sum("documents").over(longer), F.lit(0))).alias("documents_longer"),
            (F.col("earlier_tokens") + F.sum(F.col("documents") * F.col("length")).over(shorter)).alias("whole_tokens"),
            "all_documents",
        )
        .select(
            "length",
            "documents",
            "documents_longer",
            (F.col("whole_tokens") + F.col("documents_longer") * F.col("length")).alias("tokens_within"),
            (1 - F.col("documents_longer") / F.col("all_documents")).alias("share_within"),
        )
    )
