"""Text quality scores from Naive Bayes features and a linear support vector machine.

Features say which n-grams a text has: its words, and runs of one to three word shapes. Each is scaled by
the log-ratio of its frequency in the two classes; a hinge-loss model is fitted to them by dual
coordinate descent, and its margin is turned into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.llm.arrow_text import slices

# Features are hashed to this many places; a model is two arrays of that length at most.
PLACES = 1 << 18
# The most labelled texts that a model is fitted to: what the driver holds is bounded by this.
SAMPLE = 10_000
LETTERS = re.compile(r"\w+")
REPEATED = re.compile(r"(\W)\1{2,}")


def word_shape(word: str) -> str:
    """How a word is written: its case, and its other characters in place, long runs cut to two."""
    case = "U" if len(word) > 1 and word.isupper() else "T" if word[:1].isupper() else "l"
    return case + REPEATED.sub(r"\1\1", LETTERS.sub("w", word))[:8]


def _place(kind: str, text: str) -> int:
    return xxhash.xxh32_intdigest(f"{kind}{text}") % PLACES


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, place) pairs of the n-grams that each text has, in order of rows."""
    listed = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    words = listed.flatten().dictionary_encode()
    known, which = words.dictionary.to_pylist(), words.indices.to_numpy()
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(listed).to_numpy())
    unigrams = np.array([_place("word ", w) for w in known], np.uint64)[which]
    shapes = np.array([_place("shape ", word_shape(w)) for w in known], np.uint64)[which]
    again = np.zeros(len(which), bool)  # the word before, once more
    again[1:] = (which[1:] == which[:-1]) & (rows[1:] == rows[:-1])
    shapes[again] += np.uint64(PLACES)
    found = [rows * PLACES + unigrams.astype(np.int64)]
    grams = shapes
    for size in (1, 2, 3):
        if size > 1:
            grams = grams[:-1] * np.uint64(1_000_003) + shapes[size - 1 :]
        mixed = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PLACES.bit_length() + 1)
        same = rows[: len(mixed)] == rows[size - 1 :]
        found.append((rows[: len(mixed)] * PLACES + mixed.astype(np.int64))[same])
    pairs = np.unique(np.concatenate(found))
    return pairs // PLACES, pairs % PLACES


@dataclass(frozen=True)
class QualityModel:
    """Weights by feature place, and the line that turns a margin into log-odds."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, texts: pa.Array) -> np.ndarray:
        rows, places = _features(texts)
        sums = np.bincount(rows, self.weights[places], len(texts))
        return _probability(self.slope * (sums / _norms(rows, len(texts)) + self.bias) + self.offset)


def _norms(rows: np.ndarray, count: int) -> np.ndarray:
    """Texts are scaled by the root of their number of features, so that long ones don't outweigh short."""
    return np.sqrt(np.maximum(np.bincount(rows, minlength=count), 1))


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _descend(examples: list[np.ndarray], signs: np.ndarray, cost: float, passes: int) -> np.ndarray:
    """Minimize |w|^2 / 2 + cost * hinge losses over one dual variable at a time.

    An example is (places, values); the last place is the bias.
    """
    weights = np.zeros(PLACES + 1)
    dual = np.zeros(len(examples))
    squares = [float(values @ values) for _, values in examples]
    order = np.random.default_rng(0)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(examples)):
            places, values = examples[i]
            slack = signs[i] * (weights[places] @ values) - 1
            new = min(max(dual[i] - slack / squares[i], 0.0), cost)
            if new != dual[i]:
                weights[places] += (new - dual[i]) * signs[i] * values
                moved = max(moved, abs(new - dual[i]))
                dual[i] = new
        if moved < 1e-3 * cost:
            break
    return weights


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log-odds by Newton's method, with softened labels."""
    good, bad = labels.sum(), len(labels) - labels.sum()
    aims = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    design, line = np.stack([margins, np.ones(len(margins))], 1), np.zeros(2)
    for _ in range(50):
        chance = _probability(design @ line)
        bend = (design * (chance * (1 - chance))[:, None]).T @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(bend, design.T @ (aims - chance))
        line += step
        if np.abs(step).max() < 1e-6:
            break
    return float(line[0]), float(line[1])


def fit(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
    sample: int = SAMPLE, cost: float = 1.0, passes: int = 30,
) -> QualityModel:
    """A model of the rows of ``labels`` (id, 0 or 1), whose texts are in ``docs``.

    At most ``sample`` labels are used, those with the smallest hashed ids, so the same tables give the
    same model. Rows with a null label or id are left out. Without examples of both classes, every text
    scores the share of class 1, or 0.5 if there is no example at all.
    """
    chosen = (
        labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
        .where(F.col("_label").isin(0, 1) & F.col("_id").isNotNull())
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(sample)
    )
    # At most ``sample`` rows of two numbers, whatever the size of the tables.
    own = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text"))
    texts = own.join(F.broadcast(chosen), "_id").select("_id", "_label", "text")

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows, places = _features(batch["text"])
            bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(bounds, places.astype(np.int32))
            yield pa.record_batch({"id": batch["_id"], "label": batch["_label"], "places": lists})

    found = texts.mapInArrow(work, "id long, label int, places array<int>").toArrow().sort_by("id")
    marks = found["label"].to_numpy()
    if len(set(marks.tolist())) < 2:
        share = float(marks.mean()) if len(marks) else 0.5
        return QualityModel(np.zeros(PLACES), 0.0, 0.0, 60 * (share - 0.5))
    rows = [np.frombuffer(x.values.buffers()[1], np.int32)[x.values.offset :][: len(x.values)] for x in found["places"]]
    totals = [1 + np.bincount(np.concatenate([r for r, m in zip(rows, marks) if m == k]), minlength=PLACES) for k in (1, 0)]
    ratios = np.log(totals[0] / totals[0].sum()) - np.log(totals[1] / totals[1].sum())
    examples = [(np.append(r, PLACES), np.append(ratios[r] / np.sqrt(max(len(r), 1)), 1.0)) for r in rows]
    signs = np.where(marks == 1, 1.0, -1.0)
    weights = _descend(examples, signs, cost, passes)
    margins = np.array([weights[places] @ values for places, values in examples])
    return QualityModel(weights[:-1] * ratios, float(weights[-1]), *_calibrate(margins, marks))


def score(docs: DataFrame, model: QualityModel, text_col: str = "text", to_col: str = "score") -> DataFrame:
    """``docs`` with the chance of class 1 in ``to_col``, for every whole text; null counts as empty."""
    kept = docs.drop(to_col)
    target = kept.withColumn(to_col, F.lit(0.0)).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, 1 << 20):
            scores = pa.array(shared.value.score(batch[text_col]))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], target.names)

    return kept.mapInArrow(work, target)
