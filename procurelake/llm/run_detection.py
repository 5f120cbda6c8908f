"""Words that repeat periodically, found in a grammar that compresses them.

Re-Pair replaces word pairs that occur again by new symbols, so a passage that comes back is described once. A
periodic stretch lies across the middle of the smallest symbol that holds it whole. So the middle of each symbol is
searched once, and what is found there is carried to every place that the symbol stands for.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.llm.arrow_text import slices

LEAST_WORDS = 24
LEAST_PERIODS = 3
# Each sequence of so many words in a run of 24 words and three periods stands in that run once more.
ECHO = 9
# Pairs of a symbol and a period that are looked at together.
BLOCK = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
PRIME = np.uint64(2**31 - 1)


class Grammar(NamedTuple):
    """Symbols in the order of their making; a symbol without parts is a word."""

    left: np.ndarray
    right: np.ndarray
    length: np.ndarray  # in words
    at: np.ndarray  # a place in the text that the symbol stands for
    rounds: list[int]  # first symbol of each round
    roots: np.ndarray  # one symbol for each stretch


def re_pair(text: np.ndarray, part: np.ndarray) -> Grammar:
    """Compress ``text``, numbered words, until each stretch of equal ``part`` is one symbol.

    Every round replaces all pairs that occur twice and are more frequent than the pairs they overlap with. When
    no pair occurs twice, neighbours are joined two by two.
    """
    symbols = int(text.max()) + 1
    left, right, length = ([np.full(symbols, fill, np.int64)] for fill in (-1, -1, 1))
    places = [np.zeros(symbols, np.int64)]
    places[0][text] = np.arange(len(text))
    rounds, at, sizes = [], np.arange(len(text)), np.ones(len(text), np.int64)
    seq = text.astype(np.int64)
    while len(seq) > 1 and (inside := part[:-1] == part[1:]).any():
        pairs, which, times = np.unique(seq[:-1] * symbols + seq[1:], return_inverse=True, return_counts=True)
        times = np.bincount(which[inside], minlength=len(pairs))
        if times.max() > 1:
            rank = np.empty(len(pairs), np.int64)
            rank[np.lexsort((pairs.astype(np.uint64) * MIX, times))] = np.arange(len(pairs))
            value = np.where(inside & (times[which] > 1), rank[which], -1)
            # Equal neighbours, as in a word said again and again, are one hill, of which every other pair is taken.
            starts = np.flatnonzero(np.diff(value, prepend=-2))
            hill = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(value)))
            height = np.concatenate([[-1], value[starts], [-1]])
            top = (height[1:-1] > height[:-2]) & (height[1:-1] > height[2:])
            taken = top[hill] & ((np.arange(len(value)) - starts[hill]) % 2 == 0)
        else:
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            offset = np.arange(len(part)) - np.repeat(starts, np.diff(starts, append=len(part)))
            taken = inside & (offset[:-1] % 2 == 0)
        chosen = np.flatnonzero(taken)
        new, first, named = np.unique(which[chosen], return_index=True, return_inverse=True)
        rounds.append(symbols)
        left.append(pairs[new] // symbols)
        right.append(pairs[new] % symbols)
        sizes[chosen] += sizes[chosen + 1]
        length.append(sizes[chosen[first]])
        places.append(at[chosen[first]])
        seq[chosen] = symbols + named
        symbols += len(new)
        kept = np.ones(len(seq), bool)
        kept[chosen + 1] = False
        seq, part, at, sizes = seq[kept], part[kept], at[kept], sizes[kept]
    return Grammar(*(np.concatenate(x) for x in (left, right, length, places)), rounds, seq)


class _Equality:
    """Compares any two places of a text by sums over its words, modulo a prime and modulo 2**64."""

    def __init__(self, text: np.ndarray):
        value = (text.astype(np.uint64) + np.uint64(1)) * MIX
        value ^= value >> np.uint64(29)
        n = len(text)
        self.wide = np.full(n + 1, MIX, np.uint64)
        self.wide[0] = 1
        self.wide = np.cumprod(self.wide)
        self.narrow = np.ones(n + 1, np.uint64)
        done = 1
        while done <= n:
            more = min(done, n + 1 - done)
            step = np.uint64(pow(48271, done, int(PRIME)))
            self.narrow[done : done + more] = self.narrow[:more] * step % PRIME
            done += more
        self.wide_sum, self.narrow_sum = np.zeros(n + 1, np.uint64), np.zeros(n + 1, np.uint64)
        np.cumsum(value * self.wide[:-1], out=self.wide_sum[1:])
        np.cumsum(value % PRIME * self.narrow[:-1] % PRIME, out=self.narrow_sum[1:])

    def same(self, a: np.ndarray, shift: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ``size`` words from ``a`` equal those from ``a + shift``."""
        b = a + shift
        equal = (self.wide_sum[a + size] - self.wide_sum[a]) * self.wide[shift] == self.wide_sum[b + size] - self.wide_sum[b]
        one = (self.narrow_sum[a + size] - self.narrow_sum[a]) % PRIME * self.narrow[shift] % PRIME
        return equal & (one == (self.narrow_sum[b + size] - self.narrow_sum[b]) % PRIME)

    def reach(self, a: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words from ``a`` on, or before it, equal those ``shift`` further on; ``most`` at most."""
        done = np.zeros(len(a), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step:
            fits = np.flatnonzero(done + step <= most)
            start = a[fits] - done[fits] - step if back else a[fits] + done[fits]
            fits = fits[self.same(start, shift[fits], np.full(len(fits), step))]
            done[fits] += step
            step >>= 1
        return done


def _across(text: np.ndarray, equality: _Equality, lo: np.ndarray, mid: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, ...]:
    """(symbol, start, length, period) of the periodic stretches over the middle of each symbol, inside it."""
    longest = (hi - lo) // LEAST_PERIODS
    of = np.repeat(np.arange(len(lo)), longest)
    period = np.arange(len(of)) - np.repeat(np.cumsum(longest) - longest, longest) + 1
    # A stretch of three periods over the middle has equal words a period apart at one of these two places.
    of, place, period = np.tile(of, 2), np.concatenate([mid[of] - period, mid[of] - 1]), np.tile(period, 2)
    near = np.flatnonzero((place >= lo[of]) & (place + period < hi[of]))
    near = near[text[place[near]] == text[place[near] + period[near]]]
    of, place, period = of[near], place[near], period[near]
    start = place - equality.reach(place, period, place - lo[of], True)
    length = place + equality.reach(place, period, hi[of] - period - place, False) + period - start
    long = np.flatnonzero(length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
    of, start, length, period = of[long], start[long], length[long], period[long]
    order = np.lexsort((period, length, start, of))  # of several periods of one stretch, the smallest counts
    of, start, length, period = of[order], start[order], length[order], period[order]
    first = (np.diff(of, prepend=-1) != 0) | (np.diff(start, prepend=-1) != 0) | (np.diff(length, prepend=-1) != 0)
    return of[first], start[first] - lo[of[first]], length[first], period[first]


def periodic_runs(text: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``text``, by start and period; none spans two ``part`` numbers."""
    if not len(text):
        return np.empty((0, 3), np.int64)
    grammar, equality = re_pair(text, part), _Equality(text)
    large = np.flatnonzero((grammar.length >= LEAST_WORDS) & (grammar.left >= 0))
    work = np.cumsum(grammar.length[large] // LEAST_PERIODS) // BLOCK
    found = []
    for nodes in np.split(large, np.flatnonzero(np.diff(work)) + 1) if len(large) else []:
        lo = grammar.at[nodes]
        of, *run = _across(text, equality, lo, lo + grammar.length[grammar.left[nodes]], lo + grammar.length[nodes])
        found.append(np.stack([nodes[of], *run], 1))
    runs = np.concatenate([np.empty((0, 4), np.int64), *found])
    if not len(runs):
        return runs[:, 1:]
    holds = np.isin(np.arange(len(grammar.left)), runs[:, 0])
    for a, b in zip(grammar.rounds, [*grammar.rounds[1:], len(holds)]):
        holds[a:b] |= holds[grammar.left[a:b]] | holds[grammar.right[a:b]]

    symbol, place, everywhere = grammar.roots, np.cumsum(grammar.length[grammar.roots]) - grammar.length[grammar.roots], []
    first, last = (np.searchsorted(runs[:, 0], np.arange(len(holds)), side) for side in ("left", "right"))
    while len(symbol):
        held = holds[symbol]
        symbol, place = symbol[held], place[held]
        count = last[symbol] - first[symbol]
        row = np.repeat(first[symbol] - np.cumsum(count) + count, count) + np.arange(count.sum())
        everywhere.append(np.stack([runs[row, 1] + np.repeat(place, count), runs[row, 2], runs[row, 3]], 1))
        pair = grammar.left[symbol] >= 0
        symbol, place = symbol[pair], place[pair]
        left = grammar.left[symbol]
        symbol, place = np.concatenate([left, grammar.right[symbol]]), np.concatenate([place, place + grammar.length[left]])
    return _maximal(np.concatenate(everywhere))


def _maximal(runs: np.ndarray) -> np.ndarray:
    """Runs that lie in no other of the same period: a symbol's edge can cut a run short."""
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    end = runs[:, 0] + runs[:, 1]
    reach = np.maximum.accumulate(runs[:, 2] * (end.max() + 1) + end) - runs[:, 2] * (end.max() + 1)
    runs = runs[np.concatenate([[True], (end[1:] > reach[:-1]) | (np.diff(runs[:, 2]) != 0)])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeating(text: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which words can be in a run: those in LEAST_WORDS words of one text that all repeat in it, nine at a time."""
    near = np.zeros(len(text), bool)
    if len(text) < LEAST_WORDS:
        return near
    grams, width = (text.astype(np.uint64) + np.uint64(1)) * MIX, 1
    grams ^= grams >> np.uint64(31)
    single = grams
    while width < ECHO - 1:
        grams = grams[:-width] * np.uint64(pow(int(MIX), width, 2**64)) + grams[width:]
        width *= 2
    grams = grams[:-1] * MIX + single[ECHO - 1 :]
    inside = owner[: len(grams)] == owner[ECHO - 1 :]
    keys = np.where(inside, grams + owner[: len(grams)].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93), 0)
    order = np.argsort(keys, kind="stable")
    equal = np.diff(keys[order]) == 0
    again = np.zeros(len(grams), bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    edges = np.flatnonzero(np.diff(again & inside, prepend=False, append=False))
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if b - a + ECHO - 1 >= LEAST_WORDS:
            near[a : b + ECHO - 1] = True
    return near


def text_runs(words: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given as its words: rows (start, length, period) by start and period."""
    known: dict[bytes, int] = {}
    text = np.array([known.setdefault(word, len(known)) for text in words for word in text], np.int64)
    counts = np.array([len(text) for text in words], np.int64)
    owner = np.repeat(np.arange(len(words)), counts)
    near = np.flatnonzero(_repeating(text, owner))
    stretch = np.cumsum((np.diff(near, prepend=-2) != 1) | (np.diff(owner[near], prepend=-1) != 0))
    runs = periodic_runs(np.unique(text[near], return_inverse=True)[1], stretch)
    runs[:, 0] = near[runs[:, 0]]
    of = owner[runs[:, 0]]
    runs[:, 0] -= (np.cumsum(counts) - counts)[of]
    return np.split(runs, np.searchsorted(of, np.arange(1, len(words))))


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, runs, collapsed) for every row of ``docs``.

    Words are what ASCII white space separates. A run is a stretch of words that repeats with a smallest period: at
    least 24 words and three periods long, and no longer with a neighbouring word. ``runs`` lists (start, length,
    period) in words, by start and period. ``collapsed`` has the words of the text, joined by single spaces,
    without those that a run repeats: all but its first period. A null text has no words. Rows that repeat an id are
    searched each, and other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    ids = docs.select(id_col).limit(0).toArrow().schema.field(0).type
    run = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
    schema = pa.schema({"id": ids, "n_words": pa.int64(), "runs": pa.list_(run), "collapsed": pa.string()})

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            words = [text.split() for text in batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()]
            counts, found, kept = [len(text) for text in words], text_runs(words), []
            for text, runs in zip(words, found):
                if len(runs):
                    stay = np.ones(len(text), bool)
                    for start, length, period in runs.tolist():
                        stay[start + period : start + length] = False
                    text = [text[i] for i in np.flatnonzero(stay)]
                kept.append(b" ".join(text))
            flat = np.concatenate(found) if found else np.empty((0, 3), np.int64)
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, found)]), pa.int32()),
                pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], fields=list(run)),
            )
            columns = [batch["id"], pa.array(counts, pa.int64()), lists, pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = rows.mapInArrow(
        work, f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )
    return found.withColumnRenamed("id", id_col)
