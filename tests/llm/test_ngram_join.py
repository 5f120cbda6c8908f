"""Similar documents against comparing the n-grams of every pair."""

from __future__ import annotations

import random

import numpy as np
import pytest

from procurelake.llm import ngram_join


def by_comparing_all(rows):
    """{(id, size, component)} by merging the groups of every similar pair."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min(row[0] for row, other in zip(rows, group) if other == g) for g in group}
    return sorted((row[0], len(s), smallest[g]) for row, s, g in zip(rows, sets, group))


def documents(rng):
    """Invented texts: chains of edited copies, a passage that many share, copies, and odd ones."""
    words = [f"word{i}" for i in range(400)]
    passage = rng.choices(words, k=60)
    texts = [None, "", " \n", "one two", "ONE two", "one  two", "a b c d e", "a b c d e f"]
    for size in (8, 40, 150, 700):
        for _ in range(4):
            text = rng.choices(words, k=size)
            for _ in range(7):
                texts.append(" ".join(text))
                for _ in range(rng.choice([0, 1, 1, max(1, size // 60), max(1, size // 40)])):
                    text[rng.randrange(size)] = rng.choice(words)
                if rng.random() < 0.3:
                    text = text + rng.choices(words, k=size // 20)
                    size = len(text)
    texts += [" ".join(passage + rng.choices(words, k=rng.randint(5, 60))) for _ in range(80)]
    base = rng.choices(words, k=90)
    for _ in range(60):  # copies of one text, each edited on its own, so that only the text itself links them
        copy = list(base)
        copy[rng.randrange(90)] = copy[rng.randrange(90)] = rng.choice(words)
        texts.append(" ".join(copy))
    texts.append(" ".join(base))
    rng.shuffle(texts)
    return [(1000 - i, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("seed, block, growth", [(1, 8192, 64), (2, 8, 3)])
def test_components_equal_those_of_comparing_all_pairs(spark, monkeypatch, seed, block, growth):
    monkeypatch.setattr(ngram_join, "BLOCK", block)  # a small block splits the buckets
    monkeypatch.setattr(ngram_join, "GROWTH", growth)
    monkeypatch.setattr(ngram_join, "FEW", block)
    rows = documents(random.Random(seed))
    rows.append(rows[9])
    table = spark.createDataFrame([(*row, 1, "x", 2) for row in rows], "doc_id long, text string, row int, size string, id int")
    found = ngram_join.similar_documents(table).collect()
    assert sorted(map(tuple, found)) == by_comparing_all(rows)


def test_empty_table(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bitmaps_never_differ_in_more_bits_than_the_sets():
    rng = np.random.default_rng(3)
    for size in (1, 63, 64, 65, 500, 3000):
        one = np.unique(rng.integers(0, 2**63, size, np.int64).astype(np.uint64))
        other = np.unique(np.concatenate([one[size // 9 :], rng.integers(0, 2**63, size // 9, np.int64).astype(np.uint64)]))
        held = ngram_join._Held([(1, 1, len(other), ngram_join.bitmap(other))])
        alike = 100 * len(np.intersect1d(one, other)) // len(np.union1d(one, other))
        assert held.close_to(2, 2, len(one), ngram_join.bitmap(one), alike) == [(1, len(other))]
        assert not held.close_to(1, 1, len(one), ngram_join.bitmap(one), alike)
