"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import pytest

from procurelake.llm import queries, run_detection


def every_run(words):
    """(start, length, period) of each run, found by comparing all words a period apart."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            if stop > start and length >= max(24, 3 * period):
                stretch = words[start : start + length]
                if not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                    found.append((start, length, period))
            start = stop + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_text(rng):
    words = []
    for _ in range(rng.randint(0, 5)):
        unit = [f"w{rng.randrange(rng.choice([1, 2, 3, 50]))}" for _ in range(rng.randint(1, 30))]
        again = unit * rng.randint(1, 9)
        words += again[: rng.randint(1, len(again))]
        if rng.random() < 0.2:
            words *= rng.randint(2, 4)
    return words[:400]


@pytest.mark.parametrize("seed", range(5))
def test_runs_equal_those_of_trying_every_period(seed):
    rng = random.Random(seed)
    for _ in range(60):
        texts = [repetitive_text(rng) for _ in range(rng.randint(0, 4))]
        found = run_detection.text_runs([[word.encode() for word in text] for text in texts])
        assert [list(map(tuple, runs.tolist())) for runs in found][: len(texts)] == [every_run(text) for text in texts]


def test_very_long_texts():
    assert run_detection.text_runs([[b"a"] * 500_000])[0].tolist() == [[0, 500_000, 1]]
    unit = [b"%d" % i for i in range(50_000)]
    assert run_detection.text_runs([unit * 4])[0].tolist() == [[0, 200_000, 50_000]]


def test_digests_of_runs_and_of_what_is_left(spark):
    rng = random.Random(9)
    texts = [None, "", " \n", "one two", *[" ".join(repetitive_text(rng)) for _ in range(30)]]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] + [(5, texts[5], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, runs int")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = queries.periodic_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (texts[row.doc_id] or "").split()
        runs = every_run(words)
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=(None, None, None))
        assert tuple(row)[1:] == (
            len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            digest("".join(f"{a},{b},{c}\n" for a, b, c in runs)),
            digest(" ".join(word for i, word in enumerate(words) if i not in again)),
        )
    assert queries.periodic_runs(docs.limit(0)).count() == 0
