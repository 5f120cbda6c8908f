"""Near copies and repeated passages against comparisons of every pair."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from procurelake.llm import chunk_dedup, components, simhash_dedup


def test_near_copies_are_grouped_like_all_pairs(spark):
    rng = random.Random(2)
    words = [f"word{i}" for i in range(500)]
    texts = [None, "", " ", "one two", "ONE two"]
    for _ in range(12):
        base = rng.choices(words, k=300)
        for _ in range(6):  # near copies, each a word or two away from the one before
            texts.append(" ".join(base))
            base[rng.randrange(300)] = rng.choice(words)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, a int, component string")
    rows = simhash_dedup.near_duplicates(docs).collect()
    marks = np.array([row.fingerprint for row in sorted(rows)]).view(np.uint64)
    groups = np.arange(len(texts))
    for _ in texts:
        groups = np.array([groups[np.bitwise_count(marks ^ mark) <= 4].min() for mark in marks])
    assert {row.doc_id: row.component_id for row in rows} == dict(enumerate(groups.tolist()))
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
@pytest.mark.parametrize("block", [4, 8192])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, distance, block):
    monkeypatch.setattr(simhash_dedup, "BLOCK", block)  # a small block splits every bucket
    rng = random.Random(distance)
    marks = {0, -1}
    for _ in range(6):
        mark = rng.getrandbits(63)
        for _ in range(8):
            marks.add(mark)
            mark ^= sum(1 << b for b in rng.sample(range(63), rng.randint(1, 5)))
    links = simhash_dedup.near_links(spark.createDataFrame([(m,) for m in marks], "fingerprint long"), distance)
    group = {mark: mark for mark in marks}

    def merge(pairs):
        for a, b in pairs:
            old, new = group[a], group[b]
            group.update({m: new for m, g in group.items() if g == old})

    merge((a, b) for a in marks for b in marks if ((a ^ b) & (2**64 - 1)).bit_count() <= distance)
    found = links.collect()
    assert all(group[a] == group[b] for a, b in found)
    groups = len(set(group.values()))
    group = {mark: mark for mark in marks}
    merge(found)
    assert len(set(group.values())) == groups


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20, 50)] + [(100, i) for i in range(101, 130)] + [(7, 7), (60, 61), (61, 60)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == (
        {i: 20 for i in range(20, 51)} | {i: 100 for i in range(100, 130)} | {60: 60, 61: 60}
    )


def test_gear_hash_matches_rolling_it(spark):
    data = random.Random(1).randbytes(300)
    rolled, want = 0, []
    for byte in data:
        rolled = (2 * rolled + int(chunk_dedup.GEAR[byte])) % 2**32
        want.append(rolled)
    assert chunk_dedup.gear_hashes(np.frombuffer(data, np.uint8)).tolist() == want


def test_repeated_passages_stay_once(spark):
    rng = random.Random(4)
    words = [f"wörd{i}" for i in range(5000)]
    some = lambda n: " ".join(rng.choices(words, k=n))
    passages = [some(60) for _ in range(20)]
    texts = [f"{some(40)}\n{p} {some(30)}" for p in passages for _ in range(3)] + [some(100) for _ in range(20)]
    texts += [None, "", " ", texts[0], "same few words", "same few words"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    rows = {row.doc_id: row for row in chunk_dedup.without_repeats(docs).collect()}
    assert len(rows) == len(texts) and all(row.start == 5 for row in rows.values())
    caught = 0
    for number, row in rows.items():
        text, kept, at = texts[number] or "", "", 0
        for cut in row.removed:
            kept, at = kept + text[at : cut.start], cut.start + cut.length
        assert (row.text or "") == kept + text[at:]
        if number < 60:
            assert number % 3 or not row.removed  # the first text with a passage keeps it
            cut = [text[c.start :][: c.length].strip() for c in row.removed]
            caught += cut == [passages[number // 3]]
        elif number < 80:
            assert not row.removed
    assert caught == 40
    assert rows[80].text is None and rows[83].text == "" and rows[85].text == "same few words"


def test_cuts_are_the_windows_that_stand_earlier(spark):
    rng = random.Random(6)
    some = lambda n: rng.choices([f"w{i}" for i in range(3000)], k=n)
    texts = [["ha"] * 70, some(30) + ["ha"] * 45 + some(5), some(19), some(400)]
    for size in [*range(15, 35)] * 3:  # parts of earlier texts, of about the least length
        source = rng.choice(texts)
        start = rng.randrange(max(1, len(source) - size))
        texts.append(some(rng.randrange(30)) + source[start : start + size] + some(rng.randrange(30)))
    texts.append(texts[3][:50] + some(3) + texts[3][:50])
    long = some(500)
    for changed in range(12):  # copies, some of them with changed words
        texts.append(list(long))
        for place in rng.sample(range(500), changed // 3 * 5):
            texts[-1][place] = "new"
    joined = [rng.choice([" ", "\n", "  "]).join(text) for text in texts]
    ids = [None, *range(1, len(texts))]
    ids[5] = ids[4]  # two texts under one id
    docs = spark.createDataFrame(list(zip(ids, joined, range(len(ids)))), "doc_id long, text string, number int")
    rows = {row.number: row for row in chunk_dedup.without_repeats(docs).collect()}
    first = {}
    for number, text in enumerate(texts):
        covered = set()
        for place in range(len(text) - 19):
            source, at = first.setdefault(tuple(text[place : place + 20]), (number, place))
            if source < number or place >= at + 20:
                covered |= set(range(place, place + 20))
        if number not in (4, 5):  # which of the two comes first is open
            assert rows[number].text.split() == [w for i, w in enumerate(text) if i not in covered]


def test_near_copies_without_an_id_and_rows_delivered_twice(spark):
    rng = random.Random(8)
    one, other = (" ".join(rng.choices([f"word{i}" for i in range(500)], k=80)) for _ in range(2))
    rows = [(None, one), (None, one), (1, one), (1, one), (2, one), (3, other), (3, other), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted((row.doc_id or 0, row.text or "") for row in left.collect()) == [
        (0, one), (0, one), (1, one), (3, other), (4, "")
    ]


def test_chunks_follow_the_content(spark):
    rng = random.Random(9)
    words = [f"w{rng.randrange(2000)}".encode() for _ in range(3000)]
    text, shifted = b" ".join(words), b" ".join([b"inserted", b"words", *words[:1500], b"more", *words[1500:]])
    plain, moved = (chunk_dedup.cut_chunks([t], 20) for t in (text, shifted))
    assert len(set(plain.digest.tolist()) - set(moved.digest.tolist())) <= 6
    assert (plain.start[plain.at] >= plain.first).all() and (plain.stop[plain.at] <= plain.first + 20).all()
    assert len(plain.first) == 2981 and len(plain.start) < 3000 / 4  # chunks of several words, not one a word


def test_passages_are_cut_from_documents_with_any_column_names(spark):
    passage = " ".join(f"word{i}" for i in range(30))
    rows = [(1, f"a {passage}", 1, 2, 3, "x"), (2, f"{passage} b", 1, 2, 3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeated int, _of int, key int, Removed string")
    once = chunk_dedup.without_repeats(docs)
    again = chunk_dedup.without_repeats(once)
    for found in (once, again):
        assert found.columns == ["doc_id", "text", "repeated", "_of", "key", "removed"]
        assert sorted(r.text for r in found.collect()) == [f"a {passage}", "b"]
