"""Quality rules, quality scores, benchmark passages and licence notices on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from procurelake.llm import decontamination, license_scan, quality_model, quality_rules

SCHEMA = "doc_id long, text string, words string, id int, length int"
VOCABULARY = [f"w{i}" for i in range(30)] + ["Straße", "ÉTÉ", "a-b"]


def table(spark, texts):
    """Documents with columns whose names clash with those the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 7, None) for i, t in enumerate(texts)], SCHEMA)


def made_up_texts(seed=1):
    rng = random.Random(seed)
    texts = [None, "", "  \n\t ", "one", "one two", "a a a a a", "x\n\nx\ny\n x", "## $$ && | <b>", "GROSS " * 60]
    texts += [" ".join(rng.choices(VOCABULARY, k=rng.randint(1, 200))) for _ in range(40)]
    return texts + [" ".join(rng.choices(VOCABULARY[:4], k=3000)), texts[-1], texts[-1]]


def test_rule_measurements_match_counting(spark):
    texts = made_up_texts()
    for row in quality_rules.ledger(table(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        places = defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i : i + 3])].append(i)
        repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
        lines = [line for line in text.split("\n") if line.split()]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert bool(row.failed_rules & 1) == (len(words) < 50)


def test_ablation_counts_documents_that_one_rule_rejects(spark):
    entries = quality_rules.ledger(table(spark, made_up_texts()))
    bits = [row.failed_rules for row in entries.collect()]
    for row in quality_rules.ablation(entries, "2025-2").collect():
        bit = 1 << list(quality_rules.RULES).index(row.rule)
        assert (row.failed, row.only_this_rule) == (sum(b & bit > 0 for b in bits), sum(b == bit for b in bits))
    assert quality_rules.ledger(table(spark, [])).count() == 0


@pytest.mark.parametrize("short", [False, True])
def test_benchmark_hits_match_comparing_every_window(spark, short):
    rng = random.Random(3)
    items = [" ".join(rng.choices(VOCABULARY, k=rng.randint(10, 30))) for _ in range(8)] + [None, " . ", "w1 " * 40]
    items += ["w3 w4", "W5, w6 w7 w8 w9 w10 w11", "Straße"] if short else []
    texts = made_up_texts()
    texts += [f"{rng.choice(VOCABULARY)} {item}; w2" for item in items if item] + [items[0][5:], "w1 " * 300]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    split = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = defaultdict(set)
    for number, item in enumerate(items):
        words = split(item)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i : i + size])].add(number)
    found = decontamination.contamination(table(spark, texts), benchmark)
    rows = found.withColumn("n_hit", decontamination.covered_words(F.col("hits"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words, covered, hit = split(texts[row.doc_id]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if numbers := windows.get(tuple(words[i : i + size])):
                    hit |= numbers
                    covered |= set(range(i, i + size))
        assert (row.n_words, row.n_hit, set(row["items"])) == (len(words), len(covered), hit)


def test_benchmark_hits_of_rows_without_an_id_of_their_own(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    rows = [(None, f"so {passage}"), (None, "clean"), (1, passage), (1, "clean too"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, passage)], "item_id long, text string")
    found = decontamination.contamination(docs, benchmark).collect()
    assert sorted((row.doc_id or 0, row.n_words, len(row.hits)) for row in found) == [
        (0, 0, 0), (0, 1, 0), (0, 13, 3), (1, 2, 0), (1, 12, 3)
    ]
    left = corpus_pipeline.without_benchmark_passages(docs, benchmark)
    assert sorted(row.text or "" for row in left.collect()) == ["", "clean", "clean too"]


def test_quality_model_separates_unseen_texts(spark):
    rng = random.Random(5)
    plain = [" ".join(rng.choices(VOCABULARY[:30], k=60)) for _ in range(80)]
    noisy = [" ".join(w + "$$$" for w in rng.choices(VOCABULARY[:30], k=60)) for _ in range(80)]
    docs = table(spark, [t for pair in zip(plain, noisy) for t in pair] + [None, ""])
    labels = docs.where("doc_id < 100").select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"))
    labels = labels.unionByName(spark.createDataFrame([(3, None), (9999, 1)], "doc_id long, quality long"))
    rows = quality_model.score(docs, quality_model.fit(docs, labels)).collect()
    assert len(rows) == 162 and all(0 <= row.score <= 1 for row in rows)
    assert all((row.score >= 0.5) == (row.doc_id % 2 == 0) for row in rows if 100 <= row.doc_id < 160)
    untrained = quality_model.fit(docs, labels.limit(0))
    assert {row.score for row in quality_model.score(docs, untrained).collect()} == {0.5}


def test_licence_notices_and_their_differences(spark):
    texts = [
        "w1 w2. Licensed under the\nApache License,  Version 1.1. w3", "released under the mit license", None, "",
        "licensed electrician, permission slip", "Released under the MIT License. " * 2,
        "Licensed under CC BY-NC 4.0.", "Released under the new MIT License",
    ]
    rows = license_scan.scan_licenses(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.license, tuple(r.differences)) for r in rows) == [
        (0, "Apache", ("2.0 -> 1.1",)), (1, "MIT", ()), (5, "MIT", ()), (5, "MIT", ()), (6, "CC BY-NC", ()),
        (7, "MIT", ("-> new",)),
    ]
    assert texts[0][rows[0].start :][: rows[0].length].endswith("1.1")


@pytest.mark.parametrize("text, licenses", [
    ("This project is licensed under the MIT License", ["MIT"]),
    ("modify it under the terms of the GNU General Public License as published by the Foundation", ["GPL"]),
    ("under the terms of the GNU Lesser General Public License", ["LGPL"]),
    ("under the terms of the GNU Library General Public License", ["LGPL"]),
    ("This library is licensed under the GNU Affero General Public License v3", ["AGPL"]),
    ("Licensed under CC BY-NC-SA 4.0", ["CC BY-NC-SA"]),
    ("licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License", ["CC BY-SA"]),
    ("Licensed under CC0", ["CC0"]),
    ("Licensed under CC BY 4.0. Licensed under CC BY 4.0.", ["CC BY"] * 2),
    ("licensed under the Foo License; a public licence, general permission is needed", []),
    ("Licensed under the Apache License, Version 2.0. Released under the MIT License.", ["Apache", "MIT"]),
    ("// SPDX-License-Identifier: GPL-2.0-or-later", ["GPL"]),
])
def test_licences_of_common_notices(text, licenses):
    assert [notice["license"] for notice in license_scan.scan_text(text)] == licenses


@pytest.mark.parametrize("name, body", [
    ("BSD", license_scan.BSD_TEXT), ("ISC", license_scan.ISC_TEXT), ("MIT", license_scan.MIT_TEXT),
])
def test_whole_licence_texts_are_one_notice_each(name, body):
    text = f"{'some words before it ' * 60}{body.replace('AUTHOR', 'WRITER')}{'and words after it ' * 60}"
    found, = license_scan.scan_text(text)
    assert found["license"] == name and found["saving"] > 0.5
    assert text[found["start"] :][: found["length"]].split() == body.replace("AUTHOR", "WRITER").split()[:-1] + ["DAMAGE" if name == "BSD" else "SOFTWARE"]
    assert set(found["differences"]) <= {"author -> writer", "authors -> writers"}


def test_notices_that_do_not_help_to_compress_are_not_tried(monkeypatch):
    monkeypatch.setattr(license_scan, "_saving", lambda block, notice: 0.0)
    assert license_scan.scan_text("Released under the MIT License") == []


def test_one_text_with_very_many_benchmark_hits(spark):
    docs = table(spark, ["zero " * 200_000])
    benchmark = spark.createDataFrame([(1, "zero " * 10)], "item_id long, text string")
    found = decontamination.contamination(docs, benchmark).select(F.size("hits").alias("n"), "n_words").first()
    assert (found.n, found.n_words) == (199_991, 200_000)


def test_quality_model_learns_from_any_column_names(spark):
    docs = table(spark, ["good words", "bad $$$"] * 10).withColumns({"_id": F.lit("x"), "_label": F.lit(7)})
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"))
    good, bad = quality_model.score(docs, quality_model.fit(docs, labels)).orderBy("doc_id").limit(2).collect()
    assert good.score > bad.score
