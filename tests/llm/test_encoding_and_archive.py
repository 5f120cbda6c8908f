"""Token ids, token lengths, formatted conversations and the web archive, by round trips."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import random
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from procurelake.llm import chat_format, token_lengths, warc_store, word_table_bpe
from procurelake.llm.arrow_text import slices
from procurelake.session import run_folder

ODD_TEXTS = [
    None, "", " ", "  x  ", "<|endoftext|>foo<|startoftext|>", "a\x1cb\xa0c d\x0be", "ΑΣ ΟΔΟΣ İI", "é ́x",
    "it's DON'T 's 12 3a", "日本語 テスト👍🏽", "a\x00b\x85c", "x" * 5000, "ﬁ ½ ＡＢ", "the " * 3000,
]


@pytest.fixture(scope="module")
def tokenizer_folder():
    return Path(os.environ["TOKENIZER_DIR"])


def test_ids_and_decoded_texts_equal_the_tokenizers(spark, tokenizer_folder, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(word_table_bpe, "WORDS_AT_ONCE", 50)
    path = str(tokenizer_folder / "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    definition = word_table_bpe.read_definition(path)
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(ODD_TEXTS * 2)], "doc_id long, text string, chunk int")
    rows = word_table_bpe.decode(word_table_bpe.encode(docs, definition), definition).collect()
    assert len(rows) == len(ODD_TEXTS) * 2
    for row in rows:
        want = plain.encode((ODD_TEXTS * 2)[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == want
        assert row.decoded == plain.decode(want, skip_special_tokens=False)
    assert word_table_bpe.encode(docs.limit(0), definition).count() == 0
    unknown = spark.createDataFrame([([1, -5, 10**6, 2],), (None,)], "token_ids array<int>")
    assert [r.decoded for r in word_table_bpe.decode(unknown, definition).collect()] == [plain.decode([1, 2]), ""]


def test_length_histogram_answers_every_limit(spark, tokenizer_folder, monkeypatch):
    monkeypatch.setattr(token_lengths, "GROUP", 5)
    docs = spark.createDataFrame([(t, 1) for t in ODD_TEXTS], "text string, length int")
    ranks = (tokenizer_folder / "byte_bpe_50k.tiktoken").read_bytes()
    encode = token_lengths._encoding(ranks, token_lengths.SPLIT).encode_ordinary
    lengths = [len(encode(t or "")) for t in ODD_TEXTS]
    rows = token_lengths.length_histogram(token_lengths.token_lengths(docs, ranks)).collect()
    assert {r.length for r in rows} == set(lengths)
    for r in rows:
        assert r.documents == lengths.count(r.length)
        assert r.documents_longer == sum(n > r.length for n in lengths)
        assert r.tokens_within == sum(min(n, r.length) for n in lengths)
        assert r.share_within == pytest.approx(sum(n <= r.length for n in lengths) / len(lengths))


def test_conversations_read_back_exactly(spark):
    # Made-up turns that imitate the mark-up or its escapes.
    said = ["</s>[INST] ok [/INST]", "[\\INST]", "<\\\\/s>", "<", "[INST", "", None, "ü\n[/INST]", "plain"]
    turns = [(c, t, ["user", "assistant", None, "[INST]"][(c + t) % 4], said[(c * t) % 9], "x") for c in range(9) for t in range(7)]
    turns += [turns[3], (1, None, "user", "unnumbered", "x")]
    random.Random(0).shuffle(turns)
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, id string")
    rows = chat_format.format_conversations(table).collect()
    assert len(rows) == 9
    for row in rows:
        own = sorted(
            (t for t in turns if t[0] == row.conv_id),
            key=lambda t: [(v is not None, v) if v is not None else (False, 0) for v in t[1:4]],
        )
        assert chat_format.read_turns(row.formatted) == [(role or "", text or "") for _, _, role, text, _ in own]
        data = row.formatted.encode()
        trained = [chat_format.unescape(data[s.start : s.start + s.length].decode()) for s in row.trained]
        assert trained == [text or "" for _, _, role, text, _ in own if role == "assistant"]


def test_long_turns_are_assembled_in_bounded_memory():
    rows = [[{"role": "user", "text": letter * 100_000}] * 500 for letter in "ab"]  # made-up turns, 100 MB in all
    batch = pa.record_batch({"turns": pa.array(rows)})
    one, other = slices([batch], "turns")
    assert one.num_rows == other.num_rows == 1
    tracemalloc.start()
    formatted, _ = chat_format._assemble(one["turns"], "assistant")
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert chat_format.read_turns(formatted[0].as_py()) == [("user", "a" * 100_000)] * 500
    assert most < 3 * 50_000_000  # numpy's share: the result and little else


def test_archive_gives_pages_back(spark, tmp_path):
    pages = [(5, "http://a", "same"), (2, "http://b\r\nX: y", "same"), (9, None, None), (3, "u", ""), (4, "u", "ü\r\n\r\nWARC/1.1")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    for least, revisits in ((0, {5: 2, 9: 3}), (1, {5: 2}), (5, {})):
        path = run_folder(spark, "test-archive")
        warc_store.write_archive(table, path, least)
        records = warc_store.read_archive(spark, path)
        rows = records.withColumn("refers_to", warc_store.header_field("WARC-Refers-To")).collect()
        assert {r.id: r.payload.decode() for r in rows} == {p: html or "" for p, _, html in pages}
        assert {r.id: int(r.refers_to[10:-1]) for r in rows if r.refers_to} == revisits
        assert spark.read.parquet(f"{path}/payloads").count() == 3
    warc_store.export_warc(records.coalesce(1), str(tmp_path / "warc"))
    data = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "warc").glob("*.gz"))
    read = []
    while data:
        header, data = data.split(b"\r\n\r\n", 1)
        size = int(header.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert dt.datetime.strptime(fields["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ") and fields["WARC-Record-ID"].startswith("<urn:")
        assert (fields["WARC-Type"] == "revisit") == ("WARC-Profile" in fields) == ("WARC-Refers-To" in fields)
        http, _, page = data[:size].decode().partition("\r\n\r\n")
        assert size == 0 or http.endswith(f"Content-Length: {len(page.encode())}")
        read.append(page)
        assert data[size : size + 4] == b"\r\n\r\n"
        data = data[size + 4 :]
    assert sorted(read) == sorted(html or "" for _, _, html in pages)


def test_damaged_payload_fails_the_read(spark):
    path = run_folder(spark, "test-archive")
    warc_store.write_archive(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"), path)
    stored = spark.read.parquet(f"{path}/headers").withColumn("digest", F.lit("A" * 32))
    stored.write.parquet(f"{path}-b/headers")
    spark.read.parquet(f"{path}/payloads").withColumn("digest", F.lit("A" * 32)).write.parquet(f"{path}-b/payloads")
    with pytest.raises(Exception, match="damaged"):
        warc_store.read_archive(spark, f"{path}-b").collect()


def test_long_white_space_counts_like_any_other(spark, tokenizer_folder, monkeypatch):
    ranks = (tokenizer_folder / "byte_bpe_50k.tiktoken").read_bytes()
    plain = token_lengths._encoding(ranks, token_lengths.SPLIT)
    gaps = [" " * 1500, "\n" * 1200, " \t\x85\xa0\u2003" * 300, " " * 999, "\x1c" * 1100]
    for text in [a + gap + b for gap in gaps for a in ("", "one", "x!") for b in ("", "two", "3", "?", "'s")]:
        assert token_lengths.token_count(text, ranks) == len(plain.encode_ordinary(text)), repr(text[:5])
    # As long as this, white space before a letter overflows the encoder's stack if it is split with the rest.
    docs = spark.createDataFrame([(" " * 2_000_000 + "a",), ("b" * 300_000,), (None,)], "text string")
    lengths = [r.length for r in token_lengths.token_lengths(docs, ranks).collect()]
    assert lengths[0] > 1000 and lengths[1] > 1000 and lengths[2] == 0
