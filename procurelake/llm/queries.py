"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns one result table."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm import (
    chat_format,
    chunk_dedup,
    decontamination,
    license_scan,
    ngram_join,
    quality_model,
    quality_rules,
    run_detection,
    simhash_dedup,
    token_lengths,
    warc_store,
    word_table_bpe,
)
from procurelake.session import run_folder

WORD_BPE = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
# Documents that score less are rejected.
LEAST_SCORE = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and the newest policy's verdict for every document."""
    entries = quality_rules.ledger(_table(spark, folder, "documents"))
    return entries.withColumns(
        {"base_failed": ~quality_rules.kept_by("base"), "kept": quality_rules.kept_by("2025-2")}
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back, and describe every record from what was read."""
    path = run_folder(spark, "page-archive")
    warc_store.write_archive(_table(spark, folder, "pages"), path)
    page = lambda field: F.regexp_extract(warc_store.header_field(field), r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return warc_store.read_archive(spark, path).select(
        page("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        warc_store.header_field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
    )


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training, to judge the model by."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def trained_model(spark: SparkSession, folder: str) -> quality_model.QualityModel:
    """The quality model of the labelled documents that are not held out."""
    labels = _table(spark, folder, "labels").where(~held_out())
    return quality_model.fit(_table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality, by a model fitted to the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = quality_model.score(docs, trained_model(spark, folder))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted")
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    definition = word_table_bpe.read_definition(str(tokenizer_file(WORD_BPE)))
    encoded = word_table_bpe.encode(_table(spark, folder, "documents"), definition)
    return word_table_bpe.decode(encoded, definition).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and in how many items."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = decontamination.covered_words(F.col("hits"))
    listed = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and where they were cut out."""
    return chunk_dedup.without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back from the formatted text, and return digests of what was read."""
    formatted = chat_format.format_conversations(turns)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, text, spans in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "trained"))):
                read, data = chat_format.read_turns(text), text.encode()
                trained = "".join(
                    chat_format.unescape(data[s["start"] : s["start"] + s["length"]].decode()) for s in spans
                )
                rows.append({
                    "conv_id": conv, "n_turns": len(read),
                    "turns_sha256": digest("".join(f"{role}\n{said}\n" for role, said in read)),
                    "loss_chars": len(trained), "loss_sha256": digest(trained), "formatted_chars": len(text),
                })
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema({
        "conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
        "loss_sha256": pa.string(), "formatted_chars": pa.int64(),
    })
    return formatted.mapInArrow(
        work,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The similarity fingerprint of every document and the group of near copies it belongs to."""
    found = simhash_dedup.near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct word sequences each document has, and the group of documents that share most of them."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"))


def token_budget(spark: SparkSession, folder: str) -> DataFrame:
    """What every context limit means for the corpus: documents cut, tokens kept, share that fits."""
    ranks = tokenizer_file(BYTE_RANKS).read_bytes()
    return token_lengths.length_histogram(token_lengths.token_lengths(_table(spark, folder, "documents"), ranks))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """What repeats periodically within each document: the run with most periods, and digests of all runs and of the rest."""
    found = run_detection.find_runs(docs)
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{part}").alias(part) for part in ("start", "length", "period")],
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
