"""The corpus pipeline: from raw documents to token ids, in stages that each write a table.

Every stage takes (spark, documents, folder of tables) and returns the documents that it keeps, as it
leaves them; the last one returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm import chunk_dedup, decontamination, quality_model, queries, simhash_dedup, word_table_bpe
from procurelake.session import materialize


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    scored = quality_model.score(docs, queries.trained_model(spark, folder), to_col="_score")
    return scored.where(F.col("_score") >= queries.LEAST_SCORE).drop("_score")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id.

    Rows that repeat both id and text are one document, of which one row stays. Rows without an id all stay.
    """
    named = docs.where("doc_id is not null")
    groups = simhash_dedup.near_duplicates(named)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    once = named.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that another document has already; n_chars follows the text."""
    left = chunk_dedup.without_repeats(docs).drop("removed")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def reject_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose own text holds a passage of ``benchmark``, whatever their ids."""
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = decontamination.contamination(keyed, benchmark, id_col="_row")
    return keyed.join(found.where(F.size("hits") > 0).select("_row"), "_row", "left_anti").drop("_row")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, token_ids, decoded) of every document, decoded being the text that the ids stand for."""
    definition = word_table_bpe.read_definition(str(queries.tokenizer_file(queries.WORD_BPE)))
    return word_table_bpe.decode(word_table_bpe.encode(docs, definition), definition)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near-duplicate documents", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", reject_benchmark_passages),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, each to the stored result of the one before."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
