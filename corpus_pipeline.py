"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is written before the
next one starts. All but the last return the columns of the documents. ``n_chars``, where there
is such a column, follows the text. Rows without a ``doc_id`` pass through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank.llm.line_alignment import without_shared_lines
from trafficrank.llm.near_duplicates import near_duplicate_groups
from trafficrank.llm.packing import packed_sequences
from trafficrank.llm.repeated_passages import without_repeated_passages
from trafficrank.llm.tokens import tokenizer_path
from trafficrank.llm.toxicity import toxicity_score
from trafficrank.llm.words import stored


def _with_text(changed: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` of ``row`` with the new ``text``; documents that lost their whole text go."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    left = changed.where((F.col("n_removed") == 0) | (F.trim(F.translate("text", "\t\n\x0b\x0c\r", " ")) != ""))
    return left.select(*[new.get(c, F.col("row")[c]).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return docs.where(toxicity_score(docs, labels)(F.col("text")) < 0.5)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the blocks of lines that an earlier one holds."""
    return _with_text(without_shared_lines(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    gone = near_duplicate_groups(docs).where("NOT kept").select("doc_id", "text_key").distinct()
    key = F.xxhash64("text")
    named = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"])
    kept = named.join(gone, (named["doc_id"] == gone["doc_id"]) & (key == gone["text_key"]), "left_anti")
    return kept.unionByName(docs.where("doc_id IS NULL"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages that an earlier one holds."""
    return _with_text(without_repeated_passages(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, packed into sequences of at most 2048."""
    return packed_sequences(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
