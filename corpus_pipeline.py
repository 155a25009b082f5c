"""Raw documents to training sequences: quality, near-duplicates, repeated passages, packing.

Each stage is a function of (spark, docs, folder).  All but the last return documents with
their columns unchanged; each stage's result is written before the next one starts, so a
lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import near_dedup, packing, quality, suffix_dedup
from salesmart.llm.queries import read, tokenizer
from salesmart.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, read(spark, root, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_copies(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut strings of 100 or more bytes that occur earlier; drop documents without any text left, blank ones included."""
    return suffix_dedup.cut_repeated_strings(docs).where("trim(text) != ''")


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    return packing.pack(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, f"pipeline/{name.replace(' ', '-')}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, root)
