"""Jobs over a corpus folder: each reads ``<folder>/<table>.parquet`` and runs one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import near_dedup, packing, quality, recompression, sentence_pieces, suffix_dedup, tokens, topk, url_filter, whitening

#: Verdict, host and path of the rules for web addresses.
ADDRESS_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file, by default from the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def model_file(name: str, folder: str | None = None) -> bytes:
    """The bytes of a tokenizer model, by default from the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Per document: what is left once byte strings that occur earlier are cut."""
    return suffix_dedup.repeated_string_report(read(spark, root, "documents"))


def repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """Per document: what is left once word sequences that occur earlier are cut."""
    return recompression.repeated_word_report(read(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors closest to every fiftieth one."""
    return topk.top_scores(read(spark, root, "embeddings"), lambda vec_id: vec_id % 50 == 0)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its tokens in a lower-case vocabulary, and the text they decode to."""
    return tokens.round_trip_report(read(spark, root, "documents"), tokenizer("word_bpe_49k.json"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its tokens in a SentencePiece vocabulary, and the text they decode to."""
    return sentence_pieces.piece_report(read(spark, root, "documents"), model_file("piece_bpe_32k.model"))


def address_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages may be crawled, by their address."""
    return url_filter.judge_addresses(read(spark, root, "pages"), ADDRESS_RULES)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the group of near-duplicates it belongs to, by shingles of four words."""
    return near_dedup.near_groups(read(spark, root, "documents"), size=4, percent=80)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many tokens it has, and whether it is over the limit of 512."""
    return tokens.token_counts(read(spark, root, "documents"), tokenizer("byte_bpe_50k.json"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The sixteen leading whitened components of every vector."""
    return whitening.whiten(read(spark, root, "embeddings"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how likely it is good text, learnt from the labelled ones."""
    return quality.quality_report(read(spark, root, "documents"), read(spark, root, "labels"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 2,048 tokens: where each piece of each document goes."""
    return packing.pack(read(spark, root, "documents"), tokenizer("byte_bpe_50k.json"))
