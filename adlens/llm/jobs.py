"""The jobs of this package: each reads its tables from a folder and applies one operator to all rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import (
    byte_bpe,
    decontamination,
    importance,
    lexical_search,
    passages,
    personal_data,
    quality_rules,
    simhash,
    token_automaton,
    token_counts,
    token_files,
    url_filter,
)
from adlens.session import scratch_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality measures and whether the rules keep it."""
    rated = quality_rules.rate(documents(spark, folder).select("doc_id", "text"))
    return rated.select("doc_id", *quality_rules.BASE, "base_failed", "kept", "p_good")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of tokens, and whether it exceeds a context of 1,024."""
    return token_counts.count_tokens(documents(spark, folder), vocabulary("byte_bpe_50k.json"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return byte_bpe.round_trip(documents(spark, folder), vocabulary("byte_bpe_multi_50k.tiktoken"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies that it belongs to."""
    return simhash.groups(documents(spark, folder))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the personal data found in it."""
    return personal_data.report(documents(spark, folder))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item of which the document holds a copy, edited or not."""
    return decontamination.find_passages(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def choose_by_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its weight, and whether it is drawn as one of those like the good labelled ones.

    Good ones are of high quality and not toxic. Those kept out of the target set the cut.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null and toxic is not null")
    wanted = F.expr("quality = 1 and toxic = 0").alias("wanted")
    return importance.resample_by_labels(documents(spark, folder), labels.select("doc_id", wanted))


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the verdict on its address."""
    return url_filter.judge(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES)


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in files of packed token ids, read back from them."""
    place = scratch_path(spark, "token-files")
    files = token_files.write_corpus(documents(spark, folder), vocabulary("word_bpe_49k.json"), 1, place)
    return token_files.read_corpus(spark, files)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages that each document shares with others, and which document keeps them."""
    return passages.repeated_passages(documents(spark, folder))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by their words."""
    return lexical_search.search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def word_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by the token automaton and decoded again, as digests."""
    return token_automaton.round_trip(documents(spark, folder), vocabulary("word_bpe_49k.json"))
