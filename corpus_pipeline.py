"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarifa.llm import mixing, near_duplicates, packing, quality, queries, substrings
from tarifa.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scored = quality.score_quality(docs, queries.trained_quality(spark, docs, folder))
    return scored.where(scored["score"] >= queries.GOOD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without passages that occur elsewhere."""
    return substrings.remove_repeats(docs).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents repeated or left out so that sources have their target shares."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2,048 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each reads what the one before has written."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
