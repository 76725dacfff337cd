"""Token counts and token ids of whole texts, computed where the documents lie."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifa.llm.pretokens import BatchEncoder, frequent_lengths


def share_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """The tokenizer file's content (a few MB) for every worker; only the driver reads the file."""
    return spark.sparkContext.broadcast(Path(tokenizer_file).read_text())


@lru_cache(maxsize=2)
def worker_encoder(tokenizer_json: str) -> BatchEncoder:
    """One encoder for all tasks of a worker, so its cache of pre-tokens stays warm."""
    return BatchEncoder(tokenizer_json)


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of a text column, without special tokens at its ends.

    Workers look every pre-token up in two tiers: a broadcast table of frequent
    pre-token lengths, which has a fixed size, then the worker's own cache, which
    encodes what it misses. No pre-token is shuffled. A null or empty text has 0.
    """
    tokenizer = share_tokenizer(spark, tokenizer_file)
    frequent = spark.sparkContext.broadcast(frequent_lengths(tokenizer.value))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = worker_encoder(tokenizer.value)
        encoder.frequent = frequent.value
        for texts in batches:
            slices = [counts for _, counts, _ in encoder.encode(texts, with_ids=False)]
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *slices]))

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """The documents with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    One row comes out for each row that goes in, repeated rows too. A null text
    counts as an empty one. Columns of these three names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return (
        docs.withColumn("n_tokens", token_count(docs.sparkSession, text, tokenizer_file))
        .withColumn("n_bytes", F.octet_length(text).cast("long"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
