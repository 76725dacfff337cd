"""Training-data jobs over a folder of tables, each taking a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifa.llm import alignment, fill_middle, mixing, near_duplicates, packing, quality, substrings, token_files, tokens, vectors
from tarifa.llm import personal_data as personal_data_spans
from tarifa.session import stage_path

TOKENIZER = "byte_bpe_50k.json"
OTHER_TOKENIZER = "piece_bpe_32k.model"
#: Documents whose id's checksum is a multiple of this are held out from training.
FOLDS = 5
#: Documents with at least this score pass as good.
GOOD = 0.3


def tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def trained_quality(spark: SparkSession, docs: DataFrame, folder: str) -> quality.QuadraticDiscriminant:
    """The quality classifier, learnt from the labels that are not held out."""
    return quality.fit_quality(docs, read(spark, folder, "labels").where(~held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document's text is, and whether its label was kept from the classifier."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, trained_quality(spark, docs, folder))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return tokens.count_tokens(docs, tokenizer_file()).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    pieces = packing.pack_documents(read(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    return vectors.nearest_vectors(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth one."""
    return vectors.largest_products(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.plan_mix(docs).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate documents to which each one belongs."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document when passages that occur elsewhere are gone."""
    left = substrings.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus as token files, read back: where each document lies and a checksum of its ids."""
    path = stage_path(spark, "token-files")
    token_files.write_token_files(read(spark, folder, "documents"), path, tokenizer_file())
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def middle_last(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with digests of the result and of the text rebuilt from it."""
    texts = fill_middle.fill_in_middle(read(spark, folder, "documents").select("doc_id", "text"))
    return texts.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document, with a digest of the aligned groups."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return alignment.align_tokenizers(docs, tokenizer_file(), tokenizer_file(OTHER_TOKENIZER), groups_sha256=digest)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, with counts and a digest of what the strict patterns find."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = personal_data_spans.find_personal_data(docs, personal_data_spans.fit_classifier(docs))
    strict = F.filter("spans", lambda s: s["strict"])
    return found.select(
        "doc_id",
        *(F.size(personal_data_spans.of_kind(strict, k)).cast("long").alias(f"n_{k}") for k in personal_data_spans.KINDS),
        F.sha2(personal_data_spans.span_list(strict), 256).alias("base_sha256"),
        personal_data_spans.span_list(F.col("spans")).alias("spans"),
    )
