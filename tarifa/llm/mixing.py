"""Mixing sources to target shares by repeating and leaving out whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifa.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code point order, again and again.
WEIGHTS = (3, 1, 2)
#: Sources together take this many times all words, and each at most so many times its own.
MIX_SHARE = 1.5
MOST_REPEATS = 2.0
#: Seeds tried for each source; the one whose draws come nearest to the target is used.
SEEDS = 32


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame) -> DataFrame:
    """Words to take from each source: its weight's share, at most ``MOST_REPEATS`` times its own.

    ``sources`` has ``source`` and ``source_size``. What a source cannot take is
    shared among the others by weight, until none is above its limit. So all
    sources below their limit share one level of words per weight. In the order
    in which sources reach their limits, that level is the highest that any
    prefix of full sources leaves for the rest. These windows see one row for
    each source.
    """
    everyone = Window.partitionBy()
    by_limit = Window.orderBy("full_at", "place").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.col("place") - 1) % len(WEIGHTS) + 1).cast("int"))
    limit = MOST_REPEATS * F.col("source_size")
    left = MIX_SHARE * F.sum("source_size").over(everyone) - F.coalesce(F.sum(limit).over(by_limit), F.lit(0.0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(by_limit), F.lit(0))
    return (
        sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", weight)
        .withColumn("full_at", limit / F.col("weight"))
        .withColumn("level", left / weight_left)
        .withColumn("target", F.least(limit, F.col("weight") * F.max("level").over(everyone)))
        .select("source", "source_size", "target")
    )


def _drawn(seed: Column, part: Column) -> Column:
    """One draw for each document and seed, true with probability ``part``."""
    draw = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.col("size"), seed), 11) / F.lit(float(1 << 53))
    return draw < part


def plan_mix(docs: DataFrame) -> DataFrame:
    """Each document with ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    A source's rate is its target over its size. A document is taken floor(rate)
    times, and once more with the probability that is left, by a draw from a hash
    of its id. Documents that share an id and a size share their draws. Empty
    documents have size 0. A null source is a source of its own, the last one.
    Reruns give the same result. Columns with these names are replaced.
    """
    sized = docs.withColumn("size", word_count(F.col("text")))
    sizes = materialize(sized.select("doc_id", "source", "size"), "sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    rates = materialize(targets.withColumn("whole", F.floor(rate)).withColumn("part", rate - F.floor(rate)), "rates")
    # Stored, so Spark knows its size and sends it to the documents only while it is small.
    tried = _with_rates(sizes, rates).groupBy("source").agg(
        F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.first("whole").alias("whole"), F.first("part").alias("part"),
        F.array(*(F.struct(F.abs(F.sum(F.col("size") * (F.col("whole") + _drawn(F.lit(seed), F.col("part")).cast("int"))) - F.first("target")).alias("miss"), F.lit(seed).alias("seed")) for seed in range(SEEDS))).alias("tries"),
    )
    chosen = materialize(tried.withColumn("seed", F.array_min("tries")["seed"]).drop("tries"), "seeds")
    copies = F.col("whole") + _drawn(F.col("seed"), F.col("part")).cast("int")
    return (
        _with_rates(sized.drop("source_size", "target", "copies", "taken", "whole", "part", "seed"), chosen)
        .withColumn("copies", copies.cast("int"))
        .withColumn("taken", F.col("size") * F.col("copies"))
        .drop("whole", "part", "seed")
    )


def _with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    named = rates.withColumnRenamed("source", "rate_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("rate_source"))).drop("rate_source")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as ``plan_mix`` takes it, with the columns it came with."""
    names = {"doc_id", "source", "text"}
    row = F.struct(*(F.col(c) for c in docs.columns))
    planned = plan_mix(docs.select(*names, row.alias("row")))
    return planned.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
