"""Exact and approximate global ranks without a single-task window.

An unpartitioned ``row_number()`` window moves every row into one task. The
exact rank here stores its input, range-partitions the rows on the sort key
(Spark samples the split points), numbers rows inside each sorted partition,
stores that numbered table once in the shared folder, and adds the running
count of all earlier partitions, taken from a table with one row per
partition. Every task holds only its own range, and a hot value is split across
partitions because the final tie-breaker is unique. Bins need even less: only
rows near a cut between two bins are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifa.session import default_partitions, materialize

# Target rows per range partition of the exact rank.
ROWS_PER_RANGE = 2_000_000
#: Rows this close to a cut between bins, as a share of all rows, are ranked exactly; others need no rank.
CUT_MARGIN = 1e-3
#: The quantile sketch errs by at most a tenth of that margin.
SKETCH_ACCURACY = 10_000

_PID = "_rank_pid"
_IDX = "_rank_idx"
_TIE = "_rank_tie"


def exact_rank(
    df: DataFrame,
    order: Sequence[str],
    group: str | None = None,
    rank_col: str = "rank",
    count_col: str | None = None,
    partitions: int | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Add a 1-based rank by ascending ``order`` (nulls first), within ``group`` if given.

    Rows tied on every ``order`` column get distinct ranks in arbitrary order.
    ``group`` must have few values (a stratum flag, say). With ``count_col``,
    the group's row count is added as well. Only rows meeting ``where`` are
    ranked and returned; the condition is applied to the stored input, so a
    condition on a derived column reads the stored value instead of being
    pushed, expression and all, beneath the plan that derives it.
    """
    spark = df.sparkSession
    keys = ([group] if group else []) + list(order) + [_TIE]
    sort_keys = [F.col(k).asc_nulls_first() for k in keys]
    # Range partitioning samples its input and then shuffles it: two passes.
    # Reading stored rows makes both passes cheap and the tie-breaker stable.
    stored = materialize(df, "rank-input")
    if where is not None:
        stored = stored.filter(where)
    if partitions:
        n_parts = partitions
    else:
        # A Parquet count reads only file footers; size ranges to a bounded row count.
        rows = stored.count()
        n_parts = max(default_partitions(spark), -(-rows // ROWS_PER_RANGE))
    numbered = (
        stored.withColumn(_TIE, F.monotonically_increasing_id())
        .repartitionByRange(n_parts, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_IDX, F.monotonically_increasing_id())
        .drop(_TIE)
    )
    # Row positions depend on the run; store them once so every use agrees.
    numbered = materialize(numbered, "ranked")

    part_keys = ([group] if group else []) + [_PID]
    per_part = numbered.groupBy(*part_keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_IDX).alias("_first")
    )
    w = Window.partitionBy(*([group] if group else [])).orderBy(_PID)
    # Renamed keys: this small table derives from ``numbered``, so shared names would be ambiguous.
    per_part = per_part.select(
        *([F.col(group).alias("_p_group")] if group else []),
        F.col(_PID).alias("_p_pid"),
        "_first",
        F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"),
    )
    cond = [F.col(_PID) == F.col("_p_pid")]
    if group:
        cond.append(F.col(group).eqNullSafe(F.col("_p_group")))
    # One row per partition and group: small enough for every task, so ranked rows are not shuffled again.
    ranked = numbered.join(F.broadcast(per_part), cond, "inner").select(
        *numbered.columns,
        (F.col("_before") + (F.col(_IDX) - F.col("_first")) + F.lit(1)).alias(rank_col),
        F.col("_total"),
    )
    out_cols = [c for c in df.columns] + [rank_col] + ([count_col] if count_col else [])
    if count_col:
        ranked = ranked.withColumnRenamed("_total", count_col)
    return ranked.select(*out_cols)


def decile_of_rank(rank_col: str, n_col: str, bins: int = 10) -> Column:
    """max(1, ceil(bins*(r-1)/(n-1))) in exact integer arithmetic; 1 when n = 1."""
    return F.expr(
        f"CAST(CASE WHEN `{n_col}` <= 1 THEN 1 "
        f"ELSE greatest(1, ({bins} * (`{rank_col}` - 1) + `{n_col}` - 2) div (`{n_col}` - 1)) END AS INT)"
    )


def exact_bins(df: DataFrame, order: Sequence[str], bins: int, bin_col: str, stored: bool = False) -> DataFrame:
    """Rows whose first ``order`` column is set, with their bin (1 to ``bins``) by exact rank.

    Bins are those of ``decile_of_rank``. Only rows near a cut are sorted: a
    quantile sketch gives for each cut a range of values that holds it, and a
    row outside all ranges is placed by comparing its value with them. Rows
    inside are ranked among themselves, after the counted rows below them.
    ``stored`` says that ``df`` reads a stored table, so that no copy is needed.
    """
    value = F.col(order[0])
    rows = (df if stored else materialize(df, "bin-input")).filter(value.isNotNull())
    n = rows.agg(F.count(value)).first()[0]
    if not n:
        return rows.withColumn(bin_col, F.lit(1))
    cuts = [(0.5 + d * (n - 1) // bins) / n for d in range(1, bins)]
    edges = [min(1.0, max(0.0, q + side)) for side in (-CUT_MARGIN, CUT_MARGIN) for q in cuts]
    found = rows.agg(F.percentile_approx(value, edges, SKETCH_ACCURACY)).first()[0]
    lows, highs = found[: len(cuts)], found[len(cuts) :]
    passed = reduce(add, ((value > F.lit(high)).cast("int") for high in highs))
    near = reduce(or_, (value.between(F.lit(low), F.lit(high)) for low, high in zip(lows, highs, strict=True)))
    far = rows.filter(~near).withColumn(bin_col, passed + F.lit(1))
    counts = {r[bin_col]: r["count"] for r in far.groupBy(bin_col).count().collect()}
    below = F.array(*(F.lit(c).cast("long") for c in accumulate(counts.get(b, 0) for b in range(1, bins + 1))))
    ranked = (
        exact_rank(rows.filter(near), order, rank_col="_rank")
        .withColumn("_rank", F.col("_rank") + F.element_at(below, passed + F.lit(1)))
        .withColumn("_n", F.lit(n))
    )
    return far.unionByName(ranked.withColumn(bin_col, decile_of_rank("_rank", "_n", bins)).drop("_rank", "_n"))
