"""Nearest vectors: approximate by Euclidean distance, exact by inner product.

Both searches hold a stated set of queries against all vectors, in blocks of a
bounded size: each task gets one block of vectors and one of queries, and returns
the best few of the block for each query. Spark merges these.
"""

from __future__ import annotations

from collections.abc import Callable
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096

#: Dimensions of the projection, an even number, and its seed.
PROJECTED, SEED = 8, 20240917
LEAF = 64
#: The chance that a vector nearer than the best found would have shown up by now.
CONFIDENCE = 0.98

#: Dimensions that are added up before the first candidates are dropped, and then each time.
FIRST_DIMENSIONS, NEXT_DIMENSIONS = 48, 8
#: Whole numbers up to here are exact as doubles.
EXACT = float(1 << 53)


def usable_vectors(vectors: DataFrame, allow_zero: bool) -> DataFrame:
    """One ``vec_id, embedding`` for each id: the smallest of its vectors without null or non-finite components.

    So repeated rows count once. Rows without an id and empty vectors are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = finite & (F.size("embedding") > 0)
    if not allow_zero:
        kept &= F.exists("embedding", lambda x: x != 0)
    return vectors.where("vec_id is not null and embedding is not null").where(kept).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _search(
    vectors: DataFrame, queries: DataFrame, k: int, score_type: str, order: Column,
    best: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> DataFrame:
    """The k best of all vectors for each query. Vectors of another dimension take no part in a query."""
    n_blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    n_chunks = max(1, -(-queries.count() // BLOCK_QUERIES))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    all_of = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    keys = ["dimension", "block", "chunk"]
    dealt = vectors.select(F.size("embedding").alias("dimension"), part(n_blocks).alias("block"), all_of(n_chunks).alias("chunk"), "vec_id", "embedding")
    asked = queries.select(F.size("embedding").alias("dimension"), part(n_chunks).alias("chunk"), all_of(n_blocks).alias("block"), "vec_id", "embedding")

    def search(block: pa.Table, chunk: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        if len(block) and len(chunk):
            ids, query_ids = block["vec_id"].to_numpy(), chunk["vec_id"].to_numpy()
            rows, query_rows = (t["embedding"].combine_chunks().flatten().to_numpy().reshape(len(t), -1).astype(np.float64) for t in (block, chunk))
            found = best(ids, rows, query_ids, query_rows, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True))).cast(schema)

    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64() if score_type == "long" else pa.float64())])
    found = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, f"query_id long, vec_id long, score {score_type}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def chi_square_bound(confidence: float) -> float:
    """The squared length that so large a share of projected unit vectors stays below.

    For an even number of dimensions the chi-square distribution has a closed
    form; bisection inverts it.
    """
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        below = 1 - np.exp(-x / 2) * sum((x / 2) ** i / factorial(i) for i in range(PROJECTED // 2))
        low, high = (x, high) if below < confidence else (low, x)
    return high


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """The leaves of a kd-tree: each cell is halved at the median of its widest dimension."""
    leaves, cells = [], [np.arange(len(points))]
    while cells:
        cell = cells.pop()
        if len(cell) <= LEAF:
            leaves.append(cell)
            continue
        own = points[cell]
        middle = len(cell) // 2
        order = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], middle)
        cells += [cell[order[:middle]], cell[order[middle:]]]
    return leaves


def _few_of_each(ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Of equal vectors only the k + 1 smallest ids can be among the k nearest of any query."""
    order = np.argsort(ids)
    ids, rows = ids[order], np.ascontiguousarray(rows[order]) + 0.0
    _, group = np.unique(rows.view(f"V{rows.shape[1] * 8}").ravel(), return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    sizes = np.bincount(group)
    place = np.empty(len(ids), np.int64)
    place[by_group] = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return ids[place <= k], rows[place <= k]


def nearest_in_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest of a block for each query, by projections that keep distances stable.

    A vector at distance d is projected to a distance whose square is d² times a
    chi-square variable. The kd-tree over the projections hands out cells in the
    order of their distance from the projected query, and all their vectors are
    measured. The search ends when, by the chi-square test, a vector nearer than
    the k-th best would almost surely have been in a nearer cell.
    """
    ids, rows = _few_of_each(ids, rows, k)
    projection = np.random.default_rng(SEED).standard_normal((rows.shape[1], PROJECTED))
    points, asked = rows @ projection, queries @ projection
    leaves = kd_leaves(points)
    low, high = (np.array([f(points[leaf], axis=0) for leaf in leaves]) for f in (np.min, np.max))
    by_leaf = np.concatenate(leaves)
    ids, rows = ids[by_leaf], rows[by_leaf]
    ends = np.cumsum([len(leaf) for leaf in leaves]).tolist()
    starts = [0, *ends[:-1]]
    half = (rows**2).sum(axis=1) / 2
    # Half squared distances by products have this error at most; the nearest few are then measured exactly.
    error = 1e-12 * (half.max() + (queries**2).sum(axis=1).max())
    bound = chi_square_bound(CONFIDENCE)
    out: tuple[list, list, list] = ([], [], [])
    for query_id, query, point in zip(query_ids.tolist(), queries, asked, strict=True):
        gaps = (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(axis=1)
        order = np.argsort(gaps, kind="stable")
        far, offset = np.full(len(rows), np.inf), (query @ query) / 2
        done, step, worst = 0, 4, np.inf
        while done < len(order) and gaps[order[done]] <= bound * worst:
            for leaf in order[done : done + step].tolist():
                a, b = starts[leaf], ends[leaf]
                far[a:b] = half[a:b] - rows[a:b] @ query
            done, step = done + step, step * 2
            if len(rows) > k:  # one more than asked for: the query's own row may be among them
                worst = 2 * max(0.0, np.partition(far, k)[k] + offset + error)
        near = np.flatnonzero(far <= worst / 2 - offset + error) if worst < np.inf else np.flatnonzero(far < np.inf)
        near = near[ids[near] != query_id]
        exact = np.sqrt(((rows[near] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], exact))[:k]
        for column, values in zip(out, (np.full(len(best), query_id), ids[near[best]], exact[best]), strict=True):
            column.append(values)
    return tuple(map(np.concatenate, out))


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The k nearest other vectors of each that ``queries`` selects: ``query_id, rank, vec_id, score``.

    Approximate: a near vector is missed with a chance of at most 1 - CONFIDENCE.
    ``score`` is the exact Euclidean distance; ties go to the smaller id.
    Vectors that are null or zero, or have null or non-finite components, take no
    part. With k or fewer candidates all are returned.
    """
    usable = usable_vectors(vectors, allow_zero=False)
    return _search(usable, usable.where(queries), k, "double", F.col("score"), nearest_in_block)


def _exact_scores(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products beyond the exact doubles, by whole numbers of any size, held within a long."""
    whole = np.array([[int(x) for x in row] for row in rows], object)
    return np.clip(whole @ np.array([int(x) for x in query], object), -(1 << 63), (1 << 63) - 1).astype(np.int64)


def largest_in_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k largest inner products of a block for each query, exactly.

    The block is held by dimension. Products are added up one group of dimensions
    after another; what the rest can still add lies within the product of the
    remaining lengths. Vectors that cannot reach the k-th best any more are
    dropped, and the survivors' columns are read on.
    """
    out: tuple[list, list, list] = ([], [], [])

    def keep(query_id: int, at: np.ndarray, scores: np.ndarray) -> None:
        other = ids[at] != query_id
        at, scores = at[other], scores[other]
        if len(at) > 4 * k:
            enough = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            at, scores = at[enough], scores[enough]
        best = np.lexsort((ids[at], ~scores))[:k]
        for column, values in zip(out, (np.full(len(best), query_id), ids[at[best]], scores[best]), strict=True):
            column.append(values)

    n, width = rows.shape
    if np.abs(rows).max() * np.abs(queries).max() * width >= EXACT:
        for query_id, query in zip(query_ids.tolist(), queries, strict=True):
            keep(query_id, np.arange(n), _exact_scores(rows, query))
        return tuple(map(np.concatenate, out))
    columns = np.ascontiguousarray(rows.T)
    edges = [0, *range(min(FIRST_DIMENSIONS, width), width, NEXT_DIMENSIONS), width]
    left = {a: np.sqrt((columns[a:] ** 2).sum(axis=0)) for a in edges}
    spared = min(k + 1, n)  # one more than asked for: the query's own row may be among them
    for first in range(0, len(queries), 64):
        some = queries[first : first + 64]
        sums = some[:, : edges[1]] @ columns[: edges[1]]
        for query_id, query, total in zip(query_ids[first : first + 64].tolist(), some, sums, strict=True):
            at = None
            for a, b in zip(edges[1:-1], edges[2:], strict=True):
                reach = (left[a] if at is None else left[a][at]) * np.sqrt((query[a:] ** 2).sum()) + 0.5
                floor = np.partition(total - reach, len(total) - spared)[len(total) - spared]
                stay = np.flatnonzero(total + reach >= floor)
                at = stay if at is None else at[stay]
                total = total[stay] + query[a:b] @ columns[a:b, at]
            keep(query_id, np.arange(n) if at is None else at, total.astype(np.int64))
    return tuple(map(np.concatenate, out))


def largest_products(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The k other vectors with the largest inner product for each that ``queries`` selects, exactly.

    Components are first turned into ``floor(scale * x)``. Returns ``query_id,
    rank, vec_id, score``; ties go to the smaller id. Vectors that are null or have
    null or non-finite components take no part. Products beyond a long stand at
    its end.
    """
    whole = F.transform("embedding", lambda x: F.rint(F.floor(x.cast("double") * scale).cast("double")))
    usable = usable_vectors(vectors, allow_zero=True).withColumn("embedding", whole)
    return _search(usable, usable.where(queries), k, "long", F.col("score").desc(), largest_in_block)
