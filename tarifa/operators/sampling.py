"""Repeatable train/test split and stratified sampling by hashed policy key.

Both depend only on the policy key, never on row order or partitioning: a row
trains when the MD5 digest of '42:split:' and its key starts with 0-b, and a
sample takes each stratum's rows in ascending digest of '42:sample:' and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifa import specs
from tarifa.functions import keyed_digest
from tarifa.operators.glm import FOLD
from tarifa.operators.ranking import exact_rank

#: Hexadecimal digits of the sample digest by which rows are counted: at most 4,096 counts for each stratum.
COUNTED_DIGITS = 3


def is_train():
    """True for keys whose split digest starts with 0-9 or a-b (12 of 16)."""
    digest = keyed_digest(specs.SPLIT_PREFIX, "IDpol")
    return F.substring(digest, 1, 1) < F.lit(specs.TRAIN_DIGEST_BELOW)


def train_test_split(points: DataFrame) -> DataFrame:
    """Model points with ``is_train``; rows sharing a key always fall on the same side."""
    return points.withColumn("is_train", is_train())


def with_folds(points: DataFrame) -> DataFrame:
    """Model points with their fold: c to f is fold 1, and so the test rows of the split; 0 to 3 is fold 2, and so on."""
    digit = F.conv(F.substring(keyed_digest(specs.SPLIT_PREFIX, "IDpol"), 1, 1), 16, 10).cast("int")
    width = 16 // specs.FOLDS
    return points.withColumn(FOLD, F.floor((digit + width) % 16 / width).cast("int") + specs.TEST_FOLD)


def sample_quotas(n: int, with_claims: int, without_claims: int) -> tuple[int, int]:
    """Rows to take from each stratum for a requested size ``n``.

    Policies with claims get max(500, 15% of n), as far as they last; the rest
    of ``n`` comes from policies without claims, as far as they last.
    """
    c = min(with_claims, max(specs.SAMPLE_MIN_CLAIM_ROWS, int(n * specs.SAMPLE_CLAIM_SHARE)))
    z = min(max(0, n - c), without_claims)
    return c, z


def stratified_sample(points: DataFrame, n: int) -> DataFrame:
    """Sample model points to about ``n`` rows, keeping a minimum share with claims.

    Returns every row when ``n`` reaches the row count. Rows are counted by
    stratum and first digits of their sample digest. These counts tell which
    digits are taken whole and where each stratum's quota runs out; only the
    rows with those last digits are ranked. Below 500 the result can exceed
    ``n``, since the claim stratum keeps its minimum.
    """
    claims = F.col("ClaimNb")
    stratum = F.when(claims > F.lit(0.0), F.lit(1)).when(claims == F.lit(0.0), F.lit(0))
    digest = F.coalesce(keyed_digest(specs.SAMPLE_PREFIX, "IDpol"), F.lit(""))
    digits = F.substring(digest, 1, COUNTED_DIGITS)
    counts: dict[int | None, dict[str, int]] = {1: {}, 0: {}, None: {}}
    for row in points.groupBy(stratum.alias("stratum"), digits.alias("digits")).count().collect():
        counts[row["stratum"]][row["digits"]] = row["count"]
    sizes = {s: sum(c.values()) for s, c in counts.items()}
    if n >= sum(sizes.values()):
        return points
    whole, last, quota = F.lit(False), F.lit(False), F.lit(0)
    for s, left in zip((1, 0), sample_quotas(n, sizes[1], sizes[0]), strict=True):
        end = None
        for end in sorted(counts[s]):
            if counts[s][end] > left:
                break
            left -= counts[s][end]
        else:
            whole = whole | (stratum == F.lit(s))
            continue
        whole = whole | ((stratum == F.lit(s)) & (digits < F.lit(end)))
        if left:
            last = last | ((stratum == F.lit(s)) & (digits == F.lit(end)))
            quota = F.when(F.col("_stratum") == F.lit(s), F.lit(left)).otherwise(quota)
    at_cut = points.filter(last).withColumn("_stratum", stratum).withColumn("_digest", digest)
    ranked = exact_rank(at_cut, ["_digest", "IDpol"], group="_stratum", rank_col="_rank")
    return points.filter(whole).unionByName(ranked.filter(F.col("_rank") <= quota).select(*points.columns))
