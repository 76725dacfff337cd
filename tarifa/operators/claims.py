"""Claim totals per policy and their attachment to policy rows.

Claims are always aggregated to one row per key before they meet policies, so
a policy with many claims can never multiply policy rows, and a hot key (a
fleet policy with thousands of claims) is collapsed by the map-side partial
aggregate before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifa.functions import clamp, floor_at
from tarifa.operators.keys import split_by_claims
from tarifa.specs import LOSS_CAP


def claim_totals(claims: DataFrame) -> DataFrame:
    """Model profile: per non-null key, the signed loss and the number of claim rows.

    Negative amounts net against positive ones; null amounts add nothing but
    count as rows. No cap applies.
    """
    return (
        claims.filter(F.col("IDpol").isNotNull())
        .groupBy("IDpol")
        .agg(
            F.coalesce(F.sum("ClaimAmount"), F.lit(0.0)).alias("ClaimAmount"),
            F.count(F.lit(1)).alias("ClaimCountFromSev"),
        )
    )


def claim_totals_capped(claims: DataFrame) -> DataFrame:
    """Sql profile: per key (null keys form one group), counts and per-claim capped sums.

    ``ClaimAmountRaw`` floors each claim at 0; ``ClaimAmountCapped`` clamps each
    claim to [0, 200000], so a policy total may exceed the cap.
    """
    amount = F.col("ClaimAmount")
    return claims.groupBy("IDpol").agg(
        F.count(F.lit(1)).alias("ClaimCountFromSev"),
        F.coalesce(F.sum(floor_at(amount, 0.0)), F.lit(0.0)).alias("ClaimAmountRaw"),
        F.coalesce(F.sum(clamp(amount, 0.0, LOSS_CAP)), F.lit(0.0)).alias("ClaimAmountCapped"),
    )


def claim_totals_both(claims: DataFrame) -> DataFrame:
    """Both profiles' totals per non-null key in a single aggregation pass."""
    amount = F.col("ClaimAmount")
    return (
        claims.filter(F.col("IDpol").isNotNull())
        .groupBy("IDpol")
        .agg(
            F.coalesce(F.sum(amount), F.lit(0.0)).alias("ClaimAmount"),
            F.count(F.lit(1)).alias("ClaimCountFromSev"),
            F.coalesce(F.sum(floor_at(amount, 0.0)), F.lit(0.0)).alias("ClaimAmountRaw"),
            F.coalesce(F.sum(clamp(amount, 0.0, LOSS_CAP)), F.lit(0.0)).alias("ClaimAmountCapped"),
        )
    )


def attach_totals(
    policies: DataFrame, claims: DataFrame, totals_of: Callable[[DataFrame], DataFrame], keyed: bool = False
) -> DataFrame:
    """Left-join the claims' totals per key to policy rows; keys without claims get zeros.

    Every policy row sharing a key receives the whole totals; a null key
    matches nothing. Claims whose key has no policy drop out. Only policies that
    may have claims take part in the join. ``keyed`` says that no policy row lacks its key.
    """
    totals = totals_of(claims)
    values = {c: totals.schema[c].dataType for c in totals.columns if c != "IDpol"}
    claimed, rest = split_by_claims(policies, claims, keyed)
    joined = claimed.join(totals, "IDpol", "left").select(
        *policies.columns, *(F.coalesce(c, F.lit(0).cast(kind)).alias(c) for c, kind in values.items())
    )
    if rest is None:
        return joined
    return joined.unionByName(rest.select("*", *(F.lit(0).cast(kind).alias(c) for c, kind in values.items())))


def attach_claims(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Every policy row with its key's signed loss and claim-row count (0 without claims)."""
    return attach_totals(policies, claims, claim_totals)


def orphan_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claim rows whose key is in no policy row; a null key is always an orphan."""
    return claims.join(policies.select("IDpol"), on="IDpol", how="left_anti")
