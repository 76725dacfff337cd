"""Data-quality checks and the reconciliation of the two preparations.

Each input is scanned by one aggregate with conditional counts; the one-row
results are combined and unpivoted into (check, value, status) rows. A status
is a label, except where a check says otherwise; no check stops a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifa.operators.keys import split_by_claims, spread_by_key
from tarifa.operators.prepare import both_profiles, positive_exposure
from tarifa.specs import LOSS_CAP, MODEL_BANDS
from tarifa.functions import differs


def duplicate_policy_ids(policies: DataFrame) -> DataFrame:
    """Surplus policy rows: all rows minus distinct non-null keys (one row)."""
    return policies.agg(
        (F.count(F.lit(1)) - F.count_distinct("IDpol")).alias("duplicate_policy_ids")
    )


def _stack(one_row: DataFrame, rows: list[tuple[str, str, str]], names: tuple[str, str, str]) -> DataFrame:
    """Unpivot a one-row frame into (name, value, status) rows, in the given order.

    ``rows`` holds (check name, value column, status column or literal SQL).
    """
    pieces = ", ".join(f"'{name}', CAST({value} AS BIGINT), {status}" for name, value, status in rows)
    check, value, status = names
    return one_row.selectExpr(f"stack({len(rows)}, {pieces}) AS (`{check}`, `{value}`, `{status}`)")


def _policy_keys(policies: DataFrame, *flags: Column) -> DataFrame:
    """One row per distinct key (null is one key) with its rows, and those that have each flag: one scan, one shuffle."""
    rows = policies.select("IDpol", *(flag.alias(f"_flag{i}") for i, flag in enumerate(flags)))
    return spread_by_key(rows, policies.count()).groupBy("IDpol").agg(
        F.count(F.lit(1)).alias("_rows"), *(F.count_if(f"_flag{i}").alias(f"_flag{i}") for i in range(len(flags)))
    )


def _total(column: str) -> Column:
    """A sum of counts; 0 over no rows."""
    return F.coalesce(F.sum(column), F.lit(0))


def qa_report(policies: DataFrame, claims: DataFrame, points: DataFrame) -> DataFrame:
    """Nine model-profile checks over raw policies, raw claims and model points.

    Duplicate keys count a null key as one value, and a claim with a null key
    matches a policy with a null key, as a membership test on values does.
    Claims are matched only against policies whose key may have some.
    """
    keys = _policy_keys(policies)
    p = keys.agg(
        _total("_rows").alias("policy_rows"),
        (_total("_rows") - F.count(F.lit(1))).alias("duplicates"),
    )
    claimed, unclaimed = split_by_claims(policies.select("IDpol"), claims)
    # Counted by key first: a policy with very many claims is one row in the join.
    matched = claims.groupBy("IDpol").agg(F.count(F.lit(1)).alias("_claims")).join(
        claimed.unionByName(unclaimed.where(F.col("IDpol").isNull())).select(F.col("IDpol").alias("_key"), F.lit(True).alias("_hit")).distinct(),
        F.col("IDpol").eqNullSafe(F.col("_key")),
        "left",
    )
    c = matched.agg(
        _total("_claims").alias("claim_rows"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_claims"))), F.lit(0)).alias("orphans"),
    )
    m = points.agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(F.col("ClaimNbMismatch")).alias("mismatch"),
        F.count_if(F.col("ZeroAmountPositiveClaim")).alias("zero_amount"),
        F.count_if(F.col("Exposure") <= F.lit(0.0)).alias("nonpositive"),
        F.count_if(F.col("ClaimAmount") >= F.lit(LOSS_CAP)).alias("clipped"),
    )
    one = p.crossJoin(c).crossJoin(m)
    return _stack(
        one,
        [
            ("frequency_rows_raw", "policy_rows", "'info'"),
            ("severity_rows_raw", "claim_rows", "'info'"),
            ("model_rows_after_cleaning", "points", "'info'"),
            ("duplicate_policy_ids_in_freq", "duplicates", "'warn'"),
            ("claims_without_policy_record", "orphans", "'warn'"),
            ("claimnb_mismatch_policy_rows", "mismatch", "'warn'"),
            ("zero_claim_amount_positive_claim_count", "zero_amount", "'warn'"),
            ("nonpositive_exposure_after_cleaning", "nonpositive", "IF(nonpositive > 0, 'fail', 'pass')"),
            ("claim_amount_clipped_at_200k", "clipped", "'warn'"),
        ],
        ("check", "value", "status"),
    )


def qa_checks_sql(policies: DataFrame, claims: DataFrame, points_sql: DataFrame) -> DataFrame:
    """Ten sql-profile checks; the two flag sums are null when there are no model points.

    Here a null key is not a value: it never matches and is not a distinct key.
    """
    keys = _policy_keys(policies, ~positive_exposure())
    p = keys.agg(
        _total("_rows").alias("policy_rows"),
        (_total("_rows") - F.count("IDpol")).alias("duplicates"),
        _total("_flag0").alias("bad_exposure"),
    )
    counted = claims.groupBy("IDpol").agg(
        F.count(F.lit(1)).alias("_claims"),
        F.count_if(F.col("ClaimAmount") > F.lit(LOSS_CAP)).alias("_above"),
        F.count_if(F.col("ClaimAmount") < F.lit(0.0)).alias("_negative"),
    )
    claimed, _ = split_by_claims(policies.select("IDpol"), claims)
    matched = counted.join(
        claimed.select(F.col("IDpol").alias("_key"), F.lit(True).alias("_hit")).distinct(),
        F.col("IDpol") == F.col("_key"),
        "left",
    )
    c = matched.agg(
        _total("_claims").alias("claim_rows"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_claims"))), F.lit(0)).alias("orphans"),
        _total("_above").alias("above_cap"),
        _total("_negative").alias("negative"),
    )
    m = points_sql.agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("ClaimNbMismatch").alias("mismatch"),
        F.sum("ZeroAmountPositiveClaim").alias("zero_amount"),
    )
    one = p.crossJoin(c).crossJoin(m)
    return _stack(
        one,
        [
            ("frequency_rows_raw", "policy_rows", "'info'"),
            ("severity_rows_raw", "claim_rows", "'info'"),
            ("model_rows_after_sql_cleaning", "points", "'info'"),
            ("duplicate_policy_ids_in_freq", "duplicates", "'warn'"),
            ("claims_without_policy_record", "orphans", "'warn'"),
            ("nonpositive_or_missing_exposure_raw", "bad_exposure", "'fail'"),
            ("claimnb_mismatch_policy_rows", "mismatch", "'warn'"),
            ("zero_claim_amount_positive_claim_count", "zero_amount", "'warn'"),
            ("claim_amounts_above_200k_raw", "above_cap", "'warn'"),
            ("negative_claim_amounts_raw", "negative", "'warn'"),
        ],
        ("check_name", "check_value", "status"),
    )


# (model-profile column, sql-profile column, numeric?) in report order.
RECONCILED_MEASURES: tuple[tuple[str, str, bool], ...] = (
    ("Exposure", "Exposure", True),
    ("ClaimNb", "ClaimNb", True),
    ("ClaimAmount", "ClaimAmount", True),
    ("ClaimNbMismatch", "ClaimNbMismatch", True),
    ("ZeroAmountPositiveClaim", "ZeroAmountPositiveClaim", True),
    *((b.name, b.name, False) for b in MODEL_BANDS),
    ("LogDensity", "LogDensity", True),
    ("Frequency", "ObservedFrequency", True),
    ("PurePremiumObserved", "ObservedPurePremium", True),
    ("AvgClaimAmount", "AverageClaimSeverity", True),
)

RECONCILE_REL_TOL = 1e-9


def profile_reconciliation(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Per measure, how many rows kept by both profiles disagree between them.

    Both profiles are computed on the same row in one pass, so repeated keys
    are compared row by row. Flags compare as 1/0; numbers within 1e-9
    relative agree; two nulls agree and null against a value differs.
    """
    rows = both_profiles(policies, claims)
    aggs = [F.count(F.lit(1)).alias("rows_compared")]
    for i, (model_col, sql_col, numeric) in enumerate(RECONCILED_MEASURES):
        a, b = F.col(model_col), F.col("sql_" + sql_col)
        if model_col in ("ClaimNbMismatch", "ZeroAmountPositiveClaim"):
            a = a.cast("double")
            b = b.cast("double")
        diff = differs(a, b, RECONCILE_REL_TOL if numeric else None)
        aggs.append(F.count_if(diff).alias(f"d{i}"))
    one = rows.agg(*aggs)
    pieces = ", ".join(
        f"'{model_col}', rows_compared, CAST(d{i} AS BIGINT)"
        for i, (model_col, _, _) in enumerate(RECONCILED_MEASURES)
    )
    return one.selectExpr(
        f"stack({len(RECONCILED_MEASURES)}, {pieces}) AS (measure, rows_compared, rows_differing)"
    )
