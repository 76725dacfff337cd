"""Checks of a tariff in use: does it balance, would a refit move it, and which policies need correcting."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifa import specs
from tarifa.functions import ratio
from tarifa.operators.keys import split_by_claims, spread_by_key
from tarifa.operators.prepare import positive_exposure
from tarifa.operators.rating import combined_relativity_column, relativity_lookup
from tarifa.operators.reports import grouped_level


def tariff_balance(scored: DataFrame, factors: DataFrame, base_pure_premium: float | None) -> DataFrame:
    """Modelled premium against base times relativities, for the portfolio and each rating level.

    Rows without a modelled premium or with an unknown level are left out. A
    balance above 1 says that the tariff charges more than the model.
    """
    variables = list(specs.RATING_VARIABLES)
    # No filter: it would be pushed beneath the scoring and work every premium out twice.
    premium = F.col("SelectedPurePremium")
    known = reduce(and_, (F.col(c).isNotNull() for c in variables), premium.isNotNull())
    profiles = scored.groupBy(*variables).agg(
        F.count_if(known).alias("policies"),
        F.sum(F.when(known, F.col("Exposure"))).alias("exposure"),
        F.sum(F.when(known, premium * F.col("Exposure"))).alias("_model"),
    )
    # A profile has one tariff premium, so it is worked out after adding up.
    tariff = F.lit(base_pure_premium).cast("double") * combined_relativity_column(relativity_lookup(factors))
    variable, level, total = grouped_level(variables)
    grouped = profiles.withColumn("_tariff", tariff * F.col("exposure")).groupingSets(
        [[v] for v in variables] + [[]], *variables
    ).agg(
        F.grouping_id(*variables).alias("_gid"),
        *(F.sum(c).alias(c) for c in ("policies", "exposure", "_model", "_tariff")),
    )
    return grouped.where("policies > 0").select(
        F.when(total, F.lit("Portfolio")).otherwise(variable).alias("variable"),
        level.alias("level"),
        "policies",
        "exposure",
        ratio("_model", "exposure").alias("model_pure_premium"),
        ratio("_tariff", "exposure").alias("tariff_pure_premium"),
        ratio("_tariff", "_model").alias("balance"),
    )


def refit_impact(scored_twice: DataFrame) -> DataFrame:
    """How far ``refitted`` premiums lie from ``current`` ones, per segment and (all keys null) in total.

    Rows without either premium are left out.
    """
    keys = list(specs.SEGMENT_KEYS)
    # No filter: it would be pushed beneath the scoring and work every premium out twice.
    both = F.col("current").isNotNull() & F.col("refitted").isNotNull()
    segments = scored_twice.groupBy(*keys).agg(
        F.count_if(both).alias("policies"),
        F.sum(F.when(both, F.col("Exposure"))).alias("exposure"),
        F.sum(F.when(both, F.col("current") * F.col("Exposure"))).alias("_current"),
        F.sum(F.when(both, F.col("refitted") * F.col("Exposure"))).alias("_refitted"),
    )
    moved, tolerance = F.col("premium_ratio"), specs.ADEQUACY_TOLERANCE
    return (
        segments.groupingSets([keys, []], *keys)
        .agg(*(F.sum(c).alias(c) for c in ("policies", "exposure", "_current", "_refitted")))
        .where("policies > 0")
        .select(
            *keys,
            "policies",
            "exposure",
            ratio("_current", "exposure").alias("current_premium"),
            ratio("_refitted", "exposure").alias("refitted_premium"),
            ratio("_refitted", "_current").alias("premium_ratio"),
        )
        .withColumn(
            "recommendation",
            F.when(moved > F.lit(1.0 + tolerance), F.lit(specs.RECOMMEND_INCREASE))
            .when(moved < F.lit(1.0 - tolerance), F.lit(specs.RECOMMEND_DECREASE))
            .otherwise(F.lit(specs.RECOMMEND_HOLD)),
        )
    )


def qa_findings(policies: DataFrame, claims: DataFrame, points_sql: DataFrame) -> DataFrame:
    """The policy keys behind each warning of the sql-profile checks, with the rows that the check counts.

    Null keys form one row per check.
    """
    key = F.col("IDpol")
    exposed = policies.select("IDpol", positive_exposure().alias("_insurable"))
    of_policies = spread_by_key(exposed, policies.count()).groupBy("IDpol").agg(
        (F.count(F.lit(1)) - key.isNotNull().cast("int")).alias("duplicate_policy_ids_in_freq"),
        F.count_if(~F.col("_insurable")).alias("nonpositive_or_missing_exposure_raw"),
    )
    # Claims are counted by key before they meet the policies, so a key with very many claims is one row there.
    of_claims = claims.groupBy("IDpol").agg(
        F.count(F.lit(1)).alias("_claims"),
        F.count_if(F.col("ClaimAmount") > F.lit(specs.LOSS_CAP)).alias("claim_amounts_above_200k_raw"),
        F.count_if(F.col("ClaimAmount") < F.lit(0.0)).alias("negative_claim_amounts_raw"),
    )
    claimed, _ = split_by_claims(policies.select("IDpol"), claims)
    insured = claimed.select(key.alias("_key")).distinct().withColumn("_insured", F.lit(True))
    of_claims = of_claims.join(insured, key == F.col("_key"), "left").withColumn(
        "claims_without_policy_record", F.when(F.col("_insured").isNull(), F.col("_claims")).otherwise(F.lit(0))
    )
    flagged = points_sql.where((F.col("ClaimNbMismatch") > 0) | (F.col("ZeroAmountPositiveClaim") > 0))
    of_points = flagged.groupBy("IDpol").agg(
        F.sum("ClaimNbMismatch").alias("claimnb_mismatch_policy_rows"),
        F.sum("ZeroAmountPositiveClaim").alias("zero_claim_amount_positive_claim_count"),
    )

    def listed(counts: DataFrame, *checks: str) -> DataFrame:
        rows = counts.unpivot("IDpol", [F.col(c).cast("long").alias(c) for c in checks], "check_name", "affected_rows")
        return rows.where("affected_rows > 0")

    found = (
        listed(of_policies, "duplicate_policy_ids_in_freq", "nonpositive_or_missing_exposure_raw")
        .unionByName(listed(of_claims, "claims_without_policy_record", "claim_amounts_above_200k_raw", "negative_claim_amounts_raw"))
        .unionByName(listed(of_points, "claimnb_mismatch_policy_rows", "zero_claim_amount_positive_claim_count"))
    )
    failed = F.col("check_name") == F.lit("nonpositive_or_missing_exposure_raw")
    return found.select(
        "check_name", "IDpol", "affected_rows", F.when(failed, F.lit("fail")).otherwise(F.lit("warn")).alias("status")
    )


SCANNED = ("DrivAgeBand", "VehAgeBand", "BonusMalusBand", "Area", "VehGas", "VehPowerBand", "DensityBand", "VehBrand", "Region")
#: Triples of these variables, by position, in which every pair of variables occurs exactly once.
TRIPLES = (
    (0, 1, 2), (3, 4, 5), (6, 7, 8), (0, 3, 6), (1, 4, 7), (2, 5, 8),
    (0, 4, 8), (1, 5, 6), (2, 3, 7), (0, 5, 7), (1, 3, 8), (2, 4, 6),
)


def interaction_scan(scored: DataFrame) -> DataFrame:
    """Actual against expected claims for every pair of levels of two rating variables.

    ``interaction`` is the pair's ratio of actual to expected claims, relative to what
    the ratios of its two levels and the portfolio suggest. Far from 1 it shows an
    effect that neither factor has alone. A null level is a level of its own.
    """
    variables, expected = list(SCANNED), F.col("PredFrequency")
    modelled = lambda c: F.sum(F.when(expected.isNotNull(), F.col(c)))
    sums = {"policies": F.count(expected), "exposure": modelled("Exposure"), "claim_count": modelled("ClaimNb"), "expected_claims": F.sum(expected * F.col("Exposure"))}
    # Tasks add up by three variables at a time, which leaves few rows however many policies there are; pairs are formed from those.
    triples = scored.groupingSets([[variables[i] for i in triple] for triple in TRIPLES], *variables).agg(
        *(v.alias(k) for k, v in sums.items()), *(F.grouping(v).alias(f"_without_{v}") for v in variables)
    ).where("policies > 0")
    levels = F.filter(
        F.array(*(F.struct(F.lit(i).alias("i"), F.lit(v).alias("variable"), F.col(v).alias("level"), F.col(f"_without_{v}").alias("without")) for i, v in enumerate(variables))),
        lambda x: x["without"] == 0,
    )
    pairs = F.flatten(F.transform(levels, lambda a: F.transform(F.filter(levels, lambda b: b["i"] > a["i"]), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    each = triples.select(F.explode(pairs).alias("pair"), *sums).select(
        F.col("pair.a.variable").alias("variable_1"), F.col("pair.a.level").alias("level_1"), F.col("pair.b.variable").alias("variable_2"), F.col("pair.b.level").alias("level_2"), *sums
    )
    cells = each.groupBy("variable_1", "level_1", "variable_2", "level_2").agg(*(F.sum(c).alias(c) for c in sums))
    pair = ("variable_1", "variable_2")
    actual = lambda *keys: ratio(F.sum("claim_count").over(Window.partitionBy(*keys)), F.sum("expected_claims").over(Window.partitionBy(*keys)))
    return cells.select(
        "variable_1", "level_1", "variable_2", "level_2", *sums,
        ratio(ratio("claim_count", "expected_claims") * actual(*pair), actual(*pair, "level_1") * actual(*pair, "level_2")).alias("interaction"),
    )


def loss_reconciliation(policies: DataFrame, claims: DataFrame, points: DataFrame) -> DataFrame:
    """Claim money from the raw claims to the modelled total: what each step adds or removes, and the rows it affects.

    ``points`` holds ``IDpol`` and the capped ``ClaimAmount`` of all model points.
    """
    cap = F.lit(specs.LOSS_CAP)
    of_claims = claims.groupBy("IDpol").agg(F.count(F.lit(1)).alias("claims"), F.coalesce(F.sum("ClaimAmount"), F.lit(0.0)).alias("loss"))
    claimed, _ = split_by_claims(policies.select("IDpol"), claims)
    known = claimed.groupBy("IDpol").agg(F.lit(True).alias("known"))
    of_points = spread_by_key(points.select("IDpol", "ClaimAmount"), policies.count()).groupBy("IDpol").agg(F.count(F.lit(1)).alias("points"), F.sum("ClaimAmount").alias("modelled"))
    keys = of_claims.join(known, "IDpol", "left").join(of_points, "IDpol", "full")
    n, loss, k = (F.coalesce(c, F.lit(0)) for c in ("claims", "loss", "points"))
    no_policy, left_out = F.col("known").isNull() & (k == 0), F.col("known").isNotNull() & (k == 0)
    count = lambda where, value: F.coalesce(F.sum(F.when(where, value)), F.lit(0)).cast("long")
    money = lambda where, value: F.coalesce(F.sum(F.when(where, value)), F.lit(0.0)).cast("double")
    every = F.lit(True)
    steps = {
        "claims_raw": (count(every, n), money(every, loss)),
        "no_policy": (count(no_policy, n), money(no_policy, -loss)),
        "policy_left_out": (count(left_out, n), money(left_out, -loss)),
        "repeated_policy": (count(k > 1, k - 1), money(k > 1, loss * (k - 1))),
        "floor_at_zero": (count((loss < 0) & (k > 0), k), money((loss < 0) & (k > 0), -loss * k)),
        "cap_at_200000": (count((loss > cap) & (k > 0), k), money((loss > cap) & (k > 0), (cap - loss) * k)),
        "model_points": (count(every, k), money(every, F.coalesce("modelled", F.lit(0.0)))),
    }
    one = keys.agg(*(F.struct(rows.alias("affected_rows"), amount.alias("amount")).alias(step) for step, (rows, amount) in steps.items()))
    return one.select(F.inline(F.array(*(F.struct(F.lit(s).alias("step"), F.col(s)["affected_rows"].alias("affected_rows"), F.col(s)["amount"].alias("amount")) for s in steps))))
