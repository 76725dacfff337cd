"""Readers and report sinks: by-name CSV reads, round trips, replace on rewrite."""

from __future__ import annotations

import os
import tempfile

from tarifa import specs
from tarifa.sources import reports as sinks
from tarifa.sources import tables


def test_policies_round_trip_through_csv_by_header(spark, sf_small):
    raw = tables.read_policies(spark, tables.table_path(sf_small, "policies"))
    folder = tempfile.mkdtemp(prefix="tarifa-io-", dir="/tmp")
    # Columns written in reverse order: the reader must bind them by header name.
    reordered = raw.select(*reversed(raw.columns))
    reordered.write.mode("overwrite").option("header", True).csv(os.path.join(folder, "policies.csv"))
    back = tables.read_policies(spark, os.path.join(folder, "policies.csv"), fmt="csv")
    assert back.columns == [n for n, _ in specs.POLICY_COLUMNS]
    assert back.dtypes == raw.dtypes
    numeric = ["IDpol", "ClaimNb", "Exposure", "VehPower", "VehAge", "DrivAge", "BonusMalus", "Density"]
    left = sorted(tuple(r) for r in raw.select(*numeric).collect())
    right = sorted(tuple(r) for r in back.select(*numeric).collect())
    assert left == right


def test_reports_replace_on_rewrite_and_read_back(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="tarifa-io-", dir="/tmp")
    claims = tables.read_claims(spark, tables.table_path(sf_small, "claims"))
    path = os.path.join(folder, "claims")
    sinks.write_table(claims, path)
    stored = sinks.write_table(claims, path)
    assert stored.count() == claims.count()
    summary = spark.createDataFrame(
        [(1, 2.0, 3.0, 4.0, 1.5, 2.0, 10.0, 21.4, "note")], sinks.PORTFOLIO_SUMMARY_SCHEMA
    )
    sinks.write_json_summary(summary, os.path.join(folder, "portfolio_summary.json"))
    assert sinks.read_portfolio_summary(spark, folder).collect() == summary.collect()
    factors = spark.createDataFrame(
        [("Area", "A", 10, 2.0, 0.1, 50.0, 60.0, 1.1), ("Area", None, 1, 0.5, 0.0, 0.0, 40.0, 0.9)],
        sinks.rating_factor_schema("Area"),
    )
    sinks.write_csv_report(factors, os.path.join(folder, "rating_factors_Area.csv"))
    back = sinks.read_rating_factors(spark, folder, "Area")
    assert sorted(back.collect(), key=str) == sorted(factors.collect(), key=str)
