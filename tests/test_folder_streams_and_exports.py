"""Streams over a table of many part files, and exported text."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tarifa import specs
from tarifa.operators import ranking, scoring
from tarifa.plans import jobs, runs
from tarifa.session import materialize
from tarifa.sources.reports import (
    READ_AS_IS, REPORTS, MissingReportsError, dashboard_figures, read_report, write_csv_report, write_report, write_table,
)


def test_stream_reads_every_part_file_once(spark, tmp_path):
    path = str(tmp_path / "claims.parquet")
    claims = lambda rows: spark.createDataFrame(rows, "IDpol long, ClaimAmount double")
    claims([(1, 10.0), (2, 5.0), (1, 1.0)]).repartition(3).write.parquet(path)
    totals = lambda: {r.IDpol: (r.ClaimCountFromSev, r.ClaimAmount) for r in jobs.claim_totals_stream(spark, str(tmp_path)).collect()}
    assert totals() == {1: (2, 11.0), 2: (1, 5.0)}
    claims([(2, 7.0)]).write.mode("append").parquet(path)
    assert totals() == {1: (2, 11.0), 2: (2, 12.0)}


def test_stream_reads_a_replaced_file_anew(spark, tmp_path):
    def store(rows):
        ids, amounts = zip(*rows, strict=True)
        pq.write_table(pa.table({"IDpol": pa.array(ids, pa.int64()), "ClaimAmount": pa.array(amounts, pa.float64())}), tmp_path / "claims.parquet")

    totals = lambda: {r.IDpol: (r.ClaimCountFromSev, r.ClaimAmount) for r in jobs.claim_totals_stream(spark, str(tmp_path)).collect()}
    rows = lambda: {r.check_name: r.check_value for r in jobs.qa_counts_stream(spark, str(tmp_path)).collect()}["severity_rows_raw"]
    store([(1, 10.0), (2, 5.0)])
    assert totals() == totals() == {1: (1, 10.0), 2: (1, 5.0)} and rows() == rows() == 2
    store([(1, 10.0), (2, 6.0), (3, 7.0)])
    assert totals() == {1: (1, 10.0), 2: (1, 6.0), 3: (1, 7.0)} and rows() == 3


def test_exported_text_comes_back_unchanged(spark, tmp_path):
    # Made-up values: blanks at the ends, quotes, a line break, empty and null.
    rows = [(i, t) for i, t in enumerate([" D", "E ", "", None, 'a "b", c', "x\ny", "\\"])]
    write_csv_report(spark.createDataFrame(rows, "n int, area string"), str(tmp_path / "areas.csv"))
    back = spark.read.options(**READ_AS_IS).schema("n int, area string").csv(str(tmp_path / "areas.csv"))
    assert sorted(map(tuple, back.collect())) == rows


def test_stream_starts_afresh_when_a_folder_is_rewritten(spark, tmp_path):
    path = str(tmp_path / "claims.parquet")
    claims = spark.createDataFrame([(1, 10.0), (2, 5.0)], "IDpol long, ClaimAmount double")
    totals = lambda: {r.IDpol: (r.ClaimCountFromSev, r.ClaimAmount) for r in jobs.claim_totals_stream(spark, str(tmp_path)).collect()}
    for _ in range(2):
        claims.write.mode("overwrite").parquet(path)
        assert totals() == totals() == {1: (1, 10.0), 2: (1, 5.0)}


def test_every_report_comes_back_unchanged(spark, tmp_path):
    # Made-up values: blanks at the ends, quotes, a line break, empty and null.
    texts = ["Base ", "", None, 'a "b", ç', "x\ny"]
    for name, report in REPORTS.items():
        value = {"string": lambda i: texts[i], "bigint": lambda i: i * 10**12, "int": lambda i: i, "double": lambda i: None if i == 2 else i / 7 - 1e-9}
        rows = [tuple(value[f.dataType.simpleString()](i) for f in report.schema) for i in range(1 if report.file.endswith("json") else 5)]
        write_report(spark.createDataFrame(rows, report.schema), str(tmp_path), name)
        back = read_report(spark.newSession(), str(tmp_path), name)
        assert back.schema == report.schema and sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str), name


def test_earlier_versions_stay_and_half_ones_do_not_count(spark, sf_small):
    first = jobs.dashboard_run(spark, sf_small)
    old = jobs.published_folder(spark, "dashboard", sf_small)
    second = jobs.dashboard_run(spark, sf_small)
    with pytest.raises(ZeroDivisionError):
        jobs._published(spark, "dashboard", sf_small, lambda out: 1 / 0)
    new = jobs.published_folder(spark, "dashboard", sf_small)
    assert old < new and sorted(second.collect(), key=str) == sorted(dashboard_figures(spark, new).collect(), key=str)
    figures = lambda table: {r[:6]: -1.0 if r.value is None else r.value for r in table.collect()}
    assert figures(first) == pytest.approx(figures(second), rel=1e-9)
    rows = {(r.report, r.key_1, r.measure): r for r in first.collect()}
    assert rows["lift_table", "10", "policies"].value > 0 and rows["scenario_results", "Base ", "expense_load"].label is not None
    summary = jobs.portfolio_summary(spark, sf_small).first()
    assert rows["portfolio_summary", None, "rows_modelled"].value == summary.rows_modelled
    with pytest.raises(MissingReportsError, match="lift_chart_data.csv.*qa_report.csv"):
        dashboard_figures(spark, old + "/none")


def test_refresh_run_rates_every_quote_under_both_tariffs(spark, sf_small, tmp_path):
    rows = {r.quote_id: r for r in jobs.refresh_run(spark, sf_small).collect()}
    refreshed, published = jobs.published_versions(spark.newSession(), "tariff", sf_small)[:2]
    assert published < refreshed
    # The same tables, with the fitted coefficients in place of the published ones.
    for name in ("policies", "claims", "scenarios", "quotes"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf_small}/{name}.parquet")
    jobs.fit_models(spark, sf_small).write.parquet(str(tmp_path / "coefficients.parquet"))
    premiums = lambda folder: {r.quote_id: r.technical_premium for r in jobs.rate_quotes(spark, folder).collect()}
    before, after = premiums(sf_small), premiums(str(tmp_path))
    assert rows.keys() == before.keys() and any(r.premium_ratio for r in rows.values())
    for i, r in rows.items():
        assert r.published_premium == (before[i] and pytest.approx(before[i], rel=1e-9))
        assert r.refreshed_premium == (after[i] and pytest.approx(after[i], rel=1e-6, abs=0.1))
        known = None not in (before[i], after[i]) and before[i] != 0
        assert r.premium_ratio == (pytest.approx(r.refreshed_premium / r.published_premium) if known else None)


def test_large_exports_are_compressed_and_whole(spark, tmp_path):
    rows = spark.range(5000).selectExpr("id", "id / 7 AS premium", "'area ' || id % 3 AS area").repartition(2)
    path = tmp_path / "points.csv"
    write_csv_report(rows, str(path), single_file=False)
    assert {p.name.rpartition(".csv")[2] for p in path.glob("part-*")} == {".gz"}
    back = spark.read.options(**READ_AS_IS).schema(rows.schema).csv(str(path))
    assert sorted(back.collect()) == sorted(rows.collect())
    assert all(f.endswith(".zstd.parquet") for f in write_table(rows, str(tmp_path / "points")).inputFiles())


def test_deciles_of_stored_rows_make_no_copy(spark, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(ranking, "materialize", lambda df, name, *kind: written.append(name) or materialize(df, name, *kind))
    rows = write_table(spark.range(1000).selectExpr("id AS IDpol", "id % 300 / 7 AS premium"), str(tmp_path / "rows"))
    stored, copied = (sorted(ranking.exact_bins(rows, ["premium", "IDpol"], 10, "bin", stored=known).collect()) for known in (True, False))
    assert stored == copied and len(stored) == 1000
    assert written.count("bin-input") == 1


def test_a_tariff_stores_only_what_it_reads(spark, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(runs, "materialize", lambda df, name, *kind: written.append(df.columns) or materialize(df, name, *kind))
    names = [f"'{v}' AS {v}" for v in specs.RATING_VARIABLES]
    numbers = [f"1.5D AS {c}" for c in ("Exposure", "ClaimNb", "ClaimAmount", "SelectedPurePremium", "TechnicalPremium_Base", "PredFrequency", "Density")]
    folder = runs.publish_tariff(spark.range(3).selectExpr("id AS IDpol", *names, *numbers), str(tmp_path))
    assert spark.read.parquet(f"{folder}/factor_table").count() == len(specs.RATING_VARIABLES)
    assert [sorted(columns) for columns in written] == [sorted(runs.TARIFF_COLUMNS)]


def test_dashboard_stores_no_premium_that_follows_from_others(spark, sf_small, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(runs, "materialize", lambda df, *kind: written.append(df.columns) or materialize(df, *kind))
    scored = jobs.train_test_split(spark, sf_small)
    scored = scoring.score_policies(scored, jobs._coefficients(spark, sf_small), jobs.load_scenarios(spark, sf_small))
    runs.dashboard_run(spark, scored, jobs.qa_report(spark, sf_small), jobs.load_scenarios(spark, sf_small), str(tmp_path))
    assert len(written) == 1 and not {"SelectedPurePremium", "TechnicalPremium_Base"} & set(written[0])
    found, expected = read_report(spark, str(tmp_path), "portfolio_summary").first(), jobs.portfolio_summary(spark, sf_small).first()
    for premium in ("portfolio_selected_pure_premium", "portfolio_technical_premium_base"):
        assert found[premium] == pytest.approx(expected[premium], rel=1e-12)
