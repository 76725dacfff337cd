"""Sinks and readers for published tables and reports.

Large tables (model points, scored policies) are written as Parquet with one
file per task. Small reports are CSV with a header row, coalesced to one file
because their row count is bounded by segment or level counts. Every write
replaces what was there, so a rerun after a stop leaves the same outputs as
one clean run.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarifa import specs

FACTOR_REPORT_PREFIX = "rating_factors_"

RATING_FACTOR_SCHEMA_FIELDS = (
    ("policies", T.LongType()),
    ("exposure", T.DoubleType()),
    ("observed_frequency", T.DoubleType()),
    ("observed_pure_premium", T.DoubleType()),
    ("selected_pure_premium", T.DoubleType()),
    ("relativity", T.DoubleType()),
)

PORTFOLIO_SUMMARY_SCHEMA = T.StructType([
    T.StructField("rows_modelled", T.LongType()),
    T.StructField("total_exposure", T.DoubleType()),
    T.StructField("total_claims_recorded", T.DoubleType()),
    T.StructField("total_claim_amount", T.DoubleType()),
    T.StructField("portfolio_observed_frequency", T.DoubleType()),
    T.StructField("portfolio_observed_pure_premium", T.DoubleType()),
    T.StructField("portfolio_selected_pure_premium", T.DoubleType()),
    T.StructField("portfolio_technical_premium_base", T.DoubleType()),
    T.StructField("note", T.StringType()),
])

_EXPERIENCE = (
    "policies long, exposure double, claim_count double, observed_frequency double, observed_pure_premium double, "
    "predicted_frequency double, predicted_severity double, selected_pure_premium double, technical_premium_base double"
)


@dataclass(frozen=True)
class Report:
    """A published report: its file, its columns, which of them name a row, and a column of text beside the figures."""

    file: str
    columns: str
    keys: tuple[str, ...] = ()
    label: str | None = None

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.columns)


#: Every report that is written, checked and read back, by name.
REPORTS = {
    "portfolio_summary": Report("portfolio_summary.json", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PORTFOLIO_SUMMARY_SCHEMA)),
    "model_performance": Report("model_performance.csv", "model string, mae double, rmse double, target string", ("model",), "target"),
    "segment_indications": Report(
        "segment_rate_indications.csv", f"{', '.join(f'{k} string' for k in specs.SEGMENT_KEYS)}, {_EXPERIENCE}", tuple(specs.SEGMENT_KEYS)
    ),
    "lift_table": Report("lift_chart_data.csv", f"decile int, {_EXPERIENCE}", ("decile",)),
    "scenario_results": Report(
        "scenario_results.csv",
        "scenario string, description string, expense_load double, target_loss_ratio double, profit_load double, loss_trend double, "
        "portfolio_selected_pure_premium double, portfolio_technical_premium double", ("scenario",), "description",
    ),
    "qa_report": Report("qa_report.csv", "check string, value long, status string", ("check",), "status"),
    **{
        f"{FACTOR_REPORT_PREFIX}{v}": Report(
            f"{FACTOR_REPORT_PREFIX}{v}.csv", f"variable string, {v} string, {', '.join(f'{n} {t.simpleString()}' for n, t in RATING_FACTOR_SCHEMA_FIELDS)}", (v,), "variable"
        )
        for v in specs.RATING_VARIABLES
    },
}

# The reports quoting needs, by file name under a report folder.
REQUIRED_REPORTS = tuple(r.file for name, r in REPORTS.items() if name != "lift_table")
#: The reports that a dashboard shows.
DASHBOARD = ("portfolio_summary", "model_performance", "segment_indications", "lift_table", "scenario_results", "qa_report")


CSV_AS_IS = {
    "header": True, "quote": '"', "escape": '"', "multiLine": True, "nullValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
#: For reading: Spark takes a quoted empty text for null where null is written as nothing.
READ_AS_IS = CSV_AS_IS | {"nullValue": "\0"}


#: How large tables are compressed: smaller than with Spark's default, which counts for premiums and other long numbers.
LARGE_TABLES = "zstd"


class MissingReportsError(FileNotFoundError):
    """Raised when published reports are missing; names every one of them."""


def path_in(folder: str, name: str) -> str:
    return folder.rstrip("/") + "/" + name


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a Parquet table and return a frame reading the stored rows."""
    df.write.mode("overwrite").option("compression", LARGE_TABLES).parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_table(df: DataFrame, path: str, view: str) -> DataFrame:
    """Store a table and register it under ``view`` for SQL."""
    stored = write_table(df, path)
    stored.createOrReplaceTempView(view)
    return stored


def write_csv_report(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Replace a CSV report with a header row; one file for bounded reports, else gzip files.

    Text is kept as it is, blanks at its ends too. Quotes are doubled, an empty
    text is quoted, and null is an empty field.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_AS_IS, compression="none" if single_file else "gzip").csv(path)


def write_json_summary(df: DataFrame, path: str) -> None:
    """Replace a one-row summary written as a single JSON object."""
    df.coalesce(1).write.mode("overwrite").json(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def check_reports(spark: SparkSession, folder: str, required: tuple[str, ...] = REQUIRED_REPORTS) -> None:
    """Fail, naming every missing one, unless all required reports exist."""
    missing = [name for name in required if not _exists(spark, path_in(folder, name))]
    if missing:
        raise MissingReportsError(f"missing published report(s) in {folder}: {', '.join(missing)}")


def write_report(df: DataFrame, folder: str, name: str) -> None:
    """Replace the report ``name``; its columns are those that ``read_report`` gives back."""
    report = REPORTS[name]
    columns = df.select(*(F.col(f.name).cast(f.dataType) for f in report.schema))
    (write_json_summary if report.file.endswith(".json") else write_csv_report)(columns, path_in(folder, report.file))


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A report as it was published, with its types; empty text and null stay apart."""
    report = REPORTS[name]
    path = path_in(folder, report.file)
    if report.file.endswith(".json"):
        return spark.read.schema(report.schema).json(path)
    return spark.read.options(**READ_AS_IS).schema(report.schema).csv(path)


def figures(published: DataFrame, name: str) -> DataFrame:
    """A report as one row per figure: ``report, key_1, key_2, key_3, label, measure, value``."""
    report = REPORTS[name]
    text = lambda c: F.lit(None).cast("string") if c is None else F.col(c).cast("string")
    keys = [text(k) for k in (*report.keys, None, None, None)[:3]]
    measures = [f.name for f in report.schema if f.name not in report.keys and f.dataType != T.StringType()]
    each = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures))
    return published.select(
        F.lit(name).alias("report"), *(k.alias(f"key_{i}") for i, k in enumerate(keys, 1)), text(report.label).alias("label"), F.inline(each)
    )


def dashboard_figures(spark: SparkSession, folder: str) -> DataFrame:
    """All figures of the published dashboard reports; fails naming every missing report."""
    check_reports(spark, folder, tuple(REPORTS[name].file for name in DASHBOARD))
    return reduce(DataFrame.unionByName, (figures(read_report(spark, folder, name), name) for name in DASHBOARD))


def rating_factor_schema(variable: str) -> T.StructType:
    return REPORTS[f"{FACTOR_REPORT_PREFIX}{variable}"].schema


def read_rating_factors(spark: SparkSession, folder: str, variable: str) -> DataFrame:
    return read_report(spark, folder, f"{FACTOR_REPORT_PREFIX}{variable}")


def read_portfolio_summary(spark: SparkSession, folder: str) -> DataFrame:
    return read_report(spark, folder, "portfolio_summary")
