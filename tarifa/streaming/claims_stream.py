"""Claim totals and claim quality counts kept current by Structured Streaming.

Claim files are read as a file stream. A stateful aggregation (state in the
query's checkpoint) emits, per micro-batch, only the keys whose totals
changed (update mode). ``foreachBatch`` writes those rows into a folder named
after the batch id, replacing it, so a batch replayed after a stop rewrites
the same rows instead of adding them twice; the checkpoint makes a restart
resume from the last committed offsets. The current totals are, per key, the
row from the latest batch, which a grouped ``max_by`` reads back in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tarifa import specs
from tarifa.functions import clamp, floor_at, nan_to_null
from tarifa.session import list_names

CLAIM_SCHEMA = T.StructType([T.StructField(n, t) for n, t in specs.CLAIM_COLUMNS])

TOTAL_COLUMNS = ("ClaimCountFromSev", "ClaimAmountRaw", "ClaimAmount")


def claim_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Claim rows arriving as Parquet files in ``folder`` (only names matching ``file_pattern``)."""
    reader = spark.readStream.schema(CLAIM_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(folder)
    return raw.select(F.col("IDpol").cast("long").alias("IDpol"), nan_to_null(F.col("ClaimAmount")).alias("ClaimAmount"))


def claim_totals_updates(claims: DataFrame) -> DataFrame:
    """Running capped totals per key (null keys form one group) as a streaming aggregate."""
    amount = F.col("ClaimAmount")
    return claims.groupBy("IDpol").agg(
        F.count(F.lit(1)).alias("ClaimCountFromSev"),
        F.coalesce(F.sum(floor_at(amount, 0.0)), F.lit(0.0)).alias("ClaimAmountRaw"),
        F.coalesce(F.sum(clamp(amount, 0.0, specs.LOSS_CAP)), F.lit(0.0)).alias("ClaimAmount"),
    )


def qa_count_updates(claims: DataFrame) -> DataFrame:
    """Running raw claim counts: all rows, rows above the cap, negative rows."""
    amount = F.col("ClaimAmount")
    return claims.agg(
        F.count(F.lit(1)).alias("severity_rows_raw"),
        F.count_if(amount > F.lit(specs.LOSS_CAP)).alias("claim_amounts_above_200k_raw"),
        F.count_if(amount < F.lit(0.0)).alias("negative_claim_amounts_raw"),
    )


def _batch_writer(updates_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Replacing the batch's own folder makes a replayed batch idempotent.
        batch.write.mode("overwrite").parquet(f"{updates_dir.rstrip('/')}/batch_id={batch_id}")

    return write


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Keeps the totals of all policies on the executors' disks, not in their memory.
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(updates: DataFrame, state_dir: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start an update-mode query whose batches land under ``state_dir``/updates."""
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .foreachBatch(_batch_writer(f"{state_dir.rstrip('/')}/updates"))
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    conf = updates.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKS_DB)  # a query keeps the setting with which it starts
    try:
        return writer.start()
    finally:
        conf.set(STATE_STORE, before)


def _ids(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    return sorted(
        int(name[len(prefix):]) for name in list_names(spark, folder)
        if name.startswith(prefix) and name[len(prefix):].isdigit()
    )


def latest(spark: SparkSession, state_dir: str, keys: list[str], values: tuple[str, ...]) -> DataFrame | None:
    """Per key, the values written by the latest batch; None before any batch.

    Reads the newest snapshot and only the batch folders after it (the batch
    id is a partition column, so older folders are pruned, not scanned).
    """
    base = state_dir.rstrip("/")
    snapshots = _ids(spark, f"{base}/snapshots", "upto=")
    batches = _ids(spark, f"{base}/updates", "batch_id=")
    parts = []
    upto = snapshots[-1] if snapshots else -1
    if snapshots:
        parts.append(
            spark.read.parquet(f"{base}/snapshots/upto={upto}")
            .select(*keys, *values)
            .withColumn("batch_id", F.lit(upto).cast("int"))
        )
    if any(b > upto for b in batches):
        parts.append(
            spark.read.parquet(f"{base}/updates")
            .filter(F.col("batch_id") > F.lit(upto))
            .select(*keys, *values, F.col("batch_id").cast("int").alias("batch_id"))
        )
    if not parts:
        return None
    written = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if not keys:
        top = written.agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    else:
        top = written.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return top.select(*keys, *(F.col("v")[c].alias(c) for c in values))


def snapshot(spark: SparkSession, state_dir: str, keys: list[str], values: tuple[str, ...]) -> None:
    """Store the current values once, tagged with the last batch they include.

    Rewriting the same snapshot after a restart gives the same rows, so this
    step is idempotent; later reads skip every batch folder it covers.
    """
    base = state_dir.rstrip("/")
    batches = _ids(spark, f"{base}/updates", "batch_id=")
    snapshots = _ids(spark, f"{base}/snapshots", "upto=")
    if not batches or (snapshots and snapshots[-1] >= batches[-1]):
        return
    current = latest(spark, state_dir, keys, values)
    current.write.mode("overwrite").parquet(f"{base}/snapshots/upto={batches[-1]}")


QA_COUNT_COLUMNS = ("severity_rows_raw", "claim_amounts_above_200k_raw", "negative_claim_amounts_raw")


def current_claim_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    current = latest(spark, state_dir, ["IDpol"], TOTAL_COLUMNS)
    if current is None:
        schema = "IDpol long, ClaimCountFromSev long, ClaimAmountRaw double, ClaimAmount double"
        return spark.createDataFrame([], schema)
    return current


def current_qa_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    counts = latest(spark, state_dir, [], QA_COUNT_COLUMNS)
    if counts is None:
        counts = spark.createDataFrame([(0, 0, 0)], ", ".join(f"{c} long" for c in QA_COUNT_COLUMNS))
    return counts.selectExpr(
        "stack(3, 'severity_rows_raw', severity_rows_raw, 'info', "
        "'claim_amounts_above_200k_raw', claim_amounts_above_200k_raw, 'warn', "
        "'negative_claim_amounts_raw', negative_claim_amounts_raw, 'warn') "
        "AS (check_name, check_value, status)"
    )


def run_claim_totals(spark: SparkSession, folder: str, file_pattern: str | None, state_dir: str) -> DataFrame:
    """Process every claim file available now, snapshot, then return the current totals."""
    query = start(claim_totals_updates(claim_stream(spark, folder, file_pattern)), state_dir)
    query.awaitTermination()
    snapshot(spark, state_dir, ["IDpol"], TOTAL_COLUMNS)
    return current_claim_totals(spark, state_dir)


def run_qa_counts(spark: SparkSession, folder: str, file_pattern: str | None, state_dir: str) -> DataFrame:
    """Process every claim file available now, snapshot, then return the current counts."""
    query = start(qa_count_updates(claim_stream(spark, folder, file_pattern)), state_dir)
    query.awaitTermination()
    snapshot(spark, state_dir, [], QA_COUNT_COLUMNS)
    return current_qa_counts(spark, state_dir)
