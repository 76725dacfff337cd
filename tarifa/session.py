"""Session-level helpers: the shared work folder and lineage cuts.

Intermediate tables that must survive lost executors, or that are read more
than once, are written under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never to a machine-local temporary folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting."""
    path = spark.sparkContext.getCheckpointDir()
    if not path and (named := spark.sparkContext.getConf().get("spark.checkpoint.dir", None)):
        spark.sparkContext.setCheckpointDir(named)
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach"
        )
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    base = shared_work_dir(spark)
    return base.rstrip("/") + "/" + "/".join(p.strip("/") for p in parts)


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path that outlives the session: beside, not in, the folder that Spark makes for each application."""
    return "/".join([shared_work_dir(spark).rstrip("/").rpartition("/")[0], "tarifa", *parts])


def _hadoop(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def is_folder(spark: SparkSession, path: str) -> bool:
    files, folder = _hadoop(spark, path)
    return files.getFileStatus(folder).isDirectory()


def file_versions(spark: SparkSession, path: str) -> set[str]:
    """Name, modification time and length of a table's data files; other ones tell that a file was replaced."""
    files, folder = _hadoop(spark, path)
    found = [s for s in files.listStatus(folder) if s.isFile() and s.getPath().getName()[0] not in "._"]
    return {f"{s.getPath().getName()} {s.getModificationTime()} {s.getLen()}" for s in found}


#: An empty file in the folder of a version that is complete.
COMPLETE = "_COMPLETE"


def new_version(spark: SparkSession, folder: str) -> str:
    """A new folder for one run's outputs. It counts once ``put_in_force`` has marked it."""
    return f"{folder}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def put_in_force(spark: SparkSession, version: str) -> None:
    """Mark a version as complete: from now on it is the one in force. Earlier ones stay as they are."""
    files, _ = _hadoop(spark, version)
    files.create(spark._jvm.org.apache.hadoop.fs.Path(f"{version}/{COMPLETE}"), True).close()


def complete_versions(spark: SparkSession, folder: str) -> list[str]:
    """Every complete version of a run's outputs, latest first, from this session or an earlier one."""
    names = sorted((n for n in list_names(spark, folder) if n.startswith("version=")), reverse=True)
    return [f"{folder}/{n}" for n in names if COMPLETE in list_names(spark, f"{folder}/{n}")]


def version_in_force(spark: SparkSession, folder: str) -> str:
    """The latest complete version."""
    if versions := complete_versions(spark, folder):
        return versions[0]
    raise FileNotFoundError(f"no complete version in {folder}")


def stage_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared work folder, deleted when the application ends."""
    path = work_path(spark, "tarifa-stage", f"{name}-{uuid.uuid4().hex}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return path


def materialize(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Cuts the lineage, so later stages and retries read the stored rows instead
    of recomputing a plan that may contain non-deterministic row positions.
    """
    path = stage_path(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def default_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitioning."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on any Hadoop file system; empty when absent."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]
