"""Spark session settings and shared storage locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution picks join strategies and
# partition counts at run time and splits skewed shuffle partitions; runtime
# bloom filters shrink the big side of a join against a selective one (such
# as all sale lines against one month of receipts) before it is shuffled.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shopfloor",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and checkpoints.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). A job that needs it fails rather than guess a local path.
    """
    location = spark.conf.get("spark.checkpoint.dir", None)
    if not location:
        location = spark.sparkContext.getCheckpointDir()
    if not location:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "intermediate tables")
    return location.rstrip("/")


def scratch_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return os.path.join(shared_dir(spark), "shopfloor", name, uuid.uuid4().hex)


def store_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Later steps then start from the stored rows: nothing is computed twice or
    differently, and a lost executor costs only its running tasks.
    """
    path = scratch_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself earlier in the same run.

    Only for intermediate folders under a fresh run id; never for a path that
    came from a caller, a setting or the data.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def finished_folders(spark: SparkSession, path: str, prefix: str) -> dict[int, str]:
    """Folders ``prefix``N under ``path`` whose write has ended, by their number N; none if there is no such path."""
    jvm = spark.sparkContext._jvm
    parent = jvm.org.apache.hadoop.fs.Path(path)
    fs = parent.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(parent)] if fs.exists(parent) else []
    found = {int(name.removeprefix(prefix)): os.path.join(path, name) for name in names if name.startswith(prefix)}
    return {number: folder for number, folder in found.items() if path_exists(spark, os.path.join(folder, "_SUCCESS"))}


def separate_session(spark: SparkSession) -> SparkSession:
    """A session with the same settings but views of its own, which cannot read files named in SQL."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set("spark.sql.runSQLOnFiles", "false")
    return own
