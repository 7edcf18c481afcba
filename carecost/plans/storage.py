"""Where jobs write their tables, and how a table is replaced as a whole.

Tables live under the session's shared checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at shared storage. Each
write goes to a fresh version folder; readers take the newest version whose
commit marker (``_SUCCESS``) exists. A job stopped half-way therefore leaves
an uncommitted folder that is never read, and a rerun never doubles rows.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "version="


def default_dir(master: str, warehouse: str) -> str:
    """Folder for job tables when the session names none; a cluster must not be sent to one machine's disk."""
    if not master.startswith("local") and (warehouse.startswith("file:") or ":" not in warehouse):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return warehouse.rstrip("/") + "/_carecost_checkpoints"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When the session names none, the warehouse folder (the cluster's table
    location) is used and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = default_dir(sc.master, spark.conf.get("spark.sql.warehouse.dir"))
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def table_location(spark: SparkSession, name: str) -> str:
    """Location of the named job table under the shared folder."""
    return f"{shared_dir(spark)}/tables/{name}"


def _fs(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _committed_versions(spark: SparkSession, location: str, before: int | None = None) -> list[str]:
    fs, path = _fs(spark, location)
    if not fs.exists(path):
        return []
    jvm = spark.sparkContext._jvm
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                versions.append(name)
    return sorted(name for name in versions if before is None or name < f"{_VERSION_PREFIX}{before:015d}")


def latest_version(spark: SparkSession, location: str, before: int | None = None) -> str | None:
    """Path of the newest committed version of a table (of a number under ``before``), or None."""
    versions = _committed_versions(spark, location, before)
    return f"{location.rstrip('/')}/{versions[-1]}" if versions else None


def write_table(df: DataFrame, location: str, partition_by: list[str] | None = None, number: int | None = None) -> str:
    """Write ``df`` as a new committed version of the table at ``location``; return its path.

    Versions are ordered by time, or by ``number`` for tables that number their versions themselves.
    """
    stamp = f"{int(time.time() * 1000) if number is None else number:015d}_{uuid.uuid4().hex[:8]}"
    target = f"{location.rstrip('/')}/{_VERSION_PREFIX}{stamp}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the newest committed version of the table at ``location``."""
    path = latest_version(spark, location)
    if path is None:
        raise FileNotFoundError(f"no committed version of table {location}")
    return spark.read.parquet(path)


def _buckets_of(spark: SparkSession, version: str) -> dict[str, str]:
    """Path of each bucket that a version holds."""
    fs, path = _fs(spark, version)
    found = [status.getPath() for status in fs.listStatus(path)]
    return {bucket.getName(): bucket.toString() for bucket in found if bucket.getName().startswith("bucket=")}


def read_buckets(spark: SparkSession, location: str, before: int | None = None, only: Iterable[int] | None = None) -> DataFrame | None:
    """Newest committed copy of every ``bucket`` of a table written in parts, or None if there is none.

    Each version holds only the buckets that it rewrote, so the older versions stay whole and readable. ``before`` leaves
    out versions of that number or above, and ``only`` names the buckets to read.
    """
    newest = {}
    for version in _committed_versions(spark, location, before):
        newest |= _buckets_of(spark, f"{location}/{version}")
    if only is not None:
        newest = {name: newest[name] for name in (f"bucket={bucket}" for bucket in only) if name in newest}
    if not newest:
        return None
    return spark.read.option("basePath", location).parquet(*newest.values()).drop(_VERSION_PREFIX.rstrip("="))


def drop_superseded(spark: SparkSession, made: list[str]) -> list[str]:
    """Delete versions of a table in buckets whose buckets all have newer copies; return those that stay.

    ``made`` lists versions that the caller itself wrote in this run, oldest first. The two newest always stay.
    """
    buckets, newer, kept = [set(_buckets_of(spark, version)) for version in made], set(), []
    for i in reversed(range(len(made))):
        if i < len(made) - 2 and buckets[i] <= newer:
            fs, path = _fs(spark, made[i])
            fs.delete(path, True)
        else:
            kept.append(made[i])
        newer |= buckets[i]
    return kept[::-1]


def replace_checked(spark: SparkSession, df: DataFrame, name: str, check: Callable[[DataFrame], None]) -> DataFrame:
    """Write ``df`` as the named job table, and commit it only once ``check`` has read the written rows without an error."""
    target = f"{table_location(spark, name)}/{_VERSION_PREFIX}{int(time.time() * 1000):015d}_{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(target)
    written = spark.read.parquet(target)
    check(written)
    fs, marker = _fs(spark, f"{target}/_SUCCESS")
    fs.create(marker).close()
    return written


def replace_table(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the named job table (replacing it whole) and read it back."""
    location = table_location(spark, name)
    path = write_table(df, location, partition_by)
    return spark.read.parquet(path)


def reuse(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder and cut its lineage.

    Operators that make several passes over a reduced input call this so the
    upstream plan (scans, joins, the first aggregate) runs once; a lost
    executor then re-reads the written rows instead of re-running that plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
