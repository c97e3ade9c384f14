"""Writing report tables.

A refresh writes each report as a new version under
``<output_dir>/<report>/as_of=<date>/version=<stamp>`` and never deletes
anything: re-running a refresh for the same date adds a newer version, which
replaces the earlier one for every reader (:func:`read_report` and
:func:`latest_version` take the newest version whose write committed, i.e.
that holds Spark's ``_SUCCESS`` marker). A write that failed half-way leaves
an uncommitted folder that readers skip.

The default output folder is ``reports`` under the session's checkpoint
directory, the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) or pass output_dir")
    return folder.rstrip("/")


def default_output_dir(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/reports"


def report_path(output_dir: str, report: str, as_of: dt.date) -> str:
    """The folder holding every version of ``report`` for ``as_of``."""
    return f"{output_dir.rstrip('/')}/{report}/as_of={as_of.isoformat()}"


def new_version() -> str:
    """A version name that sorts after every earlier one: UTC time to the microsecond, then a
    random suffix so two writers in the same microsecond do not collide."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a new version under ``folder`` and return its path."""
    path = f"{folder.rstrip('/')}/{new_version()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def committed_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders under ``folder`` whose write committed."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
    return [n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{n}/_SUCCESS"))]


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The newest committed version under ``folder``, or None when there is none."""
    names = [n for n in committed_folders(spark, folder) if n.startswith(VERSION_PREFIX)]
    return f"{folder.rstrip('/')}/{max(names)}" if names else None


def write_report(df: DataFrame, output_dir: str, report: str, as_of: dt.date) -> str:
    """Write ``df`` as the newest version of report ``report`` for ``as_of``."""
    return write_version(df, report_path(output_dir, report, as_of))


def read_report(spark: SparkSession, output_dir: str, report: str, as_of: dt.date) -> DataFrame:
    """The newest committed version of ``report`` for ``as_of``."""
    path = latest_version(spark, report_path(output_dir, report, as_of))
    if path is None:
        raise FileNotFoundError(f"no committed {report} for {as_of}")
    return spark.read.parquet(path)
