"""Shared storage locations for jobs that write.

Jobs that write tables, cut lineage or keep streaming progress need a folder every executor can
reach. That folder is the one the cluster names in ``spark.checkpoint.dir``. Only a local-mode
session without that setting (a laptop or a test) gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide checkpoint folder, creating a local one only in local mode."""
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current.rstrip("/")
    master = _conf(spark, "spark.master") or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="meterlake-")
        spark.sparkContext.setCheckpointDir(folder)
        _LOCAL_FALLBACK[key] = folder
    return _LOCAL_FALLBACK[key]


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/meterlake-runs/{job}/{uuid.uuid4().hex}"


def table_folder(spark: SparkSession, name: str) -> str:
    """The lasting folder of table ``name`` under the shared folder, the same for every run."""
    return f"{shared_dir(spark)}/meterlake-tables/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so that lost executors recompute nothing."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark reaches; other failures to look are raised."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether ``pattern`` matches a file or folder, on any file system Spark reaches; other failures to look are raised."""
    target = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(target.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(target))
