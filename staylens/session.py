"""Where jobs keep intermediate tables and run outputs.

Jobs never invent machine-local folders.  Intermediate tables and the outputs of
runs that were not given a location go under the shared folder named by the
session's ``spark.checkpoint.dir`` setting, which every executor can reach.

The helpers work on classic sessions and on Spark Connect sessions, which have
no ``SparkContext``.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def _context(spark: SparkSession):
    """The session's SparkContext, or None on a Spark Connect session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; fails when it is unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not value and context is not None:
        value = context.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused location under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/staylens/{label}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder (classic sessions)."""
    context = _context(spark)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(f"{shared_dir(spark)}/staylens/rdd-checkpoints")


def qualified(spark: SparkSession, location: str) -> str:
    """``location`` with the scheme and host of the default file system where it names none."""
    context = _context(spark)
    if context is None:
        return location
    fs, conf = context._jvm.org.apache.hadoop.fs, context._jsc.hadoopConfiguration()
    path = fs.Path(location)
    base = fs.Path("/") if path.isUriPathAbsolute() else fs.FileSystem.get(conf).getWorkingDirectory()
    return path.makeQualified(fs.FileSystem.getDefaultUri(conf), base).toString()


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` exists, asked of the file system that serves it (local, HDFS, object store)."""
    context = _context(spark)
    if context is not None:
        jvm = context._jvm
        path = jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(context._jsc.hadoopConfiguration()).exists(path)
    try:
        spark.read.format("binaryFile").load(location).limit(1).collect()
        return True
    except AnalysisException:
        return False
