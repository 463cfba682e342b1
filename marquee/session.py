"""Session helpers: where to put tables the library writes for itself."""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder visible to every executor, for intermediate tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only on a local master with no such
    setting is a fresh folder made and registered, because there the driver and the
    executors share one file system.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder (HDFS, S3, ...) "
            "so that written intermediate tables survive lost executors"
        )
    folder = tempfile.mkdtemp(prefix="marquee-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def delete_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that this process made with ``run_dir``; any other path is refused."""
    _made.remove(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def _delete_all() -> None:
    """At the end of the process, remove its intermediate tables that are still there."""
    with contextlib.suppress(Exception):  # the session may have ended before
        spark = SparkSession.getActiveSession()
        for path in list(_made) if spark else []:
            delete_dir(spark, path)


def made_dirs() -> list[str]:
    """Folders made by ``run_dir`` and not deleted yet."""
    return list(_made)


_made: list[str] = []


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder name under the shared folder, unique to one run of one job.

    It lasts until ``delete_dir`` or the end of the process.
    """
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    if not _made:
        atexit.register(_delete_all)  # registered after Spark's own handler, so it runs before it
    _made.append(path)
    return path
