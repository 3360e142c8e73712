"""Where jobs keep their intermediate and output files.

Jobs that write (table loads, streams, checkpoints) place their files under the
shared folder the session names as its checkpoint directory
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).  On a cluster
that folder is on shared storage, so every executor and a restarted driver see
the same files.  Each run takes a fresh sub-folder and never touches folders it
did not create.  Jobs that checkpoint DataFrames call :func:`shared_dir` first,
so the checkpoint folder is always registered before it is needed.
"""

from __future__ import annotations

import gc
import time
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


_given_out: set[str] = set()  # the folders of this process's runs


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When the session names none, a ``_checkpoints`` folder under the session's
    warehouse directory is registered as the checkpoint folder and used; a
    folder the cluster already set is never replaced.  On a cluster a warehouse
    on the driver's own disk is refused, since executors can't see it.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if not sc.master.startswith("local") and is_on_one_machine(warehouse):
            raise RuntimeError(f"set spark.checkpoint.dir to a folder that all executors share; {warehouse} is on one machine")
        sc.setCheckpointDir(f"{warehouse}/_checkpoints")
        path = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def is_on_one_machine(path: str) -> bool:
    """Whether a path without a scheme, or with that of local files, is meant."""
    return path.startswith(("/", "file:")) or ":" not in path


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    folder = f"{shared_dir(spark)}/cinelake-runs/{label}-{stamp}-{uuid.uuid4().hex[:8]}"
    _given_out.add(folder)
    return folder


def discard(spark: SparkSession, folder: str) -> None:
    """Remove an intermediate folder of the running job, which must lie in a folder that ``run_dir`` gave out."""
    if not any(folder.startswith(f"{own}/") for own in _given_out) or ".." in folder:
        raise ValueError(f"{folder} is not an intermediate folder of this process")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def _with_setting(spark: SparkSession, name: str, value: str, default: str) -> Iterator[None]:
    before = spark.conf.get(name, default)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def released_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete the shuffle files of each write as soon as it is done.

    For jobs of many steps that write and reread their state: otherwise the
    files of all steps stay on the executors' disks until memory runs short on
    the driver.
    """
    return _with_setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true", "false")


def small_batches(spark: SparkSession, rows: int = 1_000) -> AbstractContextManager[None]:
    """Have Spark hand Python functions at most ``rows`` rows at once.

    For jobs that read whole texts in Python: a batch is held several times,
    by Spark, as it arrives and as what is made of it.
    """
    return _with_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows), "10000")


def free_unused(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files and cached blocks that no object of the program needs any more.

    Spark does so once the driver's garbage is collected, which a driver with
    free memory may not do for half an hour.  For jobs that fit many models.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(
        st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()
    )


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder (False for a file or a missing path)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
