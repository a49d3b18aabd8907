"""Tables that a job keeps between its steps, in the folder that the whole
cluster shares."""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    A session that runs on this machine alone may leave the setting out and
    gets a new temporary folder.  On a cluster its absence is an error: the
    executors could not see each other's files.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="tablewise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


#: Folders of the tables stored for the result that is being made.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def stored(df: DataFrame, *by: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder, in one folder for each
    value of the columns ``by``, and read it back.

    The new DataFrame does not depend on the steps before it, survives the
    loss of executors and still prunes columns.  The files go when the
    application ends.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=list(by) or None)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_result(make: Callable[[], DataFrame]) -> DataFrame:
    """``stored(make())``; the tables that ``make`` itself stored are deleted."""
    before, steps = _passing.get(), []
    _passing.set(steps)
    try:
        result = make()
        spark = result.sparkSession
        _passing.set(before)
        result = stored(result)
    finally:
        _passing.set(before)
    for path in steps:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    return result


def release_shuffles(spark: SparkSession) -> None:
    """Have the shuffle files of finished steps deleted.  Spark does so once the
    driver has collected their plans, which by itself may take half an hour."""
    gc.collect()
    spark._jvm.System.gc()


def complete_outputs(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of the folders in ``folder``, named ``<n>`` or ``<column>=<n>``,
    that a Spark job finished writing."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return [int(status.getPath().getParent().getName().rpartition("=")[2]) for status in found or ()]
