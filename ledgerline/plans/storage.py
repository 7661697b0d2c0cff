"""Where jobs keep the files they write.

Jobs that cut lineage or keep state write under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a session whose executors run in the driver's own process may do
without one: it then gets a folder under its warehouse. A session on a cluster that names no
shared folder is refused, since executors on other machines could not read each other's files.
"""

from __future__ import annotations

import gc
import os
import uuid
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def shared_work_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; local sessions get one under the warehouse when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not target:
        if not sc.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        target = os.path.join(warehouse_dir(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared work folder."""
    return os.path.join(shared_work_dir(spark), "ledgerline", job, uuid.uuid4().hex)


def default_warehouse_root(spark: SparkSession, schema: str) -> str:
    """Storage root of a warehouse schema: ``<warehouse dir>/<schema>.tables``."""
    return os.path.join(warehouse_dir(spark), f"{schema}.tables")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    Cuts the lineage of an intermediate that several reports read, so it is computed
    once; survives executor loss, unlike a cached or locally checkpointed copy.
    """
    return Scratch(df.sparkSession, "materialized").save(df, name)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder through the file system that holds it. Callers pass only folders they made."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """The entries of a folder as paths that begin with ``path``; none if it doesn't exist."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f"{path}/{entry.getPath().getName()}" for entry in system.listStatus(target)] if system.exists(target) else []


def has_file(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def return_freed_memory(spark: SparkSession) -> None:
    """Give memory that the driver has freed back to the operating system.

    Each of the threads that plan and start stages keeps what its native code frees. Over a long series
    of queries this adds up to hundreds of megabytes outside the heap, which count against the driver's
    limit. Java versions that can't do it (before 17.0.9, or not on Linux) go on as before.
    """
    jvm = spark.sparkContext._jvm
    server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # The server's own class is hidden, so the call goes through its public interface.
    invoke = next(m for m in jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods() if m.getName() == "invoke")
    command = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    command[0] = jvm.javax.management.ObjectName("com.sun.management:type=DiagnosticCommand")
    command[1] = "systemTrimNativeHeap"
    with suppress(Py4JJavaError):
        invoke.invoke(server, command)


class Scratch:
    """Intermediates of one run, in a folder of its own, dropped as soon as nobody reads them.

    As a context manager it deletes the whole folder at the end; without one, what the returned
    DataFrame still reads stays, and the rest goes by ``drop``.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_dir(spark, job)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc) -> None:
        delete_folder(self.spark, self.folder)

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet under ``name`` and read it back."""
        df.write.mode("errorifexists").parquet(self.path(name))
        return_freed_memory(self.spark)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Delete intermediates of this run by name."""
        for name in names:
            delete_folder(self.spark, self.path(name))

    def release_shuffles(self) -> None:
        """Let Spark delete the shuffle files of finished jobs now.

        It does so once the driver has collected the garbage that refers to them, which a driver
        with much free memory may put off until the executors' disks are full.
        """
        for _ in range(2):  # what the first pass frees may hold the rest
            gc.collect()
            self.spark.sparkContext._jvm.System.gc()
