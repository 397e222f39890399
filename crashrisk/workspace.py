"""Where jobs keep what they write: prepared tables, models, exports, stream state.

Everything goes under the session's ``spark.checkpoint.dir``, which on a
cluster must name a shared, fault-tolerant folder (HDFS, S3, ...): a job that
writes to one executor's disk does not survive the loss of that executor. Where it
isn't set, a folder in the session's warehouse serves, which executors share as well.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession


#: Raise this when prepared tables or models change, so that older ones are not reused.
FORMAT = "2"
FINISHED = "_FINISHED"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or one in the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/crashrisk"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext's RDD/DataFrame checkpoints at the shared folder."""
    root = checkpoint_root(spark)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


def input_signature(spark: SparkSession, *paths: str) -> str:
    """A short key that changes whenever any input file changes.

    Built from each file's path, length and modification time, read through
    the Hadoop file system, so saved models and tables are reused only for
    the exact input they were built from, and by code with the same ``FORMAT``.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha256(FORMAT.encode())
    for p in paths:
        jpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = jpath.getFileSystem(conf)
        it = fs.listFiles(jpath, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:16]


def job_dir(spark: SparkSession, kind: str, key: str | None = None) -> str:
    """A folder for one kind of output; a fresh unique one when no key is given."""
    return f"{checkpoint_root(spark)}/{kind}/{key or uuid.uuid4().hex}"


def is_folder(spark: SparkSession, path: str) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory()


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Put an empty ``FINISHED`` file into a folder whose content is complete."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{FINISHED}")
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(jpath).close()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def materialize(df):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used for intermediate tables that several later jobs read (a quantile
    pass, a size check, a join), so none of them recomputes the upstream
    shuffles, and a lost executor never sends Spark back to the source. One
    computation, unlike an eager ``checkpoint()`` of an unpersisted frame, and
    the read-back carries real size statistics for join planning.
    """
    spark = df.sparkSession
    path = job_dir(spark, "tables")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_parts(df, column: str, values: list) -> list:
    """Write ``df`` once, split by ``column``, and give back the part of each of ``values`` as its own table.

    Spark knows each part's size, and so can broadcast the small ones in joins.
    """
    spark = df.sparkSession
    path = job_dir(spark, "tables")
    df.write.partitionBy(column).parquet(path)
    reader = spark.read.schema(df.drop(column).schema)
    folders = [f"{path}/{column}={value}" for value in values]
    return [reader.parquet(f) if path_exists(spark, f) else spark.createDataFrame([], df.drop(column).schema) for f in folders]


def _children(spark: SparkSession, base: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(base)
    fs = jpath.getFileSystem(conf)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(jpath) if st.isDirectory())


def completed_version(spark: SparkSession, base: str, marker: str = "_SUCCESS") -> str | None:
    """The newest finished version folder under ``base`` (one holding ``marker``), or None.

    Shared tables and models are never overwritten: each write goes to a new
    version folder, and readers take the newest finished one. Where ``publish`` has
    put finished content at ``base`` itself, that is the newest.
    """
    if path_exists(spark, f"{base}/{marker}"):
        return base
    for child in reversed(_children(spark, base)):
        if path_exists(spark, f"{child}/{marker}"):
            return child
    return None


def new_version(base: str) -> str:
    """A new, unused version folder under ``base``; names sort by time."""
    return f"{base.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, folder: str, place: str) -> None:
    """Move a finished ``folder`` to ``place``; what was there before moves to a new folder beside it.

    Nothing is written at ``place`` itself, so a job that breaks off leaves the earlier content there.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(place).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path(place)) and not fs.rename(path(place), path(f"{place}-until-{time.time_ns()}")):
        raise OSError(f"can't move the earlier content of {place}")
    fs.mkdirs(path(place).getParent())
    if not fs.rename(path(folder), path(place)):
        raise OSError(f"can't move {folder} to {place}")
