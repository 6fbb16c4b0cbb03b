"""Where jobs keep their intermediate and output datasets.

Work goes to the shared folder the cluster names in ``spark.checkpoint.dir``:
every executor can reach it, so a lost executor's output can be recomputed
or re-read. File-system checks go through Hadoop's FileSystem API, which
works the same on HDFS, object stores and local disks.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; also made the checkpoint
    folder of the SparkContext so ``DataFrame.checkpoint`` can use it."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, for one run."""
    return f"{shared_dir(spark)}/callgraph/{purpose}/{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or pointer file (a few bytes) from the driver."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small marker or pointer file written by ``write_text``."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file only if it does not exist yet; say whether this call
    made it. Of several writers one succeeds, so the file can name the finished
    attempt that counts."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        return False
    try:
        out = fs.create(p, False)
    except Py4JJavaError as error:
        if fs.exists(p):
            return False
        raise error
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back:
    later steps start from files that outlive any executor."""
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
