"""Small file-system operations through Hadoop's FileSystem API.

They work on any file system the cluster can reach (HDFS, object stores,
local files) and only touch paths' metadata, never table data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Names of the entries of a directory, sorted; empty when it does not exist."""
    p, fs = _fs(spark, directory)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``; the parent of ``dst`` is created when missing."""
    jvm = spark.sparkContext._jvm
    p_src, fs = _fs(spark, src)
    p_dst = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(p_dst.getParent())
    if not fs.rename(p_src, p_dst):
        raise OSError(f"could not move {src} to {dst}")


def mkdirs(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, path)
    fs.mkdirs(p)


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file."""
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text_whole(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that other readers see either whole or not at all."""
    directory, _, name = path.rpartition("/")
    unfinished = f"{directory}/.unfinished-{name}"
    p, fs = _fs(spark, unfinished)
    stream = fs.create(p)
    stream.write(bytearray(text.encode()))
    stream.close()
    rename(spark, unfinished, path)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job created itself in this run."""
    p, fs = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
