"""Session-level helpers: where jobs keep their output and checkpoints.

Jobs that write (sinks, stream checkpoints) put their files under the shared
folder the cluster names in ``spark.checkpoint.dir``.  Each run takes a fresh,
uniquely named subfolder, so concurrent runs never collide and nothing that
came from an argument or the data is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor and the driver can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root (not yet created)."""
    return f"{shared_root(spark)}/rollstream/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def filesystem_of(path: str):
    """``(pyarrow file system, path within it)`` for a local path or any URI
    pyarrow can open (``hdfs://``, ``s3://``...)."""
    from pyarrow import fs

    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), local_path(path)


def path_exists(path: str) -> bool:
    """Whether a file or folder exists."""
    from pyarrow import fs

    filesystem, inner = filesystem_of(path)
    return filesystem.get_file_info(inner).type != fs.FileType.NotFound


def _files(spark: SparkSession, path: str):
    """``(file system, path)`` as Spark itself opens them, for any store."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), location


def exists(spark: SparkSession, path: str) -> bool:
    files, location = _files(spark, path)
    return files.exists(location)


def mark(spark: SparkSession, path: str) -> None:
    """Leave an empty file."""
    files, location = _files(spark, path)
    files.create(location, True).close()


def publish(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet folder that appears whole or not at all.

    A folder that is already there stays as it is, so a repeated attempt
    changes nothing."""
    spark = df.sparkSession
    files, target = _files(spark, path)
    if files.exists(target):
        return
    folder, name = path.rstrip("/").rsplit("/", 1)
    unfinished = f"{folder}/_{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(unfinished)
    if not files.rename(_files(spark, unfinished)[1], target):
        raise OSError(f"could not publish {path}")
