"""Path helpers for storage that is accessible to all executors."""

import os
import uuid
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without one; it uses Spark's warehouse folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return to_absolute_path(checkpoint_dir)
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return get_warehouse_dir(spark)


def get_warehouse_dir(spark: SparkSession) -> str:
    """Return the directory where Spark stores managed tables."""
    return to_absolute_path(spark.conf.get("spark.sql.warehouse.dir"))


def get_hadoop_fs_and_path(
    spark: SparkSession, directory: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``directory``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def generate_unique_name() -> str:
    """Generate a random name that is valid in paths and as a SQL identifier suffix."""
    return uuid.uuid4().hex[:20]


def to_absolute_path(path: str | os.PathLike) -> str:
    """Return ``path`` as a URI or absolute path, as catalogs resolve relative paths differently."""
    path = os.fspath(path)
    return path.rstrip("/") if urlparse(path).scheme else os.path.abspath(path)
