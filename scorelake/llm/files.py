"""Access shared storage from tasks: a folder mounted on all machines, HDFS or an object store."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from scorelake.folders import generate_unique_name


def get_local_path(uri: str) -> str | None:
    """Return the local path of ``uri``, or ``None`` if it points to remote storage."""
    return (
        re.sub("^file:(//)?", "", uri) if urlparse(uri).scheme in ("", "file") else None
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a shared file for reading."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def publishing(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``uri`` once the write completes.

    Attempts of the same task never interfere with each other. As long as they write the same
    bytes, it does not matter which finishes last.
    """
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{generate_unique_name()}.open"
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as sink:
            yield sink
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def write_arrays(
    folder: str, file: str, arrays: Mapping[str, np.ndarray | pa.Array]
) -> None:
    """Write arrays of any lengths to one Arrow IPC file for :func:`memory_map_arrays` to read."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    with publishing(f"{folder}/{file}") as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)


def distribute_to_executors(spark: SparkSession, folder: str) -> None:
    """Have Spark copy a fully written folder to the executors, unless they mount it."""
    if not get_local_path(folder):
        spark.sparkContext.addFile(folder, recursive=True)


def memory_map_arrays(folder: str, file: str) -> dict[str, pa.Array]:
    """Memory-map the arrays in a file so that workers on the same machine share their pages."""
    local_folder = get_local_path(folder) or SparkFiles.get(folder.rpartition("/")[2])
    with pa.memory_map(f"{local_folder}/{file}") as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values for name in batch.schema.names}


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if path := get_local_path(uri):
        return LocalFileSystem(), path
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
