"""Binary file I/O on shared storage for Spark tasks.

Files are written atomically. A manifest, which Spark commits like any other table, lists the files of committed
task attempts, so orphan files from failed or speculative attempts are never read.
"""

import mmap
import posixpath
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Folder

MANIFEST = "manifest"


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    if path.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", path)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def require_empty_folder(spark: SparkSession, path: str) -> str:
    """Return the folder's fully qualified path, raising ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty.")
    return folder.path


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    fs, target = _resolve_filesystem(path)
    folder = posixpath.dirname(target)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, target)


def open_file(path: str) -> pa.NativeFile:
    fs, source = _resolve_filesystem(path)
    return fs.open_input_file(source)


def memory_map_file(path: str) -> pa.Buffer:
    """Memory-map a file. Remote files are copied to an anonymous temp file that is deleted when unmapped."""
    fs, source = _resolve_filesystem(path)
    if isinstance(fs, LocalFileSystem):
        with pa.memory_map(source) as mapped:
            return mapped.read_buffer()
    with fs.open_input_file(source) as remote, tempfile.TemporaryFile(
        dir=SparkFiles.getRootDirectory()
    ) as local_copy:
        shutil.copyfileobj(remote, local_copy)
        local_copy.flush()
        return pa.py_buffer(mmap.mmap(local_copy.fileno(), 0, access=mmap.ACCESS_READ))


def write_manifest(files: DataFrame, folder: str) -> None:
    """Trigger the job that writes ``files`` and record them in the manifest."""
    files.write.parquet(f"{folder}/{MANIFEST}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def repartition_by_file_count(files: DataFrame) -> DataFrame:
    return files.repartition(max(files.count(), 1))
