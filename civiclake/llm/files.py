"""Streaming binary file I/O for tasks, on storage shared by all executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from civiclake.storage import qualify_path, resolve_arrow_path, exists


def resolve_new_output_dir(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path of an output directory, which must not exist yet."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    return qualify_path(spark, path)


def open_file(path: str) -> pa.NativeFile:
    file_system, fs_path = resolve_arrow_path(path)
    return file_system.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write via a hidden temp file, so failed or retried tasks never expose a partial file."""
    file_system, fs_path = resolve_arrow_path(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.unfinished"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        yield file
    file_system.move(temp_path, fs_path)
