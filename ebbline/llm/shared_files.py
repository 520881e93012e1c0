"""Helpers for tasks that stream custom-format files to and from shared storage."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from ebbline.sources.files import HadoopFileSystem

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` as an absolute URI. Raise if it is not empty, to avoid overwriting existing output."""
    filesystem = HadoopFileSystem(spark)
    if filesystem.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    return filesystem.qualified(folder)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for an absolute Hadoop-style URI."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by moving a temporary file into place.

    A failed task leaves only a hidden temporary file, and a retry writes the same rows to the same path.
    """
    filesystem, path = resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
