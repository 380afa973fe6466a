"""Helpers for accessing files in shared storage from Python code on any executor."""

from __future__ import annotations

import os
import uuid
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and a path within that filesystem."""
    scheme = urlsplit(path).scheme
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return (
        fs.FileSystem.from_uri(path)
        if scheme
        else (fs.LocalFileSystem(), os.path.abspath(path))
    )


def write_atomic(path: str, content: pa.Buffer) -> None:
    """Write a file atomically, even if two attempts of the same task race."""
    filesystem, fs_path = resolve_filesystem(path)
    temp_path = f"{fs_path}.{uuid.uuid4().hex}"
    filesystem.create_dir(fs_path.rpartition("/")[0])
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, fs_path)


def memory_map_file(path: str) -> pa.Buffer:
    """Return a file's contents, memory-mapped if locally mounted and read into memory otherwise."""
    filesystem, fs_path = resolve_filesystem(path)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(fs_path) if is_local else filesystem.open_input_file(fs_path)
    ) as file:
        return file.read_buffer()
