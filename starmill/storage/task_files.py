"""Direct file I/O from Spark tasks, for formats that Spark has no reader or writer for."""

from __future__ import annotations

import re
import sys
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class AtomicFileWriter:
    """Write to a temporary file and rename it on success, so a failed or retried task exposes no partial output."""

    def __init__(self, uri: str) -> None:
        self._system, self._path = _resolve_uri(uri)
        self._draft = f"{self._path.rpartition('/')[0]}/_draft-{uuid4().hex}"

    def __enter__(self) -> pa.NativeFile:
        self._sink = self._system.open_output_stream(self._draft, compression=None)
        return self._sink

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        self._sink.close()
        if exc_type is None:
            self._system.move(self._draft, self._path)


def is_file(uri: str) -> bool:
    """Return whether a file exists at ``uri``."""
    fs, path = _resolve_uri(uri)
    return fs.get_file_info(path).is_file


def list_files_recursive(uri: str) -> list[str]:
    """Recursively list file paths relative to ``uri``, including hidden files that Spark's listing skips."""
    fs, path = _resolve_uri(uri)
    entries = fs.get_file_info(FileSelector(path, recursive=True))
    return sorted(
        entry.path.removeprefix(path).lstrip("/") for entry in entries if entry.is_file
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for sequential or random-access reads of its raw bytes."""
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    scheme, host, path = re.fullmatch(
        r"(?s)(?:(\w+):)?(?://([^/]*))?(.*)", uri
    ).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), path
    fs, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host or ''}/"
    )
    return fs, root.rstrip("/") + path
