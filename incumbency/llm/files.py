"""Files of other formats than Spark's own, written and read by tasks.

They lie in a new folder for each run under ``spark.checkpoint.dir``, on any storage that
pyarrow opens. Every attempt of a task writes a file of its own name; only files named in the
table that the writing job returns belong to the result, so a lost or repeated task does no harm.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from incumbency.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def create(folder: str, suffix: str):
    """A new file in ``folder`` as (path, output stream)."""
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, inner = _open(path)
    store.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return path, store.open_output_stream(inner)


def read_range(path: str, offset: int, length: int) -> bytes:
    store, inner = _open(path)
    with store.open_input_file(inner) as f:
        return f.read_at(length, offset)


def open_stream(path: str):
    store, inner = _open(path)
    return store.open_input_stream(inner)
