"""Small looks at the storage under a path, on any file system that Spark reads."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from shelfline.session import fresh_dir


class StoredFile(NamedTuple):
    path: str
    modified: int
    size: int


def _storage(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """The file system that holds ``path``, and the path as it knows it."""
    sc = spark.sparkContext
    at = sc._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(sc._jsc.hadoopConfiguration()), at


@contextmanager
def passing_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder under the work folder that is removed at the end of the block, with all that was written there."""
    made = fresh_dir(spark, name)
    try:
        yield made
    finally:
        storage, at = _storage(spark, made)
        storage.delete(at, True)


def list_files(spark: SparkSession, path: str) -> list[StoredFile]:
    """The data files at or below ``path`` by name; none if there is no such path.

    Names that start with a dot or an underscore are not data, as for Spark's readers."""
    storage, at = _storage(spark, path)
    found = []
    if storage.exists(at):
        files = storage.listFiles(at, True)
        while files.hasNext():
            file = files.next()
            if not file.getPath().getName().startswith((".", "_")):
                found.append(StoredFile(file.getPath().toString(), file.getModificationTime(), file.getLen()))
    return sorted(found)


def is_folder(spark: SparkSession, path: str) -> bool:
    storage, at = _storage(spark, path)
    return storage.exists(at) and storage.getFileStatus(at).isDirectory()


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    storage, at = _storage(spark, path)
    if not storage.exists(at):
        return None
    stream = storage.open(at)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in one step: readers see all of it or nothing.

    Fails if the file exists, so of two writers only one succeeds."""
    storage, at = _storage(spark, path)
    draft = at.suffix(f".{spark.sparkContext._jvm.java.util.UUID.randomUUID()}.draft")
    stream = storage.create(draft, False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    if storage.exists(at) or not storage.rename(draft, at):
        storage.delete(draft, False)
        raise FileExistsError(path)
