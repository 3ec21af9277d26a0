"""Tables that are built once from their input and read by every job that needs them.

Where they lie is noted in the shared work folder, so later sessions find them
too.  A table is built again when its input files change, and also when the
library does, since its rules may have changed.
"""

from __future__ import annotations

import hashlib
import json
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from shelfline.session import fresh_dir, work_dir
from shelfline.sources.storage import list_files, read_note, write_note
from shelfline.sources.tables import table_path


@cache
def library_version() -> str:
    """A digest of the library's code."""
    files = sorted(Path(__file__).parents[1].rglob("*.py"))
    return hashlib.sha256(b"".join(file.read_bytes() for file in files)).hexdigest()


def digest_of(*facts) -> str:
    """A short name for what a table is made of, the library's code included."""
    return hashlib.sha256(json.dumps([library_version(), *facts]).encode()).hexdigest()[:24]


def materialized(spark: SparkSession, name: str, base_dir: str, tables: tuple[str, ...], build) -> str:
    """The folder of job ``name`` for ``base_dir``, running ``build(folder)``
    unless that was done before for the same input files."""
    files = [list_files(spark, table_path(base_dir, table)) for table in tables]
    note = f"{work_dir(spark)}/built/{name}-{digest_of(base_dir, files)}.txt"
    path = read_note(spark, note)
    if path is None:
        path = fresh_dir(spark, name)
        build(path)
        try:
            write_note(spark, note, path)
        except FileExistsError:  # another session has built the same meanwhile
            pass
    return path
