"""Tables that last from run to run and grow by whole runs.

A run may add rows to several tables.  Its rows lie in folders of their own
and count only once the run is committed, which is one small file.  A run
that stops before leaves nothing behind that a reader sees, so it can simply
be repeated.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.sources.sinks import write_table
from shelfline.sources.storage import list_files, read_note, write_note

BUCKETS = 32


class LastingTables:
    """The tables in ``folder`` as the latest committed run left them.

    ``notes`` is a dictionary of small facts, such as the next free number or
    the files taken in; changes to it are kept by the next ``commit``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        commits = [file.path for file in list_files(spark, f"{self.folder}/commits") if file.path.endswith(".json")]
        state = json.loads(read_note(spark, commits[-1]) or "{}") if commits else {}
        self.runs: int = state.get("runs", 0)
        self.parts: dict[str, list[str]] = state.get("parts", {})
        self.notes: dict[str, Any] = state.get("notes", {})
        self.schemas: dict[str, str] = state.get("schemas", {})
        self.added: dict[str, list[str]] = {}

    def _rows(self, table: str, parts: list[str], schema: StructType | str) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        base = f"{self.folder}/{table}"
        rows = self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{part}" for part in parts])
        return rows.drop("run")  # the runs' folders look like a column's values

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """The rows of all committed runs and of this one.

        ``schema`` is needed only where the table may not exist yet; it is empty then."""
        schema = schema or StructType.fromJson(json.loads(self.schemas[table]))
        return self._rows(table, self.parts.get(table, []) + self.added.get(table, []), schema)

    def add(self, table: str, rows: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``rows`` for this run and read them back; others see them after ``commit``."""
        part = f"run={self.runs + 1}-{uuid.uuid4().hex[:8]}"
        write_table(rows, f"{self.folder}/{table}/{part}", partition_by)
        self.added.setdefault(table, []).append(part)
        self.schemas[table] = rows.schema.json()
        return self._rows(table, [part], rows.schema)

    def restart(self, *tables: str) -> None:
        """Leave out what earlier runs added to these tables, from the next commit on."""
        for table in tables:
            self.parts.pop(table, None)

    def commit(self) -> None:
        """Make this run's rows and notes count, all at once.

        Fails if another run was committed meanwhile; repeat the run then."""
        self.runs += 1
        for table, parts in self.added.items():
            self.parts[table] = self.parts.get(table, []) + parts
        write_note(self.spark, f"{self.folder}/commits/{self.runs:010d}.json",
                   json.dumps({"runs": self.runs, "parts": self.parts, "notes": self.notes, "schemas": self.schemas}))
        self.added = {}


def in_buckets(rows: DataFrame) -> DataFrame:
    """Each row with the ``bucket`` that the hash of all its values names."""
    return rows.withColumn("bucket", F.pmod(F.xxhash64(*rows.columns), F.lit(BUCKETS)).cast("int"))


def seen(tables: LastingTables, table: str, rows: DataFrame) -> DataFrame:
    """The distinct ``rows`` that ``table``, written by :func:`add_in_buckets`, has already.

    Only the buckets of the given rows are read, and if these are few, only
    their matches leave the scan.  Nulls are equal to each other."""
    given = in_buckets(rows)
    known = tables.read(table, given.schema)
    touched = [row["bucket"] for row in given.select("bucket").distinct().collect()]
    same = [known[name].eqNullSafe(rows[name]) for name in rows.columns]
    return known.where(F.col("bucket").isin(touched)).join(rows, same, "left_semi").drop("bucket").distinct()


def add_in_buckets(tables: LastingTables, table: str, rows: DataFrame) -> DataFrame:
    return tables.add(table, in_buckets(rows).repartition("bucket"), ["bucket"]).drop("bucket")


def add_unseen(tables: LastingTables, table: str, rows: DataFrame) -> DataFrame:
    """Add the distinct ``rows`` that ``table`` lacks, and return them."""
    known = seen(tables, table, rows)
    same = [rows[name].eqNullSafe(known[name]) for name in rows.columns]
    return add_in_buckets(tables, table, rows.join(known, same, "left_anti").distinct())
