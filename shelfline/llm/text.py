"""Column expressions over whole texts that several operations share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.session import fresh_dir
from shelfline.sources.sinks import write_and_read
from shelfline.sources.storage import passing_dir
from shelfline.sources.tables import table_path

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = "[\\x20\\x09-\\x0D]+"

passing: ContextVar[str | None] = ContextVar("passing", default=None)


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, table))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once to the shared work folder and read back.

    Later steps then start from files that outlive any executor."""
    folder = passing.get()
    path = f"{folder}/{name}-{uuid.uuid4().hex[:12]}" if folder else fresh_dir(df.sparkSession, name)
    return write_and_read(df.sparkSession, df, path)


@contextmanager
def passing_tables(spark: SparkSession, name: str) -> Iterator[None]:
    """Tables that are ``stored`` inside the block last until its end.

    What is needed longer has to be written elsewhere before."""
    with passing_dir(spark, name) as folder:
        outer = passing.set(folder)
        try:
            yield
        finally:
            passing.reset(outer)


def whole(text: Column) -> Column:
    """The text, or an empty one for null."""
    return F.coalesce(text, F.lit(""))


def without_blanks(text: Column) -> Column:
    """The text without ASCII white space."""
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def words(text: Column) -> Column:
    """The words of a non-null text, cut at ASCII white space."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))
