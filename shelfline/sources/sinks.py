"""Writers for the tables the jobs produce.

Jobs write Parquet.  Each run writes into a folder it creates itself, so a
rerun never overwrites its own input, and tables are read back from storage
so that downstream steps start from the written data instead of recomputing
its lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table and return a DataFrame reading it back."""
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


def append_lines(df: DataFrame, path: str) -> str:
    """Append a one-column text table as plain lines (list files, retry queues)."""
    df.write.mode("append").text(path)
    return path


def append_new_rows(df: DataFrame, path: str) -> str:
    """Append the distinct rows of ``df`` that the table at ``path`` lacks, so
    that a repeated run adds nothing.  The first run creates the table."""
    spark = df.sparkSession
    write_table(df.limit(0), path, mode="append")
    listed = spark.read.schema(df.schema).parquet(path)
    same = reduce(lambda a, b: a & b, [df[name].eqNullSafe(listed[name]) for name in df.columns])
    return write_table(df.join(listed, same, "left_anti").distinct(), path, mode="append")


def write_csv(df: DataFrame, path: str) -> str:
    """Write a table as semicolon-separated UTF-8 files with a header.

    Nulls become empty fields; quotes inside quoted fields are doubled."""
    df.write.options(header=True, sep=";", quote='"', escape='"', emptyValue='""',
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    return path
