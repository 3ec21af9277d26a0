"""The catalogue for users who hold semicolon-separated files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.standardize import CATALOG_COLUMNS, standardize
from shelfline.sources.sinks import write_csv, write_table
from shelfline.sources.tables import read_csv, read_csv_records

FILE_COLUMNS = [name for name in CATALOG_COLUMNS if name not in ("store", "line_no", "Category_Path")]


def catalog_from_files(spark: SparkSession, record_files: dict[str, str], out_dir: str) -> DataFrame:
    """Build the catalogue from each store's record files and write it as such files.

    ``record_files`` maps a store's letter to its files, which have a header
    and only text.  ``out_dir`` gets the records as a table (``records``) and
    the catalogue (``catalog``), which is read back and returned."""
    stores = []
    for store, path in record_files.items():
        records = write_table(read_csv_records(spark, path, store), f"{out_dir}/records/{store}")
        stores.append(standardize(spark.read.parquet(records), store))
    rows = reduce(DataFrame.unionByName, stores).orderBy("store", "line_no").select(*FILE_COLUMNS)
    return read_csv(spark, write_csv(rows, f"{out_dir}/catalog"), rows.schema)
