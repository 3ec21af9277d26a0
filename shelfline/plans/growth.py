"""A catalogue that grows file by file, with totals that are carried on.

Each store has lasting tables of its own.  A record file is taken in once:
its catalogue rows are appended, and so is one row of figures.  Totals are sums
of such rows.  Distinct values can't be summed, so the values met so far
are kept and each file adds only its new ones.  Nothing reads earlier records
again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.operators.dedupe import dedupe_keys
from shelfline.operators.standardize import CATALOG_COLUMNS
from shelfline.plans.catalog import FULL_FIELDS, RELEVANT_FIELDS, STORE_ORDER, add_records
from shelfline.sources.lasting import LastingTables, add_unseen

DISTINCT = {"authors": "Author", "publishers": "Publisher"}


def store_catalog(spark: SparkSession, folder: str, store: str) -> LastingTables:
    """The lasting tables of one store below ``folder``."""
    return LastingTables(spark, f"{folder}/{store}")


def filled(fields: list[str]) -> Column:
    """How many rows have all of these fields."""
    return F.count_if(reduce(lambda a, b: a & b, [F.col(field).isNotNull() for field in fields]))


def take_in(spark: SparkSession, folder: str, store: str, file: int, records: DataFrame) -> None:
    """Add one record file to a store's catalogue.

    ``file`` is its number and ``records`` its rows, whose ``line_no`` follows
    that of all earlier files.  A file taken in before changes nothing.  A stop
    in between leaves the catalogue as it was, and the file can be taken in again."""
    tables = store_catalog(spark, folder, store)
    taken = tables.notes.setdefault("taken", [])
    if file in taken:
        return
    rows = add_records(tables, store, records)
    new = {"keys": add_unseen(tables, "keys", dedupe_keys(records, store)).count()}
    for table, column in DISTINCT.items():
        new[table] = add_unseen(tables, table, rows.select(column).where(F.col(column).isNotNull())).count()
    figures = rows.agg(
        F.count(F.lit(1)).alias("books"), F.min_by("ID", "line_no").alias("first_ID"), F.max_by("ID", "line_no").alias("last_ID"),
        filled(RELEVANT_FIELDS).alias("relevant"), filled(FULL_FIELDS).alias("full"), F.count("Cover_Type").alias("with_cover"),
        F.count("Price").alias("priced"), F.coalesce(F.sum("Price"), F.lit(0.0)).alias("price_sum"))
    n = records.count()
    tables.add("figures", figures.select(
        F.lit(store).alias("store"), F.lit(file).alias("file"), F.lit(n).cast("long").alias("records"),
        F.lit(n - new["keys"]).cast("long").alias("repeats"), *figures.columns,
        *[F.lit(new[table]).cast("long").alias(f"new_{table}") for table in DISTINCT]))
    taken.append(file)
    tables.commit()


def grown_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue rows of all files taken in so far."""
    stores = [store_catalog(spark, folder, store) for store in STORE_ORDER]
    return reduce(DataFrame.unionByName, [tables.read("canonical") for tables in stores if tables.parts]).select(*CATALOG_COLUMNS)


def all_figures(spark: SparkSession, folder: str) -> DataFrame:
    stores = [store_catalog(spark, folder, store) for store in STORE_ORDER]
    return reduce(DataFrame.unionByName, [tables.read("figures") for tables in stores if tables.parts])


def growth(spark: SparkSession, folder: str) -> DataFrame:
    """What each non-empty file added to its store, and the store's totals up to it."""
    so_far = Window.partitionBy("store").orderBy("file").rowsBetween(Window.unboundedPreceding, 0)
    totals = {"total_books": "books", "relevant": "relevant", "authors": "new_authors"}
    return all_figures(spark, folder).select(
        "store", "file", "records", "repeats", "books", "first_ID", "last_ID",
        *[F.sum(figure).over(so_far).alias(name) for name, figure in totals.items()]).where("records > 0")


def grown_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue in one row, like ``catalog_summary``, from the files' figures and the values kept."""
    stores = [store_catalog(spark, folder, store) for store in STORE_ORDER]
    distinct = {table: reduce(DataFrame.unionByName, [tables.read(table) for tables in stores if tables.parts])
                .select(column).distinct().count() for table, column in DISTINCT.items()}
    return all_figures(spark, folder).agg(
        F.sum("books").alias("total"),
        *[F.coalesce(F.sum(F.when(F.col("store") == store, F.col("books"))), F.lit(0)).alias(f"store_{store.lower()}") for store in STORE_ORDER],
        *[F.lit(count).cast("long").alias(f"distinct_{table}") for table, count in distinct.items()],
        F.try_divide(F.sum("price_sum"), F.sum("priced")).alias("avg_price"), F.sum("with_cover").alias("with_cover"))
