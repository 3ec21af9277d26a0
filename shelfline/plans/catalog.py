"""Catalogue jobs: per-store standardization, the combined catalogue, and
harmonization onto the shared genre and format taxonomy.

Every public function takes ``(spark, base_dir)``, where ``base_dir`` holds
the input tables, and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.genres import LEVELS
from shelfline.operators.cleaning import split_books as split_book_rows
from shelfline.operators.mapping import harmonize_genres as harmonize_genre_rows
from shelfline.operators.mapping import latest_per_key, map_formats as map_format_rows, map_genre_levels, reroot_genres
from shelfline.operators.standardize import CATALOG_COLUMNS, standardize
from shelfline.plans.materialize import digest_of, materialized
from shelfline.session import work_dir
from shelfline.sources.lasting import LastingTables
from shelfline.sources.sinks import write_table
from shelfline.sources.storage import list_files
from shelfline.sources.tables import RAW_TABLES, SCHEMAS, read_table, spread, table_path

STORE_ORDER = ("B", "C", "L")


# ------------------------------------------------------------- store tables

def add_records(tables: LastingTables, store: str, records: DataFrame) -> DataFrame:
    """Standardize raw records that follow all earlier ones and add them to a store's tables.

    ``canonical`` gets the catalogue rows, which are returned, under the next
    free IDs.  Store B also has ``non_books`` (quarantined raw rows, unchanged)
    and ``category_paths`` (distinct Category_ID and raw path of each run)."""
    start = tables.notes.get("books", 0)
    rows = tables.add("canonical", standardize(records, store, id_start=F.lit(start).cast("long")))
    if store == "B":
        tables.add("non_books", split_book_rows(records)[1])
        tables.add("category_paths", rows.select("Category_ID", "Category_Path").distinct())
    tables.notes["books"] = start + rows.count()
    return rows


def store_tables(spark: SparkSession, base_dir: str, store: str) -> LastingTables:
    """A store's standardized tables, brought up to date with its raw record files.

    They last from session to session.  Files added since are standardized
    alone if their records follow the earlier ones by ``line_no``; if they
    don't, or if a file has changed or gone, all are standardized anew."""
    tables = LastingTables(spark, f"{work_dir(spark)}/stores/{store}-{digest_of(base_dir)}")
    files = [list(file) for file in list_files(spark, table_path(base_dir, RAW_TABLES[store]))]
    taken = tables.notes.get("files")
    if files == taken:
        return tables
    new = [file for file in files if file not in (taken or [])]
    records = spark.read.schema(SCHEMAS[RAW_TABLES[store]]).parquet(*[path for path, *_ in new]) if new and taken else None
    if records is not None:
        first = records.agg(F.min("line_no")).first()[0]
        follow = len(new) + len(taken) == len(files) and (first is None or first > tables.notes["last_line"])
    if records is None or not follow:
        tables.restart("canonical", "non_books", "category_paths")
        tables.notes = {"last_line": -1}
        records = spark.read.schema(SCHEMAS[RAW_TABLES[store]]).parquet(table_path(base_dir, RAW_TABLES[store]))
    last = records.agg(F.max("line_no")).first()[0]
    add_records(tables, store, spread(records))
    tables.notes |= {"files": files, "last_line": tables.notes["last_line"] if last is None else last}
    try:
        tables.commit()
    except FileExistsError:  # another session was faster
        return store_tables(spark, base_dir, store)
    return tables


def store_table(spark: SparkSession, base_dir: str, store: str) -> DataFrame:
    return store_tables(spark, base_dir, store).read("canonical").select(*CATALOG_COLUMNS)


def standardize_store_b(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store B raw records as canonical catalogue rows (books only, numbered B0000...)."""
    return store_table(spark, base_dir, "B")


def standardize_store_c(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store C raw records as canonical catalogue rows (numbered C0000...)."""
    return store_table(spark, base_dir, "C")


def standardize_store_l(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store L raw records as canonical catalogue rows (numbered L0000...)."""
    return store_table(spark, base_dir, "L")


# ------------------------------------------------------------- catalogue

def build_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three stores stacked into one catalogue (B, C, L), duplicates kept.

    Rows carry ``store`` and ``line_no``, so the catalogue order (store, then
    source position) can always be restored."""
    return reduce(DataFrame.unionByName, [store_table(spark, base_dir, store) for store in STORE_ORDER])


def filter_store(spark: SparkSession, base_dir: str, prefix: str = "C") -> DataFrame:
    """Catalogue rows of one store, selected by ID prefix."""
    return build_catalog(spark, base_dir).where(F.col("ID").startswith(prefix))


RELEVANT_FIELDS = ["Title", "Author", "Price", "Reviews", "Score", "Genre1"]
FULL_FIELDS = [*RELEVANT_FIELDS, "Number_Of_Pages", "Publisher", "Cover_Type"]


def relevant_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows complete enough for analysis (zero values count as present)."""
    return build_catalog(spark, base_dir).dropna(subset=RELEVANT_FIELDS)


def full_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with every checked field present."""
    return build_catalog(spark, base_dir).dropna(subset=FULL_FIELDS)


# ------------------------------------------------------------- lookups

def genre_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """The genre lookup as (key, value), the latest line winning."""
    g = read_table(spark, base_dir, "genre_lookup")
    return latest_per_key(g, "genre_key", "genre_path").select(F.col("genre_key").alias("key"),
                                                                F.col("genre_path").alias("value"))


def format_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """The format lookup as (key, value), the latest line winning."""
    f = read_table(spark, base_dir, "format_lookup")
    return latest_per_key(f, "format_key", "format_value").select(F.col("format_key").alias("key"),
                                                                   F.col("format_value").alias("value"))


def read_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both lookups, one value per key: (lookup, key, value)."""
    return (
        genre_mapping(spark, base_dir).select(F.lit("genre").alias("lookup"), "key", "value")
        .unionByName(format_mapping(spark, base_dir).select(F.lit("format").alias("lookup"), "key", "value"))
    )


# ------------------------------------------------------------- harmonizing

def map_formats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cover types mapped to standard formats: (ID, Cover_Type, Cover_Type_Std)."""
    mapped = map_format_rows(build_catalog(spark, base_dir), format_mapping(spark, base_dir))
    return mapped.select("ID", "Cover_Type", "Cover_Type_Std")


def _store_c_l(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_catalog(spark, base_dir).where(F.col("store").isin("C", "L"))


def map_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store C and L genre levels replaced by their lookup entries."""
    mapped = map_genre_levels(_store_c_l(spark, base_dir), genre_mapping(spark, base_dir))
    return mapped.select("ID", *[F.col(f"m_{g}").alias(g) for g in LEVELS])


def harmonize_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store C and L genres re-rooted under the shared taxonomy."""
    rows = reroot_genres(map_genre_levels(_store_c_l(spark, base_dir), genre_mapping(spark, base_dir)))
    return rows.select("ID", *LEVELS, "First_Genre", "Last_Genre", "Category_ID")


HARMONIZED_COLUMNS = [*CATALOG_COLUMNS, "Cover_Type_Std"]


def harmonized(spark: SparkSession, base_dir: str, rows: DataFrame) -> DataFrame:
    """Catalogue rows with shared genres and standard formats."""
    rows = harmonize_genre_rows(rows, genre_mapping(spark, base_dir))
    return map_format_rows(rows, format_mapping(spark, base_dir)).select(*HARMONIZED_COLUMNS)


def harmonize_catalog_dir(spark: SparkSession, base_dir: str) -> str:
    def build(path: str) -> None:
        write_table(harmonized(spark, base_dir, build_catalog(spark, base_dir)), f"{path}/harmonized",
                    partition_by=["store"])

    tables = (*RAW_TABLES.values(), "genre_lookup", "format_lookup")
    return materialized(spark, "harmonized", base_dir, tables, build)


def harmonize_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """A new harmonized catalogue: store C/L genres re-rooted, every cover
    type mapped to a standard format.  The input catalogue is never
    overwritten."""
    return spark.read.parquet(f"{harmonize_catalog_dir(spark, base_dir)}/harmonized").select(*HARMONIZED_COLUMNS)


def non_books(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store B raw rows quarantined as non-books."""
    return store_tables(spark, base_dir, "B").read("non_books")


def category_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct store B (Category_ID, Category_Path) pairs; IDs may collide."""
    return store_tables(spark, base_dir, "B").read("category_paths").distinct()


# Reference SQL over the input tables, used by tests to check read_mapping.
READ_MAPPING_SQL = """
SELECT 'genre' AS lookup, genre_key AS key, arg_max(genre_path, line_no) AS value
FROM genre_lookup GROUP BY genre_key
UNION ALL
SELECT 'format', format_key, arg_max(format_value, line_no) FROM format_lookup GROUP BY format_key
"""
