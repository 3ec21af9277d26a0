"""Declared schemas of the input tables and readers that never infer types."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shelfline.sources.storage import list_files


def _text_table(*names: str) -> StructType:
    return StructType([StructField("line_no", LongType(), False)] + [StructField(n, StringType()) for n in names])


# Raw product records as appended by each store's crawler; every field is text.
STORE_B_RAW = _text_table(
    "page", "rank", "title", "author", "publisher", "price", "score", "reviews",
    "language", "pages", "edition", "code", "category",
)
STORE_C_RAW = _text_table(
    "title", "author", "score", "reviews", "price", "category_1", "category_2", "category_3",
    "category_4", "language", "publish_date", "publisher", "pages", "translator", "edition",
)
STORE_L_RAW = _text_table(
    "year", "page", "title", "average_score", "votes", "price", "categories", "author",
    "publisher", "cover_type", "publication_year", "num_pages", "format", "code",
)

SEARCH_REQUESTS = StructType([
    StructField("request_id", LongType(), False),
    StructField("store", StringType(), False),
    StructField("title", StringType(), False),
    StructField("author", StringType()),
    StructField("publisher", StringType()),
    StructField("year", IntegerType()),
    StructField("page", IntegerType()),
    StructField("rank", LongType()),
    StructField("attempt", IntegerType(), False),
    StructField("requested_at", TimestampType(), False),
])
SEARCH_HITS = StructType([
    StructField("request_id", LongType(), False),
    StructField("pos", IntegerType(), False),
    StructField("title", StringType(), False),
    StructField("publisher", StringType()),
    StructField("price", StringType()),
    StructField("href", StringType(), False),
])
WEB_PAGES = StructType([
    StructField("page_id", LongType(), False),
    StructField("store", StringType(), False),
    StructField("kind", StringType(), False),
    StructField("url", StringType(), False),
    StructField("request_id", LongType()),
    StructField("fetched_at", TimestampType(), False),
    StructField("html", StringType(), False),
])
FEED_LINES = StructType([
    StructField("line_no", LongType(), False),
    StructField("feed", StringType(), False),
    StructField("line", StringType(), False),
    StructField("written_at", TimestampType(), False),
])
GENRE_LOOKUP = StructType([
    StructField("line_no", LongType(), False),
    StructField("genre_key", StringType(), False),
    StructField("genre_path", StringType(), False),
])
FORMAT_LOOKUP = StructType([
    StructField("line_no", LongType(), False),
    StructField("format_key", StringType(), False),
    StructField("format_value", StringType(), False),
])
MARKED_LINES = StructType([
    StructField("line_no", LongType(), False),
    StructField("line", StringType(), False),
])

SCHEMAS: dict[str, StructType] = {
    "store_b_raw": STORE_B_RAW,
    "store_c_raw": STORE_C_RAW,
    "store_l_raw": STORE_L_RAW,
    "search_requests": SEARCH_REQUESTS,
    "search_hits": SEARCH_HITS,
    "web_pages": WEB_PAGES,
    "feed_lines": FEED_LINES,
    "genre_lookup": GENRE_LOOKUP,
    "format_lookup": FORMAT_LOOKUP,
    "marked_lines": MARKED_LINES,
}

RAW_TABLES = {"B": "store_b_raw", "C": "store_c_raw", "L": "store_l_raw"}

# Tables whose rows each carry heavy per-row work (regular expressions,
# HTML parsing, Python-side accent folding); they are spread over all cores
# when the files give too few splits.
SPREAD_TABLES = {"store_b_raw", "store_c_raw", "store_l_raw", "web_pages", "feed_lines"}


# A scan is even enough if no task reads more than this many times a core's share of the rows.
EVEN = 1.5


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Rows of ``df`` spread round-robin over the session's cores, but only
    when the scan leaves cores idle.

    Only one task reads a row group of a Parquet file, however many splits the
    file has, so a file of few row groups would leave every later per-row step
    on a few cores.  Inputs whose rows lie evenly in many splits are returned
    unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits >= cores:
        sizes = df.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n"))  # needs only the files' footers
        rows, largest = sizes.agg(F.sum("n"), F.max("n")).first()
        if not rows or largest * cores <= EVEN * rows:
            return df
    return df.repartition(max(cores, splits))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``base_dir`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    return spread(df) if name in SPREAD_TABLES else df


def read_raw(spark: SparkSession, base_dir: str, store: str) -> DataFrame:
    """Read one store's raw record table (all text, never inferred)."""
    return read_table(spark, base_dir, RAW_TABLES[store])


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType, line_breaks: bool = True) -> DataFrame:
    """Read semicolon-separated files with a header; cells may hold separators,
    quotes and, unless ``line_breaks`` is false, line breaks.  Empty fields are null.

    Without line breaks in cells Spark cuts large files, so many tasks share one."""
    return spark.read.schema(schema).options(
        header=True, sep=";", quote='"', escape='"', multiLine=line_breaks, enforceSchema=False).csv(path)


def with_broken_cells(spark: SparkSession, path: str) -> set[str]:
    """The files below ``path`` in which a cell reaches over a line break: some line has an odd number of quotes."""
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(path).select("_metadata.file_path", (quotes % 2 == 1).alias("odd"))
    return {unquote(row[0]) for row in lines.where("odd").select("file_path").distinct().collect()}


def read_csv_records(spark: SparkSession, path: str, store: str) -> DataFrame:
    """One store's raw records from semicolon-separated files, with ``line_no``
    counting the records in the order of the files' names and their lines.

    Each task reads stretches of files, and the records of a stretch have
    rising numbers; the sizes of the stretches before turn these into
    positions.  Only a file with line breaks in its cells is a single stretch."""
    schema = SCHEMAS[RAW_TABLES[store]]
    cells = StructType(schema.fields[1:])
    broken = with_broken_cells(spark, path)
    files = {kind: [file.path for file in list_files(spark, path) if (unquote(file.path) in broken) == kind] for kind in (True, False)}
    parts = [read_csv(spark, some, cells, line_breaks) for line_breaks, some in files.items() if some]
    if not parts:
        return spark.createDataFrame([], schema)
    records = reduce(DataFrame.unionByName, [part.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_at")) for part in parts])
    stretches = records.groupBy("_file", "_start").agg(F.min("_at").alias("_from"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1))
    shifts = stretches.select("_file", "_start", (F.coalesce(before, F.lit(0)) - F.col("_from")).alias("_shift"))
    return records.join(shifts, ["_file", "_start"]).select((F.col("_at") + F.col("_shift")).alias("line_no"), *schema.names[1:])
