"""Dimension, quality and analysis jobs over the catalogue.

Each public function takes ``(spark, base_dir)`` and returns a DataFrame.
Jobs that publish tables write them into a fresh folder of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.text import clean
from shelfline.operators import reports as R
from shelfline.plans.catalog import (
    FULL_FIELDS,
    RELEVANT_FIELDS,
    build_catalog,
    harmonize_catalog,
    standardize_store_b,
)
from shelfline.session import fresh_dir
from shelfline.sources.sinks import write_table
from shelfline.sources.tables import read_raw


def store_distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.store_distinct_values(build_catalog(spark, base_dir))


def author_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.author_dimension(build_catalog(spark, base_dir))


def publisher_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.publisher_dimension(build_catalog(spark, base_dir))


def format_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.format_dimension(build_catalog(spark, base_dir))


def category_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.category_dimension(build_catalog(spark, base_dir))


def catalog_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.catalog_summary(build_catalog(spark, base_dir))


def completeness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.completeness_report(build_catalog(spark, base_dir), RELEVANT_FIELDS, FULL_FIELDS)


def field_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.field_completion(build_catalog(spark, base_dir), FULL_FIELDS)


def format_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.format_report(harmonize_catalog(spark, base_dir))


def genre_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.genre_cardinality(harmonize_catalog(spark, base_dir))


def genre_sample(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    return R.genre_sample(harmonize_catalog(spark, base_dir), n)


def cross_store_price_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.cross_store_price_compare(build_catalog(spark, base_dir))


def publisher_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.publisher_price_stats(build_catalog(spark, base_dir))


def genre_share_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.genre_share_by_store(harmonize_catalog(spark, base_dir))


def best_sellers_per_genre(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Top store B books per top genre by best-seller rank (rank read from the
    raw record as an integer; rows without one are left out)."""
    ranks = read_raw(spark, base_dir, "B").select("line_no", clean("rank").try_cast("long").alias("rank"))
    books = standardize_store_b(spark, base_dir).select("line_no", "ID", "Title", "First_Genre")
    return R.best_sellers_per_genre(books.join(ranks, "line_no"), n)


def approx_distinct_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.approx_distinct_authors(build_catalog(spark, base_dir))


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.approx_price_quantiles(build_catalog(spark, base_dir))


def price_score_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How price, score and review count move together per store and top genre."""
    return R.price_score_correlation(harmonize_catalog(spark, base_dir))


def price_bands_by_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and price quartiles per store and standard cover format."""
    return R.price_bands_by_format(harmonize_catalog(spark, base_dir))


def author_store_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per standard author and store, the distinct titles listed there and
    how many of them no other store lists."""
    return R.author_store_coverage(build_catalog(spark, base_dir))


def frequent_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.frequent_titles(build_catalog(spark, base_dir))


def catalog_quality_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the relevant and full subsets and the field completion report;
    return the completeness report."""
    out = out_dir or fresh_dir(spark, "quality")
    cat = build_catalog(spark, base_dir)
    relevant = cat.dropna(subset=RELEVANT_FIELDS)
    write_table(relevant, f"{out}/relevant_rows", partition_by=["store"])
    write_table(spark.read.parquet(f"{out}/relevant_rows").dropna(subset=FULL_FIELDS), f"{out}/full_rows",
                partition_by=["store"])
    write_table(R.field_completion(cat, FULL_FIELDS), f"{out}/field_completion")
    return R.completeness_report(cat, RELEVANT_FIELDS, FULL_FIELDS)


def write_dimensions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write per-store dimensions (partitioned by store and field) and the
    combined dimensions; return each output's row count."""
    out = out_dir or fresh_dir(spark, "dimensions")
    cat = build_catalog(spark, base_dir)
    write_table(R.store_distinct_values(cat), f"{out}/per_store", partition_by=["store", "field"])
    combined = {
        "authors": R.author_dimension(cat),
        "publishers": R.publisher_dimension(cat),
        "formats": R.format_dimension(cat),
        "categories": R.category_dimension(cat),
    }
    for name, df in combined.items():
        write_table(df, f"{out}/{name}")
    names = {"Author": "author", "Genre1": "genre1", "Publisher": "publisher", "Cover_Type": "cover_type"}
    per_store = spark.read.parquet(f"{out}/per_store").groupBy("store", "field").agg(F.count(F.lit(1)).alias("rows"))
    mapping = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    per_store = per_store.select(mapping[F.col("field")].alias("dimension"), "store", "rows")
    counts = [
        spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("dimension"), F.lit(None).cast("string").alias("store"), "rows")
        for name in combined
    ]
    result = per_store
    for c in counts:
        result = result.unionByName(c)
    return result
