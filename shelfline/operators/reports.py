"""Dimension tables, completeness figures and catalogue analytics.

All of these are aggregations with partial (map-side) aggregation, so a
hot key never lands whole in one task before it is combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.genres import LEVELS
from shelfline.functions.text import match_key, strip_ws

DIMENSION_FIELDS = {"Author": "Author_Std", "Genre1": None, "Publisher": "Publisher_Std", "Cover_Type": None}


def store_distinct_values(catalog: DataFrame) -> DataFrame:
    """Per store and field, the distinct (value, value_std) pairs; NULL is a value."""
    pairs = F.array(*[
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).alias("value"),
            (F.col(std) if std else F.lit(None).cast("string")).alias("value_std"),
        )
        for field, std in DIMENSION_FIELDS.items()
    ])
    return catalog.select("store", F.inline(pairs)).distinct()


def author_dimension(catalog: DataFrame) -> DataFrame:
    """One display spelling per Author_Std: the first in catalogue order."""
    first = F.min_by("Author", F.struct("store", "line_no"))
    return catalog.groupBy("Author_Std").agg(first.alias("Author"))


def publisher_dimension(catalog: DataFrame) -> DataFrame:
    return catalog.select("Publisher", "Publisher_Std").distinct()


def format_dimension(catalog: DataFrame) -> DataFrame:
    """Distinct cover types except supplier notes, with their match keys."""
    formats = (
        catalog.where(F.col("Cover_Type").isNotNull() & ~F.col("Cover_Type").contains("Szállító"))
        .select(F.col("Cover_Type").alias("Format")).distinct()
    )
    return formats.select("Format", match_key("Format").alias("Format_Std"))


def category_dimension(catalog: DataFrame) -> DataFrame:
    """Every distinct genre name at any level, stripped."""
    names = catalog.select(F.explode(F.array(*[strip_ws(g) for g in LEVELS])).alias("Category"))
    return names.where(F.col("Category").isNotNull()).distinct()


def catalog_summary(catalog: DataFrame) -> DataFrame:
    return catalog.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("store") == "B").alias("store_b"),
        F.count_if(F.col("store") == "C").alias("store_c"),
        F.count_if(F.col("store") == "L").alias("store_l"),
        F.count_distinct("Author").alias("distinct_authors"),
        F.count_distinct("Publisher").alias("distinct_publishers"),
        F.avg("Price").alias("avg_price"),
        F.count("Cover_Type").alias("with_cover"),
    )


def _all_present(fields: list[str]):
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNotNull()
    return cond


def completeness_report(catalog: DataFrame, relevant: list[str], full: list[str]) -> DataFrame:
    """Count and share of rows passing each completeness check, per store and
    overall (store NULL).  A store without rows has no row."""
    agg = catalog.rollup("store").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_all_present(relevant)).alias("relevant"),
        F.count_if(_all_present(full)).alias("full"),
    )
    return agg.select(
        "store", "total", "relevant", "full",
        F.try_divide(F.col("relevant") * F.lit(100.0), F.col("total")).alias("relevant_pct"),
        F.try_divide(F.col("full") * F.lit(100.0), F.col("total")).alias("full_pct"),
    )


def field_completion(catalog: DataFrame, fields: list[str]) -> DataFrame:
    """Percent of rows with each field filled, per store and overall."""
    agg = catalog.rollup("store").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(f).alias(f"_n_{f}") for f in fields]
    )
    stacked = agg.select(
        "store", "_rows",
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_n_{f}").alias("_n")) for f in fields])),
    )
    return stacked.select("store", "field", F.try_divide(F.col("_n") * F.lit(100.0), F.col("_rows")).alias("pct"))


def format_report(harmonized: DataFrame) -> DataFrame:
    return harmonized.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("Cover_Type").alias("with_cover"),
        F.count_distinct("Cover_Type").alias("distinct_covers"),
    )


def genre_cardinality(harmonized: DataFrame, stores: tuple[str, ...] = ("C", "L")) -> DataFrame:
    """Rows and distinct values per genre level for the given stores."""
    rows = harmonized.where(F.col("store").isin(list(stores)))
    totals = rows.groupBy("store").agg(F.count(F.lit(1)).alias("total"))
    levels = rows.select("store", F.inline(F.array(*[
        F.struct(F.lit(g).alias("level"), F.col(g).alias("value")) for g in LEVELS
    ])))
    distinct = levels.groupBy("store", "level").agg(F.count_distinct("value").alias("distinct_values"))
    grid = totals.select("store", "total", F.explode(F.array(*[F.lit(g) for g in LEVELS])).alias("level"))
    return grid.join(distinct, ["store", "level"], "left").select(
        "store", "level", "total", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values")
    )


def genre_sample(harmonized: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each store by source position (a top-n report).

    ``row_number() <= n`` is planned as a partial group limit before the
    shuffle, so each task sends at most ``n`` rows per store."""
    w = Window.partitionBy("store").orderBy("line_no")
    return (
        harmonized.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
        .select("store", "ID", *LEVELS)
    )


def cross_store_price_compare(catalog: DataFrame) -> DataFrame:
    """Books (Title_Std, Author_Std) priced by at least two stores."""
    named = (F.length(strip_ws("Title_Std")) > 0) & (F.length(strip_ws("Author_Std")) > 0)
    offers = catalog.where(named & F.col("Price").isNotNull())
    g = offers.groupBy("Title_Std", "Author_Std").agg(
        F.size(F.collect_set("store")).cast("long").alias("stores"),
        F.count(F.lit(1)).alias("offers"),
        F.min("Price").alias("min_price"),
        F.max("Price").alias("max_price"),
        F.min(F.struct("Price", "store")).getField("store").alias("cheapest_store"),
    )
    return g.where(F.col("stores") >= 2).withColumn(
        "spread_pct",
        F.when(F.col("min_price") != 0,
               F.lit(100.0) * (F.col("max_price") - F.col("min_price")) / F.col("min_price")),
    )


def publisher_price_stats(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("Publisher_Std").isNotNull()).groupBy("store", "Publisher_Std").agg(
        F.count(F.lit(1)).alias("books"),
        F.count("Price").alias("priced"),
        F.avg("Price").alias("avg_price"),
        F.max("Price").alias("max_price"),
        F.avg(F.when(F.col("Reviews") > 0, F.col("Score"))).alias("avg_score"),
    )


def genre_share_by_store(harmonized: DataFrame) -> DataFrame:
    """Share of each top genre (First_Genre, NULL included) in each store."""
    counts = harmonized.groupBy("store", "First_Genre").agg(F.count(F.lit(1)).alias("books"))
    per_store = Window.partitionBy("store")
    return counts.withColumn("share", F.col("books") / F.sum("books").over(per_store))


def best_sellers_per_genre(ranked: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` rows per First_Genre by rank, ties by line_no.  ``ranked``
    has First_Genre, ID, Title, line_no and rank.  The limit is applied
    within each task before the shuffle, so a large genre sends ``n`` rows
    per task."""
    w = Window.partitionBy("First_Genre").orderBy("rank", "line_no")
    rows = ranked.where(F.col("First_Genre").isNotNull() & F.col("rank").isNotNull())
    return (
        rows.withColumn("place", F.row_number().over(w)).where(F.col("place") <= n)
        .select("First_Genre", "place", "ID", "Title", "rank")
    )


def approx_distinct_authors(catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct Author_Std per store and overall."""
    named = F.when(F.length(strip_ws("Author_Std")) > 0, F.col("Author_Std"))
    return catalog.rollup("store").agg(F.approx_count_distinct(named, rsd).cast("double").alias("authors"))


def approx_price_quantiles(catalog: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of Price per store and First_Genre."""
    q = F.percentile_approx("Price", [0.25, 0.5, 0.75], accuracy)
    g = catalog.where(F.col("Price").isNotNull()).groupBy("store", "First_Genre").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return g.select("store", "First_Genre", "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(["p25", "p50", "p75"])])


def frequent_titles(catalog: DataFrame, share: float = 0.001) -> DataFrame:
    """Title_Std values making up at least ``share`` of all rows.

    Counts are exact: a grouped count with map-side combining scales like a
    sketch and never over- or under-states."""
    total = catalog.agg(F.count(F.lit(1)).alias("_n"), F.lit(1).alias("_k"))
    counts = catalog.where(F.col("Title_Std").isNotNull()).groupBy("Title_Std").agg(
        F.count(F.lit(1)).alias("rows")).withColumn("_k", F.lit(1))
    return counts.join(F.broadcast(total), "_k").where(F.col("rows") >= F.col("_n") * F.lit(share)).select(
        "Title_Std", "rows")


def price_score_correlation(harmonized: DataFrame) -> DataFrame:
    """Pearson correlations of price, score and review count per store and
    top genre (NULL genre included).

    Scores only mean something for reviewed books, so the pairs with Score
    use rows with at least one review; every coefficient is NULL when its
    pairs have no spread.  Covariance and spreads are running moments, so
    each group is combined map-side whatever its size."""
    reviewed = F.col("Reviews") > 0
    score = F.when(reviewed, F.col("Score"))
    price = F.col("Price")
    reviews = F.col("Reviews").cast("double")

    def corr(x: Column, y: Column) -> Column:
        # covariance over both spreads, on the rows where both are present;
        # try_divide leaves NULL where either has no spread
        both = x.isNotNull() & y.isNotNull()
        px, py = F.when(both, x), F.when(both, y)
        return F.try_divide(F.covar_pop(px, py), F.stddev_pop(px) * F.stddev_pop(py))

    return harmonized.groupBy("store", "First_Genre").agg(
        F.count(F.lit(1)).alias("books"),
        F.count(price).alias("priced"),
        F.count(F.when(reviewed & price.isNotNull() & F.col("Score").isNotNull(), F.lit(1))).alias("priced_scored"),
        corr(price, score).alias("price_score"),
        corr(price, reviews).alias("price_reviews"),
        corr(score, reviews).alias("score_reviews"),
    )


def price_bands_by_format(harmonized: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Book counts and price quartiles per store and standard cover format
    (NULL format included).  Quartiles come from a bounded-size sketch
    (``percentile_approx``), exact while a group has fewer distinct prices
    than ``accuracy``."""
    q = F.percentile_approx("Price", [0.25, 0.5, 0.75], accuracy)
    g = harmonized.groupBy("store", "Cover_Type_Std").agg(
        F.count(F.lit(1)).alias("books"),
        F.count("Price").alias("priced"),
        F.min("Price").alias("min_price"),
        q.alias("_q"),
        F.max("Price").alias("max_price"),
        F.avg("Price").alias("avg_price"),
    )
    return g.select("store", "Cover_Type_Std", "books", "priced", "min_price",
                    *[F.col("_q")[i].alias(c) for i, c in enumerate(["p25_price", "median_price", "p75_price"])],
                    "max_price", "avg_price")


def author_store_coverage(catalog: DataFrame) -> DataFrame:
    """Per standard author and store, how many of the author's distinct
    standard titles the store lists, how many only that store lists, and the
    author's totals over all stores.

    Titles are counted once per (author, title, store).  The set of stores
    holding a title is bounded by the number of stores, so collecting it per
    (author, title) stays small however hot an author is; the later
    aggregations combine map-side and end with at most one row per author
    and store."""
    named = (F.length(strip_ws("Author_Std")) > 0) & (F.length(strip_ws("Title_Std")) > 0)
    per_title = catalog.where(named).groupBy("Author_Std", "Title_Std").agg(
        F.collect_set("store").alias("_stores"))
    single = (F.size("_stores") == 1).cast("long")
    per_store = per_title.select("Author_Std", F.explode("_stores").alias("store"), single.alias("_single")).groupBy(
        "Author_Std", "store").agg(F.count(F.lit(1)).alias("titles"), F.sum("_single").alias("only_here"))
    per_author = per_title.groupBy("Author_Std").agg(
        F.count(F.lit(1)).alias("author_titles"),
        F.sum(single).alias("single_store_titles"),
        F.size(F.array_distinct(F.flatten(F.collect_set("_stores")))).alias("author_stores"),
    )
    return per_store.join(per_author, "Author_Std").select(
        "Author_Std", "store", "titles", "only_here", "author_titles", "author_stores", "single_store_titles",
        (F.col("titles") / F.col("author_titles")).alias("coverage"),
        (F.col("single_store_titles") / F.col("author_titles")).alias("single_store_share"),
    )
