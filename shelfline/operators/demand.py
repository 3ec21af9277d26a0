"""How well books sell: trends between genres, signals of the best-seller
ranking, and estimates for stores that publish no ranking."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators.ids import running_offsets

FIGURES = ["Price", "Reviews", "Score", "Number_Of_Pages", "year"]
EVERY_GENRE = "*"  # genre names are marked with "=", so none can equal it
REVIEW_BANDS = 10
DRIVERS = ["price", "pages", "year"]
ALIKE = 1e-10  # drivers whose correlation matrix has a smaller eigenvalue can't be told apart
EXACT = 1e-12  # share of the reviews' variance below which what a fit leaves is rounding
FULL_TRUST = 20  # books of a genre and review band that weigh as much as the band over all genres


def publishing_year() -> Column:
    """The first four digits in a row of Publishing_Date, NULL without any."""
    return F.regexp_substr("Publishing_Date", F.lit("[0-9]{4}")).cast("int")


def genre_trends(books: DataFrame) -> DataFrame:
    """Books, reviews and the share of the year's reviews per genre and
    publishing year, with the change against the calendar year before.

    Only the table of genres and years passes through windows."""
    counts = books.groupBy("First_Genre", publishing_year().alias("year")).agg(
        F.count(F.lit(1)).alias("books"), F.sum("Reviews").alias("reviews"))
    of_year = F.sum("reviews").over(Window.partitionBy("year"))
    shares = counts.withColumn("demand_share", F.try_divide("reviews", of_year))
    year_before = Window.partitionBy("First_Genre").orderBy("year").rangeBetween(-1, -1)
    change = F.col("demand_share") - F.first("demand_share").over(year_before)
    return shares.withColumn("share_change", F.when(F.col("year").isNotNull(), change))


def mean_positions(values: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Each distinct ``value`` of a group with its position in ascending
    order; equal values share the mean of theirs."""
    counts = values.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    before = running_offsets(counts, value, "_n", groups, "_before")
    return before.select(*groups, value, (F.col("_before") + (F.col("_n") + 1) / 2).alias(f"{value}_position"))


def rank_signals(ranked: DataFrame) -> DataFrame:
    """Spearman's correlation of each figure with selling well, per genre and
    over all books (First_Genre NULL).

    ``ranked`` holds catalogue rows with their sales ``rank``, 1 selling best.
    Scores count only for reviewed books.  The correlation is NULL where the
    figure or the rank has a single value."""
    figures = ranked.withColumns({
        "year": publishing_year(), "Score": F.when(F.col("Reviews") > 0, F.col("Score"))})
    genre = F.explode(F.array_compact(F.array(F.lit(EVERY_GENRE), F.concat(F.lit("="), "First_Genre"))))
    pairs = figures.select("rank", genre.alias("genre"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("figure"), F.col(name).cast("double").alias("value")) for name in FIGURES
    ])).alias("_f")).select("rank", "genre", "_f.*")
    groups = ["figure", "genre"]
    known = pairs.where(F.col("value").isNotNull())
    placed = known.join(mean_positions(known, groups, "value"), [*groups, "value"]).join(
        mean_positions(known, groups, "rank"), [*groups, "rank"])
    x, y = F.col("value_position"), -F.col("rank_position")
    spread = F.stddev_pop(x) * F.stddev_pop(y)
    found = placed.groupBy(*groups).agg(F.count(F.lit(1)).alias("books"),
                                        F.try_divide(F.covar_pop(x, y), spread).alias("correlation"))
    overall = ranked.sparkSession.createDataFrame([(name, EVERY_GENRE) for name in FIGURES], "figure string, genre string")
    return overall.union(pairs.select(*groups)).distinct().join(found, groups, "left").select(
        "figure", F.when(F.col("genre") != EVERY_GENRE, F.substring("genre", 2, 1 << 30)).alias("First_Genre"),
        F.coalesce("books", F.lit(0)).cast("long").alias("books"), "correlation")


def review_band(books: DataFrame) -> DataFrame:
    """``books`` with ``band``: the tenth of their store's books, by number of
    reviews, that they belong to; stores differ too much in readers to compare
    the numbers themselves."""
    steps = [step / REVIEW_BANDS for step in range(1, REVIEW_BANDS)]
    limits = books.groupBy("store").agg(F.percentile_approx("Reviews", steps).alias("_limits"))
    band = F.size(F.filter("_limits", lambda limit: limit < F.col("Reviews")))
    return books.join(limits, "store").withColumn("band", band).drop("_limits")


def estimate_demand(books: DataFrame, ranked: DataFrame) -> DataFrame:
    """Expected demand, 0 (least) to 1 (most), of the ``books`` of stores without a ranking.

    ``ranked`` holds books with their sales ``rank``.  A book is expected to
    sell like ranked books of its genre and review band; where these are few,
    the band's mean over all genres counts more.  ``basis`` is their number."""
    total = max(ranked.count(), 1)
    positions = mean_positions(ranked.select(F.lit("").alias("_all"), "rank"), ["_all"], "rank")
    sold = review_band(ranked).join(positions, "rank").withColumn(
        "demand", 1 - (F.col("rank_position") - 0.5) / total)
    bands = sold.groupBy("band").agg(F.avg("demand").alias("_band_mean"))
    genres = sold.groupBy("band", "First_Genre").agg(F.sum("demand").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    basis = F.coalesce("_n", F.lit(0)).cast("long")
    nearest = F.coalesce("_band_mean", F.lit(0.5))
    return review_band(books).join(bands, "band", "left").join(genres, ["band", "First_Genre"], "left").select(
        "ID", "store", "Title", "Author", "First_Genre", "Reviews", basis.alias("basis"),
        ((F.coalesce("_sum", F.lit(0.0)) + FULL_TRUST * nearest) / (basis + FULL_TRUST)).alias("demand"))


def estimate_accuracy(ranked: DataFrame) -> DataFrame:
    """How well :func:`estimate_demand` ranks books whose place is known.

    A fifth of the ranked books, chosen by a hash of their ID, is held out and
    estimated from the others.  Returns one row: the held-out books and
    Spearman's correlation of their estimates with selling well, 1 at best, 0
    for a useless estimate and NULL where all are alike."""
    held = F.pmod(F.xxhash64("ID"), F.lit(5)) == 0
    found = estimate_demand(ranked.where(held), ranked.where(~held)).select("ID", "demand").join(
        ranked.select("ID", "rank"), "ID").withColumn("_all", F.lit(""))
    for value in ["demand", "rank"]:
        found = found.join(mean_positions(found, ["_all"], value), ["_all", value])
    x, y = F.col("demand_position"), -F.col("rank_position")
    return found.agg(F.count(F.lit(1)).alias("books"),
                     F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("correlation"))


def weigh_drivers(moments: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Least-squares weights of :data:`DRIVERS` from each store's sums of products."""
    for stores in moments:
        rows = []
        for _, store in stores.iterrows():
            def sums(left: list[str], right: list[str]) -> np.ndarray:
                return np.array([[store[f"{a}_{b}" if f"{a}_{b}" in store else f"{b}_{a}"] for b in right] for a in left])

            inner, outer, total = sums(DRIVERS, DRIVERS), sums(DRIVERS, ["reviews"])[:, 0], store["reviews_reviews"]
            freedom = store["books"] - store["genres"] - len(DRIVERS)
            weights = t_values = [None] * len(DRIVERS)
            scale = np.sqrt(np.diag(inner))
            if freedom >= 1 and scale.all() and np.linalg.eigvalsh(inner / np.outer(scale, scale))[0] > ALIKE:
                inverse = np.linalg.inv(inner / np.outer(scale, scale)) / np.outer(scale, scale)
                weights = inverse @ outer
                left_over = total - weights @ outer
                if left_over > EXACT * total:
                    t_values = weights / np.sqrt(np.diag(inverse) * left_over / freedom)
            rows += [(store["store"], name, store["books"], weight, t) for name, weight, t in zip(DRIVERS, weights, t_values)]
        yield pd.DataFrame(rows, columns=["store", "factor", "books", "coefficient", "t_value"])


def demand_drivers(books: DataFrame) -> DataFrame:
    """How much price, length and age each go along with readers' interest, among books of one genre.

    Per store, ln(1 + Reviews) is explained by ln(Price), ln(Number_Of_Pages)
    and the publishing year, with a level of its own for each genre.  Genres
    are summed up to their variances first, which takes their levels out, so
    the fit itself sees one row per store.  The weights are NULL where the
    books don't determine them, ``t_value`` also where nothing is left over."""
    known = books.where("Reviews >= 0 and Price > 0 and Number_Of_Pages > 0").select(
        "store", "First_Genre", F.log1p(F.col("Reviews").cast("double")).alias("reviews"), F.log("Price").alias("price"),
        F.log(F.col("Number_Of_Pages").cast("double")).alias("pages"), publishing_year().cast("double").alias("year")).where("year is not null")
    pairs = list(combinations_with_replacement([*DRIVERS, "reviews"], 2))
    genres = known.groupBy("store", "First_Genre").agg(
        F.count(F.lit(1)).alias("n"), *[F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs])
    stores = genres.groupBy("store").agg(F.sum("n").alias("books"), F.count(F.lit(1)).alias("genres"),
                                         *[F.sum(F.col("n") * F.col(f"{a}_{b}")).alias(f"{a}_{b}") for a, b in pairs])
    return stores.mapInPandas(weigh_drivers, "store string, factor string, books long, coefficient double, t_value double")
