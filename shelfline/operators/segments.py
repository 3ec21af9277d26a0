"""Market segments: groups of books alike in price, popularity, length and rating."""

from __future__ import annotations

from math import dist

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.session import fresh_dir
from shelfline.sources.sinks import write_and_read

SEGMENTS = 6
STARTS = 4    # k-means ends in a local optimum; the best of several starts is kept
MANY = 20_000  # different points from which starts are tried on cells
CELLS = 4     # cells of a standard deviation
SETTLED, PASSES = 1e-4, 100
FIGURES = {"price_z": "Price", "reviews_z": "Reviews", "pages_z": "Number_Of_Pages", "score_z": "Score"}


def standard_figures(books: DataFrame) -> DataFrame:
    """``books`` with the figures of :data:`FIGURES` in standard deviations from their store's mean.

    Prices, reviews and pages count by their logarithm, as a few books have
    very many.  A figure that is the same for a whole store is 0."""
    raw = {name: F.col(source).cast("double") if source == "Score" else F.log1p(F.greatest(F.col(source), F.lit(0)).cast("double"))
           for name, source in FIGURES.items()}
    known = books.withColumns(raw)
    stores = known.groupBy("store").agg(*[F.struct(F.avg(name).alias("mean"), F.stddev_pop(name).alias("spread")).alias(f"_{name}")
                                          for name in FIGURES])
    return known.join(stores, "store").withColumns({
        name: F.coalesce(F.try_divide(F.col(name) - F.col(f"_{name}.mean"), F.col(f"_{name}.spread")), F.lit(0.0))
        for name in FIGURES}).drop(*[f"_{name}" for name in FIGURES])


def best_model(points: DataFrame) -> KMeansModel:
    """The closest of several groupings of weighted points."""
    # The "row" solver also takes fewer different points than segments.
    models = [KMeans(k=SEGMENTS, seed=seed, initSteps=5, maxIter=100, tol=1e-4, solver="row", featuresCol="_point", weightCol="_books").fit(points)
              for seed in range(STARTS)]
    return min(models, key=lambda model: (-len(model.clusterCenters()), model.summary.trainingCost))


def in_cells(points: DataFrame) -> DataFrame:
    """Weighted points taken together by the nearest corner of a grid; their number hardly grows with the points'."""
    return points.groupBy(*[(F.round(F.col(name) * CELLS) / CELLS).alias(name) for name in FIGURES]).agg(F.sum("_books").alias("_books"))


def nearest(centres: list[tuple[float, ...]]) -> Column:
    """The number of the centre closest to a row's figures, from 1."""
    apart = [sum(((F.col(name) - F.lit(at)) ** 2 for name, at in zip(FIGURES, centre)), F.lit(0.0)) for centre in centres]
    return F.array_min(F.array(*[F.struct(far.alias("far"), F.lit(i).alias("number")) for i, far in enumerate(apart, 1)]))["number"]


def settle(points: DataFrame, centres: list[tuple[float, ...]]) -> list[tuple[float, ...]]:
    """Centres moved to the means of the points closest to them until they stay."""
    weight = F.col("_books")
    for _ in range(PASSES):
        means = points.groupBy(nearest(centres).alias("number")).agg(
            *[(F.sum(F.col(name) * weight) / F.sum(weight)).alias(name) for name in FIGURES]).collect()
        moved = {row["number"]: tuple(row[name] for name in FIGURES) for row in means}
        before, centres = centres, [moved.get(i, centre) for i, centre in enumerate(centres, 1)]
        if max(dist(*pair) for pair in zip(before, centres)) <= SETTLED:
            break
    return centres


def segment_books(books: DataFrame) -> DataFrame:
    """Each book with its standardized figures and its ``segment``, 1 to 6 from cheap to dear.

    Books with equal figures count as one point with their number as weight,
    so they share a segment.  Where points are many, the starts of k-means are
    tried on cells of them, and the best is settled on all points.  Points are
    spread and sorted by their figures, which makes the random starts, and so
    the segments, the same in every run with the same number of shuffle partitions."""
    spark = books.sparkSession
    found = write_and_read(spark, standard_figures(books), fresh_dir(spark, "segment_figures"))
    as_point = VectorAssembler(inputCols=list(FIGURES), outputCol="_point")
    own = ["store", *FIGURES.values()]
    points = found.groupBy(*own).agg(F.count(F.lit(1)).cast("double").alias("_books"), *[F.min(name).alias(name) for name in FIGURES])
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    points = points.repartition(parts, *own).sortWithinPartitions(*own).persist()
    try:
        different = points.count()
        if not different:
            return found.withColumn("segment", F.lit(None).cast("int"))
        many = different > MANY
        tried = in_cells(points).repartition(parts, *FIGURES).sortWithinPartitions(*FIGURES) if many else points
        tried = as_point.transform(tried).select("_point", "_books").persist()
        try:
            centres = [tuple(map(float, centre)) for centre in best_model(tried).clusterCenters()]
        finally:
            tried.unpersist()
        centres = sorted(settle(points, centres) if many else centres)
    finally:
        points.unpersist()
    return found.withColumn("segment", nearest(centres))


def profiles(segmented: DataFrame) -> DataFrame:
    """What the books of each segment are like, in plain units."""
    return segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("books"), *[F.count_if(F.col("store") == store).alias(f"books_{store}") for store in "BCL"],
        *[F.avg(name).alias(name) for name in FIGURES], F.percentile_approx("Price", 0.5).alias("median_price"),
        F.percentile_approx("Reviews", 0.5).alias("median_reviews"), F.percentile_approx("Number_Of_Pages", 0.5).alias("median_pages"),
        F.mode("First_Genre", True).alias("top_genre"))
