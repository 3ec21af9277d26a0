"""Segments, demand drivers, product histories and page drift against plain Python; rows given here are made up."""

import datetime
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfline.operators import segments
from shelfline.operators.demand import demand_drivers
from shelfline.plans import pages

FIGURES = ["Price", "Score", "Reviews", "rank"]


def rows_of(frame):
    return [row.asDict() for row in frame.collect()]


def fitted(rows):
    """Coefficients and t values of ordinary least squares with a column for each genre."""
    x = np.column_stack([np.log(rows["Price"]), np.log(rows["Number_Of_Pages"]), rows["year"],
                         pd.get_dummies(rows["First_Genre"].fillna("?")).astype(float)])
    x[:, 2] -= 2000
    y = np.log1p(rows["Reviews"])
    weights = np.linalg.lstsq(x, y, rcond=None)[0]
    freedom = len(rows) - x.shape[1]
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * ((y - x @ weights) ** 2).sum() / freedom)
    return weights[:3], (weights / errors)[:3]


def test_drivers_that_books_do_not_determine(spark):
    columns = "store string, First_Genre string, Reviews long, Price double, Number_Of_Pages long, Publishing_Date string"
    few = [("B", None, 1, 2.0, 3, "2001")]
    same_year = [("C", None, i * i % 7, 2.0 + i % 5, 10 + i, "2001") for i in range(20)]
    tied = [("L", "g", i * i % 7, float(10 + i), (10 + i) ** 2, str(2000 + i % 3)) for i in range(20)]
    unread = [("M", "g", 0, 2.0 + i % 5, 10 + i, str(2000 + i % 3)) for i in range(20)]
    found = rows_of(demand_drivers(spark.createDataFrame(few + same_year + tied + unread, columns)))
    assert len(found) == 12 and all(r["t_value"] is None for r in found)
    assert [r["coefficient"] for r in found if r["store"] == "M"] == [0, 0, 0]
    assert all(r["coefficient"] is None for r in found if r["store"] != "M")


def test_segments_of_many_books(spark, monkeypatch):
    # Made-up figures, all different.
    books = spark.range(5000).select(F.concat(F.lit("C"), "id").alias("ID"), F.lit("C").alias("store"), *[
        F.exp(F.randn(seed) + 5 + 3 * (F.col("id") % kinds)).alias(name) for seed, (name, kinds) in enumerate([("Price", 3), ("Reviews", 2), ("Number_Of_Pages", 1)])],
        F.rand(9).alias("Score")).localCheckpoint()
    def cost():
        found = segments.segment_books(books).toPandas()
        groups = found.groupby("segment")[list(segments.FIGURES)]
        assert len(groups) == segments.SEGMENTS
        return ((found[list(segments.FIGURES)] - groups.transform("mean")) ** 2).to_numpy().sum()
    direct = cost()
    monkeypatch.setattr(segments, "MANY", 1000)
    assert cost() < 1.05 * direct


@pytest.mark.parametrize("kinds", [0, 1, 4, 6, 7])
def test_segments_of_few_kinds_of_books(spark, kinds):
    rows = [(f"B{i}", "B", float(10 ** (i % kinds)), i % kinds, 100, 4.0) for i in range(kinds * 50)]
    columns = "ID string, store string, Price double, Reviews long, Number_Of_Pages long, Score double"
    found = rows_of(segments.segment_books(spark.createDataFrame(rows, columns)))
    assert len(found) == len(rows) and all(r["pages_z"] == r["score_z"] == 0 for r in found)
    groups = {(r["Price"], r["segment"]) for r in found}
    assert len(groups) == kinds and len({segment for _, segment in groups}) == min(kinds, 6)


def test_extraction_drift(spark, odd):
    stored = [r for r in rows_of(spark.read.parquet(os.path.join(odd, "web_pages.parquet")).drop("html")) if r["kind"] == "product"]
    week = {r["page_id"]: r["fetched_at"].date() - datetime.timedelta(r["fetched_at"].weekday()) for r in stored}
    expected = {}
    for store, extract in {"B": pages.extract_product_b, "C": pages.extract_product_c, "L": pages.extract_product_l}.items():
        count, records = Counter(week[r["page_id"]] for r in stored if r["store"] == store), extract(spark, odd)
        rows = rows_of(records)
        for field in set(records.columns) - {"page_id", "request_id", "page", "rank", "year"}:
            hits = Counter(week[r["page_id"]] for r in rows if r[field] is not None)
            before = None
            for day in sorted(count):
                share = hits[day] / count[day]
                expected[store, day, field] = (count[day], hits[day], share, None if before is None else share - before)
                before = share
    found = {(r["store"], r["week"], r["field"]): (r["pages"], r["found"], r["share"], r["change"])
             for r in rows_of(pages.extraction_drift(spark, odd))}
    assert found == expected
