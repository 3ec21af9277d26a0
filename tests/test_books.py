"""Jobs on books, compared with plain Python; rows given here are made up for the tests."""

import os

import pandas as pd
import pytest

from shelfline.operators.demand import estimate_demand


def rows_of(frame):
    return [row.asDict() for row in frame.collect()]


def year_of(date):
    digits = pd.Series([date or ""]).str.extract("([0-9]{4})")[0][0]
    return int(digits) if isinstance(digits, str) else None


def test_demand_follows_genre_and_reviews(spark):
    columns = "ID string, store string, Title string, Author string, First_Genre string, Reviews long"
    ranked = [(f"B{i}", "B", "t", "a", "Crime" if i < 50 else "Maps", 100 - i, i + 1) for i in range(100)]
    others = [("C1", "C", "t", "a", "Crime", 9), ("C2", "C", "t", "a", "Maps", 1), ("C3", "C", "t", "a", None, 5)]
    found = {r["ID"]: r for r in rows_of(estimate_demand(
        spark.createDataFrame(others, columns), spark.createDataFrame(ranked, columns + ", rank long")))}
    assert len(found) == 3 and all(0 <= r["demand"] <= 1 for r in found.values())
    assert found["C1"]["demand"] > found["C2"]["demand"] and found["C3"]["basis"] == 0
