"""A catalogue grown file by file equals the one built at once."""

import pytest

from shelfline.operators.standardize import CATALOG_COLUMNS
from shelfline.plans import growth
from shelfline.sources.tables import read_raw


def rows(frame):
    return sorted(map(tuple, frame.collect()))


def test_a_catalogue_without_records(spark, odd, tmp_path):
    growth.take_in(spark, str(tmp_path), "C", 0, read_raw(spark, odd, "C").limit(0))
    assert growth.growth(spark, str(tmp_path)).count() == 0
    assert growth.grown_catalog(spark, str(tmp_path)).columns == CATALOG_COLUMNS
    assert growth.grown_summary(spark, str(tmp_path)).first()["total"] == 0
