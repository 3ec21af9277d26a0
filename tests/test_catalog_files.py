"""Catalogue tables that last between sessions and take in added files alone."""

import os

import pyarrow.parquet as pq
import pytest

from shelfline.plans import catalog
from shelfline.sources.tables import RAW_TABLES


def rows(frame):
    return sorted(map(tuple, frame.collect()))


@pytest.fixture
def cut(odd, tmp_path):
    """Writes the given shares of each raw table's rows as one file."""
    def write(name: str, start: float, end: float) -> str:
        for table in RAW_TABLES.values():
            raw = pq.read_table(os.path.join(odd, f"{table}.parquet")).sort_by("line_no")
            os.makedirs(f"{tmp_path}/{table}.parquet", exist_ok=True)
            first = int(start * len(raw))
            pq.write_table(raw.slice(first, int(end * len(raw)) - first), f"{tmp_path}/{table}.parquet/{name}.parquet")
        return str(tmp_path)
    return write


def standardized(monkeypatch) -> list[int]:
    """The number of raw records of every later standardization."""
    counts, standardize = [], catalog.standardize

    def counted(records, *args, **rest):
        counts.append(records.count())
        return standardize(records, *args, **rest)

    monkeypatch.setattr(catalog, "standardize", counted)
    return counts


def test_added_files_cost_their_own_rows_only(spark, odd, cut, monkeypatch):
    counts = standardized(monkeypatch)
    expected = catalog.store_table(spark, odd, "C")
    total = spark.read.parquet(f"{odd}/store_c_raw.parquet").count()
    base = cut("a", 0, 0.5)
    catalog.store_table(spark, base, "C")
    catalog.store_table(spark, base, "C")  # nothing is kept in the process, so this is what a later session does
    cut("b", 0.5, 1)
    counts.clear()
    assert rows(catalog.store_table(spark, base, "C")) == rows(expected)
    assert counts == [total - int(0.5 * total)]


def test_files_out_of_order_or_changed_start_anew(spark, odd, cut, monkeypatch):
    base = cut("b", 0.5, 1)
    catalog.store_table(spark, base, "L")
    cut("a", 0, 0.5)
    whole = rows(catalog.store_table(spark, odd, "L"))
    assert rows(catalog.store_table(spark, base, "L")) == whole
    cut("a", 0, 0.25)
    assert len(catalog.store_table(spark, base, "L").collect()) < len(whole)
    assert catalog.store_table(spark, base, "L").agg({"ID": "max"}).first()[0] == f"L{catalog.store_table(spark, base, 'L').count() - 1:04d}"
