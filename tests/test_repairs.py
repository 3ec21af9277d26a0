"""Edge cases of inputs and reruns.  All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from shelfline.operators.mapping import map_formats
from shelfline.operators.reports import approx_distinct_authors
from shelfline.plans import catalog
from shelfline.plans.materialize import materialized
from shelfline.sources.sinks import write_csv
from shelfline.sources.tables import read_csv, spread


def test_mapped_formats_stay_as_they_are(spark):
    books = spark.createDataFrame([(1, "hard"), (2, "soft"), (3, "other")], "ID int, Cover_Type string")
    formats = spark.createDataFrame([("hard", "soft"), ("soft", "Paper")], "key string, value string")
    once = map_formats(books, formats)
    expected = [(1, "soft", "soft"), (2, "Paper", "paper"), (3, "other", None)]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, map_formats(once, formats).collect())) == expected


def test_harmonizing_formats_again_changes_nothing(spark, odd):
    rows = catalog.harmonize_catalog(spark, odd)
    lookup = catalog.format_mapping(spark, odd)
    assert map_formats(rows, lookup).select(rows.columns).exceptAll(rows).count() == 0


def test_a_store_without_named_authors_has_a_row(spark):
    rows = spark.createDataFrame([("B", "a"), ("C", None), ("C", " ")], "store string, Author_Std string")
    assert {r["store"]: r["authors"] for r in approx_distinct_authors(rows).collect()} == {"B": 1, "C": 0, None: 1}


def test_tables_are_built_again_only_after_a_change(spark, tmp_path):
    built = []

    def ask():
        return materialized(spark, "table", str(tmp_path), ("rows",), built.append)

    for part in range(2):
        spark.range(3).write.parquet(f"{tmp_path}/rows.parquet/part={part}")
    assert ask() == ask() and len(built) == 1
    spark.range(4).write.mode("overwrite").parquet(f"{tmp_path}/rows.parquet/part=1")
    assert ask() == built[1]


def test_csv_round_trip(spark, tmp_path):
    rows = [("a;b", 'say "x"', 1.5), ("line\nbreak", "back\\slash", None), (None, " padded ", 2.0), ('"', ";", 0.1)]
    table = spark.createDataFrame(rows, "a string, b string, n double")
    found = read_csv(spark, write_csv(table, f"{tmp_path}/csv"), table.schema)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(rows, key=repr)


@pytest.mark.parametrize("row_groups", [1, 3])
def test_rows_of_few_row_groups_are_spread(spark, tmp_path, row_groups):
    cores = spark.sparkContext.defaultParallelism
    path = str(tmp_path / "records")
    spark.range(0, 40_000 * cores, 1, row_groups).select(F.sha2(F.col("id").cast("string"), 256).alias("text")).write.parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")  # so that the files have more splits than there are cores
    try:
        read = spark.read.parquet(path)
        assert read.rdd.getNumPartitions() > cores
        sizes = [row["count"] for row in spread(read).groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 40_000 * cores
        assert max(sizes) < 2 * 40_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_evenly_read_rows_are_not_spread(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.range(0, 1000 * cores, 1, cores).write.parquet(str(tmp_path / "even"))
    read = spark.read.parquet(str(tmp_path / "even"))
    assert spread(read) is read
