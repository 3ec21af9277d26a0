"""Numbered records from record files.  All rows are made up for the test."""

import pytest
from pyspark.sql.types import StructType

from shelfline.sources.tables import SCHEMAS, read_csv, read_csv_records

NAMES = SCHEMAS["store_c_raw"].names[1:]


def line(i: int, title: str) -> str:
    return ";".join([f'"{title}"', f"author {i}", *[""] * (len(NAMES) - 2)])


@pytest.mark.parametrize("broken", [False, True])
def test_records_are_numbered_in_file_order(spark, tmp_path, broken):
    titles = [f'say ""{i}""; é' + "\nmore" * (broken and i % 7 == 0) for i in range(3000)]
    for name, some in (("b 2%.csv", titles[2000:]), ("a.csv", titles[:2000])):
        (tmp_path / name).write_text("\n".join([";".join(NAMES), *(line(i, title) for i, title in enumerate(some))]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
        spark.conf.set("spark.sql.files.openCostInBytes", "100")
        records = read_csv_records(spark, str(tmp_path), "C")
        found = [(row["line_no"], row["title"]) for row in records.orderBy("line_no").collect()]
        cells = StructType(SCHEMAS["store_c_raw"].fields[1:])
        assert read_csv(spark, str(tmp_path), cells, line_breaks=False).rdd.getNumPartitions() > 8
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert found == [(i, title.replace('""', '"')) for i, title in enumerate(titles)]
