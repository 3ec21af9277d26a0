"""Tables that grow by whole runs.  All rows are made up for the tests."""

import pytest

from shelfline.sources.lasting import LastingTables, add_unseen
from shelfline.sources.storage import list_files, read_note, write_note


def values(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_rows_count_once_their_run_is_committed(spark, tmp_path):
    one, two = (spark.createDataFrame([(n,)], "n int") for n in (1, 2))
    stopped = LastingTables(spark, f"{tmp_path}/t")
    stopped.add("a", one)
    stopped.notes["next"] = 5
    again = LastingTables(spark, f"{tmp_path}/t")
    assert again.notes == {} and again.read("a", "n int").count() == 0
    assert values(again.add("a", one)) == [(1,)]
    again.add("b", two)
    again.notes["next"] = 7
    again.commit()
    again.add("a", two)
    again.commit()
    later = LastingTables(spark, f"{tmp_path}/t")
    assert (values(later.read("a", "n int")), values(later.read("b", "n int")), later.notes) == ([(1,), (2,)], [(2,)], {"next": 7})
    later.restart("a")
    later.add("a", one)
    later.commit()
    assert values(LastingTables(spark, f"{tmp_path}/t").read("a", "n int")) == [(1,)]


def test_of_two_runs_at_once_one_is_refused(spark, tmp_path):
    first, second = LastingTables(spark, f"{tmp_path}/t"), LastingTables(spark, f"{tmp_path}/t")
    first.add("a", spark.range(1))
    second.add("a", spark.range(2))
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()
    assert LastingTables(spark, f"{tmp_path}/t").read("a", "id long").count() == 1


def test_only_unseen_rows_are_added(spark, tmp_path):
    columns = "title string, price string"
    runs = [[("a", "1"), ("a", "1"), (None, "2")], [], [(None, "2"), ("a", None), ("a", "1"), (None, None)], [(None, None), ("a", None)]]
    added = []
    for rows in runs:
        tables = LastingTables(spark, f"{tmp_path}/t")
        added.append(values(add_unseen(tables, "keys", spark.createDataFrame(rows, columns))))
        tables.commit()
    assert added == [[("a", "1"), (None, "2")], [], [("a", None), (None, None)], []]
    assert LastingTables(spark, f"{tmp_path}/t").read("keys", columns).count() == 4


def test_notes_and_listings(spark, tmp_path):
    path = f"{tmp_path}/notes/one.txt"
    assert read_note(spark, path) is None and list_files(spark, f"{tmp_path}/notes") == []
    write_note(spark, path, "é")
    with pytest.raises(FileExistsError):
        write_note(spark, path, "x")
    assert read_note(spark, path) == "é"
    assert [file.size for file in list_files(spark, f"{tmp_path}/notes")] == [2]
