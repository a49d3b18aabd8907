"""Replies to uploads and changes between them.  All file contents are made up
for the tests."""

import datetime as dt

import pytest

from tablewise.plans.feeds import fast_replies, schema_changes
from tablewise.plans.ingest import LoadedUploads


def uploaded(spark, items):
    rows = [(i, name, dt.datetime(2024, 1, day), text.encode()) for i, (name, day, text) in enumerate(items, 1)]
    return spark.createDataFrame(rows, "file_id long, file_name string, uploaded_at timestamp_ntz, content binary")


def test_a_file_is_compared_with_the_last_of_its_feed(spark):
    files = uploaded(spark, [
        ("Loans_2024-01.csv", 1, "id,a,b,c\n1,2,x,\n"), ("loans 02.CSV", 3, "id,a,B,c\n1,2.5,x,7\n"), ("loans.csv", 2, "id,a,b\n1,3,y\n"),
        ("other.csv", 2, "id\n1\n"), ("loans_9.csv", 4, "id\n"), ("loans_10.csv", 5, "id,a,B,c\n1,9.5,x,z\n")])
    loaded = LoadedUploads(files)
    known = files.join(loaded.statuses.where("status = 'loaded'").select("file_id"), "file_id", "left_semi")
    assert {tuple(r) for r in schema_changes(known, loaded.types).collect()} == {
        (3, "c", 1, "removed", "STRING", None), (2, "a", 3, "retyped", "BIGINT", "DOUBLE"), (2, "b", 3, "removed", "STRING", None),
        (2, "B", 3, "added", None, "STRING"), (2, "c", 3, "added", None, "BIGINT"), (6, "c", 2, "retyped", "BIGINT", "STRING")}


def test_replies_describe_each_file_by_itself(spark):
    text = "id,name,amount,none\n" + "".join(f"{i},{'NA' if i == 2 else 'n'},{i / 2},\n" for i in range(1, 8))
    replies = {r.file_id: r for r in fast_replies(LoadedUploads(uploaded(spark, [("a.csv", 1, text), ("b.csv", 1, "id\n5\n"), ("c.txt", 1, "x")]))).collect()}
    assert sorted(replies) == [1, 2]
    first, second = replies[1], replies[2]
    assert (first.file_size, first.row_count, first.column_count, first.numeric_columns, first.categorical_columns) == (len(text), 7, 4, 2, 2)
    assert first.missing_cells == 8 and first.missing_pct == pytest.approx(800 / 28)
    assert [tuple(t) for t in first.data_types] == [("id", "BIGINT"), ("name", "STRING"), ("amount", "DOUBLE"), ("none", "STRING")]
    assert [tuple(s) for s in first.quick_stats] == [("id", 1.0, 7.0, 4.0, 4.0, 2.1602), ("amount", 0.5, 3.5, 2.0, 2.0, 1.0801)]
    assert first.preview[1] == ["2", None, "1.0", None] and len(first.preview) == 5
    assert [tuple(s) for s in second.quick_stats] == [("id", 5.0, 5.0, 5.0, 5.0, 0.0)] and second.preview == [["5"]]
