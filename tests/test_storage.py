"""Tables kept between the steps of a job."""

import os

from tablewise.functions.storage import shared_folder, stored, stored_result


def test_only_the_result_is_kept(spark):
    folder = f"{shared_folder(spark).removeprefix('file:')}/steps"
    first = stored(spark.range(5))
    before = set(os.listdir(folder))

    def make():
        inner = stored_result(lambda: stored(stored(first).where("id > 1")).selectExpr("id + 1 AS id"))
        return stored(inner).where("id < 5")

    result = stored_result(make)
    assert sorted(r.id for r in result.collect()) == [3, 4] and first.count() == 5
    assert len(set(os.listdir(folder)) - before) == 1
