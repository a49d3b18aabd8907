"""Vector codes against a search of all entries."""

import math

import numpy as np

from tablewise.llm import vectors

SCHEMA = "vec_id bigint, embedding array<float>, code string"


def test_codes_name_the_nearest_entries(spark):
    draw = np.random.default_rng(5)
    values = (draw.normal(size=(700, 24)) * draw.choice([0.05, 1, 9], size=(700, 1))).astype(np.float32)
    values[100:300] = values[100]
    table = spark.createDataFrame([(i, v.tolist(), "old") for i, v in enumerate(values)], SCHEMA).repartition(3)
    books = vectors.fit_codebooks(table, parts=5, entries=16, rounds=2)

    steps = np.floor(values.astype(float) * 256).astype(np.int64)
    parts = np.array_split(steps, 5, axis=1)
    expected = [p[:16].copy() for p in parts]

    def apart(part, book):
        return ((part[:, None] - book) ** 2).sum(2)

    for _ in range(2):
        for part, book in zip(parts, expected):
            near = apart(part, book).argmin(1)
            for entry in set(near.tolist()):
                book[entry] = [math.floor(sum(column.tolist()) / len(column)) for column in part[near == entry].T]
    assert all((a == b).all() for a, b in zip(books, expected))

    coded = vectors.encode(table, books)
    assert coded.columns == ["vec_id", "embedding", "code", "error"]
    got = {r.vec_id: r for r in vectors.decode(coded, books).collect()}
    for i in range(len(values)):
        distances = [apart(part[i:i + 1], book)[0] for part, book in zip(parts, books)]
        assert list(got[i].code) == [d.argmin() for d in distances] and got[i].error == sum(d.min() for d in distances)
        assert np.allclose(got[i].decoded, (np.concatenate([b[c] for b, c in zip(books, got[i].code)]) + 0.5) / 256)


def test_odd_vectors(spark):
    rows = [(1, [0.5, -0.5, 1.0], None), (2, None, None), (3, [1.0, None, 2.0], None), (4, [1.0, float("nan"), 0.0], None),
            (5, [0.0, float("-inf"), 0.0], None), (6, [1.0, 2.0], None), (7, [1e9, 0.0, 0.0], None), (None, [0.5, -0.5, 1.0], None)]
    table = spark.createDataFrame(rows, SCHEMA)
    whole = table.where(vectors.is_whole(table.embedding))
    assert {r.vec_id for r in whole.collect()} == {1, 6, 7, None}
    books = vectors.fit_codebooks(whole)
    got = {r.vec_id: (r.code and len(r.code), r.error) for r in vectors.encode(whole, books).collect()}
    assert got == {1: (16, 0), None: (16, 0), 6: (None, None), 7: (None, None)}
    none = whole.limit(0)
    assert vectors.fit_codebooks(none) == [] and vectors.encode(none, []).collect() == []
    assert [r.code for r in vectors.encode(whole.where("vec_id = 1"), []).collect()] == [None]
