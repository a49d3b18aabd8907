"""Repeated lines against a comparison of all lines with each other."""

import random

import pyarrow as pa
import pytest

from tablewise.llm import lines as operator
from tablewise.llm.batches import ROWS_AT_ONCE, small_batches
from tablewise.llm.lines import drop_repeated_lines


def similar(a: str, b: str) -> bool:
    one, other = ({line[i:i + 5] for i in range(max(len(line) - 4, 1))} for line in (a, b))
    return len(one & other) >= 0.8 * len(one | other)


def brute_force(texts: list[str]) -> dict[int, tuple[str, int, int]]:
    places = [(key, at, line) for key, text in enumerate(texts) for at, line in enumerate(text.split("\n")) if line.strip()]
    group = list(range(len(places)))
    for i, (_, _, a) in enumerate(places):
        for j in range(i):
            if group[i] != group[j] and similar(a, places[j][2]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    gone = {places[i][:2] for i, g in enumerate(group) if g != i}
    return {key: ("\n".join(line for at, line in enumerate(text.split("\n")) if (key, at) not in gone),
                  sum(bool(line.strip()) for line in text.split("\n")), sum(k == key for k, _ in gone)) for key, text in enumerate(texts)}


@pytest.mark.parametrize("band_lines", [operator.BAND_LINES, 2])
def test_same_lines_go_as_in_a_full_comparison(spark, monkeypatch, band_lines):
    monkeypatch.setattr(operator, "BAND_LINES", band_lines)  # larger bands are split by shingles
    draw = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz "
    lines = ["".join(draw.choice(letters) for _ in range(draw.randrange(6, 90))) for _ in range(60)] + ["", " ", "é"]

    def typo(line: str) -> str:
        at = draw.randrange(len(line) + 1)
        return line[:at] + draw.choice(letters) + line[at + draw.randrange(2):]

    texts = ["\n".join(typo(line) if draw.random() < 0.4 else line for line in draw.choices(lines, k=draw.randrange(9))) for _ in range(60)]
    table = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in drop_repeated_lines(table).collect()}
    expected = brute_force(texts)
    assert sum(got[key] != expected[key] for key in expected) <= 1  # a band may miss one similar pair in 400


def test_links_among_variants_of_one_line_grow_with_their_number(spark):
    draw = random.Random(3)
    base = [draw.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(400)]
    variants = [(i, "".join("#" if draw.random() < 0.02 else c for c in base)) for i in range(1500)]
    lines = spark.createDataFrame(variants, "digest long, line string")
    assert 1500 < operator._met(lines).count() <= 2 * len(operator._BANDS) * 1500


def test_two_bands_share_a_number():
    assert len(operator._signatures([b"a line", b"another line"])) == 1 + len(operator._BANDS) // 2


def test_tasks_hold_few_rows_at_once():
    batch = pa.RecordBatch.from_pydict({"n": list(range(2 * ROWS_AT_ONCE + 1))})
    parts = list(small_batches([batch]))
    assert [len(p) for p in parts] == [ROWS_AT_ONCE, ROWS_AT_ONCE, 1] and pa.Table.from_batches(parts) == pa.Table.from_batches([batch])
