"""Fingerprints against sets of shingles."""

import random

from pyspark.sql import functions as F

from tablewise.llm.fingerprints import SCALE, as_text, containment, fingerprint, merged, with_fingerprint


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_containment_of_all_hashes_is_exact(spark):
    draw = random.Random(9)
    texts = [" ".join(draw.choice("abc") for _ in range(draw.randrange(80))) for _ in range(60)]
    pairs = list(zip(texts, texts[1:]))
    table = spark.createDataFrame(pairs, "a string, b string")
    a, b = fingerprint(F.col("a"), 1), fingerprint(F.col("b"), 1)
    for r in table.select("a", "b", F.size(a).alias("n"), containment(a, b).alias("held"), F.size(merged(a, b)).alias("both")).collect():
        one, other = shingles(r.a), shingles(r.b)
        assert (r.n, r.both) == (len(one), len(one | other))
        assert abs(r.held - (len(one & other) / len(one) if one else not other)) < 1e-12


def test_a_passage_is_found_in_a_long_text(spark):
    words = [f"w{i}" for i in range(20_000)]
    table = spark.createDataFrame([(" ".join(words[5000:7000]), " ".join(words), " ".join(reversed(words)))], "part string, whole string, other string")
    part, whole, other = (fingerprint(F.col(c)) for c in table.columns)
    n, held, back, none = table.select(F.size(part), containment(part, whole), containment(whole, part), containment(part, other)).first()
    assert 0.7 < n * SCALE / 1996 < 1.3 and held == 1 and 0.07 < back < 0.13 and none == 0


def test_odd_texts(spark):
    texts = [None, "", " \t\n", "one", "One  word AND\nanother here", "one word and another here"]
    table = spark.createDataFrame(enumerate(texts), "fingerprint int, text string")
    assert [r[0] for r in with_fingerprint(table, name="print").select(F.size("print")).collect()][:3] == [0, 0, 0]
    whole = [r[0] for r in table.select(as_text(fingerprint(F.col("text"), 1))).collect()]
    assert whole[:3] == ["", "", ""] and len(whole[3]) == 16 and whole[4] == whole[5]
    assert with_fingerprint(table).schema["fingerprint"].dataType.simpleString() == "array<bigint>"
    assert with_fingerprint(table.limit(0)).collect() == []
