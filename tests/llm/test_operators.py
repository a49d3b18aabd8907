"""Every operator on small tables that the tests build, against plain Python
versions or known answers.  Texts, addresses and keys are made up for the tests."""

import random
import re
import time
import weakref
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.llm import bpe, decontaminate, jaccard, licenses, lines, native, personal, quality, repeats, shards, toxicity
from tablewise.llm.components import connected_components
from tablewise.llm.queries import word_vocabulary

SCHEMA = "doc_id long, text string"


def words(n, seed, size=400):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeé", k=draw.randint(2, 7))) + str(draw.randrange(size)) for _ in range(n)]


def frame(spark, texts, schema=SCHEMA):
    return spark.createDataFrame(list(enumerate(texts)), schema)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, tiny and very long texts, repeats, a row without an
    id, and columns that operators also want to add."""
    long = " ".join(words(20_000, 1))
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "a"), (4, long), (5, long), (6, "x" * 200_000), (None, "some words here"),
            (7, "1" * 50_000 + " é"), (8, "same line\nsame line\n\nsame line"), (8, "same line\nsame line\n\nsame line")]
    return (spark.createDataFrame(rows, SCHEMA)
            .withColumns({c: F.lit("own") for c in ("n_words", "ids", "hits", "n_lines", "passages", "phrases", "secret", "kept")}))


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    links = spark.createDataFrame(chain + [(100, x) for x in range(101, 140)] + [(7, 7), (None, 3)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 140)}}
    assert connected_components(links.limit(0)).count() == 0


@pytest.mark.parametrize("block_bytes", [decontaminate.BLOCK_BYTES, 300])
def test_benchmark_passages_match_brute_force(spark, block_bytes):
    items = [" ".join(words(n, 50 + n, 9)) for n in (3, 10, 25, 40)] + [None, "", "..."]
    texts = [" ".join(words(60, i, 9)) for i in range(6)]
    texts += [texts[0] + " " + items[2].replace("a", "A") + ". " + texts[1], items[0], " ".join(items[3].split()[5:30]), None]
    found = decontaminate.mark_benchmark_passages(frame(spark, texts), frame(spark, items, "item_id long, text string"),
                                                  block_bytes=block_bytes)
    got = {r.doc_id: (r.n_words, {i for h in r.hits for i in range(h.start, h.end)}, r.items) for r in found.collect()}

    def cut(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for i, text in enumerate(texts):
        own, hit, names = cut(text), set(), set()
        for item, theirs in enumerate(map(cut, items)):
            for s in range(max(1, len(theirs) - 9)) if theirs else ():
                window = theirs[s : s + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add(str(item))
        assert got[i] == (len(own), hit, sorted(names))
    assert got[6][1] and got[7][1] and got[8][1]


def test_tokens_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    vocabulary = word_vocabulary()
    model = Tokenizer.from_str(vocabulary)
    texts = ["Don't STOP, it's 12½ o'clock!", "ΑΣ Σ ẞß ǅ ﬁ é é", "a\x85b c\x1cd", "<|endoftext|>x <|EndOfText|>",
             "漢字かな😀👩‍👧", "  \n ", "", None, "ab" * 5000, " ".join(words(500, 3))]
    got = bpe.decode(bpe.encode(frame(spark, texts), vocabulary), vocabulary).orderBy("doc_id").collect()
    for text, row in zip(texts, got, strict=True):
        ids = model.encode(text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == model.decode(ids, skip_special_tokens=False)


def test_workers_forget_a_vocabulary_after_its_last_use(monkeypatch):
    monkeypatch.setattr(bpe, "KEPT_FOR", 0.2)
    shared = SimpleNamespace(value=word_vocabulary())
    known = weakref.ref(bpe._vocabulary(shared))
    assert known() is bpe._vocabulary(shared)
    until = time.monotonic() + 20
    while known() and time.monotonic() < until:
        time.sleep(0.05)
    assert known() is None and bpe._vocabulary(shared).encode("word")


def test_shards_are_even_gapless_and_keep_groups(spark):
    texts = ["hot " * 20] * 700 + [" ".join(words(i % 50 + 1, i)) for i in range(1500)] + ["twin " + str(i // 2) for i in range(300)]
    rows = shards.deal_by_bytes(frame(spark, texts), 4, rows_per_range=100).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    size = Counter()
    for r in rows:
        size[r.shard] += r.size
    assert set(size) == {0, 1, 2, 3} and max(size.values()) - min(size.values()) < 0.02 * sum(size.values()) / 4
    for shard in size:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    where = {r.doc_id: r.shard for r in rows}
    assert all(where[i] == where[i + 1] for i in range(2200, 2500, 2))


def test_repeated_passages_match_brute_force(spark):
    shared = [" ".join(words(n, 900 + n)) for n in (49, 50, 51, 120)]
    texts = [" ".join([*words(30, i), shared[i % 4], *words(20, 70 + i), shared[(i * 3) % 4]]) for i in range(12)]
    texts += [texts[3], None, "short"]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeated_passages(frame(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        own = (text or "").split()
        windows = [tuple(own[s : s + 50]) for s in range(len(own) - 49)]
        gone = {j for s, w in enumerate(windows) if w in seen for j in range(s, s + 50)}
        seen.update(windows)
        assert got[i] == (len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone))


def test_text_figures_and_cascade(spark):
    phrase = " ".join(words(9, 5))
    texts = [" ".join([phrase, "x", phrase, "y", phrase]), "a b\na b\n\nc", None, "# $x | <", " ".join(words(40, 2)).upper(),
             " ".join(words(40, 3))]
    figures = quality.with_text_figures(frame(spark, texts))
    rows = {r.doc_id: r for r in figures.collect()}
    assert (rows[0].n_words, rows[0].n_repeat_words) == (29, 27)
    assert (rows[1].n_dup_lines, rows[1].n_words, rows[1].word_chars) == (1, 5, 5)
    assert (rows[2].n_words, rows[2].n_symbols, rows[2].n_repeat_words) == (0, 0, 0)
    assert rows[3].n_symbols == 4
    rules = quality.writing_rules()
    order = quality.order_rules(figures, rules)
    assert sorted(order) == sorted(rules)
    for some in (order, order[::-1]):  # the order never changes what passes
        kept = {r.doc_id for r in quality.reject_by_cascade(figures, rules, some).where("rejected_by IS NULL").collect()}
        assert 5 in kept and not kept & {3, 4}


@pytest.mark.parametrize("part_shingles", [jaccard.PART_SHINGLES, 500])
def test_near_duplicates_match_brute_force(spark, monkeypatch, part_shingles):
    monkeypatch.setattr(jaccard, "PART_SHINGLES", part_shingles)
    draw, texts = random.Random(4), []
    for group in range(12):
        base = words(draw.choice([1, 4, 5, 6, 40, 90]), 300 + group)
        for _ in range(draw.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(draw.randrange(3)):
                copy[draw.randrange(len(copy))] = "new" + str(draw.randrange(99))
            texts.append(" ".join(copy))
    texts += [None, "", texts[0].replace("a", "A")]
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component) for r in jaccard.near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_similar_small_sets_share_a_band():
    draw = np.random.default_rng(2)
    for size in (5, 10, 20):
        for _ in range(1000):
            found = draw.integers(0, 1 << 64, size, np.uint64)
            assert set(jaccard._bands(found)) & set(jaccard._bands(found[: size * 4 // 5]))


def test_repeated_lines(spark):
    line = " ".join(words(40, 8))
    near = line.replace(line.split()[20], "changed")
    other = " ".join(words(40, 9))
    texts = [f"{other}\n{line}", f"first\n{near}\n\nlast", f"{line}\n{line}\nend", None, "", other]
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in lines.drop_repeated_lines(frame(spark, texts)).collect()}
    assert got == {0: (texts[0], 2, 0), 1: ("first\n\nlast", 3, 1), 2: ("end", 3, 2), 3: (None, 0, 0), 4: ("", 0, 0), 5: ("", 1, 1)}


def test_short_and_unspaced_lines_with_one_typo_repeat(spark):
    line = "these ten words make one rather short line of text"
    unspaced = "".join(chr(0x4E00 + 7 * i) for i in range(60))
    texts = [line, line.replace("rather", "rathor"), unspaced, unspaced[:30] + "x" + unspaced[31:], "something else entirely"]
    got = [r.n_removed for r in lines.drop_repeated_lines(frame(spark, texts)).orderBy("doc_id").collect()]
    assert got == [0, 1, 0, 1, 0]


@pytest.mark.parametrize("band_lines", [lines.BAND_LINES, 2])
def test_similar_lines_of_one_template_all_meet(spark, monkeypatch, band_lines):
    monkeypatch.setattr(lines, "BAND_LINES", band_lines)
    draw, texts = random.Random(3), []
    for _ in range(300):
        own = "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789abcdefghij", k=5))
        texts += ["notice for the user" + own, "notice for the user" + own[:3] + "yz"]
    got = [r.n_removed for r in lines.drop_repeated_lines(frame(spark, texts)).orderBy("doc_id").collect()]
    assert sum(got[::2]) == 0 and sum(got[1::2]) >= 298


def test_toxic_words_are_learned_and_found(spark):
    draw = random.Random(6)
    bad = ["vileone", "viletwo", "grimact"]
    texts = []
    for i in range(600):
        own = words(60, i, 20)
        if i % 5 == 0:
            own[20:22] = draw.sample(bad, 2)
        texts.append(" ".join(own))
    docs = frame(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    held_out = range(400, 600)
    assert np.mean([(scored[i].toxicity >= 0.3) == (i % 5 == 0) for i in held_out]) > 0.97
    assert [(p.start, p.end) for p in scored[400].passages] == [(20, 22)]
    assert scored[600].toxicity == scored[601].toxicity < 0.3
    nothing = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, nothing).where("toxicity > 0.3").count() == 0


def test_best_stretches_are_the_maximal_ones():
    assert toxicity.best_stretches([(0, 4.0), (1, -5.0), (2, 3.0), (3, -2.0), (4, 1.0), (5, 3.0)]) == [(0, 1, 4.0), (2, 6, 5.0)]


def stretches_by_search(scores):
    """The highest-scoring stretch, then the same left and right of it."""
    sums = [(sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    best, _, a, b = max(sums, default=(0, 0, 0, 0))
    if best <= 1e-9:
        return []
    return [*stretches_by_search(scores[:a]), (a, b, best),
            *((x + b, y + b, v) for x, y, v in stretches_by_search(scores[b:]))]


def test_best_stretches_agree_with_a_search_of_all():
    draw = random.Random(8)
    for _ in range(300):
        told = {i: draw.uniform(-3, 3) for i in range(25) if draw.random() < 0.5}
        found = toxicity.best_stretches(sorted(told.items()))
        expected = stretches_by_search([told.get(i, -toxicity.NEUTRAL) for i in range(25)])
        assert [p[:2] for p in found] == [p[:2] for p in expected]
        assert [p[2] for p in found] == pytest.approx([p[2] for p in expected])


def test_a_late_toxic_passage_is_found_behind_single_words():
    model = toxicity.ToxicityModel({b"vile": 3.0, b"grim": 3.0}, {}, chance=0.001)
    text = [b"plain"] * 5000
    text[10], text[500], text[4000:4010] = b"vile", b"grim", [b"vile", b"grim"] * 5
    _, kept = model.evidence(model.passages(text), len(text))
    assert [p[:2] for p in kept][-1] == (4000, 4010)
    once = max(p[2] for p in model.passages([b"vile"]))
    assert once < max(p[2] for p in model.passages([b"vile"] * 20)) < 5 * once


def test_licence_notices_and_phrases(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = ["Under the MIT License or the Apache\nLicense.", mit + " and associated documentation files", "license mit",
             None, "x general public license", "Redistribution and use in source and binary FOO forms, with or without "
             "modification, are permitted provided that the following conditions are met"]
    got = {r.doc_id: ([(p.start, p.label) for p in r.phrases], {n.label for n in r.notices})
           for r in licenses.find_licenses(frame(spark, texts)).collect()}
    assert got[0][0] == [(2, "mit"), (6, "apache")]
    assert got[1] == ([], {"mit"}) and got[2] == ([], set()) and got[3] == ([], set())
    assert got[4][0] == [(1, "gpl")] and got[5][1] == {"bsd"}


def test_personal_data_places(spark):
    texts = ["é me@x.org, 4111 1111 1111 1111 or 4111 1111 1111 1112", "+1 (202) 555-0100 and 10.0.0.256 10.0.0.25", None]
    texts += [f"word token = \"{random.Random(i).getrandbits(160):040x}\" word" for i in range(30)]
    texts += [f"plain ab{i}cdefghijklmn text" for i in range(30)]
    rows = personal.find_personal_data(frame(spark, texts)).select("doc_id", personal.span_list(*personal.KINDS)).collect()
    got = {r[0]: r[1] for r in rows}
    assert got[0] == "email:2:10,card:12:31" and got[1] == "phone:0:17,ip:33:42" and got[2] == ""
    assert all(got[i] == "secret:14:54" for i in range(3, 33)) and not any(got[i] for i in range(33, 63))


def test_text_matches_have_places(spark):
    row = frame(spark, ["ab12é345"]).select(native.matches(F.col("text"), "[0-9]+").alias("m")).first()
    assert [(m.start, m.end, m.value, m.before) for m in row.m] == [(2, 4, "12", "ab"), (5, 8, "345", "é")]


def test_odd_rows_and_empty_tables(spark, odd):
    vocabulary = word_vocabulary()
    items = frame(spark, ["some words here"], "item_id long, text string")
    labels = spark.createDataFrame([(3, 1), (4, 0), (8, 0)], "doc_id long, toxic int")
    operators = [
        lambda d: decontaminate.mark_benchmark_passages(d, items), lambda d: bpe.encode(d, vocabulary),
        lambda d: shards.deal_by_bytes(d, 3), repeats.remove_repeated_passages, quality.with_text_figures,
        jaccard.near_duplicates, lines.drop_repeated_lines, licenses.find_licenses, personal.find_personal_data,
        lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity(d, labels)),
    ]
    for operator in operators:
        assert len(operator(odd).collect()) == odd.count()
        assert operator(odd.limit(0)).collect() == []
