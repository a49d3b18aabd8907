"""Shifts of columns over months and references between tables, against plain
Python versions."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from tablewise.operators.drift import monthly_drift
from tablewise.operators.references import find_references


def drift_by_hand(rows, time, names):
    months = defaultdict(list)
    for r in rows:
        if r[time] is not None:
            months[r[time].date().replace(day=1)].append(r)
    first = min(months)
    found = {}
    for name in names:
        old = sorted(r[name] for r in months[first] if isinstance(r[name], (int, float)) and r[name] == r[name])
        edges = sorted({next(v for i, v in enumerate(old, 1) if 10 * i >= k * len(old)) for k in range(1, 10)}) if old else []

        def bin_of(v):
            if v is None or v != v:
                return None
            return v if isinstance(v, str) else next((i for i, e in enumerate(edges) if e >= v), len(edges))

        shares = {m: {b: n / len(rs) for b, n in Counter(bin_of(r[name]) for r in rs).items()} for m, rs in months.items()}
        for m, p in shares.items():
            q = shares[first]
            pairs = [(p.get(b, 1e-4), q.get(b, 1e-4)) for b in p.keys() | q.keys()]
            found[m, name] = sum((a - b) * math.log(a / b) for a, b in pairs)
    return found


def test_drift_agrees_with_bins_counted_by_hand(spark):
    draw = random.Random(1)
    rows = [{"sk_id_x": i, "amount": draw.choice([None, math.nan, -0.0, 0.0, draw.gauss(i / 500, 1)]), "count": draw.randrange(1 + i // 100),
             "kind": draw.choice(["a", "", None, "b" * (i // 700), "é"]), "empty": None if i < 900 else 5,
             "at": draw.choice([dt.datetime(2024, 1 + i // 500, 1 + i % 28)] * 30 + [None])} for i in range(2000)]
    df = spark.createDataFrame(rows, "sk_id_x long, amount double, count int, kind string, empty long, at timestamp_ntz")
    got = {(r.month, r.column_name): r.psi for r in monthly_drift(df, "at", ("sk_id_",)).collect()}
    expected = drift_by_hand(rows, "at", ["amount", "count", "kind", "empty"])
    assert got.keys() == expected.keys() and len({m for m, _ in got}) == 4
    for key, psi in expected.items():
        assert got[key] == pytest.approx(psi, abs=1e-9)
    assert monthly_drift(df.limit(0), "at").count() == 0


def references_by_hand(tables):
    def columns(name):
        names, rows = tables[name]
        return {c: [r[i] for r in rows] for i, c in enumerate(names)}

    keys = {(t, c): set(v) for t, (_, rows) in tables.items() for c, v in columns(t).items()
            if None not in v and len(set(v)) == len(set(rows)) and rows}
    found = set()
    for t in tables:
        for c, v in columns(t).items():
            counts = Counter(x for x in v if x is not None)
            for (kt, kc), key in keys.items():
                matched = counts.keys() & key
                if kt != t and matched:
                    found.add((t, c, kt, kc, len(counts), len(matched), len(key),
                               sum(n for x, n in counts.items() if x not in key), max(counts[x] for x in matched)))
    return found


def test_references_are_found_by_value(spark):
    draw = random.Random(2)
    people = [(i, f"p{i}", draw.randrange(5)) for i in range(50)]
    tables = {
        "people": (("id", "code", "group"), people + people[:9]),
        "loans": (("loan", "who", "note"), [(1000 + i, draw.choice([7, draw.randrange(60), None]), draw.choice(["p1", "p99", None, "7"])) for i in range(300)]),
        "nothing": (("id", "who", "text"), []),
    }
    types = {"people": "id long, code string, group int", "loans": "loan int, who long, note string", "nothing": "id long, who int, text string"}
    found = find_references({t: spark.createDataFrame(rows, types[t]) for t, (_, rows) in tables.items()})
    got = {tuple(r) for r in found.collect()}
    assert got == references_by_hand(tables) and ("loans", "who", "people", "id") in {r[:4] for r in got}
