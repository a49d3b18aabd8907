"""Isolation-forest anomaly scores over the numeric columns of a table.

Training uses a bounded sample: ``trees`` random subsamples of at most
``sample_size`` rows each (256 by default), drawn by Spark and collected,
so the driver holds at most ``trees * sample_size`` rows whatever the table
size.  The forest is a few arrays per tree; it is broadcast, and every
partition scores its rows with vectorised NumPy traversal inside
``mapInPandas``.  Missing values are replaced by the sample median of their
column.  The score is ``2 ** (-E[h(x)] / c(n))``; rows scoring above 0.5
are flagged, the usual automatic threshold of isolation forests.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.expressions import is_present, qcol
from tablewise.functions.types import NUMERIC_KINDS, kind

EULER = 0.5772156649015329


def average_path(n: float) -> float:
    """Average path length of an unsuccessful search in a binary tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


def build_tree(x: np.ndarray, rng: np.random.RandomState, limit: int) -> dict:
    """Arrays (feature, threshold, left, right, size) of one isolation tree."""
    feat, thr, left, right, size = [], [], [], [], []

    def grow(rows: np.ndarray, depth: int) -> int:
        node = len(feat)
        feat.append(-1)
        thr.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(len(rows))
        if depth >= limit or len(rows) <= 1:
            return node
        spans = rows.max(axis=0) - rows.min(axis=0)
        usable = np.flatnonzero(spans > 0)
        if usable.size == 0:
            return node
        f = int(rng.choice(usable))
        lo, hi = rows[:, f].min(), rows[:, f].max()
        t = float(rng.uniform(lo, hi))
        mask = rows[:, f] < t
        feat[node] = f
        thr[node] = t
        left[node] = grow(rows[mask], depth + 1)
        right[node] = grow(rows[~mask], depth + 1)
        return node

    grow(x, 0)
    return {"feature": np.array(feat), "threshold": np.array(thr), "left": np.array(left),
            "right": np.array(right), "size": np.array(size)}


def path_lengths(tree: dict, x: np.ndarray) -> np.ndarray:
    """Path length of every row of ``x`` through one tree, with the usual
    average-path correction at leaves holding several training points."""
    node = np.zeros(len(x), dtype=np.int64)
    depth = np.zeros(len(x))
    active = tree["feature"][node] >= 0
    while active.any():
        idx = np.flatnonzero(active)
        f = tree["feature"][node[idx]]
        go_left = x[idx, f] < tree["threshold"][node[idx]]
        node[idx] = np.where(go_left, tree["left"][node[idx]], tree["right"][node[idx]])
        depth[idx] += 1
        active = tree["feature"][node] >= 0
    leaf_sizes = tree["size"][node]
    return depth + np.array([average_path(s) for s in leaf_sizes])


def isolation_forest_scores(df: DataFrame, key: str, trees: int = 100, sample_size: int = 256,
                            seed: int = 42, threshold: float = 0.5) -> DataFrame:
    """``(key, anomaly_score, is_anomaly)`` for every row of ``df``."""
    fields = [f for f in df.schema.fields if kind(f.dataType) in NUMERIC_KINDS and f.name != key]
    names = [f.name for f in fields]
    clean = df.select(qcol(key).alias(key), *[
        F.when(is_present(qcol(f.name), f.dataType), qcol(f.name).cast("double")).alias(f.name) for f in fields])
    total = clean.count()
    psi = min(sample_size, total)
    fraction = min(1.0, 2.0 * trees * psi / max(total, 1)) if total else 0.0
    pool = clean.sample(fraction=fraction, seed=seed).select(*names).toPandas()
    xs = pool.to_numpy(dtype=float)
    medians = np.nanmedian(xs, axis=0) if len(xs) else np.zeros(len(names))
    medians = np.where(np.isnan(medians), 0.0, medians)
    xs = np.where(np.isnan(xs), medians, xs)
    rng = np.random.RandomState(seed)
    limit = int(math.ceil(math.log2(max(psi, 2))))
    forest = []
    for _ in range(trees):
        take = rng.choice(len(xs), size=min(psi, len(xs)), replace=False) if len(xs) else []
        forest.append(build_tree(xs[take], rng, limit))
    norm = average_path(psi)
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast((forest, medians, norm))

    def score(batches):
        forest_b, med, c = shared.value
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=float)
            x = np.where(np.isnan(x), med, x)
            mean_path = np.mean([path_lengths(t, x) for t in forest_b], axis=0) if len(x) else np.array([])
            s = np.power(2.0, -mean_path / c) if c > 0 else np.full(len(x), 0.5)
            yield pd.DataFrame({key: pdf[key], "anomaly_score": s, "is_anomaly": s > threshold})

    key_type = dict(clean.dtypes)[key]
    return clean.mapInPandas(score, f"`{key}` {key_type}, anomaly_score double, is_anomaly boolean")
