"""Report verification, monitoring summary and isolation-forest scores."""

import threading

import numpy as np

from tablewise.operators import anomaly, monitor
from tablewise.operators.profile import TableProfile
from tablewise.plans.monitoring import verify_tables


def test_path_lengths_match_recursive_walk():
    rng = np.random.RandomState(0)
    x = rng.normal(size=(200, 3))
    tree = anomaly.build_tree(x, rng, 8)

    def walk(row, node=0, depth=0):
        if tree["feature"][node] < 0:
            return depth + anomaly.average_path(tree["size"][node])
        f = tree["feature"][node]
        nxt = tree["left"][node] if row[f] < tree["threshold"][node] else tree["right"][node]
        return walk(row, nxt, depth + 1)

    assert np.allclose(anomaly.path_lengths(tree, x[:20]), [walk(r) for r in x[:20]])


def test_planted_outliers_score_highest(spark):
    # Made-up data: a dense cloud plus five far points that must rank on top.
    rng = np.random.RandomState(1)
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(rng.normal(size=(2000, 2)))]
    rows += [(10_000 + j, 12.0 + j, -15.0 - j) for j in range(5)]
    df = spark.createDataFrame(rows, "k long, a double, b double")
    scores = df.sparkSession.createDataFrame(anomaly.isolation_forest_scores(df, "k", trees=50, seed=3).collect())
    top = [r["k"] for r in scores.orderBy(scores.anomaly_score.desc()).limit(5).collect()]
    assert sorted(top) == [10_000 + j for j in range(5)]
    assert scores.where("is_anomaly").count() < 0.2 * len(rows)


def test_verified_tables_share_the_cluster_and_keep_no_cache(spark, scratch_dir, monkeypatch):
    for name in ("a", "b"):
        spark.createDataFrame([(i, float(i % 7)) for i in range(30)], "k long, v double").write.parquet(f"{scratch_dir}/{name}.parquet")
    both, verify = threading.Barrier(2, timeout=60), monitor.verify_report
    monkeypatch.setattr(monitor, "verify_report", lambda *args: (both.wait(), verify(*args))[1])
    held = spark.sparkContext._jsc.getPersistentRDDs().size()
    found = verify_tables(spark, scratch_dir, ["a", "b"], f"{scratch_dir}/out").collect()
    assert [(r.table_name, r.passed) for r in found] == [("a", True), ("b", True)]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= held
