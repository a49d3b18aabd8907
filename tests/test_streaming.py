"""Streaming jobs on folders written here, compared with batch brute force.

All rows below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewise.streaming import cards, installments
from tests.helpers import assert_same_rows

PAY_SCHEMA = ("sk_id_prev long, sk_id_curr long, num_instalment_version long, num_instalment_number long, "
              "days_instalment double, days_entry_payment double, amt_instalment double, amt_payment double, "
              "payment_channel string, paid_at timestamp_ntz, loaded_at timestamp_ntz")


def _payments():
    base = dt.datetime(2024, 3, 1, 10)
    rows = []
    for i in range(60):
        paid = base + dt.timedelta(hours=7 * i)
        late = dt.timedelta(days=3) if i % 11 == 0 else dt.timedelta(hours=2)
        amount = None if i % 13 == 0 else 100.0 - (i % 4) * 10
        rows.append((i % 9, 100002 if i % 3 == 0 else i, 1, i, -1.0 * i, -1.0 * i, 100.0, amount,
                     "cash " if i % 5 == 0 else "Cash", paid, paid + late))
    rows += rows[:4]
    return rows


def _land(spark, rows, folder, batches):
    df = spark.createDataFrame(rows, PAY_SCHEMA).orderBy("loaded_at")
    ordered = df.collect()
    size = (len(ordered) + batches - 1) // batches
    for b in range(batches):
        spark.createDataFrame(ordered[b * size:(b + 1) * size], PAY_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/batch_{b:03d}")
    return df


def test_stream_load_drops_repeats_across_restarts(spark, scratch_dir):
    rows = _payments()
    schema = spark.createDataFrame([], PAY_SCHEMA).schema
    _land(spark, rows[: len(rows) // 2], f"{scratch_dir}/in/a", 2)
    installments.load_without_repeats(spark, f"{scratch_dir}/in/*/*", f"{scratch_dir}/out", f"{scratch_dir}/ck", schema)
    _land(spark, rows[len(rows) // 2:], f"{scratch_dir}/in/b", 3)
    installments.load_without_repeats(spark, f"{scratch_dir}/in/*/*", f"{scratch_dir}/out", f"{scratch_dir}/ck", schema)
    # Repeats of stored rows and rows that arrive long after newer ones.
    long_ago = (1, 1, 1, 1, -1.0, -1.0, 5.0, None, None, dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2))
    _land(spark, [*rows[:7], long_ago], f"{scratch_dir}/in/c", 2)
    installments.load_without_repeats(spark, f"{scratch_dir}/in/*/*", f"{scratch_dir}/out", f"{scratch_dir}/ck", schema)
    got = installments.read_loaded(spark, f"{scratch_dir}/out", schema).collect()
    assert_same_rows(got, [*set(rows), long_ago])


def test_daily_quality_stream_equals_batch_figures(spark, scratch_dir):
    rows = _payments()
    schema = spark.createDataFrame([], PAY_SCHEMA).schema
    df = _land(spark, rows, f"{scratch_dir}/in/a", 4)
    installments.monitor_daily_quality(spark, f"{scratch_dir}/in/*/*", f"{scratch_dir}/q", f"{scratch_dir}/ck", schema)
    got = installments.read_daily_quality(spark, f"{scratch_dir}/q").collect()
    expected = installments.daily_figures(df).drop("paid_month").collect()
    assert_same_rows(got, expected)
    assert sum(r["repeated_rows"] for r in got) == 4 and sum(r["late_rows"] for r in got) > 0


def test_figures_are_made_once_for_all_waiting_files(spark, scratch_dir, monkeypatch):
    schema = spark.createDataFrame([], PAY_SCHEMA).schema
    df = _land(spark, _payments(), f"{scratch_dir}/in/a", 3)
    figures, calls = installments.daily_figures, []

    def stop_first(rows, event):
        calls.append(1)
        if len(calls) == 1:
            raise InterruptedError
        return figures(rows, event)

    monkeypatch.setattr(installments, "daily_figures", stop_first)
    monitor = [spark, f"{scratch_dir}/in/*/*", f"{scratch_dir}/q", f"{scratch_dir}/ck", schema]
    with pytest.raises(InterruptedError):
        installments.monitor_daily_quality(*monitor)
    for _ in range(2):  # the second run finds nothing to do
        installments.monitor_daily_quality(*monitor)
    assert len(calls) == 2
    assert_same_rows(installments.read_daily_quality(spark, f"{scratch_dir}/q").collect(), figures(df).drop("paid_month").collect())


def test_card_upsert_keeps_latest_whatever_the_order(spark, scratch_dir):
    schema_ddl = ("sk_id_prev long, sk_id_curr long, months_balance long, amt_balance double, "
                  "snapshot_at timestamp_ntz")
    t0 = dt.datetime(2025, 1, 1)
    rows = [(p, 1, m, float(v), t0 + dt.timedelta(days=v)) for p in range(5) for m in (-2, -1) for v in (1, 9, 4)]
    rows += rows[:3]
    schema = spark.createDataFrame([], schema_ddl).schema
    for i, chunk in enumerate([rows[20:], rows[:10], rows[10:20]]):
        spark.createDataFrame(chunk, schema_ddl).coalesce(1).write.parquet(f"{scratch_dir}/in/b{i}")
    cards.upsert_latest(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/cur", f"{scratch_dir}/ck", schema)
    cards.upsert_latest(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/cur", f"{scratch_dir}/ck", schema)
    got = cards.read_current(spark, f"{scratch_dir}/cur", schema).collect()
    best = {}
    for r in rows:
        k = (r[0], r[2])
        if k not in best or r[4] > best[k][4]:
            best[k] = r
    assert_same_rows(got, list(best.values()))
    assert all(r["amt_balance"] == 9.0 for r in got)

    # A stop while a version is written leaves it without a success mark.
    half = spark.createDataFrame(rows[:1], schema_ddl)
    half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch_dir}/cur/versions/99")
    spark.createDataFrame([(7, 1, -1, 1.0, t0)], schema_ddl).write.parquet(f"{scratch_dir}/in/late")
    cards.upsert_latest(spark, f"{scratch_dir}/in/*", f"{scratch_dir}/cur", f"{scratch_dir}/ck", schema)
    assert cards.read_current(spark, f"{scratch_dir}/cur", schema).count() == len(best) + 1


def test_latest_per_key_is_order_free(spark):
    t = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([(1, -1, 5.0, t), (1, -1, 6.0, t + dt.timedelta(1)), (1, -1, 6.0, t + dt.timedelta(1))],
                               "sk_id_prev long, months_balance long, amt_balance double, snapshot_at timestamp_ntz")
    out = cards.latest_per_key(df.orderBy(F.rand(3))).collect()
    assert len(out) == 1 and out[0]["amt_balance"] == 6.0
