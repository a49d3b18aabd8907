"""Upsert of monthly card balance snapshots into a current table.

The current table holds one row per (card, month): the snapshot with the
latest ``snapshot_at``.  Taking the latest snapshot is idempotent and
order-free.  A micro-batch therefore only adds its own latest rows as a change
set, without reading or rewriting the table.  When the stream has been drained,
the table and the changes since are merged into a new version.  A change set or
version counts only once it is complete, and neither is ever altered, so a stop
at any moment loses nothing and a replayed batch writes the same change set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.functions.expressions import qcol
from tablewise.functions.storage import complete_outputs

KEY = ("sk_id_prev", "months_balance")


def latest_per_key(rows: DataFrame, key=KEY, version: str = "snapshot_at") -> DataFrame:
    """One row per key: the greatest ``version``; exact repeats collapse.

    A max over a struct led by the version is algebraic, so each task folds
    its rows per key before the shuffle.
    """
    others = [c for c in rows.columns if c not in key and c != version]
    latest = rows.groupBy(*[qcol(k) for k in key]).agg(
        F.max(F.struct(qcol(version), *[qcol(c) for c in others])).alias("r"))
    return latest.select(*[qcol(k) for k in key], "r.*").select(*[qcol(c) for c in rows.columns])


def upsert_latest(spark: SparkSession, source: str, current: str, checkpoint: str, schema: T.StructType,
                  files_per_batch: int = 1) -> None:
    """Stream ``source`` into the current table at ``current``.

    Every version holds the whole table; earlier ones stay for readers that
    still use them until the table's owner removes them.
    """
    def add_changes(batch: DataFrame, batch_id: int) -> None:
        latest_per_key(batch).write.mode("overwrite").parquet(f"{current}/changes/{batch_id}")

    query = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
        .writeStream.foreachBatch(add_changes).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    _, changes = _state(spark, current)
    if changes:
        read_current(spark, current, schema).write.mode("overwrite").parquet(f"{current}/versions/{max(changes)}")


def _state(spark: SparkSession, current: str) -> tuple[list[int], list[int]]:
    """The newest version, if any, named by its last batch, and the batches since."""
    versions = sorted(complete_outputs(spark, f"{current}/versions"))[-1:]
    changes = complete_outputs(spark, f"{current}/changes")
    return versions, [b for b in changes if not versions or b > versions[0]]


def read_current(spark: SparkSession, current: str, schema: T.StructType) -> DataFrame:
    """The current table, with changes that no version holds yet."""
    versions, changes = _state(spark, current)
    rows = spark.read.schema(schema).parquet(
        *[f"{current}/versions/{v}" for v in versions], *[f"{current}/changes/{b}" for b in changes])
    return latest_per_key(rows) if changes else rows
