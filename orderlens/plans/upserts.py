"""Batch merges into stored tables, each applied exactly once.

* ``upsert_batch``: a keyed table (customers by customer_id, orders by
  order_id). A batch row replaces the stored row with the same key; within one
  batch the last row in arrival order wins. Rows with a null key are set aside.
* ``append_batch``: an append-only table (order lines). Each batch is stored
  once; a re-delivered batch adds nothing. Rows are never deduplicated.

Every applied batch is recorded in the table's ledger, so applying it again
is skipped. The keyed table is stored in hash buckets of its key, and a batch
writes new versions of only the buckets its keys fall in: their stored rows minus
the batch's keys (an anti join, partitioned on the key) plus the batch's latest
rows. No stored bucket is ever changed, and a new version counts once the ledger
names its batch, so a job that stops at any point loses nothing. The latest row per key is found with ``max_by`` over the
arrival position, an aggregate that combines map-side, so a key repeated many
times in one batch never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.paths import fresh_output_dir, remove_own
from orderlens.plans.ledger import Ledger, make_folder, step_path, subfolders


def latest_rows(batch: DataFrame, key: str, position: str) -> DataFrame:
    """One row per non-null key: the one with the largest arrival position."""
    cols = [c for c in batch.columns if c != position]
    latest = (
        batch.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(position)).alias("r"))
    )
    return latest.select(*[F.col("r")[c].alias(c) for c in cols])


DEFAULT_BUCKETS = 64


def key_bucket(key: str, buckets: int) -> Column:
    """Stable hash bucket of a key (null keys share one bucket)."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _stored_buckets(spark: SparkSession, root: str) -> int | None:
    """The number of buckets that the table was created with, None for a new table."""
    return next((int(name.split("=")[1]) for name in subfolders(spark, f"{root}/_buckets")), None)


def _current_buckets(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of the newest recorded version of each bucket."""
    current = {}
    for seq, _ in Ledger(spark, root).entries():
        version = step_path(root, seq)
        for name in subfolders(spark, version):
            if name.startswith("bucket="):
                current[int(name.split("=")[1])] = f"{version}/{name}"
    return current


def read_keyed(spark: SparkSession, root: str, schema) -> DataFrame:
    """The current keyed table (all buckets)."""
    folders = _current_buckets(spark, root).values()
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def upsert_batch(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    batch_id: str,
    key: str,
    position: str,
    buckets: int = DEFAULT_BUCKETS,
) -> bool:
    """Merge one batch into the keyed table at ``root``; False if already applied.

    ``buckets`` is the number of buckets of a new table; a stored one keeps its own.
    Only the buckets that the batch's keys fall in are read, merged and written to a
    folder of this step. Leftovers of a step that was interrupted are written over.
    """
    ledger = Ledger(spark, root)
    if ledger.has(batch_id):
        return False
    cols = [c for c in batch.columns if c != position]
    schema = batch.select(*cols).schema
    seq = ledger.next_seq()
    stored = _stored_buckets(spark, root)
    if stored is None:
        make_folder(spark, f"{root}/_buckets/n={buckets}")
    bucket = key_bucket(key, stored or buckets)
    stage = fresh_output_dir(spark, "upsert-stage")
    latest_rows(batch, key, position).withColumn("bucket", bucket).write.mode("overwrite").parquet(stage)
    fresh = spark.read.parquet(stage)
    # At most as many values as there are buckets reach the driver.
    touched = {r[0] for r in fresh.select("bucket").distinct().collect()}
    if touched:
        folders = [f for b, f in _current_buckets(spark, root).items() if b in touched]
        current = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
        kept = current.join(fresh.select(key), key, "left_anti").select(*cols)
        merged = kept.withColumn("bucket", bucket).unionByName(fresh.select(*cols, "bucket"))
        merged.write.mode("overwrite").partitionBy("bucket").parquet(step_path(root, seq))
    remove_own(spark, stage)
    batch.where(F.col(key).isNull()).select(*cols).write.mode("overwrite").parquet(
        f"{root}/_rejected/v={seq:06d}"
    )
    ledger.record(seq, batch_id)
    return True


def append_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: str) -> bool:
    """Store one batch of an append-only table; False if it was stored before."""
    ledger = Ledger(spark, root)
    if ledger.has(batch_id):
        return False
    seq = ledger.next_seq()
    batch.write.mode("overwrite").parquet(step_path(root, seq))
    ledger.record(seq, batch_id)
    return True


def read_appended(spark: SparkSession, root: str, schema, extra_paths: tuple[str, ...] = ()) -> DataFrame:
    """Every committed batch of an append-only table (plus uncommitted paths given)."""
    paths = [step_path(root, s) for s, _ in Ledger(spark, root).entries()] + list(extra_paths)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
