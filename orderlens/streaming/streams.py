"""Streaming jobs over orders and order lines arriving as files.

Progress is kept in each query's checkpoint; stopping and restarting a query
with the same checkpoint and output folders resumes after the last finished
micro-batch. Every sink is idempotent per micro-batch id (see
:mod:`orderlens.plans.ledger`), so a batch that Spark re-runs after a failure
is never counted twice.

* ``start_orders_by_status_stream``: a stateful streaming aggregation (the
  state store holds one count per status); each micro-batch's complete result
  is written as its own version.
* ``start_customer_features_stream`` and ``start_revenue_by_state_stream``:
  orders and lines are read as two file streams, tagged and unioned into one
  stream so both sides of a micro-batch are merged together, then folded into
  an incremental store. The customers table is read again at every start and
  in every micro-batch, and rows added to it since are merged too. Lines that
  arrive before their order, and orders before their customer record, join
  once both sides are stored.

An output folder belongs to one checkpoint: batch numbers of another one would
name batches that are already stored, so a mismatch is refused.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens import schemas
from orderlens.plans.incremental import FeatureStore, StateRevenueStore
from orderlens.plans.ledger import Ledger, make_folder, step_path, subfolders

_ORDER_COLS = schemas.SHOP_ORDERS.fieldNames()
_ITEM_ONLY = [f for f in schemas.ORDER_ITEMS.fields if f.name != "order_id"]


def _read(spark: SparkSession, path: str, schema, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)


def _tagged_stream(spark: SparkSession, orders_path: str, items_path: str, max_files: int) -> DataFrame:
    orders = _read(spark, orders_path, schemas.SHOP_ORDERS, max_files)
    items = _read(spark, items_path, schemas.ORDER_ITEMS, max_files)
    o = orders.select(
        F.lit("o").alias("kind"),
        *[F.col(c) for c in _ORDER_COLS],
        *[F.lit(None).cast(f.dataType).alias(f"item_{f.name}") for f in _ITEM_ONLY],
    )
    i = items.select(
        F.lit("i").alias("kind"),
        F.col("order_id"),
        *[F.lit(None).cast("string").alias(c) for c in _ORDER_COLS if c != "order_id"],
        *[F.col(f.name).alias(f"item_{f.name}") for f in _ITEM_ONLY],
    )
    return o.unionByName(i)


def _untag(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    orders = batch.where(F.col("kind") == "o").select(*_ORDER_COLS)
    items = batch.where(F.col("kind") == "i").select(
        "order_id", *[F.col(f"item_{f.name}").alias(f.name) for f in _ITEM_ONLY]
    )
    return orders, items


def tie_to_checkpoint(spark: SparkSession, output_root: str, checkpoint: str) -> None:
    """Mark a new output folder and a new checkpoint as a pair; raise if they belong to others."""
    output_mark, checkpoint_mark = f"{output_root}/_stream", f"{checkpoint}/output"
    output_id = next(iter(subfolders(spark, output_mark)), None)
    checkpoint_id = next(iter(subfolders(spark, checkpoint_mark)), None)
    is_new = not Ledger(spark, output_root).entries() and "offsets" not in subfolders(spark, checkpoint)
    ids = {output_id, checkpoint_id}
    if len(ids - {None}) > 1 or (None in ids and not is_new):
        raise ValueError(f"{output_root} and the checkpoint {checkpoint} belong to different streams")
    shared_id = output_id or checkpoint_id or uuid.uuid4().hex
    make_folder(spark, f"{output_mark}/{shared_id}")
    make_folder(spark, f"{checkpoint_mark}/{shared_id}")


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    w = stream.writeStream.queryName(name).foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def _start_merging(
    store: FeatureStore | StateRevenueStore,
    customers_path: str,
    orders_path: str,
    items_path: str,
    checkpoint: str,
    max_files: int,
    available_now: bool,
    name: str,
) -> StreamingQuery:
    """Merge new customer rows now, then every micro-batch with the customer rows new by then."""
    spark = store.spark
    tie_to_checkpoint(spark, store.root, checkpoint)

    def new_customers() -> DataFrame | None:
        # read anew, so that files added to the table are seen
        return store.new_customers(spark.read.schema(schemas.CUSTOMERS).parquet(customers_path))

    def handle(batch: DataFrame, batch_id: int) -> None:
        orders, items = _untag(batch)
        store.merge(f"stream-{batch_id}", new_customers(), orders, items)

    if (added := new_customers()) is not None:
        store.merge(f"customers-{store.ledger.next_seq()}", added)
    return _start(_tagged_stream(spark, orders_path, items_path, max_files), handle, checkpoint, available_now, name)


def start_customer_features_stream(
    spark: SparkSession,
    customers_path: str,
    orders_path: str,
    items_path: str,
    state_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Per-person features maintained from streams of orders and lines.

    ``customers_path`` is a table that rows may be added to at any time. The
    current features are ``FeatureStore(spark, state_root).features()``.
    """
    return _start_merging(
        FeatureStore(spark, state_root), customers_path, orders_path, items_path,
        checkpoint, max_files_per_trigger, available_now, "customer_features_stream",
    )


def start_revenue_by_state_stream(
    spark: SparkSession,
    customers_path: str,
    orders_path: str,
    items_path: str,
    state_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Revenue per customer state maintained from streams of orders and lines.

    ``customers_path`` is a table that rows may be added to at any time. Current
    totals: ``StateRevenueStore(spark, state_root).revenue_by_state()``.
    """
    return _start_merging(
        StateRevenueStore(spark, state_root), customers_path, orders_path, items_path,
        checkpoint, max_files_per_trigger, available_now, "revenue_by_state_stream",
    )


def start_orders_by_status_stream(
    spark: SparkSession,
    orders_path: str,
    output_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Order counts per status as a stateful streaming aggregation."""
    tie_to_checkpoint(spark, output_root, checkpoint)
    counts = (
        _read(spark, orders_path, schemas.SHOP_ORDERS, max_files_per_trigger)
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("total_orders"))
    )
    ledger = Ledger(spark, output_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if ledger.has(f"batch-{batch_id}"):
            return
        batch.write.mode("overwrite").parquet(step_path(output_root, batch_id))
        ledger.record(batch_id, f"batch-{batch_id}")

    w = (
        counts.writeStream.queryName("orders_by_status_stream")
        .outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def latest_status_counts(spark: SparkSession, output_root: str) -> DataFrame:
    seq = Ledger(spark, output_root).latest_seq()
    if seq is None:
        return spark.createDataFrame([], "order_status string, total_orders bigint")
    return spark.read.parquet(step_path(output_root, seq))
