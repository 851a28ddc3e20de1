"""The whole analysis in one resumable run.

From the three raw tables the run writes, each to its own named folder under
``output_root``: the quality report, the typed tables and the quarantined
order rows, the features table, value segments, reproducible clusters, churn
predictions, and last the CSV export. Each finished output is recorded in the
run's ledger; a run that stopped part-way and is started again with the same
parameters skips what is recorded and redoes the rest, and a run started after
a finished one changes nothing.

Per-person totals are computed once into a work table and every later output
reads them, so the joins run once per run rather than once per output. Rows are
counted while they are written; only outputs of an earlier run are read to be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import churn, kmeans, quality, rfm, segments
from orderlens.plans.export import read_customer_export, scored_customers, write_customer_export
from orderlens.plans.ledger import Ledger
from orderlens.sources import files
from orderlens.sources.files import read_raw_tables

OUTPUTS = (
    "table_quality_report",
    "load_customers",
    "load_shop_orders",
    "shop_orders_quarantine",
    "load_order_items",
    "customer_features",
    "value_segments",
    "customer_clusters_reproducible",
    "churn_predictions",
    "customer_export",
)
_WORK = "_work_person_features"


def _stored_rows(spark: SparkSession, path: str, name: str) -> int:
    stored = read_customer_export(spark, path) if name == "customer_export" else spark.read.parquet(path)
    return stored.count()


def analytics_run(spark: SparkSession, source_dir: str, output_root: str) -> DataFrame:
    """Run every output not yet finished; return output_name, row_count for all."""
    root = output_root.rstrip("/")
    ledger = Ledger(spark, root)
    t = read_raw_tables(spark, source_dir)  # fixed schemas are checked here, before anything runs

    def path(name: str) -> str:
        return f"{root}/{name}"

    def done(name: str) -> bool:
        return ledger.has(name)

    def finish(name: str) -> None:
        ledger.record(ledger.next_seq(), name)

    written: dict[str, int] = {}

    def parquet_step(name: str, build) -> None:
        if not done(name):
            seen = Observation()
            build().observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path(name))
            written[name] = seen.get["rows"]
            finish(name)

    parquet_step("table_quality_report", lambda: quality.table_quality_report(t.customers, t.shop_orders, t.order_items))
    parquet_step("load_customers", lambda: files.load_customers(t.customers))
    parquet_step("load_shop_orders", lambda: files.load_shop_orders(t.shop_orders))
    parquet_step("shop_orders_quarantine", lambda: files.shop_orders_quarantine(t.shop_orders))
    parquet_step("load_order_items", lambda: files.load_order_items(t.order_items))
    parquet_step(_WORK, lambda: rfm.features_exact(t.customers, t.shop_orders, t.order_items))

    fx = spark.read.parquet(path(_WORK))
    parquet_step("customer_features", lambda: rfm.to_features(fx))
    parquet_step(
        "value_segments",
        lambda: segments.value_segments(fx.select("customer_unique_id", "n_lines", "monetary_exact")),
    )

    centroids = None
    if not (done("customer_clusters_reproducible") and done("customer_export")):
        centroids = kmeans.fit_reproducible(fx)
    parquet_step(
        "customer_clusters_reproducible",
        lambda: kmeans.cluster_assignments(kmeans.with_reproducible_cluster(fx, centroids)),
    )

    def predictions() -> DataFrame:
        split = churn.with_split(rfm.to_features(fx))
        return churn.churn_predictions(split, churn.fit_churn_model(split))

    parquet_step("churn_predictions", predictions)

    if not done("customer_export"):
        write_customer_export(scored_customers(fx, centroids), path("customer_export"))
        finish("customer_export")

    counts = [(name, written[name] if name in written else _stored_rows(spark, path(name), name)) for name in OUTPUTS]
    return spark.createDataFrame(counts, "output_name string, row_count bigint").select(
        "output_name", F.col("row_count").cast("long")
    )
