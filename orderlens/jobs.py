"""Jobs: each reads the three raw tables from a folder and returns one result.

A folder holds ``customers``, ``shop_orders`` and ``order_items`` as Parquet
(``<name>.parquet``). Every job takes ``(spark, folder)`` and returns a lazy
DataFrame; jobs that store a table write it under the shared checkpoint
folder (or ``output_dir``) and return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import (
    approx,
    baskets,
    churn,
    distributions,
    history,
    kmeans,
    persons,
    places,
    quality,
    reports,
    rfm,
    rhythm,
    scaling,
    segments,
    sellers,
)
from orderlens.operators.joins import person_totals
from orderlens.paths import fresh_output_dir, materialize
from orderlens.plans.analytics_run import analytics_run as run_all
from orderlens.plans.export import scored_customers, write_customer_export
from orderlens.sources import files
from orderlens.sources.files import read_raw_tables
from orderlens.sources.jdbc import read_jdbc_tables


def _tables(spark: SparkSession, folder: str):
    return read_raw_tables(spark, folder)


def _features_exact(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return rfm.features_exact(t.customers, t.shop_orders, t.order_items)


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.to_features(_features_exact(spark, folder))


def _store(spark: SparkSession, df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    path = output_dir or fresh_output_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# -- features and RFM --------------------------------------------------------


def customer_features(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Flagship: per-person RFM features and risk label, stored as the features table."""
    feats = _features(spark, folder).repartition("customer_unique_id")
    return _store(spark, feats.sortWithinPartitions("customer_unique_id"), "customer_features", output_dir)


def customer_features_view(spark: SparkSession, folder: str) -> DataFrame:
    """The features table as a lazy DataFrame, without storing it."""
    return _features(spark, folder)


def rfm_base(spark, folder):
    t = _tables(spark, folder)
    return rfm.rfm_base(t.customers, t.shop_orders, t.order_items)


def rfm_table(spark, folder):
    t = _tables(spark, folder)
    return rfm.rfm(t.customers, t.shop_orders, t.order_items)


def latest_purchase(spark, folder):
    return rfm.latest_purchase(_tables(spark, folder).shop_orders)


# -- segments ----------------------------------------------------------------


def _person_totals(spark, folder):
    t = _tables(spark, folder)
    return person_totals(t.customers, t.shop_orders, t.order_items)


def value_segments(spark, folder):
    return segments.value_segments(_person_totals(spark, folder))


def value_segment_counts(spark, folder):
    return segments.value_segment_counts(value_segments(spark, folder))


def value_risk_crosstab(spark, folder):
    return segments.value_risk_crosstab(_features_exact(spark, folder))


def risk_segment_counts(spark, folder):
    return segments.risk_segment_counts(_features(spark, folder))


def risk_segment_share(spark, folder):
    return segments.risk_segment_share(_features(spark, folder))


def revenue_by_risk(spark, folder):
    return segments.revenue_by_risk(_features_exact(spark, folder))


def revenue_by_risk_ranked(spark, folder):
    return segments.revenue_by_risk_ranked(_features_exact(spark, folder))


def risk_segment_profile(spark, folder):
    return segments.risk_segment_profile(_features_exact(spark, folder))


def loyal_customers(spark, folder):
    return segments.loyal_customers(_features(spark, folder))


def top_customers(spark, folder):
    return segments.top_customers(_features(spark, folder))


def features_preview(spark, folder):
    return segments.features_preview(_features(spark, folder))


def features_shape(spark, folder):
    return segments.features_shape(_features(spark, folder))


def risk_segments_by_state(spark, folder):
    t = _tables(spark, folder)
    feats = rfm.customer_features(t.customers, t.shop_orders, t.order_items)
    return reports.risk_segments_by_state(t.customers, t.shop_orders, t.order_items, feats)


# -- reports -----------------------------------------------------------------


def total_customers(spark, folder):
    return reports.total_customers(_tables(spark, folder).customers)


def customer_records_by_state(spark, folder):
    return reports.customer_records_by_state(_tables(spark, folder).customers)


def unique_customers_by_state(spark, folder):
    return reports.unique_customers_by_state(_tables(spark, folder).customers)


def orders_by_status(spark, folder):
    return reports.orders_by_status(_tables(spark, folder).shop_orders)


def purchase_timestamp_type(spark, folder):
    return reports.purchase_timestamp_type(_tables(spark, folder).shop_orders)


def customer_orders(spark, folder):
    t = _tables(spark, folder)
    return reports.customer_orders(t.customers, t.shop_orders)


def orders_by_state(spark, folder):
    t = _tables(spark, folder)
    return reports.orders_by_state(t.customers, t.shop_orders)


def customers_vs_orders(spark, folder):
    t = _tables(spark, folder)
    return reports.customers_vs_orders(t.customers, t.shop_orders)


def orders_per_customer(spark, folder):
    t = _tables(spark, folder)
    return reports.orders_per_customer(t.customers, t.shop_orders)


def total_revenue(spark, folder):
    return reports.total_revenue(_tables(spark, folder).order_items)


def order_line_prices(spark, folder):
    t = _tables(spark, folder)
    return reports.order_line_prices(t.shop_orders, t.order_items)


def revenue_by_state(spark, folder):
    t = _tables(spark, folder)
    return reports.revenue_by_state(t.customers, t.shop_orders, t.order_items)


def spend_per_customer(spark, folder):
    return reports.spend_per_customer(_person_totals(spark, folder))


def customers_without_orders(spark, folder):
    t = _tables(spark, folder)
    return reports.customers_without_orders(t.customers, t.shop_orders)


def customer_key_coverage(spark, folder):
    t = _tables(spark, folder)
    return reports.customer_key_coverage(t.customers, t.shop_orders)


def orders_without_customer(spark, folder):
    t = _tables(spark, folder)
    return reports.orders_without_customer(t.customers, t.shop_orders)


def orphan_order_lines(spark, folder):
    t = _tables(spark, folder)
    return reports.orphan_order_lines(t.shop_orders, t.order_items)


def monthly_revenue(spark, folder):
    t = _tables(spark, folder)
    return reports.monthly_revenue(t.customers, t.shop_orders, t.order_items)


def cohort_retention(spark, folder):
    """Buyers per first-purchase month and the share buying again N months later."""
    t = _tables(spark, folder)
    return reports.cohort_retention(t.customers, t.shop_orders, t.order_items)


def revenue_by_status(spark, folder):
    t = _tables(spark, folder)
    return reports.revenue_by_status(t.shop_orders, t.order_items)


# -- products, sellers and persons ---------------------------------------------


def product_affinity(spark, folder):
    """Products that sell together, with their lift over chance."""
    return baskets.product_affinity(_tables(spark, folder).order_items)


def product_suggestions(spark, folder):
    """Up to ten products for each person that sell best with what they own."""
    t = _tables(spark, folder)
    return baskets.product_suggestions(t.customers, t.shop_orders, t.order_items)


def seller_scorecard(spark, folder):
    """Sales, cancellations and punctuality of each seller."""
    t = _tables(spark, folder)
    return sellers.seller_scorecard(t.shop_orders, t.order_items)


def customer_master(spark, folder, output_dir: str | None = None):
    """One clean record per person with their current address, stored."""
    t = _tables(spark, folder)
    stored_order = F.struct("_metadata.file_path", "_metadata.row_index")
    table = persons.customer_master(t.customers.withColumn("position", stored_order), t.shop_orders)
    return _store(spark, table, "customer_master", output_dir)


def city_spelling_groups(spark, folder):
    """Every city of each state with the spelling that its group of similar names uses most."""
    return places.city_spelling_groups(_tables(spark, folder).customers)


# -- what persons did next -----------------------------------------------------


def risk_rule_backtest(spark, folder):
    """How many persons of each risk segment bought again, for every past month's end."""
    t = _tables(spark, folder)
    return history.risk_rule_backtest(t.customers, t.shop_orders, t.order_items)


def late_delivery_effect(spark, folder):
    """How many persons ordered again, by how their first order arrived."""
    t = _tables(spark, folder)
    return history.late_delivery_effect(t.customers, t.shop_orders)


def repeat_purchase_survival(spark, folder):
    """The share of buyers who haven't bought again after each number of days."""
    t = _tables(spark, folder)
    return rhythm.repeat_purchase_survival(t.customers, t.shop_orders)


def order_history_features(spark, folder, output_dir: str | None = None):
    """Every order with what was known about its buyer when it was placed, stored."""
    t = _tables(spark, folder)
    table = rhythm.order_history_features(t.customers, t.shop_orders, t.order_items)
    return _store(spark, table, "order_history_features", output_dir)


def churn_forecast(spark, folder):
    """The probability that a person stays away, from a model trained on the past."""
    t = _tables(spark, folder)
    return history.churn_forecast(t.customers, t.shop_orders, t.order_items)


# -- scans and typed loads ---------------------------------------------------


def table_scan_customers(spark, folder):
    return _tables(spark, folder).customers


def table_scan_shop_orders(spark, folder):
    return _tables(spark, folder).shop_orders


def table_scan_order_items(spark, folder):
    return _tables(spark, folder).order_items


def load_customers(spark, folder, output_dir: str | None = None):
    """Typed customer table, stored; every row kept unchanged."""
    return _store(spark, files.load_customers(_tables(spark, folder).customers), "customers", output_dir)


def load_order_items(spark, folder, output_dir: str | None = None):
    """Typed order lines with exact decimal money, stored."""
    return _store(spark, files.load_order_items(_tables(spark, folder).order_items), "order_items", output_dir)


def load_shop_orders(spark, folder, output_dir: str | None = None):
    """Typed orders with parsed times, stored; malformed rows are left out."""
    return _store(spark, files.load_shop_orders(_tables(spark, folder).shop_orders), "shop_orders", output_dir)


def shop_orders_quarantine(spark, folder, output_dir: str | None = None):
    """Order rows with malformed time text, one row per bad column, stored."""
    q = files.shop_orders_quarantine(_tables(spark, folder).shop_orders)
    return _store(spark, q, "shop_orders_quarantine", output_dir)


def orders_retyped(spark, folder, strict=False):
    return files.orders_retyped(files.read_delivered_orders(spark, folder), strict)


# -- data quality ------------------------------------------------------------


def table_quality_report(spark, folder):
    t = _tables(spark, folder)
    return quality.table_quality_report(t.customers, t.shop_orders, t.order_items)


# -- distributions -----------------------------------------------------------


def recency_histogram(spark, folder):
    return distributions.recency_histogram(rfm.to_features(_features_exact_checkpointed(spark, folder)))


def frequency_box_stats(spark, folder):
    return distributions.frequency_box_stats(rfm.to_features(_features_exact_checkpointed(spark, folder)))


def frequency_monetary_density(spark, folder):
    return distributions.frequency_monetary_density(_features_exact_checkpointed(spark, folder))


def recency_frequency_density(spark, folder):
    return distributions.recency_frequency_density(_features(spark, folder))


def feature_correlation(spark, folder):
    return distributions.feature_correlation(_features_exact(spark, folder))


def monetary_quartiles_approx(spark, folder):
    return approx.monetary_quartiles_approx(_features(spark, folder))


def approx_total_customers(spark, folder):
    return approx.approx_total_customers(_tables(spark, folder).customers)


def approx_unique_customers_by_state(spark, folder):
    return approx.approx_unique_customers_by_state(_tables(spark, folder).customers)


# -- clustering --------------------------------------------------------------


def _features_exact_checkpointed(spark, folder) -> DataFrame:
    """Features computed once and written to the shared folder; iterative model
    jobs reuse them instead of re-running the joins."""
    return materialize(_features_exact(spark, folder), "person-features")


def scaled_features(spark, folder):
    return scaling.scaled_features(_features_exact_checkpointed(spark, folder))


def _reproducible(spark, folder) -> DataFrame:
    fx = _features_exact_checkpointed(spark, folder)
    return kmeans.with_reproducible_cluster(fx, kmeans.fit_reproducible(fx))


def customer_clusters_reproducible(spark, folder):
    return kmeans.cluster_assignments(_reproducible(spark, folder))


def kmeans_cost(spark, folder):
    return kmeans.kmeans_cost(_reproducible(spark, folder))


def cluster_sizes(spark, folder):
    return kmeans.cluster_sizes(_reproducible(spark, folder))


def cluster_profile(spark, folder):
    return kmeans.cluster_profile(_reproducible(spark, folder))


def cluster_risk_crosstab(spark, folder):
    return kmeans.cluster_risk_crosstab(_reproducible(spark, folder))


def cluster_density(spark, folder):
    return kmeans.cluster_density(_reproducible(spark, folder))


def customer_clusters(spark, folder):
    """MLlib K-Means (k=3, seed 42), refined to a converged Lloyd solution."""
    fx = _features_exact_checkpointed(spark, folder)
    return kmeans.cluster_assignments(kmeans.with_mllib_cluster(fx, kmeans.fit_mllib(fx)))


# -- churn -------------------------------------------------------------------


def _split(spark, folder) -> DataFrame:
    fx = _features_exact_checkpointed(spark, folder)
    return churn.with_split(rfm.to_features(fx))


def churn_labels(spark, folder):
    return churn.churn_labels(_features(spark, folder))


def churn_split(spark, folder):
    return _split(spark, folder).select("customer_unique_id", "split")


def churn_coefficients(spark, folder):
    return churn.churn_coefficients(spark, churn.fit_churn_model(_split(spark, folder)))


def churn_predictions(spark, folder):
    split = _split(spark, folder)
    return churn.churn_predictions(split, churn.fit_churn_model(split))


def churn_accuracy(spark, folder):
    return churn.churn_accuracy(churn_predictions(spark, folder))


def churn_confusion_matrix(spark, folder):
    return churn.churn_confusion_matrix(churn_predictions(spark, folder))


# -- export and the full run -------------------------------------------------


def customer_export(spark, folder, output_dir: str | None = None):
    """Scored customers written as a CSV folder, read back and verified."""
    fx = _features_exact_checkpointed(spark, folder)
    path = output_dir or fresh_output_dir(spark, "customer_export")
    return write_customer_export(scored_customers(fx, kmeans.fit_reproducible(fx)), path)


def analytics_run(spark, folder, output_dir: str | None = None):
    """Every stored result of the analysis, resumable; one row per output."""
    return run_all(spark, folder, output_dir or fresh_output_dir(spark, "analytics_run"))


def customer_features_from_jdbc(spark, url: str, properties: dict, slices: dict | None = None, table_names: dict | None = None):
    """Per-person features with the three tables read through a JDBC connection.

    ``url`` and ``properties`` (user, password, driver) come from the caller;
    ``slices`` maps a table name to WHERE clauses read in parallel (see
    :func:`orderlens.sources.jdbc.hash_slice_predicates`).
    """
    t = read_jdbc_tables(spark, url, properties, table_names, slices)
    return rfm.customer_features(t.customers, t.shop_orders, t.order_items)
