"""Streams over files that arrive between runs, against the batch results.

All rows are made up for the tests.
"""

import pytest

from orderlens import schemas
from orderlens.operators import joins, reports, rfm
from orderlens.plans.incremental import FeatureStore, StateRevenueStore
from orderlens.streaming import start_customer_features_stream, start_revenue_by_state_stream
from tests.conftest import normalise
from tests.fixtures import CUSTOMERS, ITEMS, ORDERS, edge_tables

TABLES = {"customers": CUSTOMERS, "shop_orders": ORDERS, "order_items": ITEMS}


def _arrive(spark, root, **rows):
    for name, added in rows.items():
        frame = spark.createDataFrame(added, schemas.RAW_SCHEMAS[name]).coalesce(1)
        frame.write.mode("append").parquet(f"{root}/{name}")


@pytest.mark.parametrize(
    "start, store, current, batch",
    [
        (start_customer_features_stream, FeatureStore, "features", rfm.customer_features),
        (start_revenue_by_state_stream, StateRevenueStore, "revenue_by_state", reports.revenue_by_state),
    ],
)
def test_customers_added_between_runs_count(spark, tmp_path, start, store, current, batch):
    def run(checkpoint="checkpoint"):
        paths = [f"{tmp_path}/{name}" for name in (*TABLES, "state", checkpoint)]
        start(spark, *paths, max_files_per_trigger=10).awaitTermination()

    _arrive(spark, tmp_path, customers=CUSTOMERS[:3], shop_orders=ORDERS[:6], order_items=ITEMS)
    run()
    _arrive(spark, tmp_path, customers=CUSTOMERS[3:6])
    run()  # customers alone
    # the last row repeats one that is stored already
    _arrive(spark, tmp_path, customers=[*CUSTOMERS[6:], CUSTOMERS[0]], shop_orders=ORDERS[6:])
    run()
    run()  # nothing new
    tables = [spark.read.parquet(f"{tmp_path}/{name}") for name in TABLES]
    assert normalise(getattr(store(spark, str(tmp_path / "state")), current)().collect()) == normalise(
        batch(*tables).collect()
    )
    with pytest.raises(ValueError, match="different streams"):
        run("another-checkpoint")


def test_an_order_that_repeats_very_often_is_one_row_before_the_join(spark):
    t = edge_tables(spark)
    hot = t.shop_orders.where("order_id = 'o02'").crossJoin(spark.range(5000)).drop("id")
    lines = joins.joined_lines(t.customers, t.shop_orders.unionByName(hot), t.order_items)
    row = lines.where("order_id = 'o02'").collect()
    assert [(r.n_lines, r.price_sum, r.freight_sum) for r in row] == [(5001, 5001 * 1500, 5001 * 10)]
