"""Incremental stores give the same results as full runs over all merged rows.

Batches arrive in awkward orders: lines before their order, orders before
their customer record, repeated rows split across batches, and rows with null
keys. All rows are made up for the tests.
"""

from orderlens import schemas
from orderlens.functions.keysets import key_bitmap, rows_marked
from orderlens.operators import reports, rfm
from orderlens.plans import incremental
from orderlens.plans.incremental import FeatureStore, StateRevenueStore
from tests.conftest import normalise
from tests.fixtures import CUSTOMERS, ITEMS, ORDERS, _i, _o

EXTRA_CUSTOMERS = [CUSTOMERS[3], (None, "u8", 1004, "alpha", "AA")]
EXTRA_ORDERS = [ORDERS[6], _o("o11", None, "delivered", "2018-07-07 07:00:00")]
EXTRA_ITEMS = [ITEMS[4], _i(None, 1, "p9", "s1", 5.00), _i("o11", 1, "p9", "s1", 6.00)]

# Batch k takes the k-th share of each table; the first batch holds only lines
# (all of them arrive before their orders), the second only orders.
BATCHES = [
    {"order_items": ITEMS[:8]},
    {"shop_orders": ORDERS[:6] + EXTRA_ORDERS[:1]},
    {"customers": CUSTOMERS[:5], "shop_orders": ORDERS[6:] + EXTRA_ORDERS[1:], "order_items": EXTRA_ITEMS[:2]},
    {"customers": CUSTOMERS[5:] + EXTRA_CUSTOMERS, "order_items": ITEMS[8:] + EXTRA_ITEMS[2:]},
]


def _frames(spark, batch):
    return {name: spark.createDataFrame(rows, schemas.RAW_SCHEMAS[name]) for name, rows in batch.items()}


def _all_tables(spark):
    rows = {name: [] for name in schemas.RAW_SCHEMAS}
    for b in BATCHES:
        for name, r in b.items():
            rows[name].extend(r)
    return _frames(spark, rows)


def test_feature_store_matches_full_features(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path / "features"))
    for k, b in enumerate(BATCHES):
        assert store.merge(f"b{k}", **_frames(spark, b))
    assert not store.merge("b1", **_frames(spark, BATCHES[1]))
    t = _all_tables(spark)
    want = rfm.customer_features(t["customers"], t["shop_orders"], t["order_items"])
    got = store.features()
    assert got.columns == want.columns
    assert normalise(got.collect()) == normalise(want.collect())


def test_state_revenue_store_matches_full_report(spark, tmp_path):
    store = StateRevenueStore(spark, str(tmp_path / "revenue"))
    for k, b in enumerate(BATCHES):
        assert store.merge(f"b{k}", **_frames(spark, b))
    assert not store.merge("b3", **_frames(spark, BATCHES[3]))
    t = _all_tables(spark)
    want = reports.revenue_by_state(t["customers"], t["shop_orders"], t["order_items"])
    assert normalise(store.revenue_by_state().collect()) == normalise(want.collect())


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_step_drops_untouched_rows_before_any_shuffle(spark, tmp_path, monkeypatch):
    plans, person_totals = [], incremental.person_totals

    def totals(*tables):
        plans.extend(map(_plan, tables))
        return person_totals(*tables)

    monkeypatch.setattr(incremental, "person_totals", totals)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if all tables were large
    try:
        store = FeatureStore(spark, str(tmp_path / "features"))
        for k, b in enumerate(BATCHES[2:]):
            store.merge(f"b{k}", **_frames(spark, b))
    finally:
        spark.conf.set(threshold, before)
    assert len(plans) == 6
    assert not any(f"hashpartitioning({key}" in plan for plan in plans for key in ("customer", "order_id"))


def test_rows_of_a_set_of_keys_and_all_others(spark):
    rows = spark.range(3000).selectExpr("id", "if(id % 7 = 0, null, concat('k', id % 1000)) AS key")
    bitmap = key_bitmap(rows.where("id < 200").select("key"))
    inside, outside = ([r.id for r in rows_marked(rows, "key", bitmap, m).collect()] for m in (True, False))
    assert sorted(inside + outside) == list(range(3000))
    wanted = {k for k in range(3000) if k % 7 == 0 or (k % 1000 < 200 and (k % 1000) % 7)}
    assert wanted <= set(inside) and len(inside) < len(wanted) + 100


def test_new_customers_are_found_without_reading_a_merged_step_twice(spark, tmp_path, monkeypatch):
    read, sums = [], incremental._sums

    def noted(rows):
        read.extend(sorted({f.split("/")[-2] for f in rows.inputFiles()}))
        return sums(rows)

    def table(rows):
        return spark.createDataFrame(rows, schemas.CUSTOMERS)

    monkeypatch.setattr(incremental, "_sums", noted)
    nameless = (None, None, None, None, None)
    first, more = [*CUSTOMERS[:3], CUSTOMERS[0], nameless], [CUSTOMERS[4], nameless]
    store = FeatureStore(spark, str(tmp_path / "features"))
    assert store.new_customers(table([])) is None
    assert store.new_customers(table(first)).count() == 5
    store.merge("a", customers=table(first))
    assert store.new_customers(table(first)) is None
    assert store.new_customers(table(first + more)).count() == 2
    store.merge("b", customers=table(more))
    assert store.new_customers(table(more + first)) is None
    assert store.new_customers(table(first + more + more)).count() == 2
    assert read == ["v=000000", "v=000001"]
    assert FeatureStore(spark, store.root).new_customers(table(first + more)) is None
