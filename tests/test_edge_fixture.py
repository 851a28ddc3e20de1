"""Hand-computed results on the edge fixture."""

import datetime

import pytest

from orderlens.operators import joins, reports, rfm, segments
from tests.fixtures import edge_tables


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


@pytest.fixture(scope="module")
def feats(t):
    return {r["customer_unique_id"]: r for r in rfm.customer_features(t.customers, t.shop_orders, t.order_items).collect()}


def test_person_features(feats):
    assert set(feats) == {"u1", "u2", "u3", "u4", "u7"}
    expect = {
        "u1": (3, 4000.01, 1, "Low Risk"),
        "u2": (1, 4000.00, 180, "Medium Risk"),
        "u3": (1, 1500.00, 181, "High Risk"),
        "u4": (2, 1499.99, 30, "Medium Risk"),
        "u7": (1, None, None, "Low Risk"),
    }
    for uid, (freq, money, rec, risk) in expect.items():
        r = feats[uid]
        assert (r["frequency"], r["monetary"], r["recency_days"], r["risk_segment"]) == (freq, money, rec, risk)


def test_value_segments(t):
    totals = joins.person_totals(t.customers, t.shop_orders, t.order_items)
    got = {r["customer_unique_id"]: (r["frequency"], r["customer_segment"]) for r in segments.value_segments(totals).collect()}
    assert got == {
        "u1": (3, "High Value"),
        "u2": (3, "Medium Value"),
        "u3": (1, "Medium Value"),
        "u4": (2, "Low Value"),
        "u7": (1, "Low Value"),
    }
    counts = segments.value_segment_counts(segments.value_segments(totals)).first()
    assert tuple(counts) == (1, 2, 2)


def test_reports(t):
    c, o, i = t.customers, t.shop_orders, t.order_items
    assert reports.total_customers(c).first()[0] == 7
    assert {r[0]: r[1] for r in reports.customer_records_by_state(c).collect()} == {"AA": 4, "BB": 2, "CC": 2, None: 1}
    assert {r[0]: r[1] for r in reports.unique_customers_by_state(c).collect()} == {"AA": 3, "BB": 2, "CC": 2, None: 1}
    assert {r[0]: r[1] for r in reports.orders_by_status(o).collect()} == {
        "delivered": 6, "canceled": 2, "created": 1, "shipped": 1}
    assert {r[0]: r[1] for r in reports.orders_by_state(c, o).collect()} == {"AA": 4, "BB": 2, "CC": 2, None: 1}
    assert tuple(reports.customers_vs_orders(c, o).first()) == (6, 9)
    assert {r[0]: r[1] for r in reports.orders_per_customer(c, o).collect()} == {
        "u1": 3, "u4": 2, "u2": 1, "u3": 1, "u6": 1, "u7": 1}
    assert reports.total_revenue(i).first()[0] == pytest.approx(11100.00)
    assert reports.order_line_prices(o, i).count() == 11
    rev = {r[0]: r[1] for r in reports.revenue_by_state(c, o, i).collect()}
    assert rev == {None: None, "AA": 6500.01, "BB": 3000.00, "CC": 1499.99}
    assert rfm.latest_purchase(o).first()[0] == datetime.datetime(2018, 10, 1, 0, 0, 1)
    assert reports.customers_without_orders(c, o).first()[0] == 1
    assert tuple(reports.customer_key_coverage(c, o).first()) == (9, 9)


def test_segment_summaries(t):
    fx = rfm.features_exact(t.customers, t.shop_orders, t.order_items)
    f = rfm.to_features(fx)
    assert {r[0]: r[1] for r in segments.risk_segment_counts(f).collect()} == {
        "High Risk": 1, "Medium Risk": 2, "Low Risk": 2}
    assert sorted(r["customer_unique_id"] for r in segments.loyal_customers(f).collect()) == ["u1", "u7"]
    assert {r[0]: r[1] for r in segments.revenue_by_risk(fx).collect()} == {
        "High Risk": 1500.00, "Low Risk": 4000.01, "Medium Risk": 5499.99}
    prof = {r[0]: tuple(r[1:]) for r in segments.risk_segment_profile(fx).collect()}
    assert prof["High Risk"] == (1500.0, 1.0, 181.0)
    assert prof["Low Risk"] == (4000.01, 2.0, 1.0)
    assert prof["Medium Risk"] == pytest.approx((2749.995, 1.5, 105.0))
    share = {r[0]: r[1] for r in segments.risk_segment_share(f).collect()}
    assert sum(share.values()) == pytest.approx(100.0)


def test_null_order_id_counts_as_without_orders(spark):
    from orderlens import schemas

    # Made-up rows: record c1 is matched only by an order row whose order_id is null.
    c = spark.createDataFrame([("c1", "u1", None, None, "AA"), (None, "u2", None, None, "AA")], schemas.CUSTOMERS)
    o = spark.createDataFrame([(None, "c1", "created", None, None, None, None, None)], schemas.SHOP_ORDERS)
    assert reports.customers_without_orders(c, o).first()[0] == 2


def test_empty_tables(spark):
    from orderlens import schemas

    c = spark.createDataFrame([], schemas.CUSTOMERS)
    o = spark.createDataFrame([], schemas.SHOP_ORDERS)
    i = spark.createDataFrame([], schemas.ORDER_ITEMS)
    assert reports.total_customers(c).first()[0] == 0
    assert reports.total_revenue(i).first()[0] is None
    assert reports.customers_without_orders(c, o).first()[0] == 0
    assert rfm.customer_features(c, o, i).count() == 0


def test_cohort_retention(spark, t):
    from orderlens import schemas
    from tests.fixtures import _i, _o

    # Made-up extra rows: u2 buys again a month later, and u1 buys twice in
    # its first month (it still counts once there).
    orders = t.shop_orders.unionByName(
        spark.createDataFrame(
            [_o("o12", "c04", "delivered", "2018-05-02 08:00:00"), _o("o13", "c03", "delivered", "2018-01-20 08:00:00")],
            schemas.SHOP_ORDERS,
        )
    )
    items = t.order_items.unionByName(
        spark.createDataFrame([_i("o12", 1, "p1", "s1", 10.0), _i("o13", 1, "p1", "s1", 10.0)], schemas.ORDER_ITEMS)
    )
    got = {
        (r["cohort_month"], r["months_since_first"]): (r["active_customers"], r["cohort_size"], r["retention"])
        for r in reports.cohort_retention(t.customers, orders, items).collect()
    }
    d = datetime.date
    assert got == {
        (d(2018, 1, 1), 0): (1, 1, 1.0),
        (d(2018, 1, 1), 5): (1, 1, 1.0),
        (d(2018, 1, 1), 8): (1, 1, 1.0),
        (d(2018, 4, 1), 0): (2, 2, 1.0),
        (d(2018, 4, 1), 1): (1, 2, 0.5),
        (d(2018, 8, 1), 0): (1, 1, 1.0),
        (d(2018, 8, 1), 1): (1, 1, 1.0),
    }
