"""Analyses of what persons did next, against hand-computed rows and an independent optimum.

All ids, dates and amounts are made up for the tests.
"""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from orderlens import schemas
from orderlens.operators import baskets, history, persons, sellers
from orderlens.operators.churn import ChurnModelError


def _order(order_id, customer_id, bought, delivered=None, promised=None, status="delivered", handed=None):
    return (order_id, customer_id, status, bought, None, handed, delivered, promised)


def _tables(spark, owners, orders, lines):
    """Tables from (customer_id, person), orders, and (order_id, product, price) or whole lines."""
    customers = [(c, p, None, None, None) for c, p in owners]
    items = [i if len(i) == 7 else (i[0], 1, i[1], None, None, i[2], None) for i in lines]
    return (
        spark.createDataFrame(customers, schemas.CUSTOMERS),
        spark.createDataFrame(orders, schemas.SHOP_ORDERS),
        spark.createDataFrame(items, schemas.ORDER_ITEMS),
    )


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_backtest_counts_each_person_as_of_each_month_end(spark):
    orders = [
        _order("o1", "a", "2022-01-10 00:00:00"),
        _order("o2", "a", "2022-07-29 23:59:59"),  # 179 days after the end of January's successor
        _order("o3", "b", "2022-02-28 10:00:00"),
        _order("o3", "b", "2022-02-28 10:00:00"),
        _order("o4", None, "2022-09-27 00:00:00"),  # the latest purchase: 180 days after 31 March
    ]
    tables = _tables(spark, [("a", "p"), ("b", None)], orders, [(o, "x", 1.0) for o in ("o1", "o2", "o3")])
    d = dt.date
    assert _sorted(history.risk_rule_backtest(*tables)) == [
        (d(2022, 1, 31), "Medium Risk", 1, 1, 1.0),
        (d(2022, 2, 28), "Medium Risk", 2, 1, 0.5),
        (d(2022, 3, 31), "Medium Risk", 2, 1, 0.5),
    ]


def test_late_first_delivery_by_calendar_day(spark):
    day = "2022-01-%02d %s"
    orders = [
        _order("o1", "a", day % (1, "08:00:00"), day % (9, "23:00:00"), day % (9, "00:00:00")),  # same day: on time
        _order("o2", "a", "2022-06-30 23:00:00"),  # 180 days later
        _order("o3", "b", day % (1, "08:00:00"), day % (10, "00:00:00"), day % (9, "00:00:00")),
        _order("o4", "b", day % (1, "08:00:00"), day % (9, "00:00:00"), day % (9, "00:00:00")),  # as early as o3, so one is late
        _order("o5", "b", "2022-07-01 00:00:00"),  # 181 days later
        _order("o6", "c", day % (2, "00:00:00"), "n/a", day % (9, "00:00:00")),
        _order("o7", "d", "2022-06-01 00:00:00", day % (9, "00:00:00"), day % (9, "00:00:00")),  # watched too briefly
    ]
    customers, shop_orders, _ = _tables(spark, [("a", ""), ("b", None), ("c", "p"), ("c", "p"), ("d", "q")], orders, [("o", "x", 1.0)])
    expected = [("late", 1, 0, 0.0), ("on time", 1, 1, 1.0), ("unknown", 1, 0, 0.0)]
    assert _sorted(history.late_delivery_effect(customers, shop_orders)) == expected


def test_churn_forecast_reaches_the_exact_optimum(spark):
    """At the optimum of this convex loss, and only there, the gradient is zero."""
    rng = np.random.default_rng(2)
    start, owners, orders, lines = dt.datetime(2022, 1, 1), [], [], []
    for i in range(300):
        owners.append((f"c{i}", f"p{i}"))
        for k in range(rng.integers(1, 5)):
            when = start + dt.timedelta(days=int(rng.integers(0, 500)))
            orders.append(_order(f"o{i}-{k}", f"c{i}", str(when)))
            lines.append((f"o{i}-{k}", "x", float(np.round(rng.exponential(800), 2)) if rng.random() > 0.05 else None))
    tables = _tables(spark, owners, orders, lines)
    known = history.features_then_and_now(*tables).toPandas()
    got = history.churn_forecast(*tables).toPandas().set_index("customer_unique_id")

    latest = max(o[3] for o in orders)[:10]
    then = (dt.date.fromisoformat(latest) - dt.timedelta(days=180)).isoformat()
    spent = {}
    for (order, _, price) in lines:
        spent[order] = price
    for row in known.sample(60, random_state=1).itertuples():
        own = [o for o in orders if o[1] == "c" + row.customer_unique_id[1:]]
        early = [o for o in own if o[3][:10] <= then]
        amounts = [spent[o[0]] for o in early if spent[o[0]] is not None]
        assert row.frequency == len(own) and row.bought_since == (max(o[3][:10] for o in own) > then)
        assert (row.then_frequency == len(early)) if early else np.isnan(row.then_frequency)
        assert row.then_monetary == pytest.approx(sum(amounts)) if amounts else np.isnan(row.then_monetary)

    train = known[known.then_monetary.notna()]
    x = np.column_stack([np.ones(len(train)), train[["then_frequency", "then_monetary", "then_recency_days"]].astype(float)])
    y = (~train.bought_since.astype(bool)).astype(float).to_numpy()
    # the weights follow from the published probabilities, which are linear in the features as log-odds
    now = got[got.monetary.notna()]
    odds = np.log(now.churn_probability / (1 - now.churn_probability))
    design = np.column_stack([np.ones(len(now)), now[["frequency", "monetary", "recency_days"]].astype(float)])
    w = np.linalg.lstsq(design, odds, rcond=None)[0]
    gradient = x.T @ (1 / (1 + np.exp(-x @ w)) - y) + np.array([0, *w[1:]])
    scale = np.abs(x).sum(axis=0)
    assert np.abs(gradient / scale).max() < 1e-6
    assert got[got.monetary.isna()].churn_probability.isna().all()


def test_churn_forecast_refuses_one_class(spark):
    orders = [_order("o1", "a", "2022-01-01 00:00:00"), _order("o2", "x", "2022-12-01 00:00:00")]
    with pytest.raises(ChurnModelError, match="both classes"):
        history.churn_forecast(*_tables(spark, [("a", "p")], orders, [("o1", "x", 5.0)]))


def test_affinity_and_suggestions(spark):
    lines = [(o, p, 1.0) for o, ps in {"1": "ab", "2": "abc", "3": "bc", "4": "d", "5": "ae", "6": "bb"}.items() for p in ps]
    lines += [(None, "a", 1.0), (None, "d", 1.0), ("4", None, 1.0)]
    orders = [_order("1", "k", None), _order("4", "m", None), _order("5", "n", None), _order("2", None, None)]
    tables = _tables(spark, [("k", "p"), ("m", "q"), ("n", "r"), ("n", None)], orders, lines)
    affinity = {(r.product_a, r.product_b): tuple(r)[2:] for r in baskets.product_affinity(tables[2]).collect()}
    assert affinity == {
        ("a", "b"): (2, 3, 4, 2 * 6 / 12),
        ("a", "c"): (1, 3, 2, 1 * 6 / 6),
        ("a", "e"): (1, 3, 1, 1 * 6 / 3),
        ("b", "c"): (2, 4, 2, 2 * 6 / 8),
    }
    assert _sorted(baskets.product_suggestions(*tables)) == [("p", 1, "c", 2), ("p", 2, "e", 1), ("r", 1, "b", 2), ("r", 2, "c", 1)]
    assert _sorted(baskets.product_suggestions(*tables, k=1)) == [("p", 1, "c", 2), ("r", 1, "b", 2)]


def test_suggestions_match_a_plain_search(spark):
    # made-up orders with ties, repeated lines and null ids; some persons own many products
    dice = random.Random(5)
    baskets_of = {str(o): {f"p{int(dice.paretovariate(0.7)) % 60:02d}" for _ in range(dice.randint(1, 6))} for o in range(300)}
    owner = {o: f"u{int(dice.paretovariate(0.9)) % 40:02d}" for o in baskets_of}
    lines = [(o, p, 1.0) for o, ps in baskets_of.items() for p in ps] + [("1", None, 1.0), (None, "p01", 1.0)]
    orders = [_order(o, f"c{o}", None) for o in baskets_of if o != "7"] + [_order(None, "c7", None)]
    records = [(f"c{o}", u if o != "9" else None) for o, u in owner.items()] + [(None, "u01")]
    tables = _tables(spark, records * 2, orders + orders[:9], lines + lines[:50])

    together = Counter(pair for ps in baskets_of.values() for pair in permutations(ps, 2))
    owned = defaultdict(set)
    for o, ps in baskets_of.items():
        if o not in ("7", "9"):
            owned[owner[o]] |= ps
    expected = []
    for person, mine in owned.items():
        scores = defaultdict(int)
        for (a, b), n in together.items():
            if a in mine and b not in mine:
                scores[b] = max(scores[b], n)
        best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:3]
        expected += [(person, rank, product, n) for rank, (product, n) in enumerate(best, 1)]
    assert _sorted(baskets.product_suggestions(*tables, k=3)) == sorted(expected)


def test_partners_behind_the_limit_of_a_person_are_not_offered(spark):
    # every partner of product 2 sells less than the first partners of product 1
    places = [(p, 50 * p + n, 100 // p - n, n, n.bit_length() - 1) for p in (1, 2) for n in range(1, 41)]
    partners = spark.createDataFrame(places, "product_id long, partner long, n_together long, place int, level int")
    bought = spark.createDataFrame([(1, 1), (1, 2), (2, 2)], "person long, product_id long")
    offers = baskets._offers(bought, partners, k=2)
    assert _sorted(offers) == [(1, 51, 99), (1, 52, 98), (1, 53, 97), (2, 101, 49), (2, 102, 48)]


def test_scorecard_of_a_seller(spark):
    t = "2022-03-%02d 12:00:00"
    orders = [
        _order("1", "c", t % 1, delivered=t % 9, promised="2022-03-09 00:00:00", handed=t % 3),
        _order("2", "c", t % 1, delivered=t % 10, promised="2022-03-09 00:00:00", handed=t % 5, status="canceled"),
        _order("2", "c", t % 1, delivered=t % 10, promised="2022-03-09 00:00:00", handed=t % 5, status="canceled"),
        _order("3", "c", t % 1, status="Canceled"),
    ]
    lines = [("1", 1, "x", "s", t % 3, 10.1, None), ("1", 2, "x", "s", "soon", None, None), ("2", 1, "y", "s", t % 4, 5.0, None)]
    lines += [("3", 1, "x", None, t % 3, None, None), ("9", 1, "x", "s", t % 3, 7.0, None)]
    _, shop_orders, items = _tables(spark, [("c", "p")], orders, lines)
    rows = {r.seller_id: tuple(r)[1:] for r in sellers.seller_scorecard(shop_orders, items).collect()}
    assert rows == {"s": (2, 1, 4, 20.1, 2 / 3, 0.5), None: (1, 0, 1, None, None, None)}


def test_current_record_and_one_spelling(spark):
    rows = [
        ("a", "p", 1, "Old town", "xx", 1),
        ("b", "p", 2, " SÃO \t  João ", " sp", 2),
        ("b", "p", 3, "São joão", "SP ", 3),
        ("c", "p", 4, "never ordered from", "zz", 4),
        (None, "q", 5, "  ", None, 5),
        ("d", None, 6, "nobody", "yy", 6),
    ]
    customers = spark.createDataFrame(rows, schemas.CUSTOMERS.simpleString()[7:-1].replace(":", " ") + ", position int")
    orders = [_order("1", "a", "2022-01-01 00:00:00"), _order("2", "b", "2022-01-02 00:00:00"), _order("3", "c", "2022-13-01 00:00:00"), _order("4", None, "2023-01-01 00:00:00")]
    found = persons.customer_master(customers, spark.createDataFrame(orders, schemas.SHOP_ORDERS))
    assert _sorted(found) == [("p", "b", 3, "são joão", "SP", 3), ("q", None, 5, None, None, 0)]
    assert _sorted(persons.customer_master(customers.where("customer_zip_code_prefix <> 3"), spark.createDataFrame(orders, schemas.SHOP_ORDERS)))[0][3] == "são joão"
