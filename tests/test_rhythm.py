"""The wait for a second purchase, order histories and city spellings, on made-up rows."""

import datetime as dt
import random

import pytest

from orderlens.operators import baskets, places, rhythm
from tests.test_history import _order, _sorted, _tables


def test_survival_counts_waiting_persons_until_the_end(spark):
    orders = [
        _order("o1", "a", "2022-01-01 23:00:00"),
        _order("o2", "a", "2022-01-11 01:00:00"),  # after 10 days
        _order("o3", "a", "2022-01-12 01:00:00"),
        _order("o4", "b", "2022-01-21 00:00:00"),  # still waiting after 10 days
        _order("o5", "c", "2022-01-01 00:00:00"),  # after 20 days
        _order("o6", "c", "2022-01-21 00:00:00"),
        _order("o7", "d", "2022-01-05 00:00:00"),  # again on the same day
        _order("o8", "d", "2022-01-05 00:00:01"),
        _order("o9", None, "2022-01-31 00:00:00"),
    ]
    owners = [("a", "p"), ("a", "p"), ("b", "q"), ("c", None), ("d", "r")]
    customers, shop_orders, _ = _tables(spark, owners, orders + orders[:3], [("o1", "x", 1.0)])
    rows = _sorted(rhythm.repeat_purchase_survival(customers, shop_orders))
    assert [r[:4] for r in rows] == [(0, 4, 1, 0), (10, 3, 1, 1), (20, 1, 1, 0)]
    assert [r[4] for r in rows] == [pytest.approx(3 / 4), pytest.approx(1 / 2), 0.0]


def test_order_history_never_sees_the_future(spark):
    orders = [
        _order("o1", "a", "2022-01-01 08:00:00", "2022-01-09 12:00:00", "2022-01-05 00:00:00"),
        _order("o2", "b", "2022-01-09 12:00:00"),  # o1 arrives in this very second
        _order("o3", "a", "2022-01-09 12:00:01"),
        _order("o4", "a", "2022-01-09 12:00:01"),  # as early as o3, so neither knows the other
        _order("o5", "a", None),
    ]
    lines = [("o1", "x", 1.5), ("o1", "x", 1.5), ("o2", "y", None), ("o3", "y", 9.0)]
    tables = _tables(spark, [("a", "p"), ("a", "p"), ("b", "p"), ("b", None)], orders + orders[:1], lines)
    at = dt.datetime(2022, 1, 9, 12, 0, 0)
    after = at + dt.timedelta(seconds=1)
    assert _sorted(rhythm.order_history_features(*tables)) == [
        ("p", "o1", dt.datetime(2022, 1, 1, 8), 0, None, 0.0, 0),
        ("p", "o2", at, 1, 8, 3.0, 0),
        ("p", "o3", after, 2, 0, 3.0, 1),
        ("p", "o4", after, 2, 0, 3.0, 1),
    ]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_similar_names_equal_brute_force(spark):
    rng = random.Random(3)
    names = {"".join(rng.choices("abé", k=n)) for n in (1, 2, 3, 4, 5, 9) for _ in range(6)}
    for _ in range(12):
        name = "".join(rng.choices("abcdefgh", k=rng.randint(9, 12)))
        for _ in range(4):
            names.add(name)
            cut = rng.randrange(len(name))
            name = name[:cut] + rng.choice(["", "x", "yz"]) + name[cut + rng.randint(0, 1) :]
    names = sorted(names)
    group = list(range(len(names)))
    for i, a in enumerate(names):
        for j, b in enumerate(names[:i]):
            if _edits(a, b) <= (2 if min(len(a), len(b)) >= 10 else 1):
                group = [group[j] if g == group[i] else g for g in group]
    customers = spark.createDataFrame([(n, None) for n in names] + [(" A ", "x"), (" ", "x")], "customer_city string, customer_state string")
    rows = places.city_spelling_groups(customers).collect()
    assert len(rows) == len(names) + 1
    proposed = {r.city: r.proposed_city for r in rows if r.state is None}
    first = {g: min(n for n, h in zip(names, group) if h == g) for g in group}
    assert proposed == {n: first[g] for n, g in zip(names, group)}


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_names_share_a_gap_form_exactly_if_they_are_similar():
    rng = random.Random(5)
    names = ["".join(rng.choices("aé ", k=rng.choice([1, 2, 3, 9, 10, 11, 12]))) for _ in range(150)]
    forms = {name: set(places.gap_forms(name).tolist()) for name in names}
    for a in forms:
        for b in forms:
            allowed = 2 if min(len(a), len(b)) >= places.LONG_NAME else 1
            assert bool(forms[a] & forms[b]) == (_edits(a, b) <= allowed), (a, b)


def test_each_order_of_two_gaps_is_one_form():
    assert len(places.gap_forms("a" * 30)) <= 2 * 31**2 + 61


def test_numbers_of_ids_follow_their_order(spark):
    ids = ["b", "B", "a", "é", "10", "9", "", "b"]
    numbered = baskets._numbered(spark.createDataFrame([(i,) for i in ids], "product_id string"), "product_id", "product")
    assert [r["product_id"] for r in sorted(numbered.collect(), key=lambda r: r["product"])] == sorted(set(ids))
