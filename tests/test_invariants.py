"""Laws that tie the results together, and independence from partitioning."""

import datetime
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.functions.times import parse_time_text
from orderlens.operators import distributions, joins, quality, reports, rfm, segments
from orderlens.sources.files import RawTables, read_raw_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_segment_laws(spark, folder):
    t = read_raw_tables(spark, folder)
    fx = rfm.features_exact(t.customers, t.shop_orders, t.order_items).persist()
    f = rfm.to_features(fx)
    n = f.count()
    assert sum(r["count"] for r in segments.risk_segment_counts(f).collect()) == n
    assert sum(r["percent"] for r in segments.risk_segment_share(f).collect()) == pytest.approx(100.0)
    counts = segments.value_segment_counts(segments.value_segments(joins.person_totals(t.customers, t.shop_orders, t.order_items))).first()
    assert sum(counts) == n
    by_state = sum(r["revenue"] or 0 for r in reports.revenue_by_state(t.customers, t.shop_orders, t.order_items).collect())
    by_person = sum(r["total_spent"] or 0 for r in reports.spend_per_customer(joins.person_totals(t.customers, t.shop_orders, t.order_items)).collect())
    by_risk = sum(r["revenue"] for r in segments.revenue_by_risk(fx).collect())
    assert by_state == pytest.approx(by_person) and by_risk == pytest.approx(by_person)
    hist = distributions.recency_histogram(f).collect()
    assert sum(r["count"] for r in hist) == f.where(F.col("recency_days").isNotNull()).count()
    total_orders = reports.customers_vs_orders(t.customers, t.shop_orders).first()["total_orders"]
    assert sum(r[1] for r in reports.orders_by_state(t.customers, t.shop_orders).collect()) == total_orders
    assert sum(r[1] for r in reports.orders_per_customer(t.customers, t.shop_orders).collect()) == total_orders
    lines = sum(r["n_lines"] for r in reports.revenue_by_status(t.shop_orders, t.order_items).collect())
    assert lines == reports.order_line_prices(t.shop_orders, t.order_items).count()
    fx.unpersist()


def test_results_survive_repartitioning(spark, data_dir):
    folder = f"{data_dir}/odd"
    t = read_raw_tables(spark, folder)
    shuffled = RawTables(*(df.repartition(7) for df in (t.customers, t.shop_orders, t.order_items)))
    a = rfm.customer_features(t.customers, t.shop_orders, t.order_items).collect()
    b = rfm.customer_features(shuffled.customers, shuffled.shop_orders, shuffled.order_items).collect()
    assert sorted(a, key=str) == sorted(b, key=str)
    ca = distributions.feature_correlation(rfm.features_exact(t.customers, t.shop_orders, t.order_items)).collect()
    cb = distributions.feature_correlation(
        rfm.features_exact(shuffled.customers, shuffled.shop_orders, shuffled.order_items)
    ).collect()
    assert sorted(ca, key=str) == sorted(cb, key=str)
    assert reports.total_revenue(t.order_items).first() == reports.total_revenue(shuffled.order_items).first()


def test_join_multiplicity_matches_full_join(spark, data_dir):
    """Pre-aggregated joined lines sum to exactly what the full three-way join gives."""
    t = read_raw_tables(spark, f"{data_dir}/odd")
    full = (
        t.customers.join(t.shop_orders, "customer_id").join(t.order_items, "order_id")
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("price").cast("decimal(18,2)")).alias("s"))
    )
    pre = joins.joined_lines(t.customers, t.shop_orders, t.order_items).groupBy("customer_state").agg(
        F.sum("n_lines").alias("n"), F.sum("price_sum").alias("s")
    )
    assert sorted(full.collect(), key=str) == sorted(pre.collect(), key=str)


def _python_parse(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
        return None
    try:
        return datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


_digits = st.text(alphabet="0123456789", min_size=1, max_size=3)
_time_texts = st.one_of(
    st.builds(
        lambda y, mo, d, sep, h, mi, s: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}",
        st.integers(1900, 2100).map(str),
        _digits, _digits, st.sampled_from([" ", "T", "  "]), _digits, _digits, _digits,
    ),
    st.text(max_size=20),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(_time_texts, min_size=1, max_size=30))
def test_time_parsing_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_time_text("s")).collect()]
    assert got == [_python_parse(t) for t in texts]


def test_repeated_rows_are_found_by_hash_and_counted_exactly(spark):
    rows = [("a", 0.0), ("a", -0.0), ("a", 1.0), (None, None), (None, None), (None, None), ("b", 2.0)]
    repeated = quality._repeated_rows(spark.createDataFrame(rows, "key string, price double"))
    assert repeated.first().repeated_rows == 3
    assert "hashpartitioning(_hash" in repeated._jdf.queryExecution().executedPlan().toString()


def test_quality_report_counts_each_key_in_one_pass_over_its_tables(spark, tmp_path):
    # made-up rows with null keys, repeated rows, orphans and a malformed time
    tables = {
        "customers": [("c1", "u1"), ("c1", "u1"), ("c2", "u2"), (None, "u3")],
        "shop_orders": [("o1", "c1", "2018-01-01 00:00:00"), ("o2", "c9", "soon"), (None, None, None), ("o3", "c1", ""), ("o3", "c2", "")],
        "order_items": [("o1", 1.0), ("o1", None), ("o9", 2.0), (None, 3.0), (None, 3.0)],
    }
    columns = {
        "customers": ["customer_id", "customer_unique_id"],
        "shop_orders": ["order_id", "customer_id", "order_purchase_timestamp"],
        "order_items": ["order_id", "price"],
    }
    frames = []
    for name, rows in tables.items():
        types = ", ".join(f"{c} {'double' if c == 'price' else 'string'}" for c in columns[name])
        spark.createDataFrame(rows, types).write.parquet(str(tmp_path / name))
        frames.append(spark.read.parquet(str(tmp_path / name)))
    report = quality.table_quality_report(*frames)
    plan = report._jdf.queryExecution().executedPlan().toString()
    # two passes find repeated rows, and each key costs one pass over either table that has it
    assert plan.count("FileScan parquet") == 10
    assert "SortMergeJoin" not in plan
    found = {(r.table_name, r.check_name): r.row_count for r in report.collect()}
    names = ("rows", "repeated_rows", "null_key", "repeated_key")
    assert found == {
        **{("customers", c): n for c, n in zip((*names, "no_orders"), (4, 1, 1, 1, 1))},
        **{("shop_orders", c): n for c, n in zip((*names, "orphan", "no_lines", "bad_purchase_time"), (5, 0, 1, 1, 1, 4, 1))},
        **{("order_items", c): n for c, n in zip((*names, "orphan", "null_price"), (5, 1, 2, 1, 1, 1))},
    }
