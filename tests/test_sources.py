"""Reading with fixed schemas, typed loads, quarantine and retyping."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens import jobs, schemas
from orderlens.functions.times import parse_time_text
from orderlens.sources import files


def test_parquet_with_wrong_columns_is_rejected(spark, tmp_path):
    bad = spark.createDataFrame([("a", "b", "x", "c", "d")], "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string")
    bad.write.parquet(str(tmp_path / "customers.parquet"))
    with pytest.raises(files.SchemaMismatch):
        files.read_raw_table(spark, str(tmp_path), "customers")


def test_csv_read_keeps_values_and_rejects_bad_types(spark, tmp_path):
    good = tmp_path / "good"
    good.mkdir()
    # Made-up records; the city holds a comma and quotes, the zip a leading zero.
    (good / "customers.csv").write_text(
        "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"
        'c1,u1,01001," alpha, ""north""",AA\n'
        "c2,u2,,,\n"
    )
    rows = files.read_raw_table(spark, str(good), "customers", fmt="csv").collect()
    assert rows[0]["customer_city"] == ' alpha, "north"'
    assert rows[0]["customer_zip_code_prefix"] == 1001
    assert rows[1]["customer_city"] is None
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "customers.csv").write_text(
        "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\nc1,u1,zip,x,AA\n"
    )
    with pytest.raises(Exception):
        files.read_raw_table(spark, str(bad), "customers", fmt="csv").collect()


TEXTS = [
    ("2021-01-02 06:12:09", datetime.datetime(2021, 1, 2, 6, 12, 9)),
    ("2024-02-29 23:59:59", datetime.datetime(2024, 2, 29, 23, 59, 59)),
    ("2022-02-30 10:15:00", None),
    ("2022-13-01 08:00:00", None),
    ("2022-07-14 25:61:00", None),
    ("2021-11-05 9:05:00", None),
    ("2022/03/04 10:11:12", None),
    ("2021-01-02T06:12:09", None),
    ("05-01-2021 10:00:00", None),
    ("n/a", None),
    ("", None),
    (None, None),
]


def test_strict_time_parsing(spark):
    df = spark.createDataFrame([(t,) for t, _ in TEXTS], "s string")
    got = [r[0] for r in df.select(parse_time_text("s")).collect()]
    assert got == [e for _, e in TEXTS]


def _orders(spark, texts):
    return spark.createDataFrame(
        [(f"o{k}", "c1", "delivered", t, None, None, None, "2021-02-01 00:00:00") for k, t in enumerate(texts)],
        schemas.SHOP_ORDERS,
    )


def test_typed_orders_and_quarantine_partition_the_input(spark):
    texts = [t for t, _ in TEXTS]
    o = _orders(spark, texts + texts[:3])
    typed = files.load_shop_orders(o)
    quarantined = files.shop_orders_quarantine(o)
    assert typed.count() + quarantined.select("order_id").distinct().count() == o.count()
    bad = {r["bad_value"] for r in quarantined.collect()}
    assert bad == {t for t, e in TEXTS if t and e is None}
    assert dict(typed.dtypes)["order_purchase_timestamp"] == "timestamp_ntz"


def test_two_bad_columns_give_two_quarantine_rows(spark):
    o = spark.createDataFrame([("o1", "c1", "x", "n/a", "2021/01/01 00:00:00", None, None, None)], schemas.SHOP_ORDERS)
    rows = files.shop_orders_quarantine(o).collect()
    assert sorted(r["bad_column"] for r in rows) == ["order_approved_at", "order_purchase_timestamp"]


def test_orders_retyped_accepts_both_variants(spark):
    texts = ["2021-01-02 06:12:09", "", None]
    o = _orders(spark, texts)
    retyped = files.orders_retyped(o)
    typed_variant = o.select(
        "order_id", "customer_id", "order_status", *[parse_time_text(c).alias(c) for c in schemas.ORDER_TIME_COLUMNS]
    )
    assert sorted(retyped.collect()) == sorted(files.orders_retyped(typed_variant).collect())
    typed = [(f.name, f.dataType.simpleString()) for f in schemas.TYPED_SHOP_ORDERS.fields]
    assert retyped.dtypes == [*typed, ("malformed_columns", "array<string>")]
    assert all(r["malformed_columns"] == [] for r in retyped.collect())


def test_orders_retyped_names_the_bad_column(spark):
    o = _orders(spark, ["2022-02-30 10:15:00"])
    row = files.orders_retyped(o).first()
    assert row["order_purchase_timestamp"] is None and row["malformed_columns"] == ["order_purchase_timestamp"]
    with pytest.raises(Exception, match="order_purchase_timestamp"):
        files.orders_retyped(o, strict=True).collect()


def test_orders_retyped_lists_all_bad_columns_and_keeps_repeats(spark):
    # made up for the test: two malformed times in one row, delivered twice
    row = ("o1", "c1", "x", "n/a", "2021-01-01 00:00:00", "2021-02-29 00:00:00", "", None)
    rows = files.orders_retyped(spark.createDataFrame([row, row], schemas.SHOP_ORDERS)).collect()
    assert [r["malformed_columns"] for r in rows] == [["order_purchase_timestamp", "order_delivered_carrier_date"]] * 2
    assert rows[0]["order_approved_at"] is not None


def test_orders_delivered_as_timestamps_are_read_from_files(spark, tmp_path):
    o = _orders(spark, ["2021-01-02 06:12:09", None])
    files.load_shop_orders(o).write.parquet(str(tmp_path / "shop_orders.parquet"))
    assert sorted(jobs.orders_retyped(spark, str(tmp_path)).collect()) == sorted(files.orders_retyped(o).collect())


def test_typed_order_items_use_exact_cents(spark):
    i = spark.createDataFrame(
        [("o1", 1, "p", "s", None, 2.675, None), ("o1", 1, "p", "s", None, 0.0, 10.0)], schemas.ORDER_ITEMS
    )
    rows = files.load_order_items(i).collect()
    assert [r["price"] for r in rows] == [Decimal("2.68"), Decimal("0.00")]
    assert rows[0]["freight_value"] is None
    assert dict(files.load_order_items(i).dtypes)["price"] == "decimal(18,2)"


def test_typed_customers_keep_text_unchanged(spark):
    # Made-up record with padded, lower-case state and a decomposed accent.
    row = ("c1", "u1", 1001, " São Paulo ", " qx")
    c = spark.createDataFrame([row, row], schemas.CUSTOMERS)
    assert [tuple(r) for r in files.load_customers(c).collect()] == [row, row]
    assert files.load_customers(c).where(F.col("customer_state") == " qx").count() == 2


def test_hash_slices_cover_each_key_once():
    from orderlens.sources.jdbc import hash_slice_predicates

    preds = hash_slice_predicates("customer_id", 4, key_hash="hashtext(customer_id)")
    assert len(preds) == 5 and preds[-1] == "customer_id IS NULL"
    assert preds[0] == "ABS(MOD(hashtext(customer_id), 4)) = 0"


def test_time_text_with_a_final_line_break_is_malformed(spark):
    row = spark.createDataFrame([("2022-01-01 10:00:00\n", "2022-01-01 10:00:00")], "a string, b string")
    assert row.select(parse_time_text("a"), parse_time_text("b")).first()[0] is None
    assert row.select(parse_time_text("b")).first()[0] is not None


def test_malformed_times_also_stop_jobs_that_read_no_time(spark):
    orders = _orders(spark, ["2022-01-01 10:00:00", "n/a"])
    assert files.orders_retyped(orders).count() == 2
    retyped = files.orders_retyped(orders, strict=True)
    for job in (retyped.count, retyped.select("order_id").collect):
        with pytest.raises(Exception, match="malformed time text"):
            job()


@pytest.mark.parametrize("odd", ["k string, extra string", "k int"])
def test_one_odd_part_file_rejects_the_table(spark, tmp_path, odd):
    from pyspark.sql.types import StringType, StructField, StructType

    path = str(tmp_path / "t.parquet")
    spark.createDataFrame([("a",)], "k string").write.parquet(path)
    values = ("b", "c") if "extra" in odd else (1,)
    spark.createDataFrame([values], odd).write.mode("append").parquet(path)
    with pytest.raises(files.SchemaMismatch):
        files.read_table(spark, path, StructType([StructField("k", StringType())]))
