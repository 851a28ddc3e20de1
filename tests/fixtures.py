"""A small hand-built shop that pins down thresholds, nulls and orphans.

All ids, cities and amounts are made up for the tests.
"""

from orderlens import schemas

CUSTOMERS = [
    ("c01", "u1", 1001, "alpha", "AA"),
    ("c02", "u1", 20010, "beta, north", "BB"),
    ("c03", "u1", 1001, "alpha", "AA"),
    ("c04", "u2", 1002, "alpha", "AA"),
    ("c05", "u3", 20020, "beta", "BB"),
    ("c06", "u4", 30100, "gamma", "CC"),
    ("c07", "u5", 30110, "gamma", "CC"),
    ("c08", "u6", 1003, "alpha", "AA"),
    ("c09", "u7", None, None, None),
]


def _o(oid, cid, status, ts):
    return (oid, cid, status, ts, None, None, None, None)


ORDERS = [
    _o("o01", "c01", "delivered", "2018-01-10 09:00:00"),
    _o("o02", "c02", "delivered", "2018-06-01 12:00:00"),
    _o("o03", "c03", "shipped", "2018-09-30 23:59:59"),
    _o("o04", "c04", "delivered", "2018-04-04 00:00:00"),
    _o("o05", "c05", "delivered", "2018-04-03 23:59:59"),
    _o("o06", "c06", "canceled", "2018-08-01 10:00:00"),
    _o("o07", "c06", "delivered", "2018-09-01 10:00:00"),
    _o("o08", "c08", "canceled", "2018-10-01 00:00:01"),
    _o("o09", "c09", "created", None),
    _o("o10", "c99", "delivered", "2018-05-05 10:00:00"),
]


def _i(oid, n, pid, sid, price):
    return (oid, n, pid, sid, None, price, 10.0)


ITEMS = [
    _i("o01", 1, "p1", "s1", 2000.00),
    _i("o02", 1, "p2", "s1", 1500.00),
    _i("o03", 1, "p3", "s2", 500.01),
    _i("o04", 1, "p4", "s2", 1000.00),
    _i("o04", 2, "p4", "s2", 1000.00),
    _i("o04", 3, "p1", "s1", 2000.00),
    _i("o05", 1, "p2", "s1", 1500.00),
    _i("o06", 1, "p5", "s2", 999.99),
    _i("o07", 1, "p6", "s2", 500.00),
    _i("o09", 1, "p6", "s2", None),
    _i("o10", 1, "p7", "s1", 70.00),
    _i("o99", 1, "p8", "s1", 30.00),
]


def edge_tables(spark):
    from orderlens.sources.files import RawTables

    return RawTables(
        customers=spark.createDataFrame(CUSTOMERS, schemas.CUSTOMERS),
        shop_orders=spark.createDataFrame(ORDERS, schemas.SHOP_ORDERS),
        order_items=spark.createDataFrame(ITEMS, schemas.ORDER_ITEMS),
    )


def write_edge_folder(spark, folder: str) -> str:
    t = edge_tables(spark)
    for name in ("customers", "shop_orders", "order_items"):
        getattr(t, name).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
