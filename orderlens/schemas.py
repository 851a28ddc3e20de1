"""Fixed schemas of the three raw tables and of the derived tables."""

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Money is held as an exact decimal with two places once normalised.
MONEY = DecimalType(18, 2)

CUSTOMERS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("customer_unique_id", StringType()),
        StructField("customer_zip_code_prefix", IntegerType()),
        StructField("customer_city", StringType()),
        StructField("customer_state", StringType()),
    ]
)

# The five time columns of an order, in table order.
ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

SHOP_ORDERS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("order_status", StringType()),
    ]
    + [StructField(c, StringType()) for c in ORDER_TIME_COLUMNS]
)

TYPED_SHOP_ORDERS = StructType(
    SHOP_ORDERS.fields[:3] + [StructField(c, TimestampNTZType()) for c in ORDER_TIME_COLUMNS]
)

ORDER_ITEMS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("order_item_id", IntegerType()),
        StructField("product_id", StringType()),
        StructField("seller_id", StringType()),
        StructField("shipping_limit_date", StringType()),
        StructField("price", DoubleType()),
        StructField("freight_value", DoubleType()),
    ]
)

TYPED_ORDER_ITEMS = StructType(
    ORDER_ITEMS.fields[:5]
    + [StructField("price", MONEY), StructField("freight_value", MONEY)]
)

RAW_SCHEMAS = {
    "customers": CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
}

CUSTOMER_FEATURES = StructType(
    [
        StructField("customer_unique_id", StringType()),
        StructField("frequency", LongType()),
        StructField("monetary", DoubleType()),
        StructField("recency_days", IntegerType()),
        StructField("risk_segment", StringType()),
    ]
)

CUSTOMER_EXPORT = StructType(
    CUSTOMER_FEATURES.fields
    + [StructField("cluster", IntegerType()), StructField("churn", IntegerType())]
)
