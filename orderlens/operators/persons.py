"""One clean record per person, with the address they used last."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlens.functions.times import parse_time_text
from orderlens.operators.rfm import PURCHASE_TIME_SQL


@F.arrow_udf(StringType())
def composed(text: pa.Array) -> pa.Array:
    """Unicode text with composed characters (NFC), for which Spark has no function of its own."""
    found = text.dictionary_encode()
    spellings = [unicodedata.normalize("NFC", t) for t in found.dictionary.to_pylist()]
    return pa.array(spellings, pa.string()).take(found.indices)


def _trimmed(column: str) -> Column:
    """Without outer white space; null if nothing is left."""
    return F.nullif(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""), F.lit(""))


def clean_city(column: str = "customer_city") -> Column:
    """Lower case, single spaces, composed characters; null if nothing is left."""
    return composed(F.lower(F.regexp_replace(_trimmed(column), r"(?U)\s+", " ")))


def clean_state(column: str = "customer_state") -> Column:
    """Upper case without outer white space; null if nothing is left."""
    return F.upper(_trimmed(column))


def customer_master(customers: DataFrame, shop_orders: DataFrame, position: str = "position") -> DataFrame:
    """Per person the customer row that ordered last, with city and state in one spelling.

    ``position`` names a column of ``customers`` that tells the stored order of its rows; of rows with
    equally late orders, or with none, the last one counts. Orders are reduced to one time per
    record first, and the current row is found by an aggregate that combines within each task, so
    neither a busy record nor an account with very many records gathers in one task.
    """
    last_order = (
        shop_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max(parse_time_text("order_purchase_timestamp")).alias("ordered"))
    )
    row = F.struct("customer_id", "customer_zip_code_prefix", "customer_city", "customer_state")
    # a null time sorts before all others
    rows = customers.where(F.col("customer_unique_id").isNotNull()).join(last_order, "customer_id", "left")
    per_record = rows.groupBy("customer_unique_id", "customer_id").agg(
        F.max(F.struct("ordered", position)).alias("at"), F.max_by(row, F.struct("ordered", position)).alias("row")
    )
    current = per_record.groupBy("customer_unique_id").agg(
        F.max_by("row", "at").alias("row"), F.count("customer_id").alias("n_records")
    )
    current = current.select("customer_unique_id", "row.*", "n_records")
    return current.select(
        "customer_unique_id",
        "customer_id",
        "customer_zip_code_prefix",
        clean_city().alias("city"),
        clean_state().alias("state"),
        "n_records",
    )


# -- reference SQL -----------------------------------------------------------
# Over a single file, whose rows DuckDB numbers in stored order.

CUSTOMER_MASTER_SQL = f"""
WITH last_order AS (SELECT customer_id, MAX({PURCHASE_TIME_SQL}) AS ordered FROM shop_orders GROUP BY customer_id),
numbered AS (SELECT *, ROW_NUMBER() OVER () AS position FROM customers),
ranked AS (
    SELECT c.*, ROW_NUMBER() OVER (PARTITION BY customer_unique_id ORDER BY ordered DESC NULLS LAST, position DESC) AS k
    FROM numbered c LEFT JOIN last_order USING (customer_id) WHERE customer_unique_id IS NOT NULL
),
n AS (SELECT customer_unique_id, COUNT(DISTINCT customer_id) AS n_records FROM customers GROUP BY ALL)
SELECT customer_unique_id, customer_id, customer_zip_code_prefix,
       nullif(nfc_normalize(lower(regexp_replace(trim(customer_city, E' \\t\\n\\r'), '\\s+', ' ', 'g'))), '') AS city,
       nullif(upper(trim(customer_state, E' \\t\\n\\r')), '') AS state, n_records
FROM ranked JOIN n USING (customer_unique_id) WHERE k = 1
"""
