"""How persons buy over time: the wait for a second purchase, and each order's history.

An account with very many orders never has to be sorted as a whole: its orders are first reduced to
distinct times, or to one row a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.times import parse_time_text
from orderlens.operators.joins import customer_order_pairs, lines_by_order
from orderlens.operators.rfm import PURCHASE_TIME_SQL, anchor_time
from orderlens.paths import materialize

PERSON = "customer_unique_id"


def repeat_purchase_survival(customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of buyers who still wait after a number of days.

    A person's duration runs from their first purchase to the next later one, or to the latest purchase of
    all, when they are still waiting. Returns days, at_risk, bought_again, still_waiting, share_waiting.
    """
    pairs = customer_order_pairs(customers, shop_orders).where("purchase_time is not null")
    times = materialize(pairs.select(PERSON, "purchase_time").distinct(), "purchase-times")
    first = times.groupBy(PERSON).agg(F.min("purchase_time").alias("first")).withColumnRenamed(PERSON, "person")
    later = times.join(first, F.col(PERSON).eqNullSafe(F.col("person")))
    per_person = later.groupBy(PERSON, "first").agg(
        F.min(F.when(F.col("purchase_time") > F.col("first"), F.col("purchase_time"))).alias("next")
    )
    end = F.to_date(F.coalesce("next", anchor_time(shop_orders)))
    durations = per_person.select(F.datediff(end, F.to_date("first")).alias("days"), F.col("next").isNotNull().alias("again"))
    per_day = durations.groupBy("days").agg(
        F.count_if("again").alias("bought_again"), F.count_if(~F.col("again")).alias("still_waiting")
    )
    # from here on there is at most one row for each day of the shop's history
    so_far, from_here = Window.orderBy("days"), Window.orderBy(F.desc("days"))
    at_risk = F.sum(F.col("bought_again") + F.col("still_waiting")).over(from_here)
    left = F.col("at_risk") - F.col("bought_again")
    share = F.exp(F.sum(F.when(left > 0, F.log(left / F.col("at_risk"))).otherwise(0.0)).over(so_far))
    nobody_left = F.min(left).over(so_far) == 0
    return per_day.withColumn("at_risk", at_risk).select(
        "days", "at_risk", "bought_again", "still_waiting", F.when(nobody_left, 0.0).otherwise(share).alias("share_waiting")
    )


def _second_of_day(time: str) -> Column:
    return F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def order_history_features(customers: DataFrame, shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Every order of a person with what was known about them when it was placed.

    Returns customer_unique_id, order_id, purchased_at, prior_orders, days_since_prior, prior_spend and
    prior_late. An order counts from the second after its purchase, and as late from the second after its
    late delivery, so each is an event of its own. Events are summed over earlier days, then within the day.
    """
    pairs = customer_order_pairs(
        customers.where(F.col(PERSON).isNotNull()),
        shop_orders.where(F.col("order_id").isNotNull()),
        parse_time_text("order_delivered_customer_date").alias("delivered"),
        parse_time_text("order_estimated_delivery_date").alias("promised"),
    )
    is_late = F.to_date("delivered") > F.to_date("promised")
    orders = pairs.groupBy(PERSON, "order_id").agg(
        F.min("purchase_time").alias("purchased_at"), F.min(F.when(is_late, F.col("delivered"))).alias("late_at")
    )
    spend = lines_by_order(order_items).select("order_id", F.col("price_sum").alias("spend"))
    orders = materialize(orders.where("purchased_at is not null").join(spend, "order_id", "left"), "person-orders")
    bought = orders.select(
        PERSON, "order_id", F.col("purchased_at").alias("time"), F.lit(1).alias("orders"), "spend", F.lit(0).alias("late")
    )
    late = orders.where("late_at is not null").select(
        PERSON, F.lit(None).cast("string").alias("order_id"), F.greatest("late_at", "purchased_at").alias("time"),
        F.lit(0).alias("orders"), F.lit(None).cast(orders.schema["spend"].dataType).alias("spend"), F.lit(1).alias("late"),
    )
    events = bought.unionByName(late).withColumns({"day": F.to_date("time"), "second": _second_of_day("time")})

    def totals(over: Window | None = None) -> dict[str, Column]:
        sums = {
            "orders": F.sum("orders"),
            "spend": F.sum("spend"),
            "late": F.sum("late"),
            "last_day": F.max(F.when(F.col("orders") > 0, F.col("day"))),
        }
        return {f"{name}_before": c.over(over) if over else c for name, c in sums.items()}

    per_day = events.groupBy(PERSON, "day").agg(*(c.alias(name.removesuffix("_before")) for name, c in totals().items()))
    earlier_days = Window.partitionBy(PERSON).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    until_day = per_day.select(PERSON, "day", *(c.alias(name) for name, c in totals(earlier_days).items()))
    same_day = Window.partitionBy(PERSON, "day").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    in_day = events.select(
        PERSON, "order_id", "time", "day", *(c.alias(f"{name}_today") for name, c in totals(same_day).items())
    ).where("order_id is not null")

    def both(name: str) -> Column:
        return F.coalesce(f"{name}_before", F.lit(0)) + F.coalesce(f"{name}_before_today", F.lit(0))

    return in_day.join(until_day, [PERSON, "day"]).select(
        PERSON,
        "order_id",
        F.col("time").alias("purchased_at"),
        both("orders").cast("long").alias("prior_orders"),
        F.datediff("day", F.coalesce("last_day_before_today", "last_day_before")).alias("days_since_prior"),
        both("spend").cast("double").alias("prior_spend"),
        both("late").cast("long").alias("prior_late"),
    )


# -- reference SQL -----------------------------------------------------------


def _time_sql(column: str) -> str:
    return PURCHASE_TIME_SQL.replace("order_purchase_timestamp", column)


REPEAT_PURCHASE_SURVIVAL_SQL = f"""
WITH o AS (SELECT customer_id, {PURCHASE_TIME_SQL} AS time FROM shop_orders),
own AS (
    SELECT customer_unique_id AS person, time, MIN(time) OVER (PARTITION BY customer_unique_id) AS first
    FROM customers JOIN o USING (customer_id) WHERE time IS NOT NULL
),
waits AS (
    SELECT MIN(time) FILTER (time > first) AS next,
           CAST(COALESCE(next, (SELECT MAX(time) FROM o)) AS DATE) - CAST(MIN(first) AS DATE) AS days
    FROM own GROUP BY person
),
per_day AS (SELECT days, COUNT(next) AS again, COUNT(*) - COUNT(next) AS waiting FROM waits GROUP BY days),
risks AS (SELECT *, SUM(again + waiting) OVER (ORDER BY days DESC) AS at_risk FROM per_day)
SELECT days, at_risk::BIGINT AS at_risk, again AS bought_again, waiting AS still_waiting,
       PRODUCT(1 - again / at_risk) OVER (ORDER BY days) AS share_waiting
FROM risks
"""

ORDER_HISTORY_FEATURES_SQL = f"""
WITH o AS (
    SELECT DISTINCT customer_unique_id AS person, order_id, {PURCHASE_TIME_SQL} AS time,
           {_time_sql("order_delivered_customer_date")} AS delivered, {_time_sql("order_estimated_delivery_date")} AS promised
    FROM customers JOIN shop_orders USING (customer_id) WHERE customer_unique_id IS NOT NULL AND order_id IS NOT NULL
),
spent AS (SELECT order_id, SUM(CAST(price AS DECIMAL(18, 2))) AS spend FROM order_items GROUP BY order_id),
orders_t AS (
    SELECT person, order_id, MIN(time) AS at, MIN(delivered) FILTER (delivered::DATE > promised::DATE) AS late_at
    FROM o GROUP BY ALL HAVING MIN(time) IS NOT NULL
)
SELECT a.person AS customer_unique_id, a.order_id, a.at AS purchased_at, COUNT(b.order_id) AS prior_orders,
       a.at::DATE - MAX(b.at)::DATE AS days_since_prior, COALESCE(SUM(spend), 0)::DOUBLE AS prior_spend,
       COUNT(*) FILTER (b.late_at < a.at) AS prior_late
FROM orders_t a LEFT JOIN orders_t b ON a.person = b.person AND b.at < a.at LEFT JOIN spent s ON s.order_id = b.order_id
GROUP BY a.person, a.order_id, a.at
"""
