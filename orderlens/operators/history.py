"""What persons did after a past date: tests of the risk rule, of late deliveries, and a churn forecast.

Nothing here looks at a whole history at once. Purchases are first summed per person and
order, or per person and month, so that even an account with very many orders has few rows left.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.rules import risk_segment
from orderlens.functions.times import parse_time_text
from orderlens.operators.churn import ChurnModelError
from orderlens.operators.joins import joined_lines
from orderlens.operators.rfm import PURCHASE_TIME_SQL, anchor_time
from orderlens.paths import materialize

DAYS = 180
PERSON = "customer_unique_id"
FORECAST_FEATURES = ("frequency", "monetary", "recency_days")


def _return_rate() -> Column:
    return (F.col("returned") / F.col("persons")).alias("return_rate")


def risk_rule_backtest(
    customers: DataFrame, shop_orders: DataFrame, order_items: DataFrame, days: int = DAYS
) -> DataFrame:
    """Persons per month's end and risk segment as of then, and how many bought again within ``days``.

    One pass serves all months: a person's state only changes in months with purchases, so each
    such month stands for all month's ends up to the next one.
    """
    per_order = (
        joined_lines(customers, shop_orders, order_items)
        .where(F.col("purchase_time").isNotNull())
        .select(PERSON, "order_id", F.to_date("purchase_time").alias("day"))
        .groupBy(PERSON, "order_id", F.last_day("day").alias("month"))
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )
    # an order sent twice with different times is new in the earlier month only
    first_month = F.min("month").over(Window.partitionBy(PERSON, "order_id"))
    per_month = per_order.withColumn("is_new", F.col("month") == first_month).groupBy(PERSON, "month").agg(
        F.count_if("is_new").alias("new_orders"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    )
    by_month = Window.partitionBy(PERSON).orderBy("month")
    state = per_month.select(
        PERSON,
        "month",
        "last_day",
        F.sum("new_orders").over(by_month).alias("frequency"),
        F.lead("first_day").over(by_month).alias("next_day"),
    )
    latest = F.date_sub(F.to_date(anchor_time(shop_orders)), days)
    # the last month's end that counts, then that before the person's next purchase
    last_end = F.when(F.last_day(latest) == latest, latest).otherwise(F.last_day(F.add_months(latest, -1)))
    until = F.least(last_end, F.last_day(F.add_months("next_day", -1)))
    months = F.months_between(F.trunc("until", "month"), F.trunc("month", "month")).cast("int")
    at_ends = (
        state.withColumn("until", until)
        .where(F.col("month") <= F.col("until"))
        .withColumn("k", F.explode(F.sequence(F.lit(0), months)))
        .withColumn("month_end", F.last_day(F.add_months(F.trunc("month", "month"), F.col("k"))))
        .withColumn("risk_segment", risk_segment(F.datediff("month_end", "last_day"), "frequency"))
    )
    counts = at_ends.groupBy("month_end", "risk_segment").agg(
        F.count(F.lit(1)).alias("persons"), F.count_if(F.datediff("next_day", "month_end") <= days).alias("returned")
    )
    return counts.select("month_end", "risk_segment", "persons", "returned", _return_rate())


def late_delivery_effect(customers: DataFrame, shop_orders: DataFrame, days: int = DAYS) -> DataFrame:
    """Persons by how their first order arrived, and how many ordered again within ``days``."""
    delivered, promised = (
        F.to_date(parse_time_text(f"order_{c}_date")) for c in ("delivered_customer", "estimated_delivery")
    )
    orders = shop_orders.select(
        "customer_id",
        parse_time_text("order_purchase_timestamp").alias("time"),
        (delivered > promised).alias("late"),
    ).where(F.col("time").isNotNull())
    # a null person is one person, told apart from an empty id
    key = [F.coalesce(PERSON, F.lit("")).alias("person"), F.col(PERSON).isNull().alias("unnamed")]
    owned = customers.select("customer_id", *key).join(orders, "customer_id")
    # true if any order is late, false if any is known to be on time, null if no order has both times
    at_times = owned.groupBy("person", "unnamed", "time").agg(F.max("late").alias("late"))
    first = at_times.groupBy("person", "unnamed").agg(F.min(F.struct("time", "late")).alias("first"))
    again = (
        at_times.join(first, ["person", "unnamed"])
        .where(F.col("time") > F.col("first.time"))
        .groupBy("person", "unnamed")
        .agg(F.min(F.datediff("time", "first.time")).alias("days_to_next"))
    )
    watched = F.datediff(F.to_date(anchor_time(shop_orders)), F.to_date("first.time")) >= days
    first_delivery = F.when(F.col("first.late"), "late").when(~F.col("first.late"), "on time").otherwise("unknown")
    counts = (
        first.where(watched)
        .join(again, ["person", "unnamed"], "left")
        .groupBy(first_delivery.alias("first_delivery"))
        .agg(F.count(F.lit(1)).alias("persons"), F.count_if(F.col("days_to_next") <= days).alias("returned"))
    )
    return counts.select("first_delivery", "persons", "returned", _return_rate())


def features_then_and_now(
    customers: DataFrame, shop_orders: DataFrame, order_items: DataFrame, days: int = DAYS
) -> DataFrame:
    """Per person frequency, monetary and recency_days now, and the same as of ``days`` earlier with prefix ``then_``.

    Now is the latest purchase date. Persons without a purchase until then have null in the ``then_``
    columns; ``bought_since`` tells whether a person bought after it.
    """
    now = F.to_date(anchor_time(shop_orders))
    then = F.date_sub(now, days)
    day = F.to_date("purchase_time")
    lines = joined_lines(customers, shop_orders, order_items).where(F.col("purchase_time").isNotNull())
    lines = lines.withColumn("day", day).withColumn("early", day <= then)
    per_order = lines.groupBy(PERSON, "order_id").agg(
        F.sum("price_sum").alias("spent"),
        F.max("day").alias("day"),
        F.sum(F.when(F.col("early"), F.col("price_sum"))).alias("then_spent"),
        F.max(F.when(F.col("early"), F.col("day"))).alias("then_day"),
    )
    return (
        per_order.groupBy(PERSON)
        .agg(
            F.count("order_id").alias("frequency"),
            F.sum("spent").cast("double").alias("monetary"),
            F.max("day").alias("day"),
            F.count("then_day").alias("then_frequency"),
            F.sum("then_spent").cast("double").alias("then_monetary"),
            F.max("then_day").alias("then_day"),
        )
        .select(
            PERSON,
            *FORECAST_FEATURES[:2],
            F.datediff(now, "day").alias("recency_days"),
            *(F.when(F.col("then_day").isNotNull(), F.col(f"then_{c}")).alias(f"then_{c}") for c in FORECAST_FEATURES[:2]),
            F.datediff(then, "then_day").alias("then_recency_days"),
            (F.col("day") > then).alias("bought_since"),
        )
    )


def fit_logistic(rows: DataFrame, features: list[str], label: str, C: float = 1.0, rounds: int = 100) -> np.ndarray:
    """Intercept and weights that minimise 0.5 |w|^2 + C sum(log-loss) over the rows.

    Newton's method: each round sums the gradient and the matrix of second derivatives over
    all rows in Spark, which are a few numbers however many rows there are. It does not depend
    on the units of the features, and halves a step that would raise the loss.
    """
    x = [F.lit(1.0), *(F.col(c).cast("double") for c in features)]
    y, n = F.col(label).cast("double"), len(features) + 1
    penalty = np.diag([0.0] + [1.0] * (n - 1))
    pairs = [(i, j) for i in range(n) for j in range(i, n)]

    def sums(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        margin = sum((F.lit(float(wi)) * xi for wi, xi in zip(w, x)), F.lit(0.0))
        p = 1 / (1 + F.exp(-margin))
        loss = F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))) - y * margin
        amounts = [loss, *((p - y) * xi for xi in x), *(p * (1 - p) * x[i] * x[j] for i, j in pairs)]
        values = [float(v or 0) for v in rows.agg(*map(F.sum, amounts)).first()]
        second = np.zeros((n, n))
        for (i, j), v in zip(pairs, values[n + 1 :]):
            second[i, j] = second[j, i] = v
        return C * values[0] + 0.5 * w @ penalty @ w, C * np.array(values[1 : n + 1]) + penalty @ w, C * second + penalty

    w = np.zeros(n)
    loss, gradient, second = sums(w)
    for _ in range(rounds):
        step = np.linalg.solve(second, gradient)
        if gradient @ step < 1e-10 * (1 + abs(loss)):
            return w - step
        share = 1.0
        while (tried := sums(w - share * step))[0] > loss and share > 1e-6:
            share /= 2
        w, (loss, gradient, second) = w - share * step, tried
    raise ChurnModelError(f"the churn forecast did not converge in {rounds} rounds")


def churn_forecast(
    customers: DataFrame, shop_orders: DataFrame, order_items: DataFrame, days: int = DAYS, C: float = 1.0
) -> DataFrame:
    """Per person the present features and the probability of no purchase in the next ``days``.

    The model learns from the features as of ``days`` ago who has not bought since.
    """
    known = materialize(features_then_and_now(customers, shop_orders, order_items, days), "features-then-and-now")
    features = [f"then_{c}" for c in FORECAST_FEATURES]
    train = known.where(F.col("then_monetary").isNotNull()).withColumn("churned", (~F.col("bought_since")).cast("int"))
    n, churned = train.agg(F.count(F.lit(1)), F.coalesce(F.sum("churned"), F.lit(0))).first()
    if not 0 < churned < n:
        raise ChurnModelError(f"churn training persons must hold both classes; got {n} persons with {churned} churned")
    w = fit_logistic(train, features, "churned", C)
    margin = sum((F.lit(float(wi)) * F.col(c) for wi, c in zip(w[1:], FORECAST_FEATURES)), F.lit(float(w[0])))
    return known.select(PERSON, *FORECAST_FEATURES, (1 / (1 + F.exp(-margin))).alias("churn_probability"))


# -- reference SQL -----------------------------------------------------------


def _time_sql(column: str) -> str:
    return PURCHASE_TIME_SQL.replace("order_purchase_timestamp", column)


RISK_RULE_BACKTEST_SQL = f"""
WITH orders_t AS (SELECT *, CAST({PURCHASE_TIME_SQL} AS DATE) AS day FROM shop_orders),
line AS (
    SELECT c.customer_unique_id AS person, o.order_id, o.day
    FROM customers c JOIN orders_t o ON c.customer_id = o.customer_id JOIN order_items i ON i.order_id = o.order_id
    WHERE o.day IS NOT NULL
),
month_end AS (
    SELECT DISTINCT last_day(day) AS d FROM (
        SELECT unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY))::DATE AS day FROM orders_t)
    WHERE last_day(day) <= (SELECT MAX(day) - 180 FROM orders_t)
),
state AS (
    SELECT d, person, COUNT(DISTINCT order_id) FILTER (day <= d) AS frequency, MAX(day) FILTER (day <= d) AS last_day,
           COALESCE(BOOL_OR(day > d AND day <= d + 180), FALSE) AS again
    FROM line CROSS JOIN month_end GROUP BY d, person HAVING MIN(day) <= d
)
SELECT d AS month_end, CASE WHEN d - last_day > 180 THEN 'High Risk' WHEN frequency <= 2 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_segment,
       COUNT(*) AS persons, COUNT(*) FILTER (again) AS returned, COUNT(*) FILTER (again) / COUNT(*) AS return_rate
FROM state GROUP BY ALL
"""

LATE_DELIVERY_EFFECT_SQL = f"""
WITH o AS (
    SELECT customer_id, {PURCHASE_TIME_SQL} AS time, CAST({_time_sql("order_delivered_customer_date")} AS DATE)
           > CAST({_time_sql("order_estimated_delivery_date")} AS DATE) AS late
    FROM shop_orders
),
own AS (
    SELECT customer_unique_id AS person, time, late, MIN(time) OVER (PARTITION BY customer_unique_id) AS first
    FROM customers JOIN o USING (customer_id) WHERE time IS NOT NULL
),
per_person AS (
    SELECT person, first, BOOL_OR(late) FILTER (time = first) AS late,
           COALESCE(BOOL_OR(time > first AND CAST(time AS DATE) - CAST(first AS DATE) <= 180), FALSE) AS again
    FROM own GROUP BY ALL HAVING CAST(first AS DATE) <= (SELECT CAST(MAX(time) AS DATE) - 180 FROM o)
)
SELECT CASE WHEN late THEN 'late' WHEN NOT late THEN 'on time' ELSE 'unknown' END AS first_delivery,
       COUNT(*) AS persons, COUNT(*) FILTER (again) AS returned, COUNT(*) FILTER (again) / COUNT(*) AS return_rate
FROM per_person GROUP BY ALL
"""
