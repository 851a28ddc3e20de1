"""What sells together: product pairs in one order, and suggestions drawn from them.

A basket is the set of products on the lines of one order. Baskets are reduced to
distinct (order, product) rows before they are joined with themselves, so repeated lines
cost nothing, and a very common product only adds its baskets, not its lines.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.paths import discard, materialize

SUGGESTIONS = 10


def baskets(order_items: DataFrame) -> DataFrame:
    """Distinct order_id and product_id of all lines that have both."""
    return order_items.select("order_id", "product_id").dropna().distinct()


def pair_counts(basket_rows: DataFrame) -> DataFrame:
    """product_a < product_b and n_together, the number of baskets with both."""
    a = basket_rows.withColumnRenamed("product_id", "product_a")
    b = basket_rows.withColumnRenamed("product_id", "product_b")
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_together"))


def product_affinity(order_items: DataFrame) -> DataFrame:
    """Every pair of products with a common basket, and its lift over chance."""
    rows = baskets(order_items)
    n = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    n_baskets = rows.agg(F.count_distinct("order_id").cast("double")).scalar()
    by_chance = F.col("n_a").cast("double") * F.col("n_b")
    return (
        pair_counts(rows)
        .join(n.withColumnsRenamed({"product_id": "product_a", "n": "n_a"}), "product_a")
        .join(n.withColumnsRenamed({"product_id": "product_b", "n": "n_b"}), "product_b")
        .select("product_a", "product_b", "n_together", "n_a", "n_b", (F.col("n_together") * n_baskets / by_chance).alias("lift"))
    )


def bought_products(customers: DataFrame, shop_orders: DataFrame, basket_rows: DataFrame) -> DataFrame:
    """Distinct customer_unique_id and product_id of all known persons' orders."""
    owners = customers.select("customer_id", "customer_unique_id").dropna().distinct()
    orders = shop_orders.select("customer_id", "order_id").dropna().distinct()
    lines = owners.join(orders, "customer_id").join(basket_rows, "order_id")
    return lines.select("customer_unique_id", "product_id").distinct()


def _numbered(rows: DataFrame, column: str, number: str) -> DataFrame:
    """Each distinct value of a column with a number, larger for larger values."""
    ordered = rows.select(column).distinct().orderBy(column)
    return materialize(ordered.withColumn(number, F.monotonically_increasing_id()), number)


def _offers(bought: DataFrame, partners: DataFrame, k: int) -> DataFrame:
    """person, product_id and score of all partners that can be among a person's ``k`` suggestions.

    The partner that begins the next level of a product has enough better ones before it,
    so nothing that ranks behind it is suggested. The best such partner among all products
    of a person is their limit, and what ranks behind it is dropped before it is grouped.
    """
    n_bought = bought.groupBy("person").agg(F.count(F.lit(1)).alias("b"))
    owned = (
        bought.join(n_bought, "person")
        .withColumn("reach", F.col("b") + F.lit(k - 1))
        .withColumn("last_level", F.floor(F.log2("reach")).cast("int"))
    )
    order = F.struct((-F.col("n_together")).alias("fewer"), "partner")
    level_starts = partners.where(F.col("place") == F.pow(F.lit(2), F.col("level"))).select(
        "product_id", (F.col("level") - 1).alias("last_level"), order.alias("start")
    )
    limits = owned.join(level_starts, ["product_id", "last_level"]).groupBy("person").agg(F.min("start").alias("limit"))
    levels = F.explode(F.sequence(F.lit(0), F.col("last_level"))).alias("level")
    wanted = owned.join(limits, "person", "left").select("person", "product_id", "reach", "limit", levels)
    # in memory the partners take many times the size of their files, which must not get them sent to every task
    return (
        wanted.join(partners.hint("merge"), ["product_id", "level"])
        .where((F.col("place") <= F.col("reach")) & (F.col("limit").isNull() | (order < F.col("limit"))))
        .select("person", F.col("partner").alias("product_id"), F.col("n_together").alias("score"))
    )


def product_suggestions(
    customers: DataFrame, shop_orders: DataFrame, order_items: DataFrame, k: int = SUGGESTIONS
) -> DataFrame:
    """Per person the ``k`` products not yet bought that sell most often with one they own.

    A person with b products has bought at most b - 1 partners of a product, so the
    first k + b - 1 partners of each product hold all suggestions. Partners are ranked once per
    product and stored in levels of doubling size; a person reads only the levels
    needed, and never the whole partner list of a very common product.

    Candidates are many times the bought products, so persons and products are
    numbers until the suggestions are found, and steps are stored to free the shuffles behind them.
    """
    named_rows = baskets(order_items)
    products = _numbered(named_rows, "product_id", "product")
    rows = materialize(named_rows.join(products, "product_id").select("order_id", F.col("product").alias("product_id")), "baskets")
    pairs = materialize(pair_counts(rows), "pairs")
    both_ways = pairs.select(F.col("product_a").alias("product_id"), F.col("product_b").alias("partner"), "n_together").unionByName(
        pairs.select(F.col("product_b").alias("product_id"), F.col("product_a").alias("partner"), "n_together")
    )
    best_first = Window.partitionBy("product_id").orderBy(F.desc("n_together"), "partner")
    ranked_partners = both_ways.withColumn("place", F.row_number().over(best_first)).select(
        "product_id",
        "partner",
        "n_together",
        "place",
        F.floor(F.log2("place")).cast("int").alias("level"),
    )
    partners = materialize(ranked_partners, "partners")
    discard(pairs)

    named_bought = materialize(bought_products(customers, shop_orders, rows), "bought-by-name")
    persons = _numbered(named_bought, "customer_unique_id", "person")
    bought = materialize(named_bought.join(persons, "customer_unique_id").select("person", "product_id"), "bought")
    discard(named_bought)
    offered = _offers(bought, partners, k).withColumn("is_owned", F.lit(False))
    already = bought.select("person", "product_id", F.lit(None).cast("long").alias("score"), F.lit(True).alias("is_owned"))
    candidates = (
        offered.unionByName(already)
        .groupBy("person", "product_id")
        .agg(F.max("score").alias("score"), F.max("is_owned").alias("is_owned"))
        .where(~F.col("is_owned"))
    )
    best = Window.partitionBy("person").orderBy(F.desc("score"), "product_id")
    ranked = candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    found = materialize(ranked.select("person", "rank", F.col("product_id").alias("product"), "score"), "suggestions")
    for step in (rows, partners, bought):
        discard(step)
    return found.join(persons, "person").join(products, "product").select("customer_unique_id", "rank", "product_id", "score")


# -- reference SQL -----------------------------------------------------------

_BASKETS_SQL = """
WITH basket AS (
    SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)"""

PRODUCT_AFFINITY_SQL = (
    _BASKETS_SQL
    + """, n AS (SELECT product_id, COUNT(*) AS n FROM basket GROUP BY product_id),
pair AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS n_together
    FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, n_together, a.n AS n_a, b.n AS n_b,
       n_together * (SELECT COUNT(DISTINCT order_id) FROM basket)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pair JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b"""
)

PRODUCT_SUGGESTIONS_SQL = (
    _BASKETS_SQL
    + """, bought AS (
    SELECT DISTINCT c.customer_unique_id, b.product_id
    FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id JOIN basket b ON b.order_id = o.order_id
    WHERE c.customer_unique_id IS NOT NULL
),
together AS (
    SELECT a.product_id, b.product_id AS partner, COUNT(*) AS n
    FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
),
scored AS (
    SELECT customer_unique_id, t.partner AS product_id, MAX(t.n) AS score
    FROM bought JOIN together t USING (product_id) GROUP BY ALL
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_unique_id ORDER BY score DESC, product_id) AS rank
    FROM scored ANTI JOIN bought USING (customer_unique_id, product_id)
)
SELECT customer_unique_id, rank, product_id, score FROM ranked WHERE rank <= 10"""
)
