"""Per-person features kept current by merging batches instead of recomputing.

State under one root folder:

* ``raw/<table>/v=<seq>``: the rows of every merged batch, per table;
* ``facts/v=<seq>``: per-person totals (frequency, n_lines, exact spend,
  latest purchase) after step ``seq``;
* ``anchor/v=<seq>``: the latest purchase time over every order seen so far;
* ``features/v=<seq>``: the published features table after step ``seq``;
* ``_ledger``: the merged batch ids (see :mod:`orderlens.plans.ledger`).

A batch changes only the persons it touches: owners of its customer rows,
owners of the records its orders name, and owners of the orders its lines
name. Their totals are recomputed from the stored rows (so repeated rows and
lines arriving before their order are counted exactly as in a full run); all
other totals are kept. Recency and risk are then refreshed for every person
against the new anchor, because a later purchase anywhere moves everyone's
recency. A re-run of an interrupted step overwrites that step's folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.keysets import key_bitmap, rows_marked
from orderlens.functions.rules import risk_segment
from orderlens.functions.times import parse_time_text
from orderlens.operators.joins import customer_order_pairs, lines_by_order, person_totals
from orderlens.paths import discard, materialize
from orderlens.plans.ledger import Ledger, step_path

RAW = {"customers": schemas.CUSTOMERS, "shop_orders": schemas.SHOP_ORDERS, "order_items": schemas.ORDER_ITEMS}
FACTS_SCHEMA = (
    "customer_unique_id string, frequency bigint, n_lines bigint, "
    "monetary_exact decimal(38,2), last_purchase timestamp_ntz"
)


def _semi(rows: DataFrame, keys: DataFrame, col: str) -> DataFrame:
    """rows whose col equals some value of keys, and maybe a few others, without a shuffle of rows."""
    return rows_marked(rows, col, key_bitmap(keys.select(col)))


def _sums(rows: DataFrame) -> tuple[int, int]:
    """Row count and sum of row hashes, which need no shuffle."""
    row_hash = F.xxhash64(*rows.columns).cast("decimal(38,0)")
    n, hashes = rows.agg(F.count(F.lit(1)), F.sum(row_hash)).first()
    return n, int(hashes or 0)


class _Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger = Ledger(spark, self.root)
        self._summed_steps = 0
        self._customer_sums = (0, 0)

    def _committed(self) -> list[int]:
        return [s for s, _ in self.ledger.entries()]

    def _raw(self, name: str, upto: int) -> DataFrame:
        paths = [step_path(f"{self.root}/raw/{name}", s) for s in self._committed() if s < upto]
        paths.append(step_path(f"{self.root}/raw/{name}", upto))
        return self.spark.read.schema(RAW[name]).parquet(*paths)

    def _previous(self, name: str, upto: int, since: int = 0) -> DataFrame:
        paths = [step_path(f"{self.root}/raw/{name}", s) for s in self._committed() if since <= s < upto]
        if not paths:
            return self.spark.createDataFrame([], RAW[name])
        return self.spark.read.schema(RAW[name]).parquet(*paths)

    def _stage(self, name: str, seq: int, batch: DataFrame | None) -> DataFrame:
        path = step_path(f"{self.root}/raw/{name}", seq)
        b = batch if batch is not None else self.spark.createDataFrame([], RAW[name])
        b.select(*RAW[name].fieldNames()).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(RAW[name]).parquet(path)


    def new_customers(self, customers: DataFrame) -> DataFrame | None:
        """Rows of the customers table that no batch has brought yet, repeats included; None if there are none.

        Counts and hash sums tell whether the table has changed. Merged steps never change,
        so those of a step are taken only once, and each call adds the steps since the last one.
        """
        customers = customers.select(*RAW["customers"].fieldNames())
        if self.ledger.latest_seq() is None:
            return None if customers.isEmpty() else customers
        upto = self.ledger.next_seq()
        if upto > self._summed_steps:
            added = _sums(self._previous("customers", upto, self._summed_steps))
            self._customer_sums = tuple(map(sum, zip(self._customer_sums, added)))
            self._summed_steps = upto
        if _sums(customers) == self._customer_sums:
            return None
        return customers.exceptAll(self._previous("customers", upto))


class FeatureStore(_Store):
    """Incrementally maintained per-person features under ``root``."""

    def merge(
        self,
        batch_id: str,
        customers: DataFrame | None = None,
        shop_orders: DataFrame | None = None,
        order_items: DataFrame | None = None,
        days: int = 180,
        max_orders: int = 2,
    ) -> bool:
        if self.ledger.has(batch_id):
            return False
        seq = self.ledger.next_seq()
        prev = self.ledger.latest_seq()
        c_b = self._stage("customers", seq, customers)
        o_b = self._stage("shop_orders", seq, shop_orders)
        i_b = self._stage("order_items", seq, order_items)
        uid = "customer_unique_id"
        facts_path = step_path(f"{self.root}/facts", seq)
        if prev is None:
            person_totals(c_b, o_b, i_b).write.mode("overwrite").parquet(facts_path)
        else:
            c_all, o_all, i_all = (self._raw(n, seq) for n in ("customers", "shop_orders", "order_items"))
            # all rows of the batch itself count, so only older rows are searched
            c_old, o_old = self._previous("customers", seq), self._previous("shop_orders", seq)
            touched_records = o_b.select("customer_id").unionByName(_semi(o_old, i_b, "order_id").select("customer_id"))
            affected = materialize(
                key_bitmap(c_b.select(uid).unionByName(_semi(c_old, touched_records, "customer_id").select(uid))),
                "affected-persons",
            )
            # Only the affected persons' records, their orders and those orders'
            # lines can change a total. All others are dropped before any shuffle,
            # so a step shuffles the touched history instead of all stored rows.
            # Persons marked by chance get the totals that they had.
            records = rows_marked(c_all, uid, affected)
            orders = _semi(o_all, records, "customer_id")
            recomputed = person_totals(records, orders, _semi(i_all, orders, "order_id"))
            old = self.spark.read.schema(FACTS_SCHEMA).parquet(step_path(f"{self.root}/facts", prev))
            kept = rows_marked(old, uid, affected, marked=False)
            kept.unionByName(recomputed.select(*old.columns)).write.mode("overwrite").parquet(facts_path)
            discard(affected)

        batch_max = o_b.agg(F.max(parse_time_text("order_purchase_timestamp")).alias("a"))
        if prev is not None:
            batch_max = batch_max.unionByName(
                self.spark.read.parquet(step_path(f"{self.root}/anchor", prev)).select("a")
            )
        anchor_path = step_path(f"{self.root}/anchor", seq)
        batch_max.agg(F.max("a").alias("a")).coalesce(1).write.mode("overwrite").parquet(anchor_path)

        anchor = self.spark.read.parquet(anchor_path).select(F.max("a")).scalar()
        stored = self.spark.read.schema(FACTS_SCHEMA).parquet(facts_path)
        recency = F.datediff(F.to_date(anchor), F.to_date("last_purchase"))
        features = stored.select(
            uid,
            "frequency",
            F.col("monetary_exact").cast("double").alias("monetary"),
            recency.alias("recency_days"),
        ).withColumn("risk_segment", risk_segment("recency_days", "frequency", days, max_orders))
        features.write.mode("overwrite").parquet(step_path(f"{self.root}/features", seq))
        self.ledger.record(seq, batch_id)
        return True

    def features(self) -> DataFrame:
        seq = self.ledger.latest_seq()
        if seq is None:
            return self.spark.createDataFrame([], schemas.CUSTOMER_FEATURES)
        return self.spark.read.schema(schemas.CUSTOMER_FEATURES).parquet(step_path(f"{self.root}/features", seq))


STATE_REVENUE_SCHEMA = "customer_state string, n_lines bigint, n_priced bigint, revenue_exact decimal(38,2)"


class StateRevenueStore(_Store):
    """Revenue per customer state, kept current as orders and lines arrive.

    Each step adds only the joined lines that the batch creates, so the work of
    a step grows with the batch and the rows it joins to, and the totals (one
    row per state) are the only state rewritten.
    """

    def merge(self, batch_id: str, customers=None, shop_orders=None, order_items=None) -> bool:
        if self.ledger.has(batch_id):
            return False
        seq = self.ledger.next_seq()
        prev = self.ledger.latest_seq()
        c_b = self._stage("customers", seq, customers)
        o_b = self._stage("shop_orders", seq, shop_orders)
        i_b = self._stage("order_items", seq, order_items)
        o_all, i_all = self._raw("shop_orders", seq), self._raw("order_items", seq)
        c_prev, o_prev = self._previous("customers", seq), self._previous("shop_orders", seq)
        # (C + c)(O + o)(L + l) - C O L = c (O + o)(L + l) + C o (L + l) + C O l
        # Each term starts from its batch side and cuts the stored sides to the
        # rows that can join it before lines are aggregated, so a step never
        # aggregates or shuffles the whole stored history.
        o_new = _semi(o_all, c_b, "customer_id")
        o_old = _semi(o_prev, i_b, "order_id")
        delta = (
            customer_order_pairs(c_b, o_new).join(lines_by_order(_semi(i_all, o_new, "order_id")), "order_id")
            .unionByName(
                customer_order_pairs(_semi(c_prev, o_b, "customer_id"), o_b).join(lines_by_order(_semi(i_all, o_b, "order_id")), "order_id")
            )
            .unionByName(customer_order_pairs(_semi(c_prev, o_old, "customer_id"), o_old).join(lines_by_order(i_b), "order_id"))
        )
        delta_by_state = delta.groupBy("customer_state").agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_priced").alias("n_priced"),
            F.sum("price_sum").alias("revenue_exact"),
        )
        old = (
            self.spark.read.schema(STATE_REVENUE_SCHEMA).parquet(step_path(f"{self.root}/totals", prev))
            if prev is not None
            else self.spark.createDataFrame([], STATE_REVENUE_SCHEMA)
        )
        totals = (
            old.unionByName(delta_by_state.select(*old.columns))
            .groupBy("customer_state")
            .agg(
                F.sum("n_lines").cast("long").alias("n_lines"),
                F.sum("n_priced").cast("long").alias("n_priced"),
                F.sum("revenue_exact").cast("decimal(38,2)").alias("revenue_exact"),
            )
        )
        totals.write.mode("overwrite").parquet(step_path(f"{self.root}/totals", seq))
        self.ledger.record(seq, batch_id)
        return True

    def revenue_by_state(self) -> DataFrame:
        seq = self.ledger.latest_seq()
        if seq is None:
            return self.spark.createDataFrame([], "customer_state string, revenue double")
        t = self.spark.read.schema(STATE_REVENUE_SCHEMA).parquet(step_path(f"{self.root}/totals", seq))
        return t.where(F.col("n_lines") > 0).select(
            "customer_state",
            F.when(F.col("n_priced") > 0, F.col("revenue_exact")).cast("double").alias("revenue"),
        )
