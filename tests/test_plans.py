"""Export, ledgered merges and the resumable run."""

import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens import jobs, schemas
from orderlens.operators import kmeans, rfm
from orderlens.plans import analytics_run as runs
from orderlens.plans import export
from orderlens.plans.analytics_run import OUTPUTS, analytics_run
from orderlens.plans.ledger import Ledger
from orderlens.plans.upserts import append_batch, read_appended, read_keyed, upsert_batch
from tests.fixtures import edge_tables, write_edge_folder


def test_export_round_trip_and_plain_money(spark, tmp_path):
    t = edge_tables(spark)
    fx = rfm.features_exact(t.customers, t.shop_orders, t.order_items)
    scored = export.scored_customers(fx, kmeans.fit_reproducible(fx))
    path = str(tmp_path / "export")
    back = export.write_customer_export(scored, path)
    assert back.count() == 5
    assert back.columns == [f.name for f in schemas.CUSTOMER_EXPORT.fields]
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert "4000.01" in text and "E" not in text.replace("High Risk", "").replace("Medium Risk", "")
    assert text.startswith("customer_unique_id,frequency,monetary,recency_days,risk_segment,cluster,churn")


def test_export_quotes_commas_and_quotes(spark, tmp_path):
    # Made-up person ids holding a comma, a quote and a line break.
    rows = [('a,b', 1, "1.50", 2, "Low Risk", 0, 0), ('say "hi"', 2, "12345678.90", 3, "High Risk", None, 1),
            ("line\nbreak", 1, None, None, "Low Risk", None, 0)]
    scored = spark.createDataFrame(rows, "customer_unique_id string, frequency bigint, monetary string, recency_days int, risk_segment string, cluster int, churn int").withColumn(
        "monetary", F.col("monetary").cast("decimal(38,2)"))
    back = export.write_customer_export(scored, str(tmp_path / "q"))
    assert sorted(r["customer_unique_id"] for r in back.collect()) == sorted(r[0] for r in rows)
    assert {r["monetary"] for r in back.collect()} == {1.5, 12345678.9, None}


def test_upsert_keeps_last_row_and_skips_replays(spark, tmp_path):
    root = str(tmp_path / "t")
    cols = "customer_id string, customer_unique_id string, customer_zip_code_prefix int, customer_city string, customer_state string, pos long"
    b1 = spark.createDataFrame([("c1", "u1", 1, "a", "AA", 0), ("c1", "u1", 1, "b", "AA", 1), (None, "u9", 1, "z", "ZZ", 2)], cols)
    b2 = spark.createDataFrame([("c2", "u2", 2, "c", "BB", 3), ("c1", "u1", 1, "d", "AA", 4)], cols)
    assert upsert_batch(spark, root, b1, "b1", "customer_id", "pos")
    assert upsert_batch(spark, root, b2, "b2", "customer_id", "pos")
    assert not upsert_batch(spark, root, b1, "b1", "customer_id", "pos")
    got = {r["customer_id"]: r["customer_city"] for r in read_keyed(spark, root, schemas.CUSTOMERS).collect()}
    assert got == {"c1": "d", "c2": "c"}
    assert spark.read.parquet(f"{root}/_rejected/v=000000").count() == 1


def test_append_stores_each_batch_once(spark, tmp_path):
    root = str(tmp_path / "lines")
    b = spark.createDataFrame([("o1", 1, "p", "s", None, 1.0, 0.0)] * 2, schemas.ORDER_ITEMS)
    assert append_batch(spark, root, b, "b1")
    assert not append_batch(spark, root, b, "b1")
    assert read_appended(spark, root, schemas.ORDER_ITEMS).count() == 2


def test_analytics_run_resumes_without_rewriting(spark, tmp_path):
    src = write_edge_folder(spark, str(tmp_path / "src"))
    out = str(tmp_path / "out")
    first = {r[0]: r[1] for r in analytics_run(spark, src, out).collect()}
    assert list(first) == list(OUTPUTS)
    assert first["customer_features"] == 5 and first["churn_predictions"] == 1
    assert first["customer_features"] == jobs.customer_features_view(spark, src).count()
    stamp = os.path.getmtime(f"{out}/customer_features")
    # Simulate a stop before the export finished: forget its ledger entry and output.
    ledger = Ledger(spark, out)
    seq = [s for s, b in ledger.entries() if b == "customer_export"][0]
    os.remove(f"{out}/_ledger/{seq:06d}__customer_export")
    shutil.rmtree(f"{out}/customer_export")
    again = {r[0]: r[1] for r in analytics_run(spark, src, out).collect()}
    assert again == first
    assert os.path.getmtime(f"{out}/customer_features") == stamp
    assert {r[0]: r[1] for r in analytics_run(spark, src, out).collect()} == first


def test_analytics_run_reads_only_outputs_of_earlier_runs_to_count_them(spark, tmp_path, monkeypatch):
    read, stored_rows = [], runs._stored_rows

    def noted(spark, path, name):
        read.append(name)
        return stored_rows(spark, path, name)

    monkeypatch.setattr(runs, "_stored_rows", noted)
    src, out = write_edge_folder(spark, str(tmp_path / "src")), str(tmp_path / "out")
    first = analytics_run(spark, src, out).collect()
    assert read == ["customer_export"]
    assert analytics_run(spark, src, out).collect() == first
    assert read[1:] == list(OUTPUTS)


def test_checksum_sees_changed_and_missing_rows(spark):
    a = spark.createDataFrame([("x", 1.5), ("y", None), ("y", None)], "k string, v double")
    assert export.checksum(a) == export.checksum(a.orderBy("v").repartition(3))
    assert export.checksum(a) != export.checksum(spark.createDataFrame([("x", 1.5), ("y", None)], "k string, v double"))
    assert export.checksum(a) != export.checksum(spark.createDataFrame([("x", 1.25), ("y", None), ("y", None)], "k string, v double"))


KEYED = (
    "customer_id string, customer_unique_id string, customer_zip_code_prefix int,"
    " customer_city string, customer_state string, pos long"
)


def _people(spark, keys, city):
    return spark.createDataFrame([(f"c{k}", f"u{k}", k, city, "AA", k) for k in keys], KEYED)


def _cities(spark, root):
    rows = read_keyed(spark, root, schemas.CUSTOMERS).collect()
    assert len(rows) == len({r["customer_id"] for r in rows})
    return {r["customer_id"]: r["customer_city"] for r in rows}


def test_upsert_rewrites_only_touched_buckets(spark, tmp_path):
    root = str(tmp_path / "keyed")
    upsert_batch(spark, root, _people(spark, range(200), "a"), "b1", "customer_id", "pos", buckets=8)
    assert len(list((tmp_path / "keyed" / "v=000000").glob("bucket=*"))) == 8
    # the stored number of buckets holds, whatever a later call asks for
    upsert_batch(spark, root, _people(spark, [7], "b"), "b2", "customer_id", "pos", buckets=3)
    assert len(list((tmp_path / "keyed" / "v=000001").glob("bucket=*"))) == 1
    assert _cities(spark, root) == {f"c{k}": "b" if k == 7 else "a" for k in range(200)}


def test_upsert_stopped_before_its_record_loses_nothing(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "keyed")
    upsert_batch(spark, root, _people(spark, range(50), "a"), "b1", "customer_id", "pos", buckets=4)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(Ledger, "record", stop)
        with pytest.raises(KeyboardInterrupt):
            upsert_batch(spark, root, _people(spark, range(40, 60), "b"), "b2", "customer_id", "pos")
    assert _cities(spark, root) == {f"c{k}": "a" for k in range(50)}
    assert upsert_batch(spark, root, _people(spark, range(40, 60), "b"), "b2", "customer_id", "pos")
    assert _cities(spark, root) == {f"c{k}": "a" if k < 40 else "b" for k in range(60)}


def test_batch_ids_that_differ_in_punctuation_are_different(spark, tmp_path):
    root = str(tmp_path / "lines")
    ids = ["day 1", "day:1", "day_1", "day=1", "day.tmp", "day__1", "d/1", "é"]
    for k, batch_id in enumerate(ids):
        assert append_batch(spark, root, spark.createDataFrame([(k,)], "k int"), batch_id)
        assert not append_batch(spark, root, spark.createDataFrame([(k,)], "k int"), batch_id)
    schema = spark.createDataFrame([], "k int").schema
    assert sorted(r.k for r in read_appended(spark, root, schema).collect()) == list(range(len(ids)))


def test_export_keeps_outer_spaces_empty_text_and_null(spark, tmp_path):
    ids = [" a", "b ", "", None, "c,d", 'e"f', "g\nh", "  "]
    scored = spark.createDataFrame(
        [(i, 1, Decimal("2.50"), 3, "Low Risk", None, 0) for i in ids],
        "customer_unique_id string, frequency long, monetary decimal(38,2), recency_days int, risk_segment string,"
        " cluster int, churn int",
    )
    back = export.write_customer_export(scored, str(tmp_path / "csv")).collect()
    assert sorted(str(r["customer_unique_id"]) for r in back) == sorted(map(str, ids))
