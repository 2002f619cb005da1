"""Versioned snapshots, the wide cross-tab form, and the snapshots the maintenance jobs write."""

import pytest
from pyspark.sql import functions as F

from tradeflow.operators.reshape import count_crosstab, to_wide
from tradeflow.plans import maintenance
from tradeflow.sources.snapshots import SnapshotStore
from tradeflow.sources.tables import read_table


def test_snapshot_versions_marks_and_batches(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "t"))
    assert store.latest_version() == 0 and store.sequence_mark() is None
    v1 = store.write(spark.createDataFrame([(1,), (2,)], "id long"), sequence_mark=2, source_batch=0)
    v2 = store.write(spark.createDataFrame([(1,)], "id long"), source_batch=1)
    assert (v1, v2) == (1, 2)
    assert store.read().count() == 1 and store.read(1).count() == 2
    assert store.sequence_mark() == 2
    assert store.has_batch(1) and not store.has_batch(5)


def test_wide_crosstab(spark):
    cells = spark.createDataFrame([("m1", "a", 2), ("m2", "b", 1)], "month string, label string, _n long")
    labels = spark.createDataFrame([("a",), ("b",)], "label string")
    wide = to_wide(count_crosstab(cells, ["month"], labels), "counts", ["a", "b"], ["month"])
    assert sorted(map(tuple, wide.collect())) == [("m1", 2, 0), ("m2", 0, 1)]


def test_delete_and_update_jobs_write_snapshots_and_feeds(spark, data_dir, tmp_path):
    customers = read_table(spark, data_dir, "customers")
    name = customers.orderBy("customer_id").first().customer_name
    out = str(tmp_path / "del")
    deleted = maintenance.customer_delete_by_predicate(spark, data_dir, name=name.upper() + "  ", output=out)
    assert deleted.count() >= 1
    snapshot = SnapshotStore(spark, f"{out}/customers").read()
    assert snapshot.count() == customers.count() - deleted.count()
    assert snapshot.where(F.lower(F.rtrim("customer_name")) == name.rstrip(" ").lower()).count() == 0
    out2 = str(tmp_path / "upd")
    updated = maintenance.customer_update_by_predicate(spark, data_dir, name=name, new_website="http://x.example",
                                                       output=out2)
    assert {r.after_website_url for r in updated.collect()} == {"http://x.example"}
    after = SnapshotStore(spark, f"{out2}/customers").read()
    assert after.count() == customers.count()
    assert after.where(F.col("website_url") == "http://x.example").count() == updated.count()


def test_write_can_be_repeated_after_a_stop_before_its_commit(spark, tmp_path, monkeypatch):
    store = SnapshotStore(spark, str(tmp_path / "t"))
    first, second = spark.range(3), spark.range(5)
    store.write(first)
    with monkeypatch.context() as stop:
        stop.setattr(store, "_commit", lambda *entry: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.write(second, changes=first)
    assert store.read().count() == 3
    store.write(second, changes=first)
    assert (store.latest_version(), store.read().count(), store.changes().count()) == (2, 5, 3)
