"""Customer maintenance: insert a keyed batch, delete and update by name, merge a source.

Each step is a function of DataFrames returning ``(new_customers, changes)`` built from the
operators in ``tradeflow.operators.changes``; the jobs write the new snapshot (and the
change feed) and return the audit rows in the shape callers report.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.dates import days_before
from tradeflow.functions.text import name_key
from tradeflow.operators.changes import assign_new_keys, delete_rows, insert_rows, merge_upsert, update_rows
from tradeflow.session import ensure_checkpoint_dir, new_output_path
from tradeflow.sources.snapshots import SnapshotStore
from tradeflow.sources.tables import Tables

KEY = "customer_id"


def _named(name: str):
    return name_key("customer_name") == F.lit(name.rstrip(" ").lower())


# --------------------------------------------------------------------------- steps

def insert_customer_batch(customers: DataFrame, batch: DataFrame, high_water: int | None = None):
    """Key ``batch`` (ordered by ``seq``) above the current maximum and append it."""
    keyed = assign_new_keys(batch, customers.select(KEY), KEY, order=["seq"], high_water=high_water)
    return insert_rows(customers, keyed.drop("seq"), KEY)


def delete_customers_named(customers: DataFrame, name: str):
    return delete_rows(customers, _named(name), KEY)


def update_customer_website(customers: DataFrame, name: str, new_website: str):
    return update_rows(customers, _named(name), {"website_url": F.lit(new_website)}, KEY)


def merge_customers(customers: DataFrame, source: DataFrame, new_website: str, as_of):
    """Matched ids take ``new_website`` and an opening date 550 days before ``as_of``."""
    return merge_upsert(customers, source, KEY, {"website_url": F.lit(new_website),
                                                 "account_opened_date": days_before(as_of, 550)})


# --------------------------------------------------------------------------- report shapes

def insert_report(changes: DataFrame) -> DataFrame:
    return changes.select("action", F.col("after.customer_id").alias("customer_id"),
                          F.col("after.customer_name").alias("customer_name"))


def delete_report(changes: DataFrame) -> DataFrame:
    return changes.select("action", *[F.col(f"before.{c}").alias(c) for c in
                                      ("customer_id", "customer_name", "website_url", "account_opened_date")])


def update_report(changes: DataFrame) -> DataFrame:
    return changes.select("action", F.col("after.customer_id").alias("customer_id"),
                          F.col("after.customer_name").alias("customer_name"),
                          F.col("before.website_url").alias("before_website_url"),
                          F.col("after.website_url").alias("after_website_url"))


def merge_report(changes: DataFrame) -> DataFrame:
    return changes.select("action", F.col("after.customer_id").alias("customer_id"),
                          F.col("before.customer_name").alias("before_name"),
                          F.col("after.customer_name").alias("after_name"),
                          F.col("before.website_url").alias("before_website_url"),
                          F.col("after.website_url").alias("after_website_url"),
                          F.col("before.account_opened_date").alias("before_account_opened_date"),
                          F.col("after.account_opened_date").alias("after_account_opened_date"))


def audit_rows(step: int, changes: DataFrame) -> DataFrame:
    """The combined audit shape: name after the change, or before it for deletes."""
    row = F.when(F.col("action") == "DELETE", F.col("before")).otherwise(F.col("after"))
    return changes.select(F.lit(step).alias("step"), "action", row["customer_id"].alias("customer_id"),
                          row["customer_name"].alias("customer_name"),
                          F.col("before.website_url").alias("before_website_url"),
                          F.col("after.website_url").alias("after_website_url"))


# --------------------------------------------------------------------------- jobs

def _commit(store: SnapshotStore, new: DataFrame, changes: DataFrame, mark: int | None = None) -> DataFrame:
    """Write the snapshot with its change feed; returns the feed."""
    return store.changes(store.write(new, mark, changes=changes))


def run_insert_batch(spark: SparkSession, customers: DataFrame, batch: DataFrame, output: str) -> DataFrame:
    """Insert ``batch``, write the snapshot with its sequence mark, return the INSERT rows."""
    ensure_checkpoint_dir(spark)
    store = SnapshotStore(spark, f"{output}/customers")
    new, changes = insert_customer_batch(customers, batch, store.sequence_mark())
    changes = changes.checkpoint(eager=True)
    mark = changes.agg(F.max("key")).first()[0]
    return insert_report(_commit(store, new, changes, mark))


def run_merge(spark: SparkSession, customers: DataFrame, source: DataFrame, new_website: str, as_of,
              output: str) -> DataFrame:
    """Merge ``source``; repeated source ids fail before anything is written."""
    store = SnapshotStore(spark, f"{output}/customers")
    new, changes = merge_customers(customers, source, new_website, as_of)
    return merge_report(_commit(store, new, changes))


def customer_delete_by_predicate(spark: SparkSession, data_dir: str, name: str = "Bluefin Gifts (Head Office)",
                                 output: str | None = None) -> DataFrame:
    """Delete customers named ``name`` (case and trailing spaces ignored) and report them."""
    root = output or new_output_path(spark, "customer_delete")
    store = SnapshotStore(spark, f"{root}/customers")
    new, changes = delete_customers_named(Tables(spark, data_dir).customers, name)
    return delete_report(_commit(store, new, changes))


CUSTOMER_DELETE_BY_PREDICATE_SQL = """
SELECT 'DELETE' AS action, customer_id, customer_name, website_url, account_opened_date FROM customers
WHERE lower(rtrim(customer_name)) = lower(rtrim('Bluefin Gifts (Head Office)'))
"""


def customer_update_by_predicate(spark: SparkSession, data_dir: str, name: str = "Bluefin Gifts (Head Office)",
                                 new_website: str = "http://www.bluefin-gifts.example.com/head-office",
                                 output: str | None = None) -> DataFrame:
    """Set ``new_website`` on customers named ``name`` and report old and new values."""
    root = output or new_output_path(spark, "customer_update")
    store = SnapshotStore(spark, f"{root}/customers")
    new, changes = update_customer_website(Tables(spark, data_dir).customers, name, new_website)
    return update_report(_commit(store, new, changes))


CUSTOMER_UPDATE_BY_PREDICATE_SQL = """
SELECT 'UPDATE' AS action, customer_id, customer_name, website_url AS before_website_url,
       'http://www.bluefin-gifts.example.com/head-office' AS after_website_url
FROM customers WHERE lower(rtrim(customer_name)) = lower(rtrim('Bluefin Gifts (Head Office)'))
"""


def run_maintenance(spark: SparkSession, customers: DataFrame, batch: DataFrame, delete_name: str,
                    update_name: str, new_website: str, merge_source: DataFrame, merge_website: str,
                    as_of: _dt.date, output: str) -> DataFrame:
    """Insert, delete, update, merge in order; one snapshot per step plus the combined feed."""
    ensure_checkpoint_dir(spark)
    store = SnapshotStore(spark, f"{output}/customers")
    new, inserted = insert_customer_batch(customers, batch, store.sequence_mark())
    inserted = inserted.checkpoint(eager=True)
    store.write(new, inserted.agg(F.max("key")).first()[0], changes=inserted)
    feeds = [audit_rows(1, inserted)]
    steps = [
        lambda table: delete_customers_named(table, delete_name),
        lambda table: update_customer_website(table, update_name, new_website),
        lambda table: merge_customers(table, merge_source, merge_website, as_of),
    ]
    for number, step in enumerate(steps, start=2):
        new, changes = step(store.read())
        changes = changes.checkpoint(eager=True)
        store.write(new, changes=changes)
        feeds.append(audit_rows(number, changes))
    combined = feeds[0]
    for feed in feeds[1:]:
        combined = combined.unionByName(feed)
    combined.write.mode("errorifexists").parquet(f"{output}/changes/maintenance")
    return spark.read.parquet(f"{output}/changes/maintenance")
