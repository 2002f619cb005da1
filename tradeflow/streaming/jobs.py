"""Streaming loads and rollups with Structured Streaming.

Every job reads its input as a file stream with a declared schema, keeps its progress in
a checkpoint folder, and writes each micro-batch so that replaying the batch after a
failure replaces exactly what the first attempt wrote:

* the curated invoice-line table uses the exactly-once file sink, with streaming
  deduplication so a repeat arriving any time later is never appended;
* the rollups (monthly revenue, customer balances) run in update mode and write each
  batch's changed groups under that batch's id; the current table is the latest version of
  each group, so every batch writes only what changed;
* the catalogue upsert applies each batch to a versioned stock-items snapshot and records
  the batch id with the version, so a replayed batch is skipped.

No watermark drops late data: lines may arrive a year after their invoice.  The state held
is one entry per distinct line or transaction id (for deduplication) and one per group;
``tradeflow.session`` keeps it in RocksDB, which spills to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from tradeflow.functions.money import MONEY, RATE

from tradeflow.functions.dates import month_of, year_of
from tradeflow.functions.money import TOTAL, line_value, money_sum
from tradeflow.functions.text import name_key
from tradeflow.operators.changes import assign_new_keys
from tradeflow.plans.catalog import NAME_KEY, changed_items, shred_feed
from tradeflow.session import ensure_checkpoint_dir, new_output_path
from tradeflow.sources import catalog_xml
from tradeflow.sources.snapshots import SnapshotStore
from tradeflow.sources.tables import stream_path, table_path

INVOICE_LINES_SCHEMA = StructType([
    StructField("invoice_line_id", LongType()), StructField("invoice_id", LongType()),
    StructField("stock_item_id", LongType()), StructField("description", StringType()),
    StructField("package_type", StringType()), StructField("quantity", IntegerType()),
    StructField("unit_price", MONEY), StructField("tax_rate", RATE), StructField("tax_amount", MONEY),
    StructField("line_profit", MONEY), StructField("extended_price", MONEY),
    StructField("last_edited_when", TimestampNTZType()),
])
TRANSACTIONS_SCHEMA = StructType([
    StructField("customer_transaction_id", LongType()), StructField("customer_id", LongType()),
    StructField("transaction_type", StringType()), StructField("invoice_id", LongType()),
    StructField("payment_method", StringType()), StructField("transaction_date", DateType()),
    StructField("tax_amount", MONEY), StructField("transaction_amount", MONEY),
    StructField("outstanding_balance", MONEY), StructField("finalization_date", DateType()),
    StructField("is_finalized", BooleanType()), StructField("last_edited_when", TimestampNTZType()),
])
CATALOG_FEED_SCHEMA = StructType([
    StructField("feed_id", LongType()), StructField("file_name", StringType()),
    StructField("received_at", TimestampNTZType()), StructField("body", StringType()),
])


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    return query


def latest_versions(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The current rollup table: for each group the row written by the latest batch."""
    updates = spark.read.parquet(path)
    value_cols = [c for c in updates.columns if c not in key and c not in ("_batch", "_batch_id")]
    latest = updates.groupBy(*key).agg(F.max_by(F.struct(*value_cols), F.col("_batch")).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def _versioned_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{path}/_batch_id={batch_id}")
    return write


# --------------------------------------------------------------------------- curated invoice lines

def load_invoice_lines(spark: SparkSession, source: str, curated: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Append new invoice lines to ``curated``; returns the curated table (latest row per id)."""
    lines = file_stream(spark, source, INVOICE_LINES_SCHEMA, files_per_batch)
    fresh = lines.dropDuplicates(["invoice_line_id", "last_edited_when"])
    _run(fresh.writeStream.format("parquet").option("path", curated).option("checkpointLocation", checkpoint)
         .outputMode("append"))
    return curated_invoice_lines(spark, curated)


def curated_invoice_lines(spark: SparkSession, curated: str) -> DataFrame:
    """One row per invoice line id; the row with the latest ``last_edited_when`` wins."""
    rows = spark.read.schema(INVOICE_LINES_SCHEMA).parquet(curated)
    cols = [c for c in rows.columns if c != "invoice_line_id"]
    latest = rows.groupBy("invoice_line_id").agg(F.max_by(F.struct(*cols), F.col("last_edited_when")).alias("_r"))
    return latest.select("invoice_line_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def invoice_lines_incremental_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stream the invoice-lines table into a curated table holding each line once."""
    root = output or new_output_path(spark, "invoice_lines_curated")
    return load_invoice_lines(spark, stream_path(data_dir, "invoice_lines"), f"{root}/table", f"{root}/_checkpoint")


INVOICE_LINES_INCREMENTAL_LOAD_SQL = """
SELECT invoice_line_id, invoice_id, stock_item_id, description, package_type, quantity, unit_price, tax_rate,
       tax_amount, line_profit, extended_price, last_edited_when
FROM (SELECT DISTINCT * FROM invoice_lines)
"""


# --------------------------------------------------------------------------- monthly revenue

def stream_monthly_revenue(spark: SparkSession, source: str, invoices: DataFrame, output: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Keep revenue and line counts per invoice month current as lines stream in."""
    lines = file_stream(spark, source, INVOICE_LINES_SCHEMA, files_per_batch)
    headers = invoices.select("invoice_id", year_of("invoice_date").alias("year"),
                              month_of("invoice_date").alias("month"))
    rollup = (lines.dropDuplicates(["invoice_line_id"]).join(headers, "invoice_id")
              .groupBy("year", "month")
              .agg(F.count(F.lit(1)).alias("line_count"), money_sum(line_value()).alias("revenue")))
    _run(rollup.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_versioned_writer(output)))
    return latest_versions(spark, output, ["year", "month"]).select(
        "year", "month", "line_count", F.col("revenue").cast(TOTAL))


def invoice_stream_monthly_revenue(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    root = output or new_output_path(spark, "invoice_stream_monthly_revenue")
    invoices = spark.read.parquet(table_path(data_dir, "invoices"))
    return stream_monthly_revenue(spark, stream_path(data_dir, "invoice_lines"), invoices, f"{root}/updates",
                                  f"{root}/_checkpoint")


INVOICE_STREAM_MONTHLY_REVENUE_SQL = """
WITH dl AS (SELECT DISTINCT * FROM invoice_lines)
SELECT CAST(year(i.invoice_date) AS INT) AS year, CAST(month(i.invoice_date) AS INT) AS month, COUNT(*) AS line_count,
       CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS revenue
FROM dl l JOIN invoices i ON i.invoice_id = l.invoice_id GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- customer balances

def stream_customer_balances(spark: SparkSession, source: str, output: str, checkpoint: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Keep each customer's transaction count, balance and outstanding amount current."""
    tx = file_stream(spark, source, TRANSACTIONS_SCHEMA, files_per_batch)
    balances = (tx.dropDuplicates(["customer_transaction_id"]).groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("transactions"), money_sum("transaction_amount").alias("balance"),
                     money_sum("outstanding_balance").alias("outstanding"),
                     F.max("transaction_date").alias("last_transaction_date")))
    _run(balances.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_versioned_writer(output)))
    return latest_versions(spark, output, ["customer_id"])


def transaction_stream_customer_balance(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    root = output or new_output_path(spark, "transaction_stream_customer_balance")
    return stream_customer_balances(spark, stream_path(data_dir, "customer_transactions"), f"{root}/updates",
                                    f"{root}/_checkpoint")


TRANSACTION_STREAM_CUSTOMER_BALANCE_SQL = """
SELECT customer_id, COUNT(*) AS transactions, CAST(SUM(transaction_amount) AS DECIMAL(38,2)) AS balance,
       CAST(SUM(outstanding_balance) AS DECIMAL(38,2)) AS outstanding, MAX(transaction_date) AS last_transaction_date
FROM (SELECT DISTINCT * FROM customer_transactions) GROUP BY customer_id
"""


# --------------------------------------------------------------------------- catalogue upsert

FED_ORDER = "_fed_order"


def _apply_feed_batch(store: SnapshotStore, quarantine: str, batch: DataFrame, batch_id: int) -> None:
    if store.has_batch(batch_id):
        return
    # The batch is read by several actions below; keep it (recomputed from the source
    # files if an executor is lost) so the documents are not re-read for each.
    batch = batch.persist()
    try:
        _merge_feed_batch(store, quarantine, batch, batch_id)
    finally:
        batch.unpersist()


def _merge_feed_batch(store: SnapshotStore, quarantine: str, batch: DataFrame, batch_id: int) -> None:
    items, malformed = shred_feed(batch)
    malformed.write.mode("overwrite").parquet(f"{quarantine}/malformed/_batch_id={batch_id}")
    items.where(~catalog_xml.is_applicable()).write.mode("overwrite").parquet(f"{quarantine}/invalid/_batch_id={batch_id}")
    order = F.struct("received_at", "feed_id", "item_position")
    valid = items.where(catalog_xml.is_applicable()).withColumn(NAME_KEY, name_key("stock_item_name"))
    incoming = valid.groupBy(NAME_KEY).agg(
        F.max_by(F.struct(*catalog_xml.FED_COLUMNS), order).alias("_latest"),
        F.max(order).alias("_order"), F.min_by(F.col("stock_item_name"), order).alias("_first_name"))
    if incoming.limit(1).count() == 0:
        # Nothing valid arrived (empty or only quarantined documents): the snapshot stands.
        return
    current = store.read()
    joined = current.join(incoming, NAME_KEY, "left")
    newer = F.col("_latest").isNotNull() & (F.col(FED_ORDER).isNull() | (F.col("_order") > F.col(FED_ORDER)))
    keep = [c for c in current.columns if c not in catalog_xml.FED_COLUMNS and c != FED_ORDER]
    updated = joined.select(
        *keep,
        *[F.when(newer, F.col(f"_latest.{c}")).otherwise(F.col(c)).alias(c) for c in catalog_xml.FED_COLUMNS],
        F.when(newer, F.col("_order")).otherwise(F.col(FED_ORDER)).alias(FED_ORDER))
    fresh = incoming.join(current.select(NAME_KEY), NAME_KEY, "left_anti").select(
        NAME_KEY, F.col("_first_name").alias("stock_item_name"),
        *[F.col(f"_latest.{c}").alias(c) for c in catalog_xml.FED_COLUMNS], F.col("_order").alias(FED_ORDER))
    keyed = assign_new_keys(fresh, current.select("stock_item_id"), "stock_item_id",
                            order=["stock_item_name", NAME_KEY], high_water=store.sequence_mark())
    inserted = keyed.select(*[F.col(c) if c in keyed.columns else F.lit(None).cast(current.schema[c].dataType).alias(c)
                              for c in current.columns])
    new_table = updated.select(*current.columns).unionByName(inserted).checkpoint(eager=True)
    mark = new_table.agg(F.max("stock_item_id")).first()[0]
    store.write(new_table, mark, batch_id, changed_items(current, new_table))


def stream_catalog_upsert(spark: SparkSession, source: str, stock_items: DataFrame, output: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Apply catalogue documents to stock items as they arrive; returns the merged catalogue."""
    ensure_checkpoint_dir(spark)
    store = SnapshotStore(spark, f"{output}/stock_items")
    if store.latest_version() == 0:
        start = (stock_items.withColumn(NAME_KEY, name_key("stock_item_name"))
                 .withColumn(FED_ORDER, F.lit(None).cast("struct<received_at: timestamp_ntz, feed_id: bigint, "
                                                          "item_position: int>")))
        store.write(start, start.agg(F.max("stock_item_id")).first()[0], -1)
    feed = file_stream(spark, source, CATALOG_FEED_SCHEMA, files_per_batch)
    _run(feed.writeStream.option("checkpointLocation", f"{output}/_checkpoint")
         .foreachBatch(lambda batch, batch_id: _apply_feed_batch(store, f"{output}/quarantine", batch, batch_id)))
    return store.read().select(NAME_KEY, "stock_item_id", "stock_item_name", *catalog_xml.FED_COLUMNS)


def catalog_feed_stream_upsert(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    root = output or new_output_path(spark, "catalog_feed_stream_upsert")
    stock_items = spark.read.parquet(table_path(data_dir, "stock_items"))
    return stream_catalog_upsert(spark, stream_path(data_dir, "catalog_feed"), stock_items, root)
