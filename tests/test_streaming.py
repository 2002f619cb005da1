"""Streaming jobs: results independent of batch boundaries, stops and restarts."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tradeflow.plans import sales
from tradeflow.sources.tables import Tables, read_table
from tradeflow.streaming import jobs


def _arrivals(df, column, parts):
    """Split rows into ``parts`` arrival groups by ``column`` order (exact repeats may land apart)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(column, F.xxhash64(*df.columns)))) \
        .checkpoint(eager=True)
    return [ranked.where(F.col("_part") == i + 1).drop("_part") for i in range(parts)]


def _feed(groups, folder):
    """Let each group arrive as new files in the stream's source folder."""
    for g in groups:
        g.coalesce(1).write.mode("append").parquet(folder)


def _same(a, b):
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_incremental_load_survives_restart(spark, data_dir, tmp_path):
    lines = read_table(spark, data_dir, "invoice_lines")
    repeats = lines.limit(40)
    groups = _arrivals(lines.unionByName(repeats), "last_edited_when", 4)
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    _feed(groups[:2], src)
    first = jobs.load_invoice_lines(spark, src, f"{root}/table", f"{root}/_cp", files_per_batch=1)
    assert 0 < first.count() < lines.distinct().count()
    _feed(groups[2:], src)
    final = jobs.load_invoice_lines(spark, src, f"{root}/table", f"{root}/_cp", files_per_batch=1)
    assert _same(final, lines.distinct().select(*final.columns))
    raw = spark.read.parquet(f"{root}/table")
    assert raw.count() == lines.distinct().count()


def test_monthly_revenue_stream_equals_batch_rollup(spark, data_dir, tmp_path):
    lines = read_table(spark, data_dir, "invoice_lines")
    groups = _arrivals(lines.unionByName(lines.limit(25)), "last_edited_when", 3)
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    invoices = read_table(spark, data_dir, "invoices")
    _feed(groups[:1], src)
    jobs.stream_monthly_revenue(spark, src, invoices, f"{root}/updates", f"{root}/_cp", files_per_batch=1)
    _feed(groups[1:], src)
    streamed = jobs.stream_monthly_revenue(spark, src, invoices, f"{root}/updates", f"{root}/_cp",
                                           files_per_batch=1)
    batch = sales.monthly_revenue(Tables(spark, data_dir))
    assert _same(streamed.select("year", "month", "revenue"), batch.select("year", "month", "revenue"))


def test_customer_balance_stream_ignores_arrival_order(spark, data_dir, tmp_path):
    tx = read_table(spark, data_dir, "customer_transactions")
    groups = _arrivals(tx, "customer_transaction_id", 3)[::-1]
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    _feed(groups[:2], src)
    jobs.stream_customer_balances(spark, src, f"{root}/updates", f"{root}/_cp", files_per_batch=1)
    _feed(groups[2:], src)
    streamed = jobs.stream_customer_balances(spark, src, f"{root}/updates", f"{root}/_cp", files_per_batch=1)
    expected = (tx.dropDuplicates(["customer_transaction_id"]).groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("transactions"),
                     F.sum("transaction_amount").cast("decimal(38,2)").alias("balance"),
                     F.sum("outstanding_balance").cast("decimal(38,2)").alias("outstanding"),
                     F.max("transaction_date").alias("last_transaction_date")))
    assert _same(streamed, expected.select(*streamed.columns))
