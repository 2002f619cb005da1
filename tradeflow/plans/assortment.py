"""How stock items sell: which are bought together, and at what price against the list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.dates import month_of, year_of
from tradeflow.functions.money import MONEY, TOTAL, decimal_mean
from tradeflow.operators.dedupe import distinct_children
from tradeflow.sources.tables import Tables

PRICE_MEAN = "decimal(22,6)"


# --------------------------------------------------------------------------- items bought together

def distinct_items(lines: DataFrame, group: str, item: str) -> DataFrame:
    """``group, items``: the different items of each group; rows without a group are left out.

    Each task drops its own repeats first, so a group that has many rows reaches the shuffle as one row a task.
    """
    return lines.where(F.col(group).isNotNull()).groupBy(group).agg(F.collect_set(item).alias("items"))


def count_pairs(held: DataFrame, group: str, item: str, block: int = 200) -> DataFrame:
    """``item_a, item_b, together``: in how many groups each pair of different items lies.

    ``held`` says which group holds which item; repeats make no difference.  A group of up to ``block``
    items makes its pairs where its items were gathered.  The items of a larger one are dealt
    into blocks, and each pair of blocks is joined on its own; so the pairs of one huge group are made in
    many tasks, and each pair once.
    """
    sets = distinct_items(held, group, item)
    pairs = (sets.where(F.size("items") <= block).select("items", F.explode("items").alias("item_a"))
             .select("item_a", F.explode("items").alias("item_b")).where("item_a < item_b"))
    dealt = (sets.where(F.size("items") > block)
             .select(group, F.ceil(F.size("items") / block).cast("int").alias("blocks"), F.explode("items").alias("item"))
             .select(group, "item", F.pmod(F.xxhash64("item"), "blocks").cast("int").alias("own"), "blocks")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.col(group).alias("held_by"), F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "item"))
    # A set number of tasks: few rows make many pairs here, so their size doesn't tell how much work they are.
    dealt = dealt.repartition(int(held.sparkSession.conf.get("spark.sql.shuffle.partitions")), "held_by", "x", "y")
    a, b = dealt.alias("a"), dealt.alias("b")
    met = a.join(b, ["held_by", "x", "y"]).where("a.item < b.item and (x = y or a.own != b.own)")
    return (pairs.unionAll(met.select("a.item", "b.item")).groupBy("item_a", "item_b")
            .agg(F.count(F.lit(1)).alias("together")))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of stock items that an order held together, and how much more often than by chance."""
    lines = Tables(spark, data_dir).order_lines.select("order_id", "stock_item_id")
    orders = lines.agg(F.count_distinct("order_id")).scalar()
    # Gathered as in count_pairs, so that both read one shuffle. Lines without an order count as one more order of their items.
    held = distinct_items(lines, "order_id", "stock_item_id").select(F.explode("items").alias("stock_item_id"))
    loose = lines.where("order_id is null").select("stock_item_id").distinct()
    per_item = held.unionAll(loose).groupBy("stock_item_id").agg(F.count(F.lit(1)).alias("orders"))
    counts = {side: per_item.select(F.col("stock_item_id").alias(f"item_{side}"), F.col("orders").alias(f"orders_{side}")) for side in "ab"}
    pairs = count_pairs(lines, "order_id", "stock_item_id").join(counts["a"], "item_a").join(counts["b"], "item_b")
    lift = F.col("together") * orders.cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("item_a", "item_b", F.col("together").alias("orders_together"), "orders_a", "orders_b", lift.alias("lift"))


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, stock_item_id FROM order_lines),
n AS (SELECT stock_item_id, COUNT(*) AS orders FROM held GROUP BY 1),
pairs AS (SELECT a.stock_item_id AS item_a, b.stock_item_id AS item_b, COUNT(*) AS orders_together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.stock_item_id < b.stock_item_id GROUP BY 1, 2)
SELECT item_a, item_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM order_lines) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN n a ON a.stock_item_id = item_a JOIN n b ON b.stock_item_id = item_b
"""


# --------------------------------------------------------------------------- prices

def items_never_sold_below_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock items whose list price is at or below all prices invoiced for them.

    That holds for an item never invoiced, and can't be known for one with an unknown price.
    """
    t = Tables(spark, data_dir)
    sold = t.invoice_lines.groupBy("stock_item_id").agg(F.min("unit_price").alias("lowest"), F.count("unit_price").alias("priced"),
                                                        F.count(F.lit(1)).alias("lines"))
    return (t.stock_items.select("stock_item_id", "stock_item_name", "unit_price").join(sold, "stock_item_id", "left")
            .where("lines is null or (priced = lines and unit_price <= lowest)").select("stock_item_id", "stock_item_name", "unit_price"))


ITEMS_NEVER_SOLD_BELOW_LIST_SQL = """
SELECT stock_item_id, stock_item_name, unit_price FROM stock_items s
WHERE unit_price <= ALL (SELECT unit_price FROM invoice_lines l WHERE l.stock_item_id = s.stock_item_id)
"""


def stock_item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock item and month, the unit prices invoiced against the list price."""
    t = Tables(spark, data_dir)
    lines = distinct_children(t.invoice_lines, "invoice_id", "invoice_line_id", ["stock_item_id", "unit_price"])
    months = t.invoices.select("invoice_id", year_of("invoice_date").alias("year"), month_of("invoice_date").alias("month"))
    # A few prices a month stand for all lines of an item that sells often.
    prices = (lines.join(months, "invoice_id").groupBy("stock_item_id", "year", "month", F.col("unit_price").alias("price"))
              .agg(F.count(F.lit(1)).alias("lines")))
    items = t.stock_items.select("stock_item_id", "stock_item_name", F.col("unit_price").alias("list_price"))
    count_of = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("lines"))), F.lit(0)).cast("long")
    found = (prices.join(items, "stock_item_id").groupBy("stock_item_id", "stock_item_name", "year", "month", "list_price")
             .agg(count_of(F.col("price").isNotNull()).alias("priced_lines"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                  F.sum(F.col("price") * F.col("lines")).cast(TOTAL).alias("total"), count_of(F.col("price") < F.col("list_price")).alias("below")))
    found = found.withColumn("avg_price", decimal_mean("total", "priced_lines"))
    return found.select("stock_item_id", "stock_item_name", "year", "month", "list_price", "priced_lines", F.col("min_price").cast(MONEY).alias("min_price"),
                        F.col("max_price").cast(MONEY).alias("max_price"), "avg_price",
                        (F.col("avg_price") - F.col("list_price")).cast(PRICE_MEAN).alias("avg_difference"), F.col("below").alias("below_list_lines"))


STOCK_ITEM_PRICE_HISTORY_SQL = """
WITH g AS (
  SELECT s.stock_item_id, s.stock_item_name, CAST(year(i.invoice_date) AS INT) AS year, CAST(month(i.invoice_date) AS INT) AS month,
         s.unit_price AS list_price, COUNT(l.unit_price) AS priced_lines, MIN(l.unit_price) AS min_price, MAX(l.unit_price) AS max_price,
         (2 * SUM((l.unit_price * 100)::HUGEINT) * 10000 + COUNT(l.unit_price)) // (2 * COUNT(l.unit_price)) AS millionths,  -- rounded half up
         COUNT(*) FILTER (l.unit_price < s.unit_price) AS below_list_lines
  FROM (SELECT DISTINCT * FROM invoice_lines) l JOIN invoices i ON i.invoice_id = l.invoice_id
  JOIN stock_items s ON s.stock_item_id = l.stock_item_id GROUP BY ALL)
SELECT stock_item_id, stock_item_name, year, month, list_price, priced_lines, min_price, max_price,
       CAST(millionths * 0.000001 AS DECIMAL(22,6)) AS avg_price,
       CAST(CAST(millionths * 0.000001 AS DECIMAL(22,6)) - list_price AS DECIMAL(22,6)) AS avg_difference, below_list_lines
FROM g
"""
