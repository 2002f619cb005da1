"""Goods coming in and going out, by stock item and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.operators.dedupe import distinct_children
from tradeflow.sources.tables import Tables


def stock_movement_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each stock item received and shipped a day, with the balance since the first movement.

    The opening stock is unknown and counts as nothing, so a balance may be negative.
    """
    t = Tables(spark, data_dir)
    received = distinct_children(t.purchase_order_lines, "purchase_order_id", "purchase_order_line_id",
                                 ["stock_item_id", "last_receipt_date", "received_outers"])
    shipped = distinct_children(t.order_lines, "order_id", "order_line_id", ["stock_item_id", "picking_completed_when", "picked_quantity"])
    moved = (received.select("stock_item_id", F.col("last_receipt_date").alias("movement_date"), F.col("received_outers").cast("long").alias("outers"))
             .where("outers <> 0")
             .unionByName(shipped.select("stock_item_id", F.to_date("picking_completed_when").alias("movement_date"),
                                         F.col("picked_quantity").cast("long").alias("shipped")).where("shipped <> 0"), allowMissingColumns=True)
             .where("movement_date is not null"))
    # Days are summed before they meet the items: what is left of one item has at most a row a day.
    days = moved.groupBy("stock_item_id", "movement_date").agg(F.sum("outers").alias("outers"), F.coalesce(F.sum("shipped"), F.lit(0)).alias("shipped_units"))
    units = (days.join(t.stock_items.select("stock_item_id", "quantity_per_outer"), "stock_item_id")
             .withColumn("received_units", F.coalesce(F.col("outers") * F.col("quantity_per_outer"), F.lit(0))))
    so_far = Window.partitionBy("stock_item_id").orderBy("movement_date").rowsBetween(Window.unboundedPreceding, 0)
    return units.select("stock_item_id", "movement_date", "received_units", "shipped_units",
                        F.sum(F.col("received_units") - F.col("shipped_units")).over(so_far).alias("balance"))


STOCK_MOVEMENT_LEDGER_SQL = """
WITH m AS (
  SELECT l.stock_item_id, l.last_receipt_date AS movement_date, l.received_outers::BIGINT * s.quantity_per_outer AS received, 0 AS shipped
  FROM (SELECT DISTINCT * FROM purchase_order_lines) l JOIN stock_items s ON s.stock_item_id = l.stock_item_id
  WHERE l.received_outers <> 0 AND l.last_receipt_date IS NOT NULL
  UNION ALL
  SELECT l.stock_item_id, l.picking_completed_when::DATE, 0, l.picked_quantity
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN stock_items s ON s.stock_item_id = l.stock_item_id
  WHERE l.picked_quantity <> 0 AND l.picking_completed_when IS NOT NULL),
d AS (SELECT stock_item_id, movement_date, SUM(received)::BIGINT AS received_units, SUM(shipped)::BIGINT AS shipped_units FROM m GROUP BY 1, 2)
SELECT *, SUM(received_units - shipped_units) OVER (PARTITION BY stock_item_id ORDER BY movement_date)::BIGINT AS balance FROM d
"""
