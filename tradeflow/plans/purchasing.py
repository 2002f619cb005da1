"""Purchasing reports: suppliers without orders, purchase orders by delivery method, and lead times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.dates import date_range_filter, month_of, year_of
from tradeflow.sources.tables import Tables


def suppliers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers whose id appears in no purchase order (an anti join, not an outer join plus filter)."""
    t = Tables(spark, data_dir)
    return (t.suppliers.select("supplier_id", "supplier_name")
            .join(t.purchase_orders.select("supplier_id"), "supplier_id", "left_anti"))


SUPPLIERS_WITHOUT_ORDERS_SQL = """
SELECT s.supplier_id, s.supplier_name FROM suppliers s
WHERE NOT EXISTS (SELECT 1 FROM purchase_orders p WHERE p.supplier_id = s.supplier_id)
"""


def purchases_by_delivery(spark: SparkSession, data_dir: str, start: str = "2014-01-01", end: str = "2014-01-31",
                          methods=("Air Freight", "Refrigerated Air Freight")) -> DataFrame:
    """Purchase orders dated in [start, end] sent by one of ``methods`` (case and outer spaces ignored)."""
    t = Tables(spark, data_dir)
    wanted = [m.strip().lower() for m in methods]
    orders = (t.purchase_orders.where(date_range_filter("order_date", start, end))
              .where(F.lower(F.trim(F.col("delivery_method_name"))).isin(wanted))
              .select("purchase_order_id", "order_date", "delivery_method_name", "expected_delivery_date",
                      "supplier_id", "contact_person_id"))
    suppliers = t.suppliers.select("supplier_id", "supplier_name")
    contacts = t.people.select(F.col("person_id").alias("contact_person_id"),
                               F.col("full_name").alias("contact_person_name"))
    return (orders.join(suppliers, "supplier_id", "left").join(contacts, "contact_person_id", "left")
            .select("purchase_order_id", "order_date", "delivery_method_name", "expected_delivery_date",
                    "supplier_id", "supplier_name", "contact_person_name"))


PURCHASES_BY_DELIVERY_SQL = """
SELECT p.purchase_order_id, p.order_date, p.delivery_method_name, p.expected_delivery_date, p.supplier_id,
       s.supplier_name, pe.full_name AS contact_person_name
FROM purchase_orders p LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
LEFT JOIN people pe ON pe.person_id = p.contact_person_id
WHERE p.order_date BETWEEN DATE '2014-01-01' AND DATE '2014-01-31'
  AND lower(trim(p.delivery_method_name)) IN ('air freight', 'refrigerated air freight')
"""


def supplier_lead_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier and month, how long purchase orders were expected to take and how long they took.

    A finalized order is delivered when the last of its goods arrived.  Means cover the orders that have
    both an expected and a delivered date.
    """
    t = Tables(spark, data_dir)
    arrived = t.purchase_order_lines.groupBy("purchase_order_id").agg(F.max("last_receipt_date").alias("arrived"))
    orders = (t.purchase_orders.select("purchase_order_id", "supplier_id", "order_date", "expected_delivery_date", "is_order_finalized")
              .join(arrived, "purchase_order_id", "left"))
    delivered = F.when(F.col("is_order_finalized") & F.col("expected_delivery_date").isNotNull(), F.col("arrived"))
    days = {"expected": F.datediff("expected_delivery_date", "order_date"), "delivered": F.datediff("delivered", "order_date"),
            "late": F.datediff("delivered", "expected_delivery_date")}
    mean = lambda name: F.avg(F.when(F.col("delivered").isNotNull(), days[name]))
    months = (orders.withColumn("delivered", delivered).groupBy("supplier_id", year_of("order_date").alias("year"), month_of("order_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("orders"), F.count("delivered").alias("compared_orders"), mean("expected").alias("avg_expected_days"),
                   mean("delivered").alias("avg_delivered_days"), mean("late").alias("avg_days_late"), F.count_if(days["late"] > 0).alias("late_orders")))
    return months.join(t.suppliers.select("supplier_id", "supplier_name"), "supplier_id").select(
        "supplier_id", "supplier_name", *[c for c in months.columns if c != "supplier_id"])


SUPPLIER_LEAD_TIME_PROFILE_SQL = """
WITH o AS (
  SELECT p.supplier_id, p.order_date, p.expected_delivery_date AS expected,
         CASE WHEN p.is_order_finalized AND p.expected_delivery_date IS NOT NULL THEN
           (SELECT MAX(last_receipt_date) FROM purchase_order_lines l WHERE l.purchase_order_id = p.purchase_order_id) END AS delivered
  FROM purchase_orders p)
SELECT s.supplier_id, s.supplier_name, CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month,
       COUNT(*) AS orders, COUNT(delivered) AS compared_orders,
       AVG(expected - order_date) FILTER (delivered IS NOT NULL) AS avg_expected_days, AVG(delivered - order_date) AS avg_delivered_days,
       AVG(delivered - expected) AS avg_days_late, COUNT(*) FILTER (delivered > expected) AS late_orders
FROM o JOIN suppliers s ON s.supplier_id = o.supplier_id GROUP BY 1, 2, 3, 4
"""
