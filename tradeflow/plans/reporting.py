"""The sales reporting table: every invoice line next to what it refers to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.money import line_value
from tradeflow.operators.dedupe import distinct_children
from tradeflow.session import new_output_path
from tradeflow.sources.tables import Tables

FACT_COLUMNS = ["invoice_line_id", "invoice_id", "invoice_date", "customer_id", "customer_name", "customer_category", "city_name",
                "state_province_name", "country_name", "stock_item_id", "stock_item_name", "supplier_id", "salesperson_name",
                "quantity", "unit_price", "net_amount", "tax_amount", "line_profit"]


def sales_fact_build(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write each invoice line with its customer, place, item and salesperson; returns the accepted lines.

    A line whose invoice, invoice's customer or stock item doesn't exist is an orphan.  One pass writes
    both kinds, each to its own folder under ``output``; ``missing`` there names what an orphan lacks.
    A missing city or salesperson leaves its columns null.
    """
    t = Tables(spark, data_dir)
    root = output or new_output_path(spark, "sales_fact_build")
    lines = distinct_children(t.invoice_lines, "invoice_id", "invoice_line_id",
                              ["stock_item_id", "quantity", "unit_price", "tax_amount", "line_profit"])
    invoices = t.invoices.select("invoice_id", "invoice_date", "customer_id", "salesperson_person_id", F.lit(True).alias("has_invoice"))
    cities = t.cities.select(F.col("city_id").alias("delivery_city_id"), "city_name", "state_province_name", "country_name")
    customers = (t.customers.select("customer_id", "customer_name", "customer_category", "delivery_city_id", F.lit(True).alias("has_customer"))
                 .join(cities, "delivery_city_id", "left"))
    items = t.stock_items.select("stock_item_id", "stock_item_name", "supplier_id", F.lit(True).alias("has_item"))
    people = t.people.select(F.col("person_id").alias("salesperson_person_id"), F.col("full_name").alias("salesperson_name"))
    missing = F.concat_ws(", ", F.when(F.col("has_invoice").isNull(), "invoice"),
                          F.when(F.col("has_invoice") & F.col("has_customer").isNull(), "customer"),
                          F.when(F.col("has_item").isNull(), "stock item"))
    joined = (lines.join(invoices, "invoice_id", "left").join(customers, "customer_id", "left").join(items, "stock_item_id", "left")
              .join(people, "salesperson_person_id", "left").withColumn("net_amount", line_value()).withColumn("missing", missing))
    (joined.select(*FACT_COLUMNS, "missing", F.when(F.col("missing") == "", "accepted").otherwise("orphan").alias("kind"))
     .write.partitionBy("kind").mode("errorifexists").parquet(root))
    # Read by the whole folder: one of the two kinds may have no lines.
    return spark.read.schema(joined.select(*FACT_COLUMNS, "missing").withColumn("kind", F.lit("")).schema).parquet(root) \
        .where("kind = 'accepted'").select(*FACT_COLUMNS)


SALES_FACT_BUILD_SQL = """
SELECT l.invoice_line_id, l.invoice_id, i.invoice_date, c.customer_id, c.customer_name, c.customer_category,
       t.city_name, t.state_province_name, t.country_name, s.stock_item_id, s.stock_item_name, s.supplier_id,
       p.full_name AS salesperson_name, l.quantity, l.unit_price, CAST(l.quantity * l.unit_price AS DECIMAL(38,2)) AS net_amount,
       l.tax_amount, l.line_profit
FROM (SELECT DISTINCT * FROM invoice_lines) l JOIN invoices i ON i.invoice_id = l.invoice_id
JOIN customers c ON c.customer_id = i.customer_id JOIN stock_items s ON s.stock_item_id = l.stock_item_id
LEFT JOIN cities t ON t.city_id = c.delivery_city_id LEFT JOIN people p ON p.person_id = i.salesperson_person_id
"""
