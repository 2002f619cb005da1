"""Sales-order reports and the parameterised order-value routines.

Order values are summed per order over distinct order lines (both steps two-phase, so
neither a group of copies nor a huge order is a hot spot) and only then joined to order
headers and customers.  Top-k reports use
``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k followed by a merge
(no full sort); paging adds an offset to the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.dates import dotted_date, month_name, quarter_of, year_third
from tradeflow.functions.money import MONEY, TOTAL, line_value, money_sum, round_half_up
from tradeflow.functions.text import name_key
from tradeflow.operators.dedupe import distinct_children
from tradeflow.sources.tables import Tables


def distinct_order_lines(t: Tables, columns, orders: DataFrame | None = None, few: bool = False) -> DataFrame:
    return distinct_children(t.order_lines, "order_id", "order_line_id", list(columns), parents=orders,
                             few_parents=few)


def order_values(t: Tables, orders: DataFrame | None = None, few: bool = False) -> DataFrame:
    """Per order with lines: ``order_value`` (NULL when every price is NULL) and line count."""
    lines = distinct_order_lines(t, ["quantity", "unit_price"], orders, few)
    return lines.groupBy("order_id").agg(money_sum(line_value()).alias("order_value"),
                                         F.count(F.lit(1)).alias("line_count"))


# --------------------------------------------------------------------------- paging and top-k

def picked_orders_page(spark: SparkSession, data_dir: str, page: int = 11, page_size: int = 100,
                       min_price: float = 100, min_quantity: int = 20) -> DataFrame:
    """Page ``page`` of expensive or bulk lines on picked orders, with date texts.

    Lines qualify on ``unit_price > min_price OR quantity > min_quantity``; the page is
    cut from the ordered candidates with an offset and a limit, so only
    ``page * page_size`` rows per partition are kept while sorting.
    """
    t = Tables(spark, data_dir)
    picked = (t.sales_orders.where(F.col("picking_completed_when").isNotNull())
              .select("order_id", "order_date", "customer_id"))
    # Repeats are equal in every column, so they may be dropped after the filter.
    lines = distinct_children(t.order_lines.where((F.col("unit_price") > F.lit(min_price)) | (F.col("quantity") > F.lit(min_quantity))),
                              "order_id", "order_line_id", [])
    customers = t.customers.select("customer_id", "customer_name")
    rows = (lines.join(picked, "order_id")
            .select("order_id", "order_line_id", "order_date", "customer_id",
                    quarter_of("order_date").alias("quarter"), year_third("order_date").alias("year_third")))
    order = ["quarter", "year_third", "order_date", "order_id", "order_line_id"]
    skip = (page - 1) * page_size
    cut = rows.orderBy(*order).offset(skip).limit(page_size)
    return (cut.join(customers, "customer_id", "left")
            .withColumn("row_number", (F.row_number().over(Window.orderBy(*order)) + F.lit(skip)).cast("bigint"))
            .select("row_number", "order_id", "order_line_id", "order_date",
                    dotted_date("order_date").alias("order_date_text"), month_name("order_date").alias("month_name"),
                    "quarter", "year_third", "customer_name"))


PICKED_ORDERS_PAGE_SQL = """
WITH ol AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT ol.order_id, ol.order_line_id, o.order_date, o.customer_id,
             CAST(quarter(o.order_date) AS INT) AS quarter, CAST(ceil(month(o.order_date) / 4.0) AS INT) AS year_third
      FROM ol JOIN sales_orders o ON o.order_id = ol.order_id
      WHERE o.picking_completed_when IS NOT NULL AND (ol.unit_price > 100 OR ol.quantity > 20)),
n AS (SELECT *, CAST(row_number() OVER (ORDER BY quarter, year_third, order_date, order_id, order_line_id) AS BIGINT) AS row_number FROM c)
SELECT n.row_number, n.order_id, n.order_line_id, n.order_date, strftime(n.order_date, '%d.%m.%Y') AS order_date_text,
       strftime(n.order_date, '%B') AS month_name, n.quarter, n.year_third, cu.customer_name
FROM n LEFT JOIN customers cu ON cu.customer_id = n.customer_id
WHERE n.row_number BETWEEN 1001 AND 1100
"""


def latest_orders(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` latest sales orders with salesperson and contact names."""
    t = Tables(spark, data_dir)
    order = [F.desc("order_date"), F.desc("order_id")]
    latest = (t.sales_orders.select("order_id", "order_date", "salesperson_person_id", "contact_person_id")
              .orderBy(*order).limit(top))
    people = t.people.select("person_id", "full_name")
    sales = people.select(F.col("person_id").alias("salesperson_person_id"), F.col("full_name").alias("salesperson_name"))
    contacts = people.select(F.col("person_id").alias("contact_person_id"), F.col("full_name").alias("contact_name"))
    return (latest.join(sales, "salesperson_person_id", "left").join(contacts, "contact_person_id", "left")
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "order_id", "order_date", "salesperson_name", "contact_name"))


LATEST_ORDERS_SQL = """
WITH o AS (SELECT *, CAST(row_number() OVER (ORDER BY order_date DESC, order_id DESC) AS INT) AS rank FROM sales_orders)
SELECT o.rank, o.order_id, o.order_date, s.full_name AS salesperson_name, c.full_name AS contact_name
FROM o LEFT JOIN people s ON s.person_id = o.salesperson_person_id LEFT JOIN people c ON c.person_id = o.contact_person_id
WHERE o.rank <= 10
"""


def buyers_of_item(spark: SparkSession, data_dir: str, item_name: str = "Office keyring (Yellow)") -> DataFrame:
    """Customers with at least one order line for the named item (case and trailing spaces ignored)."""
    t = Tables(spark, data_dir)
    items = t.stock_items.where(name_key("stock_item_name") == F.lit(item_name.rstrip(" ").lower())) \
        .select("stock_item_id")
    orders = (t.order_lines.select("order_id", "stock_item_id").join(items, "stock_item_id", "left_semi")
              .select("order_id").distinct())
    buyers = t.sales_orders.select("order_id", "customer_id").join(orders, "order_id", "left_semi") \
        .select("customer_id").distinct()
    return t.customers.join(buyers, "customer_id", "left_semi").select("customer_id", "customer_name", "phone_number")


BUYERS_OF_ITEM_SQL = """
SELECT c.customer_id, c.customer_name, c.phone_number FROM customers c
WHERE c.customer_id IN (
  SELECT o.customer_id FROM sales_orders o JOIN order_lines l ON l.order_id = o.order_id
  JOIN stock_items s ON s.stock_item_id = l.stock_item_id
  WHERE lower(rtrim(s.stock_item_name)) = lower(rtrim('Office keyring (Yellow)')))
"""


# --------------------------------------------------------------------------- order-value routines

def _valued_orders(t: Tables) -> DataFrame:
    values = order_values(t).where(F.col("order_value").isNotNull())
    return values.join(t.sales_orders.select("order_id", "customer_id"), "order_id")


def top_order_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer of the single largest order by line value (ties broken by order id)."""
    t = Tables(spark, data_dir)
    return (_valued_orders(t).orderBy(F.desc("order_value"), "order_id").limit(1)
            .select("customer_id", "order_id", "order_value"))


TOP_ORDER_CUSTOMER_SQL = """
WITH ol AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT order_id, CAST(SUM(unit_price * quantity) AS DECIMAL(38,2)) AS order_value FROM ol GROUP BY order_id)
SELECT o.customer_id, v.order_id, v.order_value FROM v JOIN sales_orders o ON o.order_id = v.order_id
WHERE v.order_value IS NOT NULL ORDER BY v.order_value DESC, v.order_id LIMIT 1
"""


def top_order_customer_by_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer whose order value equals the maximum; two orders at the maximum fail the job.

    The tie check is part of the plan (``raise_error``), so the job fails when it runs
    rather than silently returning one of the tied customers.
    """
    t = Tables(spark, data_dir)
    valued = _valued_orders(t)
    top = valued.agg(F.max("order_value")).scalar()
    at_max = valued.where(F.col("order_value") == top)
    summary = at_max.agg(F.count(F.lit(1)).alias("_orders"), F.min("customer_id").alias("_customer"))
    tie = F.raise_error(F.concat(F.lit("top_order_customer_by_max: "), F.col("_orders").cast("string"),
                                 F.lit(" orders tie for the maximum order value")))
    return summary.select(F.when(F.col("_orders") > 1, tie).otherwise(F.col("_customer"))
                          .cast("bigint").alias("customer_id"))


TOP_ORDER_CUSTOMER_BY_MAX_SQL = """
WITH ol AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT order_id, SUM(unit_price * quantity) AS order_value FROM ol GROUP BY order_id),
j AS (SELECT o.customer_id, v.order_value FROM v JOIN sales_orders o ON o.order_id = v.order_id WHERE v.order_value IS NOT NULL)
SELECT CAST(CASE WHEN COUNT(*) > 1 THEN error('tie') ELSE MIN(customer_id) END AS BIGINT) AS customer_id
FROM j WHERE order_value = (SELECT MAX(order_value) FROM j)
"""


def customer_order_totals(t: Tables, orders: DataFrame | None = None) -> DataFrame:
    """Per customer present in customers with an order line: ``sale_sum`` over distinct lines.

    ``orders`` restricts the work to some orders (one customer's, for the procedure); their
    lines are then filtered before deduplication.
    """
    headers = t.sales_orders.select("order_id", "customer_id")
    if orders is not None:
        headers = orders.select("order_id", "customer_id")
    per_order = order_values(t, headers if orders is not None else None, few=orders is not None)
    return (per_order.join(headers, "order_id").groupBy("customer_id")
            .agg(money_sum("order_value").alias("sale_sum"))
            .join(t.customers.select("customer_id"), "customer_id", "left_semi"))


def customer_sales_procedure(spark: SparkSession, data_dir: str, customer_id: int | None = 6) -> DataFrame:
    """Total ordered value of one customer; no row without order lines; a NULL id is rejected."""
    if customer_id is None:
        raise ValueError("customer_sales_procedure: customer_id must not be NULL")
    t = Tables(spark, data_dir)
    orders = t.sales_orders.where(F.col("customer_id") == F.lit(customer_id)).select("order_id", "customer_id")
    return customer_order_totals(t, orders).select("sale_sum")


CUSTOMER_SALES_PROCEDURE_SQL = """
WITH ol AS (SELECT DISTINCT * FROM order_lines)
SELECT CAST(SUM(ol.unit_price * ol.quantity) AS DECIMAL(38,2)) AS sale_sum
FROM ol JOIN sales_orders o ON o.order_id = ol.order_id JOIN customers c ON c.customer_id = o.customer_id
WHERE o.customer_id = 6 GROUP BY o.customer_id
"""


def customer_sales_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's total ordered value as a ``decimal(18,2)`` value, NULL without lines."""
    t = Tables(spark, data_dir)
    totals = customer_order_totals(t)
    return (t.customers.select("customer_id").join(totals, "customer_id", "left")
            .select("customer_id", round_half_up("sale_sum", 2, 18).cast(MONEY).alias("sale_sum")))


CUSTOMER_SALES_SCALAR_SQL = """
WITH ol AS (SELECT DISTINCT * FROM order_lines),
s AS (SELECT o.customer_id, SUM(ol.unit_price * ol.quantity) AS sale_sum
      FROM ol JOIN sales_orders o ON o.order_id = ol.order_id GROUP BY o.customer_id)
SELECT c.customer_id, CAST(s.sale_sum AS DECIMAL(18,2)) AS sale_sum FROM customers c LEFT JOIN s ON s.customer_id = c.customer_id
"""


def customer_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-customer total as a table applied to every customer; customers without lines drop out."""
    t = Tables(spark, data_dir)
    return customer_order_totals(t).select("customer_id", F.col("sale_sum").cast(TOTAL).alias("sum_total"))


CUSTOMER_SALES_TABLE_SQL = """
WITH ol AS (SELECT DISTINCT * FROM order_lines)
SELECT o.customer_id, CAST(SUM(ol.unit_price * ol.quantity) AS DECIMAL(38,2)) AS sum_total
FROM ol JOIN sales_orders o ON o.order_id = ol.order_id JOIN customers c ON c.customer_id = o.customer_id
GROUP BY o.customer_id
"""


def register_sql_routines(spark: SparkSession, data_dir: str) -> None:
    """Expose the per-customer totals to SQL callers.

    Registers the ``customer_sale_totals`` view and two temporary SQL functions over it:
    ``customer_sale_sum(id)``, a scalar (NULL without order lines), and
    ``customer_sales_rows(id)``, a table function with no row without order lines, meant
    to be applied laterally to every customer:
    ``SELECT t.* FROM customers c, LATERAL customer_sales_rows(c.customer_id) t``.
    Catalyst inlines both into joins against the view.  The scalar form is written as an
    aggregate subquery (the view has one row per customer, so ``MAX`` is that row's value),
    which decorrelates into an outer join with an aggregate.
    """
    customer_order_totals(Tables(spark, data_dir)).createOrReplaceTempView("customer_sale_totals")
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION customer_sale_sum(id BIGINT) RETURNS DECIMAL(18,2)
                 RETURN (SELECT MAX(CAST(sale_sum AS DECIMAL(18,2))) FROM customer_sale_totals
                         WHERE customer_id = id)""")
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION customer_sales_rows(id BIGINT)
                 RETURNS TABLE (customer_id BIGINT, sum_total DECIMAL(38,2))
                 RETURN SELECT customer_id, CAST(sale_sum AS DECIMAL(38,2)) FROM customer_sale_totals
                        WHERE customer_id = id""")
