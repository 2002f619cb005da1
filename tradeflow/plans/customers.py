"""Customer reports: payments, addresses, country codes, billing chains and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.dates import month_start
from tradeflow.functions.text import starts_with_ignoring_case
from tradeflow.operators.dedupe import distinct_by_key
from tradeflow.operators.hierarchy import resolve_chains
from tradeflow.operators.reshape import unpivot_non_null
from tradeflow.sources.tables import Tables


def _finalized(t: Tables) -> DataFrame:
    tx = t.customer_transactions.where(F.col("is_finalized")).select(
        "customer_transaction_id", "customer_id", "transaction_amount")
    return distinct_by_key(tx, "customer_transaction_id")


def top_payment_customers(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Owners of the ``top`` largest finalized transactions, so at most ``top`` customers."""
    t = Tables(spark, data_dir)
    largest = _finalized(t).orderBy(F.desc("transaction_amount"), "customer_transaction_id").limit(top)
    return (t.customers.join(largest.select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", "customer_name", "phone_number"))


TOP_PAYMENT_CUSTOMERS_SQL = """
WITH tx AS (SELECT DISTINCT * FROM customer_transactions WHERE is_finalized),
top5 AS (SELECT customer_id FROM tx ORDER BY transaction_amount DESC, customer_transaction_id LIMIT 5)
SELECT customer_id, customer_name, phone_number FROM customers WHERE customer_id IN (SELECT customer_id FROM top5)
"""


def top_distinct_payers(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` customers by their largest single finalized transaction."""
    t = Tables(spark, data_dir)
    best = (t.customer_transactions.where(F.col("is_finalized")).groupBy("customer_id")
            .agg(F.max("transaction_amount").alias("max_amount")))
    kept = best.orderBy(F.desc("max_amount"), "customer_id").limit(top)
    return (kept.join(t.customers.select("customer_id", "customer_name", "phone_number"), "customer_id")
            .select("customer_id", "customer_name", "phone_number", "max_amount"))


TOP_DISTINCT_PAYERS_SQL = """
WITH b AS (SELECT customer_id, MAX(transaction_amount) AS max_amount FROM customer_transactions
           WHERE is_finalized GROUP BY customer_id ORDER BY max_amount DESC, customer_id LIMIT 5)
SELECT c.customer_id, c.customer_name, c.phone_number, b.max_amount FROM b JOIN customers c ON c.customer_id = b.customer_id
"""

ADDRESS_COLUMNS = ["delivery_address_line1", "delivery_address_line2", "postal_address_line1", "postal_address_line2"]


def customer_addresses(spark: SparkSession, data_dir: str, name_prefix: str = "Bluefin Gifts") -> DataFrame:
    """The four address columns of customers whose name starts with ``name_prefix``, as rows."""
    t = Tables(spark, data_dir)
    chosen = t.customers.where(starts_with_ignoring_case("customer_name", name_prefix)) \
        .select("customer_id", "customer_name", *ADDRESS_COLUMNS)
    return unpivot_non_null(chosen, ["customer_id", "customer_name"], ADDRESS_COLUMNS, "address_kind", "address")


CUSTOMER_ADDRESSES_SQL = """
SELECT customer_id, customer_name, address_kind, address FROM (
  UNPIVOT (SELECT customer_id, customer_name, delivery_address_line1, delivery_address_line2, postal_address_line1,
                  postal_address_line2 FROM customers WHERE starts_with(lower(customer_name), lower('Bluefin Gifts')))
  ON delivery_address_line1, delivery_address_line2, postal_address_line1, postal_address_line2
  INTO NAME address_kind VALUE address)
"""


def country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's alphabetic and numeric code as rows of one text column."""
    t = Tables(spark, data_dir)
    countries = t.cities.select("country_id", "country_name", F.col("iso_alpha3_code").alias("alpha3"),
                                F.col("iso_numeric_code").cast("string").alias("numeric")).distinct()
    return unpivot_non_null(countries, ["country_id", "country_name"], ["alpha3", "numeric"], "code_kind", "code") \
        .distinct()


COUNTRY_CODES_SQL = """
SELECT DISTINCT country_id, country_name, code_kind, code FROM (
  SELECT country_id, country_name, 'alpha3' AS code_kind, iso_alpha3_code AS code FROM cities
  UNION ALL
  SELECT country_id, country_name, 'numeric', CAST(iso_numeric_code AS VARCHAR) FROM cities)
WHERE code IS NOT NULL
"""


def bill_to_account_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's billing chain followed to the account that finally pays."""
    t = Tables(spark, data_dir)
    edges = t.customers.select(F.col("customer_id").alias("node"), F.col("bill_to_customer_id").alias("parent"))
    return resolve_chains(edges).select(F.col("node").alias("customer_id"),
                                        F.col("root").alias("root_customer_id"), F.col("hops").cast("int"))


BILL_TO_ACCOUNT_ROOTS_SQL = """
WITH RECURSIVE walk(start, cur, hops, path) AS (
  SELECT customer_id, customer_id, 0, [customer_id] FROM customers
  UNION ALL
  SELECT w.start, c.bill_to_customer_id, w.hops + 1, list_append(w.path, c.bill_to_customer_id)
  FROM walk w JOIN customers c ON c.customer_id = w.cur
  WHERE c.bill_to_customer_id <> c.customer_id
    AND c.bill_to_customer_id IN (SELECT customer_id FROM customers)
    AND NOT list_contains(w.path, c.bill_to_customer_id)),
last AS (SELECT start, arg_max(cur, hops) AS cur, MAX(hops) AS hops FROM walk GROUP BY start)
SELECT l.start AS customer_id,
       CASE WHEN c.bill_to_customer_id = c.customer_id
              OR c.bill_to_customer_id NOT IN (SELECT customer_id FROM customers) THEN l.cur END AS root_customer_id,
       CAST(l.hops AS INT) AS hops
FROM last l JOIN customers c ON c.customer_id = l.cur
"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers first invoiced in a month were invoiced again in each later month.

    Every cohort has a row for each month up to the latest invoice's, also where nobody came back.
    """
    invoices = Tables(spark, data_dir).invoices.select("customer_id", month_start("invoice_date").alias("month"))
    active = invoices.distinct()
    joined = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = lambda month: F.months_between(month, "cohort_month").cast("int")
    returned = (active.join(joined, "customer_id").groupBy("cohort_month", since("month").alias("months_since"))
                .agg(F.count(F.lit(1)).alias("active_customers")))
    cohorts = joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    latest = invoices.agg(F.max("month")).scalar()
    grid = cohorts.select("cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), since(latest))).alias("months_since"))
    active_customers = F.coalesce("active_customers", F.lit(0))
    return (grid.join(returned, ["cohort_month", "months_since"], "left")
            .select("cohort_month", "months_since", "cohort_size", active_customers.alias("active_customers"),
                    (active_customers / F.col("cohort_size")).alias("retention")))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_date)::DATE AS month FROM invoices),
joined AS (SELECT customer_id, MIN(month) AS cohort_month FROM active GROUP BY 1),
cohorts AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM joined GROUP BY 1),
grid AS (SELECT cohort_month, cohort_size, unnest(generate_series(cohort_month, (SELECT MAX(month) FROM active), INTERVAL 1 MONTH))::DATE AS month
         FROM cohorts)
SELECT g.cohort_month, CAST(datediff('month', g.cohort_month, g.month) AS INT) AS months_since, g.cohort_size,
       COUNT(a.customer_id) AS active_customers, COUNT(a.customer_id) / g.cohort_size AS retention
FROM grid g LEFT JOIN (SELECT * FROM active JOIN joined USING (customer_id)) a ON a.cohort_month = g.cohort_month AND a.month = g.month
GROUP BY g.cohort_month, g.month, g.cohort_size
"""
