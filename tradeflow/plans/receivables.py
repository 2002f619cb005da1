"""What customers owe and pay: matching payments to invoices, aging, credit-hold reviews, and invoices against the ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.dates import as_date
from tradeflow.functions.money import TOTAL, money_sum
from tradeflow.functions.text import equals_ignoring_case
from tradeflow.operators.dedupe import distinct_by_key, distinct_children
from tradeflow.operators.running import in_ranges, running, running_sum
from tradeflow.session import new_output_path
from tradeflow.sources.tables import Tables

INVOICE, PAYMENT = "Customer Invoice", "Customer Payment Received"


def _as_of(transactions: DataFrame, as_of: dt.date | str | None) -> Column:
    """The given day, or the latest transaction's."""
    return transactions.agg(F.max("transaction_date")).scalar() if as_of is None else as_date(as_of)


# --------------------------------------------------------------------------- payment matching

def _along_the_customer(amounts: DataFrame, name: str) -> DataFrame:
    """Give each amount its place on its customer's line of money: ``customer_id, start, stop, name``."""
    order = ["transaction_date", "customer_transaction_id"]
    summed = running_sum(in_ranges(amounts, "customer_id", order), "customer_id", order, {"stop": F.col("amount")})
    return summed.select("customer_id", F.col("stop").cast(TOTAL).alias("stop"), (F.col("stop") - F.col("amount")).cast(TOTAL).alias("start"),
                         F.col("customer_transaction_id").alias(name))


def match_in_order(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Apply each customer's payments to the customer's invoices, both in order of date and id.

    Both inputs have ``customer_id, customer_transaction_id, transaction_date, amount`` with amounts
    above zero.  Laid end to end, a customer's invoices and payments cut the same line of money into
    two sets of intervals, and each overlap is money applied.  An overlap ends where an invoice or a
    payment ends, so it is found by walking down the ends: the invoice and the payment seen last
    are those that cover it.  No invoice is ever paired with a payment that doesn't touch it, and a
    customer with most of the rows is walked in many tasks.
    """
    owed = _along_the_customer(invoices, "id").withColumn("is_payment", F.lit(False))
    paid = _along_the_customer(payments, "id").withColumn("is_payment", F.lit(True))
    ends = owed.unionByName(paid).withColumn("down", -F.col("stop"))
    interval = F.struct("stop", "start", "id")
    order = ["down", "is_payment"]
    covered = running(in_ranges(ends, "customer_id", order), "customer_id", order, {
        "invoice": (F.min, F.when(~F.col("is_payment"), interval), F.least),
        "payment": (F.min, F.when(F.col("is_payment"), interval), F.least)})
    applied = F.least("invoice.stop", "payment.stop") - F.greatest("invoice.start", "payment.start")
    # Of an invoice and a payment with the same end, one also sees the neighbour it only touches.
    return (covered.where("invoice is not null and payment is not null").withColumn("applied", applied).where("applied > 0")
            .select("customer_id", F.col("invoice.id").alias("invoice_transaction_id"), F.col("payment.id").alias("payment_transaction_id"),
                    F.col("applied").cast(TOTAL).alias("applied_amount")))


def unreferenced_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments without an invoice number, applied to the oldest invoices that no payment names."""
    transactions = distinct_by_key(Tables(spark, data_dir).customer_transactions.select(
        "customer_transaction_id", "customer_id", "transaction_type", "invoice_id", "transaction_date", "transaction_amount"),
        "customer_transaction_id")
    payments = transactions.where(equals_ignoring_case("transaction_type", PAYMENT))
    named = payments.where("invoice_id is not null").select("invoice_id").distinct()
    invoices = transactions.where(equals_ignoring_case("transaction_type", INVOICE) & (F.col("transaction_amount") > 0))
    # Invoices without a number can't be named; they stay out of the join.
    unnamed = invoices.where("invoice_id is not null").join(named, "invoice_id", "left_anti").unionByName(invoices.where("invoice_id is null"))
    columns = ["customer_id", "customer_transaction_id", "transaction_date"]
    return match_in_order(
        unnamed.select(*columns, F.col("transaction_amount").alias("amount")),
        payments.where("invoice_id is null and transaction_amount < 0").select(*columns, (-F.col("transaction_amount")).alias("amount")))


UNREFERENCED_PAYMENT_MATCHING_SQL = """
WITH t AS (SELECT DISTINCT * FROM customer_transactions),
pay AS (SELECT * FROM t WHERE lower(rtrim(transaction_type)) = 'customer payment received'),
p AS (SELECT customer_id, customer_transaction_id, -transaction_amount AS amount,
             SUM(-transaction_amount) OVER (PARTITION BY customer_id ORDER BY transaction_date, customer_transaction_id
                                            ROWS UNBOUNDED PRECEDING) AS stop
      FROM pay WHERE invoice_id IS NULL AND transaction_amount < 0),
i AS (SELECT customer_id, customer_transaction_id, transaction_amount AS amount,
             SUM(transaction_amount) OVER (PARTITION BY customer_id ORDER BY transaction_date, customer_transaction_id
                                           ROWS UNBOUNDED PRECEDING) AS stop
      FROM t WHERE lower(rtrim(transaction_type)) = 'customer invoice' AND transaction_amount > 0
        AND NOT EXISTS (SELECT 1 FROM pay WHERE pay.invoice_id = t.invoice_id))
SELECT i.customer_id, i.customer_transaction_id AS invoice_transaction_id, p.customer_transaction_id AS payment_transaction_id,
       CAST(least(i.stop, p.stop) - greatest(i.stop - i.amount, p.stop - p.amount) AS DECIMAL(38,2)) AS applied_amount
FROM i JOIN p ON i.customer_id = p.customer_id AND i.stop > p.stop - p.amount AND p.stop > i.stop - i.amount
"""


# --------------------------------------------------------------------------- aging and credit hold

BANDS = [("not_overdue", None, 0), ("overdue_1_30", 1, 30), ("overdue_31_60", 31, 60), ("overdue_61_90", 61, 90), ("overdue_over_90", 91, None)]


def receivables_aging(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Each customer's open invoices summed by days overdue on ``as_of`` (the latest transaction's day by default)."""
    t = Tables(spark, data_dir)
    open_items = t.customer_transactions.where(equals_ignoring_case("transaction_type", INVOICE) & (F.col("outstanding_balance") > 0))
    # One row a customer and day goes on to meet the customers, however many invoices it has.
    by_day = (distinct_by_key(open_items.select("customer_transaction_id", "customer_id", "transaction_date", "outstanding_balance"),
                              "customer_transaction_id")
              .groupBy("customer_id", "transaction_date").agg(money_sum("outstanding_balance").alias("amount")))
    due = by_day.join(t.customers.select("customer_id", "customer_name", "payment_days"), "customer_id").withColumn(
        "due_date", F.date_add("transaction_date", F.col("payment_days")))
    late = F.datediff(_as_of(t.customer_transactions, as_of), F.col("due_date"))

    def band(first: int | None, last: int | None) -> Column:
        inside = (late >= (first if first is not None else late)) & (late <= (last if last is not None else late))
        return F.sum(F.when(inside, F.col("amount")).otherwise(F.lit(0).cast(TOTAL))).cast(TOTAL)

    return due.groupBy("customer_id", "customer_name").agg(
        *[band(first, last).alias(name) for name, first, last in BANDS],
        money_sum("amount").alias("total_outstanding"), F.min("due_date").alias("oldest_due_date"))


RECEIVABLES_AGING_SQL = """
WITH o AS (
  SELECT c.customer_id, c.customer_name, t.outstanding_balance AS amount, t.transaction_date + c.payment_days AS due,
         (SELECT MAX(transaction_date) FROM customer_transactions) - (t.transaction_date + c.payment_days) AS late
  FROM (SELECT DISTINCT * FROM customer_transactions) t JOIN customers c ON c.customer_id = t.customer_id
  WHERE lower(rtrim(t.transaction_type)) = 'customer invoice' AND t.outstanding_balance > 0)
SELECT customer_id, customer_name,
       CAST(COALESCE(SUM(amount) FILTER (late <= 0), 0) AS DECIMAL(38,2)) AS not_overdue,
       CAST(COALESCE(SUM(amount) FILTER (late BETWEEN 1 AND 30), 0) AS DECIMAL(38,2)) AS overdue_1_30,
       CAST(COALESCE(SUM(amount) FILTER (late BETWEEN 31 AND 60), 0) AS DECIMAL(38,2)) AS overdue_31_60,
       CAST(COALESCE(SUM(amount) FILTER (late BETWEEN 61 AND 90), 0) AS DECIMAL(38,2)) AS overdue_61_90,
       CAST(COALESCE(SUM(amount) FILTER (late > 90), 0) AS DECIMAL(38,2)) AS overdue_over_90,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS total_outstanding, MIN(due) AS oldest_due_date
FROM o GROUP BY 1, 2
"""


def customer_credit_hold_review(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Customers on credit hold, what they owe, and how long ago they last paid."""
    t = Tables(spark, data_dir)
    held = t.customers.where("is_on_credit_hold").select("customer_id", "customer_name", "credit_limit")
    paid_on = F.when(equals_ignoring_case("transaction_type", PAYMENT), F.col("transaction_date"))
    accounts = (distinct_by_key(t.customer_transactions.select("customer_transaction_id", "customer_id", "transaction_type", "transaction_date",
                                                               "outstanding_balance").join(held.select("customer_id"), "customer_id", "left_semi"),
                                "customer_transaction_id")
                .groupBy("customer_id").agg(money_sum("outstanding_balance").alias("owed"), F.max(paid_on).alias("last_payment_date")))
    return held.join(accounts, "customer_id", "left").select(
        "customer_id", "customer_name", "credit_limit", F.coalesce("owed", F.lit(0)).cast(TOTAL).alias("outstanding_balance"), "last_payment_date",
        F.datediff(_as_of(t.customer_transactions, as_of), F.col("last_payment_date")).alias("days_since_last_payment"))


CUSTOMER_CREDIT_HOLD_REVIEW_SQL = """
SELECT c.customer_id, c.customer_name, c.credit_limit, CAST(COALESCE(SUM(t.outstanding_balance), 0) AS DECIMAL(38,2)) AS outstanding_balance,
       MAX(t.transaction_date) FILTER (lower(rtrim(t.transaction_type)) = 'customer payment received') AS last_payment_date,
       CAST((SELECT MAX(transaction_date) FROM customer_transactions)
            - MAX(t.transaction_date) FILTER (lower(rtrim(t.transaction_type)) = 'customer payment received') AS INT) AS days_since_last_payment
FROM customers c LEFT JOIN (SELECT DISTINCT * FROM customer_transactions) t ON t.customer_id = c.customer_id
WHERE c.is_on_credit_hold GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------- invoices against the ledger

def invoice_ledger_reconciliation(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Each invoice's lines against the amount booked for it, with the kind of disagreement.

    Ledger entries that name no invoice are written under ``output``.  All three sources are stacked and
    summed by invoice, so an invoice with very many lines is summed in part before it is sent on.
    """
    t = Tables(spark, data_dir)
    root = output or new_output_path(spark, "invoice_ledger_reconciliation")
    entries = distinct_by_key(t.customer_transactions.where(equals_ignoring_case("transaction_type", INVOICE)), "customer_transaction_id")
    entries.where("invoice_id is null").write.mode("errorifexists").parquet(f"{root}/entries_without_invoice")
    lines = distinct_children(t.invoice_lines, "invoice_id", "invoice_line_id", ["extended_price"])
    stacked = (t.invoices.select("invoice_id", F.lit(True).alias("is_invoice"))
               .unionByName(lines.select("invoice_id", F.col("extended_price").alias("invoiced")), allowMissingColumns=True)
               .unionByName(entries.where("invoice_id is not null").select("invoice_id", F.lit(True).alias("is_booked"),
                                                                           F.col("transaction_amount").alias("booked")), allowMissingColumns=True))
    total = lambda name: F.coalesce(money_sum(name), F.lit(0)).cast(TOTAL)
    summed = stacked.groupBy("invoice_id").agg(total("invoiced").alias("invoiced_amount"), total("booked").alias("ledger_amount"),
                                               F.max("is_invoice").alias("is_invoice"), F.max("is_booked").alias("is_booked"))
    difference = F.col("invoiced_amount") - F.col("ledger_amount")
    status = (F.when(F.col("is_invoice").isNull(), "missing_invoice").when(F.col("is_booked").isNull(), "missing_in_ledger")
              .when(difference != 0, "amount_differs").otherwise("matched"))
    return summed.select("invoice_id", "invoiced_amount", "ledger_amount", difference.cast(TOTAL).alias("difference"), status.alias("status"))


INVOICE_LEDGER_RECONCILIATION_SQL = """
WITH l AS (SELECT invoice_id, SUM(extended_price) AS amount FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY 1),
e AS (SELECT invoice_id, SUM(transaction_amount) AS amount FROM (SELECT DISTINCT * FROM customer_transactions)
      WHERE lower(rtrim(transaction_type)) = 'customer invoice' AND invoice_id IS NOT NULL GROUP BY 1),
ids AS (SELECT invoice_id FROM invoices UNION SELECT invoice_id FROM l UNION SELECT invoice_id FROM e)
SELECT ids.invoice_id, CAST(COALESCE(l.amount, 0) AS DECIMAL(38,2)) AS invoiced_amount, CAST(COALESCE(e.amount, 0) AS DECIMAL(38,2)) AS ledger_amount,
       CAST(COALESCE(l.amount, 0) - COALESCE(e.amount, 0) AS DECIMAL(38,2)) AS difference,
       CASE WHEN ids.invoice_id NOT IN (SELECT invoice_id FROM invoices) THEN 'missing_invoice' WHEN e.invoice_id IS NULL THEN 'missing_in_ledger'
            WHEN COALESCE(l.amount, 0) <> e.amount THEN 'amount_differs' ELSE 'matched' END AS status
FROM ids LEFT JOIN l ON l.invoice_id = ids.invoice_id LEFT JOIN e ON e.invoice_id = ids.invoice_id
"""
