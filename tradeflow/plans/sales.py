"""Invoice analytics: running totals, monthly rollups, slow and popular items, rankings.

Every report reads ``invoices`` and ``invoice_lines`` (plus dimensions where named).  Lines
carry exact repeats, so they are deduplicated first (two-phase, keyed by invoice and line);
money is summed per invoice before any join (an invoice row is far narrower than its
lines), and only then joined to invoice headers and dimensions.  Calendar tables (months, years) are
bounded by the calendar, not by the data, and are the only relations broadcast without a
size check.

Each ``*_SQL`` constant states the same result in DuckDB SQL over tables registered under
their entity names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.dates import as_date, dotted_date, month_of, month_start, year_of
from tradeflow.functions.money import TOTAL, decimal_mean, line_value, money_sum
from tradeflow.functions.text import bracket_label, name_key
from tradeflow.operators.dedupe import distinct_children
from tradeflow.operators.ordering import global_row_number
from tradeflow.operators.predicates import not_in
from tradeflow.operators.reshape import count_crosstab, zero_filled_cells
from tradeflow.session import new_output_path
from tradeflow.sources.tables import Tables

LINE_COLUMNS = ["stock_item_id", "quantity", "unit_price"]


def distinct_invoice_lines(t: Tables, columns=LINE_COLUMNS, invoices: DataFrame | None = None, values: bool = False) -> DataFrame:
    """Invoice lines once each, or with ``values`` each invoice's different ``columns``; optionally only those of ``invoices``."""
    return distinct_children(t.invoice_lines, "invoice_id", "invoice_line_id", list(columns), parents=invoices, values=values)


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Per invoice: ``amount`` (sum of quantity x price), price sum and count, line count."""
    return lines.groupBy("invoice_id").agg(
        money_sum(line_value()).alias("amount"),
        F.sum("unit_price").alias("price_sum"),
        F.count("unit_price").alias("price_count"),
        F.count(F.lit(1)).alias("line_count"))


def _kept_invoices(t: Tables, after) -> DataFrame:
    """Invoices dated after ``after`` whose customer exists and that have a line, with totals.

    Lines are deduplicated and summed per invoice (both two-phase), and only the
    invoice-level totals are joined to the dated headers and the customers.
    """
    headers = (t.invoices.where(F.col("invoice_date") > as_date(after))
               .select("invoice_id", "customer_id", "invoice_date"))
    customers = t.customers.select("customer_id", "customer_name")
    totals = invoice_totals(distinct_invoice_lines(t, ["quantity", "unit_price"]))
    return (totals.select("invoice_id", "amount").join(headers, "invoice_id")
            .join(customers, "customer_id"))


# --------------------------------------------------------------------------- running totals

def invoice_running_total(spark: SparkSession, data_dir: str, after: str = "2015-01-01") -> DataFrame:
    """Invoices after ``after`` with their amount and the sales total through their month.

    All invoices of one month share the running total.  The cumulative sum runs over the
    month totals (one row per calendar month) and is broadcast back by month, so no
    window ever sees invoice-level rows.
    """
    t = Tables(spark, data_dir)
    kept = _kept_invoices(t, after).withColumn("_month", month_start("invoice_date"))
    months = kept.groupBy("_month").agg(money_sum("amount").alias("_month_total"))
    cumulative = months.select(
        "_month",
        F.sum("_month_total").over(Window.orderBy("_month").rowsBetween(Window.unboundedPreceding, 0))
        .cast(TOTAL).alias("running_total"))
    return (kept.join(F.broadcast(cumulative), "_month")
            .select("invoice_id", "customer_id", "customer_name", "invoice_date",
                    F.col("amount").cast(TOTAL).alias("amount"), "running_total"))


INVOICE_RUNNING_TOTAL_SQL = """
WITH dl AS (SELECT DISTINCT * FROM invoice_lines),
tot AS (SELECT invoice_id, CAST(SUM(unit_price * quantity) AS DECIMAL(38,2)) AS amount FROM dl GROUP BY invoice_id),
kept AS (
  SELECT i.invoice_id, i.customer_id, c.customer_name, i.invoice_date, t.amount
  FROM invoices i JOIN customers c ON c.customer_id = i.customer_id JOIN tot t ON t.invoice_id = i.invoice_id
  WHERE i.invoice_date > DATE '2015-01-01'),
m AS (SELECT date_trunc('month', invoice_date) AS mon, SUM(amount) AS mt FROM kept GROUP BY 1),
r AS (SELECT mon, CAST(SUM(mt) OVER (ORDER BY mon) AS DECIMAL(38,2)) AS running_total FROM m)
SELECT k.invoice_id, k.customer_id, k.customer_name, k.invoice_date, k.amount, r.running_total
FROM kept k JOIN r ON r.mon = date_trunc('month', k.invoice_date)
"""


def running_total_by_correlated_sum(spark: SparkSession, data_dir: str, after: str = "2015-01-01") -> DataFrame:
    """The same report with the running total as a sum over all months up to the row's own.

    This is the correlated formulation (for each month, the sum of every month total at or
    before it) without a window.  The inequality is turned into an equi-join: each month's
    total is spread to every month from its own to the last one (a calendar-sized
    expansion), summed per target month and joined back on the month.
    """
    t = Tables(spark, data_dir)
    kept = _kept_invoices(t, after).withColumn("_month", month_start("invoice_date"))
    months = kept.groupBy("_month").agg(money_sum("amount").alias("_month_total"))
    last = months.agg(F.max("_month")).scalar()
    spread = months.select(
        F.explode(F.sequence(F.col("_month"), last, F.expr("INTERVAL 1 MONTH"))).alias("_upto"), "_month_total")
    cumulative = spread.groupBy(F.col("_upto").alias("_month")).agg(
        F.sum("_month_total").cast(TOTAL).alias("running_total"))
    return (kept.join(F.broadcast(cumulative), "_month")
            .select("invoice_id", "customer_id", "customer_name", "invoice_date",
                    F.col("amount").cast(TOTAL).alias("amount"), "running_total"))


# Both formulations return the same rows.
RUNNING_TOTAL_BY_CORRELATED_SUM_SQL = INVOICE_RUNNING_TOTAL_SQL


# --------------------------------------------------------------------------- staging tables

INVOICE_STAGING_SCHEMA = "n bigint, invoice_id bigint, customer_name string, invoice_date date, invoice_sum decimal(38,2)"
MONTH_STAGING_SCHEMA = "year smallint, month smallint, total_sum decimal(38,2)"


def _write_staging(df: DataFrame, spark: SparkSession, job: str, schema: str, output: str | None) -> DataFrame:
    path = output or new_output_path(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)


def invoice_sales_staging(spark: SparkSession, data_dir: str, after: str = "2015-01-01",
                          output: str | None = None) -> DataFrame:
    """Typed staging of kept invoices with a gap-free sequence number by (date, id).

    The numbering is global, so it uses range-bucketed numbering rather than one
    unpartitioned window.  The table is written with its declared schema and read back.
    """
    t = Tables(spark, data_dir)
    kept = _kept_invoices(t, after).select("invoice_id", "customer_name", "invoice_date",
                                           F.col("amount").cast(TOTAL).alias("invoice_sum"))
    numbered = global_row_number(kept, ["invoice_date", "invoice_id"], name="n")
    typed = numbered.select(F.col("n").cast("bigint"), "invoice_id", "customer_name", "invoice_date",
                            "invoice_sum")
    return _write_staging(typed, spark, "invoice_sales_staging", INVOICE_STAGING_SCHEMA, output)


INVOICE_SALES_STAGING_SQL = """
WITH dl AS (SELECT DISTINCT * FROM invoice_lines),
tot AS (SELECT invoice_id, CAST(SUM(unit_price * quantity) AS DECIMAL(38,2)) AS amount FROM dl GROUP BY invoice_id)
SELECT CAST(row_number() OVER (ORDER BY i.invoice_date, i.invoice_id) AS BIGINT) AS n,
       i.invoice_id, c.customer_name, i.invoice_date, t.amount AS invoice_sum
FROM invoices i JOIN customers c ON c.customer_id = i.customer_id JOIN tot t ON t.invoice_id = i.invoice_id
WHERE i.invoice_date > DATE '2015-01-01'
"""


def monthly_sales_staging(spark: SparkSession, data_dir: str, after: str = "2015-01-01",
                          output: str | None = None) -> DataFrame:
    """Typed month staging (smallint year and month) of the kept invoices' totals."""
    t = Tables(spark, data_dir)
    kept = _kept_invoices(t, after)
    months = kept.groupBy(F.year("invoice_date").cast("smallint").alias("year"),
                          F.month("invoice_date").cast("smallint").alias("month")) \
        .agg(money_sum("amount").alias("total_sum"))
    return _write_staging(months, spark, "monthly_sales_staging", MONTH_STAGING_SCHEMA, output)


MONTHLY_SALES_STAGING_SQL = """
WITH dl AS (SELECT DISTINCT * FROM invoice_lines),
tot AS (SELECT invoice_id, CAST(SUM(unit_price * quantity) AS DECIMAL(38,2)) AS amount FROM dl GROUP BY invoice_id),
kept AS (SELECT i.invoice_date, t.amount FROM invoices i JOIN customers c ON c.customer_id = i.customer_id
         JOIN tot t ON t.invoice_id = i.invoice_id WHERE i.invoice_date > DATE '2015-01-01')
SELECT CAST(year(invoice_date) AS SMALLINT) AS year, CAST(month(invoice_date) AS SMALLINT) AS month,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS total_sum
FROM kept GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- monthly revenue

def _invoice_month_totals(t: Tables) -> DataFrame:
    """Per invoice: year, month and the price/amount partial sums of its distinct lines."""
    totals = invoice_totals(distinct_invoice_lines(t, ["quantity", "unit_price"]))
    headers = t.invoices.select("invoice_id", year_of("invoice_date").alias("year"),
                                month_of("invoice_date").alias("month"))
    return totals.join(headers, "invoice_id")


def monthly_revenue(t: Tables) -> DataFrame:
    """Revenue by (year, month) of invoice date over distinct lines; months with lines only."""
    return _invoice_month_totals(t).groupBy("year", "month").agg(money_sum("amount").alias("revenue"))


def monthly_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean line unit price (unweighted) and revenue per month, per year and overall."""
    t = Tables(spark, data_dir)
    return (_invoice_month_totals(t).rollup("year", "month")
            .agg(decimal_mean(F.sum("price_sum"), F.sum("price_count")).alias("avg_unit_price"),
                 money_sum("amount").alias("revenue")))


_EXACT_MEAN_6 = """CAST(CAST((2 * s * 1000000 + 100 * c) // (200 * c) // 1000000 AS VARCHAR) || '.' ||
  lpad(CAST((2 * s * 1000000 + 100 * c) // (200 * c) % 1000000 AS VARCHAR), 6, '0') AS DECIMAL(22,6))"""

MONTHLY_SALES_ROLLUP_SQL = f"""
WITH dl AS (SELECT DISTINCT * FROM invoice_lines),
x AS (SELECT CAST(year(i.invoice_date) AS INT) AS y, CAST(month(i.invoice_date) AS INT) AS m, l.unit_price, l.quantity
      FROM dl l JOIN invoices i ON i.invoice_id = l.invoice_id),
g AS (SELECT y, m, CAST(SUM(unit_price * 100) AS HUGEINT) AS s, COUNT(unit_price) AS c,
             CAST(SUM(unit_price * quantity) AS DECIMAL(38,2)) AS revenue
      FROM x GROUP BY ROLLUP (y, m))
SELECT y AS year, m AS month, CASE WHEN c > 0 THEN {_EXACT_MEAN_6} END AS avg_unit_price, revenue FROM g
"""


def months_over_threshold(spark: SparkSession, data_dir: str, threshold: float = 10000) -> DataFrame:
    """Months whose invoiced revenue is greater than ``threshold``."""
    t = Tables(spark, data_dir)
    return monthly_revenue(t).where(F.col("revenue") > F.lit(threshold))


MONTHS_OVER_THRESHOLD_SQL = """
WITH dl AS (SELECT DISTINCT * FROM invoice_lines)
SELECT CAST(year(i.invoice_date) AS INT) AS year, CAST(month(i.invoice_date) AS INT) AS month,
       CAST(SUM(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS revenue
FROM dl l JOIN invoices i ON i.invoice_id = l.invoice_id
GROUP BY 1, 2 HAVING SUM(l.unit_price * l.quantity) > 10000
"""


def month_spine(invoices: DataFrame) -> DataFrame:
    """Every (year, month) of the calendar years holding an invoice, generated in Spark."""
    years = invoices.select(year_of("invoice_date").alias("year")).distinct()
    return years.select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))


def months_zero_filled(spark: SparkSession, data_dir: str, threshold: float = 10000) -> DataFrame:
    """Months over ``threshold`` plus a zero row for every month of an invoiced year without sales."""
    t = Tables(spark, data_dir)
    filled = (month_spine(t.invoices).join(monthly_revenue(t), ["year", "month"], "left")
              .select("year", "month", F.coalesce("revenue", F.lit(0)).cast(TOTAL).alias("revenue")))
    return filled.where((F.col("revenue") > F.lit(threshold)) | (F.col("revenue") == 0))


MONTHS_ZERO_FILLED_SQL = """
WITH dl AS (SELECT DISTINCT * FROM invoice_lines),
rev AS (SELECT CAST(year(i.invoice_date) AS INT) AS year, CAST(month(i.invoice_date) AS INT) AS month,
               SUM(l.unit_price * l.quantity) AS revenue
        FROM dl l JOIN invoices i ON i.invoice_id = l.invoice_id GROUP BY 1, 2),
spine AS (SELECT y.year, m.month FROM (SELECT DISTINCT CAST(year(invoice_date) AS INT) AS year FROM invoices) y,
          (SELECT CAST(range AS INT) AS month FROM range(1, 13)) m)
SELECT s.year, s.month, CAST(COALESCE(r.revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM spine s LEFT JOIN rev r ON r.year = s.year AND r.month = s.month
WHERE COALESCE(r.revenue, 0) > 10000 OR COALESCE(r.revenue, 0) = 0
"""


# --------------------------------------------------------------------------- items by month

def _item_month_cells(t: Tables) -> DataFrame:
    """Per (year, month, stock item): units, revenue and first sale date of distinct lines.

    Lines are first summed per (invoice, item) with a partial step, so the join to the
    invoice headers sees at most one row per item of an invoice.
    """
    per_invoice_item = distinct_invoice_lines(t).groupBy("invoice_id", "stock_item_id").agg(
        F.sum("quantity").alias("_quantity"), money_sum(line_value()).alias("_revenue"))
    headers = t.invoices.select("invoice_id", "invoice_date")
    return (per_invoice_item.join(headers, "invoice_id")
            .groupBy(year_of("invoice_date").alias("year"), month_of("invoice_date").alias("month"),
                     "stock_item_id")
            .agg(F.min("invoice_date").alias("first_sale_date"),
                 F.sum("_quantity").cast("bigint").alias("quantity"),
                 money_sum("_revenue").alias("revenue")))


def slow_items_by_month(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Stock items selling fewer than ``limit`` units in a month they sold in."""
    t = Tables(spark, data_dir)
    cells = _item_month_cells(t).where(F.col("quantity") < F.lit(limit))
    names = t.stock_items.select("stock_item_id", "stock_item_name")
    return (cells.join(names, "stock_item_id", "left")
            .select("year", "month", "stock_item_id", "stock_item_name", "first_sale_date", "quantity",
                    "revenue"))


SLOW_ITEMS_BY_MONTH_SQL = """
WITH dl AS (SELECT DISTINCT * FROM invoice_lines),
g AS (SELECT CAST(year(i.invoice_date) AS INT) AS year, CAST(month(i.invoice_date) AS INT) AS month, l.stock_item_id,
             MIN(i.invoice_date) AS first_sale_date, CAST(SUM(l.quantity) AS BIGINT) AS quantity,
             CAST(SUM(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS revenue
      FROM dl l JOIN invoices i ON i.invoice_id = l.invoice_id GROUP BY 1, 2, 3)
SELECT g.year, g.month, g.stock_item_id, s.stock_item_name, g.first_sale_date, g.quantity, g.revenue
FROM g LEFT JOIN stock_items s ON s.stock_item_id = g.stock_item_id WHERE g.quantity < 50
"""


def slow_items_zero_filled(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Every (year, month, stock item) cell of the invoiced years whose units are under ``limit``.

    The grid is generated next to each stock item (the months are a calendar-sized array
    from a scalar subquery), then the sold cells are joined on the full cell key.
    """
    t = Tables(spark, data_dir)
    months = month_spine(t.invoices).agg(F.collect_list(F.struct("year", "month"))).scalar()
    grid = (t.stock_items.select("stock_item_id", "stock_item_name", months.alias("_months"))
            .select("stock_item_id", "stock_item_name", F.explode("_months").alias("_ym"))
            .select("_ym.year", "_ym.month", "stock_item_id", "stock_item_name"))
    cells = _item_month_cells(t)
    return (grid.join(cells, ["year", "month", "stock_item_id"], "left")
            .select("year", "month", "stock_item_id", "stock_item_name", "first_sale_date",
                    F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
                    F.coalesce("revenue", F.lit(0)).cast(TOTAL).alias("revenue"))
            .where(F.col("quantity") < F.lit(limit)))


SLOW_ITEMS_ZERO_FILLED_SQL = """
WITH dl AS (SELECT DISTINCT * FROM invoice_lines),
g AS (SELECT CAST(year(i.invoice_date) AS INT) AS year, CAST(month(i.invoice_date) AS INT) AS month, l.stock_item_id,
             MIN(i.invoice_date) AS first_sale_date, SUM(l.quantity) AS quantity,
             SUM(l.unit_price * l.quantity) AS revenue
      FROM dl l JOIN invoices i ON i.invoice_id = l.invoice_id GROUP BY 1, 2, 3),
grid AS (SELECT y.year, m.month, s.stock_item_id, s.stock_item_name
         FROM (SELECT DISTINCT CAST(year(invoice_date) AS INT) AS year FROM invoices) y,
              (SELECT CAST(range AS INT) AS month FROM range(1, 13)) m, stock_items s)
SELECT grid.year, grid.month, grid.stock_item_id, grid.stock_item_name, g.first_sale_date,
       CAST(COALESCE(g.quantity, 0) AS BIGINT) AS quantity, CAST(COALESCE(g.revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM grid LEFT JOIN g ON g.year = grid.year AND g.month = grid.month AND g.stock_item_id = grid.stock_item_id
WHERE COALESCE(g.quantity, 0) < 50
"""


def popular_items_by_month(spark: SparkSession, data_dir: str, year: int = 2016, top: int = 2) -> DataFrame:
    """The ``top`` stock items on the most invoice lines in each month of ``year``."""
    t = Tables(spark, data_dir)
    headers = (t.invoices.where((F.col("invoice_date") >= as_date(f"{year}-01-01"))
                                & (F.col("invoice_date") <= as_date(f"{year}-12-31")))
               .select("invoice_id", month_of("invoice_date").alias("month")))
    per_invoice_item = (distinct_invoice_lines(t, ["stock_item_id"]).groupBy("invoice_id", "stock_item_id")
                        .agg(F.count(F.lit(1)).alias("_lines")))
    counts = (per_invoice_item.join(headers, "invoice_id").groupBy("month", "stock_item_id")
              .agg(F.sum("_lines").alias("line_count")))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("line_count"), "stock_item_id"))
    ranked = counts.withColumn("item_rank", rank.cast("int")).where(F.col("item_rank") <= top)
    names = t.stock_items.select("stock_item_id", "stock_item_name")
    return ranked.join(names, "stock_item_id").select("month", "stock_item_id", "stock_item_name",
                                                      "line_count", "item_rank")


POPULAR_ITEMS_BY_MONTH_SQL = """
WITH dl AS (SELECT DISTINCT * FROM invoice_lines),
c AS (SELECT CAST(month(i.invoice_date) AS INT) AS month, l.stock_item_id, COUNT(*) AS line_count
      FROM dl l JOIN invoices i ON i.invoice_id = l.invoice_id
      WHERE i.invoice_date BETWEEN DATE '2016-01-01' AND DATE '2016-12-31' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY line_count DESC, stock_item_id) AS INT) AS item_rank FROM c)
SELECT r.month, r.stock_item_id, s.stock_item_name, r.line_count, r.item_rank
FROM r JOIN stock_items s ON s.stock_item_id = r.stock_item_id WHERE r.item_rank <= 2
"""


# --------------------------------------------------------------------------- per-customer rankings

def _top_per_invoice(lines: DataFrame, order, top: int, ranking=F.row_number) -> DataFrame:
    """The ``top`` lines of each invoice by ``order``.

    A customer's top lines are always among the top lines of the invoices holding them,
    so this cut is exact for the per-customer ranking that follows, and the join to the
    invoice headers then sees at most ``top`` rows per invoice.
    """
    w = Window.partitionBy("invoice_id").orderBy(*order)
    return lines.withColumn("_r", ranking().over(w)).where(F.col("_r") <= top).drop("_r")


def _with_customer(t: Tables, lines: DataFrame) -> DataFrame:
    return lines.join(t.invoices.select("invoice_id", "customer_id", "invoice_date"), "invoice_id")


def customer_top_lines(spark: SparkSession, data_dir: str, top: int = 2) -> DataFrame:
    """Each customer's ``top`` dearest invoice lines (nulls last, then line id).

    Lines are cut to the top of each invoice first; the per-customer ranking is a window
    followed by a rank filter, which Spark plans as a partial group limit before the
    shuffle, so a customer with a large share of the invoices ships at most ``top`` rows
    per input partition.
    """
    t = Tables(spark, data_dir)
    order = [F.col("unit_price").desc_nulls_last(), F.col("invoice_line_id")]
    lines = distinct_invoice_lines(t, ["invoice_line_id", "stock_item_id", "unit_price"])
    w = Window.partitionBy("customer_id").orderBy(*order)
    ranked = (_with_customer(t, _top_per_invoice(lines, order, top))
              .withColumn("line_rank", F.row_number().over(w).cast("int"))
              .where(F.col("line_rank") <= top))
    customers = t.customers.select("customer_id", "customer_name")
    return ranked.join(customers, "customer_id").select(
        "customer_id", "customer_name", "line_rank", "invoice_line_id", "stock_item_id", "unit_price",
        "invoice_date")


CUSTOMER_TOP_LINES_SQL = """
WITH dl AS (SELECT DISTINCT * FROM invoice_lines),
x AS (SELECT i.customer_id, l.invoice_line_id, l.stock_item_id, l.unit_price, i.invoice_date,
             CAST(row_number() OVER (PARTITION BY i.customer_id ORDER BY l.unit_price DESC NULLS LAST, l.invoice_line_id) AS INT) AS line_rank
      FROM dl l JOIN invoices i ON i.invoice_id = l.invoice_id)
SELECT x.customer_id, c.customer_name, x.line_rank, x.invoice_line_id, x.stock_item_id, x.unit_price, x.invoice_date
FROM x JOIN customers c ON c.customer_id = x.customer_id WHERE x.line_rank <= 2
"""


def customer_top_items(spark: SparkSession, data_dir: str, top: int = 2) -> DataFrame:
    """Each customer's ``top`` dearest distinct (price, item) pairs and when last bought.

    A pair among a customer's top ``top`` is also among the top ``top`` pairs of every
    invoice holding it, so invoices are cut to their top pairs before the join and the
    latest date of each kept pair is still complete.
    """
    t = Tables(spark, data_dir)
    order = [F.col("unit_price").desc_nulls_last(), F.col("stock_item_id")]
    invoice_pairs = distinct_invoice_lines(t, ["unit_price", "stock_item_id"], values=True)
    pairs = (_with_customer(t, _top_per_invoice(invoice_pairs, order, top, F.dense_rank))
             .groupBy("customer_id", "unit_price", "stock_item_id")
             .agg(F.max("invoice_date").alias("last_invoice_date")))
    w = Window.partitionBy("customer_id").orderBy(F.col("unit_price").desc_nulls_last(), "stock_item_id")
    ranked = pairs.withColumn("item_rank", F.dense_rank().over(w).cast("int")).where(F.col("item_rank") <= top)
    customers = t.customers.select("customer_id", "customer_name")
    return ranked.join(customers, "customer_id").select(
        "customer_id", "customer_name", "stock_item_id", "unit_price", "item_rank", "last_invoice_date")


CUSTOMER_TOP_ITEMS_SQL = """
WITH dl AS (SELECT DISTINCT * FROM invoice_lines),
p AS (SELECT i.customer_id, l.unit_price, l.stock_item_id, MAX(i.invoice_date) AS last_invoice_date
      FROM dl l JOIN invoices i ON i.invoice_id = l.invoice_id GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY customer_id ORDER BY unit_price DESC NULLS LAST, stock_item_id) AS INT) AS item_rank FROM p)
SELECT r.customer_id, c.customer_name, r.stock_item_id, r.unit_price, r.item_rank, r.last_invoice_date
FROM r JOIN customers c ON c.customer_id = r.customer_id WHERE r.item_rank <= 2
"""


def last_sale_per_salesperson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each salesperson's last invoice by (date, id) with its customer and total.

    The last invoice is a ``max`` over (date, id) per salesperson, an aggregate with a
    map-side partial step, so a salesperson with most of the invoices costs no more than
    any other.
    """
    t = Tables(spark, data_dir)
    totals = invoice_totals(distinct_invoice_lines(t, ["quantity", "unit_price"])).select("invoice_id", "amount")
    customers = t.customers.select("customer_id", "customer_name")
    invoices = (t.invoices.select("invoice_id", "customer_id", "salesperson_person_id", "invoice_date")
                .join(totals, "invoice_id").join(customers, "customer_id"))
    last = invoices.groupBy("salesperson_person_id").agg(
        F.max(F.struct("invoice_date", "invoice_id", "customer_id", "customer_name", "amount")).alias("_last"))
    people = t.people.where(F.col("is_salesperson")).select("person_id", "preferred_name")
    return (people.join(last, people.person_id == last.salesperson_person_id)
            .select("person_id", "preferred_name", "_last.customer_id", "_last.customer_name",
                    "_last.invoice_date", "_last.invoice_id", F.col("_last.amount").alias("invoice_total")))


LAST_SALE_PER_SALESPERSON_SQL = """
WITH dl AS (SELECT DISTINCT * FROM invoice_lines),
tot AS (SELECT invoice_id, CAST(SUM(unit_price * quantity) AS DECIMAL(38,2)) AS amount FROM dl GROUP BY invoice_id),
x AS (SELECT i.salesperson_person_id, i.invoice_id, i.invoice_date, i.customer_id, c.customer_name, t.amount,
             row_number() OVER (PARTITION BY i.salesperson_person_id ORDER BY i.invoice_date DESC, i.invoice_id DESC) AS rn
      FROM invoices i JOIN tot t ON t.invoice_id = i.invoice_id JOIN customers c ON c.customer_id = i.customer_id)
SELECT p.person_id, p.preferred_name, x.customer_id, x.customer_name, x.invoice_date, x.invoice_id, x.amount AS invoice_total
FROM people p JOIN x ON x.salesperson_person_id = p.person_id AND x.rn = 1
WHERE p.is_salesperson
"""


# --------------------------------------------------------------------------- reconciliation

def large_invoice_reconciliation(spark: SparkSession, data_dir: str, threshold: float = 27000) -> DataFrame:
    """Invoices over ``threshold`` with salesperson and the linked order's picked total.

    The picked total is computed only for the orders of the large invoices: order lines
    are semi-joined to that (small) key set before they are deduplicated and summed.
    """
    t = Tables(spark, data_dir)
    totals = invoice_totals(distinct_invoice_lines(t, ["quantity", "unit_price"]))
    large = (totals.where(F.col("amount") > F.lit(threshold)).select("invoice_id", "amount")
             .join(t.invoices.select("invoice_id", "invoice_date", "salesperson_person_id", "order_id"),
                   "invoice_id"))
    picked_orders = (t.sales_orders.where(F.col("picking_completed_when").isNotNull()).select("order_id")
                     .join(large.select("order_id").where(F.col("order_id").isNotNull()), "order_id", "left_semi"))
    picked_lines = distinct_children(t.order_lines, "order_id", "order_line_id", ["picked_quantity", "unit_price"],
                                     parents=picked_orders, few_parents=True)
    picked = picked_lines.groupBy("order_id").agg(
        money_sum(line_value("picked_quantity", "unit_price")).alias("picked_total"))
    people = t.people.select(F.col("person_id").alias("salesperson_person_id"),
                             F.col("full_name").alias("salesperson_name"))
    return (large.join(picked, "order_id", "left").join(people, "salesperson_person_id", "left")
            .select("invoice_id", "invoice_date", "salesperson_name",
                    F.col("amount").alias("invoice_total"), "picked_total"))


LARGE_INVOICE_RECONCILIATION_SQL = """
WITH dl AS (SELECT DISTINCT * FROM invoice_lines),
tot AS (SELECT invoice_id, CAST(SUM(unit_price * quantity) AS DECIMAL(38,2)) AS amount FROM dl GROUP BY invoice_id),
ol AS (SELECT DISTINCT * FROM order_lines),
pk AS (SELECT o.order_id, CAST(SUM(ol.picked_quantity * ol.unit_price) AS DECIMAL(38,2)) AS picked_total
       FROM sales_orders o JOIN ol ON ol.order_id = o.order_id
       WHERE o.picking_completed_when IS NOT NULL GROUP BY o.order_id)
SELECT i.invoice_id, i.invoice_date, p.full_name AS salesperson_name, t.amount AS invoice_total, pk.picked_total
FROM invoices i JOIN tot t ON t.invoice_id = i.invoice_id
LEFT JOIN people p ON p.person_id = i.salesperson_person_id
LEFT JOIN pk ON pk.order_id = i.order_id
WHERE t.amount > 27000
"""


# --------------------------------------------------------------------------- cities and packers

def _dearest_item_deliveries(t: Tables, top: int) -> DataFrame:
    """(city_id, packer_name) per invoice holding a line for one of the ``top`` dearest items."""
    dearest = (t.stock_items.select("stock_item_id", "unit_price")
               .orderBy(F.desc("unit_price"), "stock_item_id").limit(top).select("stock_item_id"))
    qualifying = (t.invoice_lines.select("invoice_id", "stock_item_id")
                  .join(F.broadcast(dearest), "stock_item_id", "left_semi").select("invoice_id").distinct())
    invoices = t.invoices.select("invoice_id", "customer_id", "packed_by_person_id") \
        .join(qualifying, "invoice_id", "left_semi")
    customers = t.customers.select("customer_id", F.col("delivery_city_id").alias("city_id"))
    packers = t.people.select(F.col("person_id").alias("packed_by_person_id"), F.col("full_name").alias("packer_name"))
    return (invoices.join(customers, "customer_id").join(packers, "packed_by_person_id", "left")
            .select("city_id", "packer_name").distinct())


def city_packers(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Each (city, packer) pair behind deliveries of the ``top`` dearest stock items."""
    t = Tables(spark, data_dir)
    cities = t.cities.select("city_id", "city_name")
    return _dearest_item_deliveries(t, top).join(cities, "city_id").select("city_id", "city_name", "packer_name")


_DEAREST_DELIVERIES_SQL = """
WITH d AS (SELECT stock_item_id FROM stock_items ORDER BY unit_price DESC, stock_item_id LIMIT 3),
q AS (SELECT DISTINCT invoice_id FROM invoice_lines WHERE stock_item_id IN (SELECT stock_item_id FROM d)),
pairs AS (SELECT DISTINCT c.delivery_city_id AS city_id, p.full_name AS packer_name
          FROM invoices i JOIN q ON q.invoice_id = i.invoice_id JOIN customers c ON c.customer_id = i.customer_id
          LEFT JOIN people p ON p.person_id = i.packed_by_person_id)
"""

CITY_PACKERS_SQL = _DEAREST_DELIVERIES_SQL + """
SELECT pairs.city_id, ci.city_name, pairs.packer_name FROM pairs JOIN cities ci ON ci.city_id = pairs.city_id
"""


def city_packers_list(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Cities that received one of the ``top`` dearest items, with their packers in one text."""
    t = Tables(spark, data_dir)
    cities = t.cities.select("city_id", "city_name")
    names = F.array_sort(F.collect_set("packer_name"))
    listed = _dearest_item_deliveries(t, top).groupBy("city_id").agg(
        F.when(F.size(names) > 0, F.array_join(names, ", ")).alias("packers"))
    return listed.join(cities, "city_id").select("city_id", "city_name", "packers")


CITY_PACKERS_LIST_SQL = _DEAREST_DELIVERIES_SQL + """
SELECT pairs.city_id, ci.city_name,
       string_agg(pairs.packer_name, ', ' ORDER BY pairs.packer_name) FILTER (WHERE pairs.packer_name IS NOT NULL) AS packers
FROM pairs JOIN cities ci ON ci.city_id = pairs.city_id GROUP BY pairs.city_id, ci.city_name
"""


# --------------------------------------------------------------------------- idle salespeople

def idle_salespeople(spark: SparkSession, data_dir: str, period_start: str = "2015-04-01",
                     period_end: str = "2015-04-30") -> DataFrame:
    """Salespeople with no invoice in the period, with ``NOT IN`` semantics for NULL ids."""
    t = Tables(spark, data_dir)
    in_period = t.invoices.where((F.col("invoice_date") >= as_date(period_start))
                                 & (F.col("invoice_date") <= as_date(period_end)))
    sellers = t.people.where(F.col("is_salesperson")).select("person_id", "full_name")
    return not_in(sellers, "person_id", in_period, "salesperson_person_id")


IDLE_SALESPEOPLE_SQL = """
SELECT person_id, full_name FROM people
WHERE is_salesperson AND person_id NOT IN (
  SELECT salesperson_person_id FROM invoices WHERE invoice_date BETWEEN DATE '2015-04-01' AND DATE '2015-04-30')
"""


# --------------------------------------------------------------------------- approximate statistics

def approx_monthly_distinct_buyers(spark: SparkSession, data_dir: str, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per month (HyperLogLog++) and the exact invoice count."""
    t = Tables(spark, data_dir)
    return (t.invoices.groupBy(year_of("invoice_date").alias("year"), month_of("invoice_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", relative_sd).cast("double").alias("distinct_customers"),
                 F.count("invoice_id").alias("invoices")))


def approx_invoice_total_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice totals per year."""
    t = Tables(spark, data_dir)
    totals = invoice_totals(distinct_invoice_lines(t, ["quantity", "unit_price"])).where(F.col("amount").isNotNull())
    per_year = totals.join(t.invoices.select("invoice_id", year_of("invoice_date").alias("year")), "invoice_id")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (per_year.groupBy("year").agg(F.count(F.lit(1)).alias("n_invoices"), q.alias("_q"))
            .select("year", "n_invoices", *[F.col("_q")[i].cast(TOTAL).alias(n)
                                            for i, n in enumerate(["p50", "p90", "p99"])]))


# --------------------------------------------------------------------------- cross-tabs

def _monthly_cells(invoices: DataFrame, labelled: DataFrame) -> DataFrame:
    """Counted cells ``month_start, label, _n``; ``labelled`` maps customer_id -> label."""
    per_customer = (invoices.groupBy(month_start("invoice_date").alias("month_start"), "customer_id")
                    .agg(F.count(F.lit(1)).alias("_n")))
    return (per_customer.join(labelled, "customer_id")
            .groupBy("month_start", "label").agg(F.sum("_n").alias("_n")))


def _monthly_crosstab(invoices: DataFrame, labelled: DataFrame) -> DataFrame:
    """Invoice counts per month, with all labels of a month in one map."""
    crosstab = count_crosstab(_monthly_cells(invoices, labelled), ["month_start"], labelled)
    return crosstab.select("month_start", dotted_date("month_start").alias("invoice_month"), "counts")


def purchases_pivot(spark: SparkSession, data_dir: str, customer_ids=(2, 3, 4, 5, 6)) -> DataFrame:
    """Monthly invoice counts of chosen customers, keyed by the bracketed part of their name."""
    t = Tables(spark, data_dir)
    chosen = (t.customers.where(F.col("customer_id").isin(list(customer_ids)))
              .select("customer_id", bracket_label("customer_name").alias("label"))
              .where(F.col("label").isNotNull()))
    invoices = t.invoices.where(F.col("customer_id").isin(list(customer_ids)))
    return _monthly_crosstab(invoices, chosen)


def purchases_pivot_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly invoice counts for every customer label (name ignoring case and trailing spaces)."""
    t = Tables(spark, data_dir)
    labelled = t.customers.select("customer_id", name_key("customer_name").alias("label"))
    return _monthly_crosstab(t.invoices, labelled)


def purchases_by_month_and_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly invoice counts for every customer label, one row per month and label.

    The same counts as ``purchases_pivot_all``, in rows of a fixed size however many customers there are.
    """
    t = Tables(spark, data_dir)
    labelled = t.customers.select("customer_id", name_key("customer_name").alias("label"))
    cells = zero_filled_cells(_monthly_cells(t.invoices, labelled), ["month_start"], labelled)
    return cells.select("month_start", "label", F.col("_n").alias("invoices"))
