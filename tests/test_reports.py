"""Reports against their reference SQL, equivalent formulations, and plan shape."""

import contextlib
import io
import os
import re
from decimal import Decimal

import pytest

from tests.oracle import duck
from tradeflow.plans import customers, orders, people, sales
ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_con():
    if not os.path.isdir(ODD):
        pytest.skip("no odd tables")
    return duck(ODD)


def test_running_total_window_equals_correlated_form(spark, data_dir):
    a = sales.invoice_running_total(spark, data_dir).collect()
    b = sales.running_total_by_correlated_sum(spark, data_dir).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_top_order_customer_forms_agree_without_ties(spark, data_dir):
    one = orders.top_order_customer(spark, data_dir).first()
    other = orders.top_order_customer_by_max(spark, data_dir).first()
    assert one.customer_id == other.customer_id


def test_customer_sales_routines_agree(spark, data_dir):
    scalar = {r.customer_id: r.sale_sum for r in orders.customer_sales_scalar(spark, data_dir).collect()}
    table = {r.customer_id: r.sum_total for r in orders.customer_sales_table(spark, data_dir).collect()}
    for cid, total in list(table.items())[:5]:
        proc = orders.customer_sales_procedure(spark, data_dir, cid).collect()
        assert proc[0].sale_sum == total
    assert all(scalar[c] == t for c, t in table.items() if t is not None)
    assert all(scalar[c] is None for c in scalar if c not in table)


def test_procedure_rejects_null_id(spark, data_dir):
    with pytest.raises(ValueError):
        orders.customer_sales_procedure(spark, data_dir, None)


def _write_tables(spark, root, tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


ORDER_SCHEMA = "order_id long, customer_id long"
LINE_SCHEMA = "order_line_id long, order_id long, quantity int, unit_price decimal(18,2)"


def test_tied_maximum_order_fails(spark, tmp_path):
    root = str(tmp_path)
    _write_tables(spark, root, {
        "sales_orders": ([(1, 10), (2, 20), (3, 30)], ORDER_SCHEMA),
        "order_lines": ([(1, 1, 2, Decimal(5)), (2, 2, 1, Decimal(10)), (3, 2, 1, Decimal(10)),
                         (4, 3, 1, Decimal(20))], LINE_SCHEMA),
    })
    with pytest.raises(Exception, match="tie"):
        orders.top_order_customer_by_max(spark, root).collect()
    assert orders.top_order_customer(spark, root).first().order_id == 2
    assert orders.top_order_customer(spark, root).first().order_value == Decimal("20.00")


def test_no_valued_orders_gives_null_customer(spark, tmp_path):
    root = str(tmp_path)
    _write_tables(spark, root, {"sales_orders": ([(1, 10)], ORDER_SCHEMA),
                                "order_lines": ([(1, 1, 2, None)], LINE_SCHEMA)})
    assert [r.customer_id for r in orders.top_order_customer_by_max(spark, root).collect()] == [None]
    assert orders.top_order_customer(spark, root).count() == 0


def test_pivots_count_every_label(spark, data_dir):
    con = duck(data_dir)
    expected = dict(((m, lab), n) for m, lab, n in con.sql("""
        SELECT date_trunc('month', i.invoice_date)::DATE, lower(rtrim(c.customer_name)), COUNT(*)
        FROM invoices i JOIN customers c ON c.customer_id = i.customer_id GROUP BY 1, 2""").fetchall())
    labels = {r[0] for r in con.sql("SELECT DISTINCT lower(rtrim(customer_name)) FROM customers").fetchall()}
    rows = sales.purchases_pivot_all(spark, data_dir).collect()
    months = {m for m, _ in expected}
    assert {r.month_start for r in rows} == months
    for r in rows:
        assert set(r.counts) == labels
        for lab, n in r.counts.items():
            assert n == expected.get((r.month_start, lab), 0)
        assert r.invoice_month == r.month_start.strftime("%d.%m.%Y")
    long_form = sales.purchases_by_month_and_customer(spark, data_dir).collect()
    assert sorted(map(tuple, long_form)) == sorted((r.month_start, lab, n) for r in rows for lab, n in r.counts.items())


def test_purchases_pivot_uses_bracket_labels(spark, data_dir):
    rows = sales.purchases_pivot(spark, data_dir).collect()
    con = duck(data_dir)
    names = [r[0] for r in con.sql("SELECT customer_name FROM customers WHERE customer_id BETWEEN 2 AND 6").fetchall()]
    labels = {n[n.index("(") + 1:n.index(")", n.index("("))] for n in names if "(" in n and ")" in n[n.index("("):]}
    assert rows and all(set(r.counts) == labels for r in rows)


def test_approximate_statistics_are_within_bounds(spark, data_dir):
    con = duck(data_dir)
    exact = dict(((y, m), n) for y, m, n in con.sql("""SELECT year(invoice_date), month(invoice_date),
        COUNT(DISTINCT customer_id) FROM invoices GROUP BY 1, 2""").fetchall())
    for r in sales.approx_monthly_distinct_buyers(spark, data_dir).collect():
        assert abs(r.distinct_customers - exact[(r.year, r.month)]) <= 0.05 * exact[(r.year, r.month)]
    totals = con.sql("""WITH dl AS (SELECT DISTINCT * FROM invoice_lines)
        SELECT year(i.invoice_date) y, SUM(l.unit_price * l.quantity) t FROM dl l JOIN invoices i USING (invoice_id)
        GROUP BY i.invoice_id, y HAVING t IS NOT NULL""").fetchall()
    by_year = {}
    for y, t in totals:
        by_year.setdefault(y, []).append(t)
    for r in sales.approx_invoice_total_percentiles(spark, data_dir).collect():
        values = sorted(by_year[r.year])
        n = len(values)
        assert r.n_invoices == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = -(-int(q * 1000) * n // 1000)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_date_filter_reaches_the_scan(spark, data_dir):
    df = sales.invoice_running_total(spark, data_dir)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(invoice_date", _plan(df))


def test_top_lines_uses_a_partial_group_limit(spark, data_dir):
    assert "WindowGroupLimit" in _plan(sales.customer_top_lines(spark, data_dir))


def test_sql_routine_matches_scalar_report(spark, data_dir):
    orders.register_sql_routines(spark, data_dir)
    expected = {r.customer_id: r.sale_sum for r in orders.customer_sales_scalar(spark, data_dir).collect()}
    for cid in [1, 6, 10**9]:
        got = spark.sql("SELECT customer_sale_sum(CAST(:id AS BIGINT)) AS s", args={"id": cid}).first().s
        assert got == expected.get(cid)
    spark.read.parquet(f"{data_dir}/customers.parquet").createOrReplaceTempView("routine_customers")
    rows = spark.sql("SELECT t.* FROM routine_customers c, LATERAL customer_sales_rows(c.customer_id) t").collect()
    table = {r.customer_id: r.sum_total for r in orders.customer_sales_table(spark, data_dir).collect()}
    assert {r.customer_id: r.sum_total for r in rows} == table


def test_single_partition_check_sees_exchanges(spark, data_dir):
    plan = _plan(sales.invoice_running_total(spark, data_dir), "simple")
    assert "Exchange SinglePartition" in plan
