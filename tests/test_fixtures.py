"""Reports on small hand-built tables with the edge cases spelled out.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from tradeflow.plans import orders, sales

D = dt.date
M = Decimal

INVOICES = ("invoice_id long, customer_id long, order_id long, salesperson_person_id long, packed_by_person_id long, "
            "invoice_date date")
LINES = "invoice_line_id long, invoice_id long, stock_item_id long, quantity int, unit_price decimal(18,2)"
CUSTOMERS = "customer_id long, customer_name string"
ORDERS = "order_id long, customer_id long, picking_completed_when timestamp_ntz"
ORDER_LINES = "order_line_id long, order_id long, quantity int, picked_quantity int, unit_price decimal(18,2)"
PEOPLE = "person_id long, full_name string"


def _tables(spark, root, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_running_total_shares_the_month_value(spark, tmp_path):
    root = _tables(
        spark, str(tmp_path),
        invoices=([(1, 7, None, 2, 3, D(2016, 1, 10)), (2, 7, None, 2, 3, D(2016, 1, 20)),
                   (3, 7, None, 2, 3, D(2016, 2, 5)), (4, 7, None, 2, 3, D(2015, 1, 1))], INVOICES),
        invoice_lines=([(1, 1, 5, 1, M(10)), (2, 2, 5, 2, M(10)), (2, 2, 5, 2, M(10)), (3, 3, 5, 1, M(5)),
                        (4, 4, 5, 1, M(99))], LINES),
        customers=([(7, "Corner Shop (Milltown, XX)")], CUSTOMERS))
    rows = {r.invoice_id: (r.amount, r.running_total) for r in sales.invoice_running_total(spark, root).collect()}
    assert rows == {1: (M("10.00"), M("30.00")), 2: (M("20.00"), M("30.00")), 3: (M("5.00"), M("35.00"))}


def test_zero_row_for_a_month_missing_in_one_year(spark, tmp_path):
    root = _tables(
        spark, str(tmp_path),
        invoices=([(1, 7, None, 2, 3, D(2014, 3, 3)), (2, 7, None, 2, 3, D(2015, 4, 1))], INVOICES),
        invoice_lines=([(1, 1, 5, 1, M(20000)), (2, 2, 5, 1, M(20000))], LINES))
    got = {(r.year, r.month): r.revenue for r in sales.months_zero_filled(spark, root).collect()}
    assert got[(2014, 3)] == M("20000.00") and got[(2015, 3)] == M("0.00")
    assert len(got) == 24


def test_reconciliation_uses_the_invoice_own_order(spark, tmp_path):
    root = _tables(
        spark, str(tmp_path),
        invoices=([(1, 7, 2, 2, 3, D(2016, 1, 10))], INVOICES),
        invoice_lines=([(1, 1, 5, 1, M(30000))], LINES),
        sales_orders=([(1, 7, dt.datetime(2016, 1, 9)), (2, 7, dt.datetime(2016, 1, 9))], ORDERS),
        order_lines=([(1, 1, 1, 1, M(1)), (2, 2, 3, 2, M(100)), (2, 2, 3, 2, M(100))], ORDER_LINES),
        people=([(2, "Seller"), (3, "Packer")], PEOPLE))
    rows = sales.large_invoice_reconciliation(spark, root).collect()
    assert [(r.invoice_id, r.salesperson_name, r.invoice_total, r.picked_total) for r in rows] == [
        (1, "Seller", M("30000.00"), M("200.00"))]


def test_unpicked_order_gives_null_picked_total(spark, tmp_path):
    root = _tables(
        spark, str(tmp_path),
        invoices=([(1, 7, 2, 2, 3, D(2016, 1, 10))], INVOICES),
        invoice_lines=([(1, 1, 5, 1, M(30000))], LINES),
        sales_orders=([(2, 7, None)], ORDERS),
        order_lines=([(2, 2, 3, 2, M(100))], ORDER_LINES),
        people=([(3, "Packer")], PEOPLE))
    rows = sales.large_invoice_reconciliation(spark, root).collect()
    assert [(r.salesperson_name, r.picked_total) for r in rows] == [(None, None)]


def test_dearest_lines_and_pairs(spark, tmp_path):
    root = _tables(
        spark, str(tmp_path),
        invoices=([(1, 7, None, 2, 3, D(2016, 1, 10)), (2, 7, None, 2, 3, D(2016, 3, 1))], INVOICES),
        invoice_lines=([(1, 1, 50, 1, M(90)), (2, 2, 50, 1, M(90)), (3, 2, 51, 1, M(10)), (4, 2, 52, 1, None)], LINES),
        customers=([(7, "Buyer"), (8, "Nobody")], CUSTOMERS))
    lines = sorted((r.line_rank, r.stock_item_id, r.invoice_line_id) for r in sales.customer_top_lines(spark, root).collect())
    assert lines == [(1, 50, 1), (2, 50, 2)]
    items = sorted((r.item_rank, r.stock_item_id, r.last_invoice_date)
                   for r in sales.customer_top_items(spark, root).collect())
    assert items == [(1, 50, D(2016, 3, 1)), (2, 51, D(2016, 3, 1))]


def test_dearest_pairs_with_copies_and_unknown_values(spark, tmp_path):
    root = _tables(
        spark, str(tmp_path),
        invoices=([(1, 7, None, 2, 3, D(2016, 1, 10)), (2, 7, None, 2, 3, D(2016, 3, 1)), (3, 8, None, 2, 3, D(2016, 4, 1)),
                   (4, 9, None, 2, 3, D(2016, 4, 1))], INVOICES),
        invoice_lines=([(1, 1, 50, 1, M(90))] * 50 + [(2, 1, 50, 3, M(90)), (3, 1, 51, 1, M(80)), (4, 2, 51, 1, M(80)), (5, 2, 51, 1, M(80)),
                       (6, 3, 52, 1, None), (6, 3, 52, 1, None), (7, 3, 53, 1, M(1)), (8, 3, 51, 1, None), (9, 4, 50, 1, M(5)),
                       (10, None, 50, 1, M(99)), (11, 77, 50, 1, M(99))], LINES),
        customers=([(7, "Buyer"), (8, "Unknown prices")], CUSTOMERS))
    df = sales.customer_top_items(spark, root)
    assert sorted((r.customer_id, r.item_rank, r.stock_item_id, r.unit_price, r.last_invoice_date) for r in df.collect()) == [
        (7, 1, 50, M(90), D(2016, 1, 10)), (7, 2, 51, M(80), D(2016, 3, 1)),
        (8, 1, 53, M(1), D(2016, 4, 1)), (8, 2, 51, None, D(2016, 4, 1))]
    # Copies of a line have the same pair, so the lines themselves are never shuffled by their id.
    assert "invoice_line_id" not in df._jdf.queryExecution().executedPlan().toString()


def test_customers_without_orders(spark, tmp_path):
    root = _tables(
        spark, str(tmp_path),
        customers=([(7, "Buyer"), (8, "Nobody"), (9, "Null prices")], CUSTOMERS),
        sales_orders=([(1, 7, None), (2, 9, None)], ORDERS),
        order_lines=([(1, 1, 2, 2, M(5)), (2, 2, 1, 1, None)], ORDER_LINES))
    assert orders.customer_sales_procedure(spark, root, 8).count() == 0
    assert [r.sale_sum for r in orders.customer_sales_procedure(spark, root, 9).collect()] == [None]
    scalar = {r.customer_id: r.sale_sum for r in orders.customer_sales_scalar(spark, root).collect()}
    assert scalar == {7: M("10.00"), 8: None, 9: None}
    table = {r.customer_id: r.sum_total for r in orders.customer_sales_table(spark, root).collect()}
    assert table == {7: M("10.00"), 9: None}


def test_hot_copies_and_hot_invoice(spark, tmp_path):
    import contextlib
    import io

    copies = [(1, 1, 5, 1, M(10))] * 3000
    big = [(100 + i, 2, 6, 1, M(1)) for i in range(2000)]
    root = _tables(
        spark, str(tmp_path),
        invoices=([(1, 7, None, 2, 3, D(2016, 1, 10)), (2, 7, None, 2, 3, D(2016, 1, 11))], INVOICES),
        invoice_lines=(copies + big, LINES),
        customers=([(7, "Hot")], CUSTOMERS))
    df = sales.invoice_running_total(spark, root)
    rows = {r.invoice_id: (r.amount, r.running_total) for r in df.collect()}
    assert rows == {1: (M("10.00"), M("2010.00")), 2: (M("2000.00"), M("2010.00"))}
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    lines = out.getvalue().splitlines()
    below = {}
    for i, line in enumerate(lines[:-1]):
        if "Exchange hashpartitioning(invoice_id" in line:
            below.setdefault("invoice_line_id" in line, []).append(lines[i + 1])
    # Copies are dropped before the shuffle on (invoice, line); sums are partial before the shuffle on invoice.
    assert below[True] and all("partial_first" in child for child in below[True])
    assert any("partial_sum" in child for child in below[False])


def test_idle_salespeople(spark, tmp_path):
    people = [(1, "Sold in April", True), (2, "Sold in May", True), (3, "Never sold", True), (4, "Packs only", False)]
    for name, extra, expected in [("named", [], [2, 3]), ("one_unnamed", [(4, 7, None, None, 4, D(2015, 4, 30))], [])]:
        root = _tables(
            spark, str(tmp_path / name),
            people=(people, "person_id long, full_name string, is_salesperson boolean"),
            invoices=([(1, 7, None, 1, 4, D(2015, 4, 1)), (2, 7, None, 2, 4, D(2015, 5, 1)),
                       (3, 7, None, 2, 4, D(2015, 3, 31)), *extra], INVOICES))
        assert sorted(r.person_id for r in sales.idle_salespeople(spark, root).collect()) == expected


def test_calendar_reports_without_invoices(spark, tmp_path):
    root = _tables(spark, str(tmp_path), invoices=([], INVOICES), invoice_lines=([], LINES),
                   customers=([(2, "Corner Shop (Milltown, XX)")], CUSTOMERS),
                   stock_items=([(1, "Mug")], "stock_item_id long, stock_item_name string"))
    for report in (sales.purchases_pivot, sales.purchases_by_month_and_customer, sales.slow_items_zero_filled):
        assert report(spark, root).collect() == []
