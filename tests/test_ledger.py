"""Payments, receivables, prices, baskets, lead times, retention and the sales table on rows with results worked out by hand.

All rows are made up for the tests.
"""

import datetime as dt
import random
import re
from decimal import Decimal as M

import pytest

from tests.test_fixtures import _tables
from tradeflow.operators.running import in_ranges, previous
from tradeflow.plans import assortment, customers, purchasing, receivables, reporting, stock

D = dt.date
TX = ("customer_transaction_id long, customer_id long, transaction_type string, invoice_id long, transaction_date date, "
      "transaction_amount decimal(18,2), outstanding_balance decimal(18,2)")
INV, PAY = "Customer Invoice", "customer payment received "


def tx(number, customer, kind, invoice, day, amount, open_amount=0):
    return number, customer, kind, invoice, D(2016, 1, day), M(amount), M(open_amount)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_payments_go_to_the_oldest_unnamed_invoices(spark, tmp_path):
    root = _tables(spark, str(tmp_path), customer_transactions=([
        tx(1, 7, INV, 501, 2, 100), tx(2, 7, INV, 502, 1, 30), tx(3, 7, INV, None, 3, 50), tx(4, 7, INV, 504, 1, 999),
        tx(5, 7, PAY, 504, 9, -999),  # names invoice 504, which so is no candidate
        tx(6, 7, PAY, None, 1, -60), tx(7, 7, PAY, None, 1, -70), tx(7, 7, PAY, None, 1, -70), tx(8, 7, PAY, None, 8, -20),
        tx(9, 8, PAY, None, 1, -10), tx(10, 9, INV, 510, 1, 10), tx(11, 7, PAY, None, 1, 5),
    ], TX))
    assert rows_of(receivables.unreferenced_payment_matching(spark, root)) == sorted([
        (7, 2, 6, M("30.00")), (7, 1, 6, M("30.00")), (7, 1, 7, M("70.00")), (7, 3, 8, M("20.00"))], key=repr)


def test_payments_of_one_customer_with_most_rows(spark):
    rng = random.Random(2)
    schema = "customer_id long, customer_transaction_id long, transaction_date date, amount decimal(18,2)"
    owed = [(1 if i % 9 else i, i, D(2016, 1, 1 + i % 28), M(rng.randint(1, 900)) / 4) for i in range(1, 1500)]
    paid = [(1 if i % 7 else i - 9000, i, D(2016, 1, 1 + i % 28), M(rng.randint(1, 900)) / 4) for i in range(9001, 10300)]
    expected = []
    for customer in {r[0] for r in owed}:
        line = [[[r[1], r[3]] for r in sorted(rows, key=lambda r: (r[2], r[1])) if r[0] == customer] for rows in (owed, paid)]
        while line[0] and line[1]:
            (invoice, left), (payment, money) = line[0][0], line[1][0]
            used = min(left, money)
            expected.append((customer, invoice, payment, used))
            for side in line:
                side[0][1] -= used
                if not side[0][1]:
                    side.pop(0)
    found = receivables.match_in_order(spark.createDataFrame(owed, schema), spark.createDataFrame(paid, schema))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_aging_and_credit_hold(spark, tmp_path):
    root = _tables(
        spark, str(tmp_path),
        customers=([(1, "A", 10, True, M(500)), (2, "B", 0, False, None), (3, "C", 0, True, None)],
                   "customer_id long, customer_name string, payment_days int, is_on_credit_hold boolean, credit_limit decimal(18,2)"),
        customer_transactions=([
            tx(1, 1, INV, 1, 21, 9, 5), tx(2, 1, INV, 2, 20, 9, 7), tx(2, 1, INV, 2, 20, 9, 7), tx(3, 1, "customer invoice ", 3, 1, 9, 1),
            tx(4, 2, INV, 4, 1, 9, 2), tx(5, 2, INV, 5, 1, 9, 0), tx(6, 99, INV, 6, 1, 9, 4), tx(7, 1, PAY, None, 11, -9, 0), tx(8, 2, PAY, None, 31, -9, -3)], TX))
    zero = M("0.00")
    assert rows_of(receivables.receivables_aging(spark, root)) == [
        (1, "A", M("5.00"), M("8.00"), zero, zero, zero, M("13.00"), D(2016, 1, 11)), (2, "B", zero, M("2.00"), zero, zero, zero, M("2.00"), D(2016, 1, 1))]
    late = {r.customer_id: r for r in receivables.receivables_aging(spark, root, as_of=D(2016, 4, 11)).collect()}
    assert (late[1].overdue_61_90, late[1].overdue_over_90, late[2].overdue_over_90) == (M("12.00"), M("1.00"), M("2.00"))
    assert rows_of(receivables.customer_credit_hold_review(spark, root)) == [
        (1, "A", M("500.00"), M("13.00"), D(2016, 1, 11), 20), (3, "C", None, zero, None, None)]


def test_items_bought_together(spark, tmp_path):
    lines = [(1, 10), (1, 11), (1, 11), (1, 12), (2, 10), (2, 11), (3, 10), (4, 13)]
    root = _tables(spark, str(tmp_path), order_lines=(lines, "order_id long, stock_item_id long"))
    assert rows_of(assortment.items_bought_together(spark, root)) == [
        (10, 11, 2, 3, 2, pytest.approx(4 / 3)), (10, 12, 1, 3, 1, pytest.approx(4 / 3)), (11, 12, 1, 2, 1, 2.0)]


def test_items_of_lines_without_order_or_item(spark, tmp_path):
    lines = [(1, 10), (1, 11), (2, 10), (2, None), (3, None), (None, 10), (None, 11), (None, 11), (None, 12)]
    root = _tables(spark, str(tmp_path), order_lines=(lines, "order_id long, stock_item_id long"))
    assert rows_of(assortment.items_bought_together(spark, root)) == [(10, 11, 1, 3, 2, 0.5)]
    root = _tables(spark, str(tmp_path / "none"), order_lines=([], "order_id long, stock_item_id long"))
    assert rows_of(assortment.items_bought_together(spark, root)) == []


def test_order_lines_are_shuffled_once_for_their_pairs(spark, tmp_path):
    lines = [(order, item) for order in range(20) for item in range(order % 4 + 1)]
    df = assortment.items_bought_together(spark, _tables(spark, str(tmp_path), order_lines=(lines, "order_id long, stock_item_id long")))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("\n+- == Initial Plan ==")[0]
    assert plan.count("partial_collect_set") == 1 and "ReusedExchange" in plan
    assert not re.search(r"hashpartitioning\(order_id#\d+L, stock_item_id", plan)


def test_pairs_of_a_group_in_many_blocks(spark):
    held = spark.createDataFrame([(1, i) for i in range(60)] + [(2, i) for i in range(55, 62)], "g long, i long")
    found = {(r.item_a, r.item_b): r.together for r in assortment.count_pairs(held, "g", "i", block=7).collect()}
    expected = {(a, b): (b < 60) + (a >= 55) for a in range(62) for b in range(a + 1, 62)}
    assert found == {pair: n for pair, n in expected.items() if n}


def test_prices_against_the_list(spark, tmp_path):
    root = _tables(
        spark, str(tmp_path),
        stock_items=([(1, "never sold", M(5)), (2, "at list", M(5)), (3, "unknown price", M(5)), (4, "below", M(5))],
                     "stock_item_id long, stock_item_name string, unit_price decimal(18,2)"),
        invoices=([(1, D(2016, 1, 5)), (2, D(2016, 2, 5))], "invoice_id long, invoice_date date"),
        invoice_lines=([(1, 1, 2, M(5)), (2, 1, 2, M(6)), (2, 1, 2, M(6)), (3, 1, 3, None), (4, 1, 4, M("4.99")), (5, 1, 4, M(6)), (6, 1, 4, M(6)),
                        (7, 2, 4, M(5)), (8, 9, 4, M(1)), (9, 1, 77, M(1))],
                       "invoice_line_id long, invoice_id long, stock_item_id long, unit_price decimal(18,2)"))
    assert [r[0] for r in rows_of(assortment.items_never_sold_below_list(spark, root))] == [1, 2]
    history = {(r.stock_item_id, r.month): tuple(r)[5:] for r in assortment.stock_item_price_history(spark, root).collect()}
    assert history == {
        (2, 1): (2, M(5), M(6), M("5.5"), M("0.5"), 0), (3, 1): (0, None, None, None, None, 0),
        (4, 1): (3, M("4.99"), M(6), M("5.663333"), M("0.663333"), 1), (4, 2): (1, M(5), M(5), M(5), M(0), 0)}


def test_lead_times(spark, tmp_path):
    root = _tables(
        spark, str(tmp_path), suppliers=([(1, "S"), (2, "no orders")], "supplier_id long, supplier_name string"),
        purchase_orders=([(1, 1, D(2016, 1, 1), D(2016, 1, 11), True), (2, 1, D(2016, 1, 3), D(2016, 1, 13), True), (3, 1, D(2016, 1, 3), D(2016, 1, 13), False),
                          (4, 1, D(2016, 1, 4), None, True), (5, 1, D(2016, 2, 4), D(2016, 2, 5), True), (6, 3, D(2016, 2, 4), None, True)],
                         "purchase_order_id long, supplier_id long, order_date date, expected_delivery_date date, is_order_finalized boolean"),
        purchase_order_lines=([(1, D(2016, 1, 9)), (1, D(2016, 1, 16)), (1, None), (2, D(2016, 1, 12)), (3, D(2016, 1, 30)), (4, D(2016, 1, 30)), (5, None)],
                              "purchase_order_id long, last_receipt_date date"))
    assert rows_of(purchasing.supplier_lead_time_profile(spark, root)) == [
        (1, "S", 2016, 1, 4, 2, 10.0, 12.0, 2.0, 1), (1, "S", 2016, 2, 1, 0, None, None, None, 0)]


def test_cohorts_have_a_row_for_every_later_month(spark, tmp_path):
    bought = [(1, D(2015, 12, 5)), (2, D(2015, 12, 9)), (1, D(2016, 2, 1)), (1, D(2016, 2, 28)), (3, D(2016, 2, 3)), (3, D(2016, 3, 1))]
    root = _tables(spark, str(tmp_path), invoices=(bought, "customer_id long, invoice_date date"))
    first, later = D(2015, 12, 1), D(2016, 2, 1)
    assert rows_of(customers.customer_cohort_retention(spark, root)) == [
        (first, 0, 2, 2, 1.0), (first, 1, 2, 0, 0.0), (first, 2, 2, 1, 0.5), (first, 3, 2, 0, 0.0), (later, 0, 1, 1, 1.0), (later, 1, 1, 1, 1.0)]


def test_sales_table_sets_orphans_aside(spark, tmp_path):
    line = lambda number, invoice, item, price=2: (number, invoice, item, 3, price if price is None else M(price), M(1), M(1))
    root = _tables(
        spark, f"{tmp_path}/in",
        invoices=([(1, D(2016, 1, 5), 1, 9), (2, D(2016, 1, 5), 99, 8)], "invoice_id long, invoice_date date, customer_id long, salesperson_person_id long"),
        customers=([(1, " A", "Shop", 50)], "customer_id long, customer_name string, customer_category string, delivery_city_id long"),
        cities=([(51, "X", "Y", "Z")], "city_id long, city_name string, state_province_name string, country_name string"),
        people=([(9, "P")], "person_id long, full_name string"),
        stock_items=([(5, "I", 3)], "stock_item_id long, stock_item_name string, supplier_id long"),
        invoice_lines=([line(1, 1, 5), line(1, 1, 5), line(2, 1, 5, None), line(3, 2, 5), line(4, 7, 6), line(5, 1, 6), line(6, 2, 6)],
                       "invoice_line_id long, invoice_id long, stock_item_id long, quantity int, unit_price decimal(18,2), tax_amount decimal(18,2), line_profit decimal(18,2)"))
    found = rows_of(reporting.sales_fact_build(spark, root, f"{tmp_path}/out"))
    start, end = (1, D(2016, 1, 5), 1, " A", "Shop", None, None, None, 5, "I", 3, "P", 3), (M(1), M(1))
    assert found == [(1, *start, M(2), M(6), *end), (2, *start, None, None, *end)]
    aside = spark.read.parquet(f"{tmp_path}/out/kind=orphan").select("invoice_line_id", "missing")
    assert dict(map(tuple, aside.collect())) == {3: "customer", 4: "invoice, stock item", 5: "stock item", 6: "customer, stock item"}


def test_previous_row_of_a_group_in_many_ranges(spark):
    rows = [(g, n) for g, size in ((1, 3), (2, 1500), (3, 1)) for n in range(size)]
    ranged = in_ranges(spark.createDataFrame(rows, "g long, n long"), "g", ["n"])
    found = {(r.g, r.n): r.before for r in previous(ranged, "g", ["n"], ranged["n"], "before").collect()}
    assert found == {(g, n): n - 1 if n else None for g, n in rows}


def test_invoices_against_the_ledger(spark, tmp_path):
    root = _tables(
        spark, f"{tmp_path}/in", invoices=([(1,), (2,), (3,), (4,)], "invoice_id long"),
        invoice_lines=([(1, 1, M(4)), (2, 1, M(6)), (2, 1, M(6)), (3, 2, M(5)), (4, 3, M(5)), (5, 9, M(1))],
                       "invoice_line_id long, invoice_id long, extended_price decimal(18,2)"),
        customer_transactions=([tx(1, 7, INV, 1, 1, 10), tx(2, 7, INV, 2, 1, 2), tx(3, 7, "customer invoice ", 2, 1, 2), tx(4, 7, INV, 8, 1, 3),
                                tx(5, 7, INV, None, 1, 77), tx(6, 7, PAY, 3, 1, -5), tx(7, 7, INV, 4, 1, 0)], TX))
    assert rows_of(receivables.invoice_ledger_reconciliation(spark, root, f"{tmp_path}/out")) == [
        (1, M(10), M(10), M(0), "matched"), (2, M(5), M(4), M(1), "amount_differs"), (3, M(5), M(0), M(5), "missing_in_ledger"),
        (4, M(0), M(0), M(0), "matched"), (8, M(0), M(3), M(-3), "missing_invoice"), (9, M(1), M(0), M(1), "missing_invoice")]
    assert [r.transaction_amount for r in spark.read.parquet(f"{tmp_path}/out/entries_without_invoice").collect()] == [M(77)]


def test_stock_balance(spark, tmp_path):
    noon = lambda day: dt.datetime(2016, 1, day, 12)
    root = _tables(
        spark, str(tmp_path), stock_items=([(1, 10), (2, 5)], "stock_item_id long, quantity_per_outer int"),
        purchase_order_lines=([(1, 1, 1, D(2016, 1, 3), 2), (1, 1, 1, D(2016, 1, 3), 2), (2, 1, 1, None, 0), (3, 1, 9, D(2016, 1, 3), 2), (4, 2, 1, D(2016, 1, 1), 1)],
                              "purchase_order_line_id long, purchase_order_id long, stock_item_id long, last_receipt_date date, received_outers int"),
        order_lines=([(1, 1, 1, noon(2), 15), (2, 1, 1, noon(3), 1), (3, 1, 1, None, 4), (4, 1, 2, noon(3), 0)],
                     "order_line_id long, order_id long, stock_item_id long, picking_completed_when timestamp_ntz, picked_quantity int"))
    assert rows_of(stock.stock_movement_ledger(spark, root)) == [
        (1, D(2016, 1, 1), 10, 0, 10), (1, D(2016, 1, 2), 0, 15, -5), (1, D(2016, 1, 3), 20, 1, 14)]
