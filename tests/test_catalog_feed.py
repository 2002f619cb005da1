"""Catalogue files that carry every value, and the feed's changes one by one.  All rows are made up."""

import datetime as dt
from decimal import Decimal as M
from tradeflow.plans import maintenance

ITEMS = ("stock_item_id long, stock_item_name string, supplier_id long, unit_package_id long, outer_package_id long, quantity_per_outer int, "
         "typical_weight_per_unit decimal(18,3), lead_time_days int, is_chiller_stock boolean, tax_rate decimal(18,3), unit_price decimal(18,2)")
FEED = "feed_id long, file_name string, received_at timestamp_ntz, body string"


def item(number, name, price=1, supplier=1):
    return number, name, supplier, 2, 3, 4, M("0.050"), 5, True, M("15.000"), None if price is None else M(price)


CUSTOMERS = "customer_id long, customer_name string, website_url string, account_opened_date date"


def test_customer_jobs(spark, tmp_path):
    day = dt.date(2015, 1, 1)
    table = spark.createDataFrame([(1, "A", "a", day), (2, "B", "b", day)], CUSTOMERS)
    batch = spark.createDataFrame([("C", "c", day, 1), ("D", "d", day, 2), ("E", "e", day, 3)], "customer_name string, website_url string, account_opened_date date, seq int")
    source = spark.createDataFrame([(1, "ignored", "x", day), (50, "F", "f", day)], CUSTOMERS)
    inserted = maintenance.run_insert_batch(spark, table, batch, f"{tmp_path}/insert").select("action", "customer_id", "customer_name")
    assert sorted(map(tuple, inserted.collect())) == [("INSERT", 3, "C"), ("INSERT", 4, "D"), ("INSERT", 5, "E")]

    merged = maintenance.run_merge(spark, table, source, "new", dt.date(2017, 1, 31), f"{tmp_path}/merge").collect()
    opened = dt.date(2017, 1, 31) - dt.timedelta(550)
    assert sorted(map(tuple, merged), key=repr) == [("INSERT", 50, None, "F", None, "f", None, day), ("UPDATE", 1, "A", "A", "a", "new", day, opened)]

    steps = maintenance.run_maintenance(spark, table, batch, delete_name="d ", update_name="E", new_website="e2", merge_source=source, merge_website="new",
                                        as_of=dt.date(2017, 1, 31), output=f"{tmp_path}/all").collect()
    assert sorted(map(tuple, steps), key=repr) == [
        (1, "INSERT", 3, "C", None, "c"), (1, "INSERT", 4, "D", None, "d"), (1, "INSERT", 5, "E", None, "e"), (2, "DELETE", 4, "D", "d", None),
        (3, "UPDATE", 5, "E", "e", "e2"), (4, "INSERT", 50, "F", None, "f"), (4, "UPDATE", 1, "A", "a", "new")]
