"""Operators on small hand-built rows, checked against brute-force Python or native Spark."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tradeflow.operators.changes import (DuplicateSourceKeyError, assign_new_keys, delete_rows, insert_rows,
                                         merge_upsert, replay, update_rows)
from tradeflow.operators.constraints import ConstraintViolation, require_no_violations, violations
from tradeflow.operators import hierarchy
from tradeflow.operators.hierarchy import resolve_chains
from tradeflow.operators.ordering import global_row_number, ntile_of
from tradeflow.operators.predicates import less_equal_all, not_in
from tradeflow.operators.reshape import count_crosstab, unpivot_non_null


def _ids(df, col="x"):
    return sorted(r[col] for r in df.collect())


@pytest.mark.parametrize("values, kept", [([], [1]), ([2], [1]), ([2, None], [])])
def test_not_in_is_null_aware(spark, values, kept):
    left = spark.createDataFrame([(1,)], "x int")
    sub = spark.createDataFrame([(v,) for v in values], "v int")
    assert _ids(not_in(left, "x", sub, "v")) == kept


@pytest.mark.parametrize("values, kept", [([], [None, 1]), ([2], [1]), ([None], [])])
def test_null_is_not_in_an_empty_set_only(spark, values, kept):
    left = spark.createDataFrame([(1,), (None,)], "x int")
    sub = spark.createDataFrame([(v,) for v in values], "v int")
    assert sorted([r.x for r in not_in(left, "x", sub, "v").collect()], key=str, reverse=True) == kept


def test_crosstab_without_cells_has_no_rows(spark):
    cells = spark.createDataFrame([], "month date, label string, _n long")
    assert count_crosstab(cells, ["month"], spark.createDataFrame([("a",)], "label string")).count() == 0


@pytest.mark.parametrize("values, kept", [([], [1]), ([2], [1]), ([2, None], []), ([0], [])])
def test_less_equal_all(spark, values, kept):
    left = spark.createDataFrame([(1,)], "x int")
    sub = spark.createDataFrame([(v,) for v in values], "v int")
    assert _ids(less_equal_all(left, "x", sub, "v")) == kept


def test_global_row_number_matches_native_window(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 20), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, id int")
    ours = global_row_number(df, ["k", "id"], name="n", buckets=5).select("id", "n")
    native = df.select("id", F.row_number().over(Window.orderBy("k", "id")).alias("n"))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, native.collect()))


@pytest.mark.parametrize("n", [1, 7, 29, 30, 31, 95])
def test_ntile_arithmetic_matches_native(spark, n):
    df = spark.range(1, n + 1).withColumnRenamed("id", "pos")
    ours = df.select("pos", ntile_of(F.col("pos"), F.lit(n), 30 if n > 7 else 3).alias("t"))
    native = df.select("pos", F.ntile(30 if n > 7 else 3).over(Window.orderBy("pos")).alias("t"))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, native.collect()))


def test_ntile_seven_rows_three_tiles(spark):
    df = spark.range(1, 8)
    tiles = df.select(ntile_of(F.col("id"), F.lit(7), 3).alias("t")).groupBy("t").count().orderBy("t")
    assert [r["count"] for r in tiles.collect()] == [3, 2, 2]


def _crosstab_inputs(spark):
    cells = spark.createDataFrame([("2014-01", "a.b", 2), ("2014-01", "x, y", 1), ("2014-02", "a.b", 3)],
                                  "month string, label string, _n long")
    labels = spark.createDataFrame([("a.b",), ("x, y",), ("idle",)], "label string")
    return cells, labels


def test_crosstab_fills_zero_cells(spark):
    cells, labels = _crosstab_inputs(spark)
    got = {r["month"]: dict(r["counts"]) for r in count_crosstab(cells, ["month"], labels).collect()}
    assert got == {"2014-01": {"a.b": 2, "x, y": 1, "idle": 0}, "2014-02": {"a.b": 3, "x, y": 0, "idle": 0}}


def test_unpivot_drops_nulls(spark):
    df = spark.createDataFrame([(1, "a", None, "", "d")], "id int, l1 string, l2 string, p1 string, p2 string")
    out = unpivot_non_null(df, ["id"], ["l1", "l2", "p1", "p2"], "kind", "value")
    assert sorted(map(tuple, out.collect())) == [(1, "l1", "a"), (1, "p1", ""), (1, "p2", "d")]


CUSTOMERS = [(1, "Alpha", "http://a"), (2, None, "http://b"), (3, "beta ", "http://c")]
SCHEMA = "customer_id long, customer_name string, website_url string"


def test_delete_keeps_rows_with_unknown_predicate(spark):
    table = spark.createDataFrame(CUSTOMERS, SCHEMA)
    new, changes = delete_rows(table, F.lower(F.rtrim("customer_name")) == "beta", "customer_id")
    assert _ids(new, "customer_id") == [1, 2]
    assert [(r.action, r.key) for r in changes.collect()] == [("DELETE", 3)]
    assert _ids(replay(table, changes, "customer_id"), "customer_id") == [1, 2]


def test_update_reports_old_and_new_values(spark):
    table = spark.createDataFrame(CUSTOMERS, SCHEMA)
    new, changes = update_rows(table, F.col("customer_name") == "Alpha", {"website_url": F.lit("http://new")},
                               "customer_id")
    row = changes.first()
    assert (row.action, row.before.website_url, row.after.website_url) == ("UPDATE", "http://a", "http://new")
    assert changes.count() == 1
    assert sorted(map(tuple, replay(table, changes, "customer_id").collect())) == sorted(map(tuple, new.collect()))


def test_merge_updates_matches_and_inserts_the_rest(spark):
    table = spark.createDataFrame(CUSTOMERS, SCHEMA)
    source = spark.createDataFrame([(1, "Alpha2", "x"), (9, "New", "http://n"), (None, "Nobody", "z")], SCHEMA)
    new, changes = merge_upsert(table, source, "customer_id", {"website_url": F.lit("http://merged")})
    actions = sorted((r.action, r.key) for r in changes.collect() if r.key is not None)
    assert actions == [("INSERT", 9), ("UPDATE", 1)]
    assert changes.count() == 3
    merged = {r.customer_id: r for r in new.collect()}
    assert merged[1].website_url == "http://merged" and merged[1].customer_name == "Alpha"
    assert merged[9].customer_name == "New"
    assert sorted(map(tuple, replay(table, changes, "customer_id").collect()), key=str) == \
        sorted(map(tuple, new.collect()), key=str)


def test_merge_rejects_repeated_source_keys(spark):
    table = spark.createDataFrame(CUSTOMERS, SCHEMA)
    source = spark.createDataFrame([(1, "a", "x"), (1, "b", "y")], SCHEMA)
    with pytest.raises(DuplicateSourceKeyError):
        merge_upsert(table, source, "customer_id", {"website_url": F.lit("z")})


def test_insert_and_new_keys_are_unique_and_above_the_mark(spark):
    table = spark.createDataFrame(CUSTOMERS, SCHEMA)
    batch = spark.createDataFrame([(f"n{i}", i) for i in range(50)], "customer_name string, seq int")
    keyed = assign_new_keys(batch, table, "customer_id", ["seq"], high_water=40)
    ids = _ids(keyed, "customer_id")
    assert ids == list(range(41, 91))
    new, changes = insert_rows(table, keyed.drop("seq"), "customer_id")
    assert new.count() == 53 and changes.count() == 50


def test_constraint_violations(spark):
    rows = spark.createDataFrame([(1, "ok"), (1, "dup"), (None, "x" * 60), (3, None)], "id long, name string")
    found = violations(rows, "id", ["name"], {"name": 50})
    got = sorted(((r.id, r.rule, r.column_name, r.occurrences) for r in found.collect()), key=str)
    assert got == sorted([(1, "duplicate_key", "id", 2), (1, "duplicate_key", "id", 2),
                          (None, "not_null", "id", 1), (None, "too_long", "name", 1),
                          (3, "not_null", "name", 1)], key=str)
    with pytest.raises(ConstraintViolation):
        require_no_violations(found, "test")


def _walk(parents, node):
    """Brute-force chain walk: (root, hops)."""
    seen, cur = [node], node
    while True:
        nxt = parents[cur]
        if nxt == cur or nxt not in parents:
            return cur, len(seen) - 1
        if nxt in seen:
            return None, len(seen) - 1
        seen.append(nxt)
        cur = nxt


def test_resolve_chains_matches_brute_force(spark):
    rng = random.Random(3)
    parents = {i: rng.choice([i, i, rng.randint(0, 60), 999]) for i in range(60)}
    parents.update({100: 101, 101: 100, 102: 100, 103: 102, 104: 104, 105: 106, 106: 107, 107: 105})
    edges = spark.createDataFrame(list(parents.items()), "node long, parent long")
    got = {r.node: (r.root, r.hops) for r in resolve_chains(edges).collect()}
    assert got == {n: _walk(parents, n) for n in parents}


def test_resolved_nodes_leave_the_rounds(spark, monkeypatch):
    moved = []
    jump = hierarchy._jump

    def counted(moving, state):
        moved.append(moving.count())
        return jump(moving, state)

    monkeypatch.setattr(hierarchy, "_jump", counted)
    parents = {i: i % 10 for i in range(200)} | {300: 301, 301: 300}
    edges = spark.createDataFrame(list(parents.items()), "node long, parent long")
    got = {r.node: (r.root, r.hops) for r in resolve_chains(edges).collect()}
    assert got == {n: _walk(parents, n) for n in parents}
    assert moved and max(moved) == 2  # the cycle's two nodes; all others start beside their root
