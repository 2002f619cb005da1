"""Cross-tabs and column-to-row reshaping.

A count cross-tab is returned as one row per row key with a ``map<label, count>`` that
holds every label, 0 where nothing was counted.  The zero cells are generated next to the
labels (the row keys of a cross-tab are calendar months, a calendar-sized list), joined to
the counted cells on the full cell key and grouped per row key.  No label list passes
through the driver and there is no limit on the number of labels.  ``to_wide`` turns the
map into one column per label for callers that want the classic pivot shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_facts(facts: DataFrame, row_keys: list[str], label: str = "label") -> DataFrame:
    """Counted cells ``(row_keys, label, _n)`` from one row per fact."""
    return facts.groupBy(*row_keys, F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("_n"))


def zero_filled_cells(cells: DataFrame, row_keys: list[str], labels: DataFrame) -> DataFrame:
    """Every (row key, label) cell with its count, 0 where nothing was counted.

    This long form is the scalable shape of a cross-tab: it is partitioned like any other
    table, while the map form below holds all labels of a row key in one row.
    """
    universe = labels.select(F.col("label")).where(F.col("label").isNotNull()).distinct()
    rows = cells.select(*row_keys).distinct()
    return (_grid(rows, universe, row_keys).join(cells, [*row_keys, "label"], "left")
            .select(*row_keys, "label", F.coalesce("_n", F.lit(0).cast("long")).alias("_n")))


def count_crosstab(cells: DataFrame, row_keys: list[str], labels: DataFrame) -> DataFrame:
    """``PIVOT(COUNT(*) FOR label IN (<every label in labels>))`` as a map column ``counts``.

    ``cells`` holds the counted cells ``(row_keys, label, _n)`` (see ``count_facts``);
    ``labels`` holds the label universe in a column called ``label``.  Map entries are
    sorted by label.
    """
    full = zero_filled_cells(cells, row_keys, labels)
    return full.groupBy(*row_keys).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("label", "_n")))).alias("counts"))


def _grid(rows: DataFrame, universe: DataFrame, row_keys: list[str]) -> DataFrame:
    """Every (row key, label) pair, generated label by label from the row-key list.

    The row keys of a cross-tab are calendar months, so their list is small; it is
    attached to each label as an array, by a scalar subquery, and exploded next to it.
    """
    entries = rows.agg(F.collect_list(F.struct(*row_keys))).scalar()
    return universe.select("label", entries.alias("_rows")).select("label", F.explode("_rows").alias("_row")).select(
        *[F.col(f"_row.{k}").alias(k) for k in row_keys], "label")


def to_wide(df: DataFrame, map_col: str, labels: list[str], keep: list[str]) -> DataFrame:
    """One column per label from a count map."""
    return df.select(*keep, *[F.coalesce(F.element_at(map_col, F.lit(n)), F.lit(0)).alias(n) for n in labels])


def unpivot_non_null(df: DataFrame, ids: list[str], columns: list[str], name_col: str, value_col: str,
                     value_type: str | None = None) -> DataFrame:
    """``UNPIVOT``: one row per id and listed column whose value is not NULL."""
    source = df
    if value_type is not None:
        source = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in columns])
    return (source.unpivot(ids, columns, name_col, value_col)
            .where(F.col(value_col).isNotNull()))

