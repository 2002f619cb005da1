"""Removing exact repeats.

Line tables may carry exact copies of a row (same line id).  Copies are removed with a
two-phase aggregate keyed by (parent, line id): each input partition first drops its own
copies, so even a group of copies holding a large share of all rows reaches the shuffle
as one row per partition, and the shuffle spreads the lines of one parent over many tasks.
Sums per parent that follow are again two-phase (partial sums before their shuffle), so
a parent with a huge number of lines is no hot spot either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key; rows equal in ``key`` are copies, so any survivor is the row."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def distinct_children(lines: DataFrame, parent: str, line_id: str, columns: list[str] | None = None,
                      parents: DataFrame | None = None, few_parents: bool = False, values: bool = False) -> DataFrame:
    """Child rows once each, optionally only those of ``parents``.

    With ``values`` each parent's different values of ``columns`` come once each, without the line id.
    Copies of a line agree in them, so this takes no deduplication of the lines first.

    With ``few_parents`` the children are filtered by a semi join before deduplication,
    so a small key set (which adaptive execution broadcasts) also shrinks the shuffle;
    otherwise the restriction is applied to the deduplicated rows.
    """
    if columns is not None:
        wanted = list(dict.fromkeys([parent, *columns] if values else [parent, line_id, *columns]))
        lines = lines.select(*wanted)
    if parents is not None and few_parents:
        lines = lines.join(parents.select(parent), parent, "left_semi")
    once = lines.distinct() if values else lines.dropDuplicates([parent, line_id])
    if parents is not None and not few_parents:
        once = once.join(parents.select(parent), parent, "left_semi")
    return once
