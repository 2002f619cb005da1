"""tradeflow: sales, purchasing and inventory analytics as Spark jobs.

The package is organised by what the code does:

* ``sources``   - reading and writing tables, XML catalogues and delimited bulk files;
* ``functions`` - column expressions (dates, money, names, JSON, passwords);
* ``operators`` - reusable DataFrame -> DataFrame building blocks (deduplication,
  quantified predicates, scalable ordered numbering, calendars, pivots, table changes);
* ``plans``     - the business reports and jobs composed from them;
* ``streaming`` - incremental and streaming versions of the loads and rollups.

Every report is a function ``(spark, data_dir, **parameters) -> DataFrame`` over
Parquet tables named after the entities they hold.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
