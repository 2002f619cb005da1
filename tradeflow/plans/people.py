"""People bulk exchange: export to delimited text, validate, and load into a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from tradeflow.operators.constraints import require_no_violations, violations
from tradeflow.session import new_output_path
from tradeflow.sources import bulk
from tradeflow.sources.tables import Tables

PEOPLE_SCHEMA = StructType([
    StructField("person_id", LongType()), StructField("full_name", StringType()),
    StructField("preferred_name", StringType()), StructField("logon_name", StringType()),
    StructField("is_system_user", BooleanType()), StructField("is_employee", BooleanType()),
    StructField("is_salesperson", BooleanType()), StructField("phone_number", StringType()),
    StructField("fax_number", StringType()), StructField("email_address", StringType()),
    StructField("total_sale_count", IntegerType()),
])
PEOPLE_KEY = "person_id"
PEOPLE_NOT_NULL = ["full_name", "preferred_name", "is_system_user", "is_employee", "is_salesperson"]
# Column length limits of the keyed people table, in characters.
PEOPLE_LENGTHS = {"full_name": 50, "preferred_name": 50, "logon_name": 50, "phone_number": 20,
                  "fax_number": 20, "email_address": 256}


def people_rows(people: DataFrame) -> DataFrame:
    """People in the keyed table's column order; ``total_sale_count`` is not tracked (NULL)."""
    return people.select(*[F.col(f.name).cast(f.dataType) if f.name in people.columns
                           else F.lit(None).cast(f.dataType).alias(f.name) for f in PEOPLE_SCHEMA.fields])


def people_violations(rows: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Constraint violations of people rows: ``person_id, rule, column_name, occurrences``."""
    return violations(rows, PEOPLE_KEY, PEOPLE_NOT_NULL, PEOPLE_LENGTHS, existing)


def people_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the people table against the keyed table's rules (none: the load may go)."""
    return people_violations(people_rows(Tables(spark, data_dir).people))


PEOPLE_CONSTRAINT_CHECK_SQL = """
WITH c AS (SELECT person_id, COUNT(*) AS n FROM people GROUP BY person_id),
p AS (SELECT p.*, c.n FROM people p JOIN c ON c.person_id IS NOT DISTINCT FROM p.person_id),
v AS (
  SELECT person_id, 'duplicate_key' AS rule, 'person_id' AS column_name, n FROM p WHERE person_id IS NOT NULL AND n > 1
  UNION ALL SELECT person_id, 'not_null', 'person_id', n FROM p WHERE person_id IS NULL
  UNION ALL SELECT person_id, 'not_null', 'full_name', n FROM p WHERE full_name IS NULL
  UNION ALL SELECT person_id, 'not_null', 'preferred_name', n FROM p WHERE preferred_name IS NULL
  UNION ALL SELECT person_id, 'not_null', 'is_system_user', n FROM p WHERE is_system_user IS NULL
  UNION ALL SELECT person_id, 'not_null', 'is_employee', n FROM p WHERE is_employee IS NULL
  UNION ALL SELECT person_id, 'not_null', 'is_salesperson', n FROM p WHERE is_salesperson IS NULL
  UNION ALL SELECT person_id, 'too_long', 'full_name', n FROM p WHERE length(full_name) > 50
  UNION ALL SELECT person_id, 'too_long', 'preferred_name', n FROM p WHERE length(preferred_name) > 50
  UNION ALL SELECT person_id, 'too_long', 'logon_name', n FROM p WHERE length(logon_name) > 50
  UNION ALL SELECT person_id, 'too_long', 'phone_number', n FROM p WHERE length(phone_number) > 20
  UNION ALL SELECT person_id, 'too_long', 'fax_number', n FROM p WHERE length(fax_number) > 20
  UNION ALL SELECT person_id, 'too_long', 'email_address', n FROM p WHERE length(email_address) > 256)
SELECT person_id, rule, column_name, CAST(n AS BIGINT) AS occurrences FROM v
"""


def create_keyed_people_table(spark: SparkSession, path: str) -> None:
    """Create the empty keyed people table (fails if ``path`` already holds one)."""
    spark.createDataFrame([], PEOPLE_SCHEMA).write.mode("errorifexists").parquet(path)


def append_people(spark: SparkSession, rows: DataFrame, table_path: str) -> None:
    """Append to the keyed table after checking rows and keys; any violation blocks the write."""
    existing = spark.read.schema(PEOPLE_SCHEMA).parquet(table_path)
    require_no_violations(people_violations(rows, existing), "people")
    rows.write.mode("append").parquet(table_path)


def bulk_import_people(spark: SparkSession, files: str, table_path: str, rejects_path: str) -> DataFrame:
    """Load bulk people files into the keyed table; unparsable lines go to ``rejects_path``.

    Returns the whole table after the load.
    """
    with bulk.read_bulk(spark, files, PEOPLE_SCHEMA) as (good, rejects):
        rejects.write.mode("errorifexists").parquet(rejects_path)
        append_people(spark, good, table_path)
    return spark.read.schema(PEOPLE_SCHEMA).parquet(table_path)


def people_bulk_roundtrip(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Export people as bulk files and load them into a new keyed people table.

    Writes ``export/``, ``rejects/`` and the keyed ``people/`` table under ``output`` and
    returns the loaded table.
    """
    root = output or new_output_path(spark, "people_bulk_roundtrip")
    bulk.write_bulk(people_rows(Tables(spark, data_dir).people), f"{root}/export")
    create_keyed_people_table(spark, f"{root}/people")
    return bulk_import_people(spark, f"{root}/export", f"{root}/people", f"{root}/rejects")


PEOPLE_BULK_ROUNDTRIP_SQL = """
SELECT person_id, full_name, preferred_name, logon_name, is_system_user, is_employee, is_salesperson,
       phone_number, fax_number, email_address, CAST(NULL AS INT) AS total_sale_count
FROM people
"""
