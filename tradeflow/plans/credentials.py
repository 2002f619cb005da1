"""Provisioning random passwords for system-user accounts.

Passwords are drawn with Python's ``secrets`` (an unpredictable source) inside an
Arrow-batched pandas UDF; the per-row work is a few ``secrets.choice`` calls.  Because the
values are random, they are written exactly once to an owner-only folder and the result
is read back from there: a retried task can never hand out a second, different password.
"""

from __future__ import annotations

import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.session import make_private_dir, new_output_path
from tradeflow.sources.tables import Tables

# The 62 letters and digits every password draws from.
LETTERS_AND_DIGITS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
# The 16 symbols added when symbols are requested.
SYMBOLS = "~`!@$%^&*(){}<>_"
DEFAULT_LENGTH = 7
MAX_LENGTH = 200


def _password_udf():
    """The drawing function, built as a closure so it travels to executors by value."""
    plain, symbols = LETTERS_AND_DIGITS, SYMBOLS

    def draw(lengths: pd.Series, special: pd.Series) -> pd.Series:
        out = []
        for n, sym in zip(lengths, special):
            alphabet = plain + (symbols if sym else "")
            out.append("".join(secrets.choice(alphabet) for _ in range(max(int(n), 0))))
        return pd.Series(out, dtype="object")

    return F.pandas_udf(draw, "string").asNondeterministic()


def password(length: Column, special: Column) -> Column:
    """A fresh random password of ``length`` characters (``''`` for 0 or less)."""
    return _password_udf()(length.cast("int"), special.cast("boolean"))


def _settle(length, special) -> tuple[int, bool]:
    return (DEFAULT_LENGTH if length is None else int(length)), (False if special is None else bool(special))


def _write_once(spark: SparkSession, df: DataFrame, job: str, output: str | None) -> DataFrame:
    """Write the passwords into a new owner-only folder and read them back from there."""
    folder = output or new_output_path(spark, job)
    make_private_dir(spark, folder)
    df.write.mode("errorifexists").parquet(f"{folder}/passwords")
    return spark.read.parquet(f"{folder}/passwords")


def provision_passwords(spark: SparkSession, data_dir: str, length: int | None = None,
                        special: bool | None = None, output: str | None = None) -> DataFrame:
    """One new password per system user: ``person_id, password``."""
    n, sym = _settle(length, special)
    accounts = Tables(spark, data_dir).people.where(F.col("is_system_user")).select("person_id")
    df = accounts.select("person_id", password(F.lit(n), F.lit(sym)).alias("password"))
    return _write_once(spark, df, "passwords", output)


def provision_password_batches(spark: SparkSession, data_dir: str, length: int | None = None,
                               special: bool | None = None, count: int | None = None,
                               output: str | None = None) -> DataFrame:
    """``count`` new passwords per system user: ``person_id, batch_position, password``."""
    n, sym = _settle(length, special)
    k = 1 if count is None else int(count)
    if n > MAX_LENGTH:
        raise ValueError(f"password length {n} exceeds {MAX_LENGTH}")
    accounts = Tables(spark, data_dir).people.where(F.col("is_system_user")).select("person_id")
    if k <= 0:
        accounts = accounts.where(F.lit(False))
    batches = accounts.select("person_id", F.explode(F.sequence(F.lit(1), F.lit(max(k, 1)))).alias("batch_position"))
    df = batches.select("person_id", F.col("batch_position").cast("int"),
                        password(F.lit(n), F.lit(sym)).alias("password"))
    return _write_once(spark, df, "password_batches", output)
