"""Delimited UTF-16 bulk files: export, import and rejected lines.

The bulk format has no header, ``;;`` between fields, CRLF line ends and UTF-16LE text.
A value holding the separator or a quote is quoted (quotes doubled), every empty string is
written as ``""`` and NULL as ``\\N``.  Inside texts a backslash is written twice and line
breaks as ``\\n`` and ``\\r``: a row is always one line, and any text survives the round trip.  Reading applies the declared schema; a line that does
not fit it (wrong field count, non-numeric id, bad boolean) lands in the corrupt-record
column and is diverted to a reject output instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

FORMAT = {
    "sep": ";;",
    "encoding": "UTF-16LE",
    "lineSep": "\r\n",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CORRUPT = "_corrupt_line"


def _escaped(text: Column) -> Column:
    for raw, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(raw), F.lit(written))
    return text


def _unescaped(text: Column) -> Column:
    # Cut at doubled backslashes first, so that what is left of them cannot pair up anew.
    parts = F.transform(F.split(text, r"\\\\"), lambda part: F.replace(
        F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(parts, "\\")


def _texts(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to its string columns."""
    return df.select(*[change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
                       for f in df.schema])


def write_bulk(df: DataFrame, path: str) -> None:
    """Export rows in the bulk format (one or more files under ``path``)."""
    _texts(df, _escaped).write.options(**FORMAT).mode("errorifexists").csv(path)


def write_bulk_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write text lines as they are, in the bulk files' encoding and line ends.

    Used to send rejected lines back to a sender after correction.  The plain text writer
    only writes UTF-8, so the CSV writer is used with quoting off and a separator that
    never occurs in a line.
    """
    (lines.select(column).write.options(sep="\u0001", quote="\u0000", encoding=FORMAT["encoding"],
                                        lineSep=FORMAT["lineSep"], header="false",
                                        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
     .mode("errorifexists").csv(path))


@contextmanager
def read_bulk(spark: SparkSession, path: str, schema: StructType) -> Iterator[tuple[DataFrame, DataFrame]]:
    """``(rows, rejects)`` from bulk files; ``rejects`` holds ``line`` and ``reason``.

    Every line stands alone, so a damaged one costs no other, and large files are shared
    among tasks.  The parsed lines are kept for both outputs until the context ends.
    """
    with_corrupt = StructType([*schema.fields, StructField(CORRUPT, StringType(), True)])
    parsed = (spark.read.schema(with_corrupt).options(**FORMAT)
              .option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", CORRUPT).csv(path)).persist()
    good = _texts(parsed.where(F.col(CORRUPT).isNull()).drop(CORRUPT), _unescaped)
    rejects = parsed.where(F.col(CORRUPT).isNotNull()).select(
        F.col(CORRUPT).alias("line"), F.lit("does not match the declared schema").alias("reason"))
    try:
        yield good, rejects
    finally:
        parsed.unpersist()
