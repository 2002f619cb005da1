"""XML and bulk-file round trips, keyed loads and password properties."""

import os
from decimal import Decimal
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from tradeflow.functions.text import right_aligned
from tradeflow.operators.constraints import ConstraintViolation
from tradeflow.plans import credentials, people
from tradeflow.sources import bulk
from tradeflow.sources.tables import read_table


def _brute_force_items(body):
    """Items of one document with Python's XML parser, or None when it is not well-formed."""
    try:
        root = ElementTree.fromstring(body.encode("utf-8"))
    except ElementTree.ParseError:
        return None
    out = []
    for item in root.findall("Item"):
        def text(path):
            node = item.find(path)
            return None if node is None else (node.text or "").strip()
        out.append((item.get("Name"), text("SupplierID"), text("Package/TypicalWeightPerUnit"), text("UnitPrice")))
    return out


# Made-up people for the test, with Cyrillic text, NULL, '', an embedded ';;' and quotes.
EDGE_PEOPLE = [
    (1, "Зоряна Ковальчук", "Зоряна", None, True, True, False, "", None, "z@example.org", None),
    (2, 'Said "Sam";;Smith', "Sam", "sam", False, False, False, None, "(1) 2", "", None),
    (3, "  padded  ", "p", None, False, True, True, None, None, None, None),
    (4, "\\N", "\\\\", "a\nb\r\n", False, True, True, "C:\\new\\", "\\\\n", "\\", None),
]


def test_bulk_round_trip_keeps_every_value(spark, tmp_path):
    rows = spark.createDataFrame(EDGE_PEOPLE, people.PEOPLE_SCHEMA)
    bulk.write_bulk(rows, str(tmp_path / "files"))
    raw = b"".join(open(os.path.join(tmp_path / "files", f), "rb").read()
                   for f in os.listdir(tmp_path / "files") if f.startswith("part-"))
    assert ";;".encode("utf-16-le") in raw
    with bulk.read_bulk(spark, str(tmp_path / "files"), people.PEOPLE_SCHEMA) as (good, rejects):
        assert sorted(map(tuple, good.collect())) == sorted(EDGE_PEOPLE)
        assert rejects.count() == 0


def test_unclosed_quote_costs_only_its_own_line(spark, tmp_path):
    # Made-up lines: the second one is damaged.
    lines = ["1;;a;;a;;\\N;;true;;true;;true;;\\N;;\\N;;\\N;;\\N", '2;;"b;;b;;\\N;;true;;true;;true;;\\N;;\\N;;\\N;;\\N',
             "3;;c;;c;;\\N;;true;;true;;true;;\\N;;\\N;;\\N;;\\N", "4;;d;;d;;\\N;;true;;true;;true;;\\N;;\\N;;\\N;;\\N"]
    bulk.write_bulk_lines(spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1), str(tmp_path / "files"))
    with bulk.read_bulk(spark, str(tmp_path / "files"), people.PEOPLE_SCHEMA) as (good, rejects):
        assert sorted(r.person_id for r in good.collect()) == [1, 3, 4]
        assert [r.line for r in rejects.collect()] == [lines[1]]


def test_long_ids_are_exported_in_full(spark):
    rows = spark.createDataFrame([(7,), (123456789012,)], "n long")
    assert [r[0] for r in rows.select(right_aligned("n")).collect()] == ["         7", "123456789012"]


def test_corrupt_lines_are_diverted_and_second_load_fails(spark, tmp_path):
    rows = spark.createDataFrame(EDGE_PEOPLE, people.PEOPLE_SCHEMA)
    files = str(tmp_path / "files")
    bulk.write_bulk(rows, f"{files}/good")
    # Made-up corrupt lines: non-numeric id, too few fields, a bad boolean.
    corrupt = ["x;;a;;a;;\\N;;true;;true;;true;;\\N;;\\N;;\\N;;\\N", "9;;short",
               "8;;b;;b;;\\N;;maybe;;true;;true;;\\N;;\\N;;\\N;;\\N"]
    bulk.write_bulk_lines(spark.createDataFrame([(c,) for c in corrupt], "line string").coalesce(1), f"{files}/bad")
    table = str(tmp_path / "people")
    people.create_keyed_people_table(spark, table)
    loaded = people.bulk_import_people(spark, f"{files}/*", table, str(tmp_path / "rejects"))
    assert sorted(r.person_id for r in loaded.collect()) == [1, 2, 3, 4]
    assert sorted(r.line for r in spark.read.parquet(str(tmp_path / "rejects")).collect()) == sorted(corrupt)
    with pytest.raises(ConstraintViolation):
        people.bulk_import_people(spark, f"{files}/good", table, str(tmp_path / "rejects2"))
    assert spark.read.parquet(table).count() == 4


def test_roundtrip_job_equals_people(spark, data_dir, tmp_path):
    loaded = people.people_bulk_roundtrip(spark, data_dir, str(tmp_path / "rt"))
    source = people.people_rows(read_table(spark, data_dir, "people"))
    assert loaded.exceptAll(source).count() == 0 and source.exceptAll(loaded).count() == 0


ALPHABET = set(credentials.LETTERS_AND_DIGITS)
WITH_SYMBOLS = ALPHABET | set(credentials.SYMBOLS)


def test_password_alphabet_sizes():
    assert len(credentials.LETTERS_AND_DIGITS) == 62 and len(credentials.SYMBOLS) == 16


def test_passwords_defaults(spark, data_dir, tmp_path):
    rows = credentials.provision_passwords(spark, data_dir, output=str(tmp_path / "p")).collect()
    accounts = read_table(spark, data_dir, "people").where(F.col("is_system_user")).count()
    assert len(rows) == accounts
    assert all(len(r.password) == 7 and set(r.password) <= ALPHABET for r in rows)
    assert len({r.password for r in rows}) == len(rows)


def test_password_batches(spark, data_dir, tmp_path):
    rows = credentials.provision_password_batches(spark, data_dir, 10, True, 5, output=str(tmp_path / "b")).collect()
    per_person = {}
    for r in rows:
        per_person.setdefault(r.person_id, []).append(r)
        assert len(r.password) == 10 and set(r.password) <= WITH_SYMBOLS
    assert all(sorted(x.batch_position for x in v) == [1, 2, 3, 4, 5] for v in per_person.values())
    assert credentials.provision_password_batches(spark, data_dir, 5, None, 0, output=str(tmp_path / "c")).count() == 0
    empty = credentials.provision_password_batches(spark, data_dir, 0, None, None, output=str(tmp_path / "d"))
    assert {r.password for r in empty.collect()} == {""}
    with pytest.raises(ValueError):
        credentials.provision_password_batches(spark, data_dir, 201, None, 1, output=str(tmp_path / "e"))
