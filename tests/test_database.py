"""Tests for JDBC reads and writes, using an embedded database that opens no network port."""

from __future__ import annotations

import math
import sys
from dataclasses import replace
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import count_if, expr
from adweir.schema import IMPRESSION_SCHEMA, REVENUE
from adweir.sources.database import (
    DERBY,
    IMPRESSION_TABLE,
    STANDARD_DIALECT,
    Database,
    IncompleteWriteError,
    unique_table_name,
)
from adweir.sources.tables import FILE_REPORTS, LEDGER, QUARANTINE, read_impressions
from tests.compare import assert_same_rows, collect_rows
from tests.samples import march_datetime, make_df, make_impression, landing


@pytest.fixture(scope="module")
def database(spark) -> Database:
    return Database.for_session(spark, batch_size=2, connections=3)


@pytest.fixture
def table(database):
    name = unique_table_name("test")
    initial_tables = database.table_names()
    yield name
    assert database.table_names() - {name, "staging_of_a_failed_run"} <= initial_tables


def rows(database: Database, *records: dict):
    return make_df(database.spark, records, IMPRESSION_SCHEMA)


@pytest.mark.parametrize("types", [DERBY, STANDARD_DIALECT], ids=["as text", "native"])
@pytest.mark.parametrize("connections", [1, 7])
def test_values_round_trip_regardless_of_partitioning(
    database, table, monkeypatch, connections, types
):
    dialect = replace(DERBY, kept_as_text=types.kept_as_text)
    monkeypatch.setattr("adweir.sources.database.DERBY", dialect)
    input_df = rows(
        database,
        make_impression(
            "k", datetime(2024, 3, 10, 2, 30, 0, 1), buyer="", timeusec2=2**63 - 1
        ),
        make_impression(
            "k ", None, buyer="\U0001f600\n" * 300, timeusec2=-(2**63), revenue=5e-324
        ),
        make_impression(
            None,
            march_datetime(1),
            orderid=None,
            lineitemid=None,
            revenue=0.1 + 0.2,
            anonymous=False,
        ),
    )
    assert database.append(table, input_df) == 3
    result_df = replace(database, connections=connections).read(table)
    assert result_df.dtypes == input_df.dtypes
    assert sorted(collect_rows(result_df), key=repr) == sorted(
        collect_rows(input_df), key=repr
    )


def test_range_partitions_are_balanced_despite_line_item_skew(database, table):
    times = [None] * 4 + [n**4 for n in range(20) for _ in range(3)]
    database.append(
        table, rows(database, *[make_impression("k", timeusec2=time) for time in times])
    )
    predicates = [predicate.replace('"', "") for predicate in database.slices(table)]
    assert predicates == [
        f"timeusec2 <= {6**4}",
        f"timeusec2 > {6**4} AND timeusec2 <= {13**4}",
        f"timeusec2 > {13**4}",
        "timeusec2 IS NULL",
    ]
    counts_df = database.read(table).agg(
        *[count_if(expr(predicate)) for predicate in predicates]
    )
    assert tuple(counts_df.first()) == (21, 21, 18, 4)


def test_staging_table_uses_declared_lengths_and_is_not_read_back(
    database, table, monkeypatch
):
    executed_statements = []
    original_execute = Database.execute

    def record_and_execute(self, *statements):
        executed_statements.extend(statements)
        original_execute(self, *statements)

    monkeypatch.setattr(Database, "execute", record_and_execute)
    monkeypatch.setattr(Database, "read", None)
    dialect = replace(DERBY, limited_text_type="CLOB({length})")
    monkeypatch.setattr("adweir.sources.database.DERBY", dialect)
    assert database.replace(table, rows(database, make_impression("a"))) == 1
    [staging_ddl] = [
        sql for sql in executed_statements if sql.startswith('CREATE TABLE "staging')
    ]
    assert '"creativesize" CLOB(10)' in staging_ddl


def test_append_to_existing_table_matches_columns_by_name(database, table):
    database.create_table(table)
    database.append(table, rows(database, make_impression("a")))
    database.create_table(table)
    database.append(table, database.spark.sql("SELECT 'a' AS KeyPart, 2 AS OrderId"))
    assert_same_rows(
        database.read(table).select("orderid", "keypart"), [(1, "a"), (2, "a")]
    )


def test_task_retry_does_not_duplicate_rows_in_target_table(
    database, table, monkeypatch
):
    original_insert = Database.insert
    inserts_per_attempt = [2, 1]

    def insert_with_retry(self, staging_table, batch_df):
        for _ in range(inserts_per_attempt.pop(0)):
            original_insert(self, staging_table, batch_df)

    monkeypatch.setattr(Database, "insert", insert_with_retry)
    database.append(table, rows(database, make_impression("a")))
    assert (database.read(table).count(), inserts_per_attempt) == (1, [])


def test_incomplete_write_preserves_existing_rows(database, table, monkeypatch):
    database.replace(table, rows(database, make_impression("old")))
    monkeypatch.setattr(Database, "insert", lambda *_: None)
    with pytest.raises(IncompleteWriteError):
        database.replace(table, rows(database, make_impression("new")))
    assert collect_rows(database.read(table).select("keypart")) == [("old",)]


def test_special_double_values_round_trip(database, table):
    values = [math.nan, math.inf, -math.inf, -0.0, sys.float_info.max]
    database.append(
        table,
        rows(database, *[make_impression("a", revenue=value) for value in values]),
    )
    stored = [
        repr(value) for (value,) in collect_rows(database.read(table).select(REVENUE))
    ]
    assert sorted(stored) == sorted(map(repr, values))


def test_constraint_violation_fails_entire_append(database, table):
    database.create_table(table)
    database.execute(f'ALTER TABLE "{table}" ADD CHECK ("orderid" = 1)')
    with pytest.raises(Py4JJavaError, match="check constraint"):
        database.append(
            table, rows(database, make_impression("a"), make_impression("b", orderid=2))
        )
    assert database.read(table).isEmpty()


def test_reading_missing_table_raises(database, table):
    with pytest.raises(Exception, match="does not exist"):
        database.read(table).collect()


def test_non_derby_databases_use_standard_types_and_primary_key(spark):
    # The URL and password are placeholders; no connection is opened.
    database = Database(
        spark, "jdbc:postgresql://db.example/ads", {"password": "made-up"}
    )
    default_ddl = database.create_statement('odd"name')
    assert default_ddl.startswith('CREATE TABLE "odd""name" ("time" TIMESTAMP, ')
    assert default_ddl.endswith('"impressionid" TEXT)')
    impression_ddl = database.create_statement("t", IMPRESSION_TABLE)
    assert (
        '"creativesize" VARCHAR(10)' in impression_ddl and "TEXT" not in impression_ddl
    )
    [primary_key_ddl] = database.key_statements("t")
    assert (
        primary_key_ddl
        == 'ALTER TABLE "t" ADD PRIMARY KEY ("orderid", "lineitemid", "keypart")'
    )
    assert "made-up" not in repr(database)
