"""JDBC reads and writes for impression and ledger tables.

Executors read and write rows in parallel. Spark commits each task separately, so a task retry after
executor loss can write a partition twice. Every write therefore goes to a new staging table, whose
row count is validated before a single transaction publishes it. Reads are range-partitioned on an
indexed column, so the table is scanned only once across all connections.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import cache
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType, VarcharType

from adweir.operators.columns import align_to_schema
from adweir.schema import (
    COLUMN_TYPES,
    DECLARED_TYPES,
    DOUBLE,
    KEY,
    LEDGER_SCHEMA,
    TEXT,
    TIMESTAMP,
    get_storage_types,
    struct_of,
)
from adweir.session import WIDE_ROW_SETTINGS, temporary_settings
from adweir.sources.scratch import is_local_mode, create_scratch_folder

logger = logging.getLogger(__name__)

URL_SETTING = "spark.adweir.jdbc.url"

_SQL_TYPES = {
    "timestamp_ntz": "TIMESTAMP",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
}
_MAX_STAGING_ATTEMPTS = 3


class IncompleteWriteError(RuntimeError):
    """Raised when the staged row count does not match the source row count."""


@dataclass(frozen=True)
class TableSpec:
    """A table's declared types and integer columns for partitioning reads, in preference order."""

    declared: Mapping[str, DataType]
    slice_columns: Sequence[str]

    @property
    def schema(self) -> StructType:
        """The table's Spark schema."""
        return struct_of(**get_storage_types(self.declared))


# Partitioning by serving time avoids skew when one order or line item dominates the table.
IMPRESSION_TABLE = TableSpec(DECLARED_TYPES, ("timeusec2", "lineitemid", "orderid"))
RECORD_TABLE = TableSpec(COLUMN_TYPES, IMPRESSION_TABLE.slice_columns)
LEDGER_TABLE = TableSpec(
    {column.name: column.dataType for column in LEDGER_SCHEMA}, ("id",)
)


@dataclass(frozen=True)
class Dialect:
    """Database-specific column types, SQL syntax and primary key support."""

    text_type: str = "TEXT"
    limited_text_type: str = "VARCHAR({length})"
    kept_as_text: tuple[DataType, ...] = (TEXT,)
    rename: str = "ALTER TABLE {old} RENAME TO {new}"
    can_enforce_key: bool = True

    def column_type(self, data_type: DataType) -> str:
        """Return the SQL type that stores ``data_type`` losslessly."""
        if isinstance(data_type, VarcharType):
            return self.limited_text_type.format(length=data_type.length)
        if data_type in self.kept_as_text:
            return self.text_type
        return _SQL_TYPES[data_type.simpleString()]

    def sent_schema(self, spec: TableSpec) -> StructType:
        """Return the Spark schema used for JDBC writes in this dialect."""
        types = get_storage_types(spec.declared)
        text_overrides = {
            name: TEXT for name, dtype in types.items() if dtype in self.kept_as_text
        }
        return struct_of(**types | text_overrides)


STANDARD_DIALECT = Dialect()

# Derby rejects NaN and infinity in doubles and converts timestamps through the JVM time zone. It
# also ignores trailing spaces in string comparisons, so distinct keys could collide, and Spark
# cannot write nulls to its VARCHAR columns.
DERBY = Dialect(
    text_type="CLOB",
    limited_text_type="CLOB",
    kept_as_text=(TEXT, DOUBLE, TIMESTAMP),
    rename="RENAME TABLE {old} TO {new}",
    can_enforce_key=False,
)


def unique_table_name(prefix: str) -> str:
    """Generate a table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


@dataclass(frozen=True)
class Database:
    """A JDBC client with a configurable batch size and number of concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 1000
    connections: int = 8

    @classmethod
    def for_session(
        cls, spark: SparkSession, batch_size: int = 1000, connections: int = 8
    ) -> Database:
        """Create a client from ``URL_SETTING``, falling back to embedded Derby in local mode."""
        url = spark.conf.get(URL_SETTING, None) or _get_embedded_derby_url(spark)
        return cls(spark, url, batch_size=batch_size, connections=connections)

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect inferred from the JDBC URL."""
        return DERBY if self.url.startswith("jdbc:derby:") else STANDARD_DIALECT

    def table_names(self) -> set[str]:
        """Return the table names in the connection's current schema."""
        with self._connect() as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            return {
                result_set.getString("TABLE_NAME") for _ in iter(result_set.next, False)
            }

    def create_statement(self, table: str, spec: TableSpec = RECORD_TABLE) -> str:
        """Build a CREATE TABLE statement without a primary key."""
        column_type = self.dialect.column_type
        columns = [
            f"{_quote_identifier(name)} {column_type(dtype)}"
            for name, dtype in spec.declared.items()
        ]
        return f"CREATE TABLE {_quote_identifier(table)} ({', '.join(columns)})"

    def key_statements(self, table: str) -> list[str]:
        """Build the statements that add the primary key, if the dialect can enforce it."""
        statement = f"ALTER TABLE {_quote_identifier(table)} ADD PRIMARY KEY ({', '.join(map(_quote_identifier, KEY))})"
        return [statement] if self.dialect.can_enforce_key else []

    def create_table(self, table: str, spec: TableSpec = RECORD_TABLE) -> None:
        """Create an empty table if it does not exist."""
        if table not in self.table_names():
            self.execute(
                self.create_statement(table, spec), _build_index_statement(table, spec)
            )

    def count(self, table: str) -> int:
        """Return the table's row count, computed in the database."""
        return self._number(f"SELECT COUNT(*) FROM {_quote_identifier(table)}")

    def read(self, table: str, spec: TableSpec = RECORD_TABLE) -> DataFrame:
        """Read a full table in parallel using the configured number of connections."""
        options = {"fetchsize": str(self.batch_size), "preferTimestampNTZ": "true"}
        df = self.spark.read.jdbc(
            self.url,
            _quote_identifier(table),
            predicates=self.slices(table, spec),
            properties={**self.properties, **options},
        )
        return align_to_schema(df, spec.schema).coalesce(self.connections)

    def slices(self, table: str, spec: TableSpec = RECORD_TABLE) -> list[str]:
        """Return JDBC partition predicates for ranges of roughly equal size, plus one for nulls.

        Each boundary is found by an index scan starting at the previous boundary.
        """
        with self._connect() as connection:
            metadata = connection.getMetaData()
            indexes = metadata.getIndexInfo(
                None, connection.getSchema(), table, False, True
            )
            leading_columns = {
                indexes.getString("COLUMN_NAME")
                for _ in iter(indexes.next, False)
                if indexes.getInt("ORDINAL_POSITION") == 1
            }
        column = _quote_identifier(
            max(spec.slice_columns, key=leading_columns.__contains__)
        )
        rows_per_partition = (
            self._number(f"SELECT COUNT({column}) FROM {_quote_identifier(table)}")
            // self.connections
        )
        bounds, tail_predicate = [], f"{column} IS NOT NULL"
        for _ in range(self.connections - 1):
            bound = self._number(
                f"SELECT {column} FROM {_quote_identifier(table)} WHERE {tail_predicate} ORDER BY {column}"
                f" OFFSET {max(rows_per_partition - 1, 0)} ROWS FETCH FIRST 1 ROWS ONLY"
            )
            if bound is None:
                break
            bounds, tail_predicate = [*bounds, bound], f"{column} > {bound}"
        head_predicates = [f"{column} <= {bound}" for bound in bounds[:1]]
        inner_predicates = [
            f"{column} > {low} AND {column} <= {high}" for low, high in pairwise(bounds)
        ]
        return [
            *head_predicates,
            *inner_predicates,
            tail_predicate,
            f"{column} IS NULL",
        ]

    def append(self, table: str, df: DataFrame, spec: TableSpec = RECORD_TABLE) -> int:
        """Atomically append by column name, creating the table if needed. Return the added count."""
        with self._staged(df, spec) as (staging_table, row_count):
            self.execute(*self._appending(table, staging_table, spec))
        return row_count

    def replace(self, table: str, df: DataFrame, *extra_statements: str) -> int:
        """Overwrite an impression table with the declared lengths and key. Return the row count.

        The table swap, the drop of the old table and ``extra_statements`` share one transaction.
        """
        self.create_table(table, IMPRESSION_TABLE)
        with self._staged(df, IMPRESSION_TABLE) as (staging_table, row_count):
            old_table = unique_table_name("retired")
            self.execute(
                *self.key_statements(staging_table),
                _build_index_statement(staging_table, IMPRESSION_TABLE),
                self._rename(table, old_table),
                self._rename(staging_table, table),
                f"DROP TABLE {_quote_identifier(old_table)}",
                *extra_statements,
            )
        return row_count

    def publish(
        self, table: str, df: DataFrame, ledger_table: str, ledger_df: DataFrame
    ) -> int:
        """Atomically overwrite a table and append to its ledger. Return the table's row count."""
        with self._staged(ledger_df, LEDGER_TABLE) as (staging_table, _):
            return self.replace(
                table, df, *self._appending(ledger_table, staging_table, LEDGER_TABLE)
            )

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def insert(self, table: str, df: DataFrame) -> None:
        """Insert rows without staging, using one transaction per task."""
        options = {
            "batchsize": str(self.batch_size),
            "numPartitions": str(self.connections),
        }
        writer = df.repartition(self.connections).write
        with temporary_settings(df.sparkSession, WIDE_ROW_SETTINGS):
            writer.jdbc(
                self.url,
                _quote_identifier(table),
                "append",
                {**self.properties, **options},
            )

    @contextmanager
    def _staged(self, df: DataFrame, spec: TableSpec) -> Iterator[tuple[str, int]]:
        """Write to a staging table and yield its name and row count, retrying on a count mismatch.

        A completed write has every partition at least once, so a matching count rules out
        duplicate writes.
        """
        df = align_to_schema(
            align_to_schema(df, spec.schema), self.dialect.sent_schema(spec)
        )
        expected_count = df.count()
        for _ in range(_MAX_STAGING_ATTEMPTS):
            staging_table = unique_table_name("staging")
            self.execute(self.create_statement(staging_table, spec))
            try:
                self.insert(staging_table, df)
                actual_count = self.count(staging_table)
                if actual_count == expected_count:
                    yield staging_table, expected_count
                    return
                logger.warning(
                    "Sent %d rows, but %s holds %d",
                    expected_count,
                    staging_table,
                    actual_count,
                )
            finally:
                if staging_table in self.table_names():
                    self.execute(f"DROP TABLE {_quote_identifier(staging_table)}")
        raise IncompleteWriteError(
            f"Sent {expected_count} rows, but the database holds {actual_count}"
        )

    def _appending(self, table: str, staging_table: str, spec: TableSpec) -> list[str]:
        if table not in self.table_names():
            return [
                _build_index_statement(staging_table, spec),
                self._rename(staging_table, table),
            ]
        column_list = ", ".join(map(_quote_identifier, spec.declared))
        return [
            f"INSERT INTO {_quote_identifier(table)} ({column_list}) SELECT {column_list} FROM {_quote_identifier(staging_table)}"
        ]

    def _rename(self, old_name: str, new_name: str) -> str:
        return self.dialect.rename.format(
            old=_quote_identifier(old_name), new=_quote_identifier(new_name)
        )

    def _number(self, query: str) -> int | None:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(query)
            return result_set.getLong(1) if result_set.next() else None

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))


def _build_index_statement(table: str, spec: TableSpec) -> str:
    index = unique_table_name("slices")
    column = spec.slice_columns[0]
    return f"CREATE INDEX {_quote_identifier(index)} ON {_quote_identifier(table)} ({_quote_identifier(column)})"


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


@cache
def _get_embedded_derby_url(spark: SparkSession) -> str:
    """Return the URL of a temporary Derby database in Spark's JVM. It needs no server or port."""
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Executors cannot see an embedded database; set {URL_SETTING}"
        )
    folder = create_scratch_folder(spark, "database")
    if not folder.startswith("file:"):
        return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    path = folder.removeprefix("file:")
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{path}/derby.log"
    )
    return f"jdbc:derby:{path}/tables;create=true"
