"""Read from and write to a relational database over JDBC."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from callsieve.session import is_local, materialize

_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", re.ASCII)
_MAX_STAGING_ATTEMPTS = 3


class Database:
    """A database at a JDBC ``url``, with credentials and other connection settings in ``properties``."""

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})

    @classmethod
    def in_process(cls, spark: SparkSession) -> Database:
        """Create an empty embedded in-memory database for testing in a local session. No port is opened."""
        if not is_local(spark):
            raise ValueError(
                "Executors on a cluster cannot reach an in-process database; pass a JDBC url."
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:callsieve{uuid.uuid4().hex};create=true")

    def read(
        self, table: str, partition_column: str | None = None, connections: int = 8
    ) -> DataFrame:
        """Read a full table. Pass a numeric or timestamp ``partition_column`` to read ranges in parallel."""
        predicates = (
            self._ranges(_validate_table_name(table), partition_column, connections)
            if partition_column
            else None
        )
        return self._load(_validate_table_name(table), predicates)

    def execute(self, *statements: str) -> None:
        """Run SQL statements in one transaction."""
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    def replace(self, table: str, rows: DataFrame, connections: int = 8) -> None:
        """Overwrite ``table`` with ``rows``, creating it if it does not exist."""
        self.replace_all({table: rows}, connections)

    def replace_all(
        self, dfs_by_table: Mapping[str, DataFrame], connections: int = 8
    ) -> None:
        """Overwrite several tables atomically.

        Executors load staging tables in parallel, then a single transaction replaces the target rows. The
        tables keep their indexes and grants, and readers never see partial results or a mix of two runs.
        """
        swap_statements = []
        with ExitStack() as stack:
            for table, df in dfs_by_table.items():
                staging = stack.enter_context(
                    self._staged(
                        _validate_table_name(table), materialize(df), connections
                    )
                )
                cols = ", ".join(map(self._quoted, df.columns))
                swap_statements += [
                    f"DELETE FROM {table}",
                    f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}",
                ]
            self.execute(*swap_statements)

    @contextmanager
    def _staged(self, table: str, rows: DataFrame, connections: int) -> Iterator[str]:
        """Ensure ``table`` exists, then yield the name of a staging table containing exactly ``rows``."""
        self._append(table, rows.limit(0), connections)
        for _ in range(_MAX_STAGING_ATTEMPTS):
            with self._staging_table(table, rows) as staging:
                self._append(staging, rows, connections)
                # A task that fails just after committing is retried and inserts duplicate rows.
                if self._count(staging) == rows.count():
                    yield staging
                    return
        raise RuntimeError(
            f"Rows for {table} were staged twice in every attempt; is speculation switched on?"
        )

    def _append(self, table: str, rows: DataFrame, connections: int) -> None:
        writer = rows.write.options(numPartitions=connections, batchsize=10_000)
        writer.jdbc(self.url, table, mode="append", properties=self.properties)

    def _count(self, table: str) -> int:
        with self._transaction() as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {table}"
            )
            result.next()
            return result.getLong(1)

    def _load(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=properties
        )

    def _ranges(self, table: str, column: str, num_partitions: int) -> list[str] | None:
        """Build predicates that split ``column`` into ``num_partitions`` equal-width ranges covering every row."""
        quoted_col = self._quoted(column)
        lower, upper = self._load(
            f"(SELECT MIN({quoted_col}) AS low, MAX({quoted_col}) AS high FROM {table}) extent"
        ).first()
        if lower == upper or num_partitions < 2:
            return None
        bounds = [
            lower + (upper - lower) * i // num_partitions
            for i in range(1, num_partitions)
        ]
        bounds = [
            f"'{bound}'" if isinstance(bound, date) else str(bound) for bound in bounds
        ]
        inner_predicates = [
            f"{quoted_col} >= {start} AND {quoted_col} < {end}"
            for start, end in pairwise(bounds)
        ]
        return [
            f"{quoted_col} < {bounds[0]} OR {quoted_col} IS NULL",
            *inner_predicates,
            f"{quoted_col} >= {bounds[-1]}",
        ]

    def _quoted(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    @contextmanager
    def _staging_table(self, table: str, template_df: DataFrame) -> Iterator[str]:
        staging = f"{table}_{uuid.uuid4().hex[:12]}"
        self._append(staging, template_df.limit(0), connections=1)
        try:
            yield staging
        finally:
            self.execute(f"DROP TABLE {staging}")

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _validate_table_name(name: str) -> str:
    """Accept only plain identifiers, since table names are interpolated into SQL."""
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"Not a plain table name: {name!r}")
    return name
