"""The dashboard's serving table. Without a database, ``tables.track_table`` is the fallback."""

import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession

from airtrace.schemas import TRACK, TRACK_KEY

_LOAD_ATTEMPTS = 3

# Java does not auto-discover a JDBC driver whose jar was added with --packages or --jars.
_POSTGRESQL_OPTIONS = {
    "driver": "org.postgresql.Driver",
    "reWriteBatchedInserts": "true",
}


class ServingTable(Protocol):
    """Interface for reading and writing a table of ``schemas.TRACK`` rows."""

    def read(self) -> DataFrame:
        """Read the entire table."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's contents."""

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key. Key matching is null-safe."""


@dataclass(frozen=True)
class JdbcServingTable:
    """A table in a database, such as PostgreSQL, whose JDBC driver is on Spark's classpath.

    Executors load a staging table, which is merged into the target in a single transaction. The
    dashboard never sees a partial load, and the target keeps its indexes and grants.

    ``properties`` are Spark JDBC options, including ``user`` and ``password``. Set
    ``compare_text_as`` to a SQL type if the database cannot compare its default text type.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    compare_text_as: str | None = None

    def read(self) -> DataFrame:
        """Read the table, range-partitioned on ``last_seen_at``. Fails if it does not exist."""
        partition_col = '"last_seen_at"'
        bounds = self._one_row(
            f"MIN({partition_col}) AS earliest, MAX({partition_col}) AS latest",
            self.table,
        )
        lower, upper = (bound or 0 for bound in bounds)
        options = self._options(fetchsize="10000", pushDownPredicate="false")
        return self.spark.read.jdbc(
            self.url,
            self.table,
            partition_col,
            lower,
            upper,
            self.connections,
            properties=options,
        ).select(*TRACK.names)

    def replace(self, df: DataFrame) -> None:
        self._load(df, keep_others=False)

    def upsert(self, df: DataFrame) -> None:
        self._load(df, keep_others=True)

    def _load(self, df: DataFrame, keep_others: bool) -> None:
        """Load ``df`` into the target table through a staging table.

        Each task commits independently, so a task retried after its commit stages duplicate
        rows. A row count check detects this and retries the load.
        """
        self._create_if_missing()
        expected_count = df.count()
        columns = ", ".join(f'"{name}"' for name in TRACK.names)
        for _ in range(_LOAD_ATTEMPTS):
            staging = f"{self.table}_load_{uuid.uuid4().hex[:8]}"
            self._append(df.limit(0), staging)
            try:
                self._append(df, staging)
                if self._one_row("COUNT(*) AS staged", staging)[0] == expected_count:
                    delete_predicate = (
                        self._key_is_in(staging) if keep_others else "1 = 1"
                    )
                    self._transaction(
                        f"DELETE FROM {self.table} WHERE {delete_predicate}",
                        f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {staging}",
                    )
                    return
            finally:
                self._transaction(f"DROP TABLE {staging}")
        raise RuntimeError(
            f"Could not stage exactly {expected_count} rows for {self.table}"
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        vendor_options = (
            _POSTGRESQL_OPTIONS if self.url.startswith("jdbc:postgresql:") else {}
        )
        return {**vendor_options, **defaults, **self.properties}

    def _create_if_missing(self) -> None:
        self._append(self.spark.createDataFrame([], TRACK).limit(0), self.table)

    def _append(self, df: DataFrame, table: str) -> None:
        options = self._options(batchsize="10000", numPartitions=str(self.connections))
        df.select(*TRACK.names).write.jdbc(self.url, table, "append", options)

    def _one_row(self, aggregates: str, table: str) -> Row:
        subquery = f"(SELECT {aggregates} FROM {table}) totals"
        return self.spark.read.jdbc(
            self.url, subquery, properties=self._options()
        ).first()

    def _key_is_in(self, staging: str) -> str:
        """Build a null-safe key match against ``staging`` that still allows a hash join."""

        def key_exprs(table: str, name: str) -> tuple[str, str]:
            column = f'{table}."{name}"'
            text = (
                f"CAST({column} AS {self.compare_text_as})"
                if self.compare_text_as
                else column
            )
            return f"COALESCE({text}, '')", f"COALESCE(LENGTH({column}), -1)"

        conditions = [
            f"{target} = {staged}"
            for name in TRACK_KEY
            for target, staged in zip(
                key_exprs(self.table, name), key_exprs("staged", name)
            )
        ]
        return (
            f"EXISTS (SELECT 1 FROM {staging} staged WHERE {' AND '.join(conditions)})"
        )

    def _transaction(self, *statements: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as jdbc_statement:
                    for sql in statements:
                        jdbc_statement.executeUpdate(sql)
                connection.commit()
            except Exception:
                connection.rollback()
                raise
