"""Exactly-once loads into relational tables over JDBC.

Spark's JDBC writer commits per task, so a lost executor or a retried load would create duplicates.
Tasks therefore write to staging tables. A single transaction then copies the deduplicated rows to
the target tables and records the load in a ledger. Loads already in the ledger are skipped.
"""

import re
from collections.abc import Mapping, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from itertools import pairwise
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from tillstream.frames import ROWS_PER_TASK, project

Statement = tuple[str, ...]
"""A SQL string followed by its bind parameters."""

JDBC_CONF_PREFIX = "spark.tillstream.jdbc"
LOAD_LEDGER_TABLE = "t_loads"
TEXT_LENGTH = 512
MAX_READERS = 32

_MISSING_URL_MESSAGE = (
    f"set {JDBC_CONF_PREFIX}.url to a database that every executor can reach"
)


@dataclass(frozen=True)
class TableRows:
    """Distinct ``rows`` to load into ``table``. ``columns`` maps target columns to source columns.

    Rows that differ only in columns absent from the target table are all inserted.
    """

    table: str
    columns: Mapping[str, str]
    rows: DataFrame


class Database:
    """A JDBC database at ``url``, which must be reachable from every executor. Missing tables are created.

    The ``textLength`` property sets the VARCHAR column width. Loads containing longer strings are rejected.
    """

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.text_length = int(self.properties.pop("textLength", TEXT_LENGTH))
        self._spellings: dict[str, dict[str, str]] = {}

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read a table in up to ``MAX_READERS`` ranges of ``partition_column``, a timestamp or integer column."""
        predicates = self._ranges(table, partition_column) if partition_column else None
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self.properties
        )

    def load(self, load_id: str, tables: Sequence[TableRows]) -> bool:
        """Append to all ``tables`` atomically. Return False if the load was already committed."""
        self._require_fitting_texts(load_id, tables)
        if self._is_loaded(load_id):
            return False
        with ExitStack() as cleanup:
            inserts = [self._stage(target, cleanup) for target in tables]
            try:
                self._transact(
                    (
                        f"INSERT INTO {LOAD_LEDGER_TABLE} ({self._ledger_column}) VALUES (?)",
                        load_id,
                    ),
                    *inserts,
                )
            except Py4JJavaError:
                # The ledger's primary key ensures that only one concurrent run of a load can commit.
                if self._is_loaded(load_id):
                    return False
                raise
        return True

    def _ranges(self, table: str, partition_column: str) -> list[str] | None:
        """Build one predicate per task so each row matches exactly one. Return None if one task is enough."""
        column = self._column_of(table, partition_column)
        bounds_query = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest, COUNT({column}) AS n FROM {table}"
        min_value, max_value, row_count = self.read(f"({bounds_query}) extent").first()
        num_tasks = min(int(row_count) // ROWS_PER_TASK + 1, MAX_READERS)
        bounds = [
            _to_sql_literal(min_value + (max_value - min_value) * i // num_tasks)
            for i in range(1, num_tasks)
        ]
        if not bounds:
            return None
        inner_predicates = [
            f"{column} >= {start} AND {column} < {stop}"
            for start, stop in pairwise(bounds)
        ]
        return [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *inner_predicates,
            f"{column} >= {bounds[-1]}",
        ]

    def _is_loaded(self, load_id: str) -> bool:
        sql = f"SELECT 1 FROM {LOAD_LEDGER_TABLE} WHERE {self._ledger_column} = ?"
        with self._connection() as connection, closing(
            _prepare_statement(connection, sql, load_id)
        ) as query:
            return query.executeQuery().next()

    @cached_property
    def _ledger_column(self) -> str:
        """The quoted name of the ledger's load ID column. Creates the ledger table if it is missing."""
        try:
            self.read(LOAD_LEDGER_TABLE)
        except (Py4JJavaError, AnalysisException):
            self._transact(
                (
                    f"CREATE TABLE {LOAD_LEDGER_TABLE} (load_id VARCHAR({self.text_length}) NOT NULL PRIMARY KEY)",
                )
            )
        return self._quoted(self.read(LOAD_LEDGER_TABLE).columns[0])

    def _require_fitting_texts(self, load_id: str, tables: Sequence[TableRows]) -> None:
        lengths = {"the load id": len(load_id)}
        for target in tables:
            df = project(target.rows, **target.columns)
            if length_exprs := [
                f"max(length({name}))" for name, dtype in df.dtypes if dtype == "string"
            ]:
                lengths[f"a text for {target.table}"] = df.selectExpr(
                    f"greatest(0, {', '.join(length_exprs)})"
                ).first()[0]
        for label, length in lengths.items():
            if length > self.text_length:
                raise ValueError(
                    f"{label} has {length} characters; raise {JDBC_CONF_PREFIX}.textLength"
                )

    def _stage(self, target: TableRows, cleanup: ExitStack) -> Statement:
        """Write rows to a new staging table and return the statement that inserts them into the target."""
        df = project(
            target.rows, **target.columns, row_key="sha2(to_json(struct(*)), 256)"
        )
        target_columns = ", ".join(
            self._columns_of(target.table, like=df.drop("row_key"))
        )
        staging_table = f"{target.table}_{uuid4().hex[:12]}"
        self._write(df.limit(0), staging_table, "errorifexists")
        cleanup.callback(self._transact, (f"DROP TABLE {staging_table}",))
        self._write(df, staging_table, "append")
        staging_columns = ", ".join(map(self._quoted, target.columns))
        dedup_query = f"SELECT {staging_columns} FROM (SELECT DISTINCT * FROM {staging_table}) staged"
        return (f"INSERT INTO {target.table} ({target_columns}) {dedup_query}",)

    def _columns_of(self, table: str, like: DataFrame) -> list[str]:
        """Return the columns of ``like``, quoted and cased as in ``table``. Create the table if it is missing."""
        if table not in self._spellings:
            self._write(like.limit(0), table, "ignore")
        return [self._column_of(table, name) for name in like.columns]

    def _column_of(self, table: str, name: str) -> str:
        if table not in self._spellings:
            self._spellings[table] = {
                column.lower(): column for column in self.read(table).columns
            }
        return self._quoted(self._spellings[table][name.lower()])

    @cached_property
    def _quote(self) -> str:
        with self._connection() as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    def _quoted(self, name: str) -> str:
        return f"{self._quote}{name}{self._quote}"

    def _transact(self, *statements: Statement) -> None:
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    with closing(
                        _prepare_statement(connection, *statement)
                    ) as prepared:
                        prepared.executeUpdate()
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        varchar_columns = [
            f"{f.name} VARCHAR({self.text_length})"
            for f in df.schema
            if f.dataType == StringType()
        ]
        type_options = (
            {"createTableColumnTypes": ", ".join(varchar_columns)}
            if varchar_columns
            else {}
        )
        df.write.jdbc(self.url, table, mode, {**self.properties, **type_options})

    def _connection(self):
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        return closing(jvm.java.sql.DriverManager.getConnection(self.url, properties))


def _to_sql_literal(value: datetime | int) -> str:
    """Format a value as a SQL literal that is portable across JDBC drivers."""
    return (
        f"{{ts '{value.isoformat(' ', 'seconds')}'}}"
        if isinstance(value, datetime)
        else str(value)
    )


def _prepare_statement(connection, sql: str, *parameters: str):
    statement = connection.prepareStatement(sql)
    for position, parameter in enumerate(parameters, start=1):
        statement.setString(position, parameter)
    return statement


def is_configured(spark: SparkSession) -> bool:
    """Return whether the session has a JDBC URL configured."""
    return bool(spark.conf.get(f"{JDBC_CONF_PREFIX}.url", None))


def get_configured_database(spark: SparkSession) -> Database:
    """The database at ``spark.tillstream.jdbc.url``.

    Other settings under that prefix, such as ``user`` and ``password``, become JDBC properties.
    """
    if not is_configured(spark):
        raise ValueError(_MISSING_URL_MESSAGE)
    properties = {
        key.removeprefix(f"{JDBC_CONF_PREFIX}."): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(f"{JDBC_CONF_PREFIX}.")
    }
    return Database(spark, properties.pop("url"), properties)


def create_in_memory_database(spark: SparkSession) -> Database:
    """Create an empty in-memory Derby database.

    Only available in local mode, because executors in other processes cannot access it.
    """
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(_MISSING_URL_MESSAGE)
    # Derby would otherwise write a log file into the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return Database(spark, f"jdbc:derby:memory:tillstream_{uuid4().hex};create=true")
