"""Full-table reads and loads against a relational database over JDBC."""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, make_timestamp_ntz
from pyspark.sql.types import StructType

from kilohour.schema import TIME
from kilohour.session import is_local, scratch_folder

log = logging.getLogger(__name__)

URL_ENV_VAR = "KILOHOUR_JDBC_URL"
_CREDENTIAL_ENV_VARS = {
    "user": "KILOHOUR_JDBC_USER",
    "password": "KILOHOUR_JDBC_PASSWORD",
}
_JDBC_BATCH_SIZE = 10_000
_QUOTED_TIME_COLUMN = f'"{TIME}"'
_TIMESTAMP_PARTS = ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")


class LoadMismatchError(RuntimeError):
    """Raised when a loaded table's row count or checksum does not match its source."""


@dataclass(frozen=True)
class Database:
    """JDBC connection settings and a concurrent connection limit. `repr` omits the credentials."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_environment(cls, spark: SparkSession) -> Database:
        """Return the database at `KILOHOUR_JDBC_URL`. Local sessions fall back to `embedded`."""
        if URL_ENV_VAR not in os.environ:
            return cls.embedded(spark)
        credentials = {
            key: os.environ[env_var]
            for key, env_var in _CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        return cls(os.environ[URL_ENV_VAR], credentials)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Return a new temporary Derby database for local testing. Only this JVM can open it."""
        if not is_local(spark):
            raise ValueError(
                f"Set {URL_ENV_VAR} to a database that all executors can reach."
            )
        scratch_uri = urlsplit(scratch_folder(spark).uri())
        location = f"memory:{uuid.uuid4().hex}"
        if scratch_uri.scheme == "file":
            location = f"{scratch_uri.path}/database"
            system_props = spark._jvm.java.lang.System.getProperties()
            system_props.putIfAbsent(
                "derby.stream.error.file", f"{scratch_uri.path}/derby.log"
            )
        return cls(f"jdbc:derby:{location};create=true", connections=4)

    def replace(self, table: str, rows: DataFrame, attempts: int = 2) -> int:
        """Load `rows` into a staging table, validate it, swap it in, and return the row count.

        A failed load leaves the existing table unchanged. If an executor is lost just after its
        commit, the retried task inserts duplicates; validation detects this and retries the load.
        """
        spark = rows.sparkSession
        staging_table = f"{table}_loading"
        try:
            for _ in range(attempts):
                expected = self._write(staging_table, rows)
                staged_df = self.read(spark, staging_table, rows.schema)
                actual = staged_df.agg(*_fingerprint(staged_df)).first().asDict()
                if actual == expected:
                    self._swap(spark, staging_table, table)
                    log.info(
                        "Loaded %d rows into the database table %s",
                        expected["rows"],
                        table,
                    )
                    return expected["rows"]
                log.warning(
                    "The database table %s holds %s instead of %s",
                    table,
                    actual,
                    expected,
                )
            raise LoadMismatchError(
                f"{table} differs from its source after {attempts} loads"
            )
        except Exception:
            log.exception("Loading the database table %s failed", table)
            raise

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read a full table in parallel by `date_time` range, so even one large market is split."""
        predicates = self._time_ranges(spark, table)
        query = f'(SELECT {table}.*, {self._clock_parts(_QUOTED_TIME_COLUMN, "own")} FROM {table}) stored'
        df = self._reader(spark).jdbc(self.url, query, predicates=predicates)
        df = df.withColumn(TIME, _timestamp_from_parts("own"))
        return df.select(*(col(column.name).cast(column.dataType) for column in schema))

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _clock_parts(self, time_expr: str, prefix: str) -> str:
        """Build SQL that extracts numeric timestamp parts, avoiding JVM time zone conversion."""
        template = "{part}({time})" if self._is_derby else "EXTRACT({part} FROM {time})"
        parts = (
            f"{template.format(part=part, time=time_expr)} AS {prefix}_{part}"
            for part in _TIMESTAMP_PARTS
        )
        return ", ".join(parts)

    def _time_ranges(self, spark: SparkSession, table: str) -> list[str] | None:
        """Return one predicate per connection, covering all rows, or None for one partition."""
        time_col = _QUOTED_TIME_COLUMN
        parts = ", ".join(
            self._clock_parts(f"{agg}({time_col})", agg) for agg in ("MIN", "MAX")
        )
        bounds_df = self._reader(spark).jdbc(
            self.url, f"(SELECT {parts} FROM {table}) extent"
        )
        start, end = bounds_df.select(
            _timestamp_from_parts("MIN"), _timestamp_from_parts("MAX")
        ).first()
        if start is None or self.connections == 1:
            return None
        stride = (end - start) / self.connections
        splits = [
            (start + stride * i).isoformat(" ", "seconds")
            for i in range(1, self.connections)
        ]
        return [
            f"{time_col} < '{splits[0]}' OR {time_col} IS NULL",
            *(
                f"{time_col} >= '{low}' AND {time_col} < '{high}'"
                for low, high in pairwise(splits)
            ),
            f"{time_col} >= '{splits[-1]}'",
        ]

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.options(
            preferTimestampNTZ=True, fetchsize=_JDBC_BATCH_SIZE, **self.properties
        )

    def _write(self, table: str, rows: DataFrame) -> dict[str, object]:
        observation = Observation()
        options = {"batchsize": str(_JDBC_BATCH_SIZE), **self.properties}
        df = rows.repartition(self.connections, TIME).observe(
            observation, *_fingerprint(rows)
        )
        if _jvm_runs_in_utc(rows.sparkSession):
            df.write.jdbc(self.url, table, mode="overwrite", properties=options)
            return observation.get

        # JDBC converts timestamps via the JVM time zone, which loses an hour at DST transitions.
        # Write them as strings instead and cast them in the database.
        text_table = f"{table}_text"
        type_options = {"createTableColumnTypes": f"{TIME} VARCHAR(26)"}
        df = df.withColumn(TIME, col(TIME).cast("string"))
        df.write.jdbc(
            self.url, text_table, mode="overwrite", properties=options | type_options
        )
        rows.limit(0).write.jdbc(self.url, table, mode="overwrite", properties=options)
        select_list = ", ".join(f'"{name}"' for name in rows.columns)
        cast_template = "TIMESTAMP({})" if self._is_derby else "CAST({} AS TIMESTAMP)"
        select_list = select_list.replace(
            _QUOTED_TIME_COLUMN, cast_template.format(_QUOTED_TIME_COLUMN)
        )
        with self._transaction(rows.sparkSession) as statement:
            statement.executeUpdate(
                f"INSERT INTO {table} SELECT {select_list} FROM {text_table}"
            )
            statement.executeUpdate(f"DROP TABLE {text_table}")
        return observation.get

    def _swap(self, spark: SparkSession, staging_table: str, table: str) -> None:
        rename_sql = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        with self._transaction(spark) as statement:
            connection = statement.getConnection()
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            with closing(
                metadata.getTables(None, connection.getSchema(), name, None)
            ) as result_set:
                table_exists = result_set.next()
            if table_exists:
                statement.executeUpdate(f"DROP TABLE {table}")
            statement.executeUpdate(rename_sql.format(staging_table, table))

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[Any]:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        props = spark._jvm.java.util.Properties()
        props.putAll(dict(self.properties))
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, props)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            finally:
                connection.rollback()


def _timestamp_from_parts(prefix: str) -> Column:
    *int_parts, second = (col(f"{prefix}_{part}") for part in _TIMESTAMP_PARTS)
    return make_timestamp_ntz(
        *(part.cast("int") for part in int_parts), second.cast("decimal(8, 6)")
    )


def _fingerprint(rows: DataFrame) -> list[Column]:
    checksum = F.sum(F.hash(*rows.columns).cast("long"))
    return [count("*").alias("rows"), checksum.alias("checksum")]


def _jvm_runs_in_utc(spark: SparkSession) -> bool:
    return spark._jvm.java.time.ZoneId.systemDefault().normalized().getId() == "Z"
