"""Tables registered in the Spark catalog so that users and tools can query them by name."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame

from kilohour.sources.folders import Folder, VersionedFolder
from kilohour.sources.tables import TableSpec


class CatalogDatabase:
    """A catalog database of external Parquet tables stored under `root`."""

    def __init__(self, root: Folder, name: str | None = None) -> None:
        """Create the database if needed. The default `name` is derived from the root URI."""
        self._spark = root.spark
        self._root = root
        self.name = (
            name or f"kilohour_{uuid.uuid5(uuid.NAMESPACE_URL, root.uri()).hex[:12]}"
        )
        location = _quote_string_literal((root / "catalog").uri())
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)} LOCATION {location}"
        )

    def qualified(self, name: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(name)}"

    def declare(self, spec: TableSpec, columns: Mapping[str, str]) -> None:
        """Create an empty table with the given SQL column types, dropping any existing table."""
        with self._versions(spec).publish("table", replacing=True) as location:
            location.create()
        self._create(spec.name, columns, location)

    def publish(self, spec: TableSpec, df: DataFrame) -> None:
        """Replace the table with `df`. The old table stays readable until the write completes."""
        with self._versions(spec).publish("table", replacing=True) as location:
            _range_partition_by_time(df, spec).write.parquet(location.path)
        self._create(spec.name, dict(df.dtypes), location)

    def insert(self, spec: TableSpec, df: DataFrame) -> None:
        """Append `df` by column name. Spark rejects values that do not fit the declared types."""
        aligned_df = df.select(*self.column_types(spec.name))
        _range_partition_by_time(aligned_df, spec).write.insertInto(
            self.qualified(spec.name)
        )

    def column_types(self, name: str) -> dict[str, str]:
        """Return the table's column names and SQL types in schema order."""
        column_rows = self._spark.sql(
            f"DESCRIBE TABLE {self.qualified(name)}"
        ).collect()
        return {row.col_name: row.data_type for row in column_rows}

    def publish_view(self, name: str, query: str) -> None:
        self._spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def read(self, name: str) -> DataFrame:
        return self._spark.table(self.qualified(name))

    def _versions(self, spec: TableSpec) -> VersionedFolder:
        return VersionedFolder(self._root / "catalog" / self.name / spec.name)

    def _create(self, name: str, columns: Mapping[str, str], location: Folder) -> None:
        table = self.qualified(name)
        catalog = self._spark.catalog
        if catalog.tableExists(table):
            is_view = catalog.getTable(table).tableType == "VIEW"
            self._spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {table}")
        columns_ddl = ", ".join(
            f"{_quote_identifier(column)} {sql_type}"
            for column, sql_type in columns.items()
        )
        self._spark.sql(
            f"CREATE TABLE {table} ({columns_ddl}) USING parquet "
            f"LOCATION {_quote_string_literal(location.uri())}"
        )


def _range_partition_by_time(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Range-partition and sort by time so time filters can skip files using Parquet statistics."""
    sort_columns = dict.fromkeys([spec.time_column, *spec.keys])
    return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
