"""Sink for tables in the session catalog, such as a Hive metastore."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadmill.operators.keys import latest
from threadmill.sinks.tables import (
    CHANGE_METADATA_FIELDS,
    Commit,
    KeyedTable,
    VersionedTable,
    partition_value,
)
from threadmill.storage import Location

_COMPACT_BYTES_PROPERTY = "threadmill.compact_bytes"
# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _digest(text: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, text).hex


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table. A missing database is created at ``database_location``, by default in the warehouse."""

    spark: SparkSession
    database: str
    table: str
    database_location: str | None = None

    @property
    def name(self) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(self.table)}"

    @property
    def _versions(self) -> "CatalogTable":
        return replace(self, table=f"{self.table}_versions")

    def read(self) -> DataFrame:
        for name in filter(
            self.spark.catalog.tableExists, (self._versions.name, self.name)
        ):
            self.spark.catalog.refreshTable(name)
        return self.spark.table(self.name)

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append ``df``, creating the table or adding columns as needed. Existing rows are not rewritten."""
        self._create_database()
        if self.spark.catalog.tableExists(self.name):
            existing_df = self.spark.table(self.name)
            df = existing_df.limit(0).unionByName(df, allowMissingColumns=True)
            if new_fields := df.schema.fields[len(existing_df.columns) :]:
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
                )
        df.write.mode("append").partitionBy(*partition_by).saveAsTable(self.name)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
    ) -> None:
        """Upsert ``df``, keeping the latest existing or incoming row per key, ordered by ``version_columns``.

        Rows are appended to ``<table>_versions``, and ``<table>`` is a view of the latest row per key, so an
        upsert writes only the incoming rows and is idempotent. Whenever the versions table doubles in size, it is
        compacted: the latest rows are written to a new directory, which becomes the table's location.
        """
        spark = self.spark
        versions_table = self._versions.name
        if not spark.catalog.tableExists(self.name):
            self._create_view_of_newest(df, keys, version_columns)
        df.sparkSession.catalog.refreshTable(versions_table)
        latest(df, keys, version_columns).select(
            *spark.table(versions_table).columns
        ).write.insertInto(versions_table)

        size = self._versions._folder().size()
        compacted_size = int(
            spark.sql(
                f"SHOW TBLPROPERTIES {versions_table} ('{_COMPACT_BYTES_PROPERTY}')"
            )
            .first()
            .value
        )
        if size > 2 * compacted_size:
            if compacted_size:
                folder = self._new_folder()
                self.read().write.parquet(folder.uri)
                spark.sql(
                    f"ALTER TABLE {versions_table} SET LOCATION {_quote_literal(folder.uri)}"
                )
                size = folder.size()
            spark.sql(
                f"ALTER TABLE {versions_table} SET TBLPROPERTIES ('{_COMPACT_BYTES_PROPERTY}' = {size})"
            )

    def point_at(self, source: VersionedTable) -> None:
        """Expose the latest commit of ``source`` as a SQL view under this name, without copying data.

        The view is replaced atomically and stays pinned to that commit until this method is called again.
        """
        columns = ", ".join(map(_quote_identifier, source.columns()))
        head = source.head()
        if head.change_folders and not isinstance(source, KeyedTable):
            raise ValueError(
                f"{source.path} has upserts and can be read only with its keys"
            )
        external_table = self._register_folders(
            Location(self.spark, source.path).absolute() / "data", head
        )

        def build_subquery(folders: Sequence[str]) -> str:
            folder_ids = (
                ", ".join(_quote_literal(_digest(folder)) for folder in folders)
                or "NULL"
            )
            return f"(SELECT * FROM {external_table} WHERE _folder IN ({folder_ids}))"

        query = f"SELECT {columns} FROM {build_subquery(head.folders)}"
        if head.change_folders:
            keys = ", ".join(map(_quote_identifier, source.keys))
            changes_query = build_subquery(head.change_folders)
            latest_query = f"SELECT max_by(struct({columns}, _gone), _version) AS newest FROM {changes_query} GROUP BY {keys}"
            query += (
                f" LEFT ANTI JOIN {changes_query} USING ({keys}) "
                f"UNION ALL SELECT {columns} FROM (SELECT newest.* FROM ({latest_query})) WHERE NOT _gone"
            )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")

    def unused_folders(self) -> list[str]:
        """List directories left by superseded or incomplete upserts, for the storage retention job to delete."""
        active_folder = self._versions._folder().name
        return [
            folder.uri
            for folder in self._database_folder().glob(f"{self.table}.*")
            if folder.name != active_folder
        ]

    def _register_folders(self, data_dir: Location, head: Commit) -> str:
        """Register a commit's directories as ``_folder`` partitions of an external table and return its name."""
        self._create_database()
        folders = [*head.folders, *head.change_folders]
        partition_columns = {
            _quote_identifier(folder.partition("/")[2].partition("=")[0])
            for folder in folders
            if "/" in folder
        }
        columns_ddl = (
            StructType([*StructType.fromJson(head.schema), *CHANGE_METADATA_FIELDS])
            .toNullable()
            .toDDL()
        )
        table_ddl = (
            f"({columns_ddl}, _folder string) USING parquet "
            f"PARTITIONED BY ({', '.join(['_folder', *partition_columns])}) LOCATION {_quote_literal(data_dir.uri)}"
        )
        external_table = replace(
            self, table=f"{self.table}_files_{_digest(table_ddl)[:12]}"
        ).name
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {external_table} {table_ddl}")

        def build_partition_clause(folder: str) -> str:
            value = (
                "NULL"
                if partition_value(folder) == _NULL_PARTITION
                else _quote_literal(partition_value(folder))
            )
            spec = [
                f"_folder = {_quote_literal(_digest(folder))}",
                *(f"{column} = {value}" for column in partition_columns),
            ]
            return f"PARTITION ({', '.join(spec)}) LOCATION {_quote_literal((data_dir / folder).uri)}"

        if folders:
            self.spark.sql(
                f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(map(build_partition_clause, folders))}"
            )
        return external_table

    def _create_view_of_newest(
        self, df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
    ) -> None:
        self._create_database()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._versions.name} ({df.schema.toNullable().toDDL()}) USING parquet "
            f"LOCATION {_quote_literal(self._new_folder().uri)} TBLPROPERTIES ('{_COMPACT_BYTES_PROPERTY}' = 0)"
        )
        key_list, column_list, order_by = (
            ", ".join(map(_quote_identifier, names))
            for names in (keys, df.columns, version_columns)
        )
        select_list = ", ".join(
            (
                _quote_identifier(name)
                if name in keys
                else f"newest.{_quote_identifier(name)}"
            )
            for name in df.columns
        )
        self.spark.sql(
            f"CREATE VIEW {self.name} AS SELECT {select_list} FROM (SELECT {key_list}, "
            f"max_by(struct({column_list}), struct({order_by})) AS newest FROM {self._versions.name} GROUP BY {key_list})"
        )

    def _folder(self) -> Location:
        table_info = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return Location(
            self.spark, {row.col_name: row.data_type for row in table_info}["Location"]
        )

    def _new_folder(self) -> Location:
        return self._database_folder() / f"{self.table}.{uuid.uuid4().hex}"

    def _database_folder(self) -> Location:
        return Location(
            self.spark, self.spark.catalog.getDatabase(self.database).locationUri
        )

    def _create_database(self) -> None:
        location_clause = (
            f" LOCATION {_quote_literal(self.database_location)}"
            if self.database_location
            else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)}{location_clause}"
        )
