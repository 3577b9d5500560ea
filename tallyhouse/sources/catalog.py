"""Register logs, views and marts in the Spark catalog so they can be queried with SQL."""

from dataclasses import dataclass
from threading import RLock

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.folders import Folder


@dataclass(frozen=True)
class Catalog:
    """Registers tables and views in ``database`` for all sessions, or as session-scoped temp views if it is unset.

    Tables are always external: the files are the source of truth, and dropping a table leaves them intact.
    """

    spark: SparkSession
    database: str | None = None

    # Stores in a session share the temp view namespace. Hold this lock to register and read a view without a race.
    lock = RLock()

    def qualified(self, name: str) -> str:
        """Return the quoted SQL identifier, qualified with the database if one is set."""
        return (
            f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"
            if self.database
            else _quote_identifier(name)
        )

    def publish_table(self, name: str, path: str, schema: StructType) -> None:
        """Register the Parquet files currently at ``path`` as ``name``."""
        if not self.database:
            df = self.spark.read.schema(schema).parquet(path)
            with self.lock:
                df.createOrReplaceTempView(name)
            return
        table = self.qualified(name)
        location = _quote_literal(Folder(self.spark, path).absolute_path())
        self._create_database()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING parquet LOCATION {location}"
        )
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
        self.spark.catalog.refreshTable(table)

    def publish_files(self, name: str, path: str, schema: StructType) -> None:
        """Register a view over the Parquet files found at ``path`` at query time. At least one file must exist.

        A table would go stale, because each session caches a table's file listing until it is explicitly refreshed.
        """
        columns = [
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        ]
        quoted_path = _quote_identifier(Folder(self.spark, path).absolute_path())
        self.publish_view(
            name, f"SELECT {', '.join(columns)} FROM parquet.{quoted_path}"
        )

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace the view ``name``. Its query is resolved on every read."""
        scope = "" if self.database else "TEMPORARY"
        with self.lock:
            self._create_database()
            self.spark.sql(
                f"CREATE OR REPLACE {scope} VIEW {self.qualified(name)} AS {query}"
            )

    def _create_database(self) -> None:
        if self.database:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)}"
            )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
