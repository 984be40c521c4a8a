"""Register a stored warehouse in the Spark catalog for use by other sessions and tools.

Tables are external, each backed by a plain Parquet directory that contains exactly its rows.
A registration is a snapshot: later merges do not affect it, and the next registration replaces it.
With a metastore it persists across applications; without one it persists only across sessions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from churnmart.config import DEFAULTS, Settings
from churnmart.operators.view_definitions import build_view_queries
from churnmart.plans.layout import TABLES
from churnmart.runtime import map_concurrently
from churnmart.sources.store import TableStore


def quote_identifier(*names: str) -> str:
    return ".".join(f"`{name.replace('`', '``')}`" for name in names)


def register_warehouse(
    store: TableStore, database: str, settings: Settings = DEFAULTS
) -> None:
    """Register the 22 tables and both views in `database`.

    Nothing is rebuilt, but tables that merges have fragmented across directories are compacted.
    Sessions that have read an earlier snapshot need `REFRESH TABLE` to see this one.
    """
    spark = store.spark
    with store.transaction() as txn:
        locations = dict(zip(TABLES, map_concurrently(spark, txn.compact, TABLES)))
    database_location = _quote_literal(store.files.absolute(store.path("_database")))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {database_location}"
    )
    _require_no_managed_tables(spark, database)

    def register_table(table: str) -> None:
        name = quote_identifier(database, table)
        partition_col = txn.partition_column(table)
        schema_ddl = ", ".join(
            f"{quote_identifier(c)} {dtype}" for c, dtype in txn.read(table).dtypes
        )
        storage_clause = (
            f"USING parquet PARTITIONED BY ({partition_col})"
            if partition_col
            else "USING parquet"
        )
        location = _quote_literal(locations[table])
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) {storage_clause} LOCATION {location}"
        )
        if partition_col:
            spark.catalog.recoverPartitions(name)

    map_concurrently(spark, register_table, TABLES)
    for view, query in build_view_queries(quote_identifier(database), settings).items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(database, view)} AS {query}"
        )


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _require_no_managed_tables(spark: SparkSession, database: str) -> None:
    """Raise if an existing target table is not external, as dropping it would delete its files."""
    for name in (quote_identifier(database, table) for table in TABLES):
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{name} exists and is not an external table; use another database"
            )
