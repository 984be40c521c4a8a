"""Readers for staging and raw input. Every read uses an explicit schema; none is inferred.

A `Source` loads an entity's table on demand, so a job reads only the tables it needs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.sources.entities import Entity
from churnmart.sources.files import FileSystemClient

Source = Callable[[Entity], DataFrame]

SPEND_SCHEMA = (
    "spend_id bigint, spend_date date, referral_source string, campaign string,"
    " amount_usd decimal(10,2)"
)


def table_path(folder: str, table: str) -> str:
    """Return a table's path in an input directory. It may be a single file or a directory."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def staged_parquet(spark: SparkSession, folder: str) -> Source:
    """Return a source for the all-string `stg_<entity>.parquet` tables in `folder`."""
    return lambda entity: spark.read.schema(entity.staging_schema).parquet(
        table_path(folder, entity.staging_table)
    )


def read_raw_parquet(spark: SparkSession, folder: str) -> Source:
    """Return a source for the typed `raw_<entity>.parquet` tables in `folder`."""
    return lambda entity: spark.read.schema(entity.raw_schema).parquet(
        table_path(folder, entity.raw_table)
    )


def acquisition_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Read the marketing ledger `acquisition_spend.parquet`, which is external to the warehouse."""
    return spark.read.schema(SPEND_SCHEMA).parquet(
        table_path(folder, "acquisition_spend")
    )


def staged_catalog(spark: SparkSession, database: str | None = None) -> Source:
    """Return a source for the `stg_<entity>` catalog tables or views, casting columns to string."""

    def read(entity: Entity) -> DataFrame:
        name = (
            f"{database}.{entity.staging_table}" if database else entity.staging_table
        )
        return spark.table(name).select(
            *(F.col(c).cast("string") for c in entity.columns)
        )

    return read


def staged_csv(spark: SparkSession, folder: str, line_separator: str = "\n") -> Source:
    """Return a source that reads UTF-8 CSV values verbatim from one subdirectory per entity.

    Quoting follows RFC 4180. An unquoted empty field is null and `""` is an empty string. The read
    fails unless the header matches the entity's columns, including case. Values may contain line
    breaks, so files are not splittable: export a large table as many files.
    """
    # Header validation follows the session's case sensitivity, so use a dedicated session.
    case_sensitive_session = spark.newSession()
    case_sensitive_session.conf.set("spark.sql.caseSensitive", "true")
    options = {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "encoding": "UTF-8",
        "multiLine": True,
        "escape": '"',
        # The default is the NUL character, which would then be stripped from values.
        "charToEscapeQuoteEscaping": '"',
        # With separator auto-detection, the parser would normalize line breaks inside values.
        "lineSep": line_separator,
        # With the default null marker (the empty string), `""` would be read as null too.
        "nullValue": uuid.uuid4().hex,
    }
    return lambda entity: (
        case_sensitive_session.read.schema(entity.staging_schema)
        .options(**options)
        .csv(f"{folder.rstrip('/')}/{entity.name}")
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, bytes_per_batch: int = 256 * 2**30
) -> DataFrame:
    """Read `path`, a directory of incoming Parquet files or a single file, as a stream.

    A backlog is processed in size-limited micro-batches, so an interruption loses at most one
    batch of progress.
    """
    if FileSystemClient(spark, path).is_file(path):
        # The file source accepts a single file only as a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(path)
