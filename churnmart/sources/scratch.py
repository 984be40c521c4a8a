"""Intermediate tables in the cluster's shared directory.

Like checkpoints, they truncate lineage and survive executor loss, but they are also compressed and
support column pruning, which matters for tables that are about as large as the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from churnmart.runtime import new_scratch_path, session_setting, get_shared_dir
from churnmart.sources.files import FileSystemClient

Materializer = Callable[[DataFrame], DataFrame]

# Once a table is written, its upstream shuffles are never read again. Without this setting their
# files stay on the executors until the plan happens to be garbage-collected.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each query's shuffle files as soon as it finishes."""
    return session_setting(spark, SHUFFLE_CLEANUP_CONF, "true")


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to `path`, which must not exist yet, and read it back."""
    with eager_shuffle_cleanup(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` in the shared directory, retaining the files for lazy downstream reads."""
    return write_and_read_back(df, new_scratch_path(df.sparkSession, purpose))


@contextmanager
def work_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory under the shared directory and delete it on exit."""
    shared_dir = get_shared_dir(spark)
    with FileSystemClient(spark, shared_dir).temporary_folder(
        shared_dir, purpose
    ) as temp_dir:
        yield temp_dir


@contextmanager
def work_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as temporary tables, deleted on exit."""
    table_ids = count()
    with work_folder(spark, purpose) as temp_dir:
        yield lambda df: write_and_read_back(df, f"{temp_dir}/{next(table_ids)}")
