"""Document table conventions and helpers shared by all corpus operators.

Operators that evaluate each text independently return one row per input row. Operators that compare
documents need unique ids, so they work on the output of `deduplicate_documents`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnmart.llm.shipping import ship_library
from churnmart.operators.joins import MAX_BROADCAST_HASHES, broadcast_if_small
from churnmart.runtime import checkpoint
from churnmart.sources.readers import table_path

NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: Column | str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def fold_id() -> Column:
    """Assign a fold from 0 to 4. It is a hash of `doc_id` alone, so it is stable across runs."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, preserving all columns.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept. The
    ids are checked first to avoid shuffling the texts when there are no duplicates.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter(F.col("count") > 1).count() == 0:
        return docs_with_id
    dedup_window = Window.partitionBy("row.doc_id").orderBy(
        F.desc("row.text"), F.to_json("row")
    )
    return (
        docs_with_id.select(F.struct("*").alias("row"))
        .withColumn("place", F.row_number().over(dedup_window))
        .filter(F.col("place") == 1)
        .select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Ship the library to executors and select `doc_id` and `text`; null texts become empty."""
    ship_library(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, deduplicated by `doc_id`; null texts become empty."""
    return deduplicate_documents(select_texts(docs))


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return deduplicated documents whose id is not in `excluded_docs`, preserving column order."""
    ids = broadcast_if_small(
        checkpoint(excluded_docs.select("doc_id")), MAX_BROADCAST_HASHES
    )
    join_condition = F.col("document.doc_id") == F.col("unwanted.doc_id")
    return (
        deduplicate_documents(docs)
        .alias("document")
        .join(ids.alias("unwanted"), join_condition, "anti")
    )
