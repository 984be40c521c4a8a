"""Small synthetic corpora for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ["ba", "do", "ké", "li", "mu", "ña", "po", "ri", "sa", "tü", "vo", "xi"]
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]

# Synthetic texts that deliberately exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "Ünï ÇODE İstanbul ΣΊΣΥΦΟΣ é ́x ẞ",
    "no break  wide  　\n spaces\u0085 \x1c here",
    "﻿nul\x00inside 😀😀 解約します。 it's they'LL  double   space \n\n",
    "a  <|endoftext|>b<|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endof",
    "x" * 3000,
    "same same same same same same same",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "count",
        "place",
        "words",
        "size",
        "start",
        "end",
        "rank",
        "block",
        "node",
        "term",
    ),
    *("host", "score", "spans", "kept", "ids", "label", "toxic", "n_words", "with.dot"),
]


def generate_text(seed: int, n_words: int, vocabulary: Sequence[str] = WORDS) -> str:
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) rows, plus columns with conflicting names."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_cols = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    length = F.length("text").cast("long").alias("n_chars")
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .select("*", length, *extra_cols)
    )


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    return documents(spark, enumerate(texts), num_partitions)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
