"""A five-stage pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py /data/corpus /data/prepared

The input directory holds the Parquet tables `documents`, `labels` and `benchmark`. Each stage takes
the session, the previous stage's output and that directory. All stages but the last preserve
their input columns.

Null and empty texts pass through every stage, and long texts are not truncated. From the second
stage on, rows with a null ID are dropped and rows are deduplicated by ID. Empty input produces
empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from churnmart.llm.decontamination import drop_contaminated
from churnmart.llm.documents import read_table
from churnmart.llm.near_duplicates import drop_near_duplicates
from churnmart.llm.packing import pack_documents
from churnmart.llm.queries import PACKING_TOKENIZER, read_training_labels
from churnmart.llm.secret_scan import SecretScanner
from churnmart.llm.tokenizing import tokenizer_path
from churnmart.llm.toxicity import ToxicityModel
from churnmart.runtime import build_session, new_scratch_path
from churnmart.sources.scratch import write_and_read_back


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a weakly supervised classifier on the documents and drop those it flags as toxic."""
    return ToxicityModel.fit(docs, read_training_labels(spark, sf_dir)).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words covered by 13-grams from the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in the text without dropping any documents."""
    return SecretScanner.starter(spark).redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, and pack the chunks into 1,024-token sequences."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the final result.

    Each result is written to `<output_dir>/<stage name>`, which must not exist yet, and read back
    by the next stage. `output_dir` defaults to a new path in the cluster's shared directory.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus-pipeline")
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = write_and_read_back(stage(spark, df, sf_dir), f"{base_dir}/{name}")
    return df


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Prepare a corpus for language-model training."
    )
    parser.add_argument("input", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    run(build_session(), args.input, args.output)


if __name__ == "__main__":
    main()
